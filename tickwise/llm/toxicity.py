"""Grade how toxic texts are, by ordinal regression on the words they hold.

One weight per word is shared by all grades. Ordered thresholds split the summed weights
into the probabilities of reaching each grade, whose sum is the expected severity.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text, labelled_sample, saved
from tickwise.session import table_path

SAMPLE_ROWS = 20_000  # labelled documents the model is fitted on, at most
FEATURES = 4_096  # words and stems with a weight
GRADES = 3  # severities above "not toxic"
STEM = 5
TYPICAL = 20  # how many times likelier a word is in toxic texts to count towards their grade
WORD = re.compile(r"[^\W\d_]+")


def features(text: str | None) -> set[str]:
    """The distinct words of a text, and the first letters of its long words."""
    found = set(WORD.findall((text or "").lower()))
    return found | {word[:STEM] + "-" for word in found if len(word) > STEM}


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def reached(self, text: str | None) -> np.ndarray:
        """Probability of at least grade 1, 2, ... of a text."""
        total = sum(self.weights[f] for f in features(text) if f in self.weights)
        return 1 / (1 + np.exp(np.clip(self.thresholds - total, -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, width: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds of a cumulative-link (proportional odds) model.

    ``rows`` holds the feature numbers of each example. Maximises the likelihood of the
    observed grades, with a small penalty on the weights, by Adam.
    """
    feature = np.concatenate([*rows, np.array([], np.int64)]).astype(np.int64)
    example = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    top = int(grades.max())
    weights, start, gaps = np.zeros(width), np.zeros(1), np.zeros(top - 1)  # thresholds: start, then + exp(gap) each
    parameters = [weights, start, gaps]
    first, second = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        thresholds = start + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        total = np.bincount(example, weights[feature], len(rows))
        below = 1 / (1 + np.exp(np.clip(total[:, None] - thresholds, -50, 50)))  # P(grade <= k)
        edges = np.column_stack([np.zeros(len(rows)), below, np.ones(len(rows))])
        slope = edges * (1 - edges)
        at = np.arange(len(rows))
        chance = np.maximum(edges[at, grades + 1] - edges[at, grades], 1e-9)
        upper, lower = slope[at, grades + 1] / chance, slope[at, grades] / chance
        by_total = (upper - lower) / len(rows)
        by_threshold = np.zeros(top)
        np.add.at(by_threshold, grades[grades < top], -upper[grades < top] / len(rows))
        np.add.at(by_threshold, grades[grades > 0] - 1, lower[grades > 0] / len(rows))
        later = by_threshold[::-1].cumsum()[::-1]
        slopes = [np.bincount(feature, by_total[example], width) + 1e-5 * weights, later[:1], later[1:] * np.exp(gaps)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g**2
            parameters[i] -= 0.05 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-9)
    return weights, start + np.concatenate([[0], np.cumsum(np.exp(gaps))])


def train_severity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit on at most ``rows`` documents labelled toxic (1) or not (0).

    The labels carry no degree, so toxic documents are graded by how many words they hold
    that occur almost only in toxic ones: the lower, middle and upper third. With no toxic
    examples, or only such, the model gives every text that one answer.
    """

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(features(t)) for t in texts], dtype=object)

    sample = saved(labelled_sample(docs, labels, "toxic", rows).select("label", split("text").alias("features")), "toxicity")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return SeverityModel({}, np.full(GRADES, -50.0 if toxic else 50.0))
    share = lambda seen, of: (F.col(seen) + 0.5) / (of + 1)
    odds = F.log(share("toxic", toxic) / share("clean", clean))
    spread = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    chosen = (
        sample.select("label", F.explode("features").alias("feature"))
        .groupBy("feature").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
        .select("feature", odds.alias("odds"), F.abs(odds / spread).alias("weight"))
        .orderBy(F.desc("weight"), "feature").limit(FEATURES).collect()
    )
    number = {r["feature"]: i for i, r in enumerate(chosen)}
    typical = np.array([r["odds"] >= np.log(TYPICAL) for r in chosen])

    @F.pandas_udf("array<int>")
    def numbered(found: pd.Series) -> pd.Series:
        return pd.Series([[number[f] for f in row if f in number] for row in found], dtype=object)

    fitted = sample.select("label", numbered("features").alias("numbers")).toPandas()
    examples = [np.asarray(n, np.int64) for n in fitted["numbers"]]
    marks, label = np.array([typical[n].sum() for n in examples]), fitted["label"].to_numpy()
    steps = np.quantile(marks[label == 1], np.arange(1, GRADES) / GRADES)
    grades = np.where(label == 1, 1 + np.searchsorted(steps, marks), 0)
    grades = np.searchsorted(np.unique(grades), grades)  # without gaps, where all toxic rows are alike
    weights, thresholds = fit_ordinal(examples, grades, len(chosen))
    return SeverityModel({f: float(weights[i]) for f, i in number.items()}, thresholds)


def severity(docs: DataFrame, model: SeverityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Expected severity (0 to 3), likeliest grade reached, and whether the text is toxic at all.

    Returns (key, severity, grade, toxic). Null and empty texts have no words and score
    as such. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<severity: double, grade: int>")
    def grade(texts: pd.Series) -> pd.DataFrame:
        reached = [shared.value.reached(t) for t in texts]
        return pd.DataFrame({"severity": [r.sum() for r in reached], "grade": [int((r >= 0.5).sum()) for r in reached]})

    graded = docs.select(F.col(key), grade(F.col(text)).alias("_g"))
    return graded.select(key, "_g.severity", "_g.grade", (F.col("_g.grade") > 0).alias("toxic"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity grade of every document."""
    configure_text(spark)
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    return severity(docs, train_severity(docs, labels))
