"""Score the quality of texts with a small neural network over word vectors.

Word vectors come from random indexing: every word has a fixed sparse random vector,
and learns the sum of its neighbours' vectors. A document is the mean of its words. Marks
for upper case, repeated words and repeated lines count as words, since junk is full of them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text, held_out, labelled_sample, saved
from tickwise.session import table_path

SAMPLE_ROWS = 8_000  # labelled documents the model is fitted on, at most
VOCABULARY, BUCKETS = 20_000, 2_048  # words with a vector of their own; shared vectors of all others
DIMENSIONS, NONZERO, NEIGHBOURS, HIDDEN = 64, 8, 2, 32
THRESHOLD = 0.3
PARTS = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


def words(text: str | None) -> list[str]:
    """Words, numbers and runs of signs in lower case, with marks for shouting and repeats."""
    found, previous, lines = [], None, set()
    for line in (text or "").split("\n"):
        if line and line in lines:
            found.append("<line again>")
        lines.add(line)
        for word in PARTS.findall(line):
            if len(word) > 1 and word.isupper():
                found.append("<upper>")
            word = word.lower()
            if word == previous:
                found.append("<again>")
            found.append(word)
            previous = word
    return found


@dataclass
class QualityModel:
    """Everything a worker needs to score a text. Without a network, all texts score ``share``."""

    vocabulary: dict[str, int]
    vectors: np.ndarray
    share: float = 0.5
    network: tuple[np.ndarray, ...] | None = None
    temperature: float = 1.0

    def numbers(self, found: list[str]) -> np.ndarray:
        known = len(self.vocabulary)
        get = self.vocabulary.get
        return np.array([n if (n := get(w)) is not None else known + zlib.crc32(w.encode()) % BUCKETS for w in found], np.int64)

    def pooled(self, text: str | None) -> np.ndarray:
        found = self.numbers(words(text))
        total = np.zeros(DIMENSIONS)
        for at in range(0, len(found), 1 << 16):
            total += self.vectors[found[at : at + (1 << 16)]].sum(0)
        return total / max(1, len(found))

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        pooled = np.array([self.pooled(t) for t in texts]).reshape(-1, DIMENSIONS)
        if self.network is None:
            return np.full(len(pooled), self.share)
        return _sigmoid(_output(self.network, pooled) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _output(network: tuple[np.ndarray, ...], pooled: np.ndarray) -> np.ndarray:
    mean, spread, first, bias, second, last = network
    return np.tanh((pooled - mean) / spread @ first + bias) @ second + last


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def index_vectors(count: int) -> np.ndarray:
    """Fixed sparse vectors of a few random +1 and -1."""
    draw = np.random.default_rng(17)
    places = draw.random((count, DIMENSIONS)).argpartition(NONZERO, axis=1)[:, :NONZERO]
    vectors = np.zeros((count, DIMENSIONS), np.float32)
    np.put_along_axis(vectors, places, draw.choice(np.float32([-1, 1]), places.shape), axis=1)
    return vectors


def _contexts(numbers: np.ndarray, index: np.ndarray) -> np.ndarray:
    """For each word, the sum of the index vectors of the words around it."""
    pairs = [(numbers[k:], numbers[:-k]) for k in range(1, NEIGHBOURS + 1) if len(numbers) > k]
    if not pairs:
        return np.zeros_like(index)
    word = np.concatenate([p for a, b in pairs for p in (a, b)])
    other = np.concatenate([p for a, b in pairs for p in (b, a)])
    sums = [np.bincount(word, index[other, d], len(index)) for d in range(DIMENSIONS)]
    return np.array(sums, np.float32).T


def _fit(pooled: np.ndarray, labels: np.ndarray) -> tuple[tuple[np.ndarray, ...], float]:
    """Train the two layers with Adam on four fifths of the rows, and the temperature on the rest."""
    draw = np.random.default_rng(3)
    order = draw.permutation(len(labels))
    test, train = order[: len(order) // 5], order[len(order) // 5 :]
    mean, spread = pooled[train].mean(0), pooled[train].std(0) + 1e-6
    x, y = (pooled[train] - mean) / spread, labels[train]
    weights = [
        draw.standard_normal((DIMENSIONS, HIDDEN)) * 0.1, np.zeros(HIDDEN), draw.standard_normal(HIDDEN) * 0.1, np.zeros(1),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, 2001):
        rows = draw.integers(0, len(y), 128)
        hidden = np.tanh(x[rows] @ weights[0] + weights[1])
        error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[rows]) / len(rows)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [x[rows].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] -= 0.003 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = (mean, spread, *weights)
    if not len(test):
        return network, 1.0
    raw, truth = _output(network, pooled[test]), labels[test]

    def loss(temperature: float) -> float:
        p = np.clip(_sigmoid(raw / temperature), 1e-6, 1 - 1e-6)
        return -(truth * np.log(p) + (1 - truth) * np.log(1 - p)).mean()

    return network, float(min(np.geomspace(0.25, 8, 41), key=loss))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the word vectors and the network on at most ``rows`` labelled documents.

    With no labelled rows the model scores everything 0.5, and with one class only, that class.
    """

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(words)

    sample = saved(labelled_sample(docs, labels, "quality", rows).select("label", F.coalesce("text", F.lit("")).alias("text")), "quality")
    shares = sample.groupBy("label").count().collect()
    frequent = (
        sample.select(F.explode(F.array_distinct(split("text"))).alias("word"))
        .groupBy("word").count().orderBy(F.desc("count"), "word").limit(VOCABULARY).collect()
    )
    index = index_vectors(len(frequent) + BUCKETS)
    model = QualityModel({r["word"]: i for i, r in enumerate(frequent)}, index)
    if len(shares) < 2:
        model.share = float(shares[0]["label"]) if shares else 0.5
        return model

    def contexts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(index)
        for batch in batches:
            total += _contexts(np.concatenate([model.numbers(words(t)) for t in batch["text"]]), index)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    sums = np.zeros_like(index)
    partial = saved(sample.select("text").coalesce(8).mapInPandas(contexts, "sums binary"), "contexts")
    for row in partial.toLocalIterator():  # one at a time: each holds a number per word and dimension
        sums += np.frombuffer(row["sums"], np.float32).reshape(index.shape)
    model.vectors = _unit(_unit(index) + _unit(sums)).astype(np.float32)

    @F.pandas_udf("array<double>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series([model.pooled(t).tolist() for t in texts])

    fitted = sample.select("label", pooled("text").alias("pooled")).toPandas()
    order = fitted["pooled"].map(lambda v: tuple(v)).argsort()  # one order whatever the partitions
    model.network, model.temperature = _fit(np.array(fitted["pooled"][order].tolist()), fitted["label"][order].to_numpy(float))
    return model


def quality_score(model: QualityModel, spark: SparkSession, text: str = "text") -> Column:
    """Probability that a text is good. Null and empty texts get the score of no words."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score(F.col(text))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the documents that score at least ``threshold``, all columns unchanged."""
    spark = docs.sparkSession
    return docs.filter(quality_score(train_quality(docs, labels), spark) >= threshold)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    configure_text(spark)
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    scored = docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), quality_score(train_quality(docs, labels), spark).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
