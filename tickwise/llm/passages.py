"""Remove passages that repeat within or across documents.

Every run of a few consecutive sentences is hashed. Where a run occurs more than once in
the corpus, the sentences of all but its first occurrence go. Long sentences are cut into
parts where their words decide, so that equal passages are cut alike wherever they start.
"""

from __future__ import annotations

import re
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import configure_text, saved
from tickwise.session import table_path

RUN, SHORTEST = 3, 12  # consecutive sentences that are hashed together, and the words they have at least
LONG = 20  # words after which a sentence is cut into parts
WINDOW = 13  # of so many words in a row in a long sentence, one ends a part
LEAST = 25  # words of a run with parts of sentences. With 2 * WINDOW more, any 51 equal words of long sentences hold an equal run
# A sentence ends with a line, or with marks before white space: not inside 1.2.3 or U.S.S.R.
SENTENCE = re.compile(r"[^.!?\n]*+(?:[.!?]++(?!\s|\Z)[^.!?\n]*+)*+(?:[.!?]++|\n)?+\s*+")
WORD = re.compile(r"\s*\S+\s*")


def _parts(sentence: str) -> list[str]:
    """A sentence of over 20 words in parts of at most 13 words, or else whole.

    A part ends with the word whose hash, taken with the word before it, is the smallest
    among any 13 in a row. Of equal hashes the last one counts.
    """
    if len(sentence) <= 2 * LONG or len(words := WORD.findall(sentence)) <= LONG:
        return [sentence]
    plain = [w.strip() for w in words]
    ranks = [xxhash.xxh3_64_intdigest(f"{a} {b}".encode()) for a, b in zip(["", *plain], plain)]
    ends, least = [0], -1
    for last in range(WINDOW - 1, len(words)):
        if least <= last - WINDOW:
            window = ranks[last : last - WINDOW : -1] if last >= WINDOW else ranks[last::-1]
            least = last - window.index(min(window))
        elif ranks[last] <= ranks[least]:
            least = last
        if ends[-1] != least + 1:
            ends.append(least + 1)
    if ends[-1] != len(words):
        ends.append(len(words))
    return ["".join(words[a:b]) for a, b in zip(ends, ends[1:])]


def _cut(text: str | None) -> tuple[list[str], list[int]]:
    """The parts of a text, and for each whether a sentence ends with it (1 or 0)."""
    parts, closing = [], []
    for sentence in filter(None, SENTENCE.findall(text or "")):
        found = _parts(sentence)
        parts += found
        closing += [0] * (len(found) - 1) + [1]
    return parts, closing


def sentences(text: str | None) -> list[str]:
    """Sentences that joined give the text, those over 20 words in parts."""
    return _cut(text)[0]


def _runs(plain: list[str], closing: list[int]) -> list[tuple[int, int]]:
    """Runs of parts (first, end), by their first: from every part the shortest run of three whole
    sentences with 12 words or more, or of 25 words if it holds parts of sentences. Where no such run ends with a
    sentence, the shortest one that does is added, so that a repeated sentence goes to its end."""
    closed = list(accumulate(closing, initial=0))
    words = list(accumulate((p.count(" ") + 1 for p in plain), initial=0))
    runs, end = [], 0
    for first in range(len(plain)):
        inside = first > 0 and not closing[first - 1]
        before = end
        while end <= len(plain):
            ended, length = closed[end] - closed[first], words[end] - words[first]
            if ended - inside >= RUN and length >= SHORTEST or (inside or ended < end - first) and length >= LEAST:
                break
            end += 1
        if runs:
            runs += [(first - 1, e) for e in range(before + 1, end) if closing[e - 1]]
        if end > len(plain):
            break
        runs.append((first, end))
    return runs


def _hashed_runs(parts: list[str], closing: list[int]) -> list[tuple[int, int, int]]:
    """Every run (first, end) with a signed 64-bit hash, whatever the white space between words."""
    plain = [" ".join(p.split()) for p in parts]
    return [
        (a, b, xxhash.xxh3_64_intdigest("\n".join(plain[a:b]).encode()) - (1 << 63)) for a, b in _runs(plain, closing)
    ]


def run_hashes(text: str | None) -> list[int]:
    """The hashes of a text's runs, in order."""
    return [h for *_, h in _hashed_runs(*_cut(text))]


def remove_runs(text: str | None, runs: list[dict] | None) -> tuple[str | None, int, int]:
    """The text without the given runs (place in the list of runs, and hash), its sentences, and how
    many went. A run is left alone if the text has another hash there."""
    parts, closing = _cut(text)
    if runs is None or not len(runs):
        return text, len(parts), 0
    found, gone = _hashed_runs(parts, closing), set()
    for run in runs:
        if run["place"] < len(found) and found[run["place"]][2] == run["hash"]:
            gone.update(range(*found[run["place"]][:2]))
    return "".join(p for i, p in enumerate(parts) if i not in gone), len(parts), len(gone)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every repeated passage but its first occurrence, by key and then by position.

    Returns (key, text, n_sentences, n_removed). Null texts stay null; texts of fewer than
    three sentences or twelve words stay as they are, and no shorter passage is removed. Rows that repeat a key, or have none, count as one
    document and keep what they share. Other columns are ignored.
    """

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([run_hashes(t) for t in texts], dtype=object)

    @F.pandas_udf("struct<text: string, n_sentences: int, n_removed: int>")
    def cleaned(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = [remove_runs(t, r) for t, r in zip(texts, runs)]
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    runs = saved(docs.select("doc", F.posexplode(hashed("text")).alias("place", "hash")), "runs")
    # Most hashes occur once. They are dropped before first occurrences are sought.
    repeated = runs.groupBy("hash").count().filter("count > 1").select("hash")
    shared = saved(runs.join(repeated, "hash"), "shared_runs")
    kept = shared.groupBy("hash").agg(F.min(F.struct("doc", "place")).alias("kept"))
    extra = (
        shared.join(kept, "hash")
        .filter(~F.struct("doc", "place").eqNullSafe(F.col("kept")))
        .groupBy("doc").agg(F.collect_set(F.struct("place", "hash")).alias("runs"))
        .withColumnRenamed("doc", "changed")
    )
    done = docs.join(extra, F.col("doc").eqNullSafe(F.col("changed")), "left").select("doc", cleaned("text", "runs").alias("_c"))
    return done.select(F.col("doc").alias(key), F.col("_c.text").alias(text), "_c.n_sentences", "_c.n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that earlier documents hold."""
    configure_text(spark)
    return remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
