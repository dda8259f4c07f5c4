"""Find benchmark passages in training documents with a positional inverted index.

The index lists where the rarest words of each test phrase occur in the corpus. Lists
shifted by the words' offsets in the phrase meet where the phrase may start. The words
stored around each position then settle whether it is an exact match.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.common import saved
from tickwise.session import configure, table_path

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++"
WINDOW = 10  # words of a test phrase
RAREST = 2  # lists that are intersected for each phrase; one, if it has one word
BROADCAST_ROWS = 1_000_000  # short rows about test words, up to which they are sent to every task


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z only) runs of digits, letters and non-ASCII characters."""
    parts = F.split(F.translate(text, ascii_uppercase, ascii_lowercase), BETWEEN_WORDS)
    return F.filter(parts, lambda word: word != "")


def _small(table: DataFrame) -> DataFrame:
    """A table marked for broadcast if it is small. Otherwise Spark picks the join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def phrases(items: DataFrame, words: int = WINDOW) -> DataFrame:
    """The distinct runs of ``words`` words in the test items: (phrase, items).

    An item with fewer words, but not none, is one phrase. Repeated and null item_ids
    count once and not at all.
    """
    split = items.select("item_id", words_of(F.col("text")).alias("w")).filter("size(w) > 0")
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - words + 1, F.lit(1))))
    return (
        split.select("item_id", "w", starts.alias("at"))
        .groupBy(F.slice("w", F.col("at"), words).alias("phrase"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def _tokenized(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each row's words, and two hashes of its key and text that tell rows apart even if a key repeats."""
    return docs.select(
        F.col(key).alias("doc"),
        F.xxhash64(key, text).alias("h1"),
        F.xxhash64(text, key).alias("h2"),
        words_of(F.coalesce(F.col(text), F.lit(""))).alias("words"),
    )


def _list_terms(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The terms whose lists are intersected: the rarest of each phrase in the corpus.

    A phrase with a word that the corpus lacks cannot occur and is left out. Returns
    (phrase_id, rank, term, offset, lists), rank 0 being the rarest.
    """
    terms = tests.select("phrase_id", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = _small(terms.select("term").distinct())
    found = docs.select(F.explode_outer("words").alias("term")).join(vocabulary, "term").groupBy("term").count()
    order = Window.partitionBy("phrase_id").orderBy("count", "offset")
    whole = Window.partitionBy("phrase_id")
    return (
        terms.join(found, "term", "left")
        .select(
            "phrase_id", "term", "offset",
            (F.row_number().over(order) - 1).alias("rank"),
            F.least(F.count("*").over(whole), F.lit(RAREST)).alias("lists"),
            F.count_if(F.col("count").isNull()).over(whole).alias("missing"),
        )
        .filter((F.col("missing") == 0) & (F.col("rank") < RAREST))
        .drop("missing")
    )


def postings(docs: DataFrame, terms: DataFrame, around: int) -> DataFrame:
    """Every position of the given terms: (doc, h1, h2, term, at, first, near), where near
    holds the words from position first on, up to ``around`` on either side of the term."""
    first = F.greatest(F.col("at") - around, F.lit(0))
    return (
        docs.select("doc", "h1", "h2", "words", F.posexplode_outer("words").alias("at", "term"))
        .join(_small(terms.select("term").distinct()), "term")
        .select("doc", "h1", "h2", "term", "at", first.alias("first"), F.slice("words", first + 1, 2 * around + 1).alias("near"))
    )


def phrase_matches(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Exact occurrences of test phrases in tokenized rows: (h1, h2, phrase_id, start, length)."""
    terms = saved(_list_terms(docs, tests), "test_terms")
    longest = tests.agg(F.max(F.size("phrase"))).first()[0] or 1
    index = saved(postings(docs, terms, longest - 1), "postings")
    # The stored words settle the match before the shuffle, which then moves no words.
    sought = terms.join(tests.withColumn("rank", F.lit(0)), ["phrase_id", "rank"], "left")
    start = F.col("at") - F.col("offset")
    here = F.slice("near", start - F.col("first") + 1, F.size("phrase"))
    return (
        index.join(_small(sought), "term")
        .filter(start >= 0)
        .select("h1", "h2", "phrase_id", start.alias("start"), "rank", "lists", F.size("phrase").alias("length"), (here == F.col("phrase")).alias("exact"))
        .groupBy("h1", "h2", "phrase_id", "start")
        .agg(
            F.max(F.col("rank") == 0).alias("rarest"),
            F.max(F.col("rank") == 1).alias("next"),
            F.max("lists").alias("lists"),
            F.max("length").alias("length"),
            F.max("exact").alias("exact"),
        )
        .filter("rarest and (next or lists = 1) and exact")
        .select("h1", "h2", "phrase_id", "start", "length")
    )


def proximity_matches(docs: DataFrame, items: DataFrame, within: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Places where all words of a test item occur in any order within ``within`` words.

    Returns (key, item_id, start) for each position that begins such a place. Meant for
    short items. An item without words matches nothing.
    """
    wanted = items.select("item_id", F.array_distinct(words_of(F.col("text"))).alias("wanted")).filter("size(wanted) > 0")
    terms = wanted.select("item_id", F.size("wanted").alias("n"), F.explode("wanted").alias("term"))
    places = Window.partitionBy("doc", "h1", "h2", "item_id").orderBy("at").rangeBetween(0, within - 1)
    return (
        postings(_tokenized(docs, key, text), terms, 0)
        .join(terms, "term")
        .withColumn("found", F.size(F.collect_set("term").over(places)))
        .filter("found = n")
        .select(F.col("doc").alias(key), "item_id", F.col("at").alias("start"))
        .distinct()
    )


def contamination(docs: DataFrame, items: DataFrame, words: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row, how many words lie in a test phrase, and the items whose phrases occur.

    Returns (key, n_words, n_hit, items). Null and empty texts have no words. Rows that
    repeat a key are judged each on its own text. Other columns are ignored.
    """
    rows = _tokenized(docs, key, text)
    tests = saved(phrases(items, words).withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    matches = saved(phrase_matches(rows, tests.select("phrase_id", "phrase")), "matches")
    ends = matches.select("h1", "h2", "start", (F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("h1", "h2").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest(F.col("start"), F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = ends.select("h1", "h2", F.greatest(fresh, F.lit(0)).alias("hit")).groupBy("h1", "h2").agg(F.sum("hit").alias("n_hit"))
    found = (
        matches.select("h1", "h2", "phrase_id").distinct().join(tests, "phrase_id")
        .select("h1", "h2", F.explode_outer("items").alias("item"))
        .groupBy("h1", "h2").agg(F.collect_set("item").alias("items"))
    )
    counted = rows.select("doc", "h1", "h2", F.size("words").cast("long").alias("n_words"))
    return counted.join(hits.join(found, ["h1", "h2"]), ["h1", "h2"], "left").select(
        F.col("doc").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), "items"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, words: int = WINDOW) -> DataFrame:
    """Keep the documents in which no test phrase occurs, all columns unchanged.

    Rows are told apart by doc_id and text, so a repeated doc_id is judged on each text.
    """
    rows = _tokenized(docs, "doc_id", "text")
    tests = saved(phrases(items, words).withColumn("phrase_id", F.xxhash64("phrase")), "phrases")
    hit = phrase_matches(rows, tests.select("phrase_id", "phrase")).select("h1", "h2").distinct()
    same = (F.xxhash64(docs["doc_id"], docs["text"]) == hit["h1"]) & (F.xxhash64(docs["text"], docs["doc_id"]) == hit["h2"])
    return docs.join(hit, same, "left_anti")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words that repeat a benchmark passage of ten words, and the items they come from."""
    configure(spark)
    docs, items = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    names = F.coalesce(F.sort_array(F.transform("items", lambda i: i.cast("string"))), F.array().cast("array<string>"))
    return contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
