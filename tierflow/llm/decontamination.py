"""Benchmark decontamination by a prefix-filtered join, in Spark expressions only.

Every run of ``WINDOW`` words of a benchmark item is a window (an item of
fewer words is one window). Words are ordered by how rare they are in the
corpus. A text that holds a window must hold its rarest word, so each window
is looked up by that word alone; the word's place gives the only place where
the window can start, which must fit the text's length, and then the window's
words are compared with those of the text. If the windows are too many to
broadcast, those that a text may hold are gathered first, so that each text is
shuffled at most once.

Words are runs of digits, letters and characters beyond ASCII, with A-Z in
lower case. Null and empty texts and items have no words; they are never hit
and hit nothing. Repeated items are all reported. Rows are told apart by
``doc_id`` and text, so rows that share an id are judged by their own text.
Empty tables give no rows, or no hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.common import is_small, read, small_side, stored, whole_text

WINDOW = 13
#: A text is contaminated if at least one word in so many is hit.
ONE_IN = 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(column: str = "text") -> Column:
    """The words of a text."""
    text = whole_text(column)
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, r"[\x00-/:-`{-\x7F]+"), "")


def item_windows(items: DataFrame) -> DataFrame:
    """The distinct windows of all items, each with the ids of its items (as strings)."""
    words = items.select(F.col("item_id").cast("string").alias("item"), words_of().alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - WINDOW + 1))
    windows = words.select("item", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item").alias("items"))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each window with its rarest word in the corpus and the word's place; without those that hold an unseen word."""
    places = windows.select("window", F.posexplode("window").alias("place", "word"))
    vocabulary = small_side(stored(places.select("word").distinct(), "item-words"), 64)
    counts = docs.select(F.explode(words_of()).alias("word")).join(vocabulary, "word").groupBy("word").count()
    ranked = places.join(small_side(stored(counts, "word-counts"), 64), "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")).alias("rarest"))
    return windows.join(ranked.where("rarest.count > 0"), "window").select(
        "window", "items", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"))


def row_key() -> Column:
    return F.xxhash64("doc_id", whole_text())


def covered_words(spans: Column) -> Column:
    """How many places lie in any of the spans (start and n)."""
    step = lambda state, span: F.struct(
        F.greatest(state["end"], span["start"] + span["n"]).alias("end"),
        (state["total"] + F.greatest(F.lit(0), span["start"] + span["n"] - F.greatest(state["end"], span["start"]))).alias("total"))
    return F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")), step, lambda state: state["total"])


def possible_windows(places: DataFrame, index: DataFrame) -> DataFrame:
    """The windows whose rarest word stands at a place of a text and that fit there, with where they would start."""
    start = F.col("at") - F.col("place")
    return places.join(index, "word").withColumn("start", start).where((start >= 0) & (start + F.size("window") <= F.col("n_words")))


def gathered_windows(texts: DataFrame, index: DataFrame) -> DataFrame:
    """The same with the words of the texts, which take no part in the join by word."""
    rare = small_side(stored(index.select("word").distinct(), "rare-words"), 64)
    places = texts.select("key", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word")).join(rare, "word")
    gathered = stored(possible_windows(places, index).groupBy("key").agg(
        F.collect_set(F.struct("start", "window", "items")).alias("possible")), "possible-windows")
    return texts.join(gathered, "key").select("key", "words", F.explode("possible").alias("w")).select("key", "words", "w.*")


def find_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """For each text with a window of the benchmark: its key, the words hit, and the items found."""
    windows = stored(item_windows(items), "windows")
    index = stored(rarest_words(windows, docs), "window-index")
    texts = docs.select(row_key().alias("key"), words_of().alias("words"))
    if is_small(index, 1024):
        places = texts.select("key", "words", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))
        possible = possible_windows(places, F.broadcast(index))
    else:
        possible = gathered_windows(texts, index)
    found = possible.where(F.expr("slice(words, start + 1, size(window)) = window"))
    spans = found.select("key", F.struct("start", F.size("window").alias("n")).alias("span"), "items")
    return spans.groupBy("key").agg(F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")).select(
        "key", covered_words(F.col("spans")).cast("long").alias("n_hit"), F.array_sort("items").alias("items"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, those that a benchmark window hits, and the items found in it."""
    hits = small_side(stored(find_windows(docs, items), "hits"), 256)
    n_hit = F.coalesce("n_hit", F.lit(0))
    return docs.select("doc_id", row_key().alias("key"), F.size(words_of()).cast("long").alias("n_words")).join(hits, "key", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (ONE_IN * n_hit >= F.col("n_words"))).alias("contaminated"), "key")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated by the items."""
    bad = stored(contamination(docs, items).where("contaminated").select(F.col("key").alias("__key")).distinct(), "contaminated")
    return docs.join(small_side(bad, 16), row_key() == F.col("__key"), "left_anti")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of the table; the items' ids are given as a SHA-256 of their list."""
    return contamination(read(spark, data_dir), read(spark, data_dir, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
