"""Passages of benchmark items inside training documents, found by a prefix-filtered set join.

Items are cut into windows of consecutive words. A document can hold a window only if it holds every
word of it, so it is enough to look for the window's rarest word: with the words of a window in order of
rarity, this is the prefix that any match must share. Documents are read once; only places of such words,
with the few words around them, meet the windows in a join, which checks position, length and each word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.columns import let
from seatlens.session import written

WINDOW_WORDS = 13
#: Everything in ASCII but digits and a-z separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Cells of the table that says which words may be a rarest one. Where many share a cell, more places are looked up.
CELLS = 1 << 18
#: Windows are broadcast up to this number (about 40 MB); more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000


def split_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased. The first and the last may be empty; NULL has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.split(F.coalesce(lowered, F.lit("")), SEPARATORS)


def word_count(words: Column) -> Column:
    """Number of words that split_words found."""
    size = F.size(words)
    return (size - (F.get(words, F.lit(0)) == "").cast("int") - ((size > 1) & (F.get(words, size - 1) == "")).cast("int")).cast("long")


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: words, the rarest word (rare) and its place in the window, and the items' ids.

    Rarity is the number of times that the items use a word; of equals, the longer word counts as rarer.
    """
    words = F.filter(split_words(F.col("text")), lambda word: word != "")
    texts = items.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0).distinct()
    each = texts.select("item_id", F.xxhash64("words").alias("text_key"), F.posexplode("words").alias("place", "word"))
    uses = each.groupBy("word").agg(F.count("*").alias("uses"))
    ranked = each.join(uses, "word").groupBy("item_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("place", "uses", (-F.length("word")).alias("shortness"), "word"))).alias("words")
    )
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (window_words - 1)))
    windows = ranked.select("item_id", F.explode(F.transform(starts, lambda start: F.slice("words", start, window_words))).alias("window"))
    rarest = F.array_min(F.transform("window", lambda w, i: F.struct(w["uses"], w["shortness"], w["word"].alias("word"), i.alias("place"))))
    return (
        windows.select("item_id", F.col("window.word").alias("window"), rarest.alias("rarest"))
        .groupBy("window", F.col("rarest.word").alias("rare"), F.col("rarest.place").alias("rare_place"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def rare_word_cells(windows: DataFrame) -> Column:
    """A scalar of CELLS bytes; the byte at a word's hash is 1 if the word may be a window's rarest."""
    cells = bytearray(CELLS)
    for row in windows.select(F.pmod(F.xxhash64("rare"), F.lit(CELLS)).alias("cell")).distinct().toLocalIterator():
        cells[row.cell] = 1
    return windows.sparkSession.createDataFrame([(cells,)], "cells binary").scalar()


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document lie inside a window of a benchmark item.

    docs: doc_id and text; items: item_id and text; other columns are ignored. A window is `window_words`
    consecutive words of an item, or all words of a shorter one. Returns doc_id, text_key (xxhash64 of the text),
    n_words, n_hit (words inside any occurrence of a window) and items (sorted ids, as strings, of the items whose
    windows occur). NULL and empty texts have no words. Rows that repeat a doc_id with the same text give one row.
    """
    windows = written(item_windows(items, window_words), "item-windows")
    few = windows.count() <= BROADCAST_WINDOWS
    around = window_words - 1
    cells = F.col("cells")

    def rare_places(words: Column) -> Column:
        """Places of words that may be a window's rarest, with the words around them."""
        is_rare = lambda place: F.substring(cells, F.pmod(F.xxhash64(F.get(words, place)), F.lit(CELLS)).cast("int") + 1, F.lit(1)) == F.lit(b"\1")
        near = lambda place: F.slice(words, F.greatest(place - around, F.lit(0)) + 1, F.lit(2 * around + 1)).alias("near")
        places = F.filter(F.sequence(F.lit(0), F.size(words) - 1), is_rare)
        return F.transform(places, lambda place: F.struct(place.alias("place"), F.get(words, place).alias("rare"), near(place)))

    text = let(split_words(F.col("text")), lambda words: F.struct(word_count(words).alias("n_words"), rare_places(words).alias("places")))
    found = (
        docs.select("doc_id", "text", rare_word_cells(windows).alias("cells"))
        .select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
        .select("doc_id", "text_key", "text.n_words", F.explode_outer("text.places").alias("at"))
    )
    start = F.col("at.place") - F.col("rare_place")
    in_context = start - F.greatest(F.col("at.place") - around, F.lit(0)) + 1
    # slice() refuses a start of 0 or less, so a window that would begin before the text is set aside first.
    same = F.when(start >= 0, F.slice("at.near", F.when(start >= 0, in_context).otherwise(1), F.size("window")) == F.col("window"))
    matched = found.join(F.broadcast(windows) if few else windows, (F.col("at.rare") == F.col("rare")) & same, "left")
    covered = F.flatten(F.collect_set(F.when(F.col("window").isNotNull(), F.sequence(start, start + F.size("window") - 1))))
    return matched.groupBy("doc_id", "text_key", "n_words").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty lies inside a benchmark window."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark table, with a digest of the items found in it."""
    found = find_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )
