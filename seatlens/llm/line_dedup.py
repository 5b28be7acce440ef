"""Removal of runs of lines that appeared before, found by winnowing.

Every window of a few consecutive lines selects the smallest of its line hashes as a fingerprint. Equal windows select
equal fingerprints, so a repeated run of at least one window is sure to share one. Only fingerprints that occur
more than once are followed up: from each, the match is extended to both sides by comparing the windows around it, and
a window that also begins earlier in the corpus is deleted. A long line counts as a run by itself, and so do one or two
lines with as many words as a passage has at least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm.columns import let, with_possible_match
from seatlens.session import written

RUN_LINES = 3
LONG_LINE_CHARS = 200
PASSAGE_WORDS = 50


def _fingerprints(docs: DataFrame, run_lines: int, long_line_chars: int, passage_words: int) -> DataFrame:
    """A row for each fingerprint: its hashes and the runs around it (line numbers and two hashes of their content)."""
    words = lambda text: F.regexp_count(text, F.lit(r"[^ \t\x0B\f\r]+"))
    line = lambda text, i: F.struct(
        i.alias("i"), F.xxhash64(F.trim(text)).alias("h"), F.hash(F.trim(text)).alias("g"), (F.length(text) >= long_line_chars).alias("long"), (F.trim(text) != "").alias("full"), words(text).alias("words")
    )
    lines = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["full"])
    content = lambda lines: F.struct(lines["i"].alias("lines"), F.xxhash64(lines["h"]).alias("h"), F.hash(lines["g"]).alias("g"))

    def marks(lines: Column) -> Column:
        last = F.size(lines) - (run_lines - 1)
        run = lambda start: F.slice(lines, start, run_lines)
        smallest = lambda start: F.array_min(F.transform(run(start), lambda x, i: F.struct(x["h"].alias("h"), x["g"].alias("g"), (i + start).alias("at"))))
        around = lambda at: F.transform(F.sequence(F.greatest(F.lit(1), at - (run_lines - 1)), F.least(at, last)), lambda start: content(run(start)))
        minima = F.transform(F.filter(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda start: start <= last), smallest)
        # Windows with the same smallest line follow each other.
        selected = let(minima, lambda all: F.filter(all, lambda x, i: (i == 0) | (F.get(all, i - 1)["at"] != x["at"])))
        in_runs = F.transform(selected, lambda x: F.struct(x["h"].alias("h"), x["g"].alias("g"), around(x["at"]).alias("runs")))
        alone = F.transform(F.filter(lines, lambda x: x["long"] | (x["words"] >= passage_words)), lambda x: F.struct(x["h"].alias("h"), x["g"].alias("g"), F.array(content(F.array(x))).alias("runs")))
        wordy = F.filter(F.sequence(F.lit(1), F.greatest(F.size(lines), F.lit(1))), lambda start: F.get(lines, start - 1)["words"] + F.get(lines, start)["words"] >= passage_words)
        pairs = F.transform(F.transform(wordy, lambda start: content(F.slice(lines, start, 2))), lambda x: F.struct(x["h"].alias("h"), x["g"].alias("g"), F.array(x).alias("runs")))
        return F.concat(in_runs, alone, pairs)

    marked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(let(lines, marks)).alias("mark"))
    return marked.select("doc_id", "text_key", "mark.*")


def repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_chars: int = LONG_LINE_CHARS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Numbers (from 0) of the lines to delete, for each document that has any: doc_id, text_key, repeated."""
    marks = written(_fingerprints(docs, run_lines, long_line_chars, passage_words), "line-marks")
    shared = marks.groupBy("h", "g").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    runs = marks.join(shared, ["h", "g"]).select("doc_id", "text_key", F.explode("runs").alias("run")).select("doc_id", "text_key", "run.*")
    place = F.struct("doc_id", "text_key", F.get("lines", F.lit(0)).alias("line"))
    first = runs.groupBy("h", "g").agg(F.min(place).alias("first"))
    later = runs.join(first, ["h", "g"]).where(place > F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_set("lines"))).alias("repeated"))


def drop_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES, long_line_chars: int = LONG_LINE_CHARS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """docs without the lines of runs that appeared before.

    docs: doc_id, text and any other columns, which stay as they are. A run is `run_lines` or more consecutive
    lines, one line of `long_line_chars` or more characters, or one or two consecutive lines that hold `passage_words`
    or more words together; lines are compared without blanks at their ends, and blank lines are skipped over and kept. Of equal runs, the one with the smallest doc_id and line stays (a NULL
    doc_id comes first; of different texts with one doc_id, one is picked by a hash). Adds n_lines and n_removed (both 0 for a NULL text, which stays NULL), in place of columns of
    these names. Rows that repeat a doc_id with the same text are one document and are all treated alike.
    """
    found = repeated_lines(docs, run_lines, long_line_chars, passage_words)
    gone = written(found.select(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_gone_key"), F.col("repeated").alias("_repeated")), "repeated-lines")
    # Most texts have no repeated line; they stay where they are instead of going through the join.
    keyed = with_possible_match(docs.withColumn("_text_key", F.xxhash64("text")), gone.select(F.col("_gone_key").alias("_text_key")), "_text_key")
    possible, whole = keyed.where("possible_match"), keyed.where("not possible_match")
    joined = possible.join(gone, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_key") == F.col("_gone_key")), "left").drop("_doc_id", "_gone_key")
    marked = joined.unionByName(whole.withColumn("_repeated", F.lit(None).cast("array<int>")))
    kept = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
    shorter = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(kept(lines), lambda i: F.get(lines, i)), "\n"))
    return (
        marked.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_repeated"), F.lit(0)).cast("long"))
        .withColumn("text", F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(shorter))
        .drop("_text_key", "_repeated", "possible_match")
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its repeated runs of lines removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
