"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; run() writes its result as Parquet and hands
it to the next. All stages but the last keep the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.llm import contamination, line_dedup, ngram_join, packing, toxicity
from seatlens.llm.columns import with_possible_match
from seatlens.llm.tokens import vocabulary
from seatlens.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labels table doesn't call toxic."""
    return toxicity.without_toxic(docs, toxicity.learned_model(spark, data_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that appeared before; n_chars follows the text."""
    shorter = line_dedup.drop_repeated_lines(docs).select(*docs.columns)
    return shorter.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its five-word shingles.

    Rows with one doc_id and different texts are different documents; of rows with the same doc_id and text, one is left.
    """
    found = ngram_join.grouped_documents(docs, size=5, percent=80).where("n_shingles > 0")
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("component_key"))
    texts = found.groupBy(F.col("doc_id").alias("found_id"), "text_key").agg(F.bool_and(is_first).alias("is_first"), F.count("*").alias("n_rows"))
    listed = written(texts.where("not is_first or n_rows > 1"), "near-duplicates")
    repeated = written(listed.where("is_first"), "repeated-rows")
    keyed = with_possible_match(docs.withColumn("text_key", F.xxhash64("text")), listed, "text_key")
    possible = keyed.where("possible_match")
    same_text = lambda keys: possible["doc_id"].eqNullSafe(keys["found_id"]) & (possible["text_key"] == keys["text_key"])
    once = possible.join(repeated, same_text(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    others = possible.join(listed, same_text(listed), "left_anti")
    return keyed.where("not possible_match").unionByName(others).unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    found = contamination.find_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    bad = found.where(contamination.is_contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("doc_id").alias("bad_id"), "text_key")
    return docs.join(bad, docs["doc_id"].eqNullSafe(F.col("bad_id")) & (F.xxhash64(docs["text"]) == F.col("text_key")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of what is left, in sequences of 2048."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
