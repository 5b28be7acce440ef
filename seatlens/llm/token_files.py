"""Token ids of a corpus as ORC files.

ORC stores the ids with integer run-length encoding in stripes that tasks read in parallel. Its row indexes and a Bloom
filter on doc_id let a reader that asks for some documents skip the rest. Files hold the documents in ascending order of
doc_id. Each row has its place within its file's shard; the shards' lengths, read from a few small columns, give its place in the
whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatlens.llm.tokens import encoder, vocabulary
from seatlens.session import fresh_folder

SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode all documents and write their ids to a new folder.

    docs: doc_id and text; other columns are ignored. end_id follows each document. A NULL text counts as empty. A NULL
    doc_id comes first, and repeated rows are written as often as they occur, one after the other.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_column, shard, start = encoder(tokenizer).encode_column, TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, last, ids, edges in encode_column(batch.column("text"), end_id):
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids.view(np.int32)))
                doc_ids = batch.column("doc_id").slice(first, last - first)
                yield pa.record_batch(
                    [doc_ids, pa.array([shard] * len(doc_ids), pa.int32()), pa.array(start + edges[:-1]), pa.array(np.diff(edges)), lists],
                    ["doc_id", "shard", "shard_start", "n_tokens", "ids"],
                )
                start += int(edges[-1])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encoded, SCHEMA)
    rows.write.option("orc.bloom.filter.columns", "doc_id").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of write_token_files: doc_id, shard, shard_start, n_tokens, ids."""
    return spark.read.schema(SCHEMA).orc(path)


def shard_offsets(files: DataFrame) -> DataFrame:
    """For each shard, the number of ids in the shards before it (one row per shard, so one task adds them up)."""
    lengths = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return lengths.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_offset"))


def id_checksums(files: DataFrame) -> DataFrame:
    """The rows of token files with a checksum (CRC-32 of little-endian 32-bit integers) in place of the ids."""

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch([*batch.columns[:4], pa.array(sums, pa.int64())], [*batch.schema.names[:4], "ids_crc32"])

    return files.mapInArrow(checked, "doc_id long, shard int, shard_start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold for each."""
    path = f"{fresh_folder(spark, 'token-files')}/ids"
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary("word_bpe_49k.json"), end_id=2, path=path)
    files = read_token_files(spark, path)
    rows = id_checksums(files).join(shard_offsets(files), "shard")
    return rows.select("doc_id", (F.col("shard_offset") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
