"""Column helpers of the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bits of the map of keys in with_possible_match(): 4 MB.
MAP_BITS = 1 << 25


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once for each row, however often body uses it, inside lambdas too."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def small_batches(spark: SparkSession) -> None:
    """Let texts pass to Python workers in batches of at most 2 MB.

    Several copies of a batch exist at once on both sides, so with Spark's default of 64 MB two tasks of long texts take
    hundreds of megabytes beside the heap. A value that the session sets itself stays.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key) == "67108864b":
        spark.conf.set(key, "2m")


def with_possible_match(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """rows with possible_match: false only where no row of others has the same key (a column of hashes).

    Rows with long texts can so be left out of a join that few of them have a match in. The keys of others are kept as a
    map of bits of a fixed size; the more there are, the more rows without a match pass.
    """
    place = F.pmod(F.col(key), F.lit(MAP_BITS)) + 1
    bits = others.groupBy(F.bitmap_bucket_number(place).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.call_function("getbit", byte, (position % 8).cast("int")) == 1, F.lit(False))
    joined = rows.join(F.broadcast(bits), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
    return joined.withColumn("possible_match", is_set).drop("_bucket", "_bits")
