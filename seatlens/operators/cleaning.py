"""Splitting the raw tables into rows that pass the declared checks, repeated rows and rejected rows.

Rejection passes down the references: a parent table is cleaned before the tables that refer to it, and a row whose
parent was rejected is rejected too. Marts built from the accepted rows therefore rest on whole, unique records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from seatlens.operators.quality import RAW_IDS, references_of, unmatched_references
from seatlens.session import written
from seatlens.settings import Settings
from seatlens.sources.raw import RAW_SCHEMAS, RAW_TABLES, LazyRawTables, RawTables


def with_failed_checks(table: DataFrame, name: str, accepted: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """A raw table with failed_checks, the declared reference and status checks that each row fails.

    accepted: the accepted rows of the parent tables. The keys without a parent are found first, in one pass, and then
    marked on the rows; where they are few, Spark broadcasts them.
    """
    failures = []
    if name == "dir_users":
        failures.append(F.when(~F.col("status").isin(*settings.account_states), F.lit("accepted_values (status)")))
    if references := references_of(name, accepted):
        unmatched = written(unmatched_references(table, references), f"unmatched-{name}")
        for column, _, _ in references:
            keys = unmatched.where(F.col("column_name") == column).select(F.col("value").alias(f"_no_{column}"))
            table = table.join(keys, F.col(column) == F.col(f"_no_{column}"), "left")
            failures.append(F.when(F.col(f"_no_{column}").isNotNull(), F.lit(f"relationship ({column})")))
    checks = F.array_compact(F.array(*failures)) if failures else F.array().cast("array<string>")
    return table.withColumn("failed_checks", checks).drop(*[f"_no_{column}" for column, _, _ in references])


def one_row_per_id(table: DataFrame, key: str) -> DataFrame:
    """The rejected rows, and of the others one row per id (the least by its columns); NULL ids are never the same.

    table: with failed_checks. Copies shrink before the shuffle, so an id of any number of copies is no hot key.
    """
    single = F.col(key).isNull() | (F.size("failed_checks") > 0)
    rest = [name for name in table.columns if name != key]
    rows = table.groupBy(key, F.when(single, F.monotonically_increasing_id()).alias("_single")).agg(F.min(F.struct(*rest)).alias("_row"))
    return rows.select(key, "_row.*").select(*table.columns)


def clean_raw_tables(raw: RawTables | LazyRawTables, folder: str, settings: Settings | None = None) -> DataFrame:
    """Write accepted and rejected rows of every raw table under a folder and count them.

    Rejected: the account status isn't an accepted one, or a reference has no equal key among the parent table's accepted
    rows (NULL passes). Repeated: further rows with an accepted row's id; they are not written. Accepted rows are
    unchanged. Returns table_name, rows_read, rows_accepted, rows_repeated and rows_rejected, for empty tables too.
    """
    settings, accepted, counts = settings or Settings(), {}, []
    for name in RAW_TABLES:  # parents come before the tables that refer to them
        table, path = raw[name], os.path.join(folder, name)
        rows = one_row_per_id(with_failed_checks(table, name, accepted, settings), RAW_IDS[name])
        rows.withColumn("rejected", F.size("failed_checks") > 0).write.mode("overwrite").partitionBy("rejected").parquet(path)
        accepted[name] = accepted_rows(table.sparkSession, folder, name)
        n_read, n_accepted, n_rejected = table.count(), accepted[name].count(), rejected_rows(table.sparkSession, folder, name).count()
        counts.append((name, n_read, n_accepted, n_read - n_accepted - n_rejected, n_rejected))
    names = ["rows_read", "rows_accepted", "rows_repeated", "rows_rejected"]
    return table.sparkSession.createDataFrame(counts, "table_name string, " + ", ".join(f"{name} bigint" for name in names))


def _cleaned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    columns = StructType([*RAW_SCHEMAS[name], StructField("failed_checks", ArrayType(StringType())), StructField("rejected", BooleanType())])
    return spark.read.schema(columns).parquet(os.path.join(folder, name))


def accepted_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The accepted rows of one raw table that clean_raw_tables wrote."""
    return _cleaned(spark, folder, name).where("not rejected").drop("failed_checks", "rejected")


def accepted_tables(spark: SparkSession, folder: str) -> RawTables:
    """The accepted rows of all raw tables, as the input of a model."""
    return RawTables(**{name: accepted_rows(spark, folder, name) for name in RAW_TABLES})


def rejected_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The rejected rows of one raw table with the checks that each failed."""
    return _cleaned(spark, folder, name).where("rejected").drop("rejected")
