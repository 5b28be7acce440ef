"""Session helpers: every operator reads dates in UTC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; applied only where unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which all date bucketing assumes."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for files that a job writes.

    It is the session's ``spark.checkpoint.dir`` (or the checkpoint folder set on its
    context) and, where neither is set, its warehouse folder.
    """
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the work root; it is removed when the application ends."""
    folder = f"{work_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """df written once as Parquet in a fresh shared folder and read back.

    Several readers then share one computation, and a lost executor costs its own tasks only.
    """
    spark = df.sparkSession
    path = f"{fresh_folder(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
