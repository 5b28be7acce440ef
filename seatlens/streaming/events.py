"""Streaming ingest of the event logs, restart-safe.

Events arrive as files; a file-source stream turns them into micro-batches
and each batch goes through ``foreachBatch``. Every persistent table here is
partitioned by event day and by the micro-batch id that wrote it, and a
batch only ever overwrites its own partitions (dynamic partition
overwrite). A batch replayed after a stop therefore rewrites exactly what it
wrote before, and reads of earlier data filter on ``batch_id < current``,
so the final tables do not depend on where the job stopped.

Repeated deliveries of an event id are exact copies (so a row-level
distinct removes them within a batch) and share the event day, so de-duplication across batches only needs the event-day partitions a
batch touches. The set of touched days is the one small value collected per
batch (it is bounded by the calendar).
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatlens.functions import day_of
from seatlens.operators.activity import OAU, activity_status, inactivity_days
from seatlens.settings import Settings
from seatlens.sources.raw import RAW_SCHEMAS

DAY, BATCH = "event_day", "batch_id"


def event_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A raw event export folder as an unbounded stream, in file arrival order.

    files_per_batch bounds a micro-batch; by default it takes all files that wait.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .options(**limit)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at path, or None before its first batch was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _earlier(spark: SparkSession, path: str, batch_id: int, days: list) -> DataFrame | None:
    """Rows written by earlier batches for the given event days (partition-pruned)."""
    table = _read_if_present(spark, path) if days else None
    if table is None:
        return None
    return table.where((F.col(BATCH) < batch_id) & F.col(DAY).isin(days))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's partitions, each day by one task: otherwise every task leaves a file for every day.

    Only a day too large for one task is split, so that no task has to sort more rows as the table grows.
    """
    _write_days(df.hint("rebalance", DAY), path, batch_id)


def _write_days(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch whose rows are partitioned by day already."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY, BATCH)
        .parquet(path)
    )


def _touched_days(df: DataFrame) -> list:
    return [r[0] for r in df.select(DAY).distinct().collect()]


# --- de-duplicating event tables ----------------------------------------------------

@dataclass(frozen=True)
class EventLog:
    """How one raw log maps onto its event table."""

    table: str
    id_col: str
    ts_col: str
    renamed_ts: str


LOGINS = EventLog("login_events", "login_id", "login_ts", "login_at")
USAGE = EventLog("usage_events", "usage_id", "activity_ts", "activity_at")


class DeduplicatingAppend:
    """foreachBatch sink: append rows whose event id the table does not hold yet."""

    def __init__(self, log: EventLog, table_dir: str):
        self.log = log
        self.table_dir = table_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Rows are shuffled once, by day: copies, the search in earlier batches and the files all keep to one day.
        spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        arrived = batch.withColumn(DAY, day_of(F.col(self.log.ts_col)))
        rows = arrived.repartition(DAY).distinct()
        earlier = _earlier(spark, self.table_dir, batch_id, _touched_days(arrived))
        if earlier is not None:
            known = earlier.select(self.log.id_col, DAY).repartition(DAY)
            rows = rows.join(known, [self.log.id_col, DAY], "left_anti")
        _write_days(rows, self.table_dir, batch_id)


def ingest_event_stream(
    spark: SparkSession, log: EventLog, source_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = None,
) -> None:
    """Stream every file now in ``source_dir`` into the event table, then stop.

    Run it again (same checkpoint) to pick up later files or to finish after
    a stop; progress is in the checkpoint, data in the table.
    """
    query = (
        event_stream(spark, source_dir, log.table, files_per_batch)
        .writeStream.foreachBatch(DeduplicatingAppend(log, table_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_event_table(spark: SparkSession, log: EventLog, table_dir: str) -> DataFrame:
    """The event table: one row per distinct event id, raw columns with the time renamed."""
    cols = [c if c != log.ts_col else f"{c} AS {log.renamed_ts}" for c in RAW_SCHEMAS[log.table].fieldNames()]
    return spark.read.parquet(table_dir).selectExpr(*cols)


# --- daily active users, maintained from both streams ------------------------------

def _tagged_events(logins: DataFrame, usage: DataFrame) -> DataFrame:
    return logins.select(
        F.lit("login").alias("kind"), F.col("login_id").alias("event_id"), *OAU,
        F.col("login_ts").alias("ts"), F.lit(None).cast("int").alias("minutes"),
    ).unionByName(usage.select(
        F.lit("usage").alias("kind"), F.col("usage_id").alias("event_id"), *OAU,
        F.col("activity_ts").alias("ts"), F.col("duration_minutes").alias("minutes"),
    ))


#: Events that one task sorts to count a day; more events are dealt to more tasks, so their memory stays the same.
EVENTS_PER_TASK = 50_000


def _daily_counts(events: DataFrame) -> DataFrame:
    """Distinct users, sign-ins and usage events per app and day, from one shuffle.

    Each event gives two rows, one for its user and one for its own id. They are sorted within the partition of their
    app and day, and the first of equal rows counts. Distinct aggregates would shuffle every id, then the counts, and keep
    all ids of a task in memory.
    """
    app_day = ["org_id", "app_id", DAY]
    tasks = events.count() // EVENTS_PER_TASK + 1
    seen = events.repartition(tasks, *app_day).select(*app_day, F.inline(F.array(
        F.struct(F.lit("user").alias("what"), F.col("user_id").alias("id")),
        F.struct(F.col("kind").alias("what"), F.col("event_id").alias("id")),
    )))
    copies = Window.partitionBy(*app_day, "what", "id").orderBy("id")
    first = seen.withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    return first.groupBy(*app_day).agg(*[
        F.count(F.when(F.col("what") == what, F.col("id"))).alias(name)
        for what, name in (("user", "active_users"), ("login", "login_events"), ("usage", "usage_events"))
    ])


class DailyActiveUsersSink:
    """foreachBatch sink: store the batch's events, then recompute the days it touched.

    Repeated deliveries are stored as they arrive; they count once when their day is counted.
    """

    def __init__(self, events_dir: str, results_dir: str):
        self.events_dir = events_dir
        self.results_dir = results_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(batch.select("kind", "event_id", *OAU, day_of(F.col("ts")).alias(DAY)), self.events_dir, batch_id)
        stored = _read_if_present(spark, self.events_dir)
        days = _touched_days(stored.where(F.col(BATCH) == batch_id)) if stored is not None else []
        if not days:
            return
        daily = _daily_counts(stored.where((F.col(BATCH) <= batch_id) & F.col(DAY).isin(days)))
        (
            daily.hint("rebalance", DAY).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(self.results_dir)
        )


def stream_daily_active_users(
    spark: SparkSession, logins_dir: str, usage_dir: str, work_dir: str, files_per_batch: int | None = None
) -> None:
    """Run the daily-active-users stream over every file now present, then stop."""
    events = _tagged_events(
        event_stream(spark, logins_dir, "login_events", files_per_batch),
        event_stream(spark, usage_dir, "usage_events", files_per_batch),
    )
    query = (
        events.writeStream.foreachBatch(
            DailyActiveUsersSink(os.path.join(work_dir, "events"), os.path.join(work_dir, "daily"))
        )
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_daily_active_users(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(work_dir, "daily")).select(
        "org_id", "app_id", F.col(DAY).alias("day"), "active_users", "login_events", "usage_events"
    )


# --- per-seat activity kept current by merging batches -----------------------------

BUCKET = "bucket"


def _bucket_of(columns: list[str], buckets: int):
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def _latest_versions(table: DataFrame, below: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The newest version of each bucket (optionally of some buckets, written before a batch).

    The names of the table's files tell which versions there are, so that no rows of older ones are read.
    """
    newest: dict[int, int] = {}
    for file in table.inputFiles():
        bucket, version = map(int, re.search(rf"/{BUCKET}=(\d+)/{BATCH}=(\d+)/[^/]*$", file).groups())
        if (below is None or version < below) and (buckets is None or bucket in buckets):
            newest[bucket] = max(version, newest.get(bucket, version))
    current = F.lit(False)
    for version in sorted(set(newest.values())):
        current |= (F.col(BATCH) == version) & F.col(BUCKET).isin([b for b, v in newest.items() if v == version])
    return table.where(current)


class ActivityMerge:
    """foreachBatch sink: upsert per-(org, app, user) activity with the batch's new events.

    New events are those whose id no earlier batch stored. The activity table
    is split into hash buckets of (org, app, user); a batch reads the newest
    version of only the buckets its events touch, merges its per-key totals
    (later times win, counts add) and writes those buckets again as versions
    tagged with its batch id. A replayed batch reads the same earlier
    versions and rewrites the same partitions, so its result does not change.
    """

    def __init__(self, events_dir: str, activity_dir: str, buckets: int = 64):
        self.events_dir = events_dir
        self.activity_dir = activity_dir
        self.buckets = buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.distinct().withColumn(DAY, day_of(F.col("ts"))).persist()
        try:
            days = _touched_days(rows)
            earlier = _earlier(spark, self.events_dir, batch_id, days)
            fresh = rows
            if earlier is not None:
                # Shuffled once more, so that no task sums up events while it still holds the sorted ids; by event, since
                # one user can have a large share of them.
                fresh = rows.join(earlier.select("kind", "event_id", DAY), ["kind", "event_id", DAY], "left_anti").repartition(
                    *OAU, "event_id"
                )
            # Only ids are stored, since later batches look for nothing else.
            _write_batch(rows.select("kind", "event_id", DAY), self.events_dir, batch_id)
            is_login, is_usage = F.col("kind") == "login", F.col("kind") == "usage"
            delta = fresh.groupBy(*OAU).agg(
                F.max(F.when(is_login, F.col("ts"))).alias("d_login"),
                F.max(F.when(is_usage, F.col("ts"))).alias("d_usage"),
                F.count_if(is_login).alias("d_logins"),
                F.count_if(is_usage).alias("d_uses"),
                F.coalesce(F.sum(F.when(is_usage, F.col("minutes"))), F.lit(0)).cast("long").alias("d_minutes"),
            ).withColumn(BUCKET, _bucket_of(OAU, self.buckets)).persist()
            try:
                touched = [r[0] for r in delta.select(BUCKET).distinct().collect()]
                if not touched:
                    return
                state = _read_if_present(spark, self.activity_dir)
                zero = F.lit(0).cast("long")
                if state is None:
                    merged = delta.select(
                        *OAU, F.col("d_login").alias("last_login_at"), F.col("d_usage").alias("last_usage_at"),
                        F.col("d_logins").alias("login_events"), F.col("d_uses").alias("usage_events"),
                        F.col("d_minutes").alias("usage_minutes"), BUCKET,
                    )
                else:
                    previous = _latest_versions(state, below=batch_id, buckets=touched).drop(BATCH)
                    merged = previous.join(delta, [*OAU, BUCKET], "full").select(
                        *OAU,
                        F.greatest("last_login_at", "d_login").alias("last_login_at"),
                        F.greatest("last_usage_at", "d_usage").alias("last_usage_at"),
                        (F.coalesce("login_events", zero) + F.coalesce("d_logins", zero)).alias("login_events"),
                        (F.coalesce("usage_events", zero) + F.coalesce("d_uses", zero)).alias("usage_events"),
                        (F.coalesce("usage_minutes", zero) + F.coalesce("d_minutes", zero)).alias("usage_minutes"),
                        BUCKET,
                    )
                (
                    merged.repartition(BUCKET)
                    .withColumn(BATCH, F.lit(batch_id).cast("long"))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy(BUCKET, BATCH)
                    .parquet(self.activity_dir)
                )
            finally:
                delta.unpersist()
        finally:
            rows.unpersist()


def merge_activity_stream(
    spark: SparkSession, logins_dir: str, usage_dir: str, work_dir: str, files_per_batch: int | None = None
) -> None:
    """Run the activity upsert stream over every file now present, then stop."""
    events = _tagged_events(
        event_stream(spark, logins_dir, "login_events", files_per_batch),
        event_stream(spark, usage_dir, "usage_events", files_per_batch),
    )
    query = (
        events.writeStream.foreachBatch(
            ActivityMerge(os.path.join(work_dir, "events"), os.path.join(work_dir, "activity"))
        )
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_merged_activity(spark: SparkSession, work_dir: str, users: DataFrame, settings: Settings) -> DataFrame:
    """The newest version of every bucket, with directory attributes and status as of the run."""
    current = _latest_versions(spark.read.parquet(os.path.join(work_dir, "activity"))).drop(BATCH, BUCKET)
    directory = users.select(
        "org_id", "user_id", "status", "department", F.col("last_login_at").alias("user_last_login_at")
    )
    last = F.greatest("last_login_at", "last_usage_at")
    return current.join(directory, ["org_id", "user_id"], "left").select(
        *OAU, "status", "department", "last_login_at", "last_usage_at", "user_last_login_at",
        last.alias("last_activity_at"), "login_events", "usage_events", "usage_minutes",
        activity_status(last, settings).alias("activity_status"),
        inactivity_days(last, settings).alias("inactivity_days"),
    )
