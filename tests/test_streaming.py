"""Streaming jobs: repeated deliveries across batches count once; a restart resumes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatlens.operators import activity
from seatlens.settings import Settings
from seatlens.session import use_utc
from seatlens.sources.raw import RAW_SCHEMAS
from seatlens.streaming import events as streaming

UTC = dt.timezone.utc


def t(day, hour=9):
    return dt.datetime(2026, 3, day, hour, tzinfo=UTC)


# Made-up event deliveries: l2 arrives twice in different files, l5 is months late.
LOGIN_FILES = [
    [("o1", "l1", "u1", "a1", t(1), "macOS", None), ("o1", "l2", "u2", "a1", t(1, 10), "iOS", "10.0.0.2")],
    [("o1", "l2", "u2", "a1", t(1, 10), "iOS", "10.0.0.2"), ("o1", "l3", "u1", "a1", t(2), None, None)],
    [("o1", "l4", "u3", "a2", t(2), "Linux", None),
     ("o1", "l5", "u1", "a1", dt.datetime(2025, 7, 4, 12, tzinfo=UTC), "macOS", None)],
]
USAGE_FILES = [
    [("o1", "g1", "u1", "a1", t(1, 11), "edit", 30)],
    [("o1", "g1", "u1", "a1", t(1, 11), "edit", 30), ("o1", "g2", "u4", "a1", t(2, 12), "view", None)],
    [("o1", "g3", "u2", "a2", t(2, 13), "view", -5)],
]


def _deliver(spark, rows, table, folder, index):
    df = spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1)
    df.write.mode("append").parquet(folder)


@pytest.fixture()
def dirs(tmp_path):
    return {name: str(tmp_path / name) for name in ("logins", "usage", "work", "table", "ckpt")}


def _all_rows(spark, files, table):
    return spark.createDataFrame([r for f in files for r in f], RAW_SCHEMAS[table])


def test_login_table_drops_repeats_across_batches_and_restarts(spark, dirs):
    use_utc(spark)
    _deliver(spark, LOGIN_FILES[0], "login_events", dirs["logins"], 0)
    streaming.ingest_event_stream(spark, streaming.LOGINS, dirs["logins"], dirs["table"], dirs["ckpt"])
    for i, rows in enumerate(LOGIN_FILES[1:], start=1):
        _deliver(spark, rows, "login_events", dirs["logins"], i)
    streaming.ingest_event_stream(spark, streaming.LOGINS, dirs["logins"], dirs["table"], dirs["ckpt"])
    streaming.ingest_event_stream(spark, streaming.LOGINS, dirs["logins"], dirs["table"], dirs["ckpt"])
    table = streaming.read_event_table(spark, streaming.LOGINS, dirs["table"])
    assert sorted(r["login_id"] for r in table.collect()) == ["l1", "l2", "l3", "l4", "l5"]
    assert table.columns == ["org_id", "login_id", "user_id", "app_id", "login_at", "device", "ip_address"]


def test_replayed_batch_rewrites_only_its_own_rows(spark, dirs):
    use_utc(spark)
    sink = streaming.DeduplicatingAppend(streaming.LOGINS, dirs["table"])
    first = spark.createDataFrame(LOGIN_FILES[0], RAW_SCHEMAS["login_events"])
    second = spark.createDataFrame(LOGIN_FILES[1], RAW_SCHEMAS["login_events"])
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)
    ids = sorted(r["login_id"] for r in streaming.read_event_table(spark, streaming.LOGINS, dirs["table"]).collect())
    assert ids == ["l1", "l2", "l3"]


def test_daily_active_users_stream_equals_batch(spark, dirs):
    use_utc(spark)
    for i in range(2):
        _deliver(spark, LOGIN_FILES[i], "login_events", dirs["logins"], i)
        _deliver(spark, USAGE_FILES[i], "usage_events", dirs["usage"], i)
    streaming.stream_daily_active_users(spark, dirs["logins"], dirs["usage"], dirs["work"])
    _deliver(spark, LOGIN_FILES[2], "login_events", dirs["logins"], 2)
    _deliver(spark, USAGE_FILES[2], "usage_events", dirs["usage"], 2)
    streaming.stream_daily_active_users(spark, dirs["logins"], dirs["usage"], dirs["work"])
    streamed = streaming.read_daily_active_users(spark, dirs["work"])
    logins = _all_rows(spark, LOGIN_FILES, "login_events").withColumnRenamed("login_ts", "login_at")
    usage = _all_rows(spark, USAGE_FILES, "usage_events").withColumnRenamed("activity_ts", "activity_at")
    batch = activity.daily_active_users(logins, usage)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


# Made-up events with missing values and an id that comes again with another user, app or time.
ODD_EVENTS = [
    [("login", "l1", "o1", "a1", "u1", t(1), None), ("login", "l1", "o1", "a1", "u1", t(1), None),
     ("login", "l1", "o1", "a1", "u2", t(1, 12), None), ("login", None, "o1", "a1", "u3", t(1), None),
     ("usage", "l1", "o1", "a1", None, t(1), 5), ("usage", "g1", None, None, "u1", t(1), 5),
     ("login", "l9", "o1", "a1", "u1", None, None)],
    [],
    [("login", "l1", "o1", "a1", "u1", t(1), None), ("login", "l1", "o1", "a2", "u1", t(1), None),
     ("usage", None, None, None, None, t(1), None), ("usage", "g2", "o1", "a1", "u4", t(2), 1)],
]


def _odd_batches(spark):
    schema = "kind string, event_id string, org_id string, app_id string, user_id string, ts timestamp, minutes int"
    return [spark.createDataFrame(rows, schema) for rows in ODD_EVENTS]


def test_odd_events_count_as_distinct_values(spark, dirs):
    use_utc(spark)
    sink = streaming.DailyActiveUsersSink(os.path.join(dirs["work"], "events"), os.path.join(dirs["work"], "daily"))
    for index, batch in enumerate(_odd_batches(spark)):
        sink(batch, index)
    rows = streaming.read_daily_active_users(spark, dirs["work"]).collect()
    first, second = t(1).date(), t(2).date()
    assert {tuple(row) for row in rows} == {
        ("o1", "a1", first, 3, 1, 1), ("o1", "a2", first, 1, 1, 0), (None, None, first, 1, 0, 1), ("o1", "a1", second, 1, 0, 1),
    }
    assert len(rows) == 4


def test_days_are_counted_after_one_shuffle_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(streaming, "EVENTS_PER_TASK", 10)
    events = spark.range(45).selectExpr(
        "'login' AS kind", "cast(id AS string) AS event_id", "cast(id % 2 AS string) AS org_id", "cast(id % 9 AS string) AS app_id",
        "'u1' AS user_id", "date_add(date'2026-03-01', cast(id % 3 AS int)) AS event_day",
    )
    plan = streaming._daily_counts(events)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and ", 5), REPARTITION_BY_NUM" in plan


def test_merged_activity_equals_batch(spark, dirs):
    use_utc(spark)
    settings = Settings(as_of=dt.datetime(2026, 4, 1, tzinfo=UTC))
    users = spark.createDataFrame(
        [("o1", "u1", "A", "B", "a@b.com", "IT", None, "active", False, t(1), None)], RAW_SCHEMAS["dir_users"]
    )
    for i in range(3):
        _deliver(spark, LOGIN_FILES[i], "login_events", dirs["logins"], i)
        _deliver(spark, USAGE_FILES[i], "usage_events", dirs["usage"], i)
        streaming.merge_activity_stream(spark, dirs["logins"], dirs["usage"], dirs["work"])
    merged = streaming.read_merged_activity(spark, dirs["work"], users, settings)
    logins = _all_rows(spark, LOGIN_FILES, "login_events").withColumnRenamed("login_ts", "login_at")
    usage = _all_rows(spark, USAGE_FILES, "usage_events").withColumnRenamed("activity_ts", "activity_at")
    batch = activity.user_app_activity(logins, usage, users, settings)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.select(*merged.columns).collect()))
    u1 = merged.where((F.col("user_id") == "u1") & (F.col("app_id") == "a1")).first()
    assert u1["login_events"] == 3 and u1["usage_minutes"] == 30


def test_replayed_merge_batch_does_not_double_count(spark, dirs):
    use_utc(spark)
    settings = Settings(as_of=dt.datetime(2026, 4, 1, tzinfo=UTC))
    users = spark.createDataFrame([], RAW_SCHEMAS["dir_users"])
    sink = streaming.ActivityMerge(os.path.join(dirs["work"], "events"), os.path.join(dirs["work"], "activity"), buckets=4)
    batches = []
    for i in range(3):
        logins = spark.createDataFrame(LOGIN_FILES[i], RAW_SCHEMAS["login_events"])
        usage = spark.createDataFrame(USAGE_FILES[i], RAW_SCHEMAS["usage_events"])
        batches.append(streaming._tagged_events(logins, usage))
    sink(batches[0], 0)
    sink(batches[1], 1)
    sink(batches[1], 1)
    sink(batches[2], 2)
    sink(batches[2], 2)
    merged = streaming.read_merged_activity(spark, dirs["work"], users, settings)
    u1 = merged.where((F.col("user_id") == "u1") & (F.col("app_id") == "a1")).first()
    assert u1["login_events"] == 3 and u1["usage_events"] == 1 and u1["usage_minutes"] == 30
    assert merged.count() == 5


def test_odd_events_are_merged_once(spark, dirs):
    use_utc(spark)
    sink = streaming.ActivityMerge(os.path.join(dirs["work"], "events"), os.path.join(dirs["work"], "activity"), buckets=4)
    for index, batch in enumerate(_odd_batches(spark)):
        sink(batch, index)
    users = spark.createDataFrame([], RAW_SCHEMAS["dir_users"])
    merged = streaming.read_merged_activity(spark, dirs["work"], users, Settings())
    rows = merged.select("org_id", "app_id", "user_id", "login_events", "usage_events", "usage_minutes").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("o1", "a1", "u1", 2, 0, 0), ("o1", "a1", "u2", 1, 0, 0), ("o1", "a1", "u3", 1, 0, 0), ("o1", "a1", "u4", 0, 1, 1),
        ("o1", "a1", None, 0, 1, 5), (None, None, "u1", 0, 1, 5), (None, None, None, 0, 1, 0),
    ]


def test_only_the_newest_versions_are_read(spark, tmp_path):
    path = str(tmp_path / "bucket=7" / "table")
    for version, buckets in enumerate([[0, 1, 2], [1, 2], [2]]):
        rows = spark.createDataFrame([(f"v{version}", bucket, version) for bucket in buckets], "name string, bucket int, batch_id long")
        rows.write.mode("append").partitionBy("bucket", "batch_id").parquet(path)
    table = spark.read.parquet(path)

    def names(df):
        return {row["bucket"]: row["name"] for row in df.collect()}

    newest = streaming._latest_versions(table)
    assert names(newest) == {0: "v0", 1: "v1", 2: "v2"}
    assert "Join" not in newest._jdf.queryExecution().executedPlan().toString()
    assert names(streaming._latest_versions(table, below=2, buckets=[1, 2])) == {1: "v1", 2: "v1"}
    assert names(streaming._latest_versions(table, below=0)) == {}


def test_a_batch_leaves_one_file_for_each_day(spark, tmp_path):
    rows = spark.range(300).selectExpr("id", "date_add(date'2026-01-01', cast(id % 3 as int)) AS event_day").repartition(5)
    streaming._write_batch(rows, str(tmp_path / "table"), 0)
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == 3


def test_a_batch_shuffles_its_rows_once(spark, dirs, monkeypatch):
    """Copies and earlier events are looked for within the days by which the rows are written."""
    use_utc(spark)
    plans, write = [], streaming._write_days

    def planned(df, path, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path, batch_id)

    monkeypatch.setattr(streaming, "_write_days", planned)
    sink = streaming.DeduplicatingAppend(streaming.LOGINS, dirs["table"])
    for index, rows in enumerate(LOGIN_FILES):
        sink(spark.createDataFrame(rows, RAW_SCHEMAS["login_events"]), index)
    # From the second batch on, the ids of earlier batches are shuffled too.
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1, 2, 2]
    assert streaming.read_event_table(spark, streaming.LOGINS, dirs["table"]).count() == 5
