"""Laws that hold for any input, checked on the odd tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from seatlens import jobs
from seatlens.plans.model import SeatModel
from seatlens.settings import Settings
from seatlens.sources.raw import RawTables, load_raw_tables


@pytest.fixture(scope="module")
def model(spark):
    return jobs.model_for(spark, data_dir("odd"))


def test_active_plus_inactive_is_assigned(model):
    bad = model.app_metrics.where(F.col("active_seats") + F.col("inactive_seats") != F.col("assigned_seats"))
    assert bad.count() == 0


def test_reclaim_rows_equal_inactive_seats(model):
    total = model.app_metrics.agg(F.sum("inactive_seats")).first()[0]
    assert model.reclaim_candidates.count() == total


def test_quartiles_are_ordered(model):
    bad = model.cohort_benchmarks.where(
        (F.col("utilization_p25") > F.col("utilization_p50")) | (F.col("utilization_p50") > F.col("utilization_p75"))
        | (F.col("cost_per_active_seat_p25") > F.col("cost_per_active_seat_p50"))
        | (F.col("cost_per_active_seat_p50") > F.col("cost_per_active_seat_p75"))
    )
    assert bad.count() == 0


def test_longer_window_never_lowers_utilization(spark, model):
    wider = SeatModel(model.raw, Settings(active_days=120))
    joined = model.app_metrics.alias("a").join(wider.app_metrics.alias("b"), ["org_id", "app_id"])
    assert joined.where(F.col("b.utilization_rate") < F.col("a.utilization_rate")).count() == 0


def test_repartitioning_inputs_changes_nothing(spark):
    raw = load_raw_tables(spark, data_dir("odd"))
    shuffled = RawTables(**{name: df.repartition(7) for name, df in raw.items()})
    a = sorted(SeatModel(raw).app_overview.collect(), key=lambda r: (r["org_id"], r["app_id"]))
    b = sorted(SeatModel(shuffled).app_overview.collect(), key=lambda r: (r["org_id"], r["app_id"]))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            # Double sums depend on summation order; everything else must be equal.
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert u == v


def test_histogram_counts_every_app(model):
    from seatlens.operators import reports

    hist = reports.utilization_histogram(model.app_overview)
    assert hist.agg(F.sum("app_count")).first()[0] == model.app_overview.where(
        F.col("utilization_rate").isNotNull()
    ).count()
    assert hist.agg(F.max("bin")).first()[0] <= 19


def test_repeated_event_ids_count_once(spark, model):
    logins = model.logins
    doubled = logins.unionByName(logins)
    from seatlens.operators import activity

    once = activity.user_app_activity(logins, model.usage, model.users, model.settings).collect()
    twice = activity.user_app_activity(doubled, model.usage, model.users, model.settings).collect()
    assert sorted(once, key=str) == sorted(twice, key=str)


def test_snapshots_are_month_starts():
    from seatlens.operators.activity import snapshot_instants

    snaps = snapshot_instants(Settings())
    assert [s.date() for s in snaps] == [
        dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1),
        dt.date(2026, 2, 1), dt.date(2026, 3, 1), dt.date(2026, 4, 1),
    ]


def test_published_views_query_by_name(spark, model):
    names = model.publish_views()
    assert len(names) == 21
    assert spark.sql("SELECT count(*) FROM mart_app_overview").first()[0] == model.app_overview.count()


def test_table_summary_against_brute_force(spark, model):
    from seatlens.operators.quality import table_summary

    logins = model.raw.login_events
    (row,) = table_summary(logins, "login_events", "login_id", "login_ts").collect()
    rows = logins.select("login_id", "login_ts").collect()
    assert row["row_count"] == len(rows)
    assert row["distinct_keys"] == len({r[0] for r in rows if r[0] is not None})
    assert row["null_keys"] == sum(r[0] is None for r in rows)
    assert row["first_at"] == min(r[1] for r in rows) and row["last_at"] == max(r[1] for r in rows)
