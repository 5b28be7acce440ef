"""Approximate results stay inside their stated error, checked against brute force."""

import math

from compare import data_dir
from seatlens import jobs
from seatlens.operators import metrics
from pyspark.sql import functions as F

COHORT = ["industry", "employee_band", "region"]


def _exact_bounds(values, q, slack=0.01):
    values = sorted(values)
    n = len(values)

    def at(p):
        p = min(max(p, 0.0), 1.0)
        pos = p * (n - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, n - 1)
        return values[lo] + (values[hi] - values[lo]) * (pos - lo)

    return at(q - slack), at(q + slack)


def test_cohort_quartiles_within_rank_error(spark):
    model = jobs.model_for(spark, data_dir("odd"))
    approx = metrics.cohort_benchmarks_approx(model.app_metrics, model.orgs).collect()
    exact = metrics.cohort_benchmarks(model.app_metrics, model.orgs)
    assert len(approx) == exact.count()
    rows = model.app_metrics.join(model.orgs.select("org_id", *COHORT), "org_id", "left").collect()
    for a in approx:
        key = tuple(a[c] for c in COHORT)
        group = [r for r in rows if tuple(r[c] for c in COHORT) == key]
        for metric, prefix in (("utilization_rate", "utilization"), ("cost_per_active_seat", "cost_per_active_seat")):
            values = [r[metric] for r in group if r[metric] is not None]
            for q in (25, 50, 75):
                got = a[f"{prefix}_p{q}"]
                if not values:
                    assert got is None
                    continue
                lo, hi = _exact_bounds(values, q / 100)
                assert lo - 1e-9 <= got <= hi + 1e-9, (key, metric, q, got, lo, hi)


def test_monthly_active_users_within_five_percent(spark):
    location = data_dir("odd")
    approx = jobs.monthly_active_users_approx(spark, location)
    exact = jobs.app_monthly_activity(spark, location).select("org_id", "app_id", "month", "active_users")
    joined = approx.join(exact, ["org_id", "app_id", "month"], "full")
    assert joined.where(F.col("active_users").isNull() | F.col("active_users_estimate").isNull()).count() == 0
    off = joined.where(F.abs(F.col("active_users_estimate") - F.col("active_users")) > 0.05 * F.col("active_users"))
    assert off.count() == 0


def test_large_cohort_quartiles_within_rank_error(spark):
    """A cohort of 5,000 made-up apps, beyond the exact range of the sketch grid."""
    import random

    rng = random.Random(7)
    rows = [(f"o{i % 40}", f"a{i}", rng.random(), rng.random() * 500 if i % 9 else None) for i in range(5000)]
    app_metrics = spark.createDataFrame(rows, "org_id string, app_id string, utilization_rate double, cost_per_active_seat double")
    orgs = spark.createDataFrame([(f"o{i}", "Retail", "1000+", "LATAM") for i in range(40)],
                                 "org_id string, industry string, employee_band string, region string")
    (row,) = metrics.cohort_benchmarks_approx(app_metrics, orgs).collect()
    assert row["app_count"] == 5000 and row["org_count"] == 40
    for metric, prefix in (("utilization_rate", "utilization"), ("cost_per_active_seat", "cost_per_active_seat")):
        values = [r[2 if metric == "utilization_rate" else 3] for r in rows]
        values = [v for v in values if v is not None]
        for q in (25, 50, 75):
            lo, hi = _exact_bounds(values, q / 100)
            assert lo <= row[f"{prefix}_p{q}"] <= hi
