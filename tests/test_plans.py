"""Plan shape: no Python evaluation, no Cartesian products, filters reach the scan."""

import contextlib
import io

import pytest

from compare import data_dir
from seatlens import jobs


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    "job",
    [jobs.all_recommendations, jobs.app_overview, jobs.utilization_monthly_history, jobs.cohort_rank_of_app,
     jobs.quality_report, jobs.profile_raw_tables, jobs.department_groups],
    ids=lambda j: j.__name__,
)
def test_no_python_and_no_cartesian_product(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_spend_window_filter_reaches_the_invoice_scan(spark):
    text = plan_text(jobs.trailing_spend(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(invoice_date), GreaterThanOrEqual(invoice_date," in text


def test_activity_scan_reads_only_needed_columns(spark):
    text = plan_text(jobs.app_metrics(spark, data_dir("sf0.001")))
    login_scans = [line for line in text.splitlines() if "login_events.parquet" in line]
    assert login_scans and all("device" not in line and "ip_address" not in line for line in login_scans)


@pytest.mark.parametrize("job,scans", [
    (jobs.spend_trend_extract, 1), (jobs.latest_month_snapshot, 1), (jobs.prior_months_baseline, 1), (jobs.check_expression, 1),
    (jobs.recommend_spend_spike, 1), (jobs.recommend_right_size, 1), (jobs.spend_vs_usage, 2),
], ids=lambda x: getattr(x, "__name__", x))
def test_event_logs_are_scanned_once(spark, job, scans):
    df = job(spark, data_dir("sf0.001"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    for log in ("login_events", "usage_events"):
        assert sum("FileScan" in line and log in line for line in final.splitlines()) <= scans
