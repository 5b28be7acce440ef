import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatlens.operators import activity, quality, reports
from seatlens.plans.model import SeatModel
from seatlens.session import use_utc
from worked_example import SETTINGS, raw_tables


@pytest.fixture(scope="module")
def model(spark):
    use_utc(spark)
    return SeatModel(raw_tables(spark), SETTINGS)


def by_app(df):
    return {r["app_id"]: r for r in df.collect()}


def test_overview_matches_hand_worked_values(model):
    rows = by_app(model.app_overview)
    assert {r["assigned_seats"] for r in rows.values()} == {4}
    expected = {
        # app: active, utilization, 12-month spend, monthly mean, cost/active, over-licensed, opportunity
        "a1": (0, 0.0, 400.0, 400.0 / 3, None, True, 40.0),
        "a2": (1, 0.25, 180.0, 90.0, 180.0, True, 60.0),
        "a3": (2, 0.5, None, None, None, False, None),
        "a4": (3, 0.75, None, None, None, False, 5.0),
        "a5": (4, 1.0, None, None, None, False, 0.0),
        "a6": (4, 1.0, 60.0, 30.0, 15.0, False, 0.0),
    }
    for app, (active, util, spend, mean, cost, over, opp) in expected.items():
        r = rows[app]
        assert r["active_seats"] == active, app
        assert r["inactive_seats"] == 4 - active, app
        assert r["utilization_rate"] == pytest.approx(util), app
        assert (r["total_spend_12m"] is None) == (spend is None), app
        if spend is not None:
            assert r["total_spend_12m"] == pytest.approx(spend)
            assert r["avg_monthly_spend_12m"] == pytest.approx(mean)
        assert (r["cost_per_active_seat"] is None) == (cost is None), app
        if cost is not None:
            assert r["cost_per_active_seat"] == pytest.approx(cost)
        assert r["over_licensed_flag"] is over, app
        assert (r["rightsizing_opportunity"] is None) == (opp is None), app
        if opp is not None:
            assert r["rightsizing_opportunity"] == pytest.approx(opp)


def test_activity_boundary_and_inactivity_days(model):
    rows = {(r["app_id"], r["user_id"]): r for r in model.user_app_activity.collect()}
    assert rows[("a1", "u1")]["activity_status"] == "inactive"
    assert rows[("a2", "u1")]["activity_status"] == "active"
    assert rows[("a1", "u1")]["inactivity_days"] == 60
    assert rows[("a2", "u1")]["inactivity_days"] == 60
    assert rows[("a3", "u2")]["usage_minutes"] == 30
    assert rows[("a3", "u2")]["login_events"] == 0


def test_cohort_quartiles(model):
    (row,) = model.cohort_benchmarks.collect()
    assert row["app_count"] == 6 and row["org_count"] == 1
    assert [row["utilization_p25"], row["utilization_p50"], row["utilization_p75"]] == pytest.approx(
        [0.3125, 0.625, 0.9375]
    )
    assert [row["cost_per_active_seat_p25"], row["cost_per_active_seat_p50"], row["cost_per_active_seat_p75"]] == (
        pytest.approx([56.25, 97.5, 138.75])
    )


def test_reclaim_candidates(model):
    rows = model.reclaim_candidates.collect()
    assert len(rows) == 10
    reasons = sorted(r["inactivity_reason"] for r in rows)
    assert reasons.count("inactive") == 1 and reasons.count("never_used") == 9
    a3 = [r for r in rows if r["app_id"] == "a3"]
    assert len(a3) == 2 and all(r["potential_savings"] is None for r in a3)
    assert {r["recommendation_reason"] for r in rows} == {"No activity in last 60 days"}


def test_spend_trend(model):
    rows = model.spend_vs_usage.collect()
    assert len(rows) == 8
    jan = [r for r in rows if r["app_id"] == "a6" and r["month"] == dt.date(2024, 1, 1)][0]
    assert jan["total_amount"] == pytest.approx(40.0)
    assert jan["active_users"] == 5
    assert jan["utilization_rate_month"] == pytest.approx(1.25)
    assert jan["cost_per_active_seat_month"] == pytest.approx(8.0)
    assert jan["efficiency_score"] == pytest.approx(2.0)


def test_recommendations_mart(model):
    rows = model.recommendations.collect()
    kinds = {}
    for r in rows:
        kinds[r["recommendation_type"]] = kinds.get(r["recommendation_type"], 0) + 1
    assert kinds == {
        "reclaim_inactive_user": 10, "right_size_app": 2, "investigate_spend_spike": 1, "consolidate_apps": 1,
    }
    (consolidate,) = [r for r in rows if r["recommendation_type"] == "consolidate_apps"]
    assert consolidate["evidence"] == "Apps: a1, a2"
    assert consolidate["expected_savings"] == pytest.approx(100.0)
    assert consolidate["recommendation_id"] == "consolidate_o1_Design"
    assert {r["created_at"] for r in rows} == {SETTINGS.as_of_utc.replace(tzinfo=None)}
    reclaim_u1 = [r for r in rows if r["recommendation_id"] == "reclaim_o1_a1_u1"][0]
    assert reclaim_u1["evidence"] == "Last activity: 2023-12-02 11:59:59"
    never = [r for r in rows if r["recommendation_id"] == "reclaim_o1_a1_u2"][0]
    assert never["evidence"] == "Last activity: never"


def test_portfolio_kpis(model):
    (row,) = reports.portfolio_kpis(model.app_overview).collect()
    assert row["total_spend"] == pytest.approx(640.0)
    assert row["mean_utilization"] == pytest.approx(3.5 / 6)
    assert row["total_inactive_seats"] == 10
    assert row["total_opportunity"] == pytest.approx(105.0)


def test_empty_selection_kpis(model):
    empty = reports.filter_portfolio(model.app_overview, org_name="nobody")
    (row,) = reports.portfolio_kpis(empty).collect()
    assert row["total_spend"] == 0.0 and row["total_inactive_seats"] == 0 and row["total_opportunity"] == 0.0
    assert row["mean_utilization"] is None


def test_only_monthly_utilization_range_check_fails(model):
    relations = {**model.staged(), **model.intermediates(), **model.marts()}
    report = quality.quality_report(relations)
    failing = report.where(F.col("status") == "fail").collect()
    assert [(r["relation"], r["columns"]) for r in failing] == [("mart_spend_vs_usage", "utilization_rate_month")]
    assert failing[0]["failures"] == 1
    assert report.count() == 130


def test_seat_granted_twice_is_one_seat(model):
    seats = model.seat_assignments.where((F.col("user_id") == "u1") & (F.col("app_id") == "a1")).collect()
    assert len(seats) == 1
    assert seats[0]["first_assigned_at"] < seats[0]["last_assigned_at"]
    assert activity.seat_assignments(model.assignments).count() == 24


def test_dashboard_panels_for_one_category(model):
    from seatlens.plans.build import refresh_dashboard

    board = refresh_dashboard(model.app_overview, model.spend_vs_usage, category="Design")
    (kpi,) = board.kpis.collect()
    assert kpi["total_spend"] == pytest.approx(580.0)
    assert kpi["mean_utilization"] == pytest.approx(0.125)
    assert kpi["total_inactive_seats"] == 7
    assert kpi["total_opportunity"] == pytest.approx(100.0)
    top = board.top_rightsizing.collect()
    assert [(r["rank"], r["app_id"], r["opportunity_text"]) for r in top] == [(1, "a2", "$60"), (2, "a1", "$40")]
    assert {r["bin"]: r["app_count"] for r in board.utilization_histogram.collect()} == {0: 1, 5: 1}
    report = {r["app_id"]: r for r in board.report.collect()}
    assert report["a1"]["utilization_text"] == "0.0%" and report["a2"]["spend_text"] == "$180"
    assert report["a1"]["cost_text"] == "$0"
    assert board.spend_trend.count() == 6
    assert board.utilization_vs_peers.count() == 2
    assert board.utilization_vs_cost.count() == 1


def test_dashboard_rows_hold_every_panel(spark):
    import json
    from collections import Counter

    from compare import data_dir
    from seatlens import jobs

    overview = [r.asDict() for r in jobs.app_overview(spark, data_dir("sf0.001")).collect()]
    for category in (None, "CRM"):
        shown = [r for r in overview if category in (None, r["category"])]
        rows = jobs.refresh_dashboard(spark, data_dir("sf0.001"), category=category).collect()
        panels = Counter(r.panel for r in rows)
        assert panels["report"] == len(shown) and panels["kpis"] == 1 and panels["top_rightsizing"] == min(10, len(shown))
        assert {"utilization_vs_cost", "utilization_histogram", "utilization_vs_peers", "spend_trend"} < set(panels)
        kpis = next(json.loads(r.row) for r in rows if r.panel == "kpis")
        assert kpis["total_inactive_seats"] == sum(r["inactive_seats"] for r in shown)
        if category:
            assert {json.loads(r.row)["category"] for r in rows if r.panel in ("report", "spend_trend")} == {category}
