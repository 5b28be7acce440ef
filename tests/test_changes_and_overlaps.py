"""What changed between two states of the recommendations, and apps held by the same people: hand-worked cases."""

import datetime as dt
from dataclasses import replace

import pytest

from seatlens import jobs
from seatlens.operators import savings
from seatlens.plans.model import SeatModel
from seatlens.session import use_utc
from seatlens.settings import month_before
from seatlens.sources.raw import known_before
from worked_example import SETTINGS, UTC, raw_tables


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    use_utc(spark)
    folder = tmp_path_factory.mktemp("changes")
    for name, df in raw_tables(spark).items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


SINCE = dt.datetime(2024, 1, 5, 12, tzinfo=UTC)


def test_each_kind_of_change(spark, exports):
    """On 5 January only u1's sign-ins to a1 and a2 of 2 December were known; the others came on the 10th."""
    changes = jobs.recommendation_changes(spark, exports, SETTINGS, SINCE).collect()
    found = {row["recommendation_id"]: tuple(row)[2:] for row in changes}
    assert len(found) == len(changes)
    kind = "reclaim_inactive_user"
    assert found["reclaim_o1_a1_u1"] == (kind, "new", None, 10.0)
    assert found["reclaim_o1_a4_u1"] == (kind, "resolved", 5.0, None)
    assert found["reclaim_o1_a2_u2"] == (kind, "open", 20.0, 20.0)
    assert found["reclaim_o1_a3_u4"] == (kind, "open", None, None)  # no contract, so no price
    assert "reclaim_o1_a2_u1" not in found  # in use all along
    assert found["consolidate_o1_Design"][1] == "new"


def test_changes_add_up_to_both_states(spark, exports):
    changes = jobs.recommendation_changes(spark, exports, SETTINGS, SINCE).collect()
    for as_of, gone in ((SINCE, "new"), (SETTINGS.as_of, "resolved")):
        state = SeatModel(known_before(raw_tables(spark), as_of), replace(SETTINGS, as_of=as_of)).recommendations
        assert {row["recommendation_id"] for row in changes if row["change"] != gone} == {row["recommendation_id"] for row in state.collect()}


def test_month_before():
    assert month_before(dt.datetime(2026, 4, 1)) == dt.datetime(2026, 3, 1)
    assert month_before(dt.datetime(2024, 3, 31, 8)) == dt.datetime(2024, 2, 29, 8)
    assert month_before(dt.datetime(2026, 1, 15)) == dt.datetime(2025, 12, 15)


def test_overlap_of_apps(spark):
    """Three apps of one category; a and b share u1 and u2, b and c share u2 only."""
    seats = spark.createDataFrame(
        [("o", "a", "u1", True), ("o", "a", "u2", True), ("o", "a", "u3", True), ("o", "b", "u1", False), ("o", "b", "u2", True),
         ("o", "c", "u2", True), ("o", "d", "u1", True), ("p", "a", "u1", True)],
        "org_id string, app_id string, user_id string, is_active boolean",
    )
    apps = [("o", "a", "Chat"), ("o", "b", "Chat"), ("o", "b", "Chat"), ("o", "c", "Chat"), ("o", "d", None), ("p", "a", "Chat")]
    contracts = [("o", "a", 4.0, "EUR"), ("o", "b", 3.0, "EUR"), ("o", "c", 1.0, "USD")]
    found = savings.overlapping_apps(
        seats, spark.createDataFrame(apps, "org_id string, app_id string, category string"),
        spark.createDataFrame(contracts, "org_id string, app_id string, price_per_seat double, currency string"),
    )
    assert sorted(tuple(row) for row in found.collect()) == [
        ("o", "a", "b", "Chat", 2, 1, 1.0, 6.0),
        ("o", "a", "c", "Chat", 1, 1, 1.0, None),
        ("o", "b", "c", "Chat", 1, 1, 1.0, None),
    ]
