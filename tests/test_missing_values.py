"""Hand-worked rows where a NULL, a half cent or an unusual size decides the result."""

import datetime as dt

from pyspark.sql import functions as F

from seatlens.functions.expressions import plain_number_text
from seatlens.operators.enrich import contract_terms
from seatlens.operators.reports import renewal_watchlist
from seatlens.settings import Settings


def test_idle_cost_is_unknown_without_seats_or_price(spark):
    end = Settings().as_of_date + dt.timedelta(days=5)
    contracts = spark.createDataFrame(
        [("o", "a", "c1", end, 5, 10.0), ("o", "b", "c2", end, 5, 10.0), ("o", "c", "c3", end, 5, None)],
        "org_id string, app_id string, contract_id string, end_date date, min_seats int, price_per_seat double",
    )
    metrics = spark.createDataFrame(
        [("o", "a", 9, 4, 0.4), ("o", "c", 9, 4, 0.4)],
        "org_id string, app_id string, assigned_seats long, active_seats long, utilization_rate double",
    )
    costs = {r.app_id: r.idle_monthly_cost for r in renewal_watchlist(contracts, metrics, Settings()).collect()}
    assert costs == {"a": 50.0, "b": None, "c": None}


def test_half_cents_round_away_from_zero(spark):
    apps = spark.createDataFrame([("o", "a", "k", 1.65)], "org_id string, app_id string, app_key string, base_price double")
    orgs = spark.createDataFrame([("o", 5000)], "org_id string, employee_count int")
    seats = spark.createDataFrame([("o", "a", "u")], "org_id string, app_id string, user_id string")
    row = contract_terms(seats, apps, orgs, dt.date(2026, 1, 1)).first()
    assert (row.price_per_seat, row.min_seats) == (1.49, 2)


def test_number_text_has_no_exponent_at_any_size(spark):
    values = [0.00001, 0.5, 4150.5, 12345678.125, 1.2e12, -3.0, None]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select(plain_number_text(F.col("v")).alias("t")).collect()
    assert [r.t and float(r.t) for r in rows] == values
    assert [r.t for r in rows][2:] == ["4150.5", "12345678.125", "1200000000000.0", "-3.0", None]
