"""Deterministic rules on small made-up rows, with boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatlens.functions import plain_number_text, size_band, slug
from seatlens.operators import enrich, reports, spend
from seatlens.settings import Settings
from seatlens.session import use_utc


def test_size_band_boundaries(spark):
    counts = [None, -3, 0, 1, 99, 100, 249, 250, 499, 500, 999, 1000, 50000]
    df = spark.createDataFrame([(c,) for c in counts], "n int")
    got = [r[0] for r in df.select(size_band(F.col("n"))).collect()]
    assert got == [None, "1-99", "1-99", "1-99", "1-99", "100-249", "100-249", "250-499", "250-499",
                   "500-999", "500-999", "1000+", "1000+"]


def test_slug_rules(spark):
    # Made-up organisation names.
    names = ["Acme, Inc.", "  Über Data 42 ", "!!!", "A very long organisation name indeed", "ÅÄÖ"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(slug(F.col("n"))).collect()]
    assert got == ["acmeinc", "berdata42", "org", "averylongorgani", "org"]


def test_department_groups_one_per_department(spark):
    orgs = spark.createDataFrame([("o1",), ("o2",)], "org_id string")
    rows = enrich.department_groups(orgs).collect()
    assert len(rows) == 2 * len(enrich.DEPARTMENTS)
    cs = [r for r in rows if r["org_id"] == "o1" and r["department"] == "Customer Support"][0]
    assert cs["group_id"] == "o1_group_customersupport" and cs["group_name"] == "Customer Support Team"


def test_contract_terms_buffer_and_discount(spark):
    use_utc(spark)
    assignments = spark.createDataFrame(
        [("o1", f"s{i}", f"u{i % 20}", "a1", None, "system") for i in range(25)]
        + [("o2", "t1", "v1", "b1", None, "system")],
        "org_id string, assignment_id string, user_id string, app_id string, assigned_at timestamp, assigned_by string",
    )
    apps = spark.createDataFrame(
        [("o1", "a1", "k1", 12.345), ("o2", "b1", "k2", None), ("o3", "c1", "k3", 5.0)],
        "org_id string, app_id string, app_key string, base_price double",
    )
    orgs = spark.createDataFrame([("o1", 1000), ("o2", None)], "org_id string, employee_count int")
    rows = {r["app_id"]: r for r in enrich.contract_terms(assignments, apps, orgs, dt.date(2026, 4, 1)).collect()}
    assert set(rows) == {"a1", "b1"}
    assert rows["a1"]["seats"] == 20 and rows["a1"]["min_seats"] == 23
    assert rows["a1"]["price_per_seat"] == pytest.approx(11.11)
    assert rows["b1"]["min_seats"] == 2 and rows["b1"]["price_per_seat"] is None
    assert rows["a1"]["end_date"] == dt.date(2027, 3, 27)


def test_billing_schedule_bills_at_least_the_commitment(spark):
    use_utc(spark)
    contracts = spark.createDataFrame(
        [("o1", "c1", "a1", "k", dt.date(2025, 1, 1), None, 12, 2.5, 3, "monthly", "EUR")],
        "org_id string, contract_id string, app_id string, app_key string, start_date date, end_date date, "
        "term_months int, price_per_seat double, min_seats int, billing_frequency string, currency string",
    )
    seats = spark.createDataFrame([("o1", "a1", "u1"), ("o1", "a1", "u2")], "org_id string, app_id string, user_id string")
    rows = spend.billing_schedule(contracts, seats, Settings()).collect()
    assert len(rows) == 12
    assert {r["seats_billed"] for r in rows} == {3} and {r["total_amount"] for r in rows} == {7.5}
    assert min(r["invoice_date"] for r in rows) == dt.date(2025, 5, 1)
    assert max(r["invoice_date"] for r in rows) == dt.date(2026, 4, 1)


def test_plain_number_text_never_uses_exponents(spark):
    values = [0.0, 0.25, 200.0, 12345678.5, 0.0005, -3.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(plain_number_text(F.col("x"))).collect()]
    assert got[:4] == ["0.0", "0.25", "200.0", "12345678.5"]
    assert got[4].startswith("0.0005") and "E" not in got[4]
    assert got[5] == "-3.0" and got[6] is None


def test_filter_laws(spark):
    df = spark.createDataFrame(
        [("A", "x", "CRM"), ("A", "y", None), ("B", "x", "crm ")], "org_name string, app_name string, category string"
    )
    assert reports.filter_portfolio(df).count() == 3
    assert reports.filter_portfolio(df, category="CRM").count() == 1
    assert reports.filter_portfolio(df, org_name="A", app_name="x").count() == 1
    assert reports.filter_portfolio(df, org_name="C").count() == 0


def test_top_rightsizing_breaks_ties_by_org_and_app(spark):
    rows = [(f"o{i % 3}", f"a{i}", "n", "app", "c", 1, 0.5, 10.0 if i < 12 else None) for i in range(15)]
    df = spark.createDataFrame(
        rows, "org_id string, app_id string, org_name string, app_name string, category string, "
        "inactive_seats bigint, utilization_rate double, rightsizing_opportunity double",
    )
    top = reports.top_rightsizing(df).collect()
    assert [r["rank"] for r in top] == list(range(1, 11))
    keys = [(r["org_id"], r["app_id"]) for r in top]
    assert keys == sorted(keys)
    assert top[0]["utilization_text"] == "50.0%" and top[0]["opportunity_text"] == "$10"


def test_histogram_puts_full_utilization_in_last_bin(spark):
    df = spark.createDataFrame([(1.0,), (0.999,), (0.0,), (0.05,), (None,)], "utilization_rate double")
    rows = {r["bin"]: r["app_count"] for r in reports.utilization_histogram(df).collect()}
    assert rows == {19: 2, 0: 1, 1: 1}


def test_source_freshness_grades(spark):
    from seatlens.operators.quality import source_freshness
    from seatlens.sources.raw import RAW_SCHEMAS

    use_utc(spark)
    utc = dt.timezone.utc
    as_of = dt.datetime(2026, 4, 1, tzinfo=utc)
    newest = {
        "orgs": as_of - dt.timedelta(days=31),          # warn (30 < age <= 90)
        "dir_users": as_of + dt.timedelta(hours=6),      # in the future: negative age, pass
        "dir_apps": as_of - dt.timedelta(days=91),       # error
        "app_assignments": as_of - dt.timedelta(days=7), # exactly the warn limit: pass
        "login_events": None,                            # empty source: error
        "usage_events": as_of - dt.timedelta(days=3),    # warn
    }
    tables = {}
    for name, schema in RAW_SCHEMAS.items():
        tables[name] = spark.createDataFrame([], schema)
    for name, when in newest.items():
        if when is None:
            continue
        col = {"orgs": "created_at", "dir_users": "created_at", "dir_apps": "enabled_at",
               "app_assignments": "assigned_at", "usage_events": "activity_ts"}[name]
        tables[name] = spark.createDataFrame([(when,)], f"{col} timestamp")
    tables["saas_contracts"] = spark.createDataFrame([(dt.date(2026, 4, 1),)], "start_date date")
    tables["saas_invoices"] = spark.createDataFrame([(dt.date(2026, 2, 1),)], "invoice_date date")
    rows = {r["source"]: r for r in source_freshness(tables, Settings(as_of=as_of)).collect()}
    assert rows["orgs"]["status"] == "warn"
    assert rows["dir_users"]["status"] == "pass" and rows["dir_users"]["age_hours"] == pytest.approx(-6.0)
    assert rows["dir_apps"]["status"] == "error"
    assert rows["app_assignments"]["status"] == "pass" and rows["app_assignments"]["age_hours"] == pytest.approx(168.0)
    assert rows["login_events"]["status"] == "error" and rows["login_events"]["newest"] is None
    assert rows["usage_events"]["status"] == "warn"
    assert rows["saas_contracts"]["status"] == "pass" and rows["saas_contracts"]["age_hours"] == pytest.approx(0.0)
    assert rows["saas_invoices"]["status"] == "error"
