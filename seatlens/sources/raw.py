"""The nine raw exports and how to bind them.

Each export is one table: a company directory (orgs, users, groups, apps,
seat grants), two event logs (sign-ins, in-app usage) and two billing tables
(contract versions, invoices).
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in cols])


# Raw column layout of each export, in file order.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "orgs": _schema(
        ("org_id", S), ("org_name", S), ("industry", S), ("employee_count", I),
        ("employee_band", S), ("region", S), ("created_at", TS),
    ),
    "dir_users": _schema(
        ("org_id", S), ("user_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("department", S), ("title", S), ("status", S), ("is_admin", B),
        ("created_at", TS), ("last_login_at", TS),
    ),
    "dir_groups": _schema(("org_id", S), ("group_id", S), ("group_name", S), ("department", S)),
    "dir_apps": _schema(
        ("org_id", S), ("app_id", S), ("app_key", S), ("app_name", S), ("category", S),
        ("vendor", S), ("enabled_at", TS), ("base_price", D), ("target_departments", S),
        ("core", B), ("core_app", B),
    ),
    "app_assignments": _schema(
        ("org_id", S), ("assignment_id", S), ("user_id", S), ("app_id", S),
        ("assigned_at", TS), ("assigned_by", S),
    ),
    "login_events": _schema(
        ("org_id", S), ("login_id", S), ("user_id", S), ("app_id", S), ("login_ts", TS),
        ("device", S), ("ip_address", S),
    ),
    "usage_events": _schema(
        ("org_id", S), ("usage_id", S), ("user_id", S), ("app_id", S), ("activity_ts", TS),
        ("activity_type", S), ("duration_minutes", I),
    ),
    "saas_contracts": _schema(
        ("org_id", S), ("contract_id", S), ("app_id", S), ("app_key", S), ("start_date", DT),
        ("end_date", DT), ("term_months", I), ("price_per_seat", D), ("min_seats", I),
        ("billing_frequency", S), ("currency", S),
    ),
    "saas_invoices": _schema(
        ("org_id", S), ("invoice_id", S), ("contract_id", S), ("app_id", S),
        ("invoice_date", DT), ("seats_billed", I), ("total_amount", D), ("currency", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


@dataclass(frozen=True)
class RawTables:
    """The nine raw exports as DataFrames, bound by name."""

    orgs: DataFrame
    dir_users: DataFrame
    dir_groups: DataFrame
    dir_apps: DataFrame
    app_assignments: DataFrame
    login_events: DataFrame
    usage_events: DataFrame
    saas_contracts: DataFrame
    saas_invoices: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(location, f"{name}.{fmt}")


def load_raw_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One raw export stored as ``{location}/{name}.parquet``, columns in file order.

    The known schema is passed to the reader, so binding a table costs no
    footer reads on the driver; the scan still reads only the columns and row
    groups a query needs.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(location, name))


class LazyRawTables:
    """The nine raw exports under one folder, each bound on first use."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._bound: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._bound:
            self._bound[name] = load_raw_table(self._spark, self._location, name)
        return self._bound[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def items(self):
        return [(name, self[name]) for name in RAW_TABLES]


def load_raw_tables(spark: SparkSession, location: str) -> LazyRawTables:
    """Bind the nine raw exports under ``location``; each is bound when first used."""
    return LazyRawTables(spark, location)


def known_before(raw: RawTables | LazyRawTables, instant: dt.datetime) -> RawTables:
    """The exports as they were at an earlier instant: seat grants, events and invoices from then on are left out.

    Tenants, accounts, apps and contracts keep no history and are taken as stored.
    """
    tables = dict(raw.items())
    until = F.lit(instant).cast("timestamp")
    first_later_day = (instant + dt.timedelta(days=1) - dt.timedelta.resolution).date()
    for name, column in (("app_assignments", "assigned_at"), ("login_events", "login_ts"), ("usage_events", "activity_ts")):
        tables[name] = tables[name].where(F.col(column) < until)
    tables["saas_invoices"] = tables["saas_invoices"].where(F.col("invoice_date") < F.lit(first_later_day))
    return RawTables(**tables)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table beside the nine exports (plans, exchange rates, status changes), as stored."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def from_catalog(spark: SparkSession, namespace: str = "raw") -> RawTables:
    """Bind the nine raw tables registered in a catalog namespace."""
    return RawTables(**{name: spark.table(f"{namespace}.{name}") for name in RAW_TABLES})
