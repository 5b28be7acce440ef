"""Staging: give each raw export fixed column names, order and types.

Staging keeps every row as it is: nothing is trimmed, re-cased, de-duplicated
or filtered, so data-quality checks downstream still see the raw defects.
Casts are strict; text integers go through a decimal so `12.0` and `2.7`
read as numbers instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _cast(df: DataFrame, name: str, target: T.DataType) -> Column:
    source = df.schema[name].dataType
    col = F.col(name)
    if source == target:
        return col
    if isinstance(target, T.IntegerType) and isinstance(source, T.StringType):
        return F.round(col.cast("decimal(38,6)")).cast("int")
    if isinstance(target, T.IntegerType) and isinstance(source, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.round(col).cast("int")
    if isinstance(target, T.BooleanType) and isinstance(source, T.StringType):
        return F.lower(F.trim(col)).cast("boolean")
    return col.cast(target)


def _stage(df: DataFrame, columns: list[tuple[str, str, T.DataType]]) -> DataFrame:
    """Select (source column, output name, type) triples in order."""
    return df.select(*[_cast(df, src, kind).alias(out) for src, out, kind in columns])


def _same(*cols: tuple[str, T.DataType]) -> list[tuple[str, str, T.DataType]]:
    return [(name, name, kind) for name, kind in cols]


def stage_orgs(orgs: DataFrame) -> DataFrame:
    """Tenants: org_id, org_name, industry, employee_count, employee_band, region, created_at."""
    return _stage(orgs, _same(
        ("org_id", S), ("org_name", S), ("industry", S), ("employee_count", I),
        ("employee_band", S), ("region", S), ("created_at", TS),
    ))


def stage_users(users: DataFrame) -> DataFrame:
    """Directory accounts, with is_admin as a boolean and both times as timestamps."""
    return _stage(users, _same(
        ("org_id", S), ("user_id", S), ("first_name", S), ("last_name", S), ("email", S),
        ("department", S), ("title", S), ("status", S), ("is_admin", B),
        ("created_at", TS), ("last_login_at", TS),
    ))


def stage_groups(groups: DataFrame) -> DataFrame:
    """Directory groups: four text columns."""
    return _stage(groups, _same(("org_id", S), ("group_id", S), ("group_name", S), ("department", S)))


def stage_apps(apps: DataFrame) -> DataFrame:
    """Org app instances; core flags become is_core / is_core_app, list text last."""
    return _stage(apps, [
        ("org_id", "org_id", S), ("app_id", "app_id", S), ("app_key", "app_key", S),
        ("app_name", "app_name", S), ("category", "category", S), ("vendor", "vendor", S),
        ("enabled_at", "enabled_at", TS), ("base_price", "base_price", D),
        ("core", "is_core", B), ("core_app", "is_core_app", B),
        ("target_departments", "target_departments", S),
    ])


def stage_assignments(assignments: DataFrame) -> DataFrame:
    """Seat grants; repeated grants of one seat all stay."""
    return _stage(assignments, _same(
        ("org_id", S), ("assignment_id", S), ("user_id", S), ("app_id", S),
        ("assigned_at", TS), ("assigned_by", S),
    ))


def stage_logins(logins: DataFrame) -> DataFrame:
    """Sign-in log with login_ts renamed login_at; exact copies stay."""
    return _stage(logins, [
        ("org_id", "org_id", S), ("login_id", "login_id", S), ("user_id", "user_id", S),
        ("app_id", "app_id", S), ("login_ts", "login_at", TS), ("device", "device", S),
        ("ip_address", "ip_address", S),
    ])


def stage_usage(usage: DataFrame) -> DataFrame:
    """Usage log with activity_ts renamed activity_at; odd durations stay."""
    return _stage(usage, [
        ("org_id", "org_id", S), ("usage_id", "usage_id", S), ("user_id", "user_id", S),
        ("app_id", "app_id", S), ("activity_ts", "activity_at", TS),
        ("activity_type", "activity_type", S), ("duration_minutes", "duration_minutes", I),
    ])


def stage_contracts(contracts: DataFrame) -> DataFrame:
    """Contract versions with dates, integer terms and a double seat price."""
    return _stage(contracts, _same(
        ("org_id", S), ("contract_id", S), ("app_id", S), ("app_key", S), ("start_date", DT),
        ("end_date", DT), ("term_months", I), ("price_per_seat", D), ("min_seats", I),
        ("billing_frequency", S), ("currency", S),
    ))


def stage_invoices(invoices: DataFrame) -> DataFrame:
    """Vendor invoices with a date, integer seats and a double amount."""
    return _stage(invoices, _same(
        ("org_id", S), ("invoice_id", S), ("contract_id", S), ("app_id", S),
        ("invoice_date", DT), ("seats_billed", I), ("total_amount", D), ("currency", S),
    ))


STAGERS = {
    "orgs": ("stg_orgs", stage_orgs),
    "dir_users": ("stg_users", stage_users),
    "dir_groups": ("stg_groups", stage_groups),
    "dir_apps": ("stg_apps", stage_apps),
    "app_assignments": ("stg_assignments", stage_assignments),
    "login_events": ("stg_logins", stage_logins),
    "usage_events": ("stg_usage", stage_usage),
    "saas_contracts": ("stg_contracts", stage_contracts),
    "saas_invoices": ("stg_invoices", stage_invoices),
}


STAGE_ORGS_SQL = "SELECT org_id, org_name, industry, employee_count, employee_band, region, created_at FROM orgs"
STAGE_USERS_SQL = (
    "SELECT org_id, user_id, first_name, last_name, email, department, title, status, is_admin, "
    "created_at, last_login_at FROM dir_users"
)
STAGE_GROUPS_SQL = "SELECT org_id, group_id, group_name, department FROM dir_groups"
STAGE_APPS_SQL = (
    "SELECT org_id, app_id, app_key, app_name, category, vendor, enabled_at, base_price, "
    "core AS is_core, core_app AS is_core_app, target_departments FROM dir_apps"
)
STAGE_ASSIGNMENTS_SQL = "SELECT org_id, assignment_id, user_id, app_id, assigned_at, assigned_by FROM app_assignments"
STAGE_LOGINS_SQL = (
    "SELECT org_id, login_id, user_id, app_id, login_ts AS login_at, device, ip_address FROM login_events"
)
STAGE_USAGE_SQL = (
    "SELECT org_id, usage_id, user_id, app_id, activity_ts AS activity_at, activity_type, duration_minutes "
    "FROM usage_events"
)
STAGE_CONTRACTS_SQL = (
    "SELECT org_id, contract_id, app_id, app_key, start_date, end_date, term_months, price_per_seat, "
    "min_seats, billing_frequency, currency FROM saas_contracts"
)
STAGE_INVOICES_SQL = (
    "SELECT org_id, invoice_id, contract_id, app_id, invoice_date, seats_billed, total_amount, currency "
    "FROM saas_invoices"
)
