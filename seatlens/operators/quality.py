"""Data-quality checks as table operators, and the report that runs all declared checks.

Single checks return the offending rows or keys (empty means pass). The
report evaluates every declared check of a relation in as few passes as
possible: all row-level checks of one relation share one aggregation, key
checks are keyed aggregations, and relationship checks aggregate the child
keys before an anti-join, so each scan and shuffle is done once per need.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions import as_utc_timestamp_literal
from seatlens.operators import oracle
from seatlens.operators.metrics import SPEND_VS_USAGE_SQL
from seatlens.settings import Settings


# --- single checks -----------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in two or more rows, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Column combinations occurring in two or more rows (NULL parts group like values)."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose non-NULL value is outside the list (exact comparison)."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Non-NULL child values with no equal parent key, with the child rows holding each.

    The child is reduced to (value, rows) before the anti-join, so a skewed
    child key costs one partial aggregate, not a skewed join.
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(key).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(keys, "value", "left_anti")


def unmatched_references(child: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """check_relationship for several references of one table, given as (column, parent, key): column_name, value, rows.

    The reference columns are stacked, so the child is read once and shrinks to its distinct keys before the anti-join.
    """
    columns = [F.struct(F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")) for column, _, _ in references]
    values = (
        child.select(F.inline(F.array(*columns))).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = _union([parent.select(F.lit(column).alias("column_name"), F.col(key).cast("string").alias("value")) for column, parent, key in references])
    return values.join(keys, ["column_name", "value"], "left_anti")


def check_expression(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where the predicate is false (NULL passes)."""
    return df.where(~F.coalesce(predicate, F.lit(True)))


# --- declared checks on the raw exports ---------------------------------------

# Not-null checks on raw columns, per table.
RAW_NOT_NULL = {
    "orgs": ["org_id"],
    "dir_users": ["user_id", "org_id"],
    "dir_groups": ["group_id", "org_id"],
    "dir_apps": ["app_id", "org_id"],
    "app_assignments": ["assignment_id", "org_id", "user_id", "app_id"],
    "login_events": ["login_id", "org_id", "user_id", "app_id"],
    "usage_events": ["usage_id", "activity_ts", "org_id", "user_id", "app_id"],
    "saas_contracts": ["contract_id", "org_id", "app_id"],
    "saas_invoices": ["invoice_id", "org_id", "contract_id", "app_id"],
}

# The id column of each raw table, checked for uniqueness.
RAW_IDS = {
    "orgs": "org_id", "dir_users": "user_id", "dir_groups": "group_id", "dir_apps": "app_id",
    "app_assignments": "assignment_id", "login_events": "login_id", "usage_events": "usage_id",
    "saas_contracts": "contract_id", "saas_invoices": "invoice_id",
}

# Declared relationships: (child table, child column, parent table, parent key).
RAW_RELATIONSHIPS = [
    ("dir_users", "org_id", "orgs", "org_id"),
    ("dir_groups", "org_id", "orgs", "org_id"),
    ("dir_apps", "org_id", "orgs", "org_id"),
    ("app_assignments", "org_id", "orgs", "org_id"),
    ("app_assignments", "user_id", "dir_users", "user_id"),
    ("app_assignments", "app_id", "dir_apps", "app_id"),
    ("login_events", "org_id", "orgs", "org_id"),
    ("login_events", "user_id", "dir_users", "user_id"),
    ("login_events", "app_id", "dir_apps", "app_id"),
    ("usage_events", "org_id", "orgs", "org_id"),
    ("usage_events", "user_id", "dir_users", "user_id"),
    ("usage_events", "app_id", "dir_apps", "app_id"),
    ("saas_contracts", "org_id", "orgs", "org_id"),
    ("saas_contracts", "app_id", "dir_apps", "app_id"),
    ("saas_invoices", "org_id", "orgs", "org_id"),
    ("saas_invoices", "contract_id", "saas_contracts", "contract_id"),
    ("saas_invoices", "app_id", "dir_apps", "app_id"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def raw_not_null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared (table, column): NULL row count and pass/fail."""
    parts = []
    for table, columns in RAW_NOT_NULL.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        parts.append(
            counts.select(F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns
            ])).alias("r")).select(F.lit(table).alias("table_name"), "r.column_name", "r.failures")
        )
    return _union(parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def raw_unique_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Every repeated non-NULL id value of each raw table, with its occurrences."""
    return _union([
        check_unique(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(c).cast("string").alias("value"), "occurrences",
        )
        for t, c in RAW_IDS.items()
    ])


def raw_relationship_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Child key values without a parent row, for every declared relationship."""
    return _union([
        unmatched_references(tables[child], references_of(child, tables)).select(
            F.lit(child).alias("child_table"), F.col("column_name").alias("child_column"), "value", "rows",
        )
        for child in dict.fromkeys(child for child, _, _, _ in RAW_RELATIONSHIPS)
    ])


def references_of(child: str, tables: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str]]:
    """The declared references of a raw table, as unmatched_references takes them."""
    return [(column, tables[parent], key) for table, column, parent, key in RAW_RELATIONSHIPS if table == child]


def account_status_report(users: DataFrame, settings: Settings) -> DataFrame:
    """Accounts whose status is not one of the accepted states."""
    return check_accepted_values(users, "status", list(settings.account_states)).select(
        "org_id", "user_id", "status"
    )


def repeated_seat_grants(assignments: DataFrame) -> DataFrame:
    """(org, app, user) granted more than once."""
    return check_unique_combination(assignments, ["org_id", "app_id", "user_id"])


def monthly_utilization_out_of_range(trend: DataFrame) -> DataFrame:
    """Spend-trend rows whose monthly utilization is outside [0, 1]."""
    return check_expression(trend, F.col("utilization_rate_month").between(0, 1)).select(
        "org_id", "app_id", "month", "utilization_rate_month"
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS failures, "
    f"CASE WHEN count(*) FILTER (WHERE {c} IS NULL) = 0 THEN 'pass' ELSE 'fail' END AS status FROM {t}"
    for t, cols in RAW_NOT_NULL.items() for c in cols
)
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in RAW_IDS.items()
)
CHECK_RELATIONSHIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ch}' AS child_table, '{col}' AS child_column, CAST(x.{col} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {ch} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} = x.{col}) "
    f"GROUP BY x.{col}"
    for ch, col, p, k in RAW_RELATIONSHIPS
)
CHECK_ACCEPTED_VALUES_SQL = """
SELECT org_id, user_id, status FROM dir_users
WHERE status IS NOT NULL AND status NOT IN ('active', 'suspended', 'deprovisioned')
"""
CHECK_UNIQUE_COMBINATION_SQL = """
SELECT org_id, app_id, user_id, count(*) AS occurrences FROM app_assignments
GROUP BY org_id, app_id, user_id HAVING count(*) > 1
"""
CHECK_EXPRESSION_SQL = oracle.with_ctes(
    {"t": SPEND_VS_USAGE_SQL},
    """
SELECT org_id, app_id, month, utilization_rate_month FROM t
WHERE NOT coalesce(utilization_rate_month BETWEEN 0 AND 1, true)
""",
)


# --- profiling and freshness ----------------------------------------------------

def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and, per column, NULL count and exact distinct count, in one aggregation."""
    columns = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    stats = df.agg(*aggs)
    return stats.select(F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
            F.col(f"_d{i}").alias("distinct_count"),
        )
        for i, c in enumerate(columns)
    ])).alias("p"), "_rows").select(
        F.lit(table_name).alias("table_name"), "p.column_name",
        F.col("_rows").alias("row_count"), "p.null_count", "p.distinct_count",
    )


def table_summary(df: DataFrame, table_name: str, key: str, date_col: str | None = None) -> DataFrame:
    """One row per table: rows, distinct and NULL keys, and the range of a date or time column.

    A single aggregation; the distinct key count is exact.
    """
    date = F.col(date_col) if date_col else F.lit(None).cast("timestamp")
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.min(date).cast("timestamp").alias("first_at"),
        F.max(date).cast("timestamp").alias("last_at"),
    ).select(F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "*")


def raw_table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """table_summary of each raw export: its id column and its freshness time column."""
    times = {rule.source: rule.column for rule in FRESHNESS_RULES}
    return _union([table_summary(tables[t], t, key, times.get(t)) for t, key in RAW_IDS.items()])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([profile_table(df, name) for name, df in tables.items()])


@dataclass(frozen=True)
class FreshnessRule:
    source: str
    column: str
    warn_after_days: int
    error_after_days: int


# Freshness limits per raw source: newest-value column, warn and error age in days.
FRESHNESS_RULES = (
    FreshnessRule("orgs", "created_at", 30, 90),
    FreshnessRule("dir_users", "created_at", 14, 30),
    FreshnessRule("dir_apps", "enabled_at", 30, 90),
    FreshnessRule("app_assignments", "assigned_at", 7, 30),
    FreshnessRule("login_events", "login_ts", 2, 7),
    FreshnessRule("usage_events", "activity_ts", 2, 7),
    FreshnessRule("saas_contracts", "start_date", 30, 90),
    FreshnessRule("saas_invoices", "invoice_date", 7, 30),
)


def source_freshness(tables: dict[str, DataFrame], settings: Settings) -> DataFrame:
    """Age of each source's newest value against its warn and error limits."""
    as_of = as_utc_timestamp_literal(settings.as_of_utc)
    parts = []
    for rule in FRESHNESS_RULES:
        newest = tables[rule.source].agg(F.max(F.col(rule.column).cast("timestamp")).alias("newest"))
        age = (F.unix_micros(as_of) - F.unix_micros(F.col("newest"))) / F.lit(3_600_000_000.0)
        parts.append(newest.select(
            F.lit(rule.source).alias("source"), F.lit(rule.column).alias("column_name"), "newest",
            age.alias("age_hours"),
            F.lit(rule.warn_after_days).alias("warn_after_days"),
            F.lit(rule.error_after_days).alias("error_after_days"),
        ))
    return _union(parts).withColumn(
        "status",
        F.when(F.col("newest").isNull(), F.lit("error"))
        .when(F.col("age_hours") > F.col("error_after_days") * 24, F.lit("error"))
        .when(F.col("age_hours") > F.col("warn_after_days") * 24, F.lit("warn"))
        .otherwise(F.lit("pass")),
    )


def _raw_table_summary_sql() -> str:
    times = {rule.source: rule.column for rule in FRESHNESS_RULES}
    parts = []
    for table, key in RAW_IDS.items():
        col = times.get(table)
        time_expr = f"CAST({col} AS TIMESTAMPTZ)" if col else "CAST(NULL AS TIMESTAMPTZ)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count, "
            f"count(DISTINCT {key}) AS distinct_keys, count(*) FILTER (WHERE {key} IS NULL) AS null_keys, "
            f"min({time_expr}) AS first_at, max({time_expr}) AS last_at FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


SOURCE_FRESHNESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT source, column_name, newest, age_hours, warn_after_days, error_after_days,
  CASE WHEN newest IS NULL THEN 'error' WHEN age_hours > error_after_days * 24 THEN 'error'
       WHEN age_hours > warn_after_days * 24 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT '{r.source}' AS source, '{r.column}' AS column_name, max(CAST({r.column} AS TIMESTAMPTZ)) AS newest,
        epoch_us({oracle.AS_OF} - max(CAST({r.column} AS TIMESTAMPTZ))) / 3600000000.0 AS age_hours,
        {r.warn_after_days} AS warn_after_days, {r.error_after_days} AS error_after_days FROM {r.source})"""
    for r in FRESHNESS_RULES
)


# --- the declared checks of the whole model -------------------------------------

@dataclass(frozen=True)
class Check:
    """One declared check: kind is not_null, unique, accepted_values, relationship,
    expression or unique_combination."""

    relation: str
    kind: str
    columns: tuple[str, ...]
    values: tuple = ()
    expression: str = ""
    parent: str = ""
    parent_key: str = ""


def _nn(rel, *cols):
    return [Check(rel, "not_null", (c,)) for c in cols]


def _expr(rel, rule, *cols):
    return [Check(rel, "expression", (c,), expression=rule) for c in cols]


def _rel(rel, col, parent, key):
    return Check(rel, "relationship", (col,), parent=parent, parent_key=key)


def _staging_checks() -> list[Check]:
    out = []
    for stg, key in [
        ("stg_orgs", "org_id"), ("stg_users", "user_id"), ("stg_groups", "group_id"),
        ("stg_apps", "app_id"), ("stg_assignments", "assignment_id"), ("stg_logins", "login_id"),
        ("stg_usage", "usage_id"), ("stg_contracts", "contract_id"), ("stg_invoices", "invoice_id"),
    ]:
        out += [Check(stg, "not_null", (key,)), Check(stg, "unique", (key,))]
    out += _nn("stg_usage", "activity_at")
    for stg in ("stg_users", "stg_groups", "stg_apps", "stg_assignments", "stg_logins", "stg_usage",
                "stg_contracts", "stg_invoices"):
        out += _nn(stg, "org_id")
        out.append(_rel(stg, "org_id", "stg_orgs", "org_id"))
    for stg in ("stg_assignments", "stg_logins", "stg_usage"):
        out += _nn(stg, "user_id", "app_id")
        out += [_rel(stg, "user_id", "stg_users", "user_id"), _rel(stg, "app_id", "stg_apps", "app_id")]
    out += _nn("stg_contracts", "app_id") + [_rel("stg_contracts", "app_id", "stg_apps", "app_id")]
    out += _nn("stg_invoices", "contract_id", "app_id") + [
        _rel("stg_invoices", "contract_id", "stg_contracts", "contract_id"),
        _rel("stg_invoices", "app_id", "stg_apps", "app_id"),
    ]
    out.append(Check("stg_users", "accepted_values", ("status",), values=("active", "suspended", "deprovisioned")))
    return out


def _model_checks() -> list[Check]:
    ge0, unit = ">= 0", "between 0 and 1"
    oau, oa, oam = ("org_id", "app_id", "user_id"), ("org_id", "app_id"), ("org_id", "app_id", "month")
    out: list[Check] = []
    out += [Check("int_app_assignments", "unique_combination", oau)] + _nn("int_app_assignments", *oau)
    out += [Check("int_user_app_activity", "unique_combination", oau)] + _nn("int_user_app_activity", *oau)
    out += [Check("int_user_app_activity", "accepted_values", ("activity_status",), values=("active", "inactive"))]
    out += [Check("int_app_contracts_latest", "unique_combination", oa)]
    out += _nn("int_app_contracts_latest", "org_id", "app_id", "contract_id")
    out += [Check("int_app_spend_monthly", "unique_combination", oam)] + _nn("int_app_spend_monthly", *oam)
    out += _expr("int_app_spend_monthly", ge0, "total_amount", "seats_billed")
    out += [Check("int_app_spend_12m", "unique_combination", oa)] + _nn("int_app_spend_12m", *oa)
    out += _expr("int_app_spend_12m", ge0, "total_spend_12m", "avg_monthly_spend_12m", "avg_seats_billed_12m")
    out += [Check("int_app_monthly_activity", "unique_combination", oam)] + _nn("int_app_monthly_activity", *oam)
    out += _expr("int_app_monthly_activity", ge0, "active_users", "login_events", "usage_events", "usage_minutes")
    out += [Check("int_app_metrics", "unique_combination", oa)] + _nn("int_app_metrics", *oa)
    out += _expr("int_app_metrics", unit, "utilization_rate")
    out += _expr("int_app_metrics", ge0, "cost_per_active_seat", "assigned_seats", "active_seats",
                 "inactive_seats", "total_spend_12m")
    cohort = ("industry", "employee_band", "region")
    out += [Check("mart_benchmarks", "unique_combination", cohort)] + _nn("mart_benchmarks", *cohort)
    out += [Check("mart_app_overview", "unique_combination", oa)] + _nn("mart_app_overview", *oa)
    out += _expr("mart_app_overview", unit, "utilization_rate")
    out += _expr("mart_app_overview", ge0, "assigned_seats", "active_seats", "inactive_seats",
                 "total_spend_12m", "avg_monthly_spend_12m", "cost_per_active_seat", "rightsizing_opportunity")
    out += [Check("mart_app_overview", "accepted_values", ("over_licensed_flag",), values=(True, False))]
    out += [Check("mart_user_reclaim_candidates", "unique_combination", oau)]
    out += _nn("mart_user_reclaim_candidates", *oau)
    out += [Check("mart_user_reclaim_candidates", "accepted_values", ("recommendation_action",), values=("reclaim_seat",))]
    out += [Check("mart_spend_vs_usage", "unique_combination", oam)] + _nn("mart_spend_vs_usage", *oam)
    out += _expr("mart_spend_vs_usage", ge0, "total_amount", "active_users")
    out += _expr("mart_spend_vs_usage", unit, "utilization_rate_month")
    out += _expr("mart_spend_vs_usage", ge0, "cost_per_active_seat_month")
    out += [Check("mart_recommendations", "unique_combination", ("org_id", "recommendation_id"))]
    out += _nn("mart_recommendations", "org_id", "recommendation_id")
    out += [Check("mart_recommendations", "accepted_values", ("recommendation_type",), values=(
        "reclaim_inactive_user", "right_size_app", "investigate_spend_spike", "consolidate_apps"))]
    out += _expr("mart_recommendations", ge0, "expected_savings")
    return out


DECLARED_CHECKS: tuple[Check, ...] = tuple(_staging_checks() + _model_checks())


def _row_predicate(check: Check) -> Column:
    """True on a failing row."""
    col = F.col(check.columns[0])
    if check.kind == "not_null":
        return col.isNull()
    if check.kind == "accepted_values":
        return col.isNotNull() & ~col.isin(list(check.values))
    if check.kind == "expression":
        if check.expression == ">= 0":
            return F.coalesce(col < 0, F.lit(False))
        if check.expression == "between 0 and 1":
            return F.coalesce(~col.between(0, 1), F.lit(False))
    raise ValueError(f"not a row-level check: {check}")


def _check_label(check: Check) -> str:
    if check.kind == "expression":
        return f"expression_is_true ({check.expression})"
    if check.kind == "relationship":
        return f"relationships ({check.parent}.{check.parent_key})"
    if check.kind == "accepted_values":
        return f"accepted_values ({', '.join(str(v) for v in check.values)})"
    return check.kind


def quality_report(relations: dict[str, DataFrame], checks: tuple[Check, ...] = DECLARED_CHECKS) -> DataFrame:
    """Run every declared check; one row per check with its failures and status.

    failures counts failing rows (not_null, accepted_values, expression,
    relationship) or repeated keys (unique, unique_combination).
    """
    parts = []
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        by_relation.setdefault(check.relation, []).append(check)
    for relation, rel_checks in by_relation.items():
        df = relations[relation]
        row_checks = [c for c in rel_checks if c.kind in ("not_null", "accepted_values", "expression")]
        if row_checks:
            counts = df.agg(*[F.count_if(_row_predicate(c)).alias(f"_c{i}") for i, c in enumerate(row_checks)])
            parts.append(counts.select(F.explode(F.array(*[
                F.struct(
                    F.lit(relation).alias("relation"), F.lit(_check_label(c)).alias("check_name"),
                    F.lit(", ".join(c.columns)).alias("columns"), F.col(f"_c{i}").cast("long").alias("failures"),
                )
                for i, c in enumerate(row_checks)
            ])).alias("r")).select("r.*"))
        for c in rel_checks:
            if c.kind in ("unique", "unique_combination"):
                bad = (check_unique(df, c.columns[0]) if c.kind == "unique"
                       else check_unique_combination(df, list(c.columns)))
                failures = bad.agg(F.count(F.lit(1)).cast("long").alias("failures"))
            else:
                continue
            parts.append(failures.select(
                F.lit(relation).alias("relation"), F.lit(_check_label(c)).alias("check_name"),
                F.lit(", ".join(c.columns)).alias("columns"), "failures",
            ))
        if references := [c for c in rel_checks if c.kind == "relationship"]:
            bad = unmatched_references(df, [(c.columns[0], relations[c.parent], c.parent_key) for c in references])
            sums = [F.coalesce(F.sum(F.when(F.col("column_name") == c.columns[0], F.col("rows"))), F.lit(0)) for c in references]
            parts.append(bad.agg(*[rows.cast("long").alias(f"_c{i}") for i, rows in enumerate(sums)]).select(F.inline(F.array(*[
                F.struct(
                    F.lit(relation).alias("relation"), F.lit(_check_label(c)).alias("check_name"),
                    F.lit(c.columns[0]).alias("columns"), F.col(f"_c{i}").alias("failures"),
                )
                for i, c in enumerate(references)
            ]))))
    return _union(parts).withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )


def _profile_sql() -> str:
    from seatlens.sources.raw import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for col in schema.fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
                f"count(*) FILTER (WHERE {col} IS NULL) AS null_count, count(DISTINCT {col}) AS distinct_count "
                f"FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_TABLES_SQL = _profile_sql()


RAW_TABLE_SUMMARY_SQL = _raw_table_summary_sql()
