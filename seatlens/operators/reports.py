"""Reports over the marts: dashboard extracts, filters, KPIs, charts and roll-ups.

All inputs here are marts with one row per app, seat or recommendation, so
each report is a projection or a keyed aggregation with map-side partial
aggregation; only final, small results are meant to reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions import money_text, month_of, percent_text, safe_divide
from seatlens.operators import oracle
from seatlens.operators.activity import SEAT_ASSIGNMENTS_SQL, USER_APP_ACTIVITY_SQL
from seatlens.operators.metrics import (
    APP_METRICS_SQL,
    APP_OVERVIEW_SQL,
    RECLAIM_CANDIDATES_SQL,
    SPEND_VS_USAGE_SQL,
)
from seatlens.operators.recommendations import RECOMMENDATIONS_SQL
from seatlens.operators.spend import LATEST_CONTRACTS_SQL, MONTHLY_SPEND_SQL, TRAILING_SPEND_SQL
from seatlens.settings import Settings

OA = ["org_id", "app_id"]

OVERVIEW_EXTRACT_COLUMNS = [
    "org_id", "org_name", "industry", "employee_band", "region", "app_id", "app_name", "category",
    "vendor", "assigned_seats", "active_seats", "inactive_seats", "utilization_rate",
    "total_spend_12m", "avg_monthly_spend_12m", "cost_per_active_seat", "cohort_utilization_p25",
    "rightsizing_opportunity", "over_licensed_flag",
]
SPEND_TREND_EXTRACT_COLUMNS = [
    "month", "org_id", "org_name", "app_id", "app_name", "category", "total_amount", "active_users",
]


def _cols(columns: list[str]) -> str:
    return ", ".join(columns)


def overview_extract(overview: DataFrame) -> DataFrame:
    """The nineteen overview columns the dashboard reads."""
    return overview.select(*OVERVIEW_EXTRACT_COLUMNS)


OVERVIEW_EXTRACT_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL}, f"SELECT {_cols(OVERVIEW_EXTRACT_COLUMNS)} FROM o"
)


def spend_trend_extract(trend: DataFrame) -> DataFrame:
    """Month, names, spend and active users of the spend trend."""
    return trend.select(*SPEND_TREND_EXTRACT_COLUMNS)


SPEND_TREND_EXTRACT_SQL = oracle.with_ctes(
    {"t": SPEND_VS_USAGE_SQL}, f"SELECT {_cols(SPEND_TREND_EXTRACT_COLUMNS)} FROM t"
)


def filter_portfolio(
    df: DataFrame, org_name: str | None = None, app_name: str | None = None, category: str | None = None
) -> DataFrame:
    """Rows equal to every filter that is set (exact text; NULL never matches)."""
    for column, value in (("org_name", org_name), ("app_name", app_name), ("category", category)):
        if value is not None:
            df = df.where(F.col(column) == F.lit(value))
    return df


FILTER_PORTFOLIO_CRM_SQL = oracle.with_ctes({"o": APP_OVERVIEW_SQL}, "SELECT * FROM o WHERE category = 'CRM'")


def utilization_vs_cost(overview: DataFrame) -> DataFrame:
    """Chart data: utilization against cost per active seat, sized by spend."""
    return overview.dropna(
        subset=["utilization_rate", "cost_per_active_seat", "total_spend_12m", "category"]
    ).select(
        "org_id", "org_name", "app_id", "app_name", "category", "utilization_rate",
        "cost_per_active_seat", "total_spend_12m",
    )


UTILIZATION_VS_COST_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT org_id, org_name, app_id, app_name, category, utilization_rate, cost_per_active_seat, total_spend_12m
FROM o WHERE utilization_rate IS NOT NULL AND cost_per_active_seat IS NOT NULL
  AND total_spend_12m IS NOT NULL AND category IS NOT NULL
""",
)


def utilization_vs_peers(overview: DataFrame) -> DataFrame:
    """Chart data: utilization beside the cohort p25, sized by spend, flagged when over-licensed."""
    return overview.dropna(
        subset=["utilization_rate", "cohort_utilization_p25", "total_spend_12m"]
    ).select(
        "org_id", "org_name", "app_id", "app_name", "utilization_rate", "cohort_utilization_p25",
        "total_spend_12m", "over_licensed_flag",
    )


UTILIZATION_VS_PEERS_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT org_id, org_name, app_id, app_name, utilization_rate, cohort_utilization_p25, total_spend_12m,
       over_licensed_flag
FROM o WHERE utilization_rate IS NOT NULL AND cohort_utilization_p25 IS NOT NULL AND total_spend_12m IS NOT NULL
""",
)


def overview_report(overview: DataFrame) -> DataFrame:
    """Readable overview: utilization as `12.5%`, money as `$1,234` (NULL shows `$0`)."""
    return overview.select(
        "org_id", "app_id", "org_name", "app_name", "category", "assigned_seats", "active_seats",
        "inactive_seats",
        percent_text(F.col("utilization_rate")).alias("utilization_text"),
        money_text(F.col("total_spend_12m")).alias("spend_text"),
        money_text(F.col("cost_per_active_seat")).alias("cost_text"),
        "over_licensed_flag",
    )


def portfolio_kpis(overview: DataFrame) -> DataFrame:
    """One row: total trailing spend, mean utilization (of ratios), inactive seats, opportunity."""
    return overview.agg(
        F.coalesce(F.sum("total_spend_12m"), F.lit(0.0)).alias("total_spend"),
        F.avg("utilization_rate").alias("mean_utilization"),
        F.coalesce(F.sum("inactive_seats"), F.lit(0)).cast("long").alias("total_inactive_seats"),
        F.coalesce(F.sum("rightsizing_opportunity"), F.lit(0.0)).alias("total_opportunity"),
    )


PORTFOLIO_KPIS_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT coalesce(sum(total_spend_12m), 0.0) AS total_spend, avg(utilization_rate) AS mean_utilization,
       CAST(coalesce(sum(inactive_seats), 0) AS BIGINT) AS total_inactive_seats,
       coalesce(sum(rightsizing_opportunity), 0.0) AS total_opportunity
FROM o
""",
)


def utilization_histogram(overview: DataFrame, bins: int = 20) -> DataFrame:
    """Apps per equal-width utilization bin on [0, 1]; exactly 1.0 falls in the last bin."""
    bin_expr = F.least(F.floor(F.col("utilization_rate") * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    return (
        overview.where(F.col("utilization_rate").isNotNull())
        .groupBy(bin_expr.alias("bin"))
        .agg(F.count(F.lit(1)).alias("app_count"))
        .select(
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_start"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_end"),
            "app_count",
        )
    )


UTILIZATION_HISTOGRAM_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT CAST(least(floor(utilization_rate * 20.0), 19) AS INTEGER) AS bin,
       least(floor(utilization_rate * 20.0), 19) / 20.0 AS bin_start,
       (least(floor(utilization_rate * 20.0), 19) + 1) / 20.0 AS bin_end,
       count(*) AS app_count
FROM o WHERE utilization_rate IS NOT NULL
GROUP BY 1, 2, 3
""",
)


def filter_options(overview: DataFrame) -> DataFrame:
    """Distinct non-NULL org names, app names and categories as (dimension, value), sorted."""
    stacked = overview.select(
        F.explode(F.array(
            F.struct(F.lit("org_name").alias("dimension"), F.col("org_name").alias("value")),
            F.struct(F.lit("app_name").alias("dimension"), F.col("app_name").alias("value")),
            F.struct(F.lit("category").alias("dimension"), F.col("category").alias("value")),
        )).alias("o")
    ).select("o.dimension", "o.value")
    return stacked.where(F.col("value").isNotNull()).distinct().orderBy("dimension", "value")


FILTER_OPTIONS_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT DISTINCT 'org_name' AS dimension, org_name AS value FROM o WHERE org_name IS NOT NULL
UNION SELECT DISTINCT 'app_name', app_name FROM o WHERE app_name IS NOT NULL
UNION SELECT DISTINCT 'category', category FROM o WHERE category IS NOT NULL
""",
)


def top_rightsizing(overview: DataFrame, k: int = 10) -> DataFrame:
    """The k largest right-sizing opportunities (ties by org, app), ranked, with display text.

    Planned as a top-k (TakeOrderedAndProject): each partition keeps k rows.
    """
    top = (
        overview.where(F.col("rightsizing_opportunity").isNotNull())
        .orderBy(F.col("rightsizing_opportunity").desc(), "org_id", "app_id")
        .limit(k)
    )
    rank = F.row_number().over(
        Window.orderBy(F.col("rightsizing_opportunity").desc(), "org_id", "app_id")
    )
    return top.select(
        rank.cast("int").alias("rank"), "org_id", "app_id", "org_name", "app_name", "category",
        "inactive_seats", "utilization_rate", "rightsizing_opportunity",
        percent_text(F.col("utilization_rate")).alias("utilization_text"),
        money_text(F.col("rightsizing_opportunity")).alias("opportunity_text"),
    )


def preview_rows(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The n rows with the smallest key, in key order."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


PREVIEW_DIR_USERS_SQL = "SELECT * FROM dir_users ORDER BY user_id LIMIT 20"


def org_peer_comparison(overview: DataFrame) -> DataFrame:
    """Per tenant: mean and seat-weighted utilization, cohort median, over-licensed apps."""
    return overview.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("apps"),
        F.avg("utilization_rate").alias("mean_utilization"),
        safe_divide(F.sum("active_seats"), F.sum("assigned_seats")).alias("weighted_utilization"),
        F.avg("cohort_utilization_p50").alias("mean_cohort_p50"),
        F.count_if(F.col("over_licensed_flag")).alias("over_licensed_apps"),
        F.coalesce(F.sum("rightsizing_opportunity"), F.lit(0.0)).alias("total_opportunity"),
    )


ORG_PEER_COMPARISON_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT org_id, count(*) AS apps, avg(utilization_rate) AS mean_utilization,
       sum(active_seats) / nullif(sum(assigned_seats), 0) AS weighted_utilization,
       avg(cohort_utilization_p50) AS mean_cohort_p50,
       count(*) FILTER (WHERE over_licensed_flag) AS over_licensed_apps,
       coalesce(sum(rightsizing_opportunity), 0.0) AS total_opportunity
FROM o GROUP BY org_id
""",
)


def reclaim_savings_by_org(candidates: DataFrame) -> DataFrame:
    """Per tenant: reclaimable and never-used seats, priced seats and monthly saving."""
    return candidates.groupBy("org_id").agg(
        F.count(F.lit(1)).alias("reclaimable_seats"),
        F.count_if(F.col("inactivity_reason") == "never_used").alias("never_used_seats"),
        F.count("potential_savings").alias("priced_seats"),
        F.coalesce(F.sum("potential_savings"), F.lit(0.0)).alias("monthly_savings"),
    )


RECLAIM_SAVINGS_BY_ORG_SQL = oracle.with_ctes(
    {"c": RECLAIM_CANDIDATES_SQL},
    """
SELECT org_id, count(*) AS reclaimable_seats,
       count(*) FILTER (WHERE inactivity_reason = 'never_used') AS never_used_seats,
       count(potential_savings) AS priced_seats,
       coalesce(sum(potential_savings), 0.0) AS monthly_savings
FROM c GROUP BY org_id
""",
)


def savings_by_recommendation_type(recs: DataFrame) -> DataFrame:
    """Per tenant and rule type: count and summed saving (types are never added together)."""
    return recs.groupBy("org_id", "recommendation_type").agg(
        F.count(F.lit(1)).alias("recommendations"),
        F.sum("expected_savings").alias("expected_savings"),
    )


SAVINGS_BY_RECOMMENDATION_TYPE_SQL = oracle.with_ctes(
    {"r": RECOMMENDATIONS_SQL},
    """
SELECT org_id, recommendation_type, count(*) AS recommendations, sum(expected_savings) AS expected_savings
FROM r GROUP BY org_id, recommendation_type
""",
)


def idle_seats_by_department(candidates: DataFrame) -> DataFrame:
    """Per tenant and department (as stored; NULL is its own group): idle seats and cost."""
    return candidates.groupBy("org_id", "department").agg(
        F.count(F.lit(1)).alias("idle_seats"),
        F.count_distinct("user_id").alias("idle_users"),
        F.coalesce(F.sum("price_per_seat"), F.lit(0.0)).alias("monthly_cost"),
    )


IDLE_SEATS_BY_DEPARTMENT_SQL = oracle.with_ctes(
    {"c": RECLAIM_CANDIDATES_SQL},
    """
SELECT org_id, department, count(*) AS idle_seats, count(DISTINCT user_id) AS idle_users,
       coalesce(sum(price_per_seat), 0.0) AS monthly_cost
FROM c GROUP BY org_id, department
""",
)


def deprovisioned_user_seats(seats: DataFrame, users: DataFrame, contracts_latest: DataFrame) -> DataFrame:
    """Seats still held by accounts whose status is exactly `deprovisioned`, with the seat price."""
    gone = users.where(F.col("status") == "deprovisioned").select("org_id", "user_id")
    return (
        seats.join(gone, ["org_id", "user_id"], "left_semi")
        .join(contracts_latest.select(*OA, "price_per_seat"), OA, "left")
        .select("org_id", "app_id", "user_id", "last_assigned_at", "last_activity_at", "price_per_seat")
    )


DEPROVISIONED_USER_SEATS_SQL = oracle.with_ctes(
    {"seats": SEAT_ASSIGNMENTS_SQL, "activity": USER_APP_ACTIVITY_SQL, "contracts": LATEST_CONTRACTS_SQL},
    """
SELECT s.org_id, s.app_id, s.user_id, s.last_assigned_at, a.last_activity_at, c.price_per_seat
FROM seats s
LEFT JOIN activity a ON a.org_id = s.org_id AND a.app_id = s.app_id AND a.user_id = s.user_id
LEFT JOIN contracts c ON c.org_id = s.org_id AND c.app_id = s.app_id
WHERE EXISTS (SELECT 1 FROM dir_users u WHERE u.org_id = s.org_id AND u.user_id = s.user_id
              AND u.status = 'deprovisioned')
""",
)


def paid_apps_without_seats(spend_12m: DataFrame, monthly: DataFrame, seats: DataFrame, apps: DataFrame) -> DataFrame:
    """Apps invoiced in the trailing window with no seat granted to anyone."""
    last_month = monthly.groupBy(*OA).agg(F.max("month").alias("last_invoice_month"))
    return (
        spend_12m.join(seats.select(*OA).distinct(), OA, "left_anti")
        .join(apps.select(*OA, "app_name"), OA, "left")
        .join(last_month, OA, "left")
        .select("org_id", "app_id", "app_name", "total_spend_12m", "currency", "last_invoice_month")
    )


PAID_APPS_WITHOUT_SEATS_SQL = oracle.with_ctes(
    {"spend": TRAILING_SPEND_SQL, "monthly": MONTHLY_SPEND_SQL},
    """
SELECT s.org_id, s.app_id, a.app_name, s.total_spend_12m, s.currency,
       (SELECT max(month) FROM monthly m WHERE m.org_id = s.org_id AND m.app_id = s.app_id) AS last_invoice_month
FROM spend s LEFT JOIN dir_apps a ON a.org_id = s.org_id AND a.app_id = s.app_id
WHERE NOT EXISTS (SELECT 1 FROM app_assignments x WHERE x.org_id = s.org_id AND x.app_id = s.app_id)
""",
)


def commitment_overage(metrics: DataFrame) -> DataFrame:
    """Apps committed to more seats than are active, with the monthly cost of the gap."""
    unused = F.col("min_seats").cast("long") - F.col("active_seats")
    return metrics.where(F.col("min_seats").isNotNull() & (F.col("min_seats") > F.col("active_seats"))).select(
        "org_id", "app_id", "min_seats", "assigned_seats", "active_seats",
        unused.alias("unused_commitment"),
        (unused * F.col("price_per_seat")).alias("monthly_cost"),
    )


COMMITMENT_OVERAGE_SQL = oracle.with_ctes(
    {"m": APP_METRICS_SQL},
    """
SELECT org_id, app_id, min_seats, assigned_seats, active_seats,
       CAST(min_seats - active_seats AS BIGINT) AS unused_commitment,
       (min_seats - active_seats) * price_per_seat AS monthly_cost
FROM m WHERE min_seats IS NOT NULL AND min_seats > active_seats
""",
)


def renewal_watchlist(
    contracts_latest: DataFrame, metrics: DataFrame, settings: Settings, horizon_days: int = 90
) -> DataFrame:
    """Current contracts ending within the horizon, with seat use and the idle-seat cost."""
    start = F.lit(settings.as_of_date)
    due = contracts_latest.where(
        (F.col("end_date") >= start) & (F.col("end_date") <= F.date_add(start, horizon_days))
    )
    # greatest() skips NULLs, but an app without seats has no known idle cost.
    idle = F.when(F.col("assigned_seats").isNotNull(), F.greatest(F.col("assigned_seats") - F.col("active_seats"), F.lit(0)))
    return due.join(
        metrics.select(*OA, "assigned_seats", "active_seats", "utilization_rate"), OA, "left"
    ).select(
        "org_id", "app_id", "contract_id", "end_date",
        F.datediff(F.col("end_date"), start).alias("days_to_end"),
        "min_seats", "price_per_seat", "assigned_seats", "active_seats", "utilization_rate",
        (idle * F.col("price_per_seat")).alias("idle_monthly_cost"),
    )


RENEWAL_WATCHLIST_SQL = oracle.with_ctes(
    {"c": LATEST_CONTRACTS_SQL, "m": APP_METRICS_SQL},
    f"""
SELECT c.org_id, c.app_id, c.contract_id, c.end_date,
       CAST(date_diff('day', {oracle.AS_OF_DATE}, c.end_date) AS INTEGER) AS days_to_end,
       c.min_seats, c.price_per_seat, m.assigned_seats, m.active_seats, m.utilization_rate,
       CASE WHEN m.assigned_seats IS NOT NULL
            THEN greatest(m.assigned_seats - m.active_seats, 0) * c.price_per_seat END AS idle_monthly_cost
FROM c LEFT JOIN m ON m.org_id = c.org_id AND m.app_id = c.app_id
WHERE c.end_date >= {oracle.AS_OF_DATE} AND c.end_date <= {oracle.AS_OF_DATE} + INTERVAL 90 DAY
""",
)


def vendor_spend_summary(metrics: DataFrame, apps: DataFrame) -> DataFrame:
    """Across tenants: trailing spend, seats and utilization per vendor and spend currency."""
    return (
        metrics.join(apps.select(*OA, "vendor"), OA, "inner")
        .groupBy("vendor", "spend_currency")
        .agg(
            F.count(F.lit(1)).alias("apps"),
            F.count_distinct("org_id").alias("orgs"),
            F.sum("total_spend_12m").alias("total_spend_12m"),
            F.sum("assigned_seats").cast("long").alias("assigned_seats"),
            F.sum("active_seats").cast("long").alias("active_seats"),
        )
        .withColumn("utilization", safe_divide(F.col("active_seats"), F.col("assigned_seats")))
    )


VENDOR_SPEND_SUMMARY_SQL = oracle.with_ctes(
    {"m": APP_METRICS_SQL},
    """
SELECT a.vendor, m.spend_currency, count(*) AS apps, count(DISTINCT m.org_id) AS orgs,
       sum(m.total_spend_12m) AS total_spend_12m,
       CAST(sum(m.assigned_seats) AS BIGINT) AS assigned_seats,
       CAST(sum(m.active_seats) AS BIGINT) AS active_seats,
       sum(m.active_seats) / nullif(sum(m.assigned_seats), 0) AS utilization
FROM m JOIN dir_apps a ON a.org_id = m.org_id AND a.app_id = m.app_id
GROUP BY a.vendor, m.spend_currency
""",
)


def _money_sql(col: str) -> str:
    return f"'$' || format('{{:,.0f}}', round_even(round(coalesce({col}, 0.0), 6), 0))"


def _percent_sql(col: str) -> str:
    return f"format('{{:.1f}}', round_even(round({col} * 100.0, 9), 1)) || '%'"


OVERVIEW_REPORT_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    f"""
SELECT org_id, app_id, org_name, app_name, category, assigned_seats, active_seats, inactive_seats,
       {_percent_sql('utilization_rate')} AS utilization_text,
       {_money_sql('total_spend_12m')} AS spend_text,
       {_money_sql('cost_per_active_seat')} AS cost_text,
       over_licensed_flag
FROM o
""",
)

TOP_RIGHTSIZING_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    f"""
SELECT CAST(row_number() OVER (ORDER BY rightsizing_opportunity DESC, org_id, app_id) AS INTEGER) AS rank,
       org_id, app_id, org_name, app_name, category, inactive_seats, utilization_rate, rightsizing_opportunity,
       {_percent_sql('utilization_rate')} AS utilization_text,
       {_money_sql('rightsizing_opportunity')} AS opportunity_text
FROM o WHERE rightsizing_opportunity IS NOT NULL
ORDER BY rightsizing_opportunity DESC, org_id, app_id
LIMIT 10
""",
)


def category_spend_summary(overview: DataFrame) -> DataFrame:
    """Per tenant and app category: apps, trailing spend, seats, utilization and idle cost.

    The consolidation view: where one category holds several paid apps, its
    totals show what a single tool would replace. NULL category is its own group.
    """
    return overview.groupBy("org_id", "category").agg(
        F.count(F.lit(1)).alias("apps"),
        F.sum("total_spend_12m").alias("total_spend_12m"),
        F.sum("assigned_seats").cast("long").alias("assigned_seats"),
        F.sum("active_seats").cast("long").alias("active_seats"),
        safe_divide(F.sum("active_seats"), F.sum("assigned_seats")).alias("utilization"),
        F.count_if(F.col("over_licensed_flag")).alias("over_licensed_apps"),
        F.coalesce(F.sum("rightsizing_opportunity"), F.lit(0.0)).alias("total_opportunity"),
    )


CATEGORY_SPEND_SUMMARY_SQL = oracle.with_ctes(
    {"o": APP_OVERVIEW_SQL},
    """
SELECT org_id, category, count(*) AS apps, sum(total_spend_12m) AS total_spend_12m,
       CAST(sum(assigned_seats) AS BIGINT) AS assigned_seats, CAST(sum(active_seats) AS BIGINT) AS active_seats,
       sum(active_seats) / nullif(sum(assigned_seats), 0) AS utilization,
       count(*) FILTER (WHERE over_licensed_flag) AS over_licensed_apps,
       coalesce(sum(rightsizing_opportunity), 0.0) AS total_opportunity
FROM o GROUP BY org_id, category
""",
)


def billed_vs_assigned_seats(monthly: DataFrame, seats: DataFrame) -> DataFrame:
    """Per invoiced app-month: seats billed against seats assigned by the end of that month.

    A seat counts in a month when it was first granted before the next month
    starts. excess_billed_seats > 0 means the vendor billed more seats than
    were ever handed out, a reconciliation lead independent of activity.
    Grants per month and invoice months are stacked and a running sum per app
    (ordered by month, grants first) gives the seats at each invoice month.
    """
    grants = (
        seats.select(*OA, month_of(F.col("first_assigned_at")).alias("month"))
        .groupBy(*OA, "month").agg(F.count(F.lit(1)).alias("_granted"))
        .select(*OA, "month", F.lit(0).alias("_order"), "_granted", F.lit(None).cast("long").alias("seats_billed"))
    )
    invoiced = monthly.select(
        *OA, "month", F.lit(1).alias("_order"), F.lit(0).cast("long").alias("_granted"), "seats_billed"
    )
    running = Window.partitionBy(*OA).orderBy("month", "_order").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grants.unionByName(invoiced)
        .withColumn("assigned_seats", F.sum("_granted").over(running).cast("long"))
        .where(F.col("_order") == 1)
        .select(*OA, "month", "seats_billed", "assigned_seats",
                (F.col("seats_billed") - F.col("assigned_seats")).alias("excess_billed_seats"))
    )


BILLED_VS_ASSIGNED_SEATS_SQL = oracle.with_ctes(
    {"monthly": MONTHLY_SPEND_SQL, "seats": SEAT_ASSIGNMENTS_SQL},
    f"""
SELECT m.org_id, m.app_id, m.month, m.seats_billed,
       CAST((SELECT count(*) FROM seats s WHERE s.org_id = m.org_id AND s.app_id = m.app_id
              AND {oracle.utc_month('s.first_assigned_at')} <= m.month) AS BIGINT) AS assigned_seats,
       m.seats_billed - CAST((SELECT count(*) FROM seats s WHERE s.org_id = m.org_id AND s.app_id = m.app_id
              AND {oracle.utc_month('s.first_assigned_at')} <= m.month) AS BIGINT) AS excess_billed_seats
FROM monthly m
""",
)


def tenant_totals(overview: DataFrame, candidates: DataFrame, trend: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Per tenant in the overview mart: apps, spend and opportunity there, and its rows in the three other marts."""
    apps = overview.groupBy("org_id").agg(
        F.max("org_name").alias("org_name"), F.count(F.lit(1)).alias("apps"),
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name in ("total_spend_12m", "rightsizing_opportunity")],
    )
    for name, mart in (("reclaimable_seats", candidates), ("spend_months", trend), ("recommendations", recommendations)):
        rows = mart.groupBy("org_id").agg(F.count(F.lit(1)).alias(name))
        apps = apps.join(rows, "org_id", "left").withColumn(name, F.coalesce(name, F.lit(0).cast("long")))
    return apps
