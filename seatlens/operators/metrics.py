"""App metrics, peer benchmarks and the seat-level marts built on them.

Seats are aggregated to (org, app) before contracts and spend are joined,
so those joins happen on the small per-app side. Peer cohorts are
(industry, employee band, region); the cohort table has at most one row per
org, so no broadcast is forced: adaptive execution broadcasts it (and the
per-app tables) when run-time sizes are small and otherwise keeps a
shuffle join, splitting skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions import safe_divide
from seatlens.operators import oracle
from seatlens.operators.activity import SEAT_ASSIGNMENTS_SQL, USER_APP_ACTIVITY_SQL, APP_MONTHLY_ACTIVITY_SQL
from seatlens.operators.spend import LATEST_CONTRACTS_SQL, MONTHLY_SPEND_SQL, TRAILING_SPEND_SQL
from seatlens.settings import Settings

OA = ["org_id", "app_id"]
COHORT = ["industry", "employee_band", "region"]
QUARTILES = [0.25, 0.5, 0.75]


def app_metrics(seats: DataFrame, contracts_latest: DataFrame, spend_12m: DataFrame) -> DataFrame:
    """Per app with seats: seat counts, utilization, price, trailing spend, cost per active seat.

    ``seats`` is one row per seat with an ``is_active`` flag
    (``activity.seats_with_activity``); seats never used are inactive.
    """
    per_app = seats.groupBy(*OA).agg(
        F.count(F.lit(1)).alias("assigned_seats"),
        F.count_if(F.col("is_active")).alias("active_seats"),
        F.max("last_activity_at").alias("last_activity_at"),
    )
    prices = contracts_latest.select(*OA, "price_per_seat", "min_seats")
    spend = spend_12m.select(
        *OA, "total_spend_12m", "avg_monthly_spend_12m", "avg_seats_billed_12m",
        F.col("currency").alias("spend_currency"),
    )
    return (
        per_app.join(prices, OA, "left")
        .join(spend, OA, "left")
        .select(
            *OA, "assigned_seats", "active_seats",
            (F.col("assigned_seats") - F.col("active_seats")).alias("inactive_seats"),
            "last_activity_at",
            safe_divide(F.col("active_seats"), F.col("assigned_seats")).alias("utilization_rate"),
            "price_per_seat", "min_seats", "total_spend_12m", "avg_monthly_spend_12m",
            "avg_seats_billed_12m", "spend_currency",
            safe_divide(F.col("total_spend_12m"), F.col("active_seats")).alias("cost_per_active_seat"),
        )
    )


APP_METRICS_SQL = oracle.with_ctes(
    {
        "seats": SEAT_ASSIGNMENTS_SQL,
        "activity": USER_APP_ACTIVITY_SQL,
        "contracts": LATEST_CONTRACTS_SQL,
        "spend": TRAILING_SPEND_SQL,
        "per_app": """
SELECT s.org_id, s.app_id, count(*) AS assigned_seats,
       count(*) FILTER (WHERE a.activity_status = 'active') AS active_seats,
       max(a.last_activity_at) AS last_activity_at
FROM seats s LEFT JOIN activity a
  ON a.org_id = s.org_id AND a.app_id = s.app_id AND a.user_id = s.user_id
GROUP BY s.org_id, s.app_id""",
    },
    """
SELECT p.org_id, p.app_id, p.assigned_seats, p.active_seats,
       p.assigned_seats - p.active_seats AS inactive_seats, p.last_activity_at,
       p.active_seats / p.assigned_seats AS utilization_rate,
       c.price_per_seat, c.min_seats, sp.total_spend_12m, sp.avg_monthly_spend_12m,
       sp.avg_seats_billed_12m, sp.currency AS spend_currency,
       sp.total_spend_12m / nullif(p.active_seats, 0) AS cost_per_active_seat
FROM per_app p
LEFT JOIN contracts c ON c.org_id = p.org_id AND c.app_id = p.app_id
LEFT JOIN spend sp ON sp.org_id = p.org_id AND sp.app_id = p.app_id
""",
)


def _with_cohort(metrics: DataFrame, orgs: DataFrame) -> DataFrame:
    return metrics.join(orgs.select("org_id", *COHORT), "org_id", "left")


def cohort_benchmarks(metrics: DataFrame, orgs: DataFrame) -> DataFrame:
    """Per cohort: app and org counts, exact interpolated quartiles of utilization and cost.

    ``percentile`` keeps a value->count map per cohort and merges partial maps,
    so memory grows with distinct values in a cohort (at most one per app),
    not with rows.
    """
    stats = (
        _with_cohort(metrics.where(F.col("utilization_rate").isNotNull()), orgs)
        .groupBy(*COHORT)
        .agg(
            F.count(F.lit(1)).alias("app_count"),
            F.count_distinct("org_id").alias("org_count"),
            F.percentile("utilization_rate", QUARTILES).alias("_u"),
            F.percentile("cost_per_active_seat", QUARTILES).alias("_c"),
        )
    )
    return _spread_quartiles(stats)


# Resolution of the quantile grid read from each sketch: order statistics are
# exact up to this many values per cohort and within 1/GRID in rank above it.
QUANTILE_GRID = 1000


def _interpolated_quantile(grid: Column, n: Column, q: float) -> Column:
    """Continuous quantile q from a grid of sketch quantiles at i / QUANTILE_GRID.

    Grid point i holds the value at sorted index ceil(i x n / GRID) - 1, so the
    value at index k is read at i = floor(k x GRID / n) + 1; the two values
    around position q x (n - 1) are interpolated linearly.
    """
    pos = F.lit(q) * (n - 1)
    lo = F.floor(pos)
    hi = F.least(lo + 1, n - 1)

    def at(k: Column) -> Column:
        idx = F.least(F.floor(k * QUANTILE_GRID / n) + 1, F.lit(QUANTILE_GRID)).cast("int")
        return F.element_at(grid, idx + 1)

    value = at(lo) + (pos - lo) * (at(hi) - at(lo))
    return F.when(n > 0, value.cast("double"))


def cohort_benchmarks_approx(metrics: DataFrame, orgs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Cohort quartiles from bounded-memory sketches instead of exact value maps.

    Each cohort keeps a quantile sketch whose size depends on ``accuracy``, not
    on the cohort's size; quartiles interpolate sketch quantiles read on a fine
    grid, so they stay within 0.01 in rank of the exact ones. Counts stay exact.
    """
    grid = [i / QUANTILE_GRID for i in range(QUANTILE_GRID + 1)]
    stats = (
        _with_cohort(metrics.where(F.col("utilization_rate").isNotNull()), orgs)
        .groupBy(*COHORT)
        .agg(
            F.count(F.lit(1)).alias("app_count"),
            F.count_distinct("org_id").alias("org_count"),
            F.count("utilization_rate").alias("_nu"),
            F.percentile_approx("utilization_rate", grid, accuracy).alias("_gu"),
            F.count("cost_per_active_seat").alias("_nc"),
            F.percentile_approx("cost_per_active_seat", grid, accuracy).alias("_gc"),
        )
    )
    return stats.select(
        *COHORT, "app_count", "org_count",
        *[_interpolated_quantile(F.col("_gu"), F.col("_nu"), q).alias(f"utilization_p{int(q * 100)}") for q in QUARTILES],
        *[_interpolated_quantile(F.col("_gc"), F.col("_nc"), q).alias(f"cost_per_active_seat_p{int(q * 100)}")
          for q in QUARTILES],
    )


def _spread_quartiles(stats: DataFrame) -> DataFrame:
    return stats.select(
        *COHORT, "app_count", "org_count",
        *[F.col("_u")[i].cast("double").alias(f"utilization_p{int(q * 100)}") for i, q in enumerate(QUARTILES)],
        *[F.col("_c")[i].cast("double").alias(f"cost_per_active_seat_p{int(q * 100)}") for i, q in enumerate(QUARTILES)],
    )


COHORT_BENCHMARKS_SQL = oracle.with_ctes(
    {"metrics": APP_METRICS_SQL},
    """
SELECT o.industry, o.employee_band, o.region, count(*) AS app_count,
       count(DISTINCT m.org_id) AS org_count,
       quantile_cont(m.utilization_rate, 0.25) AS utilization_p25,
       quantile_cont(m.utilization_rate, 0.5) AS utilization_p50,
       quantile_cont(m.utilization_rate, 0.75) AS utilization_p75,
       quantile_cont(m.cost_per_active_seat, 0.25) AS cost_per_active_seat_p25,
       quantile_cont(m.cost_per_active_seat, 0.5) AS cost_per_active_seat_p50,
       quantile_cont(m.cost_per_active_seat, 0.75) AS cost_per_active_seat_p75
FROM metrics m LEFT JOIN orgs o ON o.org_id = m.org_id
WHERE m.utilization_rate IS NOT NULL
GROUP BY o.industry, o.employee_band, o.region
""",
)


def app_overview(metrics: DataFrame, apps: DataFrame, orgs: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """The app overview mart: metrics with names, cohort quartiles, flag and opportunity.

    over_licensed_flag: utilization below the cohort p25 (false when unknown).
    rightsizing_opportunity: idle seats x monthly seat price (NULL without a price).
    A NULL cohort field never matches a benchmark row.
    """
    cohort = benchmarks.select(
        *COHORT,
        F.col("utilization_p25").alias("cohort_utilization_p25"),
        F.col("utilization_p50").alias("cohort_utilization_p50"),
        F.col("utilization_p75").alias("cohort_utilization_p75"),
    )
    named = (
        metrics.join(apps.select(*OA, "app_key", "app_name", "category", "vendor"), OA, "left")
        .join(orgs.select("org_id", "org_name", *COHORT), "org_id", "left")
    )
    over = F.coalesce(F.col("utilization_rate") < F.col("cohort_utilization_p25"), F.lit(False))
    idle = F.greatest(F.col("assigned_seats") - F.col("active_seats"), F.lit(0))
    return named.join(cohort, COHORT, "left").select(
        "org_id", "org_name", *COHORT, "app_id", "app_key", "app_name", "category", "vendor",
        "assigned_seats", "active_seats", "inactive_seats", "utilization_rate", "price_per_seat",
        "min_seats", "total_spend_12m", "avg_monthly_spend_12m", "cost_per_active_seat",
        "last_activity_at", "cohort_utilization_p25", "cohort_utilization_p50",
        "cohort_utilization_p75", over.alias("over_licensed_flag"),
        (idle * F.col("price_per_seat")).alias("rightsizing_opportunity"),
    )


APP_OVERVIEW_SQL = oracle.with_ctes(
    {"metrics": APP_METRICS_SQL, "bench": COHORT_BENCHMARKS_SQL},
    """
SELECT m.org_id, o.org_name, o.industry, o.employee_band, o.region, m.app_id, a.app_key,
       a.app_name, a.category, a.vendor, m.assigned_seats, m.active_seats, m.inactive_seats,
       m.utilization_rate, m.price_per_seat, m.min_seats, m.total_spend_12m,
       m.avg_monthly_spend_12m, m.cost_per_active_seat, m.last_activity_at,
       b.utilization_p25 AS cohort_utilization_p25, b.utilization_p50 AS cohort_utilization_p50,
       b.utilization_p75 AS cohort_utilization_p75,
       coalesce(m.utilization_rate < b.utilization_p25, false) AS over_licensed_flag,
       greatest(m.assigned_seats - m.active_seats, 0) * m.price_per_seat AS rightsizing_opportunity
FROM metrics m
LEFT JOIN dir_apps a ON a.org_id = m.org_id AND a.app_id = m.app_id
LEFT JOIN orgs o ON o.org_id = m.org_id
LEFT JOIN bench b ON b.industry = o.industry AND b.employee_band = o.employee_band AND b.region = o.region
""",
)


def reclaim_candidates(
    seats: DataFrame, users: DataFrame, apps: DataFrame, contracts_latest: DataFrame, settings: Settings
) -> DataFrame:
    """Every seat without recent activity, with user, app, reason and one seat's price as saving.

    Account status is ignored: a suspended account's idle seat is still idle.
    """
    idle = seats.where(~F.col("is_active"))
    reason = F.when(F.col("last_activity_at").isNull(), F.lit("never_used")).otherwise(F.lit("inactive"))
    return (
        idle.join(users.select("org_id", "user_id", "email", "department", "status"), ["org_id", "user_id"], "left")
        .join(apps.select(*OA, "app_name", "category", "vendor"), OA, "left")
        .join(contracts_latest.select(*OA, "price_per_seat"), OA, "left")
        .select(
            "org_id", "user_id", "email", "department", "status", "app_id", "app_name", "category",
            "vendor", "last_activity_at", "inactivity_days", reason.alias("inactivity_reason"),
            "price_per_seat", F.lit("reclaim_seat").alias("recommendation_action"),
            F.col("price_per_seat").alias("potential_savings"),
            F.lit(f"No activity in last {settings.active_days} days").alias("recommendation_reason"),
        )
    )


RECLAIM_CANDIDATES_SQL = oracle.with_ctes(
    {"seats": SEAT_ASSIGNMENTS_SQL, "activity": USER_APP_ACTIVITY_SQL, "contracts": LATEST_CONTRACTS_SQL},
    f"""
SELECT s.org_id, s.user_id, u.email, u.department, u.status, s.app_id, a.app_name, a.category,
       a.vendor, act.last_activity_at, act.inactivity_days,
       CASE WHEN act.user_id IS NULL THEN 'never_used' ELSE 'inactive' END AS inactivity_reason,
       c.price_per_seat, 'reclaim_seat' AS recommendation_action, c.price_per_seat AS potential_savings,
       'No activity in last {oracle.ACTIVE_DAYS} days' AS recommendation_reason
FROM seats s
LEFT JOIN activity act ON act.org_id = s.org_id AND act.app_id = s.app_id AND act.user_id = s.user_id
LEFT JOIN dir_users u ON u.org_id = s.org_id AND u.user_id = s.user_id
LEFT JOIN dir_apps a ON a.org_id = s.org_id AND a.app_id = s.app_id
LEFT JOIN contracts c ON c.org_id = s.org_id AND c.app_id = s.app_id
WHERE coalesce(act.activity_status, 'inactive') = 'inactive'
""",
)


def monthly_trend(monthly: DataFrame, monthly_activity: DataFrame) -> DataFrame:
    """Per invoiced (org, app, month): spend beside activity (0 without any), before names and peers are added."""
    counts = ["active_users", "login_events", "usage_events", "usage_minutes"]
    return monthly.join(monthly_activity.select(*OA, "month", *counts), [*OA, "month"], "left").select(
        *OA, "month", "total_amount", "seats_billed", "currency",
        *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in counts],
    )


def monthly_utilization(trend: DataFrame, seat_counts: DataFrame) -> DataFrame:
    """The monthly trend with assigned_seats and utilization_rate_month.

    Monthly users include people without a seat, so utilization can exceed 1; it is not clamped.
    """
    return trend.join(seat_counts.select(*OA, "assigned_seats"), OA, "left").withColumn(
        "utilization_rate_month", safe_divide(F.col("active_users"), F.col("assigned_seats"))
    )


def spend_vs_usage(
    trend: DataFrame, seat_counts: DataFrame, apps: DataFrame, orgs: DataFrame, benchmarks: DataFrame
) -> DataFrame:
    """The monthly trend with names, utilization and efficiency against the cohort median.

    Any division by zero or NULL gives NULL.
    """
    cohort = benchmarks.select(*COHORT, F.col("utilization_p50").alias("cohort_utilization_p50"))
    return (
        monthly_utilization(trend, seat_counts)
        .join(apps.select(*OA, "app_name", "category", "vendor"), OA, "left")
        .join(orgs.select("org_id", "org_name", *COHORT), "org_id", "left")
        .join(cohort, COHORT, "left")
        .select(
            "org_id", "org_name", *COHORT, "app_id", "app_name", "category", "vendor", "month",
            "total_amount", "seats_billed", "currency", "active_users", "login_events", "usage_events",
            "usage_minutes", "assigned_seats", "utilization_rate_month",
            safe_divide(F.col("total_amount"), F.col("active_users")).alias("cost_per_active_seat_month"),
            "cohort_utilization_p50",
            safe_divide(F.col("utilization_rate_month"), F.col("cohort_utilization_p50")).alias("efficiency_score"),
        )
    )


SPEND_VS_USAGE_SQL = oracle.with_ctes(
    {
        "spend": MONTHLY_SPEND_SQL,
        "activity": APP_MONTHLY_ACTIVITY_SQL,
        "metrics": APP_METRICS_SQL,
        "bench": COHORT_BENCHMARKS_SQL,
        "j": """
SELECT s.org_id, o.org_name, o.industry, o.employee_band, o.region, s.app_id, a.app_name,
       a.category, a.vendor, s.month, s.total_amount, s.seats_billed, s.currency,
       CAST(coalesce(act.active_users, 0) AS BIGINT) AS active_users,
       CAST(coalesce(act.login_events, 0) AS BIGINT) AS login_events,
       CAST(coalesce(act.usage_events, 0) AS BIGINT) AS usage_events,
       CAST(coalesce(act.usage_minutes, 0) AS BIGINT) AS usage_minutes,
       m.assigned_seats, b.utilization_p50 AS cohort_utilization_p50
FROM spend s
LEFT JOIN activity act ON act.org_id = s.org_id AND act.app_id = s.app_id AND act.month = s.month
LEFT JOIN metrics m ON m.org_id = s.org_id AND m.app_id = s.app_id
LEFT JOIN dir_apps a ON a.org_id = s.org_id AND a.app_id = s.app_id
LEFT JOIN orgs o ON o.org_id = s.org_id
LEFT JOIN bench b ON b.industry = o.industry AND b.employee_band = o.employee_band AND b.region = o.region""",
    },
    """
SELECT org_id, org_name, industry, employee_band, region, app_id, app_name, category, vendor,
       month, total_amount, seats_billed, currency, active_users, login_events, usage_events,
       usage_minutes, assigned_seats,
       active_users / nullif(assigned_seats, 0) AS utilization_rate_month,
       total_amount / nullif(active_users, 0) AS cost_per_active_seat_month,
       cohort_utilization_p50,
       (active_users / nullif(assigned_seats, 0)) / nullif(cohort_utilization_p50, 0) AS efficiency_score
FROM j
""",
)


def cohort_rank_of_app(overview: DataFrame) -> DataFrame:
    """Percentile rank of each app's utilization within its complete cohort.

    Works on (cohort, utilization value) counts instead of app rows, so the
    ranking window sorts distinct values only; ties share a rank.
    """
    keyed = overview.where(
        F.col("industry").isNotNull() & F.col("employee_band").isNotNull() & F.col("region").isNotNull()
    )
    values = keyed.groupBy(*COHORT, "utilization_rate").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    by_cohort = Window.partitionBy(*COHORT)
    ordered = by_cohort.orderBy(F.col("utilization_rate").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = values.select(
        *COHORT, "utilization_rate",
        F.sum("_n").over(by_cohort).alias("cohort_size"),
        F.coalesce(F.sum("_n").over(ordered), F.lit(0)).alias("_below"),
    )
    return keyed.select("org_id", "app_id", *COHORT, "utilization_rate").join(
        ranks, [*COHORT, "utilization_rate"], "left"
    ).select(
        "org_id", "app_id", *COHORT, "utilization_rate", F.col("cohort_size").cast("long").alias("cohort_size"),
        F.when(F.col("cohort_size") <= 1, F.lit(0.0))
        .otherwise(F.col("_below") / (F.col("cohort_size") - 1)).alias("percentile_rank"),
    )


COHORT_RANK_OF_APP_SQL = oracle.with_ctes(
    {"overview": APP_OVERVIEW_SQL},
    """
SELECT a.org_id, a.app_id, a.industry, a.employee_band, a.region, a.utilization_rate,
       (SELECT count(*) FROM overview b WHERE b.industry = a.industry AND b.employee_band = a.employee_band
            AND b.region = a.region) AS cohort_size,
       CASE WHEN (SELECT count(*) FROM overview b WHERE b.industry = a.industry
                    AND b.employee_band = a.employee_band AND b.region = a.region) = 1 THEN 0.0
            ELSE (SELECT count(*) FROM overview b WHERE b.industry = a.industry
                    AND b.employee_band = a.employee_band AND b.region = a.region
                    AND b.utilization_rate < a.utilization_rate)
                 / ((SELECT count(*) FROM overview b WHERE b.industry = a.industry
                    AND b.employee_band = a.employee_band AND b.region = a.region) - 1) END AS percentile_rank
FROM overview a
WHERE a.industry IS NOT NULL AND a.employee_band IS NOT NULL AND a.region IS NOT NULL
""",
)
