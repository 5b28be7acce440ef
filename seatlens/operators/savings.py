"""Where seat money leaks: idle seats over time, departed users, cheaper plans, prices above those of peers.

Each report first reduces its large inputs to a row per seat or app and joins prices afterwards. Plans and exchange
rates are short lists per app or currency, so they join as one array and no row is multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions import as_utc_timestamp_literal, month_of, safe_divide
from seatlens.operators import oracle
from seatlens.operators.activity import SEAT_ASSIGNMENTS_SQL, USER_APP_ACTIVITY_SQL, UTILIZATION_MONTHLY_HISTORY_SQL
from seatlens.operators.spend import LATEST_CONTRACTS_SQL, distinct_invoices
from seatlens.settings import Settings

OA = ["org_id", "app_id"]


def seat_reclaim_trend(history: DataFrame, contracts_latest: DataFrame) -> DataFrame:
    """Per tenant and month start: seats, those that could be reclaimed, and what these cost a month.

    history: activity.utilization_monthly_history. Today's contract price is used throughout, so the trend shows seats.
    """
    idle = F.col("assigned_seats") - F.col("active_seats")
    return history.join(contracts_latest.select(*OA, "price_per_seat"), OA, "left").groupBy("org_id", "snapshot").agg(
        F.sum("assigned_seats").alias("assigned_seats"),
        F.sum(idle).alias("reclaimable_seats"),
        F.coalesce(F.sum(idle * F.col("price_per_seat")), F.lit(0.0)).alias("monthly_cost"),
    )


SEAT_RECLAIM_TREND_SQL = oracle.with_ctes(
    {"history": UTILIZATION_MONTHLY_HISTORY_SQL, "contracts": LATEST_CONTRACTS_SQL},
    """
SELECT h.org_id, h.snapshot, CAST(sum(assigned_seats) AS BIGINT) AS assigned_seats,
       CAST(sum(assigned_seats - active_seats) AS BIGINT) AS reclaimable_seats,
       coalesce(sum((assigned_seats - active_seats) * price_per_seat), 0) AS monthly_cost
FROM history h LEFT JOIN contracts c ON c.org_id = h.org_id AND c.app_id = h.app_id
GROUP BY h.org_id, h.snapshot
""",
)


def license_downgrade_candidates(
    seats: DataFrame, usage: DataFrame, contracts_latest: DataFrame, plans: DataFrame, settings: Settings
) -> DataFrame:
    """Seats whose recent activity a cheaper plan allows, with the cheapest such plan and the monthly saving.

    Seats without recent usage are left out (they are to be reclaimed, not downgraded). Plans without a price or a list of
    activities never suit. Of equally cheap plans the smallest plan_id is proposed.
    """
    recent = (
        usage.where(F.col("activity_at") >= as_utc_timestamp_literal(settings.activity_cutoff))
        .groupBy(*OA, "user_id").agg(F.collect_set("activity_type").alias("used"))
        .join(seats.select(*OA, "user_id"), [*OA, "user_id"], "left_semi")
    )
    offers = plans.where("price_per_seat is not null and activity_types is not null").groupBy(*OA).agg(
        F.collect_set(F.struct(F.col("price_per_seat").alias("price"), "plan_id", "plan_name", "activity_types")).alias("offers")
    )
    prices = contracts_latest.select(*OA, F.col("price_per_seat").alias("current_price"))
    suits = lambda plan: (plan["price"] < F.col("current_price")) & (F.size(F.array_except("used", plan["activity_types"])) == 0)
    return (
        recent.join(prices.join(offers, OA), OA)
        .withColumn("best", F.array_min(F.filter("offers", suits)))
        .where(F.col("best").isNotNull())
        .select(
            *OA, "user_id", "best.plan_id", "best.plan_name", "current_price", F.col("best.price").alias("plan_price"),
            (F.col("current_price") - F.col("best.price")).alias("monthly_savings"),
        )
    )


LICENSE_DOWNGRADE_CANDIDATES_SQL = oracle.with_ctes(
    {
        "seats": SEAT_ASSIGNMENTS_SQL,
        "contracts": LATEST_CONTRACTS_SQL,
        "used": f"""
SELECT org_id, app_id, user_id, activity_type FROM usage_events
WHERE activity_ts >= {oracle.AS_OF} - INTERVAL {oracle.ACTIVE_DAYS} DAY
GROUP BY ALL""",
        "fitting": """
SELECT s.org_id, s.app_id, s.user_id, p.plan_id, p.plan_name, c.price_per_seat AS current_price, p.price_per_seat AS plan_price
FROM seats s
JOIN contracts c USING (org_id, app_id)
JOIN (SELECT DISTINCT * FROM app_plans) p USING (org_id, app_id)
JOIN used u USING (org_id, app_id, user_id)
WHERE p.price_per_seat < c.price_per_seat AND p.activity_types IS NOT NULL
GROUP BY s.org_id, s.app_id, s.user_id, p.plan_id, p.plan_name, c.price_per_seat, p.price_per_seat
HAVING bool_and(list_contains(p.activity_types, u.activity_type))""",
    },
    """
SELECT *, current_price - plan_price AS monthly_savings FROM fitting
QUALIFY row_number() OVER (PARTITION BY org_id, app_id, user_id ORDER BY plan_price, plan_id) = 1
""",
)


def departures(status_changes: DataFrame, settings: Settings) -> DataFrame:
    """When each account left for good: its first change to deprovisioned after any other status (org_id, user_id, departed_at)."""
    left = F.col("status") == "deprovisioned"
    changes = status_changes.where(F.col("changed_at") <= as_utc_timestamp_literal(settings.as_of_utc)).groupBy("org_id", "user_id").agg(
        F.max(F.when(~left, F.col("changed_at"))).alias("returned_at"),
        F.collect_set(F.when(left, F.col("changed_at"))).alias("left_at"),
    )
    last = F.filter("left_at", lambda at: F.col("returned_at").isNull() | (at > F.col("returned_at")))
    return changes.select("org_id", "user_id", F.array_min(last).alias("departed_at"))


def departed_seat_cost(
    seats: DataFrame, users: DataFrame, status_changes: DataFrame, contracts_latest: DataFrame, settings: Settings
) -> DataFrame:
    """Per tenant and month of departure: seats that departed users still hold, and their cost now and since they left.

    A seat costs its price at each month start after the departure (or the grant, if later). Departures that nobody
    recorded are in a row with a NULL month and no cost since.
    """
    gone = users.where(F.col("status") == "deprovisioned").select("org_id", "user_id").distinct()
    gone = gone.join(departures(status_changes, settings), ["org_id", "user_id"], "left")
    since = F.greatest("departed_at", "first_assigned_at")
    as_of = settings.as_of_date
    months = F.greatest(F.lit(as_of.year * 12 + as_of.month) - F.year(since) * 12 - F.month(since), F.lit(0))
    month = F.col("departure_month")
    return (
        seats.join(gone, ["org_id", "user_id"])
        .join(contracts_latest.select(*OA, "price_per_seat"), OA, "left")
        .withColumn("departure_month", month_of(F.col("departed_at")))
        .groupBy("org_id", "departure_month")
        .agg(
            F.count_distinct("user_id").alias("departed_users"),
            F.count(F.lit(1)).alias("seats"),
            F.coalesce(F.sum("price_per_seat"), F.lit(0.0)).alias("monthly_cost"),
            F.coalesce(F.sum(F.col("price_per_seat") * months), F.lit(0.0)).alias("cost_since_departure"),
        )
        .withColumn("cost_since_departure", F.when(month.isNotNull(), F.col("cost_since_departure")))
    )


DEPARTED_SEAT_COST_SQL = oracle.with_ctes(
    {
        "seats": SEAT_ASSIGNMENTS_SQL,
        "contracts": LATEST_CONTRACTS_SQL,
        "changes": f"SELECT * FROM dir_status_changes WHERE changed_at <= {oracle.AS_OF}",
        "departure": """
SELECT org_id, user_id, min(changed_at) AS departed_at FROM changes c
WHERE status = 'deprovisioned' AND NOT EXISTS (
  SELECT 1 FROM changes o
  WHERE o.org_id = c.org_id AND o.user_id = c.user_id AND o.status <> 'deprovisioned' AND o.changed_at >= c.changed_at)
GROUP BY org_id, user_id""",
        "held": f"""
SELECT s.org_id, s.user_id, c.price_per_seat, {oracle.utc_month('d.departed_at')} AS departure_month,
       (SELECT count(*) FROM generate_series(TIMESTAMP '2000-01-01', {oracle.AS_OF_DATE}::TIMESTAMP, INTERVAL 1 MONTH) m(start)
        WHERE m.start > greatest(d.departed_at, s.first_assigned_at) AT TIME ZONE 'UTC') AS months
FROM seats s
JOIN (SELECT DISTINCT org_id, user_id FROM dir_users WHERE status = 'deprovisioned') u
  ON u.org_id = s.org_id AND u.user_id = s.user_id
LEFT JOIN departure d ON d.org_id = s.org_id AND d.user_id = s.user_id
LEFT JOIN contracts c ON c.org_id = s.org_id AND c.app_id = s.app_id""",
    },
    """
SELECT org_id, departure_month, count(DISTINCT user_id) AS departed_users, count(*) AS seats,
       coalesce(sum(price_per_seat), 0) AS monthly_cost,
       CASE WHEN departure_month IS NOT NULL THEN coalesce(sum(price_per_seat * months), 0) END AS cost_since_departure
FROM held GROUP BY org_id, departure_month
""",
)


def vendor_spend_in_usd(invoices: DataFrame, apps: DataFrame, rates: DataFrame, settings: Settings) -> DataFrame:
    """Per tenant and vendor: trailing spend in US dollars and the vendor's share of the tenant's spend.

    An amount is converted at the tenant's rate of the latest month up to the invoice, as booked last. Invoices without such
    a rate are counted, not guessed.
    """
    booked = F.struct("booked_at", "rate_id")
    monthly = rates.groupBy("org_id", "currency", "month").agg(F.max_by("usd_rate", booked).alias("usd_rate"))
    known = monthly.groupBy("org_id", "currency").agg(F.collect_list(F.struct("month", "usd_rate")).alias("rates"))
    rate = F.array_max(F.filter("rates", lambda r: r["month"] <= F.col("invoice_date")))["usd_rate"]
    usd = F.col("total_amount") * F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(rate)
    by_app = (
        distinct_invoices(invoices.where(F.col("invoice_date") >= F.lit(settings.spend_window_start)))
        .join(known, ["org_id", "currency"], "left")
        .withColumn("usd", usd)
        .groupBy(*OA)
        .agg(F.count(F.lit(1)).alias("invoices"), F.count_if(F.col("usd").isNull()).alias("unconverted"), F.sum("usd").alias("usd"))
    )
    by_vendor = by_app.join(apps.select(*OA, "vendor"), OA, "left").groupBy("org_id", "vendor").agg(
        F.sum("invoices").alias("invoices"), F.sum("unconverted").alias("unconverted_invoices"), F.sum("usd").alias("spend_usd")
    )
    total = F.sum("spend_usd").over(Window.partitionBy("org_id"))
    return by_vendor.withColumn("org_share", F.when(total > 0, safe_divide(F.col("spend_usd"), total)))


VENDOR_SPEND_IN_USD_SQL = oracle.with_ctes(
    {
        "inv": f"SELECT DISTINCT * FROM saas_invoices WHERE invoice_date >= {oracle.SPEND_WINDOW_START}",
        "converted": """
SELECT i.org_id, a.vendor, CASE WHEN i.currency = 'USD' THEN i.total_amount ELSE i.total_amount * (
         SELECT r.usd_rate FROM fx_rates r
         WHERE r.org_id = i.org_id AND r.currency = i.currency AND r.month <= i.invoice_date
         ORDER BY r.month DESC, r.booked_at DESC, r.rate_id DESC LIMIT 1) END AS usd
FROM inv i LEFT JOIN dir_apps a ON a.org_id = i.org_id AND a.app_id = i.app_id""",
        "totals": """
SELECT org_id, vendor, count(*) AS invoices, count(*) - count(usd) AS unconverted_invoices, sum(usd) AS spend_usd
FROM converted GROUP BY org_id, vendor""",
    },
    """
SELECT *, CASE WHEN sum(spend_usd) OVER (PARTITION BY org_id) > 0
               THEN spend_usd / sum(spend_usd) OVER (PARTITION BY org_id) END AS org_share
FROM totals
""",
)


def price_vs_peers(contracts_latest: DataFrame) -> DataFrame:
    """Each contracted seat price beside the exact median of all tenants' for the same product and currency.

    monthly_excess is what the committed seats cost above that median.
    """
    priced = contracts_latest.where(F.col("price_per_seat").isNotNull())
    peers = priced.groupBy("app_key", "currency").agg(
        F.count(F.lit(1)).alias("peers"), F.percentile("price_per_seat", F.lit(0.5)).alias("peer_median")
    )
    above = F.greatest(F.col("price_per_seat") - F.col("peer_median"), F.lit(0.0))
    return priced.join(peers, ["app_key", "currency"]).select(
        *OA, "app_key", "currency", "price_per_seat", "min_seats", "peers", "peer_median",
        (above * F.col("min_seats")).alias("monthly_excess"),
    )


PRICE_VS_PEERS_SQL = oracle.with_ctes(
    {"priced": f"SELECT * FROM ({LATEST_CONTRACTS_SQL}) WHERE price_per_seat IS NOT NULL"},
    """
SELECT org_id, app_id, app_key, currency, price_per_seat, min_seats, count(*) OVER product AS peers,
       median(price_per_seat) OVER product AS peer_median,
       greatest(price_per_seat - median(price_per_seat) OVER product, 0) * min_seats AS monthly_excess
FROM priced WINDOW product AS (PARTITION BY app_key, currency)
""",
)


def overlapping_apps(seats: DataFrame, apps: DataFrame, contracts_latest: DataFrame) -> DataFrame:
    """Pairs of a tenant's apps in one category that the same people hold seats on, with the cost of the double seats.

    seats: one row per seat with is_active. Pairs are read off each person's own short list of apps, so the work grows
    with the seats and one large tenant is spread over all tasks. double_seat_cost takes the cheaper of both seats; it is
    NULL when a price is missing or the currencies differ.
    """
    categories = apps.where(F.col("category").isNotNull()).select(*OA, "category").distinct()
    held = (
        seats.join(categories, OA).groupBy("org_id", "user_id", "category")
        .agg(F.array_sort(F.collect_set(F.struct("app_id", "is_active"))).alias("held")).where(F.size("held") > 1)
    )
    first = held.select("org_id", "category", "held", F.posexplode("held").alias("place", "a"))
    both = first.select("org_id", "category", "a", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("b"))
    pairs = both.groupBy("org_id", F.col("a.app_id").alias("app_a"), F.col("b.app_id").alias("app_b"), "category").agg(
        F.count(F.lit(1)).alias("shared_users"), F.count_if(F.col("a.is_active") & F.col("b.is_active")).alias("active_on_both"),
    )
    terms = seats.groupBy(*OA).agg(F.count(F.lit(1)).alias("seats")).join(contracts_latest.select(*OA, "price_per_seat", "currency"), OA, "left")
    for side in ("a", "b"):
        app = terms.select("org_id", F.col("app_id").alias(f"app_{side}"), F.struct("seats", "price_per_seat", "currency").alias(f"_{side}"))
        pairs = pairs.join(app, ["org_id", f"app_{side}"])
    comparable = (
        F.col("_a.price_per_seat").isNotNull() & F.col("_b.price_per_seat").isNotNull() & (F.col("_a.currency") == F.col("_b.currency"))
    )
    return pairs.select(
        "org_id", "app_a", "app_b", "category", "shared_users", "active_on_both",
        safe_divide(F.col("shared_users"), F.least("_a.seats", "_b.seats")).alias("overlap_rate"),
        F.when(comparable, F.col("shared_users") * F.least("_a.price_per_seat", "_b.price_per_seat")).alias("double_seat_cost"),
    )


OVERLAPPING_APPS_SQL = oracle.with_ctes(
    {
        "activity": USER_APP_ACTIVITY_SQL,
        "contracts": LATEST_CONTRACTS_SQL,
        "held": """
SELECT DISTINCT s.org_id, s.app_id, s.user_id, d.category, coalesce(a.activity_status = 'active', false) AS used
FROM app_assignments s
JOIN dir_apps d ON d.org_id = s.org_id AND d.app_id = s.app_id AND d.category IS NOT NULL
LEFT JOIN activity a ON a.org_id = s.org_id AND a.app_id = s.app_id AND a.user_id = s.user_id""",
        "sizes": "SELECT org_id, app_id, count(DISTINCT user_id) AS seats FROM app_assignments GROUP BY org_id, app_id",
    },
    """
SELECT x.org_id, x.app_id AS app_a, y.app_id AS app_b, x.category, count(*) AS shared_users,
       count(*) FILTER (WHERE x.used AND y.used) AS active_on_both,
       count(*) / min(least(n.seats, m.seats)) AS overlap_rate,
       CASE WHEN min(c.currency) = min(e.currency) THEN
            CASE WHEN min(c.price_per_seat) < min(e.price_per_seat) THEN count(*) * min(c.price_per_seat)
                 WHEN min(c.price_per_seat) >= min(e.price_per_seat) THEN count(*) * min(e.price_per_seat) END
       END AS double_seat_cost
FROM held x
JOIN held y ON y.org_id = x.org_id AND y.user_id = x.user_id AND y.category = x.category AND y.app_id > x.app_id
JOIN sizes n ON n.org_id = x.org_id AND n.app_id = x.app_id
JOIN sizes m ON m.org_id = y.org_id AND m.app_id = y.app_id
LEFT JOIN contracts c ON c.org_id = x.org_id AND c.app_id = x.app_id
LEFT JOIN contracts e ON e.org_id = y.org_id AND e.app_id = y.app_id
GROUP BY x.org_id, x.app_id, y.app_id, x.category
""",
)
