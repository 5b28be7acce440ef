"""Seats and activity: who holds which seat, and who used which app when.

Event logs are the largest inputs. Every operator here aggregates them
before any join (partial aggregation happens map-side), keys shuffles on
(org, app, user[, period]) or on the event id rather than on org alone,
because one tenant can hold a large share of all events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions import as_utc_timestamp_literal, day_of, month_of, safe_divide
from seatlens.operators import oracle
from seatlens.settings import Settings, add_months

OAU = ["org_id", "app_id", "user_id"]
OA = ["org_id", "app_id"]


def seat_assignments(assignments: DataFrame) -> DataFrame:
    """One seat per (org, app, user) with its first and last grant time."""
    return assignments.groupBy(*OAU).agg(
        F.min("assigned_at").alias("first_assigned_at"),
        F.max("assigned_at").alias("last_assigned_at"),
    )


SEAT_ASSIGNMENTS_SQL = """
SELECT org_id, app_id, user_id,
       min(assigned_at) AS first_assigned_at,
       max(assigned_at) AS last_assigned_at
FROM app_assignments
GROUP BY org_id, app_id, user_id
"""


def seat_counts(seats: DataFrame) -> DataFrame:
    """Seats granted per app: org_id, app_id, assigned_seats."""
    return seats.groupBy(*OA).agg(F.count(F.lit(1)).alias("assigned_seats"))


def events(logins: DataFrame, usage: DataFrame) -> DataFrame:
    """Both staged logs as one tagged stream: kind, event_id, org/app/user, ts, minutes."""
    login_rows = logins.select(
        F.lit("login").alias("kind"), F.col("login_id").alias("event_id"), *OAU,
        F.col("login_at").alias("ts"), F.lit(None).cast("int").alias("minutes"),
    )
    usage_rows = usage.select(
        F.lit("usage").alias("kind"), F.col("usage_id").alias("event_id"), *OAU,
        F.col("activity_at").alias("ts"), F.col("duration_minutes").alias("minutes"),
    )
    return login_rows.unionByName(usage_rows)


def distinct_events(logins: DataFrame, usage: DataFrame) -> DataFrame:
    """Tagged events with repeated deliveries of an id removed.

    Rows sharing an event id are exact copies, so a distinct over the few
    projected columns removes them with a keys-only hash aggregation (map-side
    partial, then a shuffle keyed on the whole row, which spreads evenly
    whatever the tenant skew).
    """
    return events(logins, usage).distinct()


def is_active(last_activity_at: Column, settings: Settings) -> Column:
    """Active when the last event is at or after as_of - active_days (future counts)."""
    return F.coalesce(
        last_activity_at >= as_utc_timestamp_literal(settings.activity_cutoff), F.lit(False)
    )


def activity_status(last_activity_at: Column, settings: Settings) -> Column:
    return F.when(is_active(last_activity_at, settings), F.lit("active")).otherwise(F.lit("inactive"))


def inactivity_days(last_activity_at: Column, settings: Settings) -> Column:
    """Calendar days from the UTC date of the last event to the date of as_of."""
    return F.datediff(F.lit(settings.as_of_date), day_of(last_activity_at)).cast("long")


def user_months(logins: DataFrame, usage: DataFrame) -> DataFrame:
    """Per (org, app, user, UTC month) with any event: last times, distinct counts, minutes.

    Each log is shuffled once, by these keys: repeated deliveries of an event meet in the same task, which removes
    them and sums up the rest. Totals for users and for months follow from this much shorter table.
    """
    is_login = F.col("kind") == "login"
    is_usage = F.col("kind") == "usage"
    keys = [*OAU, "month"]
    once = events(logins, usage).withColumn("month", month_of(F.col("ts"))).repartition(*keys).distinct()
    return once.groupBy(*keys).agg(
        F.max(F.when(is_login, F.col("ts"))).alias("last_login_at"),
        F.max(F.when(is_usage, F.col("ts"))).alias("last_usage_at"),
        F.count_if(is_login).alias("login_events"),
        F.count_if(is_usage).alias("usage_events"),
        F.coalesce(F.sum(F.when(is_usage, F.col("minutes"))), F.lit(0)).cast("long").alias("usage_minutes"),
    )


def user_app_activity(
    logins: DataFrame, usage: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Per (org, app, user) with any event: last times, distinct counts, minutes, status."""
    return activity_of_users(user_months(logins, usage), users, settings)


def activity_of_users(months: DataFrame, users: DataFrame, settings: Settings) -> DataFrame:
    """user_app_activity from a user_months table; directory attributes are a left join on (org, user)."""
    totals = months.groupBy(*OAU).agg(
        F.max("last_login_at").alias("last_login_at"), F.max("last_usage_at").alias("last_usage_at"),
        *[F.sum(name).alias(name) for name in ("login_events", "usage_events", "usage_minutes")],
    )
    directory = users.select(
        "org_id", "user_id", "status", "department",
        F.col("last_login_at").alias("user_last_login_at"),
    )
    last = F.greatest("last_login_at", "last_usage_at")
    return (
        totals.join(directory, ["org_id", "user_id"], "left")
        .select(
            *OAU, "status", "department", "last_login_at", "last_usage_at",
            "user_last_login_at", last.alias("last_activity_at"),
            "login_events", "usage_events", "usage_minutes",
            activity_status(last, settings).alias("activity_status"),
            inactivity_days(last, settings).alias("inactivity_days"),
        )
    )


USER_APP_ACTIVITY_SQL = oracle.with_ctes(
    {
        "logins": """
SELECT org_id, app_id, user_id, max(login_ts) AS last_login_at,
       count(DISTINCT login_id) AS login_events
FROM login_events GROUP BY org_id, app_id, user_id""",
        "usage_once": "SELECT DISTINCT * FROM usage_events",
        "usage": """
SELECT org_id, app_id, user_id, max(activity_ts) AS last_usage_at,
       count(*) AS usage_events, sum(duration_minutes) AS usage_minutes
FROM usage_once GROUP BY org_id, app_id, user_id""",
        "joined": """
SELECT coalesce(l.org_id, u.org_id) AS org_id,
       coalesce(l.app_id, u.app_id) AS app_id,
       coalesce(l.user_id, u.user_id) AS user_id,
       l.last_login_at, u.last_usage_at,
       greatest(l.last_login_at, u.last_usage_at) AS last_activity_at,
       CAST(coalesce(l.login_events, 0) AS BIGINT) AS login_events,
       CAST(coalesce(u.usage_events, 0) AS BIGINT) AS usage_events,
       CAST(coalesce(u.usage_minutes, 0) AS BIGINT) AS usage_minutes
FROM logins l FULL OUTER JOIN usage u
  ON l.org_id = u.org_id AND l.app_id = u.app_id AND l.user_id = u.user_id""",
    },
    f"""
SELECT j.org_id, j.app_id, j.user_id, d.status, d.department,
       j.last_login_at, j.last_usage_at, d.last_login_at AS user_last_login_at,
       j.last_activity_at, j.login_events, j.usage_events, j.usage_minutes,
       CASE WHEN j.last_activity_at >= {oracle.AS_OF} - INTERVAL {oracle.ACTIVE_DAYS} DAY
            THEN 'active' ELSE 'inactive' END AS activity_status,
       CAST(date_diff('day', {oracle.utc_date('j.last_activity_at')}, {oracle.AS_OF_DATE}) AS BIGINT)
           AS inactivity_days
FROM joined j
LEFT JOIN dir_users d ON d.org_id = j.org_id AND d.user_id = j.user_id
""",
)


def seat_activity(assignments: DataFrame, logins: DataFrame, usage: DataFrame) -> DataFrame:
    """Per (org, app, user) seat or activity: has_seat, grant times, last event time.

    Seats and both logs meet in one aggregation instead of two joins. The
    last event time does not depend on repeated deliveries, so no de-duplication
    shuffle is needed here.
    """
    seat_rows = assignments.select(
        *OAU, F.lit(True).alias("has_seat"), F.col("assigned_at"),
        F.lit(None).cast("timestamp").alias("ts"),
    )
    login_rows = logins.select(
        *OAU, F.lit(False).alias("has_seat"), F.lit(None).cast("timestamp").alias("assigned_at"),
        F.col("login_at").alias("ts"),
    )
    usage_rows = usage.select(
        *OAU, F.lit(False).alias("has_seat"), F.lit(None).cast("timestamp").alias("assigned_at"),
        F.col("activity_at").alias("ts"),
    )
    return (
        seat_rows.unionByName(login_rows).unionByName(usage_rows)
        .groupBy(*OAU)
        .agg(
            F.max("has_seat").alias("has_seat"),
            F.min("assigned_at").alias("first_assigned_at"),
            F.max("assigned_at").alias("last_assigned_at"),
            F.max("ts").alias("last_activity_at"),
        )
    )


def seats_with_activity(seat_act: DataFrame, settings: Settings) -> DataFrame:
    """Seats only, with activity status and inactivity days as of settings.as_of."""
    last = F.col("last_activity_at")
    return seat_act.where(F.col("has_seat")).select(
        *OAU, "first_assigned_at", "last_assigned_at", "last_activity_at",
        is_active(last, settings).alias("is_active"),
        inactivity_days(last, settings).alias("inactivity_days"),
    )


def seats_beside_activity(seats: DataFrame, user_activity: DataFrame) -> DataFrame:
    """seats_with_activity from written seat_assignments and user_app_activity tables, without the event logs."""
    activity = user_activity.select(*OAU, "last_activity_at", "activity_status", "inactivity_days")
    return seats.join(activity, OAU, "left").select(
        *OAU, "first_assigned_at", "last_assigned_at", "last_activity_at",
        F.coalesce(F.col("activity_status") == "active", F.lit(False)).alias("is_active"), "inactivity_days",
    )


def app_monthly_activity(logins: DataFrame, usage: DataFrame) -> DataFrame:
    """Per (org, app, UTC month): distinct active users, distinct events, minutes."""
    return activity_of_months(user_months(logins, usage))


def activity_of_months(months: DataFrame) -> DataFrame:
    """app_monthly_activity from a user_months table, which has one row for each user of a month."""
    return months.groupBy(*OA, "month").agg(
        F.count("user_id").alias("active_users"),
        *[F.sum(name).alias(name) for name in ("login_events", "usage_events", "usage_minutes")],
    )


def daily_active_users(logins: DataFrame, usage: DataFrame) -> DataFrame:
    """Per (org, app, UTC day): distinct users with any event, distinct events of each kind."""
    return distinct_events(logins, usage).withColumn("day", day_of(F.col("ts"))).groupBy(*OA, "day").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count_if(F.col("kind") == "login").alias("login_events"),
        F.count_if(F.col("kind") == "usage").alias("usage_events"),
    )


def _period_activity_sql(period_name: str, period_sql) -> str:
    return oracle.with_ctes(
        {
            "ev": f"""
SELECT DISTINCT 'login' AS kind, login_id AS event_id, org_id, app_id, user_id,
       {period_sql('login_ts')} AS {period_name}, CAST(NULL AS INTEGER) AS minutes
FROM login_events
UNION ALL
SELECT DISTINCT 'usage', usage_id, org_id, app_id, user_id,
       {period_sql('activity_ts')}, duration_minutes
FROM usage_events""",
        },
        f"""
SELECT org_id, app_id, {period_name},
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT CASE WHEN kind = 'login' THEN event_id END) AS login_events,
       count(DISTINCT CASE WHEN kind = 'usage' THEN event_id END) AS usage_events{{minutes}}
FROM ev GROUP BY org_id, app_id, {period_name}
""",
    )


APP_MONTHLY_ACTIVITY_SQL = _period_activity_sql("month", oracle.utc_month).replace(
    "{minutes}",
    ",\n       CAST(coalesce(sum(CASE WHEN kind = 'usage' THEN minutes END), 0) AS BIGINT) AS usage_minutes",
)
DAILY_ACTIVE_USERS_SQL = _period_activity_sql("day", oracle.utc_date).replace("{minutes}", "")


def monthly_active_users_approx(logins: DataFrame, usage: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per (org, app, month): HyperLogLog estimate of distinct active users.

    Needs no de-duplication shuffle (repeats cannot inflate a sketch) and
    merges fixed-size sketches map-side, so a hot tenant costs no more
    memory than any other group. Small groups are counted exactly; with 2**14
    cells the error of large ones stays well inside 5%.
    """
    both = logins.select(*OA, "user_id", F.col("login_at").alias("ts")).unionByName(
        usage.select(*OA, "user_id", F.col("activity_at").alias("ts"))
    )
    return (
        both.withColumn("month", month_of(F.col("ts")))
        .groupBy(*OA, "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("active_users_estimate"))
    )


def unassigned_app_activity(activity: DataFrame, seats: DataFrame) -> DataFrame:
    """Activity rows (from user_app_activity) on apps the user holds no seat for."""
    return activity.join(seats.select(*OAU), OAU, "left_anti").select(
        *OAU, "last_activity_at", "login_events", "usage_events", "activity_status"
    )


UNASSIGNED_APP_ACTIVITY_SQL = oracle.with_ctes(
    {"activity": USER_APP_ACTIVITY_SQL, "seats": SEAT_ASSIGNMENTS_SQL},
    """
SELECT a.org_id, a.app_id, a.user_id, a.last_activity_at, a.login_events, a.usage_events, a.activity_status
FROM activity a
WHERE NOT EXISTS (SELECT 1 FROM seats s
                  WHERE s.org_id = a.org_id AND s.app_id = a.app_id AND s.user_id = a.user_id)
""",
)


def snapshot_instants(settings: Settings, months: int = 6) -> list[dt.datetime]:
    """Midnight UTC on the first of each of the last `months` months, as_of's month last."""
    last = settings.as_of_month
    return [
        dt.datetime.combine(add_months(last, -k), dt.time(), tzinfo=dt.timezone.utc)
        for k in range(months - 1, -1, -1)
    ]


def utilization_monthly_history(
    assignments: DataFrame, logins: DataFrame, usage: DataFrame, settings: Settings, months: int = 6
) -> DataFrame:
    """Seat utilization back-filled at the start of each of the last `months` months.

    A seat counts at snapshot s if granted before s; it is active if its user
    has an event on the app in [s - active_days, s). Grants and events meet once
    per seat, with a flag for each snapshot; only the per-app counts are spread over the snapshots.
    """
    instants = snapshot_instants(settings, months)
    window = F.expr(f"INTERVAL {settings.active_days} DAYS")
    snaps = [as_utc_timestamp_literal(s) for s in instants]
    ev = logins.select(*OAU, F.col("login_at").alias("ts")).unionByName(
        usage.select(*OAU, F.col("activity_at").alias("ts"))
    ).where((F.col("ts") >= snaps[0] - window) & (F.col("ts") < snaps[-1]))
    granted = assignments.where(F.col("assigned_at") < snaps[-1]).select(*OAU, "assigned_at")
    per_seat = granted.unionByName(ev, allowMissingColumns=True).groupBy(*OAU).agg(
        F.min("assigned_at").alias("granted_at"),
        *[F.max((F.col("ts") >= s - window) & (F.col("ts") < s)).alias(f"active_{i}") for i, s in enumerate(snaps)],
    ).where(F.col("granted_at").isNotNull())
    held = [F.col("granted_at") < s for s in snaps]
    per_app = per_seat.groupBy(*OA).agg(F.array(*[
        F.struct(s.alias("snapshot"), F.count_if(h).alias("assigned_seats"), F.count_if(h & F.col(f"active_{i}")).alias("active_seats"))
        for i, (s, h) in enumerate(zip(snaps, held))
    ]).alias("counts"))
    return per_app.select(*OA, F.inline("counts")).where("assigned_seats > 0").withColumn(
        "utilization_rate", safe_divide(F.col("active_seats"), F.col("assigned_seats"))
    )


def _utilization_history_sql(settings: Settings, months: int = 6) -> str:
    values = ", ".join(f"(TIMESTAMPTZ '{s:%Y-%m-%d %H:%M:%S}+00')" for s in snapshot_instants(settings, months))
    return oracle.with_ctes(
        {
            "snaps": f"SELECT * FROM (VALUES {values}) AS t(snapshot)",
            "ev": """
SELECT org_id, app_id, user_id, login_ts AS ts FROM login_events
UNION ALL SELECT org_id, app_id, user_id, activity_ts FROM usage_events""",
            "seats": """
SELECT DISTINCT a.org_id, a.app_id, a.user_id, s.snapshot
FROM app_assignments a JOIN snaps s ON a.assigned_at < s.snapshot""",
            "act": f"""
SELECT DISTINCT e.org_id, e.app_id, e.user_id, s.snapshot
FROM ev e JOIN snaps s
  ON e.ts < s.snapshot AND e.ts >= s.snapshot - INTERVAL {settings.active_days} DAY""",
        },
        """
SELECT s.org_id, s.app_id, s.snapshot,
       count(*) AS assigned_seats,
       count(a.user_id) AS active_seats,
       count(a.user_id) / count(*) AS utilization_rate
FROM seats s LEFT JOIN act a
  ON a.org_id = s.org_id AND a.app_id = s.app_id AND a.user_id = s.user_id AND a.snapshot = s.snapshot
GROUP BY s.org_id, s.app_id, s.snapshot
""",
    )


UTILIZATION_MONTHLY_HISTORY_SQL = _utilization_history_sql(Settings())
