"""Directory enrichment: derived groups, e-mail addresses, size bands and draft contract terms.

These rebuild directory and contract attributes from the tenant tables with
deterministic rules, so they can be recomputed for a whole directory in
one pass and compared against the stored values.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions import size_band, slug

# The standard departments, one directory group each.
DEPARTMENTS = (
    "Engineering", "Sales", "Marketing", "Customer Support", "Finance", "HR", "IT",
    "Operations", "Product", "Design", "Legal", "Security", "Data", "Executive",
)

OA = ["org_id", "app_id"]


def department_groups(orgs: DataFrame, departments: tuple[str, ...] = DEPARTMENTS) -> DataFrame:
    """One group per org and department: id `{org}_group_{slug}`, name `{department} Team`.

    The department list is a fixed literal array exploded per org row, so no
    join or shuffle is needed.
    """
    per_org = orgs.select("org_id", F.explode(F.array(*[F.lit(d) for d in departments])).alias("department"))
    return per_org.select(
        "org_id",
        F.concat(F.col("org_id"), F.lit("_group_"), slug(F.col("department"))).alias("group_id"),
        F.concat(F.col("department"), F.lit(" Team")).alias("group_name"),
        "department",
    )


def derive_user_emails(users: DataFrame, orgs: DataFrame) -> DataFrame:
    """Address `first.last@{org slug}.com`, lower-cased, and whether the stored one equals it."""
    derived = F.lower(F.concat(
        F.col("first_name"), F.lit("."), F.col("last_name"), F.lit("@"), slug(F.col("org_name")), F.lit(".com")
    ))
    return users.join(orgs.select("org_id", "org_name"), "org_id", "inner").select(
        "org_id", "user_id", derived.alias("derived_email"),
        F.coalesce(derived == F.col("email"), F.lit(False)).alias("matches_stored"),
    )


def assign_size_band(orgs: DataFrame) -> DataFrame:
    """Employee band derived from headcount, and whether it equals the stored band."""
    band = size_band(F.col("employee_count"))
    return orgs.select(
        "org_id", "employee_count", band.alias("derived_band"),
        (band == F.col("employee_band")).alias("matches_stored"),
    )


def contract_terms(
    assignments: DataFrame, apps: DataFrame, orgs: DataFrame, start_date: dt.date,
    buffer_rate: float = 0.15, price_factor: float = 1.0, large_org_employees: int = 1000,
    large_org_discount: float = 0.9, term_days: int = 360,
) -> DataFrame:
    """Draft terms per app with seats: buffered commitment, size-discounted price, fixed term.

    min_seats = seats + max(1, floor(seats x buffer_rate)), computed in
    decimal so the floor is exact; price = base x factor, discounted for
    large tenants, rounded half away from zero to cents.
    """
    seats = assignments.groupBy(*OA).agg(F.count_distinct("user_id").alias("seats"))
    buffer = F.floor(F.col("seats") * F.lit(Decimal(str(buffer_rate)))).cast("long")
    discount = F.when(F.col("employee_count") >= large_org_employees, F.lit(Decimal(str(large_org_discount)))).otherwise(F.lit(Decimal(1)))
    start = F.lit(start_date)
    return (
        apps.select(*OA, "app_key", "base_price")
        .join(orgs.select("org_id", "employee_count"), "org_id", "inner")
        .join(seats, OA, "inner")
        .select(
            *OA, "app_key", F.col("seats").cast("long").alias("seats"),
            (F.col("seats") + F.greatest(F.lit(1).cast("long"), buffer)).cast("long").alias("min_seats"),
            F.round(F.col("base_price").cast("decimal(16,6)") * F.lit(Decimal(str(price_factor))) * discount, 2).cast("double").alias("price_per_seat"),
            start.alias("start_date"), F.date_add(start, term_days).alias("end_date"),
            F.lit(12).alias("term_months"), F.lit("monthly").alias("billing_frequency"),
            F.lit("USD").alias("currency"),
        )
    )


ASSIGN_SIZE_BAND_SQL = """
SELECT org_id, employee_count,
       CASE WHEN employee_count IS NULL THEN NULL
            WHEN employee_count >= 1000 THEN '1000+'
            WHEN employee_count >= 500 THEN '500-999'
            WHEN employee_count >= 250 THEN '250-499'
            WHEN employee_count >= 100 THEN '100-249'
            ELSE '1-99' END AS derived_band,
       (CASE WHEN employee_count IS NULL THEN NULL
            WHEN employee_count >= 1000 THEN '1000+'
            WHEN employee_count >= 500 THEN '500-999'
            WHEN employee_count >= 250 THEN '250-499'
            WHEN employee_count >= 100 THEN '100-249'
            ELSE '1-99' END) = employee_band AS matches_stored
FROM orgs
"""

DEPARTMENT_GROUPS_SQL = """
WITH d(department) AS (VALUES ('Engineering'), ('Sales'), ('Marketing'), ('Customer Support'), ('Finance'),
  ('HR'), ('IT'), ('Operations'), ('Product'), ('Design'), ('Legal'), ('Security'), ('Data'), ('Executive'))
SELECT o.org_id,
       o.org_id || '_group_' || coalesce(nullif(left(regexp_replace(lower(d.department), '[^a-z0-9]', '', 'g'), 15), ''), 'org') AS group_id,
       d.department || ' Team' AS group_name, d.department
FROM orgs o CROSS JOIN d
"""

CONTRACT_TERMS_SQL = """
WITH seats AS (SELECT org_id, app_id, count(DISTINCT user_id) AS seats FROM app_assignments GROUP BY ALL)
SELECT a.org_id, a.app_id, a.app_key, s.seats,
       s.seats + greatest(1, CAST(floor(s.seats * 0.15) AS BIGINT)) AS min_seats,
       round(a.base_price * 1.0 * CASE WHEN o.employee_count >= 1000 THEN 0.9 ELSE 1.0 END, 2) AS price_per_seat,
       DATE '2026-04-01' AS start_date, CAST(DATE '2026-04-01' + INTERVAL 360 DAY AS DATE) AS end_date,
       12 AS term_months, 'monthly' AS billing_frequency, 'USD' AS currency
FROM dir_apps a JOIN orgs o ON o.org_id = a.org_id JOIN seats s ON s.org_id = a.org_id AND s.app_id = a.app_id
"""

DERIVE_USER_EMAILS_SQL = """
SELECT u.org_id, u.user_id,
       lower(u.first_name || '.' || u.last_name || '@'
             || coalesce(nullif(left(regexp_replace(lower(o.org_name), '[^a-z0-9]', '', 'g'), 15), ''), 'org')
             || '.com') AS derived_email,
       coalesce(lower(u.first_name || '.' || u.last_name || '@'
             || coalesce(nullif(left(regexp_replace(lower(o.org_name), '[^a-z0-9]', '', 'g'), 15), ''), 'org')
             || '.com') = u.email, false) AS matches_stored
FROM dir_users u JOIN orgs o ON o.org_id = u.org_id
"""
