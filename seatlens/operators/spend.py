"""Spend: invoices by month, the trailing twelve months, and contract terms.

Billing tables are small next to the event logs (one row per app-month), so
joins here are usually broadcast by adaptive execution at run time; nothing
is hinted because apps and contracts grow with the number of tenants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions import month_of, safe_divide
from seatlens.operators import oracle
from seatlens.settings import Settings

OA = ["org_id", "app_id"]


def distinct_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with repeated deliveries of an invoice_id removed (they are exact copies)."""
    return invoices.distinct()


def monthly_spend(invoices: DataFrame) -> DataFrame:
    """Per (org, app, invoice month): summed amount and seats, greatest currency code.

    Credit notes subtract; amounts in different currencies are added as they
    are, labelled with the greatest code, exactly as billed.
    """
    return (
        distinct_invoices(invoices)
        .withColumn("month", month_of(F.col("invoice_date")))
        .groupBy(*OA, "month")
        .agg(
            F.sum("total_amount").alias("total_amount"),
            F.sum("seats_billed").cast("long").alias("seats_billed"),
            F.max("currency").alias("currency"),
        )
    )


MONTHLY_SPEND_SQL = """
SELECT org_id, app_id, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       sum(total_amount) AS total_amount,
       CAST(sum(seats_billed) AS BIGINT) AS seats_billed,
       max(currency) AS currency
FROM (SELECT DISTINCT * FROM saas_invoices)
GROUP BY org_id, app_id, month
"""


def trailing_spend(invoices: DataFrame, settings: Settings) -> DataFrame:
    """Spend over months from (as_of month - 11) on, with no upper bound.

    The window starts on a month boundary, so filtering invoice_date before
    the monthly roll-up is equivalent and lets the scan skip old row groups.
    """
    recent = invoices.where(F.col("invoice_date") >= F.lit(settings.spend_window_start))
    return trailing_from_monthly(monthly_spend(recent), settings)


def trailing_from_monthly(monthly: DataFrame, settings: Settings) -> DataFrame:
    return (
        monthly.where(F.col("month") >= F.lit(settings.spend_window_start))
        .groupBy(*OA)
        .agg(
            F.sum("total_amount").alias("total_spend_12m"),
            F.avg("total_amount").alias("avg_monthly_spend_12m"),
            F.avg("seats_billed").alias("avg_seats_billed_12m"),
            F.max("currency").alias("currency"),
        )
    )


TRAILING_SPEND_SQL = oracle.with_ctes(
    {"monthly": MONTHLY_SPEND_SQL},
    f"""
SELECT org_id, app_id, sum(total_amount) AS total_spend_12m,
       avg(total_amount) AS avg_monthly_spend_12m,
       avg(seats_billed) AS avg_seats_billed_12m,
       max(currency) AS currency
FROM monthly WHERE month >= {oracle.SPEND_WINDOW_START}
GROUP BY org_id, app_id
""",
)


def latest_contracts(contracts: DataFrame) -> DataFrame:
    """The current version per (org, app): latest start, then latest end (NULL last), then id.

    Planned as a top-1-per-group window, which Spark limits per partition
    before the shuffle.
    """
    order = Window.partitionBy(*OA).orderBy(
        F.col("start_date").desc_nulls_last(),
        F.col("end_date").desc_nulls_last(),
        F.col("contract_id").desc_nulls_last(),
    )
    return (
        contracts.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select(
            *OA, "contract_id", "app_key", "start_date", "end_date", "term_months",
            "price_per_seat", "min_seats", "billing_frequency", "currency",
        )
    )


LATEST_CONTRACTS_SQL = """
SELECT org_id, app_id, contract_id, app_key, start_date, end_date, term_months,
       price_per_seat, min_seats, billing_frequency, currency
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY org_id, app_id
      ORDER BY start_date DESC NULLS LAST, end_date DESC NULLS LAST, contract_id DESC) AS rn
  FROM saas_contracts)
WHERE rn = 1
"""


def spend_month_over_month(monthly: DataFrame) -> DataFrame:
    """Change of each app's monthly spend against the calendar month just before.

    A self-join on (org, app, month - 1 month) bridges no gaps; each side is
    one row per app-month.
    """
    previous = monthly.select(
        *OA, F.add_months("month", 1).alias("month"), F.col("total_amount").alias("previous_amount")
    )
    change = F.col("total_amount") - F.col("previous_amount")
    return monthly.select(*OA, "month", "total_amount").join(
        previous, [*OA, "month"], "left"
    ).select(
        *OA, "month", "total_amount", "previous_amount",
        change.alias("change"),
        safe_divide(change, F.col("previous_amount")).alias("change_ratio"),
    )


SPEND_MONTH_OVER_MONTH_SQL = oracle.with_ctes(
    {"monthly": MONTHLY_SPEND_SQL},
    """
SELECT m.org_id, m.app_id, m.month, m.total_amount, p.total_amount AS previous_amount,
       m.total_amount - p.total_amount AS change,
       (m.total_amount - p.total_amount) / nullif(p.total_amount, 0) AS change_ratio
FROM monthly m LEFT JOIN monthly p
  ON p.org_id = m.org_id AND p.app_id = m.app_id AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
""",
)


def invoice_price_mismatch(invoices: DataFrame, contracts: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Invoices whose amount is not seats x contract price (x12 when billed annually).

    Issues: unknown_contract, no_price, amount_mismatch. Currencies are not compared.
    """
    terms = contracts.select(
        "contract_id", F.lit(True).alias("_known"), "price_per_seat", "billing_frequency"
    ).distinct()
    expected = (
        F.col("seats_billed").cast("double") * F.col("price_per_seat")
        * F.when(F.col("billing_frequency") == "annual", F.lit(12.0)).otherwise(F.lit(1.0))
    )
    issue = (
        F.when(F.col("_known").isNull(), F.lit("unknown_contract"))
        .when(F.col("price_per_seat").isNull(), F.lit("no_price"))
        .when(F.abs(F.col("total_amount") - F.col("expected_amount")) > tolerance, F.lit("amount_mismatch"))
    )
    return (
        distinct_invoices(invoices)
        .join(terms, "contract_id", "left")
        .withColumn("expected_amount", expected)
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(
            "invoice_id", "org_id", "app_id", "contract_id", "invoice_date", "seats_billed",
            "total_amount", "expected_amount", "issue",
        )
    )


INVOICE_PRICE_MISMATCH_SQL = """
WITH inv AS (SELECT DISTINCT * FROM saas_invoices),
j AS (
  SELECT i.*, c.contract_id IS NOT NULL AS known, c.price_per_seat,
         i.seats_billed * c.price_per_seat
           * CASE WHEN c.billing_frequency = 'annual' THEN 12.0 ELSE 1.0 END AS expected_amount
  FROM inv i LEFT JOIN saas_contracts c ON c.contract_id = i.contract_id)
SELECT invoice_id, org_id, app_id, contract_id, invoice_date, seats_billed, total_amount,
       expected_amount,
       CASE WHEN NOT known THEN 'unknown_contract'
            WHEN price_per_seat IS NULL THEN 'no_price'
            ELSE 'amount_mismatch' END AS issue
FROM j
WHERE NOT known OR price_per_seat IS NULL OR abs(total_amount - expected_amount) > 0.01
"""


def billing_schedule(
    contracts: DataFrame, seats: DataFrame, settings: Settings, months: int = 12, seat_factor: float = 1.0
) -> DataFrame:
    """Expand each current contract into `months` first-of-month invoices ending at as_of's month.

    Billed seats = max(min_seats, floor(assigned x seat_factor)); amount =
    seats x price rounded half away from zero to cents.
    """
    assigned = seats.groupBy(*OA).agg(F.count(F.lit(1)).alias("assigned"))
    billed = F.greatest(
        F.col("min_seats").cast("long"),
        F.floor(F.coalesce(F.col("assigned"), F.lit(0)) * F.lit(float(seat_factor))).cast("long"),
    )
    return (
        latest_contracts(contracts)
        .join(assigned, OA, "left")
        .select(
            "org_id", "contract_id", "app_id", "currency", "price_per_seat",
            billed.alias("seats_billed"),
            F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("k"),
        )
        .select(
            "org_id", "contract_id", "app_id",
            F.add_months(F.lit(settings.as_of_month), -F.col("k")).alias("invoice_date"),
            "seats_billed",
            F.round(F.col("seats_billed") * F.col("price_per_seat"), 2).alias("total_amount"),
            "currency",
        )
    )


BILLING_SCHEDULE_SQL = oracle.with_ctes(
    {
        "c": LATEST_CONTRACTS_SQL,
        "seats": """
SELECT org_id, app_id, count(DISTINCT user_id) AS assigned FROM app_assignments GROUP BY org_id, app_id""",
    },
    f"""
SELECT c.org_id, c.contract_id, c.app_id,
       CAST(date_trunc('month', {oracle.AS_OF_DATE}) - to_months(k) AS DATE) AS invoice_date,
       CAST(greatest(c.min_seats, floor(coalesce(s.assigned, 0) * 1.0)) AS BIGINT) AS seats_billed,
       round(CAST(greatest(c.min_seats, floor(coalesce(s.assigned, 0) * 1.0)) AS BIGINT) * c.price_per_seat, 2)
           AS total_amount,
       c.currency
FROM c LEFT JOIN seats s ON s.org_id = c.org_id AND s.app_id = c.app_id
CROSS JOIN range(0, 12) AS r(k)
""",
)
