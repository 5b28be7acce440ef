"""Reusable column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF. Date functions assume
the session time zone is UTC (see ``seatlens.session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_utc_timestamp_literal(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime."""
    return F.lit(value.astimezone(dt.timezone.utc)).cast("timestamp")


def month_of(col: Column | str) -> Column:
    """First day of the UTC calendar month of a date or timestamp."""
    return F.trunc(F.to_date(col), "month")


def day_of(col: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(col)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Double division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def slug(col: Column | str, max_len: int = 15, fallback: str = "org") -> Column:
    """Lower-case, keep only a-z and 0-9, cut to max_len; fallback if empty."""
    cleaned = F.substring(F.regexp_replace(F.lower(col), "[^a-z0-9]", ""), 1, max_len)
    return F.when(F.length(cleaned) > 0, cleaned).otherwise(F.lit(fallback))


# Employee size bands: lower bound of each band and its label, ascending.
SIZE_BANDS = (
    (1000, "1000+"),
    (500, "500-999"),
    (250, "250-499"),
    (100, "100-249"),
)
SMALLEST_BAND = "1-99"


def size_band(employee_count: Column | str) -> Column:
    """Employee band of a headcount; NULL stays NULL, below 1 is the smallest band."""
    count = F.col(employee_count) if isinstance(employee_count, str) else employee_count
    expr = F.when(count.isNull(), F.lit(None).cast("string"))
    for lower, label in SIZE_BANDS:
        expr = expr.when(count >= lower, F.lit(label))
    return expr.otherwise(F.lit(SMALLEST_BAND))


def money_text(col: Column) -> Column:
    """`$` + whole dollars with thousands separators (halves to even); NULL shows $0.

    Amounts are first rounded to 6 decimals so that summation noise (4150.500000000001
    for a true 4150.50) does not decide which way a half rounds.
    """
    amount = F.bround(F.coalesce(col.cast("double"), F.lit(0.0)), 6)
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, 0), 0))


def percent_text(ratio: Column) -> Column:
    """Ratio as a percentage with one decimal (halves to even); NULL stays NULL."""
    rounded = F.bround(F.bround(ratio * F.lit(100.0), 9), 1)
    return F.when(ratio.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.format_string("%.1f", rounded), F.lit("%"))
    )


def plain_number_text(col: Column) -> Column:
    """Plain decimal text of a double (no exponent).

    Spark itself prints doubles outside [1e-3, 1e7) in scientific notation. Trailing zeros are dropped.
    """
    value = col.cast("double")
    text = F.regexp_replace(F.format_string("%.30f", value), r"(\.\d+?)0+$", "$1")
    return F.when(value.isNotNull(), text)
