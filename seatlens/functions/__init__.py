"""Column expressions shared by the operators (all JVM-side built-ins)."""

from seatlens.functions.expressions import (
    as_utc_timestamp_literal,
    day_of,
    money_text,
    month_of,
    percent_text,
    plain_number_text,
    safe_divide,
    size_band,
    slug,
)

__all__ = [
    "as_utc_timestamp_literal",
    "day_of",
    "money_text",
    "month_of",
    "percent_text",
    "plain_number_text",
    "safe_divide",
    "size_band",
    "slug",
]
