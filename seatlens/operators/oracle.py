"""Shared pieces of the DuckDB SQL that tests hold each operator against.

Each operator module keeps, beside its code, an independent SQL statement
(a ``*_SQL`` constant) for the same result over the raw tables registered
as views under their own names. The statements are written for the default
Settings; timestamps are compared in UTC.
"""

from seatlens.settings import Settings

_DEFAULT = Settings()

AS_OF = f"TIMESTAMPTZ '{_DEFAULT.as_of_utc:%Y-%m-%d %H:%M:%S}+00'"
AS_OF_DATE = f"DATE '{_DEFAULT.as_of_date:%Y-%m-%d}'"
ACTIVE_DAYS = _DEFAULT.active_days
SPEND_WINDOW_START = f"DATE '{_DEFAULT.spend_window_start:%Y-%m-%d}'"


def utc_date(col: str) -> str:
    """DuckDB expression for the UTC calendar date of a timestamptz column."""
    return f"CAST(({col}) AT TIME ZONE 'UTC' AS DATE)"


def utc_month(col: str) -> str:
    return f"CAST(date_trunc('month', {utc_date(col)}) AS DATE)"


def with_ctes(ctes: dict[str, str], final: str) -> str:
    """Compose named statements as CTEs in front of a final SELECT."""
    body = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {body}\n{final}"
