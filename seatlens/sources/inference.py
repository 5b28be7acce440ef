"""Column types of text tables, found from every value.

Each value is summed up as the set of types that hold it without loss. The types of a column are those that all of its
values share, so summaries of parts merge in any order, and one misfit anywhere turns the column into text.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# The types in order of preference, each a bit of a value's set.
TYPE_BITS = {"boolean": 1, "bigint": 2, "double": 4, "date": 8, "timestamp": 16}

WHOLE_NUMBER = r"\A(?:0|-?[1-9][0-9]*)\z"
# No needless leading zeros: 007 and 00.5 are text.
NUMBER = r"\A-?(?:(?:0|[1-9][0-9]*)(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"


def fitting_types(value: Column) -> Column:
    """Bits of the types that hold a text value; 0 if only text does, NULL for NULL.

    A whole number fits double only if a double holds all its digits, so long numeric ids stay whole.
    """
    as_double = value.try_cast("double")
    size, digits = F.abs(as_double), F.abs(value.try_cast("decimal(38,0)"))
    # From 2**63 on a double is a multiple of 2**11. Its two halves are compared, since casts to decimal keep 17 digits only.
    high = F.floor(size / 2.0**64)
    low = F.floor((size - high * 2.0**64) / 2.0**11).cast("decimal(20,0)") * 2**11
    half = F.lit(Decimal(2**64))
    large = (F.call_function("div", digits, half) == high) & (digits % half == low)
    double_bit = F.when(F.when(size < 2.0**63, as_double.try_cast("bigint") == value.try_cast("bigint")).otherwise(large), 4).otherwise(0)
    return (
        F.when(value.isNull(), F.lit(None).cast("int"))
        .when(~value.rlike(r"\A[-.0-9]"), F.when(F.lower(value).isin("true", "false"), 1).otherwise(0))
        .when(value.rlike(WHOLE_NUMBER), F.when(value.try_cast("bigint").isNotNull(), 2).otherwise(0).bitwiseOR(double_bit))
        .when(value.rlike(NUMBER), F.when(F.abs(as_double) < float("inf"), 4).otherwise(0))
        .when(value.rlike(DATE), F.when(value.try_cast("date").isNotNull(), 8).otherwise(0))
        .when(value.rlike(TIMESTAMP), F.when(value.try_cast("timestamp").isNotNull(), 16).otherwise(0))
        .otherwise(0)
    )


def column_types(text: DataFrame) -> DataFrame:
    """(column_name, inferred_type, filled_values) for each column of a table of text, in one aggregation over all rows.

    A column without values is ``string``.
    """
    aggs = []
    for place, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        aggs += [F.bit_and(fitting_types(value)).alias(f"_types{place}"), F.count(value).alias(f"_filled{place}")]
    columns = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"_types{place}").alias("types"), F.col(f"_filled{place}").alias("filled_values"))
        for place, name in enumerate(text.columns)
    ]
    first_fit = F.coalesce(*[F.when(F.col("types").bitwiseAND(bit) > 0, F.lit(name)) for name, bit in TYPE_BITS.items()], F.lit("string"))
    return text.agg(*aggs).select(F.inline(F.array(*columns))).select("column_name", first_fit.alias("inferred_type"), "filled_values")


def typed(text: DataFrame, types: Iterable[Row]) -> DataFrame:
    """The table with each column cast to the type that column_types found for it."""
    return text.select(*[F.col(f"`{column['column_name']}`").cast(column["inferred_type"]).alias(column["column_name"]) for column in types])
