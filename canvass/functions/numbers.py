"""Sums and ratios with consistent null and zero handling across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

MONEY_SUM_TYPE = "decimal(22,2)"


def total(column: str | Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_money(column: str | Column) -> Column:
    """Sum amounts exactly, using a fixed decimal type that does not widen on re-aggregation."""
    return total(column).cast(MONEY_SUM_TYPE)


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or 0."""
    return try_divide(
        call_function("double", numerator), call_function("double", denominator)
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change between counts, truncated toward zero; null if `previous` is 0."""
    scaled_diff = (current - previous).cast("decimal(20,0)") * 100
    return when(previous != 0, call_function("div", scaled_diff, previous))
