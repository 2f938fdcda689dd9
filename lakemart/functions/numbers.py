"""Sums, ratios and number formatting. Rounding is done on decimals, so ties always round half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.columns import ColumnOrName, as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"
INTEGER_DECIMAL_TYPE = "decimal(19,0)"


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full bigint range."""
    value = as_column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over rows matching ``where``, returning 0 instead of null if there are no values."""
    return or_zero(F.sum(value if where is None else F.when(where, as_column(value))))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded ratio, or null if the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), denominator)


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format the ratio of two integers as a percentage with one or two decimals, such as ``50.0%`` or ``33.33%``."""
    percent = F.round(
        F.try_divide(
            as_column(numerator).cast(INTEGER_DECIMAL_TYPE) * 100,
            as_column(denominator).cast(INTEGER_DECIMAL_TYPE),
        ),
        2,
    )
    return F.concat(F.regexp_replace(percent.cast("string"), "0$", ""), F.lit("%"))


def format_thousands(amount: ColumnOrName) -> Column:
    """Format a decimal as an integer with thousands separators, rounding first to avoid half-even rounding."""
    return F.format_number(F.round(amount, 0), 0)
