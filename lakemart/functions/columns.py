"""Helpers for boolean conditions and column-or-name arguments."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.defaults import DEFAULT_COUNTRY_CODE

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select`` and ``agg``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 otherwise, never null."""
    return F.when(condition, 1).otherwise(0)


def eval_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator. Select the result as a top-level column.

    Catalyst inlines ordinary expressions into every downstream filter on them, but never inlines a generator.
    """
    return F.explode(F.array(expr))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def country_or_default(country_code: ColumnOrName = "country_code") -> Column:
    """Return the country partition column, replacing nulls with the default country code."""
    return F.coalesce(country_code, F.lit(DEFAULT_COUNTRY_CODE)).alias("country_code")


def default_country() -> Column:
    """Return a constant country partition column for tables that are not split by country."""
    return F.lit(DEFAULT_COUNTRY_CODE).alias("country_code")
