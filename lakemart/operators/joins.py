"""Joins that enrich facts with dimensions and child aggregates while avoiding fan-out and data skew."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import alias_columns
from lakemart.sources.scratch import materialize_with_count

# A narrow dimension with up to this many rows takes at most a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# A key is hot if it has more than MIN_SLICE_ROWS fact rows and more than 1 / MAX_HOT_KEYS of all fact rows.
MAX_HOT_KEYS = 10_000
MIN_SLICE_ROWS = 20_000

# This many narrow rows use a few tens of megabytes in the sort phase of a join.
ROWS_PER_JOIN_TASK = 500_000


def join_child_aggregates(
    parents: DataFrame,
    children: DataFrame,
    join_keys: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Pre-aggregate child rows and left-join them to their parents. Parents without children get nulls."""
    return parents.join(
        children.groupBy(*join_keys).agg(*alias_columns(measures)),
        list(join_keys),
        "left",
    )


def filter_to_parent_key_range(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Filter child rows to the parents' min/max key range, which retains every child that has a parent.

    Keys are auto-incrementing, so a few days of parents span a narrow range. The bounds are computed eagerly so that
    predicate pushdown can skip whole files when scanning the children.
    """
    min_key, max_key = parents.agg(F.min(key), F.max(key)).first()
    return children.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))


def estimate_join_partitions(*tables: DataFrame) -> int:
    """Estimate how many partitions keep per-task memory constant in a chain of joins on a unique key.

    By default, Spark sizes tasks by compressed bytes and caps their number at ``spark.sql.shuffle.partitions``.
    This counts ``tables`` eagerly, so pass the base tables behind the join inputs.
    """
    num_partitions = math.ceil(
        sum(table.count() for table in tables) / ROWS_PER_JOIN_TASK
    )
    return max(num_partitions, tables[0].sparkSession.sparkContext.defaultParallelism)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    dimension_row_count: int | None = None,
    counted_in: DataFrame | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Left-join facts to a narrow dimension that is unique by ``join_keys``, handling key skew.

    The dimension is broadcast if ``dimension_row_count``, a measured upper bound, is small. Otherwise each hot key,
    including null, is salted with a hash of the ``spread_by`` column, and its dimension row is replicated per salt.

    Hot keys are detected eagerly by scanning the facts' join keys. If the facts are expensive to compute, pass their
    base table as ``counted_in``. The scan is skipped if the dimension has per-key fact counts in ``count_column``.
    """
    if dimension_row_count is not None and dimension_row_count <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), list(join_keys), "left")
    if count_column:
        key_counts = dimension.select(*join_keys, F.col(count_column).alias("count"))
    else:
        key_counts = (
            (facts if counted_in is None else counted_in).groupBy(*join_keys).count()
        )
    hot_keys, hot_key_count = materialize_with_count(
        _find_hot_keys(key_counts, join_keys)
    )
    if not hot_key_count:
        return facts.join(dimension, list(join_keys), "left")

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", F.struct(*join_keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return (
            joined.fillna({"_slices": 1})
            .withColumn("_slice", salt)
            .drop("_key", "_slices")
        )

    salted_facts = with_salt(facts, F.pmod(F.xxhash64(spread_by), "_slices"))
    salted_dimension = with_salt(
        dimension, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )
    return salted_facts.join(salted_dimension, [*join_keys, "_slice"], "left").drop(
        "_slice"
    )


def _find_hot_keys(key_counts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the hot keys and their salt counts. The threshold guarantees fewer than ``MAX_HOT_KEYS`` results."""
    rows_per_salt = F.greatest(
        key_counts.agg(F.sum("count")).scalar() / MAX_HOT_KEYS, F.lit(MIN_SLICE_ROWS)
    )
    salt_count = F.ceil(F.col("count") / rows_per_salt).alias("_slices")
    return key_counts.select(F.struct(*join_keys).alias("_key"), salt_count).filter(
        F.col("_slices") > 1
    )
