"""Multi-grain aggregation in a single scan: grouping sets, exact distinct counts and merged measures.

In a cube, a rolled-up key is null and its boolean column ``all_<key>`` is true. This distinguishes totals from
groups whose key is null in the source data.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import alias_columns
from lakemart.functions.numbers import total

GroupingSets = Sequence[Sequence[str]]

# Sentinels for a rolled-up numeric key in marts and a rolled-up period in reports. TOTAL sorts after any date.
ALL = -10000
TOTAL = "TOTAL"

# This many (entity, cell) pairs use a few tens of megabytes in an aggregation's hash table.
PAIRS_PER_TASK = 250_000


def cube_grouping_sets(
    fixed_keys: Sequence[str], cube_keys: Sequence[str]
) -> GroupingSets:
    """Return the grouping sets of a cube over ``cube_keys``, with ``fixed_keys`` included in every set."""
    return [
        (*fixed_keys, *subset)
        for size in range(len(cube_keys) + 1)
        for subset in combinations(cube_keys, size)
    ]


def _grouping_keys(sets: GroupingSets) -> tuple[list[str], list[str]]:
    """Return all grouping keys, and the keys that are rolled up in at least one set."""
    keys = list(dict.fromkeys(key for key_set in sets for key in key_set))
    return keys, [key for key in keys if any(key not in key_set for key_set in sets)]


def cube(
    rows: DataFrame, sets: GroupingSets, measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate ``measures`` for each grouping set."""
    keys, rollup_keys = _grouping_keys(sets)
    return rows.groupingSets([list(key_set) for key_set in sets], *keys).agg(
        *((F.grouping(key) == 1).alias(f"all_{key}") for key in rollup_keys),
        *alias_columns(measures),
    )


def distinct_cube(
    rows: DataFrame,
    sets: GroupingSets,
    entity: str,
    distinct: Mapping[str, Column],
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``sums`` and an exact distinct count of non-null entities per ``distinct`` condition for each cube cell.

    ``count(distinct)`` would expand every row once per grouping set and again per condition. Since all conditions
    count the same entity, this pre-aggregates to one row per cell and entity and counts those rows instead.

    Rows are expanded per set with a generator, which unlike ``groupingSets`` preserves the input partitioning. If the
    input was last joined or grouped by the entity, only the aggregated cells are shuffled. Spark then sizes tasks
    without accounting for the expansion, so repartition such input using ``distinct_cube_partitions``.
    """
    sums = sums or {}
    keys, rollup_keys = _grouping_keys(sets)
    facts = rows.select(entity, *keys, *alias_columns(distinct), *alias_columns(sums))
    if rollup_keys:
        grains = [
            F.struct(
                *(F.lit(key not in key_set).alias(f"all_{key}") for key in rollup_keys)
            )
            for key_set in sets
        ]
        masked_keys = {
            key: F.when(~F.col(f"all_{key}"), F.col(key)) for key in rollup_keys
        }
        facts = facts.select("*", F.inline(F.array(*grains))).withColumns(masked_keys)

    cell_keys = [*keys, *(f"all_{key}" for key in rollup_keys)]
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    per_entity = facts.groupBy(entity, *cell_keys).agg(
        *(F.bool_or(name).alias(name) for name in distinct), *sum_exprs
    )
    count_exprs = [
        F.count(F.when(F.col(name), F.col(entity))).alias(name) for name in distinct
    ]
    return per_entity.groupBy(*cell_keys).agg(*count_exprs, *sum_exprs)


def distinct_cube_partitions(facts: DataFrame, sets: GroupingSets) -> int:
    """Estimate how many partitions by entity keep per-task memory in ``distinct_cube`` constant as the input grows.

    This counts ``facts`` eagerly, so pass the base table rather than the joined input of the cube.
    """
    num_partitions = math.ceil(facts.count() * len(sets) / PAIRS_PER_TASK)
    return max(num_partitions, facts.sparkSession.sparkContext.defaultParallelism)


def label_totals(
    cube_df: DataFrame, keys: Sequence[str], label: int | str = ALL
) -> DataFrame:
    """Replace the rolled-up ``keys`` of a cube with ``label``. Keys that are null in the source data stay null."""
    labelled = cube_df.withColumns(
        {key: F.when(F.col(f"all_{key}"), label).otherwise(F.col(key)) for key in keys}
    )
    return labelled.drop(*(f"all_{key}" for key in keys))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_and_sum(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames with different additive measures into one row per key, filling missing measures with 0."""
    df = union_by_name(dfs)
    return df.groupBy(*keys).agg(
        *(total(column).alias(column) for column in df.columns if column not in keys)
    )


def pivot_wide(
    rows: DataFrame, keys: Sequence[str], pivot_column: str, values: Sequence[int | str]
) -> DataFrame:
    """Pivot rows that are unique by ``keys`` and ``pivot_column``: every other column becomes ``<name>_<value>``."""
    measures = [name for name in rows.columns if name not in (*keys, pivot_column)]
    return rows.groupBy(*keys).agg(
        *(
            F.max(F.when(F.col(pivot_column) == value, F.col(name))).alias(
                f"{name}_{value}"
            )
            for value in values
            for name in measures
        )
    )
