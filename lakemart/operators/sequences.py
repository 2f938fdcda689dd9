"""Skew-resistant operators over each key's time-ordered rows that never sort a whole key in one task.

A window partitioned only by key sends all rows of a hot key to one task. These operators split each key's rows into
consecutive buckets, process the buckets independently, and then combine them using one or two rows from each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.numbers import floor_div
from lakemart.functions.times import MINUTE_MS

BUCKET_MS = 10 * MINUTE_MS


def bucket_by_time(df: DataFrame, time_ms: str) -> DataFrame:
    """Bucket rows by time. For input unique by key and millisecond, a bucket has at most ``BUCKET_MS`` rows per key."""
    return df.withColumn("_bucket", floor_div(time_ms, BUCKET_MS))


def bucket_by_sort_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Bucket rows by range partitioning on sort order. This costs a shuffle, but can also split timestamp ties."""
    return df.repartitionByRange(*keys, *order).withColumn(
        "_bucket", F.spark_partition_id()
    )


def with_next(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``next`` struct with ``columns`` from the key's next row, or null for its last row."""
    return _with_adjacent_value(
        bucketed, keys, order, "next", F.lead(F.struct(*columns))
    )


def with_previous(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the key's previous row, or null for its first row."""
    return _with_adjacent_value(
        bucketed, keys, order, "previous", F.lag(F.struct(*columns))
    )


def _with_adjacent_value(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    offset_expr: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    is_interior = F.lag(F.lit(True)).over(window) & F.lead(F.lit(True)).over(window)
    # Move each bucket's first and last rows to the key's null bucket, so the second pass links them across buckets.
    linked = bucketed.withColumns(
        {
            name: offset_expr.over(window),
            "_bucket": F.when(is_interior, F.col("_bucket")),
        }
    )
    return linked.withColumn(name, F.coalesce(name, offset_expr.over(window))).drop(
        "_bucket"
    )


def as_of_join(
    facts: DataFrame,
    fact_ms: Column,
    states: DataFrame,
    state_ms: str,
    keys: Sequence[str],
) -> DataFrame:
    """Add a ``state`` struct to each fact: the key's latest row in ``states`` at or before the fact's time, or null.

    ``states`` must have at most one row per key and millisecond. Facts and states are sorted together and the state is
    forward-filled, so no fact is ever compared with more than one state.
    """
    bucket = floor_div("_at", BUCKET_MS).alias("_bucket")
    state = F.struct(*(column for column in states.columns if column not in keys))
    state_rows = states.dropna(subset=list(keys)).select(
        *keys, F.col(state_ms).alias("_at"), state.alias("state")
    )
    fact_rows = facts.select(
        *keys, fact_ms.alias("_at"), F.struct(*facts.columns).alias("_fact")
    )
    timeline = state_rows.unionByName(fact_rows, allowMissingColumns=True).select(
        "*", bucket
    )

    final_states = timeline.groupBy(*keys, "_bucket").agg(
        F.max_by("state", F.col("state")[state_ms]).alias("state"),
        F.bool_or(F.col("state").isNull()).alias("_has_facts"),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_states = final_states.withColumn(
        "state", F.last("state", ignorenulls=True).over(preceding_window)
    )
    initial_states = initial_states.filter(
        F.col("_has_facts") & F.col("state").isNotNull()
    ).drop("_has_facts")

    # A bucket's initial state has a null timestamp and sorts first. On timestamp ties, states sort before facts.
    fill_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_at", F.col("state").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = timeline.unionByName(
        initial_states, allowMissingColumns=True
    ).select(
        "_fact", F.last("state", ignorenulls=True).over(fill_window).alias("state")
    )
    return forward_filled.filter(F.col("_fact").isNotNull()).select("_fact.*", "state")


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_ms: str,
    gap_ms: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Aggregate each key's events into one row per session, with ``start_ms``, ``end_ms`` and ``sums``.

    An inactivity gap longer than ``gap_ms`` starts a new session. Events in a bucket of width ``gap_ms`` always share
    a session, so they are pre-aggregated before sorting.
    """
    buckets = events.groupBy(*keys, floor_div(time_ms, gap_ms).alias("_bucket")).agg(
        F.min(time_ms).alias("start_ms"),
        F.max(time_ms).alias("end_ms"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    window = Window.partitionBy(*keys).orderBy("_bucket")
    with_gap_flags = buckets.withColumn(
        "_paused", F.col("start_ms") - F.lag("end_ms").over(window) > gap_ms
    )
    with_session_ids = with_gap_flags.withColumn(
        "_session", F.count_if("_paused").over(window)
    )
    sessions = with_session_ids.groupBy(*keys, "_session").agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return sessions.drop("_session")


def count_funnel_steps_reached(
    events: DataFrame, keys: Sequence[str], time_ms: str, steps: Sequence[Column]
) -> DataFrame:
    """Count the funnel steps that each key has ``reached`` in order, with non-decreasing event timestamps.

    To avoid collecting all of a key's events in one task, each time bucket is reduced to a small transition table that
    maps every starting step to the step reached. The tables are then applied in time order.
    """
    step = F.coalesce(
        *(F.when(condition, number) for number, condition in enumerate(steps, 1))
    )
    bucket = F.when(step.isNotNull(), floor_div(time_ms, BUCKET_MS)).alias("_bucket")
    ordered_steps = F.sort_array(
        F.collect_set(F.when(step.isNotNull(), F.struct(time_ms, step.alias("step"))))
    )["step"]

    def advance_funnel(start_step: Column) -> Column:
        return F.aggregate(
            "_taken", start_step, lambda acc, x: F.when(x == acc + 1, x).otherwise(acc)
        )

    transitions = F.struct(
        "_bucket",
        F.transform(F.sequence(F.lit(0), F.lit(len(steps))), advance_funnel).alias(
            "leads"
        ),
    )
    reached = F.aggregate(
        F.sort_array(F.collect_list(transitions))["leads"],
        F.lit(0),
        lambda acc, table: table[acc],
    )
    return (
        events.groupBy(*keys, bucket)
        .agg(ordered_steps.alias("_taken"))
        .groupBy(*keys)
        .agg(reached.alias("reached"))
    )
