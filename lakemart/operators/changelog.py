"""Current state, historical snapshots and incremental changes from a change data capture (CDC) log.

Each log record holds the full row plus CDC metadata: ``__ts_ms``, ``__file`` and ``__pos`` give its log position,
``__deleted`` marks a delete, and ``dt`` and ``hour`` identify the UTC partition in which it landed.

The latest record per key is always selected with an aggregation. Each input task aggregates its records before the
shuffle, so even a hot key that accounts for a third of the log sends its reducer only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.columns import ColumnOrName
from lakemart.functions.numbers import total
from lakemart.functions.times import (
    epoch_hour_to_date,
    format_date,
    hour_partition,
    partition_epoch_hour,
)
from lakemart.periods import HOUR, DayRange, HourRange, Zone, epoch_hour
from lakemart.sources.partitions import in_hours, on_days, through_hour

LOG_POSITION_COLUMNS = ("__ts_ms", "__file", "__pos")


def log_order() -> Column:
    """Return a sort key for source write order. Zero-padding makes the 64-bit position sort numerically."""
    return F.struct("__ts_ms", "__file", F.lpad("__pos", 20, "0").alias("__pos"))


def is_live() -> Column:
    return (F.col("__deleted") == "false").alias("is_live")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    order_by: Column,
    columns: Sequence[ColumnOrName],
) -> DataFrame:
    """Return one row per key, taking ``columns`` (including nulls) from the row with the greatest ``order_by``.

    Spark sorts by the keys for this aggregation, which is fastest with the highest-cardinality key first.
    """
    packed_df = df.select(
        *keys, order_by.alias("_order"), F.struct(*columns).alias("_row")
    )
    key_names = packed_df.columns[: len(keys)]
    return (
        packed_df.groupBy(*key_names)
        .agg(F.max_by("_row", "_order").alias("_row"))
        .select(*key_names, "_row.*")
    )


def get_latest_records(
    log: DataFrame, keys: Sequence[ColumnOrName], columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest record per key, with ``is_live`` false if that record is a delete.

    For a sharded source whose shards reuse ids, include ``__table`` in the key.
    """
    return latest_per_key(log, keys, log_order(), [*columns, is_live()])


def drop_deletes(df: DataFrame) -> DataFrame:
    """Drop delete records. Call this after selecting the latest records, or a delete would expose an older row."""
    return df.filter("is_live").drop("is_live")


def current_state(
    log: DataFrame, keys: Sequence[ColumnOrName], columns: Sequence[ColumnOrName]
) -> DataFrame:
    """Reconstruct the current state of the source table from the log."""
    return drop_deletes(get_latest_records(log, keys, columns))


def changes_by_day(
    log: DataFrame,
    keys: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    days: DayRange | None = None,
    zone: Zone = LOCAL_ZONE,
    grace_hours: int = 0,
) -> DataFrame:
    """Return the latest record per key and local day ``dt``, from its 24 partitions and the next ``grace_hours``."""
    if days is not None:
        hours = zone.hours_of(days)
        log = log.filter(
            in_hours(HourRange(hours.first, hours.last + grace_hours * HOUR))
        )
    epoch_day = F.unix_date(epoch_hour_to_date(partition_epoch_hour(), zone))
    if grace_hours:
        epoch_day = F.explode(
            F.sequence(
                F.unix_date(
                    epoch_hour_to_date(partition_epoch_hour() - grace_hours, zone)
                ),
                epoch_day,
            )
        )
    dated_df = log.withColumn("_day", epoch_day).withColumn(
        "dt", format_date(F.date_from_unix_date("_day"))
    )
    return get_latest_records(
        dated_df.filter(on_days(days)) if grace_hours else dated_df,
        [*keys, "dt"],
        columns,
    )


def changes_by_hour(
    log: DataFrame,
    keys: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    hours: HourRange,
    grace_hours: int,
) -> DataFrame:
    """Return the latest record per key and ``hour_number``, from its partition and the next ``grace_hours``."""
    filtered_df = log.filter(
        in_hours(HourRange(hours.first, hours.last + grace_hours * HOUR))
    )
    exploded_df = filtered_df.withColumn(
        "hour_number",
        F.explode(
            F.sequence(partition_epoch_hour() - grace_hours, partition_epoch_hour())
        ),
    )
    in_range = F.col("hour_number").between(
        epoch_hour(hours.first), epoch_hour(hours.last)
    )
    return get_latest_records(
        exploded_df.filter(in_range), [*keys, "hour_number"], columns
    )


def states_by_hour(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    hours: HourRange,
    convert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return hourly snapshots: the latest record per key across all partitions up to each run's ``dt`` and ``hour``.

    ``convert`` derives columns once per state, before the state is exploded across the runs for which it is valid.
    """
    states_df = _states_by_run(log, keys, columns, hours, convert)
    return states_df.withColumns(hour_partition("_run")).drop("_run")


def states_by_day(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    days: DayRange,
    zone: Zone = LOCAL_ZONE,
    convert: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return daily snapshots: the state of each key as of the last hour of each local day ``dt``."""
    states_df = _states_by_run(log, keys, columns, zone.closing_hours(days), convert)
    return states_df.withColumn(
        "dt", format_date(epoch_hour_to_date("_run", zone))
    ).drop("_run")


def key_counts_by_day(
    log: DataFrame, keys: Sequence[str], days: DayRange, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Count ``live_keys`` and ``deleted_keys`` per ``states_by_day`` snapshot, aggregating before exploding by day."""
    runs = zone.closing_hours(days)
    spans_df = (
        _state_spans(log, keys, [], runs).groupBy("_run", "_until", "is_live").count()
    )
    live = F.col("is_live")
    counts = (
        total("count", where=live).alias("live_keys"),
        total("count", where=~live).alias("deleted_keys"),
    )
    return (
        _explode_runs(spans_df, runs)
        .groupBy(format_date(epoch_hour_to_date("_run", zone)).alias("dt"))
        .agg(*counts)
    )


def _states_by_run(
    log: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    runs: HourRange,
    convert: Mapping[str, Column] | None,
) -> DataFrame:
    return _explode_runs(
        _state_spans(log, keys, columns, runs).withColumns(dict(convert or {})), runs
    )


def _explode_runs(spans_df: DataFrame, runs: HourRange) -> DataFrame:
    return spans_df.withColumn(
        "_run", F.explode(F.sequence("_run", "_until", F.lit(runs.step)))
    ).drop("_until")


def _state_spans(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str], runs: HourRange
) -> DataFrame:
    """Return each state with its validity interval, ``_run`` through ``_until``, in a single scan of the log.

    Each record is assigned to the first run that includes it, then deduplicated to one row per key and run. A running
    maximum by log position carries the latest record forward, so a late-arriving record never overwrites a newer one.
    """
    start_hour = epoch_hour(runs.first)
    end_hour = epoch_hour(runs.last)
    first_run = F.greatest(
        partition_epoch_hour()
        + F.pmod(start_hour - partition_epoch_hour(), F.lit(runs.step)),
        F.lit(start_hour),
    )
    latest_df = latest_per_key(
        log.filter(through_hour(runs.last)),
        [*keys, first_run.alias("_run")],
        log_order(),
        [log_order().alias("_position"), F.struct(*columns, is_live()).alias("_state")],
    )
    run_window = Window.partitionBy(*keys).orderBy("_run")
    spans_df = latest_df.select(
        *keys,
        "_run",
        F.coalesce(F.lead("_run").over(run_window) - 1, F.lit(end_hour)).alias(
            "_until"
        ),
        F.max_by("_state", "_position").over(run_window).alias("_state"),
    )
    return spans_df.select(*keys, "_state.*", "_run", "_until")
