"""Passenger tables: the hourly full table, the daily dimension and snapshots updated from daily changes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.errors import DuplicateKeys, InputNotReady
from lakemart.functions.columns import country_or_default, default_country
from lakemart.functions.times import format_epoch, to_local_epoch, format_local_time
from lakemart.operators.changelog import (
    current_state,
    get_latest_records,
    drop_deletes,
    states_by_day,
)
from lakemart.operators.checks import find_duplicate_keys
from lakemart.operators.snapshots import merge_snapshot, diff_snapshots, upsert_snapshot
from lakemart.periods import DAY, UTC, DayRange, HourRange, Zone
from lakemart.plans.dimensions.compaction import read_cumulative_log
from lakemart.sources.freshness import get_last_landed_day
from lakemart.sources.partitions import (
    day_partition_column,
    in_hours,
    on_day,
    on_days,
    through_hour,
)
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_COUNTRY_AND_HOUR, BY_DAY
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

KEY_COLUMNS = ["passenger_id"]
STATE_COLUMNS = ("take_order", "avg_score", "balance", "city_id")
EPOCH_TIME_COLUMNS = ("register_time", "login_time")
SNAPSHOT_COLUMNS = (
    *STATE_COLUMNS,
    "inviter_id",
    "language",
    *EPOCH_TIME_COLUMNS,
    "updated_at",
)


def build_passenger_dimension(
    log: DataFrame, snapshots: DataFrame, days: DayRange, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return non-deleted passengers as of the end of each local day, left-joined to that day's snapshot."""
    states = drop_deletes(
        states_by_day(log, ["id"], ["language", "country_code"], days, zone)
    )
    attributes = (
        snapshots.filter(on_days(days))
        .select("dt", *KEY_COLUMNS, *STATE_COLUMNS, *EPOCH_TIME_COLUMNS)
        .distinct()
    )
    return (
        states.withColumnRenamed("id", "passenger_id")
        .join(attributes, [*KEY_COLUMNS, "dt"], "left")
        .select(
            *KEY_COLUMNS,
            "language",
            *STATE_COLUMNS,
            # Snapshot timestamps are already in local time.
            *(format_epoch(column, UTC).alias(column) for column in EPOCH_TIME_COLUMNS),
            country_or_default(),
            "dt",
        )
    )


def _get_daily_snapshot(snapshots: DataFrame, day: date) -> DataFrame:
    return (
        snapshots.filter(on_day(day))
        .select(*KEY_COLUMNS, *SNAPSHOT_COLUMNS, "country_code")
        .dropDuplicates(KEY_COLUMNS)
    )


def _get_daily_changes(log: DataFrame, day: date, zone: Zone) -> DataFrame:
    key = [F.col("id").alias("passenger_id")]
    columns = [*SNAPSHOT_COLUMNS, "country_code"]
    return get_latest_records(
        log.filter(in_hours(zone.hours_of(DayRange.single(day)))), key, columns
    )


def merged_passengers(
    snapshots: DataFrame, log: DataFrame, day: date, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Merge the changes for ``day`` into the previous day's snapshot, column by column.

    Matches the behaviour of the legacy nightly table: rows are never deleted, nulls never overwrite values, and the
    time zone offset is applied even to unset timestamps.
    """
    local_times = {
        column: F.col(column) + zone.offset_seconds for column in EPOCH_TIME_COLUMNS
    }
    merged = merge_snapshot(
        _get_daily_snapshot(snapshots, day - DAY),
        _get_daily_changes(log, day, zone).withColumns(local_times),
        KEY_COLUMNS,
    )
    return merged.select(
        *KEY_COLUMNS, *SNAPSHOT_COLUMNS, default_country(), day_partition_column(day)
    )


def upserted_passengers(
    snapshots: DataFrame, log: DataFrame, day: date, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Upsert the changes for ``day`` into the previous day's snapshot as whole rows, applying deletes and nulls."""
    local_times = {
        column: to_local_epoch(column, zone) for column in EPOCH_TIME_COLUMNS
    }
    upserted = upsert_snapshot(
        _get_daily_snapshot(snapshots, day - DAY),
        _get_daily_changes(log, day, zone).withColumns(local_times),
        KEY_COLUMNS,
    )
    return upserted.select(
        *KEY_COLUMNS, *SNAPSHOT_COLUMNS, country_or_default(), day_partition_column(day)
    )


def passenger_hourly_full(
    spark: SparkSession,
    source_dir: str,
    day: date,
    hour: int,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load a full passenger snapshot as of the given UTC hour."""
    warehouse = Warehouse(spark, warehouse_dir)
    period = HourRange.single(day, hour)
    log = read_cumulative_log(
        warehouse, source_dir, "passenger_changes", period.first
    ).filter(through_hour(period.last))
    passengers = current_state(
        log, ["id"], [*STATE_COLUMNS, "inviter_id", "language", "updated_at"]
    ).withColumns(
        {
            "updated_at": format_local_time("updated_at"),
            "country_code": default_country(),
            "dt": day_partition_column(day),
            "hour": F.lit(f"{hour:02d}"),
        }
    )
    return warehouse.table("dwd_passenger_hourly", BY_COUNTRY_AND_HOUR).load(
        passengers, period
    )


def passenger_dimension_daily(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the daily passenger dimension.

    Days with duplicate passengers are cleared, and ``DuplicateKeys`` is raised after the valid days are loaded.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = read_cumulative_log(
        warehouse, source_dir, "passenger_changes", LOCAL_ZONE.closing_hour(days.first)
    )
    passengers = materialize(
        build_passenger_dimension(
            log, read_raw(spark, source_dir, "passenger_snapshots"), days
        )
    )
    rejected_days = sorted(
        find_duplicate_keys(passengers, [*KEY_COLUMNS, "dt"])
        .agg(F.collect_set("dt"))
        .first()[0]
    )
    table = warehouse.table("dim_passenger", BY_COUNTRY_AND_DAY)
    table.clear((dt,) for dt in rejected_days)
    valid_days = [(dt,) for (dt,) in days.labels if dt not in rejected_days]
    loaded = table.load(passengers.filter(~F.col("dt").isin(rejected_days)), valid_days)
    if rejected_days:
        raise DuplicateKeys(
            f"a passenger occurs more than once on {', '.join(rejected_days)}; all other days are loaded"
        )
    return loaded


def _advance_snapshot(
    warehouse: Warehouse,
    source_dir: str,
    name: str,
    day: date,
    apply_changes: Callable[..., DataFrame],
) -> DataFrame:
    """Load ``day`` from the previous day's batch snapshot, marking it done only if its change data is complete."""
    log = read_raw(warehouse.spark, source_dir, "passenger_changes")
    snapshots = read_raw(warehouse.spark, source_dir, "passenger_snapshots")
    if snapshots.filter(on_day(day - DAY)).isEmpty():
        raise InputNotReady(f"there is no passenger snapshot of {day - DAY}")
    table = warehouse.table(name, BY_COUNTRY_AND_DAY)
    period = DayRange.single(day)
    passengers = apply_changes(snapshots, log, day)
    if get_last_landed_day(log, period) == day:
        return table.load(passengers, period)
    logger.warning(
        "the changes of %s have not all landed, so the day is not marked done", day
    )
    written, _ = table.replace(passengers, period)
    return table.read(written, passengers.schema)


def passenger_snapshot_merge(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a day's passenger table by merging its changes into the previous day's snapshot, which must exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    return _advance_snapshot(
        warehouse, source_dir, "dim_passenger_merged", day, merged_passengers
    )


def passenger_snapshot_upsert(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load a day's passenger table by upserting its changes into the previous day's snapshot, which must exist.

    If both the snapshots and the change log are empty, return an empty DataFrame without modifying the table.
    """
    log, snapshots = (
        read_raw(spark, source_dir, name)
        for name in ("passenger_changes", "passenger_snapshots")
    )
    if snapshots.isEmpty() and log.isEmpty():
        return upserted_passengers(snapshots, log, day)
    warehouse = Warehouse(spark, warehouse_dir)
    return _advance_snapshot(
        warehouse, source_dir, "dim_passenger_upserted", day, upserted_passengers
    )


def snapshots_to_increments(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Diff consecutive daily snapshots and load the inserted, updated and deleted passengers."""
    increments = diff_snapshots(
        read_raw(spark, source_dir, "passenger_snapshots"), KEY_COLUMNS, days
    )
    increments = increments.select(
        "dt",
        *KEY_COLUMNS,
        "change_type",
        "take_order",
        "balance",
        "city_id",
        "login_time",
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("dwd_passenger_increment", BY_DAY)
        .load(increments, days)
    )
