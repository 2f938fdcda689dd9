"""Driver tables: hourly and daily full tables, daily increments and incrementally built snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import DAYS_PER_BATCH, LOCAL_ZONE
from lakemart.functions.columns import country_or_default, default_country
from lakemart.functions.times import format_epoch, to_local_epoch, format_local_time
from lakemart.operators.changelog import (
    changes_by_day,
    drop_deletes,
    states_by_day,
    states_by_hour,
)
from lakemart.operators.checks import with_unique_check
from lakemart.operators.snapshots import merge_snapshot_chain
from lakemart.periods import DAY, DayRange, HourRange, Zone
from lakemart.plans.dimensions.compaction import read_cumulative_log
from lakemart.sources.freshness import get_last_landed_day
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import (
    BY_COUNTRY_AND_DAY,
    BY_COUNTRY_AND_HOUR,
    BY_DAY,
    PartitionedTable,
)
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

WORK_STATE_COLUMNS = ("serv_mode", "serv_status", "order_rate", "is_bind")
PROFILE_COLUMNS = ("serv_mode", "order_rate", "is_bind", "city_id")
EPOCH_TIME_COLUMNS = (
    "register_time",
    "login_time",
    "first_bind_time",
    "end_service_time",
    "last_online_time",
    "last_offline_time",
)


def build_hourly_driver_snapshots(
    log: DataFrame, hours: HourRange, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return all non-deleted drivers as of each hourly run, with timestamps converted to local time."""
    local_times = {
        column: to_local_epoch(column, zone) for column in EPOCH_TIME_COLUMNS
    }
    states = states_by_hour(
        log,
        ["id"],
        [*WORK_STATE_COLUMNS, "language", *EPOCH_TIME_COLUMNS, "updated_at"],
        hours,
        convert={**local_times, "updated_time": format_local_time("updated_at", zone)},
    )
    columns = [
        "id",
        *WORK_STATE_COLUMNS,
        "language",
        *EPOCH_TIME_COLUMNS,
        "updated_time",
        default_country(),
        "dt",
        "hour",
    ]
    return drop_deletes(states).select(*columns)


def build_driver_dimension(
    log: DataFrame, days: DayRange, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return all non-deleted drivers as of the last hour of each local day."""
    times = {
        column: format_epoch(column, zone) for column in ("register_time", "login_time")
    }
    states = states_by_day(
        log,
        ["id"],
        [*PROFILE_COLUMNS, *times, "country_code"],
        days,
        zone,
        convert=times,
    )
    return drop_deletes(states).select(
        F.col("id").alias("driver_id"),
        *PROFILE_COLUMNS,
        *times,
        country_or_default(),
        "dt",
    )


def get_daily_driver_changes(
    log: DataFrame, days: DayRange | None = None, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Return the latest record per driver and local ingestion date, unless that record is a delete."""
    columns = [*WORK_STATE_COLUMNS, "city_id", F.col("__ts_ms").alias("changed_ms")]
    changes = drop_deletes(changes_by_day(log, ["id"], columns, days, zone))
    return changes.select("id", *WORK_STATE_COLUMNS, "city_id", "changed_ms", "dt")


def advance_driver_snapshots(
    log: DataFrame,
    table: PartitionedTable,
    days: DayRange,
    days_per_step: int = DAYS_PER_BATCH,
) -> None:
    """Incrementally build the daily snapshots for ``days``, assuming an empty snapshot before the first day.

    Resumes at the first day not marked done. All subsequent days are rebuilt, since they may depend on a partially
    written or cleared snapshot, and days are marked done strictly in order. A day with incomplete hourly input is
    written from the available data but not marked done, so the next run rebuilds it.
    """
    pending = table.pending_days(days)
    if not pending:
        return
    remaining_days = DayRange(pending[0].first, days.last)
    table.clear(remaining_days)
    last_landed_day = get_last_landed_day(log, remaining_days)
    if last_landed_day < days.last:
        logger.warning(
            "the changes after %s have not all landed, so those days are not marked done",
            last_landed_day,
        )
    for batch in remaining_days.split(days_per_step):
        changes = changes_by_day(
            log,
            [F.col("id").alias("driver_id")],
            [*PROFILE_COLUMNS, "language", "updated_at"],
            batch,
        )
        merge_input = drop_deletes(changes).withColumn(
            "updated_at", format_local_time("updated_at")
        )
        if batch.first > days.first:
            previous_snapshot = table.read(
                table.partitions(DayRange.single(batch.first - DAY))
            )
            merge_input = merge_input.unionByName(
                previous_snapshot.drop("country_code")
            )
        snapshots = merge_snapshot_chain(merge_input, ["driver_id"], batch.last).filter(
            on_days(batch)
        )
        written, emptied = table.replace(
            snapshots.withColumn("country_code", default_country()), batch
        )
        for period in (
            period
            for period in batch.labels
            if period <= (last_landed_day.isoformat(),)
        ):
            table.mark_done(
                partition
                for partition in written + emptied
                if table.period_of(partition) == period
            )


def driver_hourly_full(
    spark: SparkSession,
    source_dir: str,
    hours: HourRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load a full driver snapshot for each hour in ``hours``."""
    warehouse = Warehouse(spark, warehouse_dir)
    drivers = build_hourly_driver_snapshots(
        read_cumulative_log(warehouse, source_dir, "driver_changes", hours.first), hours
    )
    return warehouse.table("dwd_driver_hourly", BY_COUNTRY_AND_HOUR).load(
        drivers, hours
    )


def driver_dimension_daily(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
    zone: Zone = LOCAL_ZONE,
) -> DataFrame:
    """Load the daily driver dimension, failing if any day contains duplicate drivers."""
    warehouse = Warehouse(spark, warehouse_dir)
    log = read_cumulative_log(
        warehouse, source_dir, "driver_changes", zone.closing_hour(days.first)
    )
    drivers = with_unique_check(
        build_driver_dimension(log, days, zone), ["driver_id", "dt"]
    )
    return warehouse.table("dim_driver", BY_COUNTRY_AND_DAY).load(drivers, days)


def driver_daily_increment(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load one increment per local day (all days by default). Each day reads only its own 24 hourly partitions."""
    increments = get_daily_driver_changes(
        read_raw(spark, source_dir, "driver_changes"), days
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("dwd_driver_increment", BY_DAY)
        .load(increments, days)
    )


def driver_snapshot_chain(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge each day's driver changes into the previous snapshot and return the snapshots for all of ``days``.

    The initial snapshot is empty, so ``days`` must start on the first day of the change log.
    """
    table = Warehouse(spark, warehouse_dir).table(
        "dim_driver_chain", BY_COUNTRY_AND_DAY
    )
    advance_driver_snapshots(read_raw(spark, source_dir, "driver_changes"), table, days)
    return table.read(table.partitions(days))
