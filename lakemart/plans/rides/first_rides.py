"""Snapshots of each passenger's first completed ride, which let daily jobs avoid a full scan of the orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.periods import DAY, DayRange
from lakemart.plans.rides.rules import is_completed
from lakemart.sources.freshness import RawFiles
from lakemart.sources.partitions import day_partition_column, not_archived
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse

FIRST_RIDES_TABLE = "dim_passenger_first_ride"


def get_completed_rides(orders: DataFrame) -> DataFrame:
    """Return the ``passenger_id``, ``create_time`` and ``dt`` of completed orders, including test orders."""
    return orders.filter(is_completed() & F.col("passenger_id").isNotNull()).select(
        "passenger_id", "create_time", "dt"
    )


def _is_loaded_by(dt: str) -> Column:
    return ~not_archived() | (F.col("dt") <= dt)


def read_ride_history(
    warehouse: Warehouse, source_dir: str, stored_by: date
) -> DataFrame:
    """Read a set of completed rides that includes every passenger's first ride.

    Unions the latest snapshot on or before ``stored_by`` with all completed rides that it does not cover.
    """
    table = warehouse.table(FIRST_RIDES_TABLE, BY_DAY)
    snapshot_period = table.last_done((stored_by.isoformat(),))
    if snapshot_period is None:
        return get_completed_rides(read_raw(warehouse.spark, source_dir, "ride_orders"))
    order_files = RawFiles(warehouse.spark, source_dir, "ride_orders")
    unprocessed = order_files.not_covered_by(table, snapshot_period)
    if unprocessed is None:
        return get_completed_rides(order_files.rows)
    incremental_orders = order_files.rows.filter(
        ~_is_loaded_by(*snapshot_period)
    ).union(unprocessed.filter(_is_loaded_by(*snapshot_period)))
    return get_completed_rides(incremental_orders).unionByName(
        table.read_done([snapshot_period])
    )


def passenger_first_rides(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Snapshot each passenger's first completed ride among orders loaded up to ``day``, for the passenger cube.

    Builds incrementally on the latest earlier snapshot and picks up orders added or corrected since then.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fingerprints = RawFiles(spark, source_dir, "ride_orders").stamps()
    rides = read_ride_history(warehouse, source_dir, stored_by=day - DAY).filter(
        _is_loaded_by(day.isoformat())
    )
    first_rides = rides.groupBy("passenger_id").agg(
        F.min("create_time").alias("create_time"), day_partition_column(day)
    )
    return warehouse.table(FIRST_RIDES_TABLE, BY_DAY).load(
        first_rides, DayRange.single(day), stamps=fingerprints
    )
