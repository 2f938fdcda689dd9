"""Pipeline from source deliveries to the driver supply mart. Each layer reads only persisted upstream tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.numbers import MONEY_TOTAL_TYPE, total
from lakemart.functions.times import (
    epoch_millis_to_date,
    epoch_seconds_to_date,
    format_date,
    null_if_unset,
    epoch_in_range,
)
from lakemart.operators.changelog import latest_per_key, drop_deletes, states_by_day
from lakemart.operators.joins import join_child_aggregates
from lakemart.periods import DayRange
from lakemart.plans.rides.rules import is_completed, order_date
from lakemart.sources.catalog import CatalogTable
from lakemart.sources.landing import (
    DELIVERY_COLUMN,
    list_delivery_periods,
    with_change_hour,
)
from lakemart.sources.promotion import promote_raw_table
from lakemart.sources.raw import read_raw
from lakemart.sources.schemas import RAW_SCHEMAS
from lakemart.sources.tables import (
    BY_COUNTRY_AND_DAY,
    BY_DAY,
    BY_HOUR,
    parse_partition_values,
)
from lakemart.sources.warehouse import Warehouse

# Partition columns of each raw table in a delivery, excluding the delivery column.
SOURCE_PARTITIONING = {"driver_changes": BY_HOUR, "ride_orders": BY_DAY}


def compute_driver_supply(drivers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate driver counts and completed rides by day and the driver's city, regardless of the ride's city."""
    completed_rides = orders.filter(is_completed()).withColumn(
        "dt", format_date(order_date())
    )
    driver_stats = join_child_aggregates(
        drivers,
        completed_rides,
        ["driver_id", "dt"],
        {"rides": F.count("*"), "gmv": F.sum("price")},
    )
    return driver_stats.groupBy("dt", "city_id").agg(
        F.count("*").alias("driver_cnt"),
        F.count_if(F.col("is_bind") == 1).alias("bound_cnt"),
        F.count_if(
            format_date(epoch_seconds_to_date(null_if_unset("register_time")))
            == F.col("dt")
        ).alias("new_cnt"),
        F.count("rides").alias("finishing_driver_cnt"),
        total("rides").alias("finished_cnt"),
        total("gmv").cast(MONEY_TOTAL_TYPE).alias("gmv"),
    )


class SupplyMart:
    """Manages the raw tables, detail tables, driver dimension and supply mart in one warehouse.

    Before a delivery is written, the success markers of all affected partitions are cleared, starting at the mart and
    moving upstream. An interrupted run therefore never leaves a stale partition marked complete.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str | None = None) -> None:
        self.spark = spark
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.raw = {name: self._raw_table(name) for name in SOURCE_PARTITIONING}
        self.dimension = self.warehouse.table("dim_driver_by_change_day", BY_DAY)
        self.mart = self.warehouse.table("app_driver_supply", BY_DAY)

    def ingest(self, delivery_dir: str) -> None:
        """Ingest a delivery, using its directory name as its ID and replacing any earlier delivery with that ID."""
        delivery_id = delivery_dir.rstrip("/").rsplit("/", 1)[-1]
        incoming_dfs = {
            name: read_raw(self.spark, delivery_dir, name).withColumn(
                DELIVERY_COLUMN, F.lit(delivery_id)
            )
            for name in SOURCE_PARTITIONING
        }
        incoming_dfs["driver_changes"] = with_change_hour(
            incoming_dfs["driver_changes"]
        )
        overwrite_periods = {
            name: list_delivery_periods(table, delivery_id)
            for name, table in self.raw.items()
        }
        changes, orders = (
            incoming_dfs[name].unionByName(
                table.read(table.partitions(overwrite_periods[name]))
            )
            for name, table in self.raw.items()
        )

        first_change_date, change_days = changes.agg(
            F.min(epoch_millis_to_date("__ts_ms")), F.collect_set("dt")
        ).first()
        creation_days, order_days = orders.agg(
            F.collect_set(format_date(order_date())), F.collect_set("dt")
        ).first()
        existing_periods = map(self.dimension.period_of, self.dimension.partitions())
        stale_periods = [
            period
            for period in existing_periods
            if first_change_date and period >= (first_change_date.isoformat(),)
        ]
        self.mart.clear([*stale_periods, *zip(creation_days)])
        self.dimension.clear(stale_periods)
        for name, days in zip(SOURCE_PARTITIONING, (change_days, order_days)):
            self.warehouse.table(f"dwd_{name}", BY_COUNTRY_AND_DAY).clear(zip(days))
            self.raw[name].write(incoming_dfs[name], overwrite_periods[name])

    def build(self, days: DayRange) -> DataFrame:
        """Refresh the detail tables, then the dimension and mart for ``days``, and return those days of the mart."""
        changelog, order_versions = map(self._promoted, SOURCE_PARTITIONING)
        for pending in self.dimension.pending_days(days):
            drivers = drop_deletes(
                states_by_day(
                    changelog, ["id"], ["city_id", "is_bind", "register_time"], pending
                )
            )
            self.dimension.write(drivers.withColumnRenamed("id", "driver_id"), pending)
        for pending in self.mart.pending_days(days):
            versions_in_range = order_versions.filter(
                epoch_in_range("create_time", pending)
            )
            columns = ["driver_id", "status", "price", "create_time"]
            orders = latest_per_key(
                versions_in_range, ["order_id"], F.col(DELIVERY_COLUMN), columns
            )
            self.mart.write(
                compute_driver_supply(self.dimension.read_done(pending), orders),
                pending,
            )
        mart = self.mart.read_done(days)
        return mart.select("dt", *mart.drop("dt").columns)

    def _raw_table(self, name: str) -> CatalogTable:
        schema = f"{RAW_SCHEMAS[name]}, {DELIVERY_COLUMN} string"
        return self.warehouse.catalog_table(
            f"ods_{name}",
            schema,
            [*SOURCE_PARTITIONING[name], DELIVERY_COLUMN],
            f"{name} as delivered",
        )

    def _promoted(self, name: str) -> DataFrame:
        """Promote all raw days not marked complete in the detail table, then return the detail table."""
        raw_table = self.raw[name]
        detail_table = self.warehouse.table(f"dwd_{name}", BY_COUNTRY_AND_DAY)
        days = {
            (parse_partition_values(partition)["dt"],)
            for partition in raw_table.partitions()
        }
        target_name = self.warehouse.catalog_name(f"dwd_{name}")
        return promote_raw_table(
            self.spark,
            raw_table.name,
            target_name,
            detail_table.path,
            days - detail_table.done_periods(days),
        ).rows()


def driver_supply_from_source(
    spark: SparkSession,
    deliveries: Sequence[str],
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest new deliveries of driver changes and ride orders, and build all layers up to the daily driver supply mart.

    A delivery is a directory containing both raw tables. Late-arriving rows update the past days they affect. If an
    order appears in multiple deliveries, the version from the directory whose name sorts last is used.
    """
    mart = SupplyMart(spark, warehouse_dir)
    for delivery_dir in deliveries:
        mart.ingest(delivery_dir)
    return mart.build(days)
