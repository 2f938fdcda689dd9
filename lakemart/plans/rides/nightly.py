"""Nightly load of the ride mart: driver and passenger dimensions, orders matched against them, and an order summary."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.columns import flag
from lakemart.functions.times import format_date, epoch_in_range
from lakemart.operators.calendar import day_spine
from lakemart.operators.changelog import drop_deletes, states_by_day
from lakemart.operators.cubes import union_by_name, union_and_sum
from lakemart.operators.joins import join_dimension
from lakemart.periods import DayRange
from lakemart.plans.dimensions.compaction import read_cumulative_log
from lakemart.plans.rides.rules import order_date
from lakemart.sources.freshness import (
    compute_cumulative_fingerprints,
    get_last_landed_day,
    compute_daily_fingerprints,
)
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY, Fingerprints
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Listed in dependency order, upstream tables first.
TABLES = ("drivers", "passengers", "orders", "summary")


def match_orders_to_dimensions(
    orders: DataFrame, drivers: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Set ``dt`` to the order date, and ``matched_orders`` to 1 if driver and passenger are in that day's dimensions."""
    columns = [
        "order_id",
        "driver_id",
        "passenger_id",
        "city_id",
        "product_id",
        "status",
        "price",
    ]
    orders = orders.select(*columns, format_date(order_date()).alias("dt"))
    flagged = orders
    for join_key, dimension in (("driver_id", drivers), ("passenger_id", passengers)):
        dimension_keys = dimension.select(
            "dt", join_key, F.lit(True).alias(f"known_{join_key}")
        )
        flagged = join_dimension(
            flagged,
            dimension_keys,
            [join_key, "dt"],
            spread_by="order_id",
            counted_in=orders,
        )
    is_matched = F.col("known_driver_id") & F.col("known_passenger_id")
    return flagged.select(*columns, flag(is_matched).alias("matched_orders"), "dt")


def aggregate_order_counts(orders: DataFrame) -> DataFrame:
    return orders.groupBy("dt", "city_id", "product_id").agg(
        F.count("*").alias("order_cnt"), F.sum("matched_orders").alias("matched_orders")
    )


class RideMart:
    """Loader for the four ride mart tables. Their done markers are the only state needed to resume a run.

    Each marker stores the fingerprints of that day's raw input files, so the day is reloaded if they change. A day
    whose change records have not all landed is loaded from the available data but is not marked done.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.spark, self.source_dir = spark, source_dir
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.tables = {
            name: self.warehouse.table(f"ride_mart_{name}", BY_DAY) for name in TABLES
        }

    def run(self, days: DayRange, through: str = TABLES[-1]) -> None:
        """Load stale or incomplete days for each table up to and including ``through``.

        Consecutive days are loaded in one Spark job. A table starts only after its upstream tables are done for all
        days that have landed.
        """
        changelogs = [
            read_raw(self.spark, self.source_dir, name)
            for name in ("driver_changes", "passenger_changes")
        ]
        last_landed = min(
            get_last_landed_day(changelog, days) for changelog in changelogs
        ).isoformat()
        if last_landed < days.last.isoformat():
            logger.warning(
                "the changes after %s have not all landed, so those days are not marked done",
                last_landed,
            )
        for name, fingerprints in zip(
            TABLES[: TABLES.index(through) + 1], self._stamps(changelogs, days)
        ):
            table = self.tables[name]
            for pending_range in table.pending_days(days, fingerprints):
                written, emptied = table.replace(
                    self._build(name, pending_range), pending_range
                )
                table.mark_done(
                    (
                        partition
                        for partition in written + emptied
                        if table.period_of(partition) <= (last_landed,)
                    ),
                    fingerprints,
                )
            table.require_done(
                (period for period in days.labels if period <= (last_landed,)),
                fingerprints,
            )

    def clear(self, days: DayRange, starting_at: str = TABLES[0]) -> None:
        """Force the next run to reload these days for the table ``starting_at`` and all later tables."""
        for name in reversed(TABLES[TABLES.index(starting_at) :]):
            self.tables[name].clear(days)

    def status(self, days: DayRange) -> DataFrame:
        """Return the ``row_count`` and ``matched_orders`` totals for each table and day."""
        table_stats = []
        for name in TABLES:
            df = self._read(name, days).withColumn("row_count", F.lit(1))
            measures = [
                column
                for column in ("row_count", "matched_orders")
                if column in df.columns
            ]
            daily_totals = union_and_sum(
                [df.select("dt", *measures), day_spine(self.spark, days)], ["dt"]
            )
            table_stats.append(
                daily_totals.select(F.lit(name).alias("table_name"), "*")
            )
        return union_by_name(table_stats).orderBy("dt", "table_name")

    def _build(self, name: str, days: DayRange) -> DataFrame:
        if name == "drivers":
            return self._dimension(
                "driver_changes", "driver_id", ["serv_mode", "is_bind", "city_id"], days
            )
        if name == "passengers":
            return self._dimension(
                "passenger_changes",
                "passenger_id",
                ["take_order", "language", "city_id"],
                days,
            )
        if name == "orders":
            return match_orders_to_dimensions(
                self._orders(days),
                self._read("drivers", days),
                self._read("passengers", days),
            )
        return aggregate_order_counts(self._read("orders", days))

    def _read(self, name: str, days: DayRange) -> DataFrame:
        return self.tables[name].read(self.tables[name].partitions(days))

    def _orders(self, days: DayRange) -> DataFrame:
        return read_raw(self.spark, self.source_dir, "ride_orders").filter(
            epoch_in_range("create_time", days)
        )

    def _stamps(
        self, changelogs: Sequence[DataFrame], days: DayRange
    ) -> list[Fingerprints]:
        """Compute each table's input fingerprints. A dimension depends on its entire changelog up to each day."""
        dimension_fingerprints = [
            compute_cumulative_fingerprints(changelog, days) for changelog in changelogs
        ]
        inputs = [
            *dimension_fingerprints,
            compute_daily_fingerprints(self._orders(days), format_date(order_date())),
        ]
        order_fingerprints = {
            period: " ".join(fingerprints[period] for fingerprints in inputs)
            for period in days.labels
        }
        return [*dimension_fingerprints, order_fingerprints, order_fingerprints]

    def _dimension(
        self, log_name: str, key: str, columns: list[str], days: DayRange
    ) -> DataFrame:
        changelog = read_cumulative_log(
            self.warehouse,
            self.source_dir,
            log_name,
            LOCAL_ZONE.closing_hour(days.first),
        )
        return drop_deletes(
            states_by_day(changelog, ["id"], columns, days)
        ).withColumnRenamed("id", key)


def ride_mart_nightly_run(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Load the ride mart's pending days, or all the given days if ``rerun`` is set, and return its status."""
    mart = RideMart(spark, source_dir, warehouse_dir)
    if rerun:
        mart.clear(days)
    mart.run(days)
    return mart.status(days)
