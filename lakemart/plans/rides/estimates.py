"""Approximate distinct passenger counts from HyperLogLog sketches, which unlike exact counts can be merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.times import format_date, epoch_in_range
from lakemart.operators.cubes import cube, cube_grouping_sets, label_totals
from lakemart.periods import DAY, DayRange
from lakemart.plans.rides.passenger_cube import DIMENSIONS
from lakemart.plans.rides.rules import (
    is_completed,
    is_paid,
    order_date,
    exclude_test_orders,
)
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
ROLLING_WINDOW_DAYS = (1, 7, 30)


def _passenger_sketch(condition: Column) -> Column:
    return F.hll_sketch_agg(F.when(condition, F.col("passenger_id")), HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def build_approx_passenger_cube(orders: DataFrame) -> DataFrame:
    """Build the approximate daily passenger cube. Sketches are computed once at the finest grain, then rolled up."""
    conditions = {
        "ord_users": F.lit(True),
        "finished_users": is_completed(),
        "paid_users": is_paid(),
    }
    base_sketches = (
        exclude_test_orders(orders)
        .filter(F.col("country_code").isNotNull())
        .groupBy(order_date(), "country_code", *DIMENSIONS)
        .agg(
            F.count("*").alias("order_cnt"),
            *(
                _passenger_sketch(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    measures = {
        "order_cnt": F.sum("order_cnt"),
        **{name: _hll_union_estimate(F.col(name)) for name in conditions},
    }
    return label_totals(
        cube(
            base_sketches,
            cube_grouping_sets(["order_date", "country_code"], DIMENSIONS),
            measures,
        ),
        DIMENSIONS,
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and an HLL sketch of passenger IDs per day and city."""
    return (
        exclude_test_orders(orders)
        .groupBy(format_date(order_date()).alias("dt"), "city_id")
        .agg(
            F.count("*").alias("order_cnt"),
            _passenger_sketch(F.lit(True)).alias("passengers"),
        )
    )


def estimate_rolling_active_passengers(sketches: DataFrame) -> DataFrame:
    """Estimate active passengers over the last 1, 7 and 30 calendar days, per city and overall, on days with orders."""
    measures = {
        "order_cnt": F.sum("order_cnt"),
        "passengers": F.hll_union_agg("passengers"),
    }
    daily = label_totals(
        cube(sketches, cube_grouping_sets(["dt"], ["city_id"]), measures), ["city_id"]
    )
    with_offsets = daily.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(ROLLING_WINDOW_DAYS) - 1)))
    )
    day_offset = F.col("age")
    rolling_counts = with_offsets.groupBy(
        F.date_add(F.col("dt").cast("date"), day_offset).alias("order_date"), "city_id"
    ).agg(
        F.sum(F.when(day_offset == 0, F.col("order_cnt"))).alias("order_cnt"),
        *(
            _hll_union_estimate(
                F.when(day_offset < window_days, F.col("passengers"))
            ).alias(f"users_{window_days}d")
            for window_days in ROLLING_WINDOW_DAYS
        ),
    )
    return rolling_counts.filter(F.col("order_cnt").isNotNull())


def passenger_cube_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the passenger cube over all history, without shuffling a row per passenger."""
    return build_approx_passenger_cube(read_raw(spark, source_dir, "ride_orders"))


def active_passengers_rolling_approx(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write sketches for the given days (default: all) and estimate rolling active passengers from the sketch table."""
    orders = read_raw(spark, source_dir, "ride_orders")
    sketches = build_daily_sketches(orders.filter(epoch_in_range("create_time", days)))
    table = Warehouse(spark, warehouse_dir).table("dwm_passenger_sketch", BY_DAY)
    table.write(sketches, days)
    read_range = days and DayRange(
        days.first - (max(ROLLING_WINDOW_DAYS) - 1) * DAY, days.last
    )
    active_counts = estimate_rolling_active_passengers(
        table.read(table.partitions(read_range), sketches.schema)
    )
    return (
        active_counts.filter(F.col("order_date") >= days.first)
        if days
        else active_counts
    )
