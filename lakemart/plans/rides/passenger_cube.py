"""The daily passenger KPI cube by country, city, product and service type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import DAYS_PER_BATCH, LOCAL_ZONE
from lakemart.functions.columns import null_as_false
from lakemart.functions.numbers import MONEY_TOTAL_TYPE, or_zero
from lakemart.functions.times import (
    epoch_seconds_to_date,
    format_date,
    null_if_unset,
    epoch_in_range,
)
from lakemart.operators.cubes import (
    ALL,
    distinct_cube,
    distinct_cube_partitions,
    cube_grouping_sets,
    label_totals,
)
from lakemart.periods import DAY, UTC, DayRange, epoch_seconds
from lakemart.plans.rides.first_rides import (
    get_completed_rides,
    passenger_first_rides,
    read_ride_history,
)
from lakemart.plans.rides.fraud import ride_fraud_suspects
from lakemart.plans.rides.rules import (
    PAY_BALANCE,
    PAY_WALLET,
    is_completed,
    is_paid,
    order_date,
    exclude_test_orders,
)
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY
from lakemart.sources.warehouse import Warehouse

DIMENSIONS = ("city_id", "product_id", "driver_serv_type")


def passenger_cube(
    orders: DataFrame,
    snapshots: DataFrame,
    days: DayRange,
    suspects: DataFrame | None = None,
    history: DataFrame | None = None,
) -> DataFrame:
    """Compute twelve passenger KPIs by day, country and every subset of the dimensions; -10000 stands for "all".

    A passenger is a *first-time rider* until the end of the day of their first completed order, and *new* on the day
    they register. ``new_users`` and ``act_users`` come from the daily passenger snapshot and have no city or product,
    so they are only set in the country total row. ``fraud_user_cnt`` counts passengers with an order in ``suspects``.

    The whole date range runs as one query plan, so the order history is aggregated once rather than once per day.
    Pass a ``history`` from ``read_ride_history`` to avoid that full scan of the orders.
    """
    history = get_completed_rides(orders) if history is None else history
    passengers = _get_new_or_active_passengers(snapshots, days)
    registrations = (
        passengers.filter("registered")
        .groupBy("passenger_id")
        .agg(F.collect_set("day").alias("new_on"))
    )
    valid_orders = exclude_test_orders(orders).filter(
        epoch_in_range("create_time", days) & F.col("country_code").isNotNull()
    )
    grouping_sets = cube_grouping_sets(["day", "country_code"], DIMENSIONS)
    num_partitions = distinct_cube_partitions(valid_orders, grouping_sets)
    # Both joins and the cube share one shuffle on passenger_id, with at most one row per passenger and cube cell.
    activity = (
        _aggregate_passenger_activity(valid_orders, suspects)
        .repartition(num_partitions, "passenger_id")
        .join(
            _get_first_rides(history, days).repartition(num_partitions, "passenger_id"),
            "passenger_id",
            "left",
        )
        .join(
            registrations.repartition(num_partitions, "passenger_id"),
            "passenger_id",
            "left",
        )
    )

    has_completed_ride = F.col("finished_cnt") > 0
    is_returning = null_as_false(F.col("first_ride") < F.col("day"))
    is_new = F.array_contains("new_on", F.col("day"))
    cube = distinct_cube(
        activity,
        grouping_sets,
        "passenger_id",
        distinct={
            "ord_users": F.lit(True),
            "finished_users": has_completed_ride,
            "first_finished_users": has_completed_ride & ~is_returning,
            "old_finished_users": has_completed_ride & is_returning,
            "paid_users": F.col("paid"),
            "online_paid_users": F.col("paid_online"),
            "fraud_user_cnt": F.col("suspect"),
        },
        sums={
            "new_user_ord_cnt": F.when(is_new, F.col("order_cnt")).otherwise(0),
            "new_user_finished_cnt": F.when(is_new, F.col("finished_cnt")).otherwise(0),
            "new_user_gmv": F.when(is_new, F.col("gmv")),
        },
    )

    country_totals = passengers.groupBy("day", "country_code").agg(
        *(F.lit(ALL).alias(dimension) for dimension in DIMENSIONS),
        F.count_if("registered").alias("new_users"),
        F.count_if("logged_in").alias("act_users"),
    )
    return (
        label_totals(cube, DIMENSIONS)
        .join(country_totals, ["day", "country_code", *DIMENSIONS], "left")
        .select(
            format_date("day").alias("dt"),
            "country_code",
            *DIMENSIONS,
            or_zero("new_users").alias("new_users"),
            or_zero("act_users").alias("act_users"),
            "ord_users",
            "finished_users",
            "first_finished_users",
            "old_finished_users",
            "new_user_ord_cnt",
            "new_user_finished_cnt",
            or_zero("new_user_gmv").cast(MONEY_TOTAL_TYPE).alias("new_user_gmv"),
            "paid_users",
            "online_paid_users",
            "fraud_user_cnt",
        )
    )


def _aggregate_passenger_activity(
    orders: DataFrame, suspects: DataFrame | None
) -> DataFrame:
    """Aggregate orders per passenger at the cube's finest grain."""
    if suspects is None:
        orders = orders.withColumn("suspect", F.lit(False))
    else:
        orders = orders.join(
            suspects.select("order_id", F.lit(True).alias("suspect")),
            "order_id",
            "left",
        )
    return orders.groupBy(
        "passenger_id", order_date().alias("day"), "country_code", *DIMENSIONS
    ).agg(
        F.count("*").alias("order_cnt"),
        F.count_if(is_completed()).alias("finished_cnt"),
        F.sum(F.when(is_completed(), F.col("price"))).alias("gmv"),
        F.bool_or(is_paid()).alias("paid"),
        F.bool_or(is_paid() & F.col("pay_mode").isin(PAY_WALLET, PAY_BALANCE)).alias(
            "paid_online"
        ),
        F.bool_or("suspect").alias("suspect"),
    )


def _get_first_rides(history: DataFrame, days: DayRange) -> DataFrame:
    """Return the date of each passenger's first completed order, considering only orders before ``days.last``."""
    prior_rides = history.filter(
        F.col("create_time") < epoch_seconds(LOCAL_ZONE.start_of(days.last))
    )
    return prior_rides.groupBy("passenger_id").agg(
        epoch_seconds_to_date(F.min("create_time")).alias("first_ride")
    )


def _get_new_or_active_passengers(snapshots: DataFrame, days: DayRange) -> DataFrame:
    """Return passengers who registered or last logged in on the snapshot date. Snapshot times are already local."""
    day = F.col("dt").cast("date")
    flagged = snapshots.filter(on_days(days)).select(
        "passenger_id",
        day.alias("day"),
        "country_code",
        (epoch_seconds_to_date(null_if_unset("register_time"), UTC) == day).alias(
            "registered"
        ),
        (epoch_seconds_to_date(null_if_unset("login_time"), UTC) == day).alias(
            "logged_in"
        ),
    )
    return flagged.filter("registered OR logged_in").distinct()


def passenger_cube_backfill(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Backfill the passenger KPI cube for a date range, leaving all other partitions unchanged.

    Long ranges are written in month-sized batches. With ``resume``, days completed by an interrupted run are skipped.
    The first-ride snapshot is also refreshed so that the next run or batch reads only new orders, except in a
    single-batch run without a ``warehouse_dir``.
    """
    orders = read_raw(spark, source_dir, "ride_orders")
    snapshots = read_raw(spark, source_dir, "passenger_snapshots")
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("app_passenger_cube", BY_COUNTRY_AND_DAY)
    if not resume:
        table.clear(days)
    for pending_range in table.pending_days(days):
        for batch in pending_range.split(DAYS_PER_BATCH):
            if warehouse_dir or len(days) > DAYS_PER_BATCH:
                passenger_first_rides(
                    spark, source_dir, batch.first - DAY, warehouse.root
                )
            history = read_ride_history(
                warehouse, source_dir, stored_by=batch.first - DAY
            )
            table.write(
                passenger_cube(orders, snapshots, batch, history=history), batch
            )
    cube = table.read(table.partitions(days))
    return cube.select("dt", "country_code", *cube.drop(*BY_COUNTRY_AND_DAY).columns)


def passenger_cube_daily(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load one day's new, ordering, riding and paying passenger counts by country, city, product and service type."""
    return passenger_cube_backfill(
        spark, source_dir, DayRange.single(day), warehouse_dir
    )


def passenger_cube_with_fraud(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the passenger KPI cube with ``fraud_user_cnt`` populated from orders suspected of fraud."""
    orders = read_raw(spark, source_dir, "ride_orders")
    snapshots = read_raw(spark, source_dir, "passenger_snapshots")
    suspects = ride_fraud_suspects(spark, source_dir, days)
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table("app_passenger_cube_with_fraud", BY_COUNTRY_AND_DAY)
    history = read_ride_history(warehouse, source_dir, stored_by=days.first - DAY)
    return table.load(passenger_cube(orders, snapshots, days, suspects, history), days)
