"""Tables with one row per ride order: the detail and summary layers and their enrichments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.columns import country_or_default, flag, alias_columns
from lakemart.functions.numbers import or_zero
from lakemart.functions.times import (
    timestamp_to_date,
    format_date,
    hour_of_day,
    null_if_unset,
    to_local_epoch,
    epoch_in_range,
)
from lakemart.operators.cubes import distinct_cube
from lakemart.operators.history import build_timeline
from lakemart.operators.joins import (
    join_child_aggregates,
    join_dimension,
    filter_to_parent_key_range,
)
from lakemart.operators.sequences import as_of_join
from lakemart.periods import DayRange, epoch_millis
from lakemart.plans.rides.rules import (
    BY_DRIVER,
    BY_PASSENGER,
    BY_SYSTEM,
    FINISHED,
    is_cancelled,
    is_completed,
    is_event,
    is_fare,
    is_paid,
    order_date,
    stage_seconds,
)
from lakemart.sources.freshness import compute_daily_fingerprints
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize_with_count
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, to_period_set
from lakemart.sources.warehouse import Warehouse

ORDER_DETAIL_TABLE = "dwd_ride_order"
DETAIL_TIME_COLUMNS = (
    "create_time",
    "take_time",
    "arrive_time",
    "finish_time",
    "cancel_time",
)

# Columns stored in the detail table for the summary layer but dropped from the load job's result.
EXTRA_TIME_COLUMNS = ("wait_time", "pickup_time")
EXTRA_COLUMNS = (
    "cancel_role",
    "pay_status",
    "pay_mode",
    "distance",
    "tip",
    "surcharge",
    "pax_insurance_price",
)

# Maps each duration column to its start and end time columns.
STAGE_DURATIONS = {
    "take_order_dur": ("create_time", "take_time"),
    "pick_up_order_dur": ("take_time", "wait_time"),
    "wait_order_dur": ("wait_time", "pickup_time"),
    "billing_order_dur": ("pickup_time", "arrive_time"),
    "pay_order_dur": ("arrive_time", "finish_time"),
    "ord_to_arrive_dur": ("create_time", "arrive_time"),
    "ord_to_cancel_dur": ("create_time", "cancel_time"),
}

ORDER_COLUMNS_DDL = """
    order_id bigint COMMENT 'Ride order',
    city_id bigint COMMENT 'City of the pickup',
    product_id int COMMENT 'Product that the passenger asked for',
    driver_id bigint COMMENT 'Driver who accepted, 0 if none',
    passenger_id bigint COMMENT 'Passenger who ordered',
    status int COMMENT 'Last extracted status; 4 and 5 are completed',
    price decimal(18,2) COMMENT 'Fare before coupons',
    push_cnt bigint COMMENT 'Offers sent to drivers, null if none',
    show_cnt bigint COMMENT 'Offers displayed in the driver app, null if none',
    click_cnt bigint COMMENT 'Offers answered by drivers, null if none',
    push_distance bigint COMMENT 'Metres from the offered drivers to the pickup, summed',
    is_marked int COMMENT '1 if the ride was rated on the day of its partition',
    score int COMMENT 'Latest rating of that day, 1 to 5'"""
PARTITION_COLUMNS_DDL = """
    country_code string COMMENT 'Country, nal if unknown',
    dt string COMMENT 'Local day of the load'"""
ORDER_SUMMARY_SCHEMA = f"{ORDER_COLUMNS_DDL}, {PARTITION_COLUMNS_DDL}"

# Morning and evening rush hours, in local time.
PEAK_HOURS = (7, 8, 17, 18)

DRIVER_STATE_COLUMNS = ("serv_mode", "serv_status", "order_rate", "is_bind")


def with_fares(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's total payment and coupon amounts, after deduplicating the fare payments."""
    fares = payments.filter(is_fare()).drop("kind").distinct()
    fare_aggs = {"pay_amount": F.sum("amount"), "coupon_amount": F.sum("coupon_amount")}
    return join_child_aggregates(orders, fares, ["order_id"], fare_aggs)


def build_order_detail(
    orders: DataFrame, snapshots: DataFrame, payments: DataFrame
) -> DataFrame:
    """Return orders created on their partition date, with local times and passenger, inviter and fare columns."""
    new_orders = orders.filter(format_date(order_date()) == F.col("dt"))
    passenger_keys = ["passenger_id", "dt"]
    inviter_keys = ["inviter_id", "dt"]
    # A snapshot contains every passenger, but few order on a given day, so filter it with a semi join first.
    passengers = snapshots.join(
        new_orders.select(*passenger_keys).distinct(), passenger_keys, "semi"
    )
    passengers = passengers.select(
        *passenger_keys, "register_time", "inviter_id"
    ).dropDuplicates(passenger_keys)
    passengers, passenger_count = materialize_with_count(passengers)
    inviters = snapshots.select(*passenger_keys, "city_id").toDF(
        *inviter_keys, "inviter_city_id"
    )
    inviters = inviters.join(
        passengers.select(*inviter_keys).distinct(), inviter_keys, "semi"
    ).dropDuplicates(inviter_keys)
    profiles = join_dimension(
        passengers, inviters, inviter_keys, "passenger_id", passenger_count
    )

    return with_fares(
        join_dimension(
            new_orders, profiles, passenger_keys, "order_id", passenger_count
        ),
        payments,
    ).select(
        "order_id",
        "passenger_id",
        "driver_id",
        "city_id",
        "product_id",
        "status",
        "price",
        *(to_local_epoch(column).alias(column) for column in DETAIL_TIME_COLUMNS),
        F.col("register_time").alias("passenger_register_time"),
        "inviter_id",
        "inviter_city_id",
        "pay_amount",
        *(to_local_epoch(column).alias(column) for column in EXTRA_TIME_COLUMNS),
        *EXTRA_COLUMNS,
        country_or_default(),
        "dt",
    )


def with_dispatch_counts(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Add dispatch counts and the latest rating to each order, using events from the same ``dt`` partition.

    The few rating events are aggregated separately, because finding the latest would otherwise sort all events.
    """
    dispatch_aggs = {
        **{
            f"{name}_cnt": F.sum(F.when(is_event(name), 1))
            for name in ("push", "show", "click")
        },
        "push_distance": F.sum(F.when(is_event("push"), F.col("distance"))),
    }
    ratings = events.filter(
        is_event("mark") & (format_date(timestamp_to_date("event_time")) == F.col("dt"))
    )
    with_counts = join_child_aggregates(
        orders, events, ["order_id", "dt"], dispatch_aggs
    )
    with_ratings = join_child_aggregates(
        with_counts,
        ratings,
        ["order_id", "dt"],
        {"mark": F.max(F.struct("event_time", "score"))},
    )
    return with_ratings.withColumns(
        {"is_marked": flag(F.col("mark").isNotNull()), "score": F.col("mark.score")}
    ).drop("mark")


def build_order_summary(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Return each order with its dispatch counts and rating."""
    return with_dispatch_counts(orders, events).select(
        "order_id",
        "city_id",
        "product_id",
        "driver_id",
        "passenger_id",
        "status",
        "price",
        "push_cnt",
        "show_cnt",
        "click_cnt",
        "push_distance",
        "is_marked",
        "score",
        country_or_default(),
        "dt",
    )


def lifecycle_columns() -> dict[str, Column]:
    """Return expressions for an order's stage flags, cancellation flags and stage durations in seconds."""
    is_accepted = null_if_unset("take_time").isNotNull()
    cancelled_by = F.when(is_cancelled(), F.col("cancel_role"))
    flags = {
        "is_request": is_accepted,
        "is_finish": is_completed(),
        "is_finished_pay": F.col("status") == FINISHED,
        "is_succ_pay": is_paid(),
        "is_after_cancel": is_cancelled() & is_accepted,
        "is_sys_cancel": cancelled_by == BY_SYSTEM,
        "is_passenger_before_cancel": (cancelled_by == BY_PASSENGER) & ~is_accepted,
        "is_passenger_after_cancel": (cancelled_by == BY_PASSENGER) & is_accepted,
        "is_driver_after_cancel": (cancelled_by == BY_DRIVER) & is_accepted,
    }
    return {
        **{name: flag(condition) for name, condition in flags.items()},
        **{
            name: stage_seconds(*time_columns)
            for name, time_columns in STAGE_DURATIONS.items()
        },
    }


def compute_dispatch_metrics(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each order's offered and answering driver counts, pickup distance and driver service durations.

    ``accept_distance`` is the accepting driver's distance to the pickup in their latest offer. ``order_service_dur``
    runs from acceptance to arrival or cancellation, and ``cancel_pick_dur`` from acceptance to cancellation.
    """
    conditions = {
        "offered_drivers": is_event("push"),
        "answering_drivers": is_event("click"),
    }
    driver_counts = distinct_cube(
        events.filter(is_event("push") | is_event("click")),
        [("order_id",)],
        "driver_id",
        conditions,
    )
    latest_offer_agg = {
        "accept_distance": F.max(F.struct("event_time", "distance"))["distance"]
    }
    with_offers = join_child_aggregates(
        orders,
        events.filter(is_event("push")),
        ["order_id", "driver_id"],
        latest_offer_agg,
    )
    seconds_to_cancel = F.when(
        is_cancelled(), stage_seconds("take_time", "cancel_time")
    )
    return with_offers.join(driver_counts, "order_id", "left").select(
        "order_id",
        "city_id",
        "driver_id",
        flag(hour_of_day("create_time").isin(*PEAK_HOURS)).alias("is_peak"),
        or_zero("offered_drivers").alias("offered_drivers"),
        or_zero("answering_drivers").alias("answering_drivers"),
        "accept_distance",
        flag(null_if_unset("wait_time").isNotNull()).alias("is_at_pickup"),
        seconds_to_cancel.alias("cancel_pick_dur"),
        F.coalesce(seconds_to_cancel, stage_seconds("take_time", "arrive_time")).alias(
            "order_service_dur"
        ),
        stage_seconds("take_time", "finish_time").alias("finished_order_dur"),
        country_or_default(),
        "dt",
    )


def with_driver_state(
    orders: DataFrame, driver_changelog: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """Add the driver's state as of each order's ``create_time``: ``live``, ``deleted`` or ``unknown``.

    If ``days`` is given, change records before that range are compacted to one per driver before the shuffle.
    """
    start, end = LOCAL_ZONE.bounds_of(days) if days else (None, datetime.max)
    changes = driver_changelog.filter(F.col("__ts_ms") < epoch_millis(end))
    states = build_timeline(
        changes,
        [F.col("id").alias("driver_id")],
        [*DRIVER_STATE_COLUMNS, "__ts_ms"],
        since=start,
    )
    joined = as_of_join(
        orders, F.col("create_time") * 1000, states, "valid_from", ["driver_id"]
    )
    is_live = F.col("state.is_live")
    return joined.select(
        *orders.columns,
        F.when(is_live, "live")
        .when(~is_live, "deleted")
        .otherwise("unknown")
        .alias("driver_state"),
        *(
            F.when(is_live, F.col("state")[column]).alias(column)
            for column in DRIVER_STATE_COLUMNS
        ),
        F.when(is_live, F.col("state.__ts_ms")).alias("changed_ms"),
    )


def read_for_orders(orders: DataFrame, source_dir: str, table_name: str) -> DataFrame:
    """Read a raw table filtered to the ``order_id`` range of ``orders``.

    No date filter is applied, because related rows can arrive on any later day.
    """
    return filter_to_parent_key_range(
        read_raw(orders.sparkSession, source_dir, table_name), orders, "order_id"
    )


def ride_order_detail(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the order detail layer: each day's new orders in local time, with passenger, inviter and fare paid."""
    orders = read_raw(spark, source_dir, "ride_orders").filter(on_days(days))
    snapshots = read_raw(spark, source_dir, "passenger_snapshots").filter(on_days(days))
    detail = build_order_detail(
        orders, snapshots, read_for_orders(orders, source_dir, "ride_payments")
    )
    table = Warehouse(spark, warehouse_dir).table(
        ORDER_DETAIL_TABLE, BY_COUNTRY_AND_DAY
    )
    return table.load(
        detail, days, stamps=compute_daily_fingerprints(orders, F.col("dt"))
    ).drop(*EXTRA_TIME_COLUMNS, *EXTRA_COLUMNS)


def read_order_detail(
    warehouse: Warehouse, source_dir: str, days: DayRange | None
) -> DataFrame | None:
    """Read the order detail table for the given days (default: all), or return None if there are no days to read.

    Fails if a day's source orders have changed since it was loaded.
    """
    fingerprints = compute_daily_fingerprints(
        read_raw(warehouse.spark, source_dir, "ride_orders").filter(on_days(days)),
        F.col("dt"),
    )
    periods = to_period_set(days or fingerprints)
    return (
        warehouse.table(ORDER_DETAIL_TABLE, BY_COUNTRY_AND_DAY).read_done(
            periods, fingerprints
        )
        if periods
        else None
    )


def ride_order_wide(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the order summary layer: a catalog table of orders with their dispatch counts and same-day rating."""
    summary = build_order_summary(
        read_raw(spark, source_dir, "ride_orders").filter(on_days(days)),
        read_raw(spark, source_dir, "ride_events").filter(on_days(days)),
    )
    table = Warehouse(spark, warehouse_dir).catalog_table(
        "dwm_ride_order",
        ORDER_SUMMARY_SCHEMA,
        BY_COUNTRY_AND_DAY,
        "Ride orders with dispatch counts and rating",
    )
    return table.load(summary, days)


def ride_order_dispatch(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load each order's driver counts, pickup distance and service durations for the given days (default: all)."""
    orders = read_raw(spark, source_dir, "ride_orders").filter(on_days(days))
    events = read_for_orders(orders, source_dir, "ride_events")
    table = Warehouse(spark, warehouse_dir).table(
        "dwm_ride_dispatch", BY_COUNTRY_AND_DAY
    )
    return table.load(compute_dispatch_metrics(orders, events), days)


def ride_order_lifecycle(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report stage flags, cancellation types and durations for orders created on the given days (default: all)."""
    orders = read_raw(spark, source_dir, "ride_orders").filter(
        epoch_in_range("create_time", days)
    )
    return orders.select("order_id", *alias_columns(lifecycle_columns()))


def ride_driver_state_at_order(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report each order with its driver's state as of order creation, which a daily dimension cannot provide."""
    orders = read_raw(spark, source_dir, "ride_orders").filter(
        epoch_in_range("create_time", days)
    )
    driver_changelog = read_raw(spark, source_dir, "driver_changes")
    return with_driver_state(
        orders.select("order_id", "driver_id", "create_time"), driver_changelog, days
    )
