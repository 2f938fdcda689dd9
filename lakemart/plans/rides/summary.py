"""Order summary table shared by all ride marts, built from the persisted order detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import flag
from lakemart.operators.joins import join_child_aggregates
from lakemart.periods import DayRange
from lakemart.plans.rides.orders import (
    ORDER_COLUMNS_DDL,
    PARTITION_COLUMNS_DDL,
    lifecycle_columns,
    read_for_orders,
    ride_order_detail,
    read_order_detail,
    with_dispatch_counts,
    with_fares,
)
from lakemart.plans.rides.rules import STREET_HAIL, is_completed, is_event
from lakemart.sources.catalog import CatalogTable
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY
from lakemart.sources.warehouse import Warehouse

SUMMARY_SCHEMA = f"""{ORDER_COLUMNS_DDL},
    is_request int COMMENT '1 if a driver accepted',
    is_finish int COMMENT '1 if the ride was completed',
    is_finished_pay int COMMENT '1 if it was completed and closed',
    is_succ_pay int COMMENT '1 if the payment succeeded',
    is_after_cancel int COMMENT '1 if cancelled after acceptance',
    is_sys_cancel int COMMENT '1 if cancelled by the system',
    is_passenger_before_cancel int COMMENT '1 if the passenger cancelled before acceptance',
    is_passenger_after_cancel int COMMENT '1 if the passenger cancelled after acceptance',
    is_driver_after_cancel int COMMENT '1 if the driver cancelled after acceptance',
    take_order_dur bigint COMMENT 'Seconds from order to acceptance',
    pick_up_order_dur bigint COMMENT 'Seconds from acceptance to reaching the pickup',
    wait_order_dur bigint COMMENT 'Seconds at the pickup',
    billing_order_dur bigint COMMENT 'Seconds from boarding to arrival',
    pay_order_dur bigint COMMENT 'Seconds from arrival to payment',
    ord_to_arrive_dur bigint COMMENT 'Seconds from order to arrival',
    ord_to_cancel_dur bigint COMMENT 'Seconds from order to cancellation',
    is_td_finish_inpush int COMMENT '1 if an app order was completed by a driver to whom it was offered',
    finish_order_distance_inpush bigint COMMENT 'Metres to the pickup in the nearest such offer',
    order_onride_distance bigint COMMENT 'Metres of the trip',
    pay_status int COMMENT '1 paid, 0 open, 2 failed',
    pay_mode int COMMENT '0 unknown, 1 offline, 2 wallet, 3 balance',
    tip decimal(18,2) COMMENT 'Tip',
    surcharge decimal(18,2) COMMENT 'Surcharge',
    pax_insurance_price decimal(18,2) COMMENT 'Passenger insurance',
    pay_amount decimal(28,2) COMMENT 'Fares paid, null if none',
    coupon_amount decimal(28,2) COMMENT 'Coupons used, null if none',
    {PARTITION_COLUMNS_DDL}"""

# Columns of the persisted table that the job returns after a load.
REPORT_COLUMNS = """
    order_id city_id product_id driver_id passenger_id status price is_request is_finish take_order_dur
    billing_order_dur push_cnt show_cnt click_cnt is_td_finish_inpush finish_order_distance_inpush
    order_onride_distance pay_amount coupon_amount country_code dt""".split()


def build_full_order_summary(
    detail: DataFrame, events: DataFrame, payments: DataFrame
) -> DataFrame:
    """Enrich order detail rows with lifecycle columns, same-day dispatch metrics and payment amounts."""
    offer_aggs = {"offers": F.count("*"), "nearest_offer": F.min("distance")}
    orders = with_fares(
        with_dispatch_counts(detail.drop("pay_amount"), events), payments
    )
    orders = join_child_aggregates(
        orders,
        events.filter(is_event("push")),
        ["order_id", "dt", "driver_id"],
        offer_aggs,
    )
    is_completed_via_push = (
        is_completed()
        & (F.col("product_id") != STREET_HAIL)
        & F.col("offers").isNotNull()
    )
    return orders.withColumns(
        {
            **lifecycle_columns(),
            "is_td_finish_inpush": flag(is_completed_via_push),
            "finish_order_distance_inpush": F.when(
                is_completed_via_push, F.col("nearest_offer")
            ),
            "order_onride_distance": F.col("distance"),
        }
    )


def get_summary_table(warehouse: Warehouse) -> CatalogTable:
    comment = "Ride orders with their stages, dispatch and money"
    return warehouse.catalog_table(
        "dwm_ride_order_summary", SUMMARY_SCHEMA, BY_COUNTRY_AND_DAY, comment
    )


def ride_order_summary(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the order summary from the order detail table, failing if its partitions are missing or stale.

    Without ``warehouse_dir``, the job uses a new warehouse and therefore loads the detail table first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        ride_order_detail(spark, source_dir, days, warehouse.root)
    table = get_summary_table(warehouse)
    detail = read_order_detail(warehouse, source_dir, days)
    if detail is None:
        return table.read([]).select(*REPORT_COLUMNS)
    events = read_raw(spark, source_dir, "ride_events").filter(on_days(days))
    summary = build_full_order_summary(
        detail, events, read_for_orders(detail, source_dir, "ride_payments")
    )
    return table.load(summary.select(*table.schema.names), days).select(*REPORT_COLUMNS)
