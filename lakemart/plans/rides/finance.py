"""Finance marts for the ride business: revenue, commission and subsidies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import country_or_default
from lakemart.functions.numbers import MONEY_TOTAL_TYPE, or_zero, safe_divide, total
from lakemart.functions.times import epoch_seconds_to_date, format_date, epoch_in_range
from lakemart.operators.cubes import union_and_sum
from lakemart.operators.joins import filter_to_parent_key_range
from lakemart.periods import DayRange
from lakemart.plans.rides.rules import (
    FINISHED,
    PAY_OFFLINE,
    PAY_UNKNOWN,
    filter_finance_orders,
    is_completed,
    is_fare,
    is_paid,
    is_reward,
    order_date,
)
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_DAY
from lakemart.sources.warehouse import Warehouse

# Products whose online payments count as revenue, and the columns that make up a passenger's total charge.
REVENUE_PRODUCTS = (1, 2, 3, 4)
CHARGE_COLUMNS = ("price", "tip", "surcharge", "pax_insurance_price")


def compute_online_revenue(orders: DataFrame) -> DataFrame:
    """Sum successful online payments by day, country, city and product. Groups without any get 0."""
    is_paid_online = (
        (F.col("status") == FINISHED)
        & is_paid()
        & F.col("product_id").isin(*REVENUE_PRODUCTS)
        & ~F.col("pay_mode").isin(PAY_UNKNOWN, PAY_OFFLINE)
    )
    total_charge = sum(or_zero(column) for column in CHARGE_COLUMNS)
    return (
        filter_finance_orders(orders)
        .groupBy("dt", country_or_default(), "city_id", "product_id")
        .agg(
            total(total_charge, where=is_paid_online)
            .cast(MONEY_TOTAL_TYPE)
            .alias("online_pay_price")
        )
    )


def compute_platform_take(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the platform commission (fares plus coupons minus the driver price) by day and product.

    An order's payments are deduplicated on their amounts, and the driver price is subtracted once per distinct payment.
    """
    gross_amount = F.col("amount") + F.col("coupon_amount")
    fares = (
        payments.filter(is_fare())
        .select("order_id", "amount", "coupon_amount")
        .distinct()
    )
    fare_totals = fares.groupBy("order_id").agg(
        F.sum(gross_amount).alias("received"), F.count(gross_amount).alias("fare_cnt")
    )
    commission = F.col("received") - F.col("driver_price") * F.col("fare_cnt")
    joined = orders.join(fare_totals, "order_id")
    return joined.groupBy("dt", "product_id").agg(
        F.sum(commission).cast(MONEY_TOTAL_TYPE).alias("take_amount")
    )


def build_finance_overview(
    orders: DataFrame, payments: DataFrame, days: DayRange | None = None
) -> DataFrame:
    """Aggregate each city's GMV by order date, and its fares and subsidies by payment date."""
    orders = filter_finance_orders(orders)
    dt = format_date(epoch_seconds_to_date("create_time")).alias("dt")
    in_date_range = epoch_in_range("create_time", days)

    order_gmv = orders.filter(is_completed() & in_date_range).select(
        dt, "city_id", F.lit(1).alias("finished_cnt"), F.col("price").alias("gmv")
    )
    payment_totals = (
        payments.filter(
            (is_fare() | is_reward()) & (F.col("create_time") != 0) & in_date_range
        )
        .distinct()
        .groupBy("order_id", dt)
        .agg(
            total("amount", where=is_fare()).alias("fare_amount"),
            total("coupon_amount", where=is_fare()).alias("coupon_amount"),
            total("amount", where=is_reward()).alias("reward_amount"),
        )
    )
    payments_with_city = payment_totals.join(
        orders.select("order_id", "city_id"), "order_id"
    ).drop("order_id")
    overview = union_and_sum([order_gmv, payments_with_city], ["dt", "city_id"])
    amount_columns = ("gmv", "fare_amount", "coupon_amount", "reward_amount")
    return overview.withColumns(
        {column: F.col(column).cast(MONEY_TOTAL_TYPE) for column in amount_columns}
    )


def build_daily_ride_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order count, completed order count and GMV by day, city and product. All measures are additive."""
    return orders.groupBy(
        format_date(order_date()).alias("dt"), "city_id", "product_id"
    ).agg(
        F.count("*").alias("order_cnt"),
        F.count_if(is_completed()).alias("finished_cnt"),
        total("price", where=is_completed()).alias("gmv"),
    )


def roll_up_weekly_and_monthly(summary: DataFrame) -> DataFrame:
    """Roll up the daily summary by week and month per product, then compute ratios from the totals."""
    by_grain = summary.withColumn("grain", F.explode(F.lit(["week", "month"])))
    period_start = F.call_function("trunc", F.col("dt").cast("date"), "grain").alias(
        "period_start"
    )
    totals = by_grain.groupBy("grain", period_start, "product_id").agg(
        F.sum("order_cnt").alias("order_cnt"),
        F.sum("finished_cnt").alias("finished_cnt"),
        F.sum("gmv").cast(MONEY_TOTAL_TYPE).alias("gmv"),
    )
    return totals.withColumns(
        {
            "finish_rate": safe_divide("finished_cnt", "order_cnt"),
            "average_price": safe_divide("gmv", "finished_cnt"),
        }
    )


def online_revenue_daily(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load revenue from successful online ride payments by day, country, city and product."""
    revenue = compute_online_revenue(
        read_raw(spark, source_dir, "ride_orders").filter(on_days(days))
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("app_online_revenue", BY_COUNTRY_AND_DAY)
        .load(revenue, days)
    )


def platform_take_daily(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report the platform commission by day and product. Defaults to all days, including the archive."""
    orders = read_raw(spark, source_dir, "ride_orders")
    payments = read_raw(spark, source_dir, "ride_payments")
    if days is not None:
        orders = orders.filter(on_days(days))
        payments = filter_to_parent_key_range(payments, orders, "order_id")
    return compute_platform_take(orders, payments).orderBy("dt", "product_id")


def ride_finance_monitor(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the finance overview of GMV, fares, coupons and rewards for the given days (default: all)."""
    orders = read_raw(spark, source_dir, "ride_orders")
    payments = read_raw(spark, source_dir, "ride_payments")
    table = Warehouse(spark, warehouse_dir).table("app_finance_monitor", BY_DAY)
    return table.load(build_finance_overview(orders, payments, days), days)


def revenue_reaggregate(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Refresh the daily summary table for the given days (default: all) and return its weekly and monthly rollups."""
    orders = read_raw(spark, source_dir, "ride_orders")
    summary = build_daily_ride_summary(
        orders.filter(epoch_in_range("create_time", days))
    )
    table = Warehouse(spark, warehouse_dir).table("dwm_ride_daily", BY_DAY)
    table.write(summary, days)
    return roll_up_weekly_and_monthly(table.read(schema=summary.schema))
