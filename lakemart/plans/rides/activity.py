"""Passenger and dispatch metrics: monthly activity, retention cohorts, the dispatch funnel and duration percentiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.numbers import safe_divide, total
from lakemart.functions.times import (
    null_if_unset,
    format_month,
    epoch_in_range,
    week_start,
)
from lakemart.operators.cubes import (
    cube,
    distinct_cube,
    cube_grouping_sets,
    label_totals,
)
from lakemart.operators.joins import join_child_aggregates
from lakemart.periods import DayRange
from lakemart.plans.rides.orders import read_for_orders
from lakemart.plans.rides.rules import (
    is_completed,
    is_event,
    is_paid,
    order_date,
    stage_seconds,
    exclude_test_orders,
)
from lakemart.sources.partitions import not_archived
from lakemart.sources.raw import read_raw
from lakemart.sources.warehouse import Warehouse

# Maps each dispatch event to the funnel measure that counts orders with that event.
DISPATCH_STAGES = {"push": "pushed_cnt", "show": "shown_cnt", "click": "clicked_cnt"}

# Maps each monitored stage to its start and end time columns.
DURATION_STAGES = {
    "accept": ("create_time", "take_time"),
    "pickup": ("take_time", "wait_time"),
    "trip": ("pickup_time", "arrive_time"),
}
PERCENTILES = (50, 90, 99)


def compute_monthly_activity(orders: DataFrame) -> DataFrame:
    """Count monthly orders, passengers who ordered and passengers who completed a ride, per city and overall."""
    activity = distinct_cube(
        exclude_test_orders(orders).withColumn(
            "order_month", format_month(order_date())
        ),
        cube_grouping_sets(["order_month"], ["city_id"]),
        "passenger_id",
        distinct={"ord_users": F.lit(True), "finished_users": is_completed()},
        sums={"order_cnt": F.lit(1)},
    )
    return label_totals(activity, ["city_id"]).select(
        "order_month", "city_id", "order_cnt", "ord_users", "finished_users"
    )


def compute_retention_cohorts(orders: DataFrame) -> DataFrame:
    """Compute weekly passenger retention, with cohorts defined by the week of the first completed ride."""
    rides = exclude_test_orders(orders).filter(
        is_completed() & F.col("passenger_id").isNotNull()
    )
    active_weeks = rides.select(
        "passenger_id", week_start(order_date()).alias("week")
    ).distinct()
    with_cohort = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("passenger_id"))
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    active_counts = with_cohort.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_users")
    )
    # The whole cohort is active in week 0, so the maximum weekly count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.withColumn(
        "retention", safe_divide("active_users", "cohort_users")
    )


def compute_dispatch_funnel(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count the daily orders that reached each stage from offer to payment, per city and overall."""
    order_stages = join_child_aggregates(
        exclude_test_orders(orders).withColumn("order_date", order_date()),
        events.filter(F.col("event_name").isin(*DISPATCH_STAGES)),
        ["order_id"],
        {name: F.bool_or(is_event(name)) for name in DISPATCH_STAGES},
    )
    measures = {
        "order_cnt": F.count("*"),
        **{measure: F.count_if(name) for name, measure in DISPATCH_STAGES.items()},
        "accepted_cnt": F.count(null_if_unset("take_time")),
        "take_seconds": total(null_if_unset("take_time") - F.col("create_time")),
        "finished_cnt": F.count_if(is_completed()),
        "paid_cnt": F.count_if(is_paid()),
    }
    return label_totals(
        cube(order_stages, cube_grouping_sets(["order_date"], ["city_id"]), measures),
        ["city_id"],
    )


def compute_duration_percentiles(orders: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per city, product and stage.

    Durations are whole seconds with low cardinality, so a histogram is built first and only distinct values are sorted.
    """
    group_columns = ["city_id", "product_id", "stage"]
    stage_durations = [
        stage_seconds(*time_columns).alias(stage)
        for stage, time_columns in DURATION_STAGES.items()
    ]
    durations = exclude_test_orders(orders).unpivot(
        group_columns[:2], stage_durations, "stage", "seconds"
    )
    histogram = (
        durations.filter(F.col("seconds") >= 0)
        .groupBy(*group_columns, "seconds")
        .count()
    )

    group_window = Window.partitionBy(*group_columns)
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(group_window.orderBy("seconds")),
            "duration_cnt": F.sum("count").over(group_window),
        }
    )
    percentiles = [
        F.min(
            F.when(
                F.col("rank") * 100 >= F.col("duration_cnt") * percent, F.col("seconds")
            )
        ).alias(f"p{percent}")
        for percent in PERCENTILES
    ]
    return ranked.groupBy(*group_columns, "duration_cnt").agg(*percentiles)


def passenger_activity_monthly(
    spark: SparkSession,
    source_dir: str,
    day: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load passenger activity per city for the month containing ``day`` (default: all months)."""
    month = DayRange.month_of(day) if day else None
    activity = compute_monthly_activity(
        read_raw(spark, source_dir, "ride_orders").filter(
            epoch_in_range("create_time", month)
        )
    )
    table = Warehouse(spark, warehouse_dir).table(
        "app_passenger_activity_monthly", ["order_month"]
    )
    return table.load(activity, [(f"{day:%Y-%m}",)] if day else None)


def passenger_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of first-time passengers."""
    return compute_retention_cohorts(read_raw(spark, source_dir, "ride_orders"))


def dispatch_funnel_daily(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report the dispatch funnel per day and city. Archived orders have no events and are excluded."""
    orders = read_raw(spark, source_dir, "ride_orders").filter(
        not_archived() & epoch_in_range("create_time", days)
    )
    return compute_dispatch_funnel(
        orders, read_for_orders(orders, source_dir, "ride_events")
    )


def ride_duration_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report median and tail durations for the accept, pickup and trip stages."""
    return compute_duration_percentiles(read_raw(spark, source_dir, "ride_orders"))
