"""The app's daily checkout funnel, built from the event detail table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.sequences import count_funnel_steps_reached
from lakemart.periods import DayRange
from lakemart.plans.app_logs.extraction import refresh_event_detail
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse

# Funnel steps in order, mapping each output count column to its required event.
CHECKOUT_STEPS = {
    "tapped_cnt": "service_tap",
    "opened_cnt": "checkout_open",
    "confirmed_cnt": "checkout_confirm",
    "done_cnt": "checkout_done",
}


def compute_checkout_funnel(events: DataFrame) -> DataFrame:
    """Count daily active devices and those reaching each funnel step in order, per app version and in total."""
    is_total = F.col("is_total") == 1
    expanded_events = (
        events.filter((F.col("device_id") != "") & F.col("event_time").isNotNull())
        .withColumn("is_total", F.explode(F.lit([0, 1])))
        .withColumn("app_version", F.when(~is_total, F.col("app_version")))
    )
    group_keys = ["dt", "app_version", "is_total"]
    steps = [F.col("event_name") == name for name in CHECKOUT_STEPS.values()]
    devices = count_funnel_steps_reached(
        expanded_events, ["device_id", *group_keys], "event_time", steps
    )
    step_counts = (
        F.count_if(F.col("reached") >= step).alias(name)
        for step, name in enumerate(CHECKOUT_STEPS, 1)
    )
    return devices.groupBy(*group_keys).agg(
        F.count("*").alias("device_cnt"), *step_counts
    )


def client_checkout_funnel(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the checkout funnel from the event detail table, parsing raw logs only for missing or stale days."""
    warehouse = Warehouse(spark, warehouse_dir)
    funnel = compute_checkout_funnel(refresh_event_detail(warehouse, source_dir, days))
    return warehouse.table("app_checkout_funnel", BY_DAY).load(funnel, days)
