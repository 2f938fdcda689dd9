"""Detect orders that appear to be staged to collect a driver reward or a passenger coupon.

No single signal is conclusive: clocks can be wrong, events get lost, and commuters often use the same driver. An order
is flagged only if it was subsidised and triggers several independent signals. The output is intended for manual review.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.columns import null_as_false
from lakemart.functions.numbers import MONEY_TOTAL_TYPE, safe_divide, total
from lakemart.functions.times import epoch_in_range
from lakemart.operators.changelog import latest_per_key
from lakemart.operators.joins import estimate_join_partitions, join_dimension
from lakemart.periods import DayRange
from lakemart.plans.rides.orders import read_for_orders
from lakemart.plans.rides.rules import (
    NO_DRIVER,
    STREET_HAIL,
    is_completed,
    is_event,
    is_fare,
    is_reward,
    order_date,
    stage_seconds,
    exclude_test_orders,
)
from lakemart.sources.partitions import not_archived
from lakemart.sources.raw import read_raw

_PAIR_DAY_KEYS = ["order_date", "passenger_id", "driver_id"]


@dataclass(frozen=True)
class FraudRules:
    """Fraud signal thresholds and the minimum number of signals required to flag an order."""

    signs_needed: int = 2
    pair_rides_per_day: int = 2
    instant_pickup_seconds: int = 60
    token_trip_metres: int = 1000
    top_speed_metres_per_second: int = 35


def _find_exclusive_pairs(rides: DataFrame, min_rides: int) -> DataFrame:
    """Find pairs where one driver served a majority, and at least ``min_rides``, of a passenger's rides in a day.

    Requiring a majority excludes accounts that book for many people, such as a call centre.
    """
    pair_counts = (
        rides.filter(F.col("driver_id") != NO_DRIVER).groupBy(*_PAIR_DAY_KEYS).count()
    )
    top_drivers = pair_counts.groupBy("order_date", "passenger_id").agg(
        F.max_by("driver_id", "count").alias("driver_id"),
        ((F.max("count") >= min_rides) & (F.max("count") * 2 > F.sum("count"))).alias(
            "exclusive"
        ),
    )
    return top_drivers.filter("exclusive")


def with_fraud_signals(
    orders: DataFrame, payments: DataFrame, events: DataFrame, rules: FraudRules
) -> DataFrame:
    """Return completed, subsidised orders with a ``shown`` array of the fraud signals that each one triggers:

    - ``exclusive_pair``: the passenger took multiple rides, and most of that day's rides, with this driver;
    - ``not_dispatched``: an app order was never offered to any driver;
    - ``instant_pickup``: the driver reached the pickup immediately after accepting;
    - ``token_trip``: the trip distance is negligible;
    - ``impossible_speed``: the trip distance and duration imply an implausibly high speed;
    - ``subsidy_covers_fare``: coupons and rewards cover the price, so the ride had no net cost to the pair.
    """
    rides = (
        exclude_test_orders(orders)
        .filter(is_completed())
        .withColumn("order_date", order_date())
    )
    subsidy = F.when(is_reward(), F.col("amount")).when(
        is_fare(), F.col("coupon_amount")
    )
    subsidy_payments = payments.filter(subsidy != 0)
    push_events = events.filter(is_event("push"))
    subsidies = (
        subsidy_payments.distinct()
        .groupBy("order_id")
        .agg(total(subsidy).alias("subsidy"))
    )
    offered_orders = (
        push_events.select("order_id").distinct().withColumn("offered", F.lit(True))
    )
    num_partitions = estimate_join_partitions(orders, subsidy_payments, push_events)
    # Aggregate each side before repartitioning, so no task holds an aggregation hash table while sorting for the joins.
    candidates = (
        join_dimension(
            rides,
            _find_exclusive_pairs(rides, rules.pair_rides_per_day),
            _PAIR_DAY_KEYS,
            spread_by="order_id",
        )
        .repartition(num_partitions, "order_id")
        .join(
            subsidies.filter(F.col("subsidy") > 0).repartition(
                num_partitions, "order_id"
            ),
            "order_id",
        )
        .join(
            offered_orders.repartition(num_partitions, "order_id"), "order_id", "left"
        )
    )

    trip_seconds = stage_seconds("pickup_time", "arrive_time")
    distance = F.col("distance")
    signals = {
        "exclusive_pair": F.col("exclusive"),
        # Events are not retained for archived orders.
        "not_dispatched": not_archived()
        & (F.col("product_id") != STREET_HAIL)
        & ~null_as_false(F.col("offered")),
        "instant_pickup": stage_seconds("take_time", "wait_time").between(
            0, rules.instant_pickup_seconds
        ),
        "token_trip": distance.between(0, rules.token_trip_metres),
        "impossible_speed": (trip_seconds >= 0)
        & (distance > trip_seconds * rules.top_speed_metres_per_second),
        "subsidy_covers_fare": F.col("subsidy") >= F.col("price"),
    }
    triggered_signals = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in signals.items()))
    )
    return candidates.withColumn("shown", triggered_signals)


def evaluate_fraud_signals(
    orders_with_signals: DataFrame, reviews: DataFrame, rules: FraudRules
) -> DataFrame:
    """Compute each signal's precision (``hit_rate``) and recall against the review verdicts.

    The ``suspect`` row evaluates the combined rule, and ``subsidised`` is the baseline of flagging every order. Only
    the latest review of an order is used, and the order is excluded if that review is inconclusive.
    """
    verdicts = latest_per_key(reviews, ["order_id"], F.col("id"), ["verdict"])
    reviewed = orders_with_signals.join(
        verdicts.filter(F.col("verdict").isin("genuine", "staged")), "order_id"
    )
    summary_labels = F.array(
        F.lit("subsidised"), F.when(F.size("shown") >= rules.signs_needed, "suspect")
    )
    counts = (
        reviewed.select(
            F.explode(F.concat("shown", F.array_compact(summary_labels))).alias("sign"),
            "verdict",
        )
        .groupBy("sign")
        .agg(
            F.count("*").alias("flagged_cnt"),
            F.count_if(F.col("verdict") == "staged").alias("staged_cnt"),
        )
    )
    # The unpartitioned window has only one row per signal. "subsidised" covers every order, so the max is the total.
    total_staged = F.max("staged_cnt").over(Window.partitionBy())
    rates = {
        "hit_rate": safe_divide("staged_cnt", "flagged_cnt"),
        "recall": safe_divide("staged_cnt", total_staged),
    }
    return counts.withColumns(rates)


def _read_orders_with_signals(
    spark: SparkSession, source_dir: str, days: DayRange | None, rules: FraudRules
) -> DataFrame:
    orders = read_raw(spark, source_dir, "ride_orders").filter(
        epoch_in_range("create_time", days)
    )
    payments, events = (
        read_for_orders(orders, source_dir, name)
        for name in ("ride_payments", "ride_events")
    )
    return with_fraud_signals(orders, payments, events, rules)


def ride_fraud_suspects(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """List orders suspected of reward or coupon fraud, with the signals that each one triggered."""
    suspects = _read_orders_with_signals(spark, source_dir, days, rules).filter(
        F.size("shown") >= rules.signs_needed
    )
    return suspects.select(
        "order_id",
        *_PAIR_DAY_KEYS,
        "city_id",
        "price",
        F.col("subsidy").cast(MONEY_TOTAL_TYPE),
        F.size("shown").alias("sign_cnt"),
        F.array_join("shown", ",").alias("signs"),
    )


def ride_fraud_sign_quality(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    rules: FraudRules = FraudRules(),
) -> DataFrame:
    """Evaluate each fraud signal against the review verdicts to help tune the rules."""
    orders_with_signals = _read_orders_with_signals(spark, source_dir, days, rules)
    return evaluate_fraud_signals(
        orders_with_signals, read_raw(spark, source_dir, "ride_reviews"), rules
    ).orderBy("sign")
