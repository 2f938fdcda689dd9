"""Data-quality checks on the raw tables, run before downstream processing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.numbers import floor_div
from lakemart.functions.times import HOUR_MS, partition_epoch_hour
from lakemart.operators.changelog import LOG_POSITION_COLUMNS, log_order
from lakemart.operators.checks import profile_key_uniqueness, find_missing_partitions
from lakemart.operators.cubes import union_by_name
from lakemart.operators.joins import join_dimension
from lakemart.periods import DayRange
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize_with_count

CHANGE_LOGS = ("driver_changes", "passenger_changes", "wallet_changes")
PARTITIONED_INPUTS = (*CHANGE_LOGS, "client_logs", "ride_orders", "passenger_snapshots")

# The expected unique key of each table.
PRIMARY_KEYS = {
    "ride_orders": ("order_id",),
    "passenger_snapshots": ("passenger_id", "dt"),
    "wallet_orders": ("order_no",),
    "loan_repayments": ("order_id", "current_period"),
}


def _named(label_column: str, label: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(label).alias(label_column), "*")


def audit_log_arrivals(logs: DataFrame, days: DayRange | None = None) -> DataFrame:
    """Measure duplicate, late and out-of-order records per ``log_name`` and arrival day.

    A record is out of order if it arrives after a newer one with the same key. If ``days`` is given, only those days
    are audited. Earlier partitions are still read to detect out-of-order records; later ones are skipped.
    """
    keys = ["id", "__table", "log_name"]
    audited_logs = logs = logs.withColumn("landed", partition_epoch_hour())
    if days is not None:
        audited_logs = logs.filter(on_days(days))
        logs = logs.filter(F.col("dt") <= days.last.isoformat())
    records = audited_logs.groupBy(*keys, *LOG_POSITION_COLUMNS, "dt", "landed").agg(
        F.count("*").alias("copies")
    )
    hourly = logs.groupBy(*keys, "landed").agg(
        F.min("__ts_ms").alias("oldest_ms"), F.max(log_order()).alias("newest")
    )
    prior_hours_window = (
        Window.partitionBy(*keys)
        .orderBy("landed")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Keep the join small: only join back the few hours in which a key may have out-of-order records.
    out_of_order_hours, out_of_order_count = materialize_with_count(
        hourly.withColumn("newest_before", F.max("newest").over(prior_hours_window))
        .filter(F.col("newest_before.__ts_ms") >= F.col("oldest_ms"))
        .select(*keys, "landed", "newest_before")
    )
    delay_hours = F.col("landed") - floor_div("__ts_ms", HOUR_MS)
    return (
        join_dimension(
            records,
            out_of_order_hours,
            [*keys, "landed"],
            "__pos",
            out_of_order_count,
            counted_in=audited_logs,
        )
        .groupBy("log_name", "dt")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("record_count"),
            F.count_if(delay_hours > 0).alias("late_count"),
            F.max(delay_hours).alias("max_delay_hours"),
            F.count_if(F.col("newest_before") > log_order()).alias("overtaken_count"),
        )
    )


def key_uniqueness_check(
    spark: SparkSession,
    source_dir: str,
    keys: Mapping[str, Sequence[str]] = PRIMARY_KEYS,
) -> DataFrame:
    """Check each table for duplicate keys, distinguishing exact duplicates from conflicting rows."""
    profiles = {
        name: profile_key_uniqueness(read_raw(spark, source_dir, name), key)
        for name, key in keys.items()
    }
    return union_by_name(
        [_named("table_name", name, profile) for name, profile in profiles.items()]
    )


def partition_gaps(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    tables: Sequence[str] = PARTITIONED_INPUTS,
) -> DataFrame:
    """List the daily and hourly input partitions that are expected but have no rows."""
    gaps = {
        name: find_missing_partitions(read_raw(spark, source_dir, name), days)
        for name in tables
    }
    return union_by_name(
        [_named("table_name", name, missing) for name, missing in gaps.items()]
    )


def changelog_arrival_audit(
    spark: SparkSession,
    source_dir: str,
    tables: Sequence[str] = CHANGE_LOGS,
    days: DayRange | None = None,
) -> DataFrame:
    """Audit change-log arrival delays and ordering to determine when an hourly partition is safe to consume."""
    envelope_columns = ["__table", "id", *LOG_POSITION_COLUMNS, "dt", "hour"]
    logs = [
        _named(
            "log_name",
            name,
            read_raw(spark, source_dir, name).select(*envelope_columns),
        )
        for name in tables
    ]
    return audit_log_arrivals(union_by_name(logs), days)
