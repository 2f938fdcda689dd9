"""Passenger dimension checks: day-over-day growth, change-log reconciliation and pre-publish validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE, DEFAULT_COUNTRY_CODE
from lakemart.functions.columns import country_or_default
from lakemart.functions.times import format_date
from lakemart.operators.calendar import get_day_range
from lakemart.operators.changelog import key_counts_by_day, drop_deletes, states_by_day
from lakemart.operators.snapshots import change_type, align_rows_by_key
from lakemart.periods import DAY, UTC, DayRange
from lakemart.plans.quality.publishing import validate_and_publish
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.warehouse import Warehouse

# Columns that must match between the batch and change-log pipelines.
COMPARED_COLUMNS = ("take_order", "balance", "city_id", "language")
EXPECTED_COUNTRIES = ("NG", "GH", DEFAULT_COUNTRY_CODE)


def compute_daily_growth(snapshots: DataFrame, key: str) -> DataFrame:
    """Compute day-over-day changes in row count and keys. Comparisons are null if the previous day has no rows."""
    with_offsets = snapshots.select("dt", key, F.explode(F.lit([0, 1])).alias("age"))
    key_counts = with_offsets.groupBy(
        key, F.date_add(F.col("dt").cast("date"), F.col("age")).alias("day")
    ).agg(
        F.sum(F.when(F.col("age") == 0, 1)).alias("now"),
        F.sum(F.when(F.col("age") == 1, 1)).alias("before"),
    )
    current_count = F.sum("now")
    previous_count = F.sum("before")
    daily = key_counts.groupBy(format_date("day").alias("dt")).agg(
        current_count.alias("row_count"),
        previous_count.alias("previous_count"),
        (current_count - previous_count).alias("growth"),
        F.when(previous_count.isNotNull(), F.count_if(F.col("before").isNull())).alias(
            "added_keys"
        ),
        F.when(previous_count.isNotNull(), F.count_if(F.col("now").isNull())).alias(
            "removed_keys"
        ),
    )
    return daily.filter(F.col("row_count").isNotNull())


def reconcile_source_counts(
    log: DataFrame, snapshots: DataFrame, days: DayRange
) -> DataFrame:
    """Compare each snapshot's distinct passenger count with the log's live key count at the end of that UTC day."""
    source_counts = snapshots.groupBy("dt").agg(
        F.count_distinct("passenger_id").alias("source_rows")
    )
    log_counts = key_counts_by_day(log, ["id"], days, UTC)
    joined = source_counts.join(log_counts, "dt", "left").fillna(0)
    return joined.withColumn("difference", F.col("live_keys") - F.col("source_rows"))


def reconcile_snapshot_rows(
    snapshots: DataFrame, log: DataFrame, days: DayRange
) -> DataFrame:
    """Count matching, differing and unmatched rows between each snapshot and the log's state for that local day."""
    log_states = drop_deletes(
        states_by_day(log, ["id"], COMPARED_COLUMNS, days)
    ).withColumnRenamed("id", "passenger_id")
    aligned = align_rows_by_key(
        snapshots, log_states, ["passenger_id", "dt"], COMPARED_COLUMNS
    ).withColumn("change", change_type())
    change = F.col("change")
    daily = aligned.groupBy("dt").agg(
        F.count("old").alias("old_rows"),
        F.count("new").alias("new_rows"),
        F.count_if(change == "delete").alias("only_old"),
        F.count_if(change == "insert").alias("only_new"),
        F.count_if(change == "update").alias("differing"),
        F.count_if(change.isNull()).alias("matching"),
    )
    return daily.filter(F.col("old_rows") > 0)


def _read_snapshots_and_days(
    spark: SparkSession, source_dir: str, days: DayRange | None
) -> tuple[DataFrame, DayRange]:
    snapshots = read_raw(spark, source_dir, "passenger_snapshots").filter(on_days(days))
    return snapshots, days or get_day_range(snapshots) or DayRange.single(
        LOCAL_ZONE.yesterday()
    )


def snapshot_growth(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Report day-over-day growth of the passenger table. A sudden jump indicates a bad load."""
    read_range = days and DayRange(days.first - DAY, days.last)
    snapshots = read_raw(spark, source_dir, "passenger_snapshots").filter(
        on_days(read_range)
    )
    return compute_daily_growth(snapshots, "passenger_id").filter(on_days(days))


def source_count_reconcile(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Reconcile the passenger log's live key count with the source table for the given days (default: all)."""
    snapshots, days = _read_snapshots_and_days(spark, source_dir, days)
    return reconcile_source_counts(
        read_raw(spark, source_dir, "passenger_changes"), snapshots, days
    )


def migration_parity(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Check passenger dimension parity between the legacy batch and change-log pipelines before cutover."""
    snapshots, days = _read_snapshots_and_days(spark, source_dir, days)
    return reconcile_snapshot_rows(
        snapshots, read_raw(spark, source_dir, "passenger_changes"), days
    )


def publish_with_checks(
    spark: SparkSession,
    source_dir: str,
    expected_days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the country/day partitions of the passenger snapshots that pass validation, and return the manifest."""
    snapshots = read_raw(spark, source_dir, "passenger_snapshots").withColumn(
        "country_code", country_or_default()
    )
    warehouse = Warehouse(spark, warehouse_dir)
    return validate_and_publish(
        snapshots,
        warehouse,
        "dim_passenger_published",
        ["passenger_id"],
        EXPECTED_COUNTRIES,
        expected_days,
    )
