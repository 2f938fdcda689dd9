"""Date spines and gap filling, so that days or hours with no activity still have a row."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.columns import ColumnOrName
from lakemart.functions.times import format_date, hour_partition
from lakemart.operators.cubes import union_and_sum
from lakemart.periods import DayRange, HourRange, epoch_hour
from lakemart.sources.scratch import materialize


def day_spine(spark: SparkSession, days: DayRange) -> DataFrame:
    """Return one ``dt`` row per day."""
    day = F.date_add(F.lit(days.first), F.col("id").cast("int"))
    return spark.range(len(days), numPartitions=1).select(format_date(day).alias("dt"))


def hour_spine(spark: SparkSession, hours: HourRange) -> DataFrame:
    """Return one row per hour with ``dt``, ``hour`` and ``hour_number`` (hours since the Unix epoch)."""
    epoch_hours_df = spark.range(
        epoch_hour(hours.first), epoch_hour(hours.last) + 1, hours.step, numPartitions=1
    )
    return epoch_hours_df.toDF("hour_number").withColumns(hour_partition("hour_number"))


def get_day_range(df: DataFrame) -> DayRange | None:
    """Return the range from the earliest to the latest ``dt`` of a daily table, or None if it is empty."""
    min_dt, max_dt = df.select("dt").distinct().agg(F.min("dt"), F.max("dt")).first()
    return (
        DayRange(date.fromisoformat(min_dt), date.fromisoformat(max_dt))
        if min_dt
        else None
    )


def fill_calendar(
    metrics_df: DataFrame, date_col: str, series_keys: Sequence[str], end_date: date
) -> DataFrame:
    """Fill in missing days for each series, from the earliest date of any series through ``end_date``.

    ``metrics_df`` must be unique by ``date_col`` and ``series_keys`` and have no dates after ``end_date``. Its other
    columns are 0 on the added days.
    """
    # The metrics are small and used three times, so materialize them to scan the underlying facts only once.
    metrics_df = materialize(metrics_df)
    start_date = metrics_df.agg(F.min(date_col)).scalar()
    series_df = (
        metrics_df.select(*series_keys).distinct().withColumn(date_col, start_date)
    )
    spine_df = series_df.withColumn(
        date_col,
        F.explode(F.sequence(F.unix_date(date_col), F.unix_date(F.lit(end_date)))),
    )
    return union_and_sum(
        [metrics_df, spine_df.withColumn(date_col, F.date_from_unix_date(date_col))],
        [date_col, *series_keys],
    )


def running_total(value: ColumnOrName, date_col: str) -> Column:
    """Return the cumulative sum through each day. The window is unpartitioned, so use only with one row per day."""
    return F.sum(value).over(Window.orderBy(date_col))
