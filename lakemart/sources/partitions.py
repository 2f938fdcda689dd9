"""Filter predicates on ``dt`` and ``hour``. They reference only partition columns, which enables partition pruning."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.periods import DayRange, HourRange, hour_partition_values

# The partition that holds all historical data from before daily loads began.
ARCHIVE_PARTITION = "his"


def on_day(day: date) -> Column:
    return F.col("dt") == day.isoformat()


def on_day_or_archived(day: date) -> Column:
    return F.col("dt").isin(day.isoformat(), ARCHIVE_PARTITION)


def not_archived() -> Column:
    return F.col("dt") != ARCHIVE_PARTITION


def on_days(days: DayRange | None) -> Column:
    """Match the partitions in ``days``, or all dated partitions if it is None. The archive is always excluded."""
    if days is None:
        return not_archived()
    return F.col("dt").between(days.first.isoformat(), days.last.isoformat())


def from_hour(start: datetime) -> Column:
    dt, hour = hour_partition_values(start)
    return (F.col("dt") >= dt) & ((F.col("dt") > dt) | (F.col("hour") >= hour))


def through_hour(end: datetime) -> Column:
    dt, hour = hour_partition_values(end)
    return (F.col("dt") <= dt) & ((F.col("dt") < dt) | (F.col("hour") <= hour))


def in_hours(hours: HourRange) -> Column:
    """Match all partitions in an inclusive hour range, which may span midnight."""
    return from_hour(hours.first) & through_hour(hours.last)


def day_partition_column(day: date) -> Column:
    """Return a literal ``dt`` partition column for a business date."""
    return F.lit(day.isoformat()).alias("dt")
