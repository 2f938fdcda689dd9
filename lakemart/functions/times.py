"""Conversions between the raw tables' time formats and local business time.

Raw times are UTC, stored as epoch seconds, epoch milliseconds, strings or timezone-naive timestamps. All conversions
use integer or ``timestamp_ntz`` arithmetic, so they are independent of the session and system time zones.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.columns import ColumnOrName, as_column
from lakemart.functions.numbers import floor_div
from lakemart.periods import DayRange, Zone, epoch_seconds

DAY_SECONDS = 86_400
DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000

# Matches yyyy-MM-dd HH:mm:ss with an optional ".0" suffix, or yyyy-MM-ddTHH:mm:ssZ.
_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d(\.0)?|T\d\d:\d\d:\d\dZ)\z"
)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp string. Return null for unsupported formats, zero dates and invalid calendar dates."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring(text, 1, 19).try_cast("timestamp_ntz"),
    )


def time_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring(as_column(timestamp).cast("string"), 1, 19)


def format_date(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, the ``dt`` partition format."""
    return as_column(day).cast("string")


def format_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(format_date(day), 1, 7)


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday of a date's week. Unlike a week number, it does not reset at year boundaries."""
    return F.trunc(day, "week")


def null_if_unset(epoch: ColumnOrName) -> Column:
    """Replace 0, the source's sentinel for an unset epoch time, with null."""
    return F.nullif(epoch, F.lit(0))


def from_epoch_seconds(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 SECOND"
    ) * as_column(epoch)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("bigint")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds."""
    return seconds_between(from_epoch_seconds(F.lit(0)), timestamp)


def to_local_timestamp(timestamp: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return as_column(timestamp) + F.make_dt_interval(hours=F.lit(zone.offset_hours))


def to_local_epoch(epoch: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Shift epoch seconds by the zone's UTC offset, preserving 0 (unset) and null."""
    epoch = as_column(epoch)
    return F.when(epoch == 0, epoch).otherwise(epoch + zone.offset_seconds)


def format_epoch(epoch: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Format epoch seconds as a local timestamp string, or return null if unset."""
    return time_text(from_epoch_seconds(null_if_unset(epoch) + zone.offset_seconds))


def format_local_time(text: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp string to a local timestamp string, or return null if it cannot be parsed."""
    return time_text(to_local_timestamp(parse_timestamp(text), zone))


def timestamp_to_date(timestamp: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to a local date."""
    return to_local_timestamp(timestamp, zone).cast("date")


def epoch_seconds_to_date(epoch: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert epoch seconds to a local date."""
    return F.date_from_unix_date(
        floor_div(as_column(epoch) + zone.offset_seconds, DAY_SECONDS)
    )


def epoch_millis_to_date(epoch: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert epoch milliseconds to a local date."""
    return F.date_from_unix_date(
        floor_div(as_column(epoch) + zone.offset_hours * HOUR_MS, DAY_MS)
    )


def hour_of_day(epoch: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Extract the local hour (0 to 23) from epoch seconds."""
    return F.pmod(floor_div(epoch, 3600) + zone.offset_hours, F.lit(24))


def epoch_in_range(
    epoch: ColumnOrName, days: DayRange | None, zone: Zone = LOCAL_ZONE
) -> Column:
    """Check whether epoch seconds fall within local ``days``, if given. Converts only the bounds to allow pushdown."""
    if days is None:
        return F.lit(True)
    start, end = zone.bounds_of(days)
    return (as_column(epoch) >= epoch_seconds(start)) & (
        as_column(epoch) < epoch_seconds(end)
    )


def timestamp_in_range(
    timestamp: ColumnOrName, days: DayRange, zone: Zone = LOCAL_ZONE
) -> Column:
    """Check whether a UTC timestamp falls within local ``days`` (start time inclusive, end time exclusive)."""
    start, end = zone.bounds_of(days)
    return (as_column(timestamp) >= timestamp_literal(start)) & (
        as_column(timestamp) < timestamp_literal(end)
    )


def partition_epoch_hour() -> Column:
    """Convert the ``dt`` and ``hour`` partition columns to hours since the Unix epoch."""
    return F.unix_date(F.col("dt").cast("date")).cast("bigint") * 24 + F.col(
        "hour"
    ).cast("int")


def epoch_hour_to_date(epoch_hour: ColumnOrName, zone: Zone = LOCAL_ZONE) -> Column:
    """Convert hours since the Unix epoch to a local date."""
    return F.date_from_unix_date(
        floor_div(as_column(epoch_hour) + zone.offset_hours, 24)
    )


def partition_local_date() -> Column:
    """Convert the ``dt`` and ``hour`` partition columns to a local date string."""
    return format_date(epoch_hour_to_date(partition_epoch_hour()))


def hour_partition(epoch_hour: ColumnOrName) -> dict[str, Column]:
    """Derive the UTC ``dt`` and ``hour`` partition columns from hours since the Unix epoch."""
    return {
        "dt": format_date(F.date_from_unix_date(floor_div(epoch_hour, 24))),
        "hour": F.lpad(F.pmod(epoch_hour, F.lit(24)).cast("string"), 2, "0"),
    }
