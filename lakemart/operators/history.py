"""SCD Type 2 history tables, with one row per version of a key.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current version).
Both are epoch milliseconds. A delete closes a version without opening a new one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.columns import ColumnOrName, null_as_false
from lakemart.functions.times import DAY_MS, HOUR_MS, epoch_millis_to_date, format_date
from lakemart.operators.changelog import get_latest_records, drop_deletes
from lakemart.operators.joins import MAX_BROADCAST_ROWS, join_dimension
from lakemart.operators.sequences import bucket_by_time, with_next, with_previous
from lakemart.periods import DayRange, Zone, epoch_millis


def build_timeline(
    changelog: DataFrame,
    keys: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    since: datetime | None = None,
) -> DataFrame:
    """Return the latest change record for each key and millisecond ``valid_from``.

    This removes duplicates and zero-length versions. If ``since`` is given, earlier timestamps are clamped to it.
    """
    valid_from = (
        F.col("__ts_ms")
        if since is None
        else F.greatest("__ts_ms", F.lit(epoch_millis(since)))
    )
    return get_latest_records(
        changelog, [*keys, valid_from.alias("valid_from")], columns
    )


def drop_unchanged(
    timeline: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Drop records that change neither ``columns`` nor ``is_live``, merging consecutive identical versions."""
    tracked_columns = [*columns, "is_live"]
    with_lag = with_previous(
        bucket_by_time(timeline, "valid_from"), keys, ["valid_from"], tracked_columns
    )
    return with_lag.filter(
        ~F.col("previous").eqNullSafe(F.struct(*tracked_columns))
    ).drop("previous")


def build_history(
    timeline: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history table from a timeline."""
    versions = drop_deletes(
        with_next(
            bucket_by_time(timeline, "valid_from"), keys, ["valid_from"], ["valid_from"]
        )
    )
    return versions.select(
        *keys, "valid_from", F.col("next.valid_from").alias("valid_to"), *columns
    )


def repair_versions(
    history: DataFrame,
    changelog: DataFrame,
    affected_keys: DataFrame,
    keys: Sequence[str],
    affected_count: int,
) -> DataFrame:
    """Rebuild the history of each of the ``affected_keys`` from its ``since`` timestamp onward.

    ``history`` must already have consecutive identical versions merged. Versions closed before ``since`` are kept.
    Changes from ``since`` onward are replayed on top of the version active at that time, so the cost scales with how
    late the new records arrive rather than with the length of the history.
    """
    columns = [
        column
        for column in history.columns
        if column not in (*keys, "valid_from", "valid_to")
    ]
    since = F.col("since")
    joined = join_dimension(history, affected_keys, keys, "valid_from", affected_count)
    is_final = since.isNull() | null_as_false(F.col("valid_to") < since)
    active_versions = joined.filter(
        ~is_final & (F.col("valid_from") < since)
    ).withColumn("is_live", F.lit(True))

    # Salting by a column cannot spread exact duplicates, so deduplicate before a shuffle join.
    changelog = (
        changelog if affected_count <= MAX_BROADCAST_ROWS else changelog.distinct()
    )
    changes = join_dimension(
        changelog, affected_keys, keys, "__pos", affected_count
    ).filter(F.col("__ts_ms") >= since)
    replayed = build_timeline(changes, keys, columns)
    timeline = replayed.unionByName(active_versions.select(*replayed.columns))
    repaired = build_history(drop_unchanged(timeline, keys, columns), keys, columns)
    return joined.filter(is_final).drop("since").unionByName(repaired)


def is_valid_at(as_of: datetime | None) -> Column:
    """Return a predicate for versions valid at the UTC timestamp ``as_of``, or for current versions if it is None."""
    is_current = F.col("valid_to").isNull()
    if as_of is None:
        return is_current
    return (F.col("valid_from") <= epoch_millis(as_of)) & (
        is_current | (F.col("valid_to") > epoch_millis(as_of))
    )


def get_last_versions_by_day(
    history: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    zone: Zone = LOCAL_ZONE,
) -> DataFrame:
    """Return the latest version and the ``version_cnt`` for each key and local start date ``dt``."""
    daily = history.groupBy(
        format_date(epoch_millis_to_date("valid_from", zone)).alias("dt"), *keys
    ).agg(
        F.count("*").alias("version_cnt"),
        F.max_by(F.struct("valid_from", *columns), "valid_from").alias("_last"),
    )
    return daily.select("dt", *keys, "version_cnt", "_last.*")


def split_by_day(
    history: DataFrame, days: DayRange, zone: Zone = LOCAL_ZONE
) -> DataFrame:
    """Explode each version into one row per local day it overlaps in ``days``, with the overlap as ``duration_ms``."""
    start, end = (F.lit(epoch_millis(bound)) for bound in zone.bounds_of(days))
    clipped = history.withColumns(
        {
            "valid_from": F.greatest("valid_from", start),
            "valid_to": F.least("valid_to", end),
        }
    )
    first, last = (
        F.unix_date(epoch_millis_to_date(ts, zone))
        for ts in ("valid_from", F.col("valid_to") - 1)
    )
    daily = clipped.filter(F.col("valid_from") < F.col("valid_to")).withColumn(
        "day", F.explode(F.sequence(first, last))
    )
    day_start_ms = F.col("day").cast("bigint") * DAY_MS - zone.offset_hours * HOUR_MS
    duration = F.least("valid_to", day_start_ms + DAY_MS) - F.greatest(
        "valid_from", day_start_ms
    )
    return daily.withColumns(
        {"duration_ms": duration, "day": F.date_from_unix_date("day")}
    )
