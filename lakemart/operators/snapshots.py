"""Operators for applying changes to daily full snapshots and diffing them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.times import format_date
from lakemart.operators.changelog import drop_deletes
from lakemart.periods import DayRange
from lakemart.sources.partitions import on_days


def upsert_snapshot(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply each key's latest change: upsert the whole row, or remove it if the change is a delete."""
    unchanged = snapshot.join(changes, list(keys), "left_anti")
    return unchanged.unionByName(drop_deletes(changes).select(*snapshot.columns))


def merge_snapshot(
    snapshot: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge each key's latest change into the snapshot by column, keeping the old value where the new one is null.

    Deletes and updates to null are therefore ignored. Use ``upsert_snapshot`` to apply both.
    """
    columns = [column for column in snapshot.columns if column not in keys]
    joined = snapshot.alias("old").join(
        drop_deletes(changes).alias("new"), list(keys), "full"
    )
    return joined.select(
        *keys,
        *(
            F.coalesce(f"new.{column}", f"old.{column}").alias(column)
            for column in columns
        ),
    )


def merge_snapshot_chain(
    snapshot_and_changes: DataFrame, keys: Sequence[str], last_day: date
) -> DataFrame:
    """Compute the result of running ``merge_snapshot`` daily through ``last_day``, in one shuffle for all days.

    ``snapshot_and_changes`` holds the initial snapshot and each later day's non-delete changes, with at most one row
    per key and ``dt``.
    """
    columns = [
        column for column in snapshot_and_changes.columns if column not in (*keys, "dt")
    ]
    window = Window.partitionBy(*keys).orderBy("_day")
    intervals = snapshot_and_changes.withColumn(
        "_day", F.unix_date(F.col("dt").cast("date"))
    ).select(
        *keys,
        *(
            F.last(column, ignorenulls=True).over(window).alias(column)
            for column in columns
        ),
        "_day",
        F.coalesce(F.lead("_day").over(window) - 1, F.unix_date(F.lit(last_day))).alias(
            "_until"
        ),
    )
    daily = intervals.withColumn("_day", F.explode(F.sequence("_day", "_until")))
    return daily.select(
        *keys, *columns, format_date(F.date_from_unix_date("_day")).alias("dt")
    )


def align_rows_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key in either input, with ``old`` and ``new`` structs that are null where the key is missing.

    This is a full outer join implemented as an aggregation, so duplicates within an input collapse before the shuffle
    and never cause fan-out.
    """
    row = F.struct(*columns) if columns else F.lit(True)
    combined = old_df.select(*keys, row.alias("old")).unionByName(
        new_df.select(*keys, row.alias("new")), allowMissingColumns=True
    )
    return combined.groupBy(*keys).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )


def change_type() -> Column:
    """Classify a row from ``align_rows_by_key`` as ``insert``, ``delete``, ``update``, or null if unchanged."""
    old, new = F.col("old"), F.col("new")
    return (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
    )


def diff_snapshots(
    snapshots: DataFrame, keys: Sequence[str], days: DayRange | None = None
) -> DataFrame:
    """Return the rows that changed between each ``dt`` and the previous available one, with their ``change_type``.

    All rows in the first snapshot are inserts. Deletes carry the row's last known values.
    """
    columns = [column for column in snapshots.columns if column not in (*keys, "dt")]
    # There is at most one row per calendar day, which keeps the unpartitioned window and the broadcast small.
    next_dates = (
        snapshots.select("dt")
        .distinct()
        .withColumn("_next", F.lead("dt").over(Window.orderBy("dt")))
    )
    previous = snapshots.join(F.broadcast(next_dates.dropna()), "dt").withColumn(
        "dt", F.col("_next")
    )
    aligned = align_rows_by_key(
        previous.filter(on_days(days)),
        snapshots.filter(on_days(days)),
        [*keys, "dt"],
        columns,
    )
    diff = aligned.select(
        "dt",
        *keys,
        change_type().alias("change_type"),
        F.coalesce("new", "old").alias("_row"),
    )
    return diff.filter(F.col("change_type").isNotNull()).select(
        "dt", *keys, "change_type", "_row.*"
    )
