"""Cut the passenger table over from the legacy batch pipeline: seed it once, then build each day incrementally."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemart.functions.columns import default_country
from lakemart.periods import DAY, DayRange
from lakemart.plans.dimensions.passengers import (
    KEY_COLUMNS,
    SNAPSHOT_COLUMNS,
    merged_passengers,
)
from lakemart.sources.freshness import get_last_landed_day
from lakemart.sources.partitions import on_day
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, PartitionedTable
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _extend_snapshots(table: PartitionedTable, log: DataFrame, days: DayRange) -> None:
    """Build each day's snapshot from the previous one, stopping at the first day with incomplete change data."""
    last_landed_day = get_last_landed_day(log, days)
    for day in days:
        if day > last_landed_day:
            logger.warning(
                "%s is refused, as its changes have not all landed",
                DayRange(day, days.last),
            )
            return
        table.write(
            merged_passengers(table.read_done(DayRange.single(day - DAY)), log, day),
            DayRange.single(day),
        )


def passenger_snapshot_cutover(
    spark: SparkSession,
    source_dir: str,
    seed_day: date,
    day: date,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Advance the passenger table from the ``seed_day`` batch snapshot through ``day`` and return the completed days.

    A run resumes after the last day marked done. Days with incomplete change data are skipped with a warning, and are
    neither written nor marked done. The batch snapshot is read only once, and must exist for any day to be built.
    """
    table = Warehouse(spark, warehouse_dir).table(
        "dim_passenger_cutover", BY_COUNTRY_AND_DAY
    )
    seed = DayRange.single(seed_day)
    days = DayRange(seed_day + DAY, day)
    if table.pending_days(seed):
        table.clear(days)
        snapshot = (
            read_raw(spark, source_dir, "passenger_snapshots")
            .filter(on_day(seed_day))
            .dropDuplicates(KEY_COLUMNS)
        )
        table.write(
            snapshot.select(*KEY_COLUMNS, *SNAPSHOT_COLUMNS, default_country(), "dt"),
            seed,
            require_rows=True,
        )
    if pending := table.pending_days(days):
        remaining_days = DayRange(pending[0].first, day)
        table.clear(remaining_days)
        _extend_snapshots(
            table, read_raw(spark, source_dir, "passenger_changes"), remaining_days
        )
    return table.read(
        table.done_partitions(days), table.read(table.partitions(seed)).schema
    )
