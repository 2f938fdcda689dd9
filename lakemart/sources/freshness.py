"""Completeness checks and change detection for raw input.

A *fingerprint* is a digest of the raw files a partition was built from. It is stored in the partition's success marker
so that downstream jobs can compare it with the current files to detect stale data.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.times import (
    epoch_hour_to_date,
    partition_local_date,
    partition_epoch_hour,
)
from lakemart.periods import DAY, DayRange
from lakemart.sources.partitions import from_hour, through_hour
from lakemart.sources.raw import raw_path, read_raw
from lakemart.sources.tables import PartitionedTable, Period, Fingerprints

_FILE_PATH_COLUMN = "_metadata.file_path"


def _file_version() -> Column:
    return F.xxhash64(
        _FILE_PATH_COLUMN, "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("version")


def compute_daily_fingerprints(raw_df: DataFrame, dt: Column) -> Fingerprints:
    """Compute a fingerprint of the source files for each ``dt``. Days without rows default to ``none``."""
    daily_rows = (
        raw_df.select(dt.alias("day"), _file_version())
        .distinct()
        .groupBy("day")
        .agg(F.bit_xor("version"))
        .collect()
    )
    return defaultdict(
        lambda: "none", {(day,): str(fingerprint) for day, fingerprint in daily_rows}
    )


def compute_table_fingerprint(raw_df: DataFrame) -> Fingerprints:
    """Compute a single fingerprint of all source files and map every period to it."""
    fingerprint = compute_daily_fingerprints(raw_df, F.lit(""))["",]
    return defaultdict(lambda: fingerprint)


def compute_cumulative_fingerprints(log_df: DataFrame, days: DayRange) -> Fingerprints:
    """For each day, compute a fingerprint of all log files through the end of that day."""
    daily_fingerprints = compute_daily_fingerprints(
        log_df.filter(through_hour(LOCAL_ZONE.closing_hour(days.last))),
        partition_local_date(),
    )
    return {
        period: str(
            sum(
                int(fingerprint)
                for day, fingerprint in daily_fingerprints.items()
                if day <= period
            )
        )
        for period in days.labels
    }


def get_last_landed_day(log_df: DataFrame, days: DayRange) -> date:
    """Return the last fully landed day in ``days``, or the day before the range if there is none.

    An hour may have no data, so a day is considered complete only once the log contains a row from a later day.
    """
    later_partitions = (
        log_df.filter(from_hour(LOCAL_ZONE.start_of(days.first + DAY)))
        .select("dt", "hour")
        .distinct()
    )
    latest_date = later_partitions.agg(
        F.max(epoch_hour_to_date(partition_epoch_hour()))
    ).first()[0]
    return min((latest_date or days.first) - DAY, days.last)


class RawFiles:
    """A raw table and its file manifest, for incremental reads on top of a persisted aggregate.

    The aggregate must be unaffected by duplicate rows, such as a minimum or the latest record. It is stored with the
    manifest as its fingerprint, and readers add the rows from any files missing from that manifest.
    """

    def __init__(self, spark: SparkSession, source_dir: str, name: str) -> None:
        files = spark.read.load(
            raw_path(source_dir, name), "binaryFile", recursiveFileLookup=True
        )
        # Build the manifest before reading the table, so a file that arrives in between is at worst reprocessed.
        self._versions = dict(
            files.select(_FILE_PATH_COLUMN, _file_version()).collect()
        )
        self.rows = read_raw(spark, source_dir, name)

    def stamps(self) -> Fingerprints:
        return defaultdict(lambda: json.dumps(sorted(self._versions.values())))

    def not_covered_by(
        self, table: PartitionedTable, period: Period
    ) -> DataFrame | None:
        """Return rows from files added since the aggregate was built, or None if an input was modified or deleted."""
        processed_versions = set(json.loads(table.stamps([period])[period] or "[null]"))
        if not processed_versions <= set(self._versions.values()):
            return None
        new_files = [
            path
            for path, version in self._versions.items()
            if version not in processed_versions
        ]
        return self.rows.filter(
            F.col(_FILE_PATH_COLUMN).isin(new_files) if new_files else F.lit(False)
        )
