"""Change log compaction, so the cost of building a full table scales with table size rather than log length.

A compaction holds the latest record per key, including deletes, across all partitions up to its hour. It covers only
the files it was built from: late-arriving files in those partitions are also read, and the compaction is ignored if
any of its source files is replaced. Results are therefore the same with or without compaction.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.errors import InputNotReady
from lakemart.functions.times import hour_partition
from lakemart.operators.changelog import latest_per_key, log_order
from lakemart.operators.cubes import union_by_name
from lakemart.periods import HOUR, HourRange, epoch_hour, hour_partition_values
from lakemart.sources.freshness import RawFiles
from lakemart.sources.partitions import from_hour, through_hour
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_HOUR, PartitionedTable
from lakemart.sources.warehouse import Warehouse


def _get_compacted_table(warehouse: Warehouse, name: str) -> PartitionedTable:
    return warehouse.table(f"ods_{name}_compacted", BY_HOUR)


def read_cumulative_log(
    warehouse: Warehouse, source_dir: str, name: str, first_run_hour: datetime
) -> DataFrame:
    """Read a change log for runs at or after ``first_run_hour``.

    Combines the latest compaction as of that hour, if usable, with the records it does not cover.
    """
    table = _get_compacted_table(warehouse, name)
    compacted_period = table.last_done(hour_partition_values(first_run_hour))
    if compacted_period is None:
        return read_raw(warehouse.spark, source_dir, name)
    log = RawFiles(warehouse.spark, source_dir, name)
    uncompacted = log.not_covered_by(table, compacted_period)
    if uncompacted is None:
        return log.rows
    compacted_through = HourRange.parse("T".join(compacted_period)).last
    new_records = log.rows.filter(from_hour(compacted_through + HOUR))
    late_records = uncompacted.filter(through_hour(compacted_through))
    return union_by_name(
        [
            new_records,
            late_records,
            table.read_done([compacted_period], schema=log.rows.schema),
        ]
    )


def compact_log(log: DataFrame, hour: datetime) -> DataFrame:
    """Return the latest record per key through ``hour``, with the log's schema and that hour's partition values."""
    keys = ["id", "__table"]
    latest = latest_per_key(
        log.filter(through_hour(hour)),
        keys,
        log_order(),
        log.drop(*keys, *BY_HOUR).columns,
    )
    return latest.withColumns(hour_partition(F.lit(epoch_hour(hour)))).select(
        *log.columns
    )


def changelog_compaction(
    spark: SparkSession,
    source_dir: str,
    day: date,
    warehouse_dir: str | None = None,
    table: str = "passenger_changes",
) -> DataFrame:
    """Compact a change log through the end of a local day, for use by later full loads in the same warehouse."""
    if day > LOCAL_ZONE.yesterday():
        raise InputNotReady(
            f"{day} has not closed yet, so its records are still landing"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    hour = LOCAL_ZONE.closing_hour(day)
    fingerprints = RawFiles(spark, source_dir, table).stamps()
    log = read_cumulative_log(warehouse, source_dir, table, hour - HOUR)
    return _get_compacted_table(warehouse, table).load(
        compact_log(log, hour), HourRange(hour, hour), stamps=fingerprints
    )
