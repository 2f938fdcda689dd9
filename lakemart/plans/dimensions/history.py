"""SCD Type 2 history tables for passengers and drivers, and queries over them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.numbers import floor_div, total
from lakemart.functions.times import (
    DAY_MS,
    epoch_seconds_to_date,
    format_date,
    null_if_unset,
)
from lakemart.operators.changelog import LOG_POSITION_COLUMNS
from lakemart.operators.history import (
    get_last_versions_by_day,
    repair_versions,
    split_by_day,
    build_timeline,
    is_valid_at,
    build_history,
)
from lakemart.periods import DAY, DayRange, epoch_millis
from lakemart.plans.dimensions.passengers import (
    EPOCH_TIME_COLUMNS,
    KEY_COLUMNS,
    STATE_COLUMNS,
)
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize_with_metrics
from lakemart.sources.versioned import key_range_bucket
from lakemart.sources.warehouse import Warehouse

PASSENGER_HISTORY_TABLE = "dim_passenger_history"

# A change to any of these driver attributes starts a new version.
TRACKED_COLUMNS = ("serv_mode", "is_bind", "city_id")
DRIVER_HISTORY_SCHEMA = """
    driver_id bigint, valid_from bigint, valid_to bigint, serv_mode int, is_bind int, city_id bigint"""

# serv_mode values for drivers taking app orders or street hails, and the serv_status range for drivers on a job.
IN_SERVICE_MODES = (1, 99)
BUSY_STATUS_RANGE = (1, 5)


def build_passenger_history(log: DataFrame) -> DataFrame:
    """Return one row per passenger version. Every change record starts a version, even if no values changed."""
    columns = [*STATE_COLUMNS, *EPOCH_TIME_COLUMNS]
    return build_history(
        build_timeline(log, [F.col("id").alias("passenger_id")], columns),
        KEY_COLUMNS,
        columns,
    )


def get_passengers_as_of(
    history: DataFrame, moments: Sequence[datetime | None]
) -> DataFrame:
    """Return the passenger table as of each UTC timestamp, labelled by ``as_of``, in a single scan of the history."""
    labels = [F.when(is_valid_at(as_of), str(as_of or "current")) for as_of in moments]
    labelled = history.select(
        F.explode(F.array(*labels)).alias("as_of"),
        *KEY_COLUMNS,
        "valid_from",
        "valid_to",
        *STATE_COLUMNS,
    )
    return labelled.filter(F.col("as_of").isNotNull())


def compute_passenger_increments(history: DataFrame) -> DataFrame:
    """Return each local day's changed passengers, labelled ``new`` if they registered that day, else ``updated``."""
    daily = get_last_versions_by_day(
        history, KEY_COLUMNS, [*STATE_COLUMNS, "register_time"]
    )
    is_new = format_date(
        epoch_seconds_to_date(null_if_unset("register_time"))
    ) == F.col("dt")
    change_type = F.when(is_new, "new").otherwise("updated").alias("change_type")
    return daily.select(
        "dt", *KEY_COLUMNS, change_type, "version_cnt", "valid_from", *STATE_COLUMNS
    )


def compute_service_time(log: DataFrame, days: DayRange) -> DataFrame:
    """Compute in-service and busy time in milliseconds per driver and local day."""
    start, end = LOCAL_ZONE.bounds_of(days)
    flags = [
        F.col("serv_mode").isin(*IN_SERVICE_MODES).alias("in_service"),
        F.col("serv_status").between(*BUSY_STATUS_RANGE).alias("busy"),
    ]
    records = build_timeline(
        log.filter(F.col("__ts_ms") < epoch_millis(end)), ["id"], flags, since=start
    )
    intervals = split_by_day(
        build_history(records, ["id"], ["in_service", "busy"]).filter("in_service"),
        days,
    )
    return intervals.groupBy(
        F.col("id").alias("driver_id"), F.col("day").alias("service_date")
    ).agg(
        F.sum("duration_ms").alias("service_ms"),
        total("duration_ms", where=F.col("busy")).alias("busy_ms"),
    )


class DriverHistory:
    """Incrementally maintained SCD Type 2 table of the tracked driver attributes.

    A late-arriving record can split a version, and the versions after the split depend on records that were collapsed
    into the original. The tracked columns of all records are therefore kept in a journal to rebuild affected versions.

    Closed versions are bucketed by end date, and open versions by driver ID range. A load rewrites only open versions
    and the date buckets from its earliest record onward.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str | None = None) -> None:
        warehouse = Warehouse(spark, warehouse_dir)
        self._journal_path = warehouse.path("ods_driver_journal")
        end_day = F.greatest(floor_div("valid_to", DAY_MS), F.lit(0))
        bucket = F.when(
            F.col("valid_to").isNull(), -1 - key_range_bucket("driver_id")
        ).otherwise(end_day)
        self._table = warehouse.versioned_table(
            "dim_driver_history", DRIVER_HISTORY_SCHEMA, bucket
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of change records, however late. Idempotent, even when retried after an interrupted run."""
        records = changes.select(
            F.col("id").alias("driver_id"),
            *TRACKED_COLUMNS,
            *LOG_POSITION_COLUMNS,
            "__deleted",
        )
        affected_keys, metrics = materialize_with_metrics(
            records.groupBy("driver_id").agg(F.min("__ts_ms").alias("since")),
            keys=F.count("*"),
            since=F.min("since"),
        )
        if not metrics["keys"]:
            return
        records.write.parquet(self._journal_path, "append")
        journal = changes.sparkSession.read.schema(records.schema).parquet(
            self._journal_path
        )
        # Journal files are written in load order, so this filter lets the scan skip nearly all of them.
        recent_records = journal.filter(F.col("__ts_ms") >= metrics["since"])
        self._table.merge(
            affected_keys.withColumn("valid_to", F.lit(None).cast("bigint")),
            lambda existing: repair_versions(
                existing, recent_records, affected_keys, ["driver_id"], metrics["keys"]
            ),
            all_from=max(metrics["since"] // DAY_MS, 0),
        )


def passenger_history_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the passenger history table from the full change log."""
    history = build_passenger_history(read_raw(spark, source_dir, "passenger_changes"))
    return Warehouse(spark, warehouse_dir).store(PASSENGER_HISTORY_TABLE, history)


def _get_or_build_passenger_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> DataFrame:
    """Return the stored passenger history, building it if it does not exist."""
    existing = Warehouse(spark, warehouse_dir).stored(PASSENGER_HISTORY_TABLE)
    return (
        passenger_history_build(spark, source_dir, warehouse_dir)
        if existing is None
        else existing
    )


def passenger_history_at(
    spark: SparkSession,
    source_dir: str,
    moments: Sequence[datetime | None],
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Query the stored passenger history as of each UTC timestamp. ``None`` selects the current state."""
    return get_passengers_as_of(
        _get_or_build_passenger_history(spark, source_dir, warehouse_dir), moments
    )


def passenger_history_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Derive each day's new and updated passengers from the stored history."""
    return compute_passenger_increments(
        _get_or_build_passenger_history(spark, source_dir, warehouse_dir)
    )


def driver_history_maintain(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
    save_after: Sequence[date] = (),
) -> DataFrame:
    """Merge the given ``dt`` partitions of the driver log (all by default) into the stored driver history.

    Partitions are merged in batches, split after each day in ``save_after``, so that a long backfill keeps its
    progress if interrupted.
    """
    log = read_raw(spark, source_dir, "driver_changes").filter(on_days(days))
    history = DriverHistory(spark, warehouse_dir)
    checkpoint_days = sorted(
        day for day in save_after if days is None or days.first <= day < days.last
    )
    for previous_end, batch_end in pairwise([date.min, *checkpoint_days, date.max]):
        history.merge(log.filter(on_days(DayRange(previous_end + DAY, batch_end))))
    return history.read()


def driver_service_time_daily(
    spark: SparkSession, source_dir: str, days: DayRange
) -> DataFrame:
    """Report how long each driver was in service on each local day."""
    return compute_service_time(read_raw(spark, source_dir, "driver_changes"), days)
