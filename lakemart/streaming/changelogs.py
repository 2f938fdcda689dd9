"""Streaming CDC jobs that land changelogs and maintain current-state tables.

None of these streams uses a watermark, so late records are never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.errors import SchemaConflict
from lakemart.functions.times import to_local_epoch
from lakemart.operators.changelog import (
    LOG_POSITION_COLUMNS,
    is_live,
    latest_per_key,
    log_order,
)
from lakemart.plans.dimensions.drivers import WORK_STATE_COLUMNS
from lakemart.plans.dimensions.passengers import STATE_COLUMNS
from lakemart.plans.wallet.orders import LEDGER_COLUMNS, LEDGER_KEY, ledger_columns
from lakemart.sources.landing import with_change_hour
from lakemart.sources.raw import stream_raw
from lakemart.sources.versioned import BUCKET_WIDTH, key_range_bucket
from lakemart.sources.warehouse import Warehouse
from lakemart.streaming.sinks import BATCH_ID_COLUMN, AppendTable, TableStream

_BUCKET_WIDTH_FILE = "_bucket_width"


def _get_latest_records(
    changelog_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key with its CDC metadata. Keep tombstones so late updates cannot undo deletes."""
    return latest_per_key(
        changelog_df, keys, log_order(), [*columns, *LOG_POSITION_COLUMNS, "__deleted"]
    )


def build_landing_stream(
    changelog_df: DataFrame, keys: Sequence[str], warehouse: Warehouse, name: str
) -> TableStream:
    """Land change records partitioned by UTC change date, deduplicating redelivered records."""
    changes_df = with_change_hour(changelog_df)
    landing_table = AppendTable(warehouse, name, changes_df.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        landing_table.append_unseen(batch_df, [*keys, "__file", "__pos"], batch_id)

    return TableStream(
        changes_df.writeStream.foreachBatch(append_batch),
        warehouse,
        name,
        lambda: landing_table.read().drop(BATCH_ID_COLUMN),
    )


class _CurrentStateTable:
    """The latest record per key, range-bucketed on the first key (which must be an integer) and sharded by the rest."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        width: int,
    ) -> None:
        self._table = warehouse.versioned_table(
            name, schema, key_range_bucket(keys[0], width, keys[1:])
        )
        self._keys = list(keys)
        if not self._table.folder.has_file(_BUCKET_WIDTH_FILE):
            self._table.folder.create_text(_BUCKET_WIDTH_FILE, str(width))
        if (
            stored_width := int(self._table.folder.read_text(_BUCKET_WIDTH_FILE))
        ) != width:
            raise SchemaConflict(
                f"{name} has buckets of width {stored_width}, not {width}"
            )

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one record per key. Existing rows for other keys are copied unchanged."""

        def apply_updates(existing_df: DataFrame) -> DataFrame:
            candidates_df = existing_df.join(
                updates_df, self._keys, "semi"
            ).unionByName(updates_df)
            latest_df = latest_per_key(
                candidates_df,
                self._keys,
                log_order(),
                updates_df.drop(*self._keys).columns,
            )
            return existing_df.join(updates_df, self._keys, "anti").unionByName(
                latest_df
            )

        self._table.merge(updates_df, apply_updates, batch_id)

    def live_rows(self) -> DataFrame:
        return self._table.read().filter(is_live())


def build_change_feed_stream(
    changelog_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    warehouse: Warehouse,
    name: str,
    bucket_width: int = BUCKET_WIDTH,
) -> TableStream:
    """Track the latest record per key in the state store and append each batch's updates to a change feed.

    Reads use a current-state table maintained alongside the feed, so their cost does not grow with the feed's history.
    """
    latest_df = _get_latest_records(changelog_df, keys, columns)
    feed_table = AppendTable(warehouse, name, latest_df.schema, by_day=False)
    state_table = _CurrentStateTable(
        warehouse, f"{name}_current", latest_df.schema, keys, bucket_width
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_table.append(batch_df, batch_id)
        state_table.merge(
            feed_table.read(batch_id=batch_id).drop(BATCH_ID_COLUMN), batch_id
        )

    writer = latest_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    return TableStream(writer, warehouse, name, state_table.live_rows)


def build_upsert_stream(
    changelog_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    warehouse: Warehouse,
    name: str,
    bucket_width: int = BUCKET_WIDTH,
) -> TableStream:
    """Upsert each micro-batch into a current-state table. The first of ``keys`` must be an integer column."""
    changes_df = changelog_df.select(
        *keys, *columns, *LOG_POSITION_COLUMNS, "__deleted"
    )
    state_table = _CurrentStateTable(
        warehouse, name, changes_df.schema, keys, bucket_width
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = _get_latest_records(batch_df, keys, columns).persist()
        try:
            state_table.merge(latest_df, batch_id)
        finally:
            latest_df.unpersist()

    return TableStream(
        changes_df.writeStream.foreachBatch(upsert_batch),
        warehouse,
        name,
        state_table.live_rows,
    )


def stream_changelog_landing(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the available passenger change records exactly once and return the landing table."""
    changelog_df = stream_raw(spark, source_dir, "passenger_changes")
    changelog_df = changelog_df.select(
        "id", "__file", "__pos", *STATE_COLUMNS, "login_time", "__ts_ms", "__deleted"
    )
    return build_landing_stream(
        changelog_df, ["id"], Warehouse(spark, warehouse_dir), "ods_passenger_change"
    ).catch_up()


def stream_latest_state(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the available driver updates and deletes to the change feed and return each driver's current state."""
    columns = [*WORK_STATE_COLUMNS, "city_id", "language"]
    time_columns = ["register_time", "login_time"]
    changelog_df = stream_raw(spark, source_dir, "driver_changes")
    warehouse = Warehouse(spark, warehouse_dir)
    drivers_df = build_change_feed_stream(
        changelog_df, ["id"], columns + time_columns, warehouse, "dwd_driver_feed"
    ).catch_up()
    local_times = (to_local_epoch(column).alias(column) for column in time_columns)
    return drivers_df.select(
        "id", *columns, *local_times, F.col("__ts_ms").alias("changed_ms")
    )


def stream_snapshot_upsert(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    bucket_width: int = BUCKET_WIDTH,
) -> DataFrame:
    """Upsert the available ledger changes into the current ledger snapshot and return it.

    A change rewrites its bucket, a range of ``bucket_width`` IDs in its shard. The width is fixed at table creation.
    """
    changelog_df = stream_raw(spark, source_dir, "wallet_changes")
    warehouse = Warehouse(spark, warehouse_dir)
    ledger_df = build_upsert_stream(
        changelog_df,
        LEDGER_KEY,
        LEDGER_COLUMNS,
        warehouse,
        "dwd_ledger_current",
        bucket_width,
    ).catch_up()
    return ledger_df.select(*ledger_columns())
