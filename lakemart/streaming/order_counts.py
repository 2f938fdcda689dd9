"""Incremental counts of distinct ledger orders per UTC creation hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import alias_columns
from lakemart.functions.numbers import floor_div
from lakemart.functions.times import (
    HOUR_MS,
    MINUTE_MS,
    from_epoch_seconds,
    hour_partition,
    partition_epoch_hour,
)
from lakemart.operators.changelog import is_live
from lakemart.operators.cubes import union_and_sum
from lakemart.sources.raw import stream_raw
from lakemart.sources.versioned import key_range_bucket
from lakemart.sources.warehouse import Warehouse
from lakemart.streaming.sinks import AppendTable, TableStream

# The hourly batch run starts this long after its hour ends, and reads that hour's partition and the next.
RUN_DELAY_MINUTES = 20

_COUNTS_SCHEMA = "hour_number bigint, order_cnt bigint, on_time_cnt bigint"


def _filter_placed_orders(changelog_df: DataFrame) -> DataFrame:
    return changelog_df.filter(
        is_live() & F.col("order_no").isNotNull() & (F.col("create_time") != 0)
    )


def build_hourly_counts_stream(
    changelog_df: DataFrame, warehouse: Warehouse, name: str
) -> TableStream:
    """Maintain exact hourly counts of all orders and of those that met the hourly batch run's cutoff.

    Each order gets one deduplication key, plus a second if any of its records is on time. Only new keys increment the
    counts, so arbitrarily late records update their hour without double counting.
    """
    epoch_hour = floor_div("create_time", HOUR_MS)
    cutoff_ms = (epoch_hour + 1) * HOUR_MS + RUN_DELAY_MINUTES * MINUTE_MS
    is_on_time = (partition_epoch_hour() - epoch_hour).between(0, 1) & (
        F.col("__ts_ms") < cutoff_ms
    )
    order_keys_df = _filter_placed_orders(changelog_df).select(
        "order_no",
        epoch_hour.alias("hour_number"),
        F.explode(
            F.when(is_on_time, F.lit([False, True])).otherwise(F.lit([False]))
        ).alias("on_time"),
        *alias_columns(hour_partition(epoch_hour)),
    )
    dedup_table = AppendTable(warehouse, f"{name}_orders", order_keys_df.schema)
    counts_table = warehouse.versioned_table(
        name, _COUNTS_SCHEMA, key_range_bucket("hour_number")
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        dedup_table.append_unseen(batch_df, order_keys_df.columns, batch_id)
        increments_df = (
            dedup_table.read(batch_id=batch_id)
            .groupBy("hour_number")
            .agg(
                F.count_if(~F.col("on_time")).alias("order_cnt"),
                F.count_if("on_time").alias("on_time_cnt"),
            )
        )
        counts_table.merge(
            increments_df,
            lambda existing_df: union_and_sum(
                [existing_df, increments_df], ["hour_number"]
            ),
            batch_id,
        )

    def read_counts() -> DataFrame:
        hour_start = from_epoch_seconds(F.col("hour_number") * 3600).alias("hour_start")
        late_count = (F.col("order_cnt") - F.col("on_time_cnt")).alias("late_cnt")
        return counts_table.read().select(
            hour_start, "order_cnt", "on_time_cnt", late_count
        )

    return TableStream(
        order_keys_df.writeStream.foreachBatch(update_counts),
        warehouse,
        name,
        read_counts,
    )


def stream_hourly_order_counts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the hourly order counts from the available ledger changes and return the counts."""
    changelog_df = stream_raw(spark, source_dir, "wallet_changes")
    return build_hourly_counts_stream(
        changelog_df, Warehouse(spark, warehouse_dir), "app_hourly_orders"
    ).catch_up()
