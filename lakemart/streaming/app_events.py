"""Streaming ingestion of app log events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.app_logs.decoding import EVENT_FIELDS, parse_events
from lakemart.sources.raw import stream_raw
from lakemart.sources.warehouse import Warehouse
from lakemart.streaming.sinks import TableStream

DEVICE_CONTEXT_COLUMNS = (
    "user_id",
    "device_id",
    "platform",
    "app_version",
    "city_code",
)


def build_event_stream(
    logs_df: DataFrame, warehouse: Warehouse, name: str
) -> TableStream:
    """Flatten log uploads into events. Stateless; the file sink's metadata log ensures exactly-once output."""
    columns = [
        "log_time",
        "event_index",
        *EVENT_FIELDS,
        *DEVICE_CONTEXT_COLUMNS,
        "dt",
        "hour",
    ]
    events_df = parse_events(logs_df, DEVICE_CONTEXT_COLUMNS).select(*columns)
    path = warehouse.path(name)

    def read_events() -> DataFrame:
        return (
            warehouse.spark.read.schema(events_df.schema).parquet(path).select(*columns)
        )

    return TableStream(
        events_df.writeStream.format("parquet").partitionBy("dt").option("path", path),
        warehouse,
        name,
        read_events,
    )


def stream_client_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append events from the available app log files to the event table and return the table."""
    logs_df = stream_raw(spark, source_dir, "client_logs")
    return build_event_stream(
        logs_df, Warehouse(spark, warehouse_dir), "dwd_client_event_live"
    ).catch_up()
