"""Ingestion of change data capture (CDC) JSON files into hourly partitions of the raw layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.json import decode_json
from lakemart.functions.numbers import floor_div
from lakemart.functions.times import HOUR_MS, hour_partition
from lakemart.sources.schemas import CHANGE_ENVELOPE_DDL
from lakemart.sources.scratch import materialize_with_metrics
from lakemart.sources.tables import BY_HOUR, PartitionedTable, Period
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

DELIVERY_COLUMN = "delivery"


def with_change_hour(records: DataFrame) -> DataFrame:
    """Set ``dt`` and ``hour`` from each change's UTC event time, regardless of its arrival time."""
    return records.withColumns(hour_partition(floor_div("__ts_ms", HOUR_MS)))


def list_delivery_periods(table: PartitionedTable, delivery_id: str) -> list[Period]:
    """List the periods previously written by a delivery, which are overwritten when it is re-ingested."""
    return [
        table.period_of(partition)
        for partition in table.find({DELIVERY_COLUMN: [delivery_id]})
    ]


def read_change_lines(
    spark: SparkSession, input_path: str, row_schema: str
) -> DataFrame:
    """Parse each line into ``record``, or keep it as ``unreadable_line`` if malformed, mistyped or missing ``__ts_ms``."""
    lines = spark.read.text(input_path).filter(F.trim("value") != "")
    record = decode_json(
        "value", f"struct<{row_schema}, {CHANGE_ENVELOPE_DDL}>", exact_types=True
    )
    decoded = lines.select(
        "value", F.col("_metadata.file_name"), record.alias("record")
    )
    is_valid = F.col("record.__ts_ms").isNotNull()
    return decoded.select(
        F.when(is_valid, F.col("record")).alias("record"),
        F.when(~is_valid, F.col("value")).alias("unreadable_line"),
        "file_name",
    )


def land_change_files(
    input_path: str,
    row_schema: str,
    warehouse: Warehouse,
    table_name: str,
    delivery_id: str,
) -> DataFrame:
    """Ingest one delivery of CDC files into the catalog table ``table_name`` and read back the written rows.

    Each delivery has its own partition within an hour, so re-ingesting a delivery replaces it and late records are
    added without rewriting the hour. Invalid lines are quarantined in ``<table_name>_unreadable``.
    """
    lines = read_change_lines(warehouse.spark, input_path, row_schema).withColumn(
        DELIVERY_COLUMN, F.lit(delivery_id)
    )
    lines, counts = materialize_with_metrics(
        lines, unreadable=F.count("unreadable_line")
    )
    if counts["unreadable"]:
        logger.warning(
            "%d lines of delivery %s cannot be read and are set aside",
            counts["unreadable"],
            delivery_id,
        )

    quarantine_table = warehouse.table(f"{table_name}_unreadable", [DELIVERY_COLUMN])
    if counts["unreadable"] or list_delivery_periods(quarantine_table, delivery_id):
        quarantine_table.write(
            lines.filter(F.col("record").isNull()).drop("record"),
            list_delivery_periods(quarantine_table, delivery_id),
        )

    records = with_change_hour(
        lines.filter(F.col("record").isNotNull()).select("record.*", DELIVERY_COLUMN)
    )
    raw_table = warehouse.catalog_table(
        table_name,
        records.schema,
        [*BY_HOUR, DELIVERY_COLUMN],
        "Change records as delivered",
    )
    raw_table.add_columns(records.schema)
    return raw_table.load(records, list_delivery_periods(raw_table, delivery_id)).drop(
        DELIVERY_COLUMN
    )
