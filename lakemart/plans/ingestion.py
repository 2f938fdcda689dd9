"""Jobs that ingest external data into raw catalog tables and promote those tables to the detail layer."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakemart.periods import DayRange
from lakemart.sources.catalog import CatalogTable
from lakemart.sources.jdbc import Database, extract_full, extract_incremental
from lakemart.sources.landing import land_change_files
from lakemart.sources.partitions import on_days
from lakemart.sources.promotion import promote_raw_table
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse


def _connect(url: str, properties_file: str | None) -> Database:
    """Create a ``Database``, reading JDBC properties from a JSON file to keep credentials off the command line."""
    return Database(
        url,
        (
            json.loads(Path(properties_file).read_text(encoding="utf-8"))
            if properties_file
            else {}
        ),
    )


def _raw_table(
    warehouse: Warehouse, database: Database, table: str, extract_type: str
) -> CatalogTable:
    """Return the catalog table for a source table's extracts, evolving its schema to include new source columns."""
    schema = database.read(warehouse.spark, table).schema.add("dt", "string")
    target = warehouse.catalog_table(
        f"ods_{table.replace('.', '_')}_{extract_type}",
        schema,
        BY_DAY,
        f"Extract of {table}",
    )
    target.add_columns(schema)
    return target


def extract_table(
    spark: SparkSession,
    url: str,
    table: str,
    key_column: str,
    day: date,
    warehouse_dir: str | None = None,
    properties_file: str | None = None,
) -> DataFrame:
    """Extract a full database table into a daily partition of ``ods_<table>_full``."""
    database = _connect(url, properties_file)
    target = _raw_table(Warehouse(spark, warehouse_dir), database, table, "full")
    return extract_full(database, table, key_column, day, target)


def extract_changed_rows(
    spark: SparkSession,
    url: str,
    table: str,
    time_columns: Sequence[str],
    days: DayRange,
    warehouse_dir: str | None = None,
    properties_file: str | None = None,
) -> DataFrame:
    """Extract the rows created or updated on each UTC day into ``ods_<table>_increment``."""
    database = _connect(url, properties_file)
    target = _raw_table(Warehouse(spark, warehouse_dir), database, table, "increment")
    return extract_incremental(database, table, time_columns, days, target)


def land_changes(
    spark: SparkSession,
    files: str,
    table: str,
    row_schema: str,
    delivery: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Ingest a batch of JSON change files into the hourly partitions of ``ods_<table>_change``."""
    return land_change_files(
        files,
        row_schema,
        Warehouse(spark, warehouse_dir),
        f"ods_{table}_change",
        delivery,
    )


def promote_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    location: str,
    days: DayRange,
) -> DataFrame:
    """Copy daily partitions of a raw table into a detail table created from the raw table's catalog metadata."""
    return (
        promote_raw_table(spark, source_table, target_table, location, days)
        .rows()
        .filter(on_days(days))
    )
