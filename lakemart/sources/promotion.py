"""Generic promotion of raw catalog tables to the detail layer, with no table-specific code."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemart.errors import InputNotReady
from lakemart.functions.columns import country_or_default, default_country
from lakemart.sources.catalog import CatalogTable, widen_column
from lakemart.sources.tables import (
    BY_COUNTRY_AND_DAY,
    COUNTRY_COLUMN,
    Periods,
    parse_partition_values,
    to_period_set,
)

MISSING_COMMENT = "unknown"
_PARTITION_COMMENTS = {COUNTRY_COLUMN: "Country, nal if unknown", "dt": "Business date"}


def _build_detail_schema(raw_schema: StructType) -> StructType:
    data_fields = [
        StructField(
            field.name,
            field.dataType,
            metadata={"comment": field.metadata.get("comment") or MISSING_COMMENT},
        )
        for field in raw_schema
        if field.name.lower() not in _PARTITION_COMMENTS
    ]
    partition_fields = [
        StructField(name, StringType(), metadata={"comment": comment})
        for name, comment in _PARTITION_COMMENTS.items()
    ]
    return StructType(data_fields + partition_fields)


def _evolve_schema(target: CatalogTable, schema: StructType) -> CatalogTable:
    """Add and widen target columns to match the source schema, so that no value is dropped or truncated."""
    target_types = {field.name.lower(): field.dataType for field in target.schema}
    for field in schema:
        if target_types.get(field.name.lower(), field.dataType) != field.dataType:
            target = widen_column(
                target.spark, target.name, field.name, field.dataType.simpleString()
            )
    target.add_columns(schema)
    return target


def promote_raw_table(
    spark: SparkSession,
    source_table: str,
    target_table: str,
    location: str,
    days: Periods,
) -> CatalogTable:
    """Copy ``days`` from a raw table to its detail table, creating the target from the source's metadata if needed.

    All raw partitions for those days must be marked complete. Rows keep their country code if the raw table has one
    and get the default otherwise. Days without rows are not marked complete.
    """
    source = CatalogTable(spark, source_table)
    requested_days = {dt for (dt,) in to_period_set(days)}
    input_partitions = [
        name
        for name in source.registered_partitions()
        if parse_partition_values(name)["dt"] in requested_days
    ]
    missing_days = requested_days - {
        parse_partition_values(partition)["dt"] for partition in input_partitions
    }
    if missing_days:
        raise InputNotReady(
            f"{source_table} has no partition for {', '.join(sorted(missing_days))}"
        )
    source.require_done(map(source.period_of, input_partitions))

    schema = _build_detail_schema(source.schema)
    comment = source.comment or MISSING_COMMENT
    target = CatalogTable.create(
        spark, target_table, schema, BY_COUNTRY_AND_DAY, location, comment
    )
    target = _evolve_schema(target, schema)
    raw_df = source.rows().filter(F.col("dt").isin(*requested_days))
    has_country = COUNTRY_COLUMN in map(str.lower, raw_df.columns)
    detail_df = raw_df.withColumn(
        COUNTRY_COLUMN, country_or_default() if has_country else default_country()
    )
    target.write(
        detail_df, [(dt,) for dt in requested_days], clustered=True, require_rows=True
    )
    return target
