"""Generic data quality checks for key uniqueness and partition completeness."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from lakemart.errors import DuplicateKeys
from lakemart.functions.columns import alias_columns
from lakemart.functions.numbers import total
from lakemart.operators.calendar import day_spine, hour_spine
from lakemart.periods import UTC, DayRange
from lakemart.sources.partitions import on_days


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count`` and any extra ``aggregations``."""
    counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *alias_columns(aggregations or {})
    )
    return counts_df.filter(F.col("row_count") > 1)


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeys`` if any key is duplicated. Call this before writing."""
    duplicate = find_duplicate_keys(df, keys).first()
    if duplicate is not None:
        raise DuplicateKeys(
            f"rows are not unique by {', '.join(keys)}, for example {duplicate.asDict()}"
        )


def with_unique_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy uniqueness assertion, so that a write fails without committing if any key is duplicated.

    Unlike ``require_unique``, this does not compute ``df`` twice, and it needs no shuffle after a join on the key.
    """
    counts_df = df.withColumn("_copies", F.count("*").over(Window.partitionBy(*keys)))
    error_message = F.concat(
        F.lit("a key occurs more than once: "), F.to_json(F.struct(*keys))
    )
    return counts_df.filter(
        F.assert_true(F.col("_copies") == 1, error_message).isNull()
    ).drop("_copies")


def profile_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row summary of whether ``keys`` is a primary key and whether duplicates are exact or conflicting.

    Only the key and a 64-bit fingerprint of each row are shuffled. Fingerprints are compared only within a key and do
    not affect ``passed``; a hash collision misreports differing rows as exact duplicates with probability 1 in 2**64.
    """
    fingerprint = F.xxhash64(
        *(
            part
            for field in df.schema
            for part in _null_safe_hash_inputs(df[field.name], field.dataType)
        )
    )
    key_stats_df = (
        df.select(*keys, fingerprint.alias("_fingerprint"))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("_rows"),
            (F.min("_fingerprint") != F.max("_fingerprint")).alias("_conflicts"),
        )
    )
    return key_stats_df.agg(
        total("_rows").alias("row_count"),
        F.count("*").alias("key_count"),
        (total("_rows") - F.count("*")).alias("excess_rows"),
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.count_if("_conflicts").alias("conflicting_keys"),
    ).withColumn("passed", F.col("excess_rows") == 0)


def _null_safe_hash_inputs(value: Column, data_type: DataType) -> Iterator[Column]:
    """Yield hashable columns and null indicators for a value, since Spark's hashes skip nulls and reject maps."""
    yield value.isNull()
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _null_safe_hash_inputs(value[field.name], field.dataType)
    else:
        yield F.to_json(value) if isinstance(data_type, ArrayType | MapType) else value


def find_missing_partitions(df: DataFrame, days: DayRange) -> DataFrame:
    """Return ``dt`` and ``hour`` for each partition in ``days`` with no rows. For daily tables, ``hour`` is ``all``."""
    if "hour" in df.columns:
        partition_cols = ["dt", "hour"]
        expected_df = hour_spine(df.sparkSession, UTC.hours_of(days))
    else:
        partition_cols = ["dt"]
        expected_df = day_spine(df.sparkSession, days).withColumn("hour", F.lit("all"))
    actual_df = df.filter(on_days(days)).select(*partition_cols).distinct()
    return expected_df.join(actual_df, partition_cols, "left_anti").select("dt", "hour")
