"""Partition-level validation and publishing of tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.calendar import day_spine
from lakemart.operators.cubes import union_and_sum
from lakemart.periods import DayRange
from lakemart.sources.scratch import materialize
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_DAY, parse_partition_values
from lakemart.sources.warehouse import Warehouse


def validate_and_publish(
    df: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    expected_countries: Sequence[str],
    expected_days: DayRange,
) -> DataFrame:
    """Write the non-empty country/day partitions with no duplicate keys, mark them done, and return the manifest.

    The manifest, also stored as ``<table_name>_manifest``, has one row per input or expected partition, with its
    ``outcome``: ``published``, ``refused`` or ``empty``. A failed partition does not block the others, but its
    previously published data is removed. ``published_rows`` is counted from the table after writing.
    """
    partition_columns = list(BY_COUNTRY_AND_DAY)
    partition_stats = df.groupBy(*partition_columns).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct(F.struct(*keys))).alias("duplicate_count"),
    )
    countries = F.explode(F.lit(list(expected_countries)))
    expected_partitions = day_spine(warehouse.spark, expected_days).withColumn(
        "country_code", countries
    )
    outcome = F.when(F.col("row_count") == 0, "empty").when(
        F.col("duplicate_count") > 0, "refused"
    )
    check_results = materialize(
        union_and_sum(
            [partition_stats, expected_partitions], partition_columns
        ).withColumn("outcome", outcome.otherwise("published"))
    )

    table = warehouse.table(table_name, BY_COUNTRY_AND_DAY)
    # The check results are safe to broadcast: one small row per partition, regardless of partition size.
    valid_rows = df.join(
        F.broadcast(check_results.filter(F.col("outcome") == "published")),
        partition_columns,
        "left_semi",
    )
    failed_partitions = set(
        map(
            tuple,
            check_results.filter(F.col("outcome") != "published")
            .select(*partition_columns)
            .collect(),
        )
    )
    stale_partitions = [
        name
        for name in table.partitions()
        if tuple(parse_partition_values(name).values()) in failed_partitions
    ]
    table.withdraw(stale_partitions, df.schema)
    table.mark_done(table.overwrite(valid_rows))

    published_counts = (
        table.read(schema=df.schema)
        .groupBy(*partition_columns)
        .agg(F.count("*").alias("published_rows"))
    )
    manifest = check_results.join(published_counts, partition_columns, "left").fillna(
        {"published_rows": 0}
    )
    return warehouse.table(f"{table_name}_manifest", BY_DAY).load(manifest)
