"""Local time conversion for payment records, which have a country code but no time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import DEFAULT_COUNTRY_CODE
from lakemart.errors import DuplicateKeys, WarehouseError
from lakemart.functions.times import parse_timestamp, time_text
from lakemart.sources.raw import read_raw

# Time zone per country code, used when the caller provides no time zone dimension.
COUNTRY_ZONES = {
    "NG": "Africa/Lagos",
    "GH": "Africa/Accra",
    DEFAULT_COUNTRY_CODE: "Africa/Lagos",
}

# The time zone dimension has one row per country, so any table larger than this is invalid.
MAX_COUNTRIES = 1000


def default_zones(spark: SparkSession) -> DataFrame:
    zone_map = F.create_map(
        *(F.lit(value) for entry in COUNTRY_ZONES.items() for value in entry)
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(zone_map).alias("country_code", "zone_name")
    )


def with_zone(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Normalize ``country_code`` to the dimension's canonical value and add ``zone_name``.

    Matching ignores case and surrounding spaces. Null or unknown codes fall back to the default country.
    """
    join_key = F.lower(F.trim("country_code")).alias("_code")
    dimension = zones.select(
        join_key, F.col("country_code").alias("_spelling"), "zone_name"
    )
    countries = [tuple(country) for country in dimension.take(MAX_COUNTRIES + 1)]
    if len(countries) > MAX_COUNTRIES or any(None in country for country in countries):
        raise WarehouseError(
            f"a zone dimension has at most {MAX_COUNTRIES} rows and no nulls"
        )
    countries_by_code = {country[0]: country[1:] for country in countries}
    if len(countries_by_code) < len(countries):
        raise DuplicateKeys("the zone dimension lists a country twice")
    if DEFAULT_COUNTRY_CODE not in countries_by_code:
        raise WarehouseError(
            f"the zone dimension lacks the default country {DEFAULT_COUNTRY_CODE}"
        )

    fallback_code, fallback_zone = countries_by_code[DEFAULT_COUNTRY_CODE]
    joined = df.select("*", join_key).join(F.broadcast(dimension), "_code", "left")
    joined = joined.fillna({"_spelling": fallback_code, "zone_name": fallback_zone})
    return joined.withColumn("country_code", F.col("_spelling")).drop(
        "_code", "_spelling"
    )


def localize_orders(increments: DataFrame, zones: DataFrame) -> DataFrame:
    """Convert each distinct payment order state to its country's local time and derive the business date."""
    states = increments.select(
        "order_no", "dt", "country_code", "create_time", "update_time"
    ).distinct()
    time_columns = ("create_time", "update_time")
    local_times = {
        column: F.convert_timezone(
            F.lit("UTC"), F.col("zone_name"), parse_timestamp(column)
        )
        for column in time_columns
    }
    return (
        with_zone(states, zones)
        .withColumns(local_times)
        .select(
            "order_no",
            "dt",
            "country_code",
            "zone_name",
            *(time_text(column).alias(f"local_{column}") for column in time_columns),
            F.col("create_time").cast("date").alias("business_date"),
        )
    )


def wallet_localize_by_country(
    spark: SparkSession, source_dir: str, zones_path: str | None = None
) -> DataFrame:
    """Derive local times and business dates for payments. ``zones_path`` (Parquet) overrides the default time zones."""
    zones = spark.read.parquet(zones_path) if zones_path else default_zones(spark)
    return localize_orders(read_raw(spark, source_dir, "wallet_orders"), zones)
