"""Ad hoc Spark SQL queries for analyses that no existing job covers."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemart.defaults import LOCAL_ZONE
from lakemart.sources.raw import read_raw
from lakemart.sources.schemas import RAW_SCHEMAS

# Queries written for Hive expect UTC, lenient parsing of timestamp strings ending in ".0", and null instead of an
# error on division by zero or a failed cast.
HIVE_COMPAT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "LEGACY",
    "spark.sql.ansi.enabled": "false",
}


def ad_hoc_query(
    spark: SparkSession, source_dir: str, sql: str, day: date | None = None
) -> DataFrame:
    """Run Spark SQL against the raw tables and the catalog, binding ``day`` (default: yesterday) to ``:day``.

    The query runs in an isolated session, so its temporary views and settings do not affect other jobs.
    """
    session = spark.newSession()
    for key, value in HIVE_COMPAT_SETTINGS.items():
        session.conf.set(key, value)
    for table_name in RAW_SCHEMAS.keys() & set(re.findall(r"\w+", sql.lower())):
        read_raw(session, source_dir, table_name).createTempView(table_name)
    return session.sql(sql, {"day": (day or LOCAL_ZONE.yesterday()).isoformat()})
