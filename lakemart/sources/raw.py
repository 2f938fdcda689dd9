"""Readers for raw tables at ``<source_dir>/<name>.parquet``, a single file or an optionally partitioned directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemart.sources.files import Folder
from lakemart.sources.schemas import RAW_SCHEMAS

# A backlog larger than this is split across multiple micro-batches.
STREAM_BATCH_BYTES = 64 * 1024**3


def raw_path(source_dir: str, name: str) -> str:
    return f"{source_dir}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(source_dir, name))


def stream_raw(
    spark: SparkSession,
    source_dir: str,
    name: str,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Read a raw table as a file stream with its declared schema."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default, Spark permanently skips files more than a week older than the newest file seen.
    reader = reader.option("maxFileAge", "36500d")
    basename = f"{name}.parquet"
    is_file = Folder(spark, source_dir).has_file(basename)
    # The file source requires a directory or a glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        f"{source_dir}/{{{basename}}}" if is_file else f"{source_dir}/{basename}"
    )
