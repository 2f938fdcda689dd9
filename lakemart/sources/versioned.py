"""A keyed table that supports repeated merges with snapshot isolation for readers."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemart.functions.columns import ColumnOrName
from lakemart.functions.numbers import floor_div
from lakemart.sources.files import Folder
from lakemart.sources.tables import create_empty_df

BUCKET_COUNT = 16_384
BUCKET_WIDTH = 100_000


def key_range_bucket(
    key: ColumnOrName, width: int = BUCKET_WIDTH, shard_columns: Sequence[str] = ()
) -> Column:
    """Map an auto-increment key to a bucket in ``[0, BUCKET_COUNT)`` based on its key range and shard.

    Changes are concentrated on recent keys, so a merge touches few ranges.
    """
    shard_offset = (
        F.pmod(F.xxhash64(*shard_columns), F.lit(BUCKET_COUNT)) if shard_columns else 0
    )
    return (
        F.pmod(floor_div(key, width), F.lit(BUCKET_COUNT)) + shard_offset
    ) % BUCKET_COUNT


class VersionedTable:
    """A copy-on-write table partitioned by the integer expression ``bucket``. A merge rewrites only affected buckets.

    Each merge writes to its own directory, then commits a manifest mapping every bucket to its current directory.
    Readers use the latest manifest, so they see a consistent snapshot even if a merge is running or has failed.
    Concurrent writers are not supported. Directories of older versions are left for a retention job to remove.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, bucket: Column
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._bucket = bucket.alias("bucket")
        self._manifests = Folder(spark, f"{self.folder.path}/_manifests")

    def read(self) -> DataFrame:
        """Read the current version, which is empty before the first merge."""
        _, bucket_paths = self._current()
        return self._read(bucket_paths.values())

    def merge(
        self,
        keys_df: DataFrame,
        update_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
        all_from: float = math.inf,
    ) -> None:
        """Rewrite the buckets of ``keys_df``, and all buckets >= ``all_from``, by applying ``update_fn`` to their rows.

        An already committed ``version``, such as the ID of a replayed micro-batch, is skipped.
        """
        current_version, bucket_paths = self._current()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        affected_buckets = [
            f"bucket={row.bucket}"
            for row in keys_df.select(self._bucket).distinct().collect()
        ]
        affected_buckets += [
            name
            for name in bucket_paths
            if int(name.removeprefix("bucket=")) >= all_from
        ]
        existing_df = self._read(
            [
                bucket_paths.pop(name)
                for name in affected_buckets
                if name in bucket_paths
            ]
        )

        version_dir = f"version={version}"
        merged_df = (
            update_fn(existing_df)
            .select(*self.schema.names, self._bucket)
            .hint("rebalance", "bucket")
        )
        writer = merged_df.write.partitionBy("bucket").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(f"{self.folder.path}/{version_dir}", "overwrite")

        bucket_paths.update(
            {
                path.split("/")[1]: path
                for path in self.folder.glob(f"{version_dir}/bucket=*")
            }
        )
        self._manifests.create_text(f"{version:012d}.json", json.dumps(bucket_paths))

    def _current(self) -> tuple[int, dict[str, str]]:
        """Return the latest version number and its bucket-to-path mapping."""
        latest_manifest = self._manifests.last("*.json")
        if latest_manifest is None:
            return -1, {}
        return int(latest_manifest.removesuffix(".json")), json.loads(
            self._manifests.read_text(latest_manifest)
        )

    def _read(self, relative_paths: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.folder.path}/{relative_path}" for relative_path in relative_paths
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )
