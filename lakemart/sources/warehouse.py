"""Access to the tables and models stored under a warehouse root directory."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemart.sources.catalog import CatalogTable
from lakemart.sources.files import Folder
from lakemart.sources.scratch import new_scratch_path
from lakemart.sources.tables import SUCCESS_MARKER, PartitionedTable
from lakemart.sources.versioned import VersionedTable


class Warehouse:
    """A warehouse with one directory per table. ``root`` defaults to a new scratch directory for dry runs.

    Table names start with their layer: ``ods`` raw, ``dwd`` detail, ``dim`` dimension, ``dwm`` summary, ``app`` mart.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(
            spark, root or new_scratch_path(spark, "warehouse")
        ).full_path()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Sequence[str]) -> PartitionedTable:
        return PartitionedTable(self.spark, self.path(name), partition_by)

    def versioned_table(
        self, name: str, schema: StructType | str, bucket: Column
    ) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name), schema, bucket)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new version of an unpartitioned table and read it back. It becomes current only once complete."""
        path = self._next_version(name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def stored(self, name: str) -> DataFrame | None:
        """Read the latest complete version of an unpartitioned table, if one exists."""
        path = self._complete_version(name)
        return self.spark.read.parquet(path) if path else None

    def store_model(self, name: str, model: PipelineModel) -> PipelineModel:
        """Save a new model version and reload it. It becomes current only after the reload succeeds."""
        path = self._next_version(name)
        model.save(path)
        loaded_model = PipelineModel.load(path)
        Folder(self.spark, path).touch([SUCCESS_MARKER])
        return loaded_model

    def stored_model(self, name: str) -> PipelineModel | None:
        """Load the latest complete version of a model, if one exists."""
        path = self._complete_version(name)
        return PipelineModel.load(path) if path else None

    def _next_version(self, name: str) -> str:
        latest_version = (
            Folder(self.spark, self.path(name)).last("version=*") or "version=0"
        )
        return self.path(
            f"{name}/version={int(latest_version.removeprefix('version=')) + 1:012d}"
        )

    def _complete_version(self, name: str) -> str | None:
        markers = Folder(self.spark, self.path(name)).glob(
            f"version=*/{SUCCESS_MARKER}"
        )
        return (
            self.path(f"{name}/{markers[-1].removesuffix(SUCCESS_MARKER)}")
            if markers
            else None
        )

    def catalog_name(self, name: str) -> str:
        """Return the qualified table name, creating the database (named after the root directory) if needed."""
        database = re.sub(
            r"\W", "_", self.root.rsplit("/", 1)[-1].removesuffix(".db"), flags=re.ASCII
        ).lower()
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION :root",
            {"root": self.root},
        )
        return f"{database}.{name}"

    def catalog_table(
        self,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        comment: str = "",
    ) -> CatalogTable:
        return CatalogTable.create(
            self.spark,
            self.catalog_name(name),
            schema,
            partition_by,
            self.path(name),
            comment,
        )
