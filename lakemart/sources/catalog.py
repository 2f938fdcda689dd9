"""External, partitioned ORC catalog tables: creation, loading by column name and schema evolution."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StructField, StructType

from lakemart.errors import SchemaConflict
from lakemart.sources.files import Folder
from lakemart.sources.tables import PartitionedTable, parse_partition_values

# Allowed type widenings. ORC applies these conversions when reading files written before the schema change.
_WIDER_TYPES = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "float": ("double",),
}


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_table_name(name: str) -> str:
    return ".".join(map(_quote_identifier, name.split(".")))


def _quote_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _columns_ddl(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        + (
            f" COMMENT {_quote_string_literal(field.metadata['comment'])}"
            if "comment" in field.metadata
            else ""
        )
        for field in fields
    )


def _is_widening(old: DataType, new: DataType) -> bool:
    if isinstance(old, DecimalType) and isinstance(new, DecimalType):
        return (
            new.scale >= old.scale
            and new.precision - new.scale >= old.precision - old.scale
        )
    return new.simpleString() in _WIDER_TYPES.get(old.simpleString(), ())


class CatalogTable(PartitionedTable):
    """A partitioned table whose schema, format and location are looked up by name in the catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        metadata = json.loads(
            spark.sql(
                f"DESCRIBE TABLE EXTENDED {_quote_table_name(name)} AS JSON"
            ).first()[0]
        )
        super().__init__(
            spark,
            metadata["location"],
            metadata["partition_columns"],
            metadata["provider"],
        )
        self.name = name
        self.comment = metadata.get("comment", "")
        self.is_external = metadata["type"] == "EXTERNAL"

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        schema: StructType | str,
        partition_by: Sequence[str],
        location: str,
        comment: str = "",
    ) -> CatalogTable:
        """Create an external, Snappy-compressed ORC table if it does not exist. Column comments are preserved."""
        ddl = schema if isinstance(schema, str) else _columns_ddl(schema)
        # Qualify the path, since the catalog would resolve a relative one against the database location.
        folder = Folder(spark, location)
        location = folder.full_path()
        if spark.catalog.tableExists(_quote_table_name(name)):
            table = cls(spark, name)
            if table.folder.full_path() != location:
                raise SchemaConflict(
                    f"{name} already exists at {table.path}, not at {location}"
                )
            return table

        folder.create()
        spark.sql(
            f"CREATE TABLE {_quote_table_name(name)} ({ddl}) USING ORC OPTIONS (compression 'snappy') "
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))}) "
            f"COMMENT {_quote_string_literal(comment)} LOCATION {_quote_string_literal(location)}"
        )
        table = cls(spark, name)
        table.register(table.partitions())
        return table

    @property
    def schema(self) -> StructType:
        return self.spark.table(_quote_table_name(self.name)).schema

    def rows(self) -> DataFrame:
        """Read the full table through the catalog."""
        return self._with_blank_country(self.spark.table(_quote_table_name(self.name)))

    def read(
        self, partitions: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        return super().read(partitions, self.schema)

    def registered_partitions(self) -> list[str]:
        """List the partitions registered in the catalog."""
        return [
            row.partition
            for row in self.spark.sql(
                f"SHOW PARTITIONS {_quote_table_name(self.name)}"
            ).collect()
        ]

    def add_columns(self, columns: StructType | str) -> None:
        """Add any missing columns without rewriting files. Existing rows read as null in the new columns."""
        column_types = {field.name.lower(): field.dataType for field in self.schema}
        missing_fields = []
        for field in (
            StructType.fromDDL(columns) if isinstance(columns, str) else columns
        ):
            if field.name.lower() not in column_types:
                missing_fields.append(field)
            if (
                column_types.setdefault(field.name.lower(), field.dataType)
                != field.dataType
            ):
                raise SchemaConflict(
                    f"{self.name} already has {field.name} with another type"
                )
        if missing_fields:
            self.spark.sql(
                f"ALTER TABLE {_quote_table_name(self.name)} ADD COLUMNS ({_columns_ddl(missing_fields)})"
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Reorder and cast columns to the table schema, so they are matched by name rather than position."""
        schema = self.schema
        mismatched_columns = {name.lower() for name in df.columns} ^ {
            name.lower() for name in schema.names
        }
        if mismatched_columns:
            raise SchemaConflict(
                f"{self.name} and the rows to load differ in the columns {sorted(mismatched_columns)}"
            )
        return df.select(
            *(
                F.col(_quote_identifier(field.name))
                .cast(field.dataType)
                .alias(field.name)
                for field in schema
            )
        )

    def register(self, partitions: Sequence[str]) -> None:
        def format_partition_spec(partition: str) -> str:
            values = parse_partition_values(partition).items()
            return ", ".join(
                f"{_quote_identifier(column)} = {_quote_string_literal(value) if value else 'NULL'}"
                for column, value in values
            )

        if partitions:
            specs = " ".join(
                f"PARTITION ({format_partition_spec(partition)})"
                for partition in partitions
            )
            self.spark.sql(
                f"ALTER TABLE {_quote_table_name(self.name)} ADD IF NOT EXISTS {specs}"
            )
            self.spark.catalog.refreshTable(_quote_table_name(self.name))


def widen_column(
    spark: SparkSession, name: str, column: str, wider_type: str
) -> CatalogTable:
    """Widen a column type in an external ORC table without rewriting its files.

    Spark cannot change a column type in place, so a staging table with the new schema is created at the same location
    and renamed to replace the original. If interrupted at any step, rerunning the same call completes the migration.
    """
    staging_name = f"{name}__widened"
    rename_sql = f"ALTER TABLE {_quote_table_name(staging_name)} RENAME TO {_quote_table_name(name)}"
    if not spark.catalog.tableExists(
        _quote_table_name(name)
    ) and spark.catalog.tableExists(_quote_table_name(staging_name)):
        spark.sql(rename_sql)

    table = CatalogTable(spark, name)
    fields = {field.name.lower(): field for field in table.schema}
    old_field = fields.get(column.lower())
    new_type = DataType.fromDDL(wider_type)
    if old_field is None or old_field.name in table.partition_by:
        raise SchemaConflict(f"{name} has no data column {column}")
    if old_field.dataType == new_type:
        return table
    if not _is_widening(old_field.dataType, new_type):
        raise SchemaConflict(
            f"{name}.{column} cannot go from {old_field.dataType.simpleString()} to {wider_type}"
        )
    if not table.is_external or table.file_format.lower() != "orc":
        raise SchemaConflict(
            f"{name} is not an external ORC table, so its entry cannot be swapped safely"
        )

    fields[column.lower()] = StructField(
        old_field.name, new_type, metadata=old_field.metadata
    )
    schema = StructType(list(fields.values()))
    staging_table = CatalogTable.create(
        spark, staging_name, schema, table.partition_by, table.path, table.comment
    )
    if staging_table.schema.simpleString() != schema.simpleString():
        raise SchemaConflict(
            f"{staging_name} is left from another change of {name}; complete that one first"
        )
    staging_table.register(table.partitions())
    spark.sql(f"DROP TABLE {_quote_table_name(name)}")
    spark.sql(rename_sql)
    return CatalogTable(spark, name)
