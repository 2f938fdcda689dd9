"""Helpers for running streaming queries and appending micro-batches to a table exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from lakemart.errors import WarehouseError
from lakemart.sources.files import Folder
from lakemart.sources.tables import parse_partition_values
from lakemart.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"
_STREAM_ID_FILE = "_stream_id"


def _ensure_matching_stream_id(table_dir: Folder, checkpoint_dir: Folder) -> None:
    """Assign a shared ID to a new stream's table and checkpoint, and raise if their IDs differ or are missing.

    A new checkpoint restarts batch IDs at 0, so an existing table would treat new batches as replays and skip them.
    """
    if (
        not table_dir.has_file(_STREAM_ID_FILE)
        and not table_dir.glob("[^._]*")
        and not checkpoint_dir.has_file("metadata")
    ):
        if not checkpoint_dir.has_file(_STREAM_ID_FILE):
            checkpoint_dir.create_text(_STREAM_ID_FILE, uuid.uuid4().hex)
        table_dir.create_text(
            _STREAM_ID_FILE, checkpoint_dir.read_text(_STREAM_ID_FILE)
        )
    stream_ids = {
        folder.read_text(_STREAM_ID_FILE) if folder.has_file(_STREAM_ID_FILE) else None
        for folder in (table_dir, checkpoint_dir)
    }
    if len(stream_ids) > 1 or None in stream_ids:
        raise WarehouseError(
            f"{table_dir.path} and {checkpoint_dir.path} do not belong together; restore or replace both"
        )


class TableStream:
    """A streaming query that writes to the warehouse table ``name`` and checkpoints in the same warehouse."""

    def __init__(
        self,
        writer: DataStreamWriter,
        warehouse: Warehouse,
        name: str,
        read_fn: Callable[[], DataFrame],
    ) -> None:
        table_dir, checkpoint_dir = (
            Folder(warehouse.spark, warehouse.path(path))
            for path in (name, f"_checkpoints/{name}")
        )
        _ensure_matching_stream_id(table_dir, checkpoint_dir)
        self._writer = writer.option("checkpointLocation", checkpoint_dir.path)
        self.read = read_fn

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the table."""
        self._writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Keep processing in the background until the returned query is stopped."""
        return self._writer.trigger(processingTime=interval).start()


class AppendTable:
    """An append-only table partitioned by micro-batch. A batch becomes visible only once it is fully written.

    Unlike Spark's file sink output, it can be read by the stream that writes it. This lets a stream track previously
    seen records in a table with partition pruning by day, rather than in an unbounded state store.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: StructType, by_day: bool = True
    ) -> None:
        self._table = warehouse.table(
            name, ["dt", BATCH_ID_COLUMN] if by_day else [BATCH_ID_COLUMN]
        )
        self._schema = StructType([*schema, StructField(BATCH_ID_COLUMN, LongType())])

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently. A replay overwrites a partial batch and leaves a committed one intact."""
        if self._is_complete(batch_id):
            # A stateful query commits its state only if the batch is evaluated.
            df.write.save(format="noop", mode="append")
            return
        self._table.overwrite(df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)))
        self._table.folder.touch([f"_batches/{batch_id}"])

    def append_unseen(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Deduplicate ``df`` on ``keys`` and append the rows whose keys are not already in the table.

        A key must always map to the same ``dt`` and ``hour``, because only the batch's own hours are checked.
        """
        new_df = df.dropDuplicates(list(keys))
        if batch_id > 0:
            days, hours = df.agg(F.collect_set("dt"), F.collect_set("hour")).first()
            new_df = new_df.join(
                self.read(days).filter(F.col("hour").isin(hours)),
                list(keys),
                "left_anti",
            )
        self.append(new_df, batch_id)

    def read(
        self, days: Collection[str] | None = None, batch_id: int | None = None
    ) -> DataFrame:
        """Read committed batches, including the ``batch_id`` column, optionally filtered by day or batch."""
        return self._table.read(self._partitions(days, batch_id), self._schema)

    def days_of(self, batch_id: int) -> set[str]:
        """Return the ``dt`` partition values of a committed batch."""
        return {
            parse_partition_values(partition)["dt"]
            for partition in self._partitions(None, batch_id)
        }

    def _is_complete(self, batch_id: int) -> bool:
        return self._table.folder.has_file(f"_batches/{batch_id}")

    def _partitions(
        self, days: Collection[str] | None, batch_id: int | None
    ) -> list[str]:
        partitions = self._table.find(
            {"dt": days, BATCH_ID_COLUMN: None if batch_id is None else [str(batch_id)]}
        )
        batch_ids = {
            partition: int(parse_partition_values(partition)[BATCH_ID_COLUMN])
            for partition in partitions
        }
        # Batches run sequentially, so only the latest can be incomplete.
        latest_batch_id = max(batch_ids.values(), default=0)
        return (
            partitions
            if self._is_complete(latest_batch_id)
            else [name for name in partitions if batch_ids[name] < latest_batch_id]
        )
