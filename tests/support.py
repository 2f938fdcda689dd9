"""Helpers for building small test tables and comparing results against reference SQL run in DuckDB."""

from __future__ import annotations

import inspect
import os
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemart.periods import epoch_millis, epoch_seconds, hour_partition_values
from lakemart.session import get_local_session
from lakemart.sources.schemas import RAW_SCHEMAS

JVM_TIME_ZONE = "Asia/Tokyo"


def create_test_session(warehouse_dir: Path) -> SparkSession:
    """Create a local session with session and JVM time zones far from UTC. Results must not depend on either."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone={JVM_TIME_ZONE}",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(warehouse_dir),
    }
    spark = get_local_session(os.cpu_count() or 2, settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


@contextmanager
def losing_shuffle_output(
    spark: SparkSession, times: int, every_seconds: float = 0.4
) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(times):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def to_epoch_seconds(text: str) -> int:
    return epoch_seconds(datetime.fromisoformat(text))


def millis(text: str) -> int:
    return epoch_millis(datetime.fromisoformat(text))


def make_change_record(
    key: int,
    changed_at: str,
    pos: int = 1,
    landed: str | None = None,
    deleted: bool = False,
    **columns,
) -> dict:
    """Build a CDC record for the UTC time ``changed_at``, in that hour's partition unless ``landed`` is given."""
    dt, hour = hour_partition_values(datetime.fromisoformat(landed or changed_at))
    envelope = {
        "__ts_ms": millis(changed_at),
        "__file": "log.1",
        "__pos": str(pos),
        "__deleted": str(deleted).lower(),
    }
    return {"id": key, **envelope, "__table": "main", "dt": dt, "hour": hour, **columns}


def _to_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            dict(row)
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        arrow_schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is DDL or a raw table name; columns omitted from a mapping are null."""
    schema = RAW_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


class Source:
    """A directory of initially empty raw tables to which tests add Parquet files."""

    def __init__(self, root_dir: Path) -> None:
        self.dir = str(root_dir)
        for table_name in RAW_SCHEMAS:
            self.add(table_name, [])

    def add(self, table_name: str, rows: Iterable[Mapping] | pa.Table) -> Path:
        table_dir = Path(self.dir) / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        return self.replace(
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet", rows
        )

    def replace(self, path: Path, rows: Iterable[Mapping] | pa.Table) -> Path:
        # Streaming queries ignore hidden files, so they never read a partially written file.
        temp_path = path.with_name(".incoming")
        pq.write_table(
            (
                rows
                if isinstance(rows, pa.Table)
                else _to_arrow_table(RAW_SCHEMAS[path.parent.stem], rows)
            ),
            temp_path,
        )
        return temp_path.replace(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = map(tuple, df.select(*(columns or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_data_file_mtimes(path: str) -> dict[str, int]:
    """Return the modification time of each data file under ``path``."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(path.removeprefix("file:")).rglob("part-*")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def run_sql(sql: str, source_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB, with the raw tables in ``source_dir`` registered as views."""
    with duckdb.connect() as conn:
        for table_name in RAW_SCHEMAS:
            path = Path(source_dir) / f"{table_name}.parquet"
            if path.exists():
                file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
                conn.sql(
                    f"CREATE VIEW {table_name} AS FROM read_parquet('{file_glob}', hive_types_autocast = false)"
                )
        return conn.sql(sql).to_arrow_table()


def _to_row_multiset(table: pa.Table) -> Counter:
    def normalize(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    return Counter(
        zip(
            *(
                [normalize(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared to 12 significant digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    extra = _to_row_multiset(actual) - _to_row_multiset(expected)
    missing = _to_row_multiset(expected) - _to_row_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"
