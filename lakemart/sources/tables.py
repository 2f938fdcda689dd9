"""Partitioned warehouse tables with idempotent loads.

A partition is *complete* when its directory contains ``_SUCCESS`` and no ``_CLEARED``. Overwriting a partition replaces
its whole directory, including markers, and the new success marker is written last, so an interrupted run never leaves
a partial partition marked complete. The marker may store an input fingerprint (``stamps``) used to detect stale data.

The partition columns other than ``country_code`` identify a *period*, such as a day or an hour. A load overwrites its
periods across all countries.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakemart.defaults import DEFAULT_COUNTRY_CODE
from lakemart.errors import InputNotReady
from lakemart.periods import DayRange, HourRange
from lakemart.sources.files import Folder

logger = logging.getLogger(__name__)

Period = tuple[str, ...]
Periods = DayRange | HourRange | Iterable[Period]
Fingerprints = Mapping[Period, str]

COUNTRY_COLUMN = "country_code"
BY_DAY = ("dt",)
BY_HOUR = ("dt", "hour")
BY_COUNTRY_AND_DAY = (COUNTRY_COLUMN, "dt")
BY_COUNTRY_AND_HOUR = (COUNTRY_COLUMN, "dt", "hour")

SUCCESS_MARKER = "_SUCCESS"
CLEARED_MARKER = "_CLEARED"

# The directory name Spark uses for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(partition: str) -> dict[str, str]:
    """The column values that a partition folder such as ``country_code=NG/dt=2020-01-07`` stands for."""
    segments = (segment.split("=", 1) for segment in partition.split("/"))
    return {
        column: "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        for column, value in segments
    }


def _partition_glob(values: Collection[str] | None) -> str:
    """Build a glob matching ``values``, falling back to ``*`` if Spark might escape any of them in a path."""
    is_path_safe = values is not None and all(
        re.fullmatch(r"[\w-]+", value, re.ASCII) for value in values
    )
    return "{" + ",".join(sorted(values)) + "}" if is_path_safe else "*"


def to_period_set(periods: Periods | None) -> set[Period]:
    return set(
        periods.labels if isinstance(periods, DayRange | HourRange) else periods or ()
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


class PartitionedTable:
    """A Hive-style table with string partition columns. Partitions are identified by their relative paths."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.partition_by = tuple(partition_by)
        self.period_columns = tuple(
            column for column in partition_by if column != COUNTRY_COLUMN
        )
        self.file_format = file_format

    def load(
        self,
        df: DataFrame,
        periods: Periods | None = None,
        *,
        clustered: bool = False,
        stamps: Fingerprints | None = None,
    ) -> DataFrame:
        """Save ``df`` with ``write`` and read back the written partitions."""
        return self.read(
            self.write(df, periods, clustered=clustered, stamps=stamps), df.schema
        )

    def write(
        self,
        df: DataFrame,
        periods: Periods | None = None,
        *,
        clustered: bool = False,
        require_rows: bool = False,
        stamps: Fingerprints | None = None,
    ) -> list[str]:
        """Overwrite periods with ``replace``, mark them complete and return the non-empty partitions.

        With ``require_rows``, empty partitions get no success marker, so downstream jobs do not consume them.
        """
        written_partitions, empty_partitions = self.replace(
            df, periods, clustered=clustered
        )
        self.mark_done(
            (
                written_partitions
                if require_rows
                else written_partitions + empty_partitions
            ),
            stamps,
        )
        logger.info(
            "%s: %d partitions loaded, %d empty",
            self.path,
            len(written_partitions),
            len(empty_partitions),
        )
        return written_partitions

    def replace(
        self, df: DataFrame, periods: Periods | None = None, *, clustered: bool = False
    ) -> tuple[list[str], list[str]]:
        """Fully overwrite ``periods`` and any other periods present in ``df``, without writing success markers.

        Returns the partitions written with data and those left empty because this run has no rows for them.
        Without emptying the latter, a country missing from a rerun would keep stale rows from the previous run.
        """
        df = self._conform(df)
        periods = to_period_set(periods)
        self.clear(periods)
        written_partitions = self.overwrite(
            df, clustered=clustered or len(periods) == 1
        )
        existing = self.partitions(
            periods | {self.period_of(partition) for partition in written_partitions}
        )
        missing_periods = periods - {
            self.period_of(partition) for partition in existing
        }
        empty_partitions = sorted(set(existing) - set(written_partitions)) + [
            self._default_partition(period) for period in sorted(missing_periods)
        ]
        self.withdraw(empty_partitions, df.schema)
        self.register(empty_partitions)
        return written_partitions, empty_partitions

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> list[str]:
        """Run a dynamic partition overwrite and return the written partitions, without marking them complete.

        The data is rebalanced first, so a small partition gets one file and a large one is split across tasks.
        Set ``clustered`` to skip that shuffle when each task already holds only a few partitions.
        """
        df = self._conform(df)
        observation = Observation()
        partition_values = F.struct(
            *(
                F.coalesce(F.col(column).cast("string"), F.lit(""))
                for column in self.partition_by
            )
        )
        (
            (df if clustered else df.hint("rebalance", *self.partition_by))
            .observe(observation, F.collect_set(partition_values).alias("partitions"))
            .write.mode("overwrite")
            .options(partitionOverwriteMode="dynamic", compression="snappy")
            .partitionBy(*self.partition_by)
            .save(self.path, self.file_format)
        )
        written_values = {
            tuple(partition) for partition in observation.get["partitions"]
        }
        periods = {
            self._period(dict(zip(self.partition_by, partition)))
            for partition in written_values
        }
        written_partitions = [
            name
            for name in self.partitions(periods)
            if tuple(parse_partition_values(name).values()) in written_values
        ]
        self.register(written_partitions)
        return written_partitions

    def register(self, partitions: Sequence[str]) -> None:
        """Register partitions for readers. A no-op for path-based tables, which rely on partition discovery."""

    def read(
        self, partitions: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), listing only their directories."""
        partitions = self.partitions() if partitions is None else partitions
        if not partitions:
            if schema is None:
                raise InputNotReady(f"{self.path} has no such partitions")
            return create_empty_df(self.spark, schema)
        paths = [f"{self.path}/{partition}" for partition in partitions]
        if schema is None:
            file_schema = self.spark.read.load(paths[-1], self.file_format).schema
            schema = StructType(
                [
                    *file_schema,
                    *(
                        StructField(column, StringType())
                        for column in self.partition_by
                    ),
                ]
            )
        df = self.spark.read.load(paths, self.file_format, schema, basePath=self.path)
        return self._with_blank_country(df.select(*schema.names))

    def read_done(
        self,
        periods: Periods,
        stamps: Fingerprints | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read upstream periods, raising ``InputNotReady`` if any is incomplete or stale according to ``stamps``."""
        periods = to_period_set(periods)
        self.require_done(periods, stamps)
        return self.read(self.partitions(periods), schema)

    def read_or_load(
        self,
        periods: Periods | None,
        stamps: Fingerprints,
        load_fn: Callable[[], DataFrame],
    ) -> DataFrame:
        """Read ``periods`` (or all stored periods) if all are complete and up to date; otherwise call ``load_fn``."""
        periods = to_period_set(periods or map(self.period_of, self.partitions()))
        is_up_to_date = periods and self.done_periods(periods, stamps) == periods
        return self.read(self.partitions(periods)) if is_up_to_date else load_fn()

    def partitions(self, periods: Periods | None = None) -> list[str]:
        """List the existing partitions for the given periods (all by default)."""
        return self._of_periods(periods)

    def find(
        self,
        filters: Mapping[str, Collection[str] | None],
        required_file: str | None = None,
    ) -> list[str]:
        """List partitions matching the per-column ``filters``, optionally only those containing ``required_file``."""
        allowed_values = {
            column: set(filters[column])
            for column in self.partition_by
            if filters.get(column) is not None
        }
        if not all(allowed_values.values()):
            return []
        suffix = f"/{required_file}" if required_file else ""
        pattern = "/".join(
            f"{column}={_partition_glob(allowed_values.get(column))}"
            for column in self.partition_by
        )
        candidates = (
            name.removesuffix(suffix) for name in self.folder.glob(pattern + suffix)
        )
        return [
            name
            for name in candidates
            if all(
                parse_partition_values(name)[column] in allowed_values[column]
                for column in allowed_values
            )
        ]

    def period_of(self, partition: str) -> Period:
        return self._period(parse_partition_values(partition))

    def mark_done(
        self, partitions: Iterable[str], stamps: Fingerprints | None = None
    ) -> None:
        markers = {
            f"{name}/{SUCCESS_MARKER}": (
                "" if stamps is None else stamps[self.period_of(name)]
            )
            for name in partitions
        }
        self.folder.write_texts(markers)

    def withdraw(self, partitions: Iterable[str], schema: StructType) -> None:
        """Truncate the given partitions and remove their markers."""
        for partition in partitions:
            self._write_empty(partition, schema)

    def clear(self, periods: Periods) -> None:
        """Invalidate the success markers of ``periods`` to force a reload. Existing data is kept until then."""
        self.folder.touch(
            f"{partition}/{CLEARED_MARKER}" for partition in self.partitions(periods)
        )

    def done_partitions(self, periods: Periods | None = None) -> list[str]:
        periods = None if periods is None else to_period_set(periods)
        return sorted(
            set(self._of_periods(periods, SUCCESS_MARKER))
            - set(self._of_periods(periods, CLEARED_MARKER))
        )

    def stamps(self, periods: Periods) -> dict[Period, str]:
        """Return the stored input fingerprint of each complete period in ``periods``."""
        fingerprints_by_period = defaultdict(set)
        for partition in self.partitions(self.done_periods(periods)):
            fingerprints_by_period[self.period_of(partition)].add(
                self.folder.read_text(f"{partition}/{SUCCESS_MARKER}")
            )
        return {
            period: fingerprints.pop() if len(fingerprints) == 1 else ""
            for period, fingerprints in fingerprints_by_period.items()
        }

    def done_periods(
        self, periods: Periods, stamps: Fingerprints | None = None
    ) -> set[Period]:
        """Return the periods whose partitions exist, are all complete and match ``stamps``, if given."""
        if stamps is not None:
            return {
                period
                for period, fingerprint in self.stamps(periods).items()
                if fingerprint == stamps[period]
            }
        periods = to_period_set(periods)
        complete = set(self.done_partitions(periods))
        incomplete = set(self.partitions(periods)) - complete
        return set(map(self.period_of, complete)) - set(map(self.period_of, incomplete))

    def last_done(self, max_period: Period) -> Period | None:
        """Return the latest complete period at or before ``max_period``."""
        stored_periods = {self.period_of(partition) for partition in self.partitions()}
        candidates = sorted(
            (period for period in stored_periods if period <= max_period), reverse=True
        )
        return next(
            (period for period in candidates if self.done_periods([period])), None
        )

    def pending_days(
        self, days: DayRange, stamps: Fingerprints | None = None
    ) -> list[DayRange]:
        """Return the contiguous ranges within ``days`` that are incomplete or stale according to ``stamps``."""
        complete_periods = self.done_periods(days, stamps)
        groups = groupby(days, key=lambda day: (day.isoformat(),) in complete_periods)
        pending = [list(group) for is_complete, group in groups if not is_complete]
        return [DayRange(group[0], group[-1]) for group in pending]

    def require_done(
        self, periods: Periods, stamps: Fingerprints | None = None
    ) -> None:
        periods = to_period_set(periods)
        missing = sorted(periods - self.done_periods(periods, stamps))
        if missing:
            state = "not done" if stamps is None else "stale or not done"
            raise InputNotReady(
                f"{self.path} is {state} for {', '.join(' '.join(period) for period in missing)}"
            )

    def _conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the declared schema. A no-op for path-based tables, which have none."""
        return df

    def _with_blank_country(self, df: DataFrame) -> DataFrame:
        """Restore empty country codes that Spark reads from paths as null. Loads never write a null country."""
        return (
            df.fillna({COUNTRY_COLUMN: ""})
            if COUNTRY_COLUMN in self.partition_by
            else df
        )

    def _period(self, values: dict[str, str]) -> Period:
        return tuple(values[column] for column in self.period_columns)

    def _default_partition(self, period: Period) -> str:
        values = {
            COUNTRY_COLUMN: DEFAULT_COUNTRY_CODE,
            **dict(zip(self.period_columns, period)),
        }
        return "/".join(f"{column}={values[column]}" for column in self.partition_by)

    def _write_empty(self, partition: str, schema: StructType) -> None:
        empty_df = create_empty_df(self.spark, schema).drop(*self.partition_by)
        writer = empty_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.save(
            f"{self.path}/{partition}",
            self.file_format,
            "overwrite",
            compression="snappy",
        )

    def _of_periods(
        self, periods: Periods | None, required_file: str | None = None
    ) -> list[str]:
        if periods is None:
            return self.find({}, required_file)
        periods = to_period_set(periods)
        filters = {
            column: {period[index] for period in periods}
            for index, column in enumerate(self.period_columns)
        }
        return [
            partition
            for partition in self.find(filters, required_file)
            if self.period_of(partition) in periods
        ]
