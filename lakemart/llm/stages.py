"""Checkpoints that truncate lineage, so an executor failure recomputes at most the current step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakemart.operators.joins import join_dimension
from lakemart.sources.scratch import new_scratch_path

MAX_BROADCAST_ROWS = 100_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Checkpoint:
    """Rows computed once and written to a new folder under ``spark.checkpoint.dir``.

    ``size`` is their number, or the sum of ``weight`` over them. The shuffles that made them are released at once,
    so that a chain of stages needs the disk of its largest step and not that of all steps together.
    """

    def __init__(self, rows: DataFrame, weight: Column | None = None) -> None:
        spark = rows.sparkSession
        observation = Observation()
        self._path = new_scratch_path(spark, "stage")
        observed = rows.observe(
            observation, F.sum(F.lit(1) if weight is None else weight).alias("size")
        )
        previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            observed.write.parquet(self._path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
        self.rows = spark.read.schema(rows.schema).parquet(self._path)
        self.size = observation.get["size"] or 0

    def attach_to(
        self, facts: DataFrame, join_key: str, count_column: str | None = None
    ) -> DataFrame:
        """Left-join ``facts`` (with a ``doc_id``) to this checkpoint, which must be narrow and unique on ``join_key``.

        Small checkpoints are broadcast. Larger ones use a shuffle join, salting the hot keys in ``facts``.
        """
        broadcast_row_count = self.size if self.size <= MAX_BROADCAST_ROWS else None
        return join_dimension(
            facts,
            self.rows,
            [join_key],
            "doc_id",
            broadcast_row_count,
            count_column=count_column,
        )

    def discard(self) -> None:
        """Delete the checkpoint directory. ``rows`` cannot be read afterwards."""
        spark = self.rows.sparkSession
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)
