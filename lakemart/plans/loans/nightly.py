"""Nightly loan pipeline: raw extract, detail, borrower mart and monthly report, each built from the previous table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.numbers import total
from lakemart.functions.times import format_month
from lakemart.operators.checks import require_unique
from lakemart.operators.cubes import union_and_sum
from lakemart.periods import DayRange
from lakemart.plans.loans.marts import borrower_days
from lakemart.plans.loans.rules import funded_amount, filter_phone_applications
from lakemart.sources.partitions import day_partition_column
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def _build_validated_detail(raw: DataFrame) -> DataFrame:
    require_unique(raw, ["order_id"])
    return filter_phone_applications(raw).drop("vehicle", "related")


def _compute_monthly_totals(mart: DataFrame) -> DataFrame:
    return mart.groupBy(format_month("entry_date").alias("month_entry")).agg(
        F.count_distinct("borrower_id").alias("applicants"),
        F.sum("loan_count").alias("loans"),
        total("funded_amount").alias("funded_amount"),
    )


# Tables in dependency order, each mapped to the transform that builds it from its upstream table.
STEPS = {
    "raw": lambda orders: orders,
    "detail": _build_validated_detail,
    "mart": borrower_days,
    "report": _compute_monthly_totals,
}


class LoanMart:
    """The four-table loan pipeline. Completion markers are the only state needed to resume a run."""

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.spark, self.source_dir = spark, source_dir
        warehouse = Warehouse(spark, warehouse_dir)
        self.tables = {
            name: warehouse.table(f"loan_mart_{name}", BY_DAY) for name in STEPS
        }

    def run(self, day: date, through: str = "report") -> None:
        """Load the tables that are pending for ``day``, up to and including ``through``.

        An empty table is not marked complete and stops the pipeline, as an empty loan book indicates a failed extract.
        """
        period = DayRange.single(day)
        upstream_df = read_raw(self.spark, self.source_dir, "loan_orders")
        for name, transform in STEPS.items():
            table = self.tables[name]
            if table.pending_days(period):
                table.write(
                    transform(upstream_df).withColumn("dt", day_partition_column(day)),
                    period,
                    require_rows=True,
                )
            if table.pending_days(period):
                logger.warning(
                    "the %s table has no rows for %s, so the tables after it wait",
                    name,
                    day,
                )
                return
            if name == through:
                return
            upstream_df = table.read_done(period)

    def clear(self, day: date) -> None:
        """Reset ``day`` so that the next run reloads every table."""
        for table in reversed(self.tables.values()):
            table.clear(DayRange.single(day))

    def status(self, day: date) -> DataFrame:
        """Return each table's ``row_count`` and ``funded_amount`` for ``day``, or zeros if it is still pending."""
        period = DayRange.single(day)
        table_names = self.spark.range(1).select(
            F.explode(F.lit(list(STEPS))).alias("table_name")
        )
        status_dfs = [
            table_names.withColumns({"row_count": F.lit(0), "funded_amount": F.lit(0)})
        ]
        for name, table in self.tables.items():
            if not table.pending_days(period):
                df = table.read_done(period)
                amount = (
                    F.col("funded_amount")
                    if "funded_amount" in df.columns
                    else funded_amount()
                )
                status_dfs.append(
                    df.select(F.lit(name), F.lit(1), amount).toDF(
                        *status_dfs[0].columns
                    )
                )
        return union_and_sum(status_dfs, ["table_name"]).select(
            "table_name", day_partition_column(day), "row_count", "funded_amount"
        )


def loan_mart_nightly_run(
    spark: SparkSession,
    source_dir: str,
    day: date,
    warehouse_dir: str | None = None,
    rerun: bool = False,
) -> DataFrame:
    """Load the pending loan tables for a business date, or all of them if ``rerun`` is set, and return their status."""
    mart = LoanMart(spark, source_dir, warehouse_dir)
    if rerun:
        mart.clear(day)
    mart.run(day)
    return mart.status(day)
