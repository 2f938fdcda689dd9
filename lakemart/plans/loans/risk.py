"""Delinquency metrics for the loan book as of a business date.

Each row of ``loan_repayments`` is an instalment, and ``order_id`` identifies a contract. Amounts cover principal only,
not interest. "Overdue" refers to the lender's status code, so an instalment that was paid late is not overdue.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.columns import flag, alias_columns
from lakemart.functions.numbers import format_percent, safe_divide, total
from lakemart.functions.times import format_month
from lakemart.operators.changelog import latest_per_key
from lakemart.operators.cubes import TOTAL, cube, cube_grouping_sets, label_totals
from lakemart.periods import DayRange
from lakemart.plans.loans.rules import is_overdue, is_settled
from lakemart.sources.freshness import compute_table_fingerprint
from lakemart.sources.partitions import day_partition_column
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse

CONTRACT_STATUS_TABLE = "dwm_contract_status"
THRESHOLD_DAYS = (0, 3, 7, 15, 30)
PRINCIPAL_COLUMN = "due_capital_amount"


def _days_since_due(day: date) -> Column:
    """Return the days since an instalment's due date, negative if it is not yet due."""
    return F.datediff(F.lit(day), "repayment_time")


def _vintage_month(first_due_date: Column) -> Column:
    """Return the disbursement month, which is the month before the first instalment is due."""
    return format_month(F.add_months(first_due_date, -1)).alias("vintage_month")


def _count_by_threshold(
    df: DataFrame,
    group_keys: Sequence[str],
    days_by_metric: Mapping[str, Column],
    thresholds: Sequence[int],
) -> DataFrame:
    """Count the rows where each ``days_by_metric`` expression exceeds the threshold, per group and ``threshold_days``.

    All thresholds are aggregated in a single pass and exploded afterwards, to avoid duplicating input rows.
    """

    def build_counts_struct(threshold: int) -> Column:
        count_aggs = (
            F.count_if(days > threshold).alias(name)
            for name, days in days_by_metric.items()
        )
        return F.struct(F.lit(threshold).alias("threshold_days"), *count_aggs)

    return (
        df.groupBy(*group_keys)
        .agg(F.array(*map(build_counts_struct, thresholds)).alias("counts"))
        .select(*group_keys, F.inline("counts"))
    )


def build_contract_status(repayments: DataFrame, day: date) -> DataFrame:
    """Summarize each contract: days since its first due date, days past due, and outstanding and overdue principal."""
    return repayments.groupBy("order_id").agg(
        F.count("*").alias("instalment_cnt"),
        F.max(_days_since_due(day)).alias("matured_days"),
        F.greatest(F.max(F.when(is_overdue(), _days_since_due(day))), F.lit(0)).alias(
            "overdue_days"
        ),
        total(PRINCIPAL_COLUMN, where=~is_settled()).alias("outstanding_principal"),
        total(PRINCIPAL_COLUMN, where=is_overdue()).alias("overdue_principal"),
        flag(F.bool_and(is_settled())).alias("is_settled"),
    )


def compute_portfolio_metrics(repayments: DataFrame) -> DataFrame:
    """Return one row with outstanding and overdue principal, contract counts, and overdue rates by count and amount."""
    open_contracts = (
        repayments.filter(~is_settled())
        .groupBy("order_id")
        .agg(
            total(PRINCIPAL_COLUMN).alias("outstanding"),
            total(PRINCIPAL_COLUMN, where=is_overdue()).alias("overdue"),
            F.bool_or(is_overdue()).alias("is_overdue"),
        )
    )
    return open_contracts.agg(
        total("outstanding").alias("outstanding_principal"),
        total("overdue").alias("overdue_principal"),
        F.count("*").alias("open_contracts"),
        F.count_if("is_overdue").alias("overdue_contracts"),
        safe_divide(F.count_if("is_overdue"), F.count("*")).alias("count_rate"),
        safe_divide(total("overdue"), total("outstanding")).alias("amount_rate"),
    )


def compute_delinquency(
    repayments: DataFrame, day: date, thresholds: Sequence[int] = THRESHOLD_DAYS
) -> DataFrame:
    """For each threshold N, compute the share of contracts over N days past due among those first due over N days ago."""
    days_by_metric = {
        "matured_cnt": F.col("matured_days"),
        "overdue_cnt": F.col("overdue_days"),
    }
    counts = _count_by_threshold(
        build_contract_status(repayments, day), [], days_by_metric, thresholds
    )
    return counts.withColumn(
        "rate", F.coalesce(format_percent("overdue_cnt", "matured_cnt"), F.lit(""))
    )


def get_first_instalments(repayments: DataFrame, day: date) -> DataFrame:
    """Return each contract's first instalment with its ``age`` and ``delay`` in days, deduplicated to the lowest ``id``."""
    days_paid_late = F.datediff("real_repayment_time", "repayment_time")
    delay = F.coalesce(
        F.when(is_overdue(), _days_since_due(day)).when(is_settled(), days_paid_late),
        F.lit(0),
    )
    columns = [
        "repayment_time",
        _days_since_due(day).alias("age"),
        delay.alias("delay"),
    ]
    return latest_per_key(
        repayments.filter(F.col("current_period") == 1),
        ["order_id"],
        -F.col("id"),
        columns,
    )


def compute_first_payment_delinquency(
    repayments: DataFrame, day: date, thresholds: Sequence[int] = THRESHOLD_DAYS
) -> DataFrame:
    """Compute first-payment delinquency by disbursement month and threshold, including late instalments since paid."""
    first_instalments = get_first_instalments(repayments, day).withColumn(
        "vintage_month", _vintage_month(F.col("repayment_time"))
    )
    days_by_metric = {"matured_cnt": F.col("age"), "late_cnt": F.least("age", "delay")}
    counts = _count_by_threshold(
        first_instalments, ["vintage_month"], days_by_metric, thresholds
    )
    return counts.withColumn("late_rate", safe_divide("late_cnt", "matured_cnt"))


def compute_vintages(repayments: DataFrame, day: date) -> DataFrame:
    """Aggregate total, matured and overdue principal by disbursement month and instalment period."""
    is_matured = _days_since_due(day) > 0
    principal_aggs = {
        "principal": total(PRINCIPAL_COLUMN),
        "matured_principal": total(PRINCIPAL_COLUMN, where=is_matured),
        "overdue_principal": total(PRINCIPAL_COLUMN, where=is_matured & is_overdue()),
    }
    periods = repayments.groupBy("order_id", "current_period").agg(
        F.min("repayment_time").alias("due_date"),
        F.bool_or(is_overdue()).alias("is_overdue"),
        *alias_columns(principal_aggs),
    )
    first_due_date = F.min(
        F.when(F.col("current_period") == 1, F.col("due_date"))
    ).over(Window.partitionBy("order_id"))
    periods_with_vintage = periods.withColumn(
        "vintage_month", _vintage_month(first_due_date)
    ).filter(F.col("vintage_month").isNotNull())
    cohorts = periods_with_vintage.groupBy("vintage_month", "current_period").agg(
        F.count("*").alias("contract_cnt"),
        F.count_if("is_overdue").alias("overdue_cnt"),
        *(F.sum(name).alias(name) for name in principal_aggs),
    )
    return cohorts.withColumn(
        "overdue_rate", safe_divide("overdue_principal", "matured_principal")
    )


def compute_monthly_overdue_rate(repayments: DataFrame, day: date) -> DataFrame:
    """Compute the overdue share of principal that fell due before ``day``, per due month and in total."""
    matured_instalments = repayments.filter(F.col("repayment_time") < day).withColumn(
        "due_month", format_month("repayment_time")
    )
    principal_aggs = {
        "matured_principal": F.sum(PRINCIPAL_COLUMN),
        "overdue_principal": F.sum(F.when(is_overdue(), F.col(PRINCIPAL_COLUMN))),
    }
    monthly_totals = label_totals(
        cube(
            matured_instalments, cube_grouping_sets([], ["due_month"]), principal_aggs
        ),
        ["due_month"],
        TOTAL,
    )
    return monthly_totals.withColumn(
        "rate", format_percent("overdue_principal", "matured_principal")
    )


def contract_overdue_status(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the per-contract risk table for a business date."""
    repayments = read_raw(spark, source_dir, "loan_repayments")
    contract_status = build_contract_status(repayments, day).select(
        "*", day_partition_column(day)
    )
    table = Warehouse(spark, warehouse_dir).table(CONTRACT_STATUS_TABLE, BY_DAY)
    return table.load(
        contract_status,
        DayRange.single(day),
        stamps=compute_table_fingerprint(repayments),
    )


def portfolio_overdue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report portfolio-level risk metrics."""
    return compute_portfolio_metrics(read_raw(spark, source_dir, "loan_repayments"))


def current_delinquency(spark: SparkSession, source_dir: str, day: date) -> DataFrame:
    """Report current delinquency at each threshold."""
    return compute_delinquency(read_raw(spark, source_dir, "loan_repayments"), day)


def first_payment_delinquency(
    spark: SparkSession, source_dir: str, day: date
) -> DataFrame:
    """Report first-payment delinquency rates, the earliest indicator of an underperforming vintage."""
    return compute_first_payment_delinquency(
        read_raw(spark, source_dir, "loan_repayments"), day
    )


def loan_vintage(spark: SparkSession, source_dir: str, day: date) -> DataFrame:
    """Compare the performance of monthly vintages by instalment period."""
    return compute_vintages(read_raw(spark, source_dir, "loan_repayments"), day)


def overdue_principal_rate(
    spark: SparkSession, source_dir: str, day: date
) -> DataFrame:
    """Report the T+1 rate: the share of due principal that is at least a day overdue."""
    return compute_monthly_overdue_rate(
        read_raw(spark, source_dir, "loan_repayments"), day
    )
