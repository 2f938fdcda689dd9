"""Phone-loan operations report: volume and risk metrics from the stored detail, borrower and risk tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.numbers import safe_divide, total
from lakemart.functions.times import format_month
from lakemart.operators.cubes import (
    TOTAL,
    cube,
    distinct_cube,
    cube_grouping_sets,
    label_totals,
    union_and_sum,
)
from lakemart.periods import DayRange
from lakemart.plans.loans.marts import (
    BORROWER_MART_TABLE,
    LOAN_DETAIL_TABLE,
    loan_borrower_daily,
    loan_detail_from_snapshot,
)
from lakemart.plans.loans.risk import CONTRACT_STATUS_TABLE, contract_overdue_status
from lakemart.plans.loans.rules import is_disbursed, to_usd
from lakemart.sources.freshness import compute_table_fingerprint
from lakemart.sources.partitions import day_partition_column
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_DAY
from lakemart.sources.warehouse import Warehouse

_GROUP_KEYS = ("month_entry", "terms")


def compute_operating_metrics(
    detail: DataFrame, borrowers: DataFrame, contract_status: DataFrame
) -> DataFrame:
    """Aggregate applicants, contracts and balances by entry month and loan term, with subtotals and a grand total."""
    grouping_sets = cube_grouping_sets([], _GROUP_KEYS)
    applicants = borrowers.withColumn("month_entry", format_month("date_entry"))
    applicant_counts = distinct_cube(
        applicants, grouping_sets, "borrower_id", {"applicants": F.lit(True)}
    )
    contracts = detail.filter(is_disbursed()).withColumn(
        "month_entry", format_month("dt")
    )
    contract_aggs = {
        "contract_cnt": F.count("*"),
        "loan_amount": total("loan_amount"),
        "outstanding_principal": total("outstanding_principal"),
        "overdue_principal": total("overdue_principal"),
        "matured_cnt": F.count_if(F.col("matured_days") > 0),
        "overdue_cnt": F.count_if(F.col("overdue_days") > 0),
    }
    contract_metrics = cube(
        contracts.join(contract_status.drop("dt"), "order_id", "left"),
        grouping_sets,
        contract_aggs,
    )
    metrics = union_and_sum(
        [applicant_counts, contract_metrics],
        [*_GROUP_KEYS, *(f"all_{key}" for key in _GROUP_KEYS)],
    )
    return label_totals(label_totals(metrics, ["month_entry"], TOTAL), ["terms"])


def loan_operations_report(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Report lending volume and current risk, first loading any of the three input tables that is missing or stale."""
    warehouse = Warehouse(spark, warehouse_dir)
    period = DayRange.single(day)
    orders_fingerprint = compute_table_fingerprint(
        read_raw(spark, source_dir, "loan_orders")
    )
    repayments_fingerprint = compute_table_fingerprint(
        read_raw(spark, source_dir, "loan_repayments")
    )
    detail = warehouse.table(LOAN_DETAIL_TABLE, BY_COUNTRY_AND_DAY).read_or_load(
        None,
        orders_fingerprint,
        lambda: loan_detail_from_snapshot(spark, source_dir, warehouse.root),
    )
    borrowers = warehouse.table(BORROWER_MART_TABLE, BY_COUNTRY_AND_DAY).read_or_load(
        period,
        orders_fingerprint,
        lambda: loan_borrower_daily(spark, source_dir, day, warehouse.root),
    )
    contract_status = warehouse.table(CONTRACT_STATUS_TABLE, BY_DAY).read_or_load(
        period,
        repayments_fingerprint,
        lambda: contract_overdue_status(spark, source_dir, day, warehouse.root),
    )
    metrics = compute_operating_metrics(detail, borrowers, contract_status).select(
        "*", day_partition_column(day)
    )
    mart = warehouse.table("app_loan_operations", BY_DAY).load(metrics, period)
    return mart.select(
        *_GROUP_KEYS,
        "applicants",
        "contract_cnt",
        to_usd("loan_amount").cast("double").alias("amount_usd"),
        "outstanding_principal",
        "overdue_principal",
        "matured_cnt",
        "overdue_cnt",
        safe_divide("overdue_cnt", "matured_cnt").alias("cpd_rate"),
        safe_divide("overdue_principal", "outstanding_principal").alias("amount_rate"),
    )
