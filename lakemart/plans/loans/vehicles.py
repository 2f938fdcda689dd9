"""Vehicle loans and the three review stages that each application goes through."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import default_country
from lakemart.functions.numbers import or_zero, total
from lakemart.functions.times import to_local_timestamp, format_month, seconds_between
from lakemart.operators.joins import join_child_aggregates
from lakemart.periods import DayRange
from lakemart.plans.loans.rules import entry_date, is_vehicle
from lakemart.sources.partitions import day_partition_column
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY
from lakemart.sources.warehouse import Warehouse

# audit_type code of each review stage
REVIEW_STAGES = {"first": 0, "second": 1, "final": 2}
# Audit status codes
PASSED, REJECTED, SENT_BACK = 0, 1, 2


def _sortable_audit() -> Column:
    """Return an audit struct whose maximum is the latest decision by ``create_time``, with ties broken by ``id``."""
    return F.struct("create_time", "id", "status", "audit_mon")


def build_vehicle_loans(orders: DataFrame, audits: DataFrame) -> DataFrame:
    """Return each vehicle-loan application with vehicle details, guarantor incomes and the latest decision per stage."""
    decisions = {
        stage: F.max(F.when(F.col("audit_type") == code, _sortable_audit()))
        for stage, code in REVIEW_STAGES.items()
    }
    applications = orders.filter(is_vehicle())
    with_decisions = join_child_aggregates(
        applications, audits, ["order_id"], {"audits": F.count("*"), **decisions}
    )

    def decision_columns(stage: str) -> list[Column]:
        return [
            F.col(f"{stage}.status").alias(f"{stage}_status"),
            F.col(f"{stage}.audit_mon").alias(f"{stage}_amount"),
            to_local_timestamp(f"{stage}.create_time").alias(f"{stage}_time"),
        ]

    return with_decisions.select(
        "order_id",
        "borrower_id",
        "order_status",
        "terms",
        "apply_amount",
        "loan_amount",
        "vehicle.vehicle_type",
        "vehicle.brand_id",
        "vehicle.vehicle_valuation",
        "related.w1_annual_income",
        "related.w2_annual_income",
        or_zero("audits").alias("audit_cnt"),
        *(column for stage in REVIEW_STAGES for column in decision_columns(stage)),
    )


def compute_review_funnel(orders: DataFrame, audits: DataFrame) -> DataFrame:
    """Aggregate outcomes, rework and seconds from application to decision by application month and review stage."""
    reviews = audits.groupBy("order_id", "audit_type").agg(
        F.max(_sortable_audit()).alias("decision"),
        F.bool_or(F.col("status") == SENT_BACK).alias("reworked"),
    )
    applications = orders.filter(is_vehicle() & F.col("create_time").isNotNull())
    outcome = F.col("decision.status")
    return (
        applications.join(reviews, "order_id")
        .groupBy(format_month(entry_date()).alias("month_entry"), "audit_type")
        .agg(
            F.count("*").alias("review_cnt"),
            F.count_if(outcome == PASSED).alias("passed_cnt"),
            F.count_if(outcome == REJECTED).alias("rejected_cnt"),
            F.count_if(outcome == SENT_BACK).alias("returned_cnt"),
            F.count_if("reworked").alias("reworked_cnt"),
            total("decision.audit_mon", where=outcome == PASSED).alias(
                "approved_amount"
            ),
            total(seconds_between("create_time", "decision.create_time")).alias(
                "wait_seconds"
            ),
        )
    )


def vehicle_loan_wide(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the vehicle-loan detail table for a business date."""
    loans = build_vehicle_loans(
        read_raw(spark, source_dir, "loan_orders"),
        read_raw(spark, source_dir, "loan_audits"),
    )
    table = Warehouse(spark, warehouse_dir).table(
        "dwd_vehicle_loan", BY_COUNTRY_AND_DAY
    )
    return table.load(
        loans.select("*", default_country(), day_partition_column(day)),
        DayRange.single(day),
    )


def vehicle_loan_review_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report outcomes and wait times for the three vehicle-loan review stages."""
    return compute_review_funnel(
        read_raw(spark, source_dir, "loan_orders"),
        read_raw(spark, source_dir, "loan_audits"),
    )
