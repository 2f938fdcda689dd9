"""Generate expected repayment schedules and reconcile the lender's schedules against the loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import null_as_false
from lakemart.functions.numbers import or_zero, total
from lakemart.plans.loans.rules import (
    is_disbursed,
    is_phone,
    filter_disbursed_phone_loans,
)
from lakemart.sources.raw import read_raw


def build_instalment_schedule(orders: DataFrame) -> DataFrame:
    """Split each disbursed phone loan into equal monthly instalments, adding the remainder to the last one.

    Each due date is computed from the entry date, so a short month does not shift subsequent due dates earlier.
    """
    amount = F.col("loan_amount")
    terms = F.col("terms")
    period = F.col("current_period")
    loans = filter_disbursed_phone_loans(orders).filter((amount >= 0) & (terms >= 1))
    remainder = F.when(period == terms, amount % terms).otherwise(0)
    return loans.withColumn(
        "current_period", F.explode(F.sequence(F.lit(1), terms.cast("int")))
    ).select(
        "order_id",
        "current_period",
        "borrower_id",
        F.add_months("entry_date", period).alias("due_date"),
        (F.call_function("div", amount, terms) + remainder).alias("principal"),
    )


def find_schedule_discrepancies(orders: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return one row per discrepancy between a disbursed phone loan and the lender's repayment plan."""
    loans = orders.filter(is_phone() & is_disbursed()).select(
        "order_id", "terms", "loan_amount", "business"
    )
    plans = repayments.groupBy("order_id").agg(
        F.count("*").alias("plan_rows"),
        total("due_capital_amount").alias("plan_principal"),
        F.count_distinct("current_period").alias("periods"),
        F.min("current_period").alias("first_period"),
        F.max("current_period").alias("last_period"),
    )
    has_loan = F.col("business").isNotNull()
    has_plan = F.col("plan_rows").isNotNull()
    terms = F.col("terms")
    has_valid_periods = (
        (F.col("first_period") == 1)
        & (F.col("last_period") == terms)
        & (F.col("periods") == terms)
        & (F.col("plan_rows") == terms)
    )
    discrepancy_checks = {
        "no_plan": ~has_plan,
        "no_loan": ~has_loan,
        "wrong_periods": has_loan & has_plan & ~null_as_false(has_valid_periods),
        "wrong_principal": has_loan
        & has_plan
        & ~null_as_false(F.col("plan_principal") == F.col("loan_amount")),
    }
    check_results = loans.join(plans, "order_id", "full").select(
        "order_id",
        F.explode(
            F.array(
                *(
                    F.when(condition, name)
                    for name, condition in discrepancy_checks.items()
                )
            )
        ).alias("finding"),
        "terms",
        "loan_amount",
        or_zero("plan_rows").alias("plan_rows"),
        or_zero("plan_principal").alias("plan_principal"),
    )
    return check_results.filter(F.col("finding").isNotNull())


def repayment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expand every disbursed phone loan into its monthly instalments of principal."""
    return build_instalment_schedule(read_raw(spark, source_dir, "loan_orders"))


def repayment_plan_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the lender's instalments against disbursed loans, so that risk rates use a consistent population."""
    return find_schedule_discrepancies(
        read_raw(spark, source_dir, "loan_orders"),
        read_raw(spark, source_dir, "loan_repayments"),
    )
