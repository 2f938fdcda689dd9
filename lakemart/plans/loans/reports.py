"""Phone-loan business reports: daily, weekly and monthly summaries, gap-filled daily metrics and sales rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.numbers import or_zero, format_percent, format_thousands, total
from lakemart.functions.times import (
    format_date,
    format_month,
    timestamp_in_range,
    week_start,
)
from lakemart.operators.calendar import fill_calendar
from lakemart.operators.cubes import (
    TOTAL,
    distinct_cube,
    cube_grouping_sets,
    label_totals,
    pivot_wide,
)
from lakemart.operators.joins import join_child_aggregates
from lakemart.periods import DayRange
from lakemart.plans.loans.marts import borrower_days
from lakemart.plans.loans.rules import (
    funded_amount,
    is_disbursed,
    is_overdue,
    filter_phone_applications,
    filter_disbursed_phone_loans,
    to_usd,
)
from lakemart.sources.raw import read_raw

# Loan terms broken out into separate columns in the period reports and the weekly report, respectively.
REPORTED_TERMS = (3, 6)
WEEKLY_TERMS = (3, 6, 8)


def build_period_report(
    mart: DataFrame, period_name: str, period_expr: Column
) -> DataFrame:
    """Aggregate the borrower mart into five measures per period, overall and per reported term, with the total row last.

    Distinct applicants are recounted for the total. A term without applications has 0 applicants and nulls elsewhere.
    """
    term_filters = {
        "": F.lit(True),
        **{f"_{terms}": F.col("terms") == terms for terms in REPORTED_TERMS},
    }
    aggregated = distinct_cube(
        mart.withColumn(period_name, period_expr),
        cube_grouping_sets([], [period_name]),
        "borrower_id",
        distinct={
            f"applicants{suffix}": condition
            for suffix, condition in term_filters.items()
        },
        sums={
            f"{measure}{suffix}": F.when(condition, F.col(column))
            for suffix, condition in term_filters.items()
            for measure, column in (
                ("loans", "loan_count"),
                ("amount", "funded_amount"),
            )
        },
    )

    def build_measure_columns(suffix: str) -> list[Column]:
        applicants = F.col(f"applicants{suffix}")
        loans = F.col(f"loans{suffix}")
        amount = to_usd(f"amount{suffix}")
        return [
            applicants,
            loans,
            format_percent(loans, applicants).alias(f"rate{suffix}"),
            amount.cast("decimal(18,2)").alias(f"amount_usd{suffix}"),
            F.try_divide(amount, loans)
            .cast("decimal(18,2)")
            .alias(f"average_usd{suffix}"),
        ]

    columns = [
        column for suffix in term_filters for column in build_measure_columns(suffix)
    ]
    return (
        label_totals(aggregated, [period_name], TOTAL)
        .select(period_name, *columns)
        .orderBy(period_name)
    )


def build_month_to_date_report(orders: DataFrame, day: date | None = None) -> DataFrame:
    """Build the period report by entry date for the month of ``day``, which defaults to yesterday."""
    month = DayRange.month_of(day or LOCAL_ZONE.yesterday())
    mart = borrower_days(
        filter_phone_applications(orders).filter(
            timestamp_in_range("create_time", month)
        )
    )
    return build_period_report(mart, "date_entry", format_date("entry_date"))


def build_weekly_report(orders: DataFrame) -> DataFrame:
    """Return one row per week, pivoted by loan term. Amounts and rates are formatted only after all arithmetic."""
    aggregated = distinct_cube(
        filter_phone_applications(orders).withColumn(
            "week_start", week_start("entry_date")
        ),
        [("week_start", "terms")],
        "borrower_id",
        distinct={"entry_cnt": F.lit(True), "loan_cnt": is_disbursed()},
        sums={"funded_amount": funded_amount()},
    )
    amount = to_usd(or_zero("funded_amount"))
    formatted = aggregated.withColumns(
        {
            "amount_usd": format_thousands(amount),
            "average_usd": format_thousands(F.try_divide(amount, "loan_cnt")),
            "rate": format_percent("loan_cnt", "entry_cnt"),
        }
    )
    return pivot_wide(
        formatted.drop("funded_amount"), ["week_start"], "terms", WEEKLY_TERMS
    ).orderBy("week_start")


def compute_daily_metrics(orders: DataFrame, day: date) -> DataFrame:
    """Aggregate orders, applicants and funded amount per loan term for every date from the first application to ``day``."""
    applications = filter_phone_applications(orders).filter(F.col("entry_date") <= day)
    daily_metrics = applications.groupBy(
        F.col("entry_date").alias("date_entry"), "terms"
    ).agg(
        F.count("*").alias("order_cnt"),
        F.count_distinct("borrower_id").alias("applicants"),
        F.sum(funded_amount()).alias("funded_amount"),
    )
    return fill_calendar(daily_metrics, "date_entry", ["terms"], day)


def rank_top_salespeople(
    orders: DataFrame, repayments: DataFrame, places: int = 20
) -> DataFrame:
    """Return each month's top ``places`` salespeople by disbursed amount, with the principal currently overdue."""
    loans = join_child_aggregates(
        filter_disbursed_phone_loans(orders).filter(F.col("user_id").isNotNull()),
        repayments.filter(is_overdue()),
        ["order_id"],
        {"overdue_principal": total("due_capital_amount")},
    )
    sales = loans.groupBy(
        format_month("entry_date").alias("month_entry"),
        F.col("user_id").alias("salesperson_id"),
    ).agg(
        F.count("*").alias("loan_cnt"),
        total("loan_amount").alias("funded_amount"),
        F.count("overdue_principal").alias("overdue_loans"),
        total("overdue_principal").alias("overdue_principal"),
    )
    rank_window = Window.partitionBy("month_entry").orderBy(
        F.desc("funded_amount"), "salesperson_id"
    )
    ranked = sales.select(
        "month_entry",
        F.row_number().over(rank_window).alias("sales_rank"),
        *sales.columns[1:],
    )
    return ranked.filter(F.col("sales_rank") <= places).orderBy(
        "month_entry", "sales_rank"
    )


def loan_report_daily(
    spark: SparkSession, source_dir: str, day: date | None = None
) -> DataFrame:
    """Report month-to-date phone loans by day. The date defaults to yesterday."""
    return build_month_to_date_report(read_raw(spark, source_dir, "loan_orders"), day)


def loan_report_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report phone loans by month over the full history."""
    mart = borrower_days(
        filter_phone_applications(read_raw(spark, source_dir, "loan_orders"))
    )
    return build_period_report(mart, "month_entry", format_month("entry_date"))


def loan_report_formatted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Produce the weekly loan report, formatted for distribution."""
    return build_weekly_report(read_raw(spark, source_dir, "loan_orders"))


def loan_calendar_fill(spark: SparkSession, source_dir: str, day: date) -> DataFrame:
    """Report gap-filled daily loan metrics, so that charts show zeros for days with no activity."""
    return compute_daily_metrics(read_raw(spark, source_dir, "loan_orders"), day)


def salesperson_ranking(
    spark: SparkSession, source_dir: str, places: int = 20
) -> DataFrame:
    """Rank each month's top salespeople by disbursed phone-loan amount, and report the overdue principal."""
    orders = read_raw(spark, source_dir, "loan_orders")
    repayments = read_raw(spark, source_dir, "loan_repayments")
    return rank_top_salespeople(orders, repayments, places)
