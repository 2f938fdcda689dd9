"""Phone-loan warehouse tables: loan detail, borrower mart, weekly funnel and period cube."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import flag, default_country
from lakemart.functions.numbers import or_zero
from lakemart.functions.times import (
    format_date,
    to_local_timestamp,
    format_month,
    time_text,
    timestamp_in_range,
    week_start,
)
from lakemart.operators.cubes import distinct_cube, cube_grouping_sets, label_totals
from lakemart.periods import DAY, DayRange
from lakemart.plans.loans.rules import (
    STATUSES_BEFORE_FIRST_APPROVAL,
    STATUSES_BEFORE_SECOND_APPROVAL,
    funded_amount,
    is_disbursed,
    is_phone,
    filter_phone_applications,
    to_usd,
)
from lakemart.sources.freshness import compute_table_fingerprint
from lakemart.sources.partitions import day_partition_column
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_DAY
from lakemart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAN_DETAIL_TABLE = "dwd_phone_loan"
BORROWER_MART_TABLE = "app_loan_borrower"

PERIOD_CUBE_SCHEMA = """
    all_terms int COMMENT '1 if the row covers all terms',
    terms bigint COMMENT 'Number of monthly instalments',
    date_entry string COMMENT 'Day of entry, in rows of the daily grain',
    week_entry string COMMENT 'Monday_Sunday of the week of entry, in rows of the weekly grain',
    month_entry string COMMENT 'Month of entry, in rows of the monthly grain',
    entry_cnt bigint COMMENT 'Distinct applicants; does not add up across rows',
    loan_count bigint COMMENT 'Distinct funded borrowers; does not add up across rows',
    loan_amount_usd decimal(18,2) COMMENT 'Disbursed principal in USD',
    country_code string COMMENT 'Always nal',
    dt string COMMENT 'Business date of the run'"""


def build_loan_detail(orders: DataFrame) -> DataFrame:
    """Return the current state of each phone application, with local timestamps and its entry date as ``dt``."""
    return filter_phone_applications(orders).select(
        "order_id",
        "borrower_id",
        "user_id",
        "terms",
        "order_status",
        "loan_amount",
        *(
            time_text(to_local_timestamp(column)).alias(column)
            for column in ("create_time", "update_time", "pay_time")
        ),
        default_country(),
        format_date("entry_date").alias("dt"),
    )


def borrower_days(applications: DataFrame) -> DataFrame:
    """Aggregate by loan term, borrower and entry date into ``loan_count`` (1 if funded) and ``funded_amount``."""
    return applications.groupBy("terms", "borrower_id", "entry_date").agg(
        F.max(flag(is_disbursed())).cast("bigint").alias("loan_count"),
        F.sum(funded_amount()).alias("funded_amount"),
    )


def compute_weekly_funnel(
    orders: DataFrame, day: date, num_weeks: int = 4
) -> DataFrame:
    """Count distinct borrowers at each funnel stage per week, for ``num_weeks`` weeks ending with the week of ``day``."""
    week_end = day + (6 - day.weekday()) * DAY
    recent_applications = filter_phone_applications(orders).filter(
        timestamp_in_range("create_time", DayRange.ending(week_end, 7 * num_weeks))
    )
    stages = {
        "entry_cnt": F.lit(True),
        "pre_cnt": ~F.col("order_status").isin(*STATUSES_BEFORE_FIRST_APPROVAL),
        "review_cnt": ~F.col("order_status").isin(*STATUSES_BEFORE_SECOND_APPROVAL),
        "loan_cnt": is_disbursed(),
    }
    aggregated = distinct_cube(
        recent_applications.withColumn("week_start", week_start("entry_date")),
        cube_grouping_sets(["week_start"], ["terms"]),
        "borrower_id",
        distinct=stages,
        sums={"funded_amount": funded_amount()},
    )
    week_bounds = (
        F.date_format(F.date_add("week_start", offset), "MMdd") for offset in (0, 6)
    )
    return label_totals(aggregated, ["terms"]).select(
        "terms",
        "week_start",
        F.weekofyear("week_start").alias("week_of_entry"),
        F.concat_ws("-", *week_bounds).alias("week_label"),
        *stages,
        to_usd(or_zero("funded_amount")).cast("double").alias("loan_amount_usd"),
    )


def build_period_cube(orders: DataFrame) -> DataFrame:
    """Aggregate applicants, funded borrowers and USD amounts by day, week and month, per loan term and overall."""
    entry_week = week_start("entry_date")
    periods = {
        "day": F.col("entry_date"),
        "week": entry_week,
        "month": F.trunc("entry_date", "month"),
    }
    aggregated = distinct_cube(
        borrower_days(filter_phone_applications(orders)).withColumns(periods),
        [
            keys
            for period in periods
            for keys in cube_grouping_sets([period], ["terms"])
        ],
        "borrower_id",
        distinct={"entry_cnt": F.lit(True), "loan_count": F.col("loan_count") == 1},
        sums={"funded_amount": F.col("funded_amount")},
    )
    return aggregated.select(
        F.col("all_terms").cast("int"),
        "terms",
        format_date("day").alias("date_entry"),
        F.concat(
            format_date("week"), F.lit("_"), format_date(F.date_add("week", 6))
        ).alias("week_entry"),
        format_month("month").alias("month_entry"),
        "entry_cnt",
        "loan_count",
        to_usd("funded_amount").cast("decimal(18,2)").alias("loan_amount_usd"),
    )


def loan_detail_from_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all daily partitions of the phone-loan detail table from the latest full snapshot.

    Orders without a creation time cannot be assigned a partition; they are skipped and their count is logged.
    """
    orders = read_raw(spark, source_dir, "loan_orders")
    undated_count = orders.filter(is_phone() & F.col("create_time").isNull()).count()
    logger.log(
        logging.WARNING if undated_count else logging.INFO,
        "%d phone orders have no creation time",
        undated_count,
    )
    table = Warehouse(spark, warehouse_dir).table(LOAN_DETAIL_TABLE, BY_COUNTRY_AND_DAY)
    # Overwrite every existing partition, so that days with no orders left in the snapshot are cleared.
    return table.load(
        build_loan_detail(orders),
        map(table.period_of, table.partitions()),
        stamps=compute_table_fingerprint(orders),
    )


def loan_borrower_daily(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the borrower mart for a business date: funded flag and USD amount per loan term, entry date and borrower."""
    orders = read_raw(spark, source_dir, "loan_orders")
    mart = borrower_days(filter_phone_applications(orders)).select(
        "terms",
        "borrower_id",
        F.col("entry_date").alias("date_entry"),
        "loan_count",
        to_usd("funded_amount").cast("double").alias("loan_amount_usd"),
        default_country(),
        day_partition_column(day),
    )
    table = Warehouse(spark, warehouse_dir).table(
        BORROWER_MART_TABLE, BY_COUNTRY_AND_DAY
    )
    return table.load(
        mart, DayRange.single(day), stamps=compute_table_fingerprint(orders)
    )


def loan_funnel_weekly(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the four-week funnel from application to disbursement for a business date."""
    funnel = compute_weekly_funnel(read_raw(spark, source_dir, "loan_orders"), day)
    table = Warehouse(spark, warehouse_dir).table("app_loan_funnel", BY_COUNTRY_AND_DAY)
    return table.load(
        funnel.select("*", default_country(), day_partition_column(day)),
        DayRange.single(day),
    )


def loan_period_cube(
    spark: SparkSession, source_dir: str, day: date, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the catalog table of loan metrics by day, week and month, which reports read without re-aggregating."""
    period_cube = build_period_cube(read_raw(spark, source_dir, "loan_orders"))
    table = Warehouse(spark, warehouse_dir).catalog_table(
        "app_loan_period_cube",
        PERIOD_CUBE_SCHEMA,
        BY_COUNTRY_AND_DAY,
        "Phone loans by day, week and month",
    )
    return table.load(
        period_cube.select("*", default_country(), day_partition_column(day)),
        DayRange.single(day),
    )
