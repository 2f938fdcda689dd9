"""Daily loan portfolio balances, reconstructed from the due and payment dates in the latest snapshot.

To avoid exploding an instalment into one row per open day, each state emits a positive delta on its start date and a
negative delta on its end date. A running total over the calendar then gives the balance for each day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.columns import flag
from lakemart.functions.numbers import total
from lakemart.functions.times import format_date
from lakemart.operators.calendar import day_spine, running_total
from lakemart.operators.cubes import union_and_sum
from lakemart.operators.joins import join_dimension
from lakemart.periods import DAY, DayRange
from lakemart.plans.loans.risk import PRINCIPAL_COLUMN
from lakemart.plans.loans.rules import entry_date, is_overdue, is_settled
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse


def _interval_deltas(start: Column, end: Column) -> Column:
    """Explode an interval into two ``(day, step)`` rows: +1 on its start date and -1 on its end date."""
    return F.inline(
        F.array(
            *(
                F.struct(day.alias("day"), F.lit(delta).alias("step"))
                for day, delta in ((start, 1), (end, -1))
            )
        )
    )


def compute_daily_collections(repayments: DataFrame, day: date) -> DataFrame:
    """Compute daily new, recovered and open arrears through ``day``, as instalment counts and principal."""
    paid_late = is_settled() & (F.col("real_repayment_time") > F.col("repayment_time"))
    recovery_date = F.when(paid_late, F.col("real_repayment_time"))
    in_arrears = repayments.filter(is_overdue() | paid_late)
    deltas = in_arrears.select(
        PRINCIPAL_COLUMN,
        _interval_deltas(F.date_add("repayment_time", 1), recovery_date),
    )

    enters_arrears = F.col("step") == 1
    daily = (
        deltas.filter(F.col("day") <= day)
        .groupBy(F.col("day").alias("report_date"))
        .agg(
            F.count_if(enters_arrears).alias("entered_cnt"),
            total(PRINCIPAL_COLUMN, where=enters_arrears).alias("entered_principal"),
            F.count_if(~enters_arrears).alias("recovered_cnt"),
            total(PRINCIPAL_COLUMN, where=~enters_arrears).alias("recovered_principal"),
        )
    )
    return daily.withColumns(
        {
            f"open_{measure}": running_total(
                F.col(f"entered_{measure}") - F.col(f"recovered_{measure}"),
                "report_date",
            )
            for measure in ("cnt", "principal")
        }
    )


def compute_daily_portfolio(
    repayments: DataFrame, orders: DataFrame, days: DayRange
) -> DataFrame:
    """Compute end-of-day outstanding and overdue principal and contract counts for each ``dt``.

    An instalment is open from its loan's entry date until it is paid, and overdue from the day after its due date.
    A settled instalment with no payment date is treated as paid on time.
    """
    entry_dates = orders.select("order_id", entry_date())
    instalments = join_dimension(
        repayments, entry_dates, ["order_id"], spread_by="id"
    ).filter(F.col("entry_date").isNotNull())
    payment_date = F.coalesce(
        "real_repayment_time", F.when(is_settled(), F.col("repayment_time"))
    )
    overdue = F.col("overdue")
    intervals = instalments.withColumn(
        "overdue", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "start": F.greatest(
                "entry_date",
                F.lit(days.first),
                F.when(overdue, F.date_add("repayment_time", 1)),
            ),
            "end": F.least(payment_date, F.lit(days.last + DAY)),
        }
    )
    deltas = intervals.filter(F.col("start") < F.col("end")).select(
        "*", _interval_deltas(F.col("start"), F.col("end"))
    )
    per_contract = (
        deltas.filter(F.col("day") <= days.last)
        .groupBy("order_id", "overdue", "day")
        .agg(
            F.sum("step").alias("step"),
            total(F.col("step") * F.col(PRINCIPAL_COLUMN)).alias("principal"),
        )
    )

    # A contract is open (or overdue) while any of its instalments is, so the contract count changes only when its
    # instalment count goes to or from zero.
    instalment_count = F.sum("step").over(
        Window.partitionBy("order_id", "overdue").orderBy("day")
    )
    contract_deltas = per_contract.withColumn(
        "contracts", flag(instalment_count > 0) - flag(instalment_count > F.col("step"))
    )
    measures = {
        "outstanding_principal": F.when(~overdue, F.col("principal")),
        "overdue_principal": F.when(overdue, F.col("principal")),
        "open_contracts": F.when(~overdue, F.col("contracts")),
        "overdue_contracts": F.when(overdue, F.col("contracts")),
    }
    measure_deltas = contract_deltas.withColumns(measures).select(
        format_date("day").alias("dt"), *measures
    )
    daily = union_and_sum(
        [measure_deltas, day_spine(repayments.sparkSession, days)], ["dt"]
    )
    return daily.withColumns(
        {measure: running_total(measure, "dt") for measure in measures}
    )


def collections_daily(spark: SparkSession, source_dir: str, day: date) -> DataFrame:
    """Report the daily flow into and out of arrears."""
    return compute_daily_collections(
        read_raw(spark, source_dir, "loan_repayments"), day
    )


def portfolio_overdue_backfill(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill the loan portfolio's outstanding and overdue measures, one partition per day."""
    repayments = read_raw(spark, source_dir, "loan_repayments")
    orders = read_raw(spark, source_dir, "loan_orders")
    portfolio = compute_daily_portfolio(repayments, orders, days).select(
        F.col("dt").cast("date").alias("report_date"), "*"
    )
    return (
        Warehouse(spark, warehouse_dir)
        .table("app_portfolio_overdue", BY_DAY)
        .load(portfolio, days)
        .drop("dt")
    )
