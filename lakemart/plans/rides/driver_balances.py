"""Driver balances: amounts due under each driver's agreed tariff, minus repayments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.functions.numbers import MONEY_TOTAL_TYPE
from lakemart.functions.times import format_date
from lakemart.operators.changelog import latest_per_key
from lakemart.operators.cubes import union_and_sum
from lakemart.periods import DAY, DayRange
from lakemart.sources.partitions import day_partition_column, on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse

_TARIFF_COLUMNS = ("daily_fee", "phone_price", "phone_start", "phone_days")
_AMOUNT_COLUMNS = ("opening_balance", "fee_due", "phone_due", "repaid", "balance")


def _phone_instalment(day: Column) -> Column:
    """Return the phone instalment due on ``day``, or null outside the instalment period.

    The price is split evenly and rounded down to whole cents, with the remainder added to the final instalment.
    """
    instalment_number = F.datediff(day, "phone_start") + 1
    instalment_count = F.col("phone_days")
    regular_amount = F.floor(F.try_divide("phone_price", instalment_count), 2)
    final_amount = F.col("phone_price") - regular_amount * (instalment_count - 1)
    return F.when(
        instalment_number.between(1, instalment_count),
        F.when(instalment_number == instalment_count, final_amount).otherwise(
            regular_amount
        ),
    )


def compute_daily_dues(tariffs: DataFrame, days: DayRange) -> DataFrame:
    """Compute each driver's daily fee and phone instalment from the tariff version in effect on that day.

    If several versions have the same ``valid_from``, the last one entered (highest ``id``) is used.
    """
    effective_from = F.greatest("valid_from", F.lit(days.first)).alias("since")
    started_tariffs = tariffs.filter(F.col("valid_from") <= days.last)
    versions = latest_per_key(
        started_tariffs,
        ["driver_id", effective_from],
        F.struct("valid_from", "id"),
        _TARIFF_COLUMNS,
    )
    version_window = Window.partitionBy("driver_id").orderBy("since")
    replaced_on = F.coalesce(
        F.lead("since").over(version_window), F.lit(days.last + DAY)
    )
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.datediff("replaced_on", "since") - 1)
    )
    daily = versions.withColumn("replaced_on", replaced_on).withColumn(
        "age", day_offsets
    )
    day = F.date_add("since", "age")
    due_columns = (
        F.col("daily_fee").alias("fee_due"),
        _phone_instalment(day).cast(MONEY_TOTAL_TYPE).alias("phone_due"),
    )
    return daily.select("driver_id", format_date(day).alias("dt"), *due_columns)


def compute_driver_balances(
    tariffs: DataFrame,
    repayments: DataFrame,
    days: DayRange,
    previous_balances: DataFrame | None = None,
) -> DataFrame:
    """Compute the running balance per driver and day with a tariff. A negative ``balance`` is the driver's credit.

    Balances carry forward from ``previous_balances``, the previous day's result. Repayments are deduplicated by ``id``
    and applied on their ``pay_date``. Repayments dated on a day without a tariff are ignored.
    """
    keys = ["driver_id", "dt"]
    unique_repayments = repayments.filter(
        F.col("pay_date").between(days.first, days.last)
    ).dropDuplicates(["id"])
    ledger_entries = [
        compute_daily_dues(tariffs, days).withColumns(
            {"carried": F.lit(0), "tariffs": F.lit(1)}
        ),
        unique_repayments.select(
            "driver_id",
            format_date("pay_date").alias("dt"),
            F.col("amount").alias("repaid"),
        ),
    ]
    if previous_balances is not None:
        ledger_entries.append(
            previous_balances.select(
                "driver_id",
                day_partition_column(days.first),
                F.col("balance").alias("carried"),
            )
        )
    net_change = F.col("fee_due") + F.col("phone_due") - F.col("repaid")
    balance = F.sum(F.col("carried") + net_change).over(
        Window.partitionBy("driver_id").orderBy("dt")
    )
    accounts = (
        union_and_sum(ledger_entries, keys)
        .filter("tariffs > 0")
        .withColumn("balance", balance)
    )
    accounts = accounts.withColumn("opening_balance", F.col("balance") - net_change)
    return accounts.select(
        "dt",
        "driver_id",
        *(F.col(column).cast(MONEY_TOTAL_TYPE) for column in _AMOUNT_COLUMNS),
    )


def driver_balance_daily(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load each driver's daily balance: agreed fees and phone instalments minus recorded repayments.

    The table's first day opens at zero. Each run extends back to stored days with late-arriving repayments and
    recomputes through the last stored day. After backdating a tariff, rerun from its effective date.
    """
    tariffs, repayments = (
        read_raw(spark, source_dir, name)
        for name in ("driver_tariffs", "driver_repayments")
    )
    table = Warehouse(spark, warehouse_dir).table("app_driver_balance", BY_DAY)
    known_days = [
        days.first,
        days.last,
        *(date.fromisoformat(*table.period_of(name)) for name in table.partitions()),
    ]
    (earliest_pay_date,) = (
        repayments.filter(F.col("dt") >= days.first.isoformat())
        .agg(F.min("pay_date"))
        .first()
    )
    load_range = DayRange(
        max(min(known_days), min(earliest_pay_date or days.first, days.first)),
        max(known_days),
    )
    previous_balances = (
        table.read_done(DayRange.single(load_range.first - DAY))
        if min(known_days) < load_range.first
        else None
    )
    return table.load(
        compute_driver_balances(tariffs, repayments, load_range, previous_balances),
        load_range,
    ).filter(on_days(days))
