"""Daily driver accounts: rewards, daily fees and phone instalments."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.numbers import MONEY_TOTAL_TYPE, or_zero
from lakemart.functions.times import (
    epoch_seconds_to_date,
    format_date,
    null_if_unset,
    epoch_in_range,
)
from lakemart.operators.changelog import drop_deletes, states_by_day
from lakemart.operators.joins import join_child_aggregates
from lakemart.periods import DAY, UTC, DayRange
from lakemart.plans.dimensions.compaction import read_cumulative_log
from lakemart.plans.rides.rules import is_fare, is_reward
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_DAY
from lakemart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Tariff:
    """Payment terms for a driver with company equipment. Amounts are in the fare currency."""

    daily_fee: Decimal
    phone_instalment: Decimal
    phone_instalment_days: int
    withheld_share: Decimal

    @classmethod
    def parse(cls, text: str) -> Tariff:
        """Parse four comma-separated values in field order."""
        if not re.fullmatch(r"(\d+(\.\d+)?,){2}\d+,\d+(\.\d+)?", text):
            raise ValueError(
                f"{text} is not a fee, an instalment, its days and a share"
            )
        fee, instalment, days, share = text.split(",")
        return cls(Decimal(fee), Decimal(instalment), int(days), Decimal(share))


def _get_daily_driver_states(
    driver_log: DataFrame, columns: list[str], days: DayRange
) -> DataFrame:
    return states_by_day(driver_log, ["id"], columns, days).withColumnRenamed(
        "id", "driver_id"
    )


def compute_driver_rewards(
    driver_log: DataFrame, payments: DataFrame, days: DayRange
) -> DataFrame:
    """Return daily reward totals for every driver not deleted as of the end of the day. Rewards are dated in UTC."""
    rewards = payments.filter(is_reward() & epoch_in_range("create_time", days, UTC))
    rewards = rewards.withColumn(
        "dt", format_date(epoch_seconds_to_date("create_time", UTC))
    )
    drivers = drop_deletes(_get_daily_driver_states(driver_log, ["city_id"], days))
    with_rewards = join_child_aggregates(
        drivers, rewards, ["driver_id", "dt"], {"reward_amount": F.sum("amount")}
    )
    return with_rewards.select("dt", "driver_id", "city_id", "reward_amount")


def driver_repayments(
    driver_log: DataFrame,
    payments: DataFrame,
    days: DayRange,
    tariff: Tariff,
    previous_accounts: DataFrame | None = None,
) -> DataFrame:
    """Compute each driver's daily amounts due, repayment withheld from earnings and remaining arrears.

    A non-deleted driver bound to company equipment owes the daily fee until their service ends, and a daily phone
    instalment for ``tariff.phone_instalment_days`` days after they were first bound. Up to ``tariff.withheld_share``
    of the day's fares, coupons and rewards repays the debt. Arrears carry forward from ``previous_accounts``, the
    previous day's result, and persist after a driver is deleted. Days with nothing owed are omitted.
    """
    day = F.col("dt").cast("date")
    is_bound = F.col("is_live") & (F.col("is_bind") == 1)
    in_service = F.coalesce(
        day <= epoch_seconds_to_date(null_if_unset("end_service_time")), F.lit(True)
    )
    days_since_first_bind = F.datediff(
        day, epoch_seconds_to_date(null_if_unset("first_bind_time"))
    )
    in_instalment_period = days_since_first_bind.between(
        1, tariff.phone_instalment_days
    )

    drivers = _get_daily_driver_states(
        driver_log, ["city_id", "is_bind", "first_bind_time", "end_service_time"], days
    )
    if previous_accounts is None:
        drivers = drivers.withColumn("carried", F.lit(0))
    else:
        drivers = drivers.join(
            previous_accounts.select("driver_id", F.col("arrears").alias("carried")),
            "driver_id",
            "left",
        )
    driver_payments = payments.filter(
        (is_fare() | is_reward()) & epoch_in_range("create_time", days)
    ).distinct()
    accounts = join_child_aggregates(
        drivers,
        driver_payments.withColumn(
            "dt", format_date(epoch_seconds_to_date("create_time"))
        ),
        ["driver_id", "dt"],
        {"earnings": F.sum(or_zero("amount") + or_zero("coupon_amount"))},
    ).withColumns(
        {
            "fee_due": F.when(is_bound & in_service, tariff.daily_fee).otherwise(0),
            "phone_due": F.when(
                is_bound & in_instalment_period, tariff.phone_instalment
            ).otherwise(0),
            "earnings": or_zero("earnings"),
            "carried": or_zero("carried"),
        }
    )

    # Arrears are a running balance floored at zero. This equals the unfloored running balance minus its running
    # minimum (when negative), so window functions can compute it without iterating day by day.
    driver_window = Window.partitionBy("driver_id").orderBy("dt")
    total_due = F.col("fee_due") + F.col("phone_due")
    max_withholding = F.round(
        F.greatest("earnings", F.lit(0)) * tariff.withheld_share, 2
    )
    accounts = (
        accounts.withColumn(
            "balance",
            F.col("carried") + F.sum(total_due - max_withholding).over(driver_window),
        )
        .withColumn(
            "arrears",
            F.col("balance") - F.least(F.min("balance").over(driver_window), F.lit(0)),
        )
        .withColumn(
            "opening_arrears",
            F.coalesce(F.lag("arrears").over(driver_window), "carried"),
        )
        .withColumn("repaid", F.col("opening_arrears") + total_due - F.col("arrears"))
    )
    amount_columns = (
        "opening_arrears",
        "fee_due",
        "phone_due",
        "earnings",
        "repaid",
        "arrears",
    )
    return accounts.filter(F.col("opening_arrears") + total_due > 0).select(
        "dt",
        "driver_id",
        "city_id",
        *(F.col(column).cast(MONEY_TOTAL_TYPE) for column in amount_columns),
    )


def driver_rewards_daily(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load daily reward totals per driver, which feed the driver subsidy metric."""
    warehouse = Warehouse(spark, warehouse_dir)
    log = read_cumulative_log(
        warehouse, source_dir, "driver_changes", LOCAL_ZONE.closing_hour(days.first)
    )
    payments = read_raw(spark, source_dir, "ride_payments")
    table = warehouse.table("dwm_driver_rewards", BY_DAY)
    return table.load(compute_driver_rewards(log, payments, days), days)


def driver_repayment_daily(
    spark: SparkSession,
    source_dir: str,
    days: DayRange,
    tariff: Tariff,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load drivers' daily fees, phone instalments and repayments, starting from the previous day's stored arrears.

    The table's first day opens with zero arrears. A rerun recomputes through the last stored day, because each day
    depends on the previous one.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    log = read_cumulative_log(
        warehouse, source_dir, "driver_changes", LOCAL_ZONE.closing_hour(days.first)
    )
    payments = read_raw(spark, source_dir, "ride_payments")
    table = warehouse.table("app_driver_repayment", BY_DAY)
    known_days = [
        days.first,
        days.last,
        *(date.fromisoformat(*table.period_of(name)) for name in table.partitions()),
    ]
    previous_accounts = (
        table.read_done(DayRange.single(days.first - DAY))
        if min(known_days) < days.first
        else None
    )
    load_range = DayRange(days.first, max(known_days))
    return table.load(
        driver_repayments(log, payments, load_range, tariff, previous_accounts),
        load_range,
    ).filter(on_days(days))
