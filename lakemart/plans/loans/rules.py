"""Status codes and predicates shared by all loan jobs.

In ``loan_orders`` the customer is ``borrower_id``; ``user_id`` is the salesperson. Amounts are in minor units.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.columns import ColumnOrName, as_column, null_as_false
from lakemart.functions.numbers import INTEGER_DECIMAL_TYPE
from lakemart.functions.times import timestamp_to_date

# order_status of a phone loan
DISBURSED = 81
STATUSES_BEFORE_FIRST_APPROVAL = (10, 12, 13, 99)
STATUSES_BEFORE_SECOND_APPROVAL = (10, 11, 12, 13, 30, 32, 99)
# order_status of a vehicle loan
VEHICLE_DISBURSED = 61
# status of an instalment
OVERDUE, SETTLED = 2, 3

# Fixed exchange rate for reporting: 100 minor units = 1 major unit, and 100 major units = 0.2712 USD.
USD_PER_MINOR_UNIT = Decimal("0.2712") / 100 / 100


def is_phone() -> Column:
    return F.col("business") == "phone"


def is_vehicle() -> Column:
    return F.col("business") == "vehicle"


def is_disbursed() -> Column:
    return F.col("order_status") == DISBURSED


def is_overdue() -> Column:
    return F.col("status") == OVERDUE


def is_settled() -> Column:
    """Whether an instalment is paid. Never null: one of unknown status is still open."""
    return null_as_false(F.col("status") == SETTLED)


def entry_date() -> Column:
    """Return the local date on which an application was created."""
    return timestamp_to_date("create_time").alias("entry_date")


def funded_amount() -> Column:
    """Return the principal of a disbursed order, which may be null, and 0 for any other order."""
    return F.when(is_disbursed(), F.col("loan_amount")).otherwise(0)


def to_usd(minor_units: ColumnOrName, rate: Decimal = USD_PER_MINOR_UNIT) -> Column:
    """Convert minor units to USD as an exact decimal. Apply after aggregation, as integers are faster to sum."""
    return as_column(minor_units).cast(INTEGER_DECIMAL_TYPE) * F.lit(rate)


def filter_phone_applications(orders: DataFrame) -> DataFrame:
    """Return phone-loan orders with a non-null creation time, adding ``entry_date``."""
    return orders.filter(is_phone() & F.col("create_time").isNotNull()).withColumn(
        "entry_date", entry_date()
    )


def filter_disbursed_phone_loans(orders: DataFrame) -> DataFrame:
    """Return the phone applications that were disbursed."""
    return filter_phone_applications(orders).filter(is_disbursed())
