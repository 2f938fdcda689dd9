"""Code values used in the ride tables, and predicates shared by all ride jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.times import epoch_seconds_to_date, null_if_unset

# status
ARRIVED = 4
FINISHED = 5
CANCELLED = 6
CANCELLED_WITH_FEE = 13
# cancel_role
BY_PASSENGER, BY_DRIVER, BY_SYSTEM = 1, 2, 3
# pay_status
PAID = 1
# pay_mode
PAY_UNKNOWN = 0
PAY_OFFLINE = 1
PAY_WALLET = 2
PAY_BALANCE = 3
# product_id for street hails, which bypass dispatch
STREET_HAIL = 99
# driver_id for unaccepted orders and for the test account
NO_DRIVER, TEST_DRIVER = 0, 1
# city_id for the test city: operations and finance use different IDs
TEST_CITY, FINANCE_TEST_CITY = 999001, 99901


def is_completed() -> Column:
    return F.col("status").isin(ARRIVED, FINISHED)


def is_cancelled() -> Column:
    return F.col("status").isin(CANCELLED, CANCELLED_WITH_FEE)


def is_paid() -> Column:
    return F.col("pay_status") == PAID


def is_fare() -> Column:
    return F.col("kind") == "fare"


def is_reward() -> Column:
    return F.col("kind") == "reward"


def is_event(name: str) -> Column:
    return F.col("event_name") == name


def order_date() -> Column:
    """Return the order's creation date in local time."""
    return epoch_seconds_to_date("create_time").alias("order_date")


def stage_seconds(start_column: str, end_column: str) -> Column:
    """Return the seconds between two order stage timestamps, or null if either is unset."""
    return null_if_unset(end_column) - null_if_unset(start_column)


def exclude_test_orders(orders: DataFrame) -> DataFrame:
    """Filter out test orders for operations reporting.

    Orders with a null ``city_id`` or ``driver_id`` cannot be distinguished from test orders and are also dropped.
    """
    return orders.filter(
        (F.col("city_id") != TEST_CITY) & (F.col("driver_id") != TEST_DRIVER)
    )


def filter_finance_orders(orders: DataFrame) -> DataFrame:
    """Filter out test orders, street hails and orders with a null city or product for finance reporting."""
    return orders.filter(
        (F.col("city_id") != FINANCE_TEST_CITY) & (F.col("product_id") != STREET_HAIL)
    )
