"""Tests for sketch-based approximate counts and loan default model labels."""

import math
from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from lakemart.periods import DayRange
from lakemart.plans.loans.default_model import build_labelled_loans
from lakemart.plans.rides.estimates import (
    active_passengers_rolling_approx,
    build_approx_passenger_cube,
    passenger_cube_approx,
)
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import create_dataframe, collect_sorted_rows, run_sql

VALID_ORDERS_SQL = """
    WITH orders AS (
        SELECT *, make_timestamp((create_time + 3600) * 1000000)::DATE AS day
        FROM ride_orders WHERE city_id <> 999001 AND driver_id <> 1)"""


@pytest.fixture(params=["sample", "odd"])
def source_dir(request, data_dir, source):
    if request.param == "sample":
        return str(data_dir / "sf0.01")
    EdgeCaseTableGenerator(seed=5).write_to(source)
    return source.dir


def assert_close_counts(approx_df, exact_table, num_exact_columns: int) -> None:
    """Assert that leading columns match exactly and the rest are within max(5%, 2); zero counts must be exact."""
    actual = {
        tuple(row[:num_exact_columns]): row[num_exact_columns:]
        for row in approx_df.collect()
    }
    expected = {
        row[:num_exact_columns]: row[num_exact_columns:]
        for row in zip(*(column.to_pylist() for column in exact_table.columns))
    }
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        for estimate, count in zip(actual[key], counts, strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0), key


def test_approx_cube_is_close_to_exact_counts(spark, source_dir):
    exact_sql = f"""{VALID_ORDERS_SQL}
        SELECT day, country_code, if(grouping(city_id) = 1, -10000, city_id),
               if(grouping(product_id) = 1, -10000, product_id),
               if(grouping(driver_serv_type) = 1, -10000, driver_serv_type), count(*), count(DISTINCT passenger_id),
               count(DISTINCT passenger_id) FILTER (status IN (4, 5)),
               count(DISTINCT passenger_id) FILTER (pay_status = 1)
        FROM orders WHERE country_code IS NOT NULL
        GROUP BY day, country_code, CUBE (city_id, product_id, driver_serv_type)"""
    assert_close_counts(
        passenger_cube_approx(spark, source_dir), run_sql(exact_sql, source_dir), 6
    )


def test_approx_cube_is_accurate_at_high_cardinality(spark):
    columns = {
        "passenger_id": F.col("id") % 300_000,
        "city_id": F.col("id") % 7,
        "country_code": F.lit("NG"),
    }
    constant_columns = (
        "driver_id",
        "product_id",
        "driver_serv_type",
        "status",
        "pay_status",
        "create_time",
    )
    cube_df = build_approx_passenger_cube(
        spark.range(600_000).withColumns(
            columns | dict.fromkeys(constant_columns, F.lit(5))
        )
    )
    assert cube_df.agg(F.max("ord_users")).first()[0] == pytest.approx(
        300_000, rel=0.03
    )


def test_rolling_estimates_are_close_to_exact_counts(spark, source_dir, warehouse):
    exact_sql = f"""{VALID_ORDERS_SQL},
        placed AS (SELECT day, unnest([city_id, -10000]) AS city, passenger_id FROM orders),
        days AS (SELECT day AS until, city, count(*) AS order_cnt FROM placed GROUP BY ALL)
        SELECT until, city, order_cnt, count(DISTINCT passenger_id) FILTER (day = until),
               count(DISTINCT passenger_id) FILTER (day > until - 7), count(DISTINCT passenger_id)
        FROM days JOIN placed USING (city) WHERE day BETWEEN until - 29 AND until GROUP BY ALL"""
    all_days_df = active_passengers_rolling_approx(
        spark, source_dir, warehouse_dir=warehouse.root
    )
    assert_close_counts(all_days_df, run_sql(exact_sql, source_dir), 3)
    last_day_df = active_passengers_rolling_approx(
        spark, source_dir, DayRange.parse("2020-01-07"), warehouse.root
    )
    assert_close_counts(
        last_day_df,
        run_sql(f"FROM ({exact_sql}) WHERE until = '2020-01-07'", source_dir),
        3,
    )


def test_label_requires_first_instalment_past_grace_period(spark):
    cases = {
        "too young": (date(2020, 1, 4), 2, None, None),
        "overdue": (date(2020, 1, 3), 2, None, 1),
        "three days late": (date(2020, 1, 1), 3, date(2020, 1, 4), 0),
        "four days late": (date(2020, 1, 1), 3, date(2020, 1, 5), 1),
        "settled without a date": (date(2020, 1, 1), 3, None, 0),
        "unknown status": (date(2020, 1, 1), None, None, 0),
    }
    funded_loan = {
        "business": "phone",
        "order_status": 81,
        "create_time": datetime(2019, 12, 1),
    }
    orders_df = create_dataframe(
        spark,
        "loan_orders",
        [{"order_id": name, **funded_loan} for name in [*cases, "no plan"]],
    )
    schema = "id int, order_id string, current_period int, repayment_time date, status int, real_repayment_time date"
    repayments_df = create_dataframe(
        spark, schema, [(1, name, 1, *case[:3]) for name, case in cases.items()]
    )
    labels = dict(
        collect_sorted_rows(
            build_labelled_loans(orders_df, repayments_df, date(2020, 1, 7)),
            "order_id",
            "label",
        )
    )
    assert labels == {"no plan": None} | {name: case[3] for name, case in cases.items()}
