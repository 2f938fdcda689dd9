"""Example-based tests for business rules and for options that the reference SQL tests leave at their defaults."""

import json
from datetime import date, datetime, time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.errors import WarehouseError
from lakemart.jobs import JOBS
from lakemart.operators.cubes import ALL
from lakemart.periods import DayRange, HourRange
from lakemart.plans.app_logs.extraction import (
    client_log_validation,
    extract_fields,
    with_parse_outcome,
)
from lakemart.plans.dimensions.drivers import driver_dimension_daily, driver_hourly_full
from lakemart.plans.loans.reports import loan_report_daily
from lakemart.plans.loans.risk import compute_delinquency
from lakemart.plans.loans.schedules import build_instalment_schedule
from lakemart.plans.rides.driver_accounts import Tariff, driver_repayments
from lakemart.plans.rides.fraud import ride_fraud_suspects
from lakemart.plans.rides.passenger_cube import (
    passenger_cube,
    passenger_cube_backfill,
    passenger_cube_with_fraud,
)
from lakemart.plans.wallet.localization import localize_orders
from lakemart.sources.raw import read_raw
from lakemart.sources.tables import BY_COUNTRY_AND_HOUR
from tests.odd_tables import EdgeCaseTableGenerator
from tests.sample_runs import RUN_DATE, RUN_DAYS
from tests.support import (
    assert_same_rows,
    make_change_record,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
    to_epoch_seconds,
    get_reference_sql,
)


def make_ride_order(
    order_id: int, passenger: int, at: str = "2020-01-07 12:00", **columns
) -> dict:
    dimensions = {
        "country_code": "NG",
        "city_id": 1001,
        "product_id": 1,
        "driver_serv_type": 1,
        "dt": "2020-01-07",
    }
    trip = {
        "driver_id": 100 + order_id,
        "status": 5,
        "price": Decimal(500),
        "distance": 4000,
    }
    return {
        "order_id": order_id,
        "passenger_id": passenger,
        "create_time": to_epoch_seconds(at),
        **dimensions,
        **trip,
        **columns,
    }


def make_phone_loan(order_id: str, created_at: datetime, **columns) -> dict:
    funded_defaults = {
        "business": "phone",
        "borrower_id": 1,
        "order_status": 81,
        "terms": 3,
    }
    return {
        "order_id": order_id,
        "create_time": created_at,
        **funded_defaults,
        **columns,
    }


def test_cube_counts_distinct_passengers_per_cell(spark):
    orders = [
        make_ride_order(
            1, passenger=1, at="2020-01-06 22:59:59", city_id=999001, dt="his"
        ),
        make_ride_order(2, passenger=1, at="2020-01-06 23:00:00"),
        make_ride_order(3, passenger=2),
        make_ride_order(4, passenger=2, city_id=1002),
        make_ride_order(5, passenger=3, driver_id=1),
    ]
    new_passenger = {
        "passenger_id": 2,
        "country_code": "NG",
        "register_time": to_epoch_seconds("2020-01-07"),
        "dt": "2020-01-07",
    }
    snapshots_df = create_dataframe(
        spark, "passenger_snapshots", [new_passenger, new_passenger]
    )
    cube_df = passenger_cube(
        create_dataframe(spark, "ride_orders", orders),
        snapshots_df,
        DayRange.single(RUN_DATE),
    )
    by_city_df = cube_df.filter(
        (F.col("product_id") == ALL) & (F.col("driver_serv_type") == ALL)
    )
    assert collect_sorted_rows(
        by_city_df,
        "city_id",
        "new_users",
        "first_finished_users",
        "old_finished_users",
        "new_user_gmv",
    ) == [
        (ALL, 1, 1, 1, 1000),
        (1001, 0, 1, 1, 500),
        (1002, 0, 1, 0, 500),
    ]


def test_daily_driver_dimension_matches_last_hourly_snapshot_of_day(
    spark, source, warehouse
):
    EdgeCaseTableGenerator(seed=6).write_to(source)
    day = DayRange.single(RUN_DATE)
    columns = ("serv_mode", "order_rate", "is_bind")
    driver_hourly_full(
        spark,
        source.dir,
        HourRange.parse("2020-01-07T21..2020-01-07T23"),
        warehouse.root,
    )
    last_hour_df = warehouse.table("dwd_driver_hourly", BY_COUNTRY_AND_HOUR).read_done(
        LOCAL_ZONE.closing_hours(day)
    )
    assert collect_sorted_rows(
        driver_dimension_daily(spark, source.dir, day), "driver_id", *columns
    ) == collect_sorted_rows(last_hour_df, "id", *columns)


def test_staged_rides_are_flagged_and_included_in_fraud_count(spark, source):
    staged_orders = [
        make_ride_order(order_id, passenger=1, driver_id=9, distance=300)
        for order_id in (1, 2)
    ]
    commuter_orders = [
        make_ride_order(order_id, passenger=2, driver_id=8) for order_id in (3, 4)
    ]
    call_centre_orders = [
        make_ride_order(order_id, passenger=3, driver_id=order_id // 2, distance=300)
        for order_id in range(6, 12)
    ]
    unsubsidised_orders = [
        make_ride_order(order_id, passenger=4, driver_id=9, distance=300)
        for order_id in (20, 21)
    ]
    source.add(
        "ride_orders",
        staged_orders + commuter_orders + call_centre_orders + unsubsidised_orders,
    )
    source.add(
        "ride_payments",
        [
            {"order_id": order_id, "kind": "reward", "amount": 50}
            for order_id in range(12)
        ],
    )
    source.add(
        "ride_events",
        [{"order_id": order_id, "event_name": "push"} for order_id in range(2, 22)],
    )
    assert collect_sorted_rows(
        ride_fraud_suspects(spark, source.dir), "order_id", "signs"
    ) == [
        (1, "exclusive_pair,not_dispatched,token_trip"),
        (2, "exclusive_pair,token_trip"),
    ]
    cube_df = passenger_cube_with_fraud(spark, source.dir, DayRange.single(RUN_DATE))
    assert set(collect_sorted_rows(cube_df, "ord_users", "fraud_user_cnt")) == {(4, 1)}


def test_fraud_count_leaves_other_cube_columns_unchanged(spark, source):
    EdgeCaseTableGenerator(seed=6).write_to(source)
    cube_df = passenger_cube_with_fraud(spark, source.dir, RUN_DAYS)
    expected_sql = f"""
        WITH cells AS ({get_reference_sql(passenger_cube_backfill)}),
        suspects AS (
            SELECT order_date, o.* FROM ({get_reference_sql(ride_fraud_suspects)}) JOIN ride_orders o USING (order_id))
        SELECT * REPLACE ((
            SELECT count(DISTINCT passenger_id) FROM suspects s
            WHERE order_date::VARCHAR = c.dt AND s.country_code = c.country_code AND c.city_id IN (s.city_id, {ALL})
              AND (c.product_id = {ALL} OR c.product_id IS NOT DISTINCT FROM s.product_id)
              AND (c.driver_serv_type = {ALL} OR c.driver_serv_type IS NOT DISTINCT FROM s.driver_serv_type)
        ) AS fraud_user_cnt) FROM cells c"""
    assert cube_df.filter("fraud_user_cnt > 0").count() > 0
    assert_same_rows(cube_df, run_sql(expected_sql, source.dir))


def test_surplus_earnings_clear_arrears_without_carrying_credit_forward(spark):
    changelog_df = create_dataframe(
        spark,
        "driver_changes",
        [
            make_change_record(
                7,
                "2020-01-01",
                is_bind=1,
                first_bind_time=to_epoch_seconds("2020-01-01"),
            )
        ],
    )
    fare = {
        "order_id": 1,
        "driver_id": 7,
        "kind": "fare",
        "amount": 1000,
        "create_time": to_epoch_seconds("2020-01-03"),
    }
    tariff = Tariff(
        Decimal(10),
        phone_instalment=Decimal(5),
        phone_instalment_days=2,
        withheld_share=Decimal("0.5"),
    )
    days = DayRange.parse("2020-01-01..2020-01-04")
    accounts_df = driver_repayments(
        changelog_df,
        create_dataframe(spark, "ride_payments", [fare]),
        days,
        tariff=tariff,
    )
    assert collect_sorted_rows(accounts_df, "dt", "phone_due", "repaid", "arrears") == [
        ("2020-01-01", 0, 0, 10),
        ("2020-01-02", 5, 0, 25),
        ("2020-01-03", 5, 40, 0),
        ("2020-01-04", 0, 0, 10),
    ]


def test_due_dates_are_computed_from_entry_date(spark):
    orders_df = create_dataframe(
        spark,
        "loan_orders",
        [make_phone_loan("a", datetime(2019, 1, 30, 23), loan_amount=101)],
    )
    assert collect_sorted_rows(
        build_instalment_schedule(orders_df), "due_date", "principal"
    ) == [
        (date(2019, 2, 28), 33),
        (date(2019, 3, 31), 33),
        (date(2019, 4, 30), 35),
    ]


def test_delinquency_thresholds_are_exclusive(spark):
    instalments = [
        ("overdue", date(2020, 1, 4), 2, 1),
        ("paid late", date(2020, 1, 1), 3, 1),
    ]
    repayments_df = create_dataframe(
        spark,
        "order_id string, repayment_time date, status int, due_capital_amount int",
        instalments,
    )
    delinquency_df = compute_delinquency(repayments_df, RUN_DATE, thresholds=(2, 3, 6))
    assert collect_sorted_rows(delinquency_df) == [
        (2, 2, 1, "50.0%"),
        (3, 1, 0, "0.0%"),
        (6, 0, 0, ""),
    ]


def test_daily_report_defaults_to_month_containing_yesterday(spark, source):
    yesterday = LOCAL_ZONE.yesterday()
    loans = [
        make_phone_loan(
            "a", datetime.combine(yesterday, time(12)), loan_amount=1_875_000
        )
    ]
    source.add("loan_orders", [*loans, make_phone_loan("b", datetime(2020, 1, 1))])
    report_df = loan_report_daily(spark, source.dir)
    assert collect_sorted_rows(
        report_df, "date_entry", "amount_usd", "applicants_6", "loans_6"
    ) == [
        (str(yesterday), Decimal("50.85"), 0, None),
        ("TOTAL", Decimal("50.85"), 0, None),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "client_checkout_funnel",
        "client_event_detail",
        "client_log_field_extract",
        "client_log_validation",
        "dispatch_funnel_daily",
        "driver_daily_increment",
        "migration_parity",
        "online_revenue_daily",
        "platform_take_daily",
        "ride_finance_monitor",
        "ride_fraud_suspects",
        "ride_order_detail",
        "ride_order_dispatch",
        "ride_order_summary",
        "ride_order_wide",
        "snapshot_growth",
        "snapshots_to_increments",
    ],
)
def test_date_range_run_matches_filtered_full_run(spark, source, name):
    EdgeCaseTableGenerator(seed=6).write_to(source)
    days = DayRange.parse("2020-01-06..2020-01-07")
    result_df = JOBS[name](spark, source.dir, days)
    date_column = "dt" if "dt" in result_df.columns else "order_date"
    expected_sql = f"FROM ({get_reference_sql(JOBS[name])}) WHERE {date_column} BETWEEN '{days.first}' AND '{days.last}'"
    assert_same_rows(result_df, run_sql(expected_sql, source.dir))


def test_new_country_only_requires_time_zone_dimension_row(spark):
    zones_df = create_dataframe(
        spark,
        "country_code string, zone_name string",
        [("nal", "UTC"), ("IN", "Asia/Kolkata")],
    )
    orders = [
        {"order_no": code, "country_code": code, "create_time": "2020-01-06T20:00:00Z"}
        for code in (" in", "NG")
    ]
    localized_df = localize_orders(
        create_dataframe(spark, "wallet_orders", orders), zones_df
    )
    assert collect_sorted_rows(
        localized_df, "country_code", "local_create_time", "business_date"
    ) == [
        ("IN", "2020-01-07 01:30:00", date(2020, 1, 7)),
        ("nal", "2020-01-06 20:00:00", date(2020, 1, 6)),
    ]


@pytest.mark.parametrize(
    "zones", [[("NG", "UTC")], [("nal", "UTC"), ("NAL", "UTC")], [("nal", None)]]
)
def test_invalid_time_zone_dimension_raises(spark, zones):
    zones_df = create_dataframe(spark, "country_code string, zone_name string", zones)
    with pytest.raises(WarehouseError):
        localize_orders(create_dataframe(spark, "wallet_orders", []), zones_df)


def test_extract_fields_supports_custom_fields_filter_and_app(spark):
    def make_log_record(app, locale):
        payload = {"common": {"locale": locale, "channel": "store"}, "events": []}
        return {"message": json.dumps({"type": app, "msg": json.dumps(payload)})}

    logs_df = create_dataframe(
        spark,
        "client_logs",
        [
            make_log_record("ride", "fr"),
            make_log_record("ride", "en"),
            make_log_record("wallet", "fr"),
        ],
    )
    fields = {"channel": "common.channel", "events": F.size("events")}
    result_df = extract_fields(
        logs_df, fields, where=F.col("common.locale") == "fr", app="ride"
    )
    assert collect_sorted_rows(result_df, *fields) == [("store", 0)]


def test_parse_outcome_reports_outermost_failure(spark, source):
    def make_wallet_message(payload):
        return json.dumps({"type": "wallet", "msg": json.dumps(payload)})

    # The malformed messages are synthetic test data.
    valid_event = {"event_value": "{}"}
    expected_outcomes = {
        "[]": "bad_envelope",
        make_wallet_message({"events": [valid_event]})[:-1]: "bad_envelope",
        make_wallet_message({"events": [valid_event]}) + ',"x":1': "bad_envelope",
        json.dumps(
            {"type": "wallet", "msg": json.dumps({"events": [valid_event]}) + ',"x":1'}
        ): "bad_payload",
        make_wallet_message(
            {"events": [{"event_value": '{},"x":1'}]}
        ): "bad_event_value",
        '{"type":"Wallet","msg":"{"}': "other_type",
        json.dumps({"type": "wallet", "msg": {"events": [valid_event]}}): "bad_payload",
        make_wallet_message([]): "bad_payload",
        make_wallet_message({"events": valid_event}): "no_events",
        make_wallet_message({"events": "many"}): "no_events",
        make_wallet_message(
            {"events": [valid_event, {"event_value": {}}]}
        ): "bad_event_value",
        make_wallet_message({"events": [valid_event, None]}): "bad_event_value",
        make_wallet_message({"events": [valid_event]}): "ok",
    }
    source.add(
        "client_logs",
        [{"message": message, "dt": "2020-01-07"} for message in expected_outcomes],
    )
    parsed_df = with_parse_outcome(read_raw(spark, source.dir, "client_logs"))
    assert (
        dict(collect_sorted_rows(parsed_df, "message", "outcome")) == expected_outcomes
    )
    assert_same_rows(
        client_log_validation(spark, source.dir),
        run_sql(get_reference_sql(client_log_validation), source.dir),
    )
