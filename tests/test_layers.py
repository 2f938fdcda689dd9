"""Tests that jobs reading materialized layers match direct computation and never use stale or partial data."""

import json
import logging
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from lakemart.errors import InputNotReady
from lakemart.operators.sequences import BUCKET_MS, count_funnel_steps_reached
from lakemart.periods import DayRange
from lakemart.plans.app_logs.extraction import EVENT_DETAIL_TABLE, client_event_detail
from lakemart.plans.app_logs.funnel import client_checkout_funnel
from lakemart.plans.dimensions.cutover import passenger_snapshot_cutover
from lakemart.plans.loans.marts import LOAN_DETAIL_TABLE
from lakemart.plans.loans.operations import loan_operations_report
from lakemart.plans.rides.finance import compute_online_revenue, online_revenue_daily
from lakemart.plans.rides.orders import (
    ride_driver_state_at_order,
    ride_order_detail,
    ride_order_lifecycle,
)
from lakemart.plans.rides.summary import ride_order_summary, get_summary_table
from lakemart.plans.rides.supply import SupplyMart, driver_supply_from_source
from tests.odd_tables import EdgeCaseTableGenerator
from tests.sample_runs import RUN_DATE
from tests.support import (
    Source,
    assert_same_rows,
    make_change_record,
    get_data_file_mtimes,
    collect_sorted_rows,
    run_sql,
    to_epoch_seconds,
)

MON, TUE = "2020-01-06", "2020-01-07"


def test_funnel_steps_across_buckets_match_sequential_scan(spark):
    rng = Random(1)
    events = [
        (rng.randrange(150), rng.randrange(9) * BUCKET_MS // 3, rng.randrange(5))
        for _ in range(1500)
    ]
    expected = {}
    for key, _, step in sorted(events):
        expected[key] = expected.get(key, 0) + (step == expected.get(key, 0) + 1)
    events_df = spark.createDataFrame(events, "key int, time bigint, kind int")
    actual_df = count_funnel_steps_reached(
        events_df, ["key"], "time", [F.col("kind") == step for step in (1, 2, 3, 4)]
    )
    assert dict(collect_sorted_rows(actual_df)) == expected and set(
        expected.values()
    ) == {0, 1, 2, 3, 4}


def test_funnel_reprocesses_only_changed_partitions(spark, source, warehouse):
    def make_log_record(dt, version, **event_times):
        events = [
            {"event_name": name, "event_time": str(ts)}
            for name, ts in event_times.items()
        ]
        payload = {
            "common": {"device_id": "made-up", "app_version": version},
            "events": events,
        }
        return {
            "message": json.dumps({"type": "wallet", "msg": json.dumps(payload)}),
            "dt": dt,
            "hour": "10",
        }

    source.add(
        "client_logs",
        [
            make_log_record(MON, "1", checkout_open=1, service_tap=2),
            make_log_record(TUE, "1", service_tap=5),
        ],
    )
    client_event_detail(spark, source.dir, warehouse_dir=warehouse.root)
    monday_mtimes = get_data_file_mtimes(
        warehouse.path(f"{EVENT_DETAIL_TABLE}/country_code=nal/dt={MON}")
    )
    source.add(
        "client_logs", [make_log_record(TUE, "2", checkout_open=5, checkout_done=9)]
    )
    assert collect_sorted_rows(
        client_checkout_funnel(spark, source.dir, warehouse_dir=warehouse.root)
    ) == [
        (MON, None, 1, 1, 1, 0, 0, 0),
        (MON, "1", 0, 1, 1, 0, 0, 0),
        (TUE, None, 1, 1, 1, 1, 0, 0),
        (TUE, "1", 0, 1, 1, 0, 0, 0),
        (TUE, "2", 0, 1, 0, 0, 0, 0),
    ]
    assert (
        monday_mtimes
        and monday_mtimes.items() < get_data_file_mtimes(warehouse.root).items()
    )


def test_loan_report_reuses_fresh_tables_and_reloads_stale_tables(
    spark, source, warehouse
):
    def get_grand_total():
        report_df = loan_operations_report(spark, source.dir, RUN_DATE, warehouse.root)
        total_df = report_df.filter("month_entry = 'TOTAL' AND terms = -10000")
        return collect_sorted_rows(
            total_df, "applicants", "contract_cnt", "overdue_principal", "cpd_rate"
        )

    loan = {
        "business": "phone",
        "borrower_id": 1,
        "terms": 3,
        "order_status": 81,
        "create_time": datetime(2019, 11, 2),
    }
    source.add("loan_orders", [{"order_id": "a", **loan}, {"order_id": "b", **loan}])
    assert get_grand_total() == [(1, 2, 0, None)]
    detail_mtimes = get_data_file_mtimes(warehouse.path(LOAN_DETAIL_TABLE))
    overdue = {
        "order_id": "a",
        "repayment_time": date(2019, 12, 2),
        "due_capital_amount": 40,
        "status": 2,
    }
    source.add(
        "loan_repayments", [overdue, overdue, {**overdue, "order_id": "b", "status": 3}]
    )
    assert get_grand_total() == [(1, 2, 80, 0.5)]
    assert get_data_file_mtimes(warehouse.path(LOAN_DETAIL_TABLE)) == detail_mtimes


def test_summary_rejects_missing_or_stale_detail_partition(spark, source, warehouse):
    days = DayRange.single(RUN_DATE)
    for order_id in (1, 2):
        source.add(
            "ride_orders",
            [{"order_id": order_id, "create_time": to_epoch_seconds(TUE), "dt": TUE}],
        )
        with pytest.raises(InputNotReady, match=TUE):
            ride_order_summary(spark, source.dir, days, warehouse.root)
        ride_order_detail(spark, source.dir, days, warehouse.root)
        assert (
            ride_order_summary(spark, source.dir, days, warehouse.root).count()
            == order_id
        )


def test_materialized_summary_matches_lifecycle_and_online_revenue_jobs(
    spark, source, warehouse, tmp_path
):
    EdgeCaseTableGenerator(seed=2).write_to(source)
    ride_order_detail(spark, source.dir, warehouse_dir=warehouse.root)
    ride_order_summary(spark, source.dir, warehouse_dir=warehouse.root)
    summary_df = get_summary_table(warehouse).rows()
    on_time_source = Source(tmp_path / "punctual")
    on_time_orders_sql = "FROM ride_orders WHERE make_timestamp((create_time + 3600) * 1000000)::DATE::VARCHAR = dt"
    on_time_source.add("ride_orders", run_sql(on_time_orders_sql, source.dir))
    lifecycle_df = ride_order_lifecycle(spark, on_time_source.dir)
    assert_same_rows(summary_df.select(*lifecycle_df.columns), lifecycle_df)
    assert_same_rows(
        compute_online_revenue(summary_df),
        online_revenue_daily(spark, on_time_source.dir),
    )


def test_driver_states_for_date_range_match_full_run(spark, source):
    EdgeCaseTableGenerator(seed=2).write_to(source)
    is_on_run_date = F.col("create_time").between(
        to_epoch_seconds(f"{MON} 23:00"), to_epoch_seconds(f"{TUE} 22:59:59")
    )
    expected_df = ride_driver_state_at_order(spark, source.dir).filter(is_on_run_date)
    assert_same_rows(
        ride_driver_state_at_order(spark, source.dir, DayRange.single(RUN_DATE)),
        expected_df,
    )


def test_cutover_resumes_incrementally_and_skips_days_with_incomplete_changes(
    spark, source, warehouse, caplog
):
    def run_cutover():
        snapshots_df = passenger_snapshot_cutover(
            spark, source.dir, date(2020, 1, 5), RUN_DATE, warehouse.root
        )
        return collect_sorted_rows(
            snapshots_df, "dt", "passenger_id", "city_id", "language"
        )

    seed_file = source.add(
        "passenger_snapshots",
        [{"passenger_id": 1, "city_id": 7, "dt": "2020-01-05"}] * 2,
    )
    source.add(
        "passenger_changes",
        [
            make_change_record(1, f"{MON} 10:00", language="fr"),
            make_change_record(1, f"{MON} 23:00", city_id=8),
        ],
    )
    with caplog.at_level(logging.WARNING):
        assert run_cutover() == [(MON, 1, 7, "fr")]
    assert f"{TUE} is refused" in caplog.text

    first_run_mtimes = get_data_file_mtimes(warehouse.root)
    source.replace(seed_file, [])
    source.add(
        "passenger_changes",
        [make_change_record(2, f"{TUE} 22:00"), make_change_record(3, f"{TUE} 23:00")],
    )
    assert run_cutover() == [(MON, 1, 7, "fr"), (TUE, 1, 8, "fr"), (TUE, 2, None, None)]
    assert first_run_mtimes.items() < get_data_file_mtimes(warehouse.root).items()


def test_supply_mart_is_recomputed_after_late_or_corrected_deliveries(
    spark, warehouse, tmp_path
):
    def run_supply_job(*deliveries):
        mart_df = driver_supply_from_source(
            spark, [delivery.dir for delivery in deliveries], days, warehouse.root
        )
        return collect_sorted_rows(mart_df, "dt", "city_id", "driver_cnt", "gmv")

    days = DayRange.ending(RUN_DATE, 3)
    first_delivery = Source(tmp_path / "first")
    late_delivery = Source(tmp_path / "late")
    order = {
        "order_id": 1,
        "driver_id": 4,
        "create_time": to_epoch_seconds(f"{TUE} 09:00"),
        "price": Decimal(30),
        "dt": TUE,
    }
    first_delivery.add(
        "driver_changes", [make_change_record(4, "2020-01-05 10:00", city_id=1)]
    )
    first_delivery.add("ride_orders", [{**order, "status": 3}])
    assert run_supply_job(first_delivery) == [
        ("2020-01-05", 1, 1, 0),
        (MON, 1, 1, 0),
        (TUE, 1, 1, 0),
    ]

    city_change_file = late_delivery.add(
        "driver_changes",
        [make_change_record(4, f"{MON} 10:00", landed="2020-01-08 10:00", city_id=2)],
    )
    late_delivery.add("ride_orders", [{**order, "status": 5}])
    interrupted_run = SupplyMart(spark, warehouse.root)
    interrupted_run.ingest(late_delivery.dir)
    assert (
        interrupted_run.dimension.done_partitions()
        == interrupted_run.mart.done_partitions()
        == ["dt=2020-01-05"]
    )
    assert run_supply_job() == [
        ("2020-01-05", 1, 1, 0),
        (MON, 2, 1, 0),
        (TUE, 2, 1, 30),
    ]
    late_delivery.replace(city_change_file, [])
    assert run_supply_job(late_delivery) == [
        ("2020-01-05", 1, 1, 0),
        (MON, 1, 1, 0),
        (TUE, 1, 1, 30),
    ]
