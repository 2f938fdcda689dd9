"""Incremental jobs match an uninterrupted run after a restart and reject missing or invalid inputs."""

import logging
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakemart.errors import DuplicateKeys, InputNotReady
from lakemart.periods import DAY, DayRange
from lakemart.plans.app_logs.extraction import client_log_validation
from lakemart.plans.dimensions.compaction import changelog_compaction
from lakemart.plans.dimensions.drivers import (
    advance_driver_snapshots,
    driver_snapshot_chain,
)
from lakemart.plans.dimensions.history import (
    DriverHistory,
    passenger_history_at,
    passenger_history_build,
)
from lakemart.plans.dimensions.passengers import (
    passenger_dimension_daily,
    passenger_hourly_full,
    passenger_snapshot_merge,
    passenger_snapshot_upsert,
)
from lakemart.plans.loans.marts import loan_detail_from_snapshot
from lakemart.plans.loans.nightly import LoanMart, loan_mart_nightly_run
from lakemart.plans.rides.activity import passenger_activity_monthly
from lakemart.plans.rides.driver_accounts import driver_repayment_daily
from lakemart.plans.rides.driver_balances import driver_balance_daily
from lakemart.plans.rides.finance import revenue_reaggregate
from lakemart.plans.rides.first_rides import passenger_first_rides, read_ride_history
from lakemart.plans.rides.nightly import RideMart, ride_mart_nightly_run
from lakemart.plans.rides.passenger_cube import (
    passenger_cube_backfill,
    passenger_cube_daily,
)
from lakemart.sources.files import Folder
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_DAY
from tests.odd_tables import EdgeCaseTableGenerator
from tests.sample_runs import RUN_DATE, RUN_DAYS, SAMPLE_TARIFF
from tests.support import (
    assert_same_rows,
    make_change_record,
    get_data_file_mtimes,
    create_dataframe,
    millis,
    collect_sorted_rows,
    run_sql,
    to_epoch_seconds,
    get_reference_sql,
)


@pytest.fixture
def odd(source):
    EdgeCaseTableGenerator(seed=4).write_to(source)
    return source


def test_cube_backfill_resumes_from_daily_runs(spark, odd, warehouse):
    for day in (RUN_DATE - DAY, RUN_DATE, RUN_DATE):
        passenger_cube_daily(spark, odd.dir, day, warehouse.root)
    daily_mtimes = get_data_file_mtimes(warehouse.root)
    resumed_df = passenger_cube_backfill(
        spark, odd.dir, RUN_DAYS, warehouse.root, resume=True
    )
    assert_same_rows(
        resumed_df, run_sql(get_reference_sql(passenger_cube_backfill), odd.dir)
    )
    assert daily_mtimes.items() < get_data_file_mtimes(warehouse.root).items()


def test_stored_first_rides_skip_processed_files_and_detect_source_changes(
    spark, source, warehouse
):
    def make_ride(order_id, passenger_id, created_date, load_date):
        defaults = {"city_id": 1001, "driver_id": 2, "country_code": "NG", "status": 5}
        return {
            "order_id": order_id,
            "passenger_id": passenger_id,
            "create_time": to_epoch_seconds(created_date),
            "dt": load_date,
            **defaults,
        }

    def get_new_and_returning_counts():
        cube_df = passenger_cube_daily(spark, source.dir, RUN_DATE, warehouse.root)
        return set(
            collect_sorted_rows(cube_df, "first_finished_users", "old_finished_users")
        )

    archive_file = source.add(
        "ride_orders",
        [make_ride(order_id, 1, "2019-07-01", "his") for order_id in range(100, 150)],
    )
    source.add("ride_orders", [make_ride(2, 2, "2020-01-04", "2020-01-04")])
    passenger_first_rides(spark, source.dir, date(2020, 1, 4), warehouse.root)
    source.add(
        "ride_orders",
        [
            make_ride(3, 3, "2020-01-05", "2020-01-05"),
            make_ride(4, 4, "2020-01-03", "2020-01-07"),
        ],
    )
    source.add(
        "ride_orders",
        [
            make_ride(10 + passenger_id, passenger_id, "2020-01-07", "2020-01-07")
            for passenger_id in range(5)
        ],
    )
    assert get_new_and_returning_counts() == {(1, 4)}
    source.add("ride_orders", [make_ride(5, 0, "2020-01-02", "2020-01-02")])
    assert read_ride_history(warehouse, source.dir, RUN_DATE).count() == 10
    assert get_new_and_returning_counts() == {(0, 5)}
    source.replace(archive_file, [])
    assert get_new_and_returning_counts() == {(1, 4)}


def test_snapshot_chain_resumes_after_last_done_day_and_rewrites_partial_day(
    spark, odd, warehouse
):
    initial_df = driver_snapshot_chain(
        spark, odd.dir, DayRange.parse("2019-12-24..2020-01-04"), warehouse.root
    )
    table = warehouse.table("dim_driver_chain", BY_COUNTRY_AND_DAY)
    initial_mtimes = get_data_file_mtimes(table.path)
    table.overwrite(
        initial_df.limit(1).withColumns(
            {"driver_id": F.lit(999).cast("bigint"), "dt": F.lit("2020-01-05")}
        )
    )

    resumed_df = driver_snapshot_chain(
        spark, odd.dir, DayRange.parse("2019-12-24..2020-01-07"), warehouse.root
    )
    assert_same_rows(
        resumed_df, run_sql(get_reference_sql(driver_snapshot_chain), odd.dir)
    )
    assert initial_mtimes.items() < get_data_file_mtimes(table.path).items()


def test_snapshot_chain_marks_days_done_in_order_including_empty_days(
    spark, warehouse, monkeypatch
):
    table = warehouse.table("chain", BY_COUNTRY_AND_DAY)
    days = DayRange.parse("2020-01-01..2020-01-05")
    marked_periods = []
    original_mark_done = table.mark_done

    def mark_done_spy(partitions):
        partitions = list(partitions)
        marked_periods.extend(map(table.period_of, partitions))
        original_mark_done(partitions)

    monkeypatch.setattr(table, "mark_done", mark_done_spy)
    changelog_df = create_dataframe(
        spark,
        "driver_changes",
        [
            make_change_record(1, "2020-01-03 23:00"),
            make_change_record(2, "2020-01-05 23:00"),
        ],
    )
    advance_driver_snapshots(changelog_df, table, days, days_per_step=2)
    assert marked_periods == days.labels
    assert collect_sorted_rows(table.read(), "driver_id", "dt") == [
        (1, "2020-01-04"),
        (1, "2020-01-05"),
    ]


def test_late_and_corrected_records_are_visible_after_compaction(
    spark, source, warehouse
):
    def get_passenger_ids():
        return [
            key
            for (key,) in collect_sorted_rows(
                passenger_hourly_full(spark, source.dir, RUN_DATE, 1, warehouse.root),
                "id",
            )
        ]

    first_file = source.add(
        "passenger_changes",
        [
            make_change_record(1, "2020-01-05 10:00"),
            make_change_record(2, "2020-01-05 10:00"),
        ],
    )
    changelog_compaction(spark, source.dir, date(2020, 1, 5), warehouse.root)
    source.add(
        "passenger_changes",
        [
            make_change_record(1, "2020-01-05 11:00", deleted=True),
            make_change_record(3, "2020-01-05 11:00"),
        ],
    )
    assert get_passenger_ids() == [2, 3]
    changelog_compaction(spark, source.dir, date(2020, 1, 6), warehouse.root)
    assert get_passenger_ids() == [2, 3]
    source.replace(first_file, [make_change_record(4, "2020-01-05 10:00")])
    assert get_passenger_ids() == [3, 4]


def test_snapshot_chain_picks_up_changes_arriving_after_early_run(
    spark, source, warehouse
):
    source.add("driver_changes", [make_change_record(1, "2020-01-05 10:00")])
    driver_snapshot_chain(
        spark, source.dir, DayRange.parse("2020-01-04..2020-01-06"), warehouse.root
    )
    table = warehouse.table("dim_driver_chain", BY_COUNTRY_AND_DAY)
    assert table.done_partitions() == ["country_code=nal/dt=2020-01-04"]
    source.add("driver_changes", [make_change_record(2, "2020-01-06 10:00")])
    days = DayRange.parse("2020-01-04..2020-01-07")
    resumed_df = driver_snapshot_chain(spark, source.dir, days, warehouse.root)
    assert_same_rows(resumed_df, driver_snapshot_chain(spark, source.dir, days))


def test_single_month_can_be_reloaded_independently(spark, odd, warehouse):
    passenger_activity_monthly(spark, odd.dir, warehouse_dir=warehouse.root)
    january_df = passenger_activity_monthly(spark, odd.dir, RUN_DATE, warehouse.root)
    expected_sql = f"FROM ({get_reference_sql(passenger_activity_monthly)}) WHERE order_month = '2020-01'"
    assert_same_rows(january_df, run_sql(expected_sql, odd.dir))
    assert (
        len(
            warehouse.table(
                "app_passenger_activity_monthly", ["order_month"]
            ).done_partitions()
        )
        == 2
    )


def test_late_record_splits_scd2_version_after_interrupted_merge(
    spark, warehouse, monkeypatch
):
    history = DriverHistory(spark, warehouse.root)
    t1, t2, t3 = (f"2020-01-05 0{hour}:00" for hour in (1, 2, 3))
    initial_records = [
        make_change_record(1, t1, city_id=7),
        make_change_record(1, t3, city_id=7),
        make_change_record(2, t1, city_id=9),
    ]
    history.merge(create_dataframe(spark, "driver_changes", initial_records))
    late_df = create_dataframe(
        spark,
        "driver_changes",
        [make_change_record(1, t2, landed="2020-01-07 00:00", city_id=8)],
    )

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_commit)
        history.merge(late_df)
    assert collect_sorted_rows(history.read(), "driver_id", "valid_to", "city_id") == [
        (1, None, 7),
        (2, None, 9),
    ]

    for _ in range(2):
        history.merge(late_df)
        assert collect_sorted_rows(
            history.read(), "driver_id", "valid_from", "valid_to", "city_id"
        ) == [
            (1, millis(t1), millis(t2), 7),
            (1, millis(t2), millis(t3), 8),
            (1, millis(t3), None, 7),
            (2, millis(t1), None, 9),
        ]


def test_history_merge_does_not_rewrite_versions_closed_before_the_change(
    spark, warehouse
):
    history = DriverHistory(spark, warehouse.root)
    history.merge(
        create_dataframe(
            spark,
            "driver_changes",
            [
                make_change_record(1, f"2020-01-0{day}", city_id=day)
                for day in range(1, 8)
            ],
        )
    )
    initial_files = set(history.read().inputFiles())
    history.merge(
        create_dataframe(
            spark,
            "driver_changes",
            [make_change_record(1, "2020-01-06 12:00", city_id=9)],
        )
    )
    assert (
        len(initial_files),
        len(initial_files & set(history.read().inputFiles())),
    ) == (7, 4)
    assert [
        city_id
        for _, city_id in collect_sorted_rows(history.read(), "valid_from", "city_id")
    ] == [1, 2, 3, 4, 5, 6, 9, 7]


def test_point_in_time_query_reads_stored_history(spark, source, warehouse):
    source.add("passenger_changes", [make_change_record(1, "2020-01-01 10:00")])
    passenger_history_build(spark, source.dir, warehouse.root)
    source.add("passenger_changes", [make_change_record(2, "2020-01-01 10:00")])
    assert collect_sorted_rows(
        passenger_history_at(spark, source.dir, [None], warehouse.root), "passenger_id"
    ) == [(1,)]


def test_driver_arrears_carry_forward_between_runs(spark, odd, warehouse):
    for days in ("2019-12-25..2020-01-05", "2020-01-03..2020-01-07"):
        driver_repayment_daily(
            spark, odd.dir, DayRange.parse(days), SAMPLE_TARIFF, warehouse.root
        )
    expected = run_sql(get_reference_sql(driver_repayment_daily), odd.dir)
    assert_same_rows(
        warehouse.table("app_driver_repayment", BY_DAY)
        .read()
        .select(*expected.column_names),
        expected,
    )
    with pytest.raises(InputNotReady, match="2020-01-08"):
        driver_repayment_daily(
            spark, odd.dir, DayRange.parse("2020-01-09"), SAMPLE_TARIFF, warehouse.root
        )


def test_arrears_correction_propagates_to_later_days(spark, source, warehouse):
    def run_job(days):
        driver_repayment_daily(
            spark, source.dir, DayRange.parse(days), SAMPLE_TARIFF, warehouse.root
        )

    source.add("driver_changes", [make_change_record(7, "2020-01-01", is_bind=1)])
    run_job("2020-01-01..2020-01-03")
    fare = {
        "order_id": 1,
        "driver_id": 7,
        "kind": "fare",
        "amount": 5000,
        "create_time": to_epoch_seconds("2020-01-02"),
    }
    source.add("ride_payments", [fare])
    run_job("2020-01-02")
    stored_df = warehouse.table("app_driver_repayment", BY_DAY).read_done(
        DayRange.parse("2020-01-01..2020-01-03")
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(stored_df, "dt", "opening_arrears", "arrears")
    ] == [(0, 300), (300, 0), (0, 300)]


def test_late_arriving_repayment_restates_balances_from_pay_date(
    spark, source, warehouse
):
    source.add(
        "driver_tariffs",
        [{"id": 1, "driver_id": 7, "valid_from": date(2019, 1, 1), "daily_fee": 10}],
    )
    driver_balance_daily(
        spark, source.dir, DayRange.parse("2020-01-04..2020-01-06"), warehouse.root
    )
    late_repayment = {
        "id": 1,
        "driver_id": 7,
        "amount": 15,
        "pay_date": date(2020, 1, 5),
        "dt": "2020-01-07",
    }
    source.add("driver_repayments", [late_repayment])
    driver_balance_daily(spark, source.dir, DayRange.single(RUN_DATE), warehouse.root)
    stored_df = warehouse.table("app_driver_balance", BY_DAY).read_done(
        DayRange.ending(RUN_DATE, 4)
    )
    assert [
        balance for _, balance in collect_sorted_rows(stored_df, "dt", "balance")
    ] == [10, 5, 15, 25]


def test_weekly_and_monthly_rollups_use_stored_summary(spark, source, warehouse):
    def make_order(order_id, day):
        return {"order_id": order_id, "create_time": to_epoch_seconds(f"{day} 12:00")}

    source.add("ride_orders", [make_order(1, "2020-01-06")])
    revenue_reaggregate(spark, source.dir, warehouse_dir=warehouse.root)
    source.add(
        "ride_orders", [make_order(2, "2020-01-06"), make_order(3, "2020-01-07")]
    )
    report_df = revenue_reaggregate(
        spark, source.dir, DayRange.parse("2020-01-07"), warehouse.root
    )
    assert collect_sorted_rows(report_df, "grain", "order_cnt") == [
        ("month", 2),
        ("week", 2),
    ]


def test_ride_mart_loads_only_pending_stale_or_cleared_partitions(
    spark, source, warehouse
):
    def make_order(order_id, day, driver_id):
        return {
            "order_id": order_id,
            "driver_id": driver_id,
            "passenger_id": 5,
            "create_time": to_epoch_seconds(f"{day} 12:00"),
        }

    def run_and_get_status():
        status_df = ride_mart_nightly_run(spark, source.dir, days, warehouse.root)
        return collect_sorted_rows(
            status_df.filter("table_name IN ('orders', 'summary')")
        )

    monday, tuesday = "2020-01-06", "2020-01-07"
    days = DayRange.parse(f"{monday}..{tuesday}")
    source.add(
        "passenger_changes",
        [make_change_record(5, f"{monday} 10:00"), make_change_record(6, "2020-01-08")],
    )
    source.add("ride_orders", [make_order(1, monday, 4), make_order(2, monday, 0)])
    mart = RideMart(spark, source.dir, warehouse.root)
    empty_day_status = [("orders", tuesday, 0, 0), ("summary", tuesday, 0, 0)]
    assert run_and_get_status() == sorted(
        [("orders", monday, 2, 0), ("summary", monday, 1, 0), *empty_day_status]
    )
    assert not any(table.done_partitions() for table in mart.tables.values())

    source.add(
        "driver_changes",
        [make_change_record(4, f"{monday} 10:00"), make_change_record(6, "2020-01-08")],
    )
    mart.run(DayRange.parse(monday), through="orders")
    monday_mtimes = get_data_file_mtimes(
        warehouse.path(f"ride_mart_orders/dt={monday}")
    )
    assert run_and_get_status() == sorted(
        [("orders", monday, 2, 1), ("summary", monday, 1, 1), *empty_day_status]
    )
    assert monday_mtimes.items() < get_data_file_mtimes(warehouse.root).items()

    driver_mtimes = get_data_file_mtimes(mart.tables["drivers"].path)
    source.add("ride_orders", [make_order(3, monday, 4)])
    assert run_and_get_status() == sorted(
        [("orders", monday, 3, 2), ("summary", monday, 1, 2), *empty_day_status]
    )
    order_mtimes = get_data_file_mtimes(mart.tables["orders"].path)
    mart.clear(DayRange.parse(monday), starting_at="orders")
    mart.run(days)
    assert (
        get_data_file_mtimes(mart.tables["drivers"].path) == driver_mtimes
        and get_data_file_mtimes(mart.tables["orders"].path) != order_mtimes
    )


def make_loan(order_id: str, **overrides) -> dict:
    funded_defaults = {
        "business": "phone",
        "order_status": 81,
        "loan_amount": 10,
        "create_time": datetime(2020, 1, 2),
    }
    return {"order_id": order_id, "borrower_id": 1, **funded_defaults, **overrides}


def test_loan_mart_skips_done_tables_unless_rerun(spark, source, warehouse):
    def run_and_get_status(**options):
        status_df = loan_mart_nightly_run(
            spark, source.dir, RUN_DATE, warehouse.root, **options
        )
        return {
            row.table_name: (row.row_count, row.funded_amount)
            for row in status_df.collect()
        }

    source.add(
        "loan_orders",
        [make_loan("a"), make_loan("b"), make_loan("c", business="vehicle")],
    )
    LoanMart(spark, source.dir, warehouse.root).run(RUN_DATE, through="detail")
    source.add("loan_orders", [make_loan("d", terms=3)])
    assert run_and_get_status() == {
        "raw": (3, 30),
        "detail": (2, 20),
        "mart": (1, 20),
        "report": (1, 20),
    }
    assert run_and_get_status(rerun=True) == {
        "raw": (4, 40),
        "detail": (3, 30),
        "mart": (2, 30),
        "report": (1, 30),
    }


def test_loan_mart_rejects_duplicate_orders_before_writing_detail(
    spark, source, warehouse
):
    source.add("loan_orders", [make_loan("a"), make_loan("a")])
    mart = LoanMart(spark, source.dir, warehouse.root)
    with pytest.raises(DuplicateKeys):
        mart.run(RUN_DATE)
    assert mart.tables["detail"].partitions() == []


def test_loan_mart_skips_tables_downstream_of_empty_table(spark, source, warehouse):
    source.add("loan_orders", [make_loan("a", business="vehicle")])
    mart = LoanMart(spark, source.dir, warehouse.root)
    mart.run(RUN_DATE)
    assert [name for name, table in mart.tables.items() if table.done_partitions()] == [
        "raw"
    ]
    assert mart.tables["mart"].partitions() == []


def test_orders_with_null_create_time_are_dropped_with_warning(spark, source, caplog):
    source.add("loan_orders", [make_loan("a"), make_loan("b", create_time=None)])
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_rows(
            loan_detail_from_snapshot(spark, source.dir), "order_id"
        ) == [("a",)]
    assert "1 phone orders have no creation time" in caplog.text


@pytest.mark.parametrize("job", [passenger_snapshot_merge, passenger_snapshot_upsert])
def test_snapshot_requires_previous_day_and_is_marked_done_only_after_changes_land(
    spark, source, warehouse, job
):
    def run_and_count_success_markers():
        job(spark, source.dir, RUN_DATE, warehouse.root)
        return len(Folder(spark, warehouse.root).glob("*/*/*/_SUCCESS"))

    source.add("passenger_snapshots", [{"passenger_id": 1, "dt": "2020-01-05"}])
    source.add("passenger_changes", [make_change_record(2, "2020-01-07 22:59")])
    with pytest.raises(InputNotReady):
        run_and_count_success_markers()
    source.add("passenger_snapshots", [{"passenger_id": 1, "dt": "2020-01-06"}])
    assert run_and_count_success_markers() == 0
    source.add("passenger_changes", [make_change_record(2, "2020-01-07 23:00")])
    assert run_and_count_success_markers() == 1


def test_passenger_dimension_rejects_only_days_with_duplicate_keys(
    spark, source, warehouse
):
    source.add("passenger_changes", [make_change_record(1, "2020-01-05 10:00")])
    source.add(
        "passenger_snapshots",
        [
            {"passenger_id": 1, "city_id": city_id, "dt": "2020-01-06"}
            for city_id in (1, 2)
        ],
    )
    with pytest.raises(DuplicateKeys, match="more than once on 2020-01-06"):
        passenger_dimension_daily(
            spark, source.dir, DayRange.ending(RUN_DATE, 3), warehouse.root
        )
    table = warehouse.table("dim_passenger", BY_COUNTRY_AND_DAY)
    assert (
        table.partitions()
        == table.done_partitions()
        == [f"country_code=nal/dt=2020-01-0{day}" for day in (5, 7)]
    )


def test_rerun_does_not_duplicate_quarantined_messages(spark, source, warehouse):
    # The malformed messages are synthetic test data.
    malformed_messages = {
        '{"type":"wallet"': "bad_envelope",
        '{"type":"wallet","msg":"{"}': "bad_payload",
    }
    log_metadata = {
        "log_time": "2020-01-07T04:00:00.000Z",
        "dt": "2020-01-07",
        "hour": "04",
    }
    source.add(
        "client_logs",
        [
            {**log_metadata, "message": message}
            for message in [*malformed_messages, '{"type":"ride"}']
        ],
    )
    for _ in range(2):
        client_log_validation(spark, source.dir, warehouse_dir=warehouse.root)
    quarantine_df = warehouse.table("ods_client_log_quarantine", BY_DAY).read()
    assert collect_sorted_rows(quarantine_df, "message", "outcome", *log_metadata) == [
        (*pair, *log_metadata.values()) for pair in malformed_messages.items()
    ]
