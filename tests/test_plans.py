"""Tests for the physical plan properties that determine job performance at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lakemart.jobs import JOBS
from lakemart.operators.changelog import states_by_day
from lakemart.operators.cubes import distinct_cube
from lakemart.periods import DayRange
from lakemart.plans.dimensions.drivers import driver_daily_increment
from lakemart.plans.rides.fraud import FraudRules, ride_fraud_suspects
from lakemart.plans.rides.orders import build_order_detail, build_order_summary
from lakemart.plans.rides.passenger_cube import passenger_cube
from lakemart.sources.raw import read_raw
from tests.sample_runs import RUN_DAYS
from tests.support import (
    make_change_record,
    create_dataframe,
    get_executed_plan,
    collect_sorted_rows,
    to_epoch_seconds,
    setting,
)


def test_daily_increment_prunes_to_24_hourly_partitions(spark, tmp_path):
    table_dir = tmp_path / "driver_changes.parquet"
    records = [
        make_change_record(1, "2020-01-06 23:00"),
        make_change_record(2, "2020-01-07 04:00"),
        make_change_record(3, "2020-01-07 22:59"),
    ]
    create_dataframe(spark, "driver_changes", records).write.partitionBy(
        "dt", "hour"
    ).parquet(str(table_dir))
    for pruned_partition in ("dt=2020-01-06/hour=22", "dt=2020-01-07/hour=23"):
        (table_dir / pruned_partition).mkdir()
        # Deliberately corrupt file: the job fails if this partition is not pruned.
        (table_dir / pruned_partition / "part-0.parquet").write_text(
            "not a Parquet file"
        )
    increment_df = driver_daily_increment(
        spark, str(tmp_path), DayRange.parse("2020-01-07")
    )
    assert collect_sorted_rows(increment_df, "id") == [(1,), (2,), (3,)]


def test_states_by_day_uses_one_scan_and_two_shuffles(spark, source):
    plan = get_executed_plan(
        states_by_day(
            read_raw(spark, source.dir, "driver_changes"), ["id"], ["city_id"], RUN_DAYS
        )
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 2)
    assert "partial_max_by" in plan and "login_time" not in plan


def test_cube_does_not_shuffle_passengers_per_grouping_set(spark, source):
    orders_df, snapshots_df = (
        read_raw(spark, source.dir, name)
        for name in ("ride_orders", "passenger_snapshots")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        shuffles = re.findall(
            r"Exchange hashpartitioning.*",
            get_executed_plan(passenger_cube(orders_df, snapshots_df, RUN_DAYS)),
        )
    cube_shuffles = [shuffle for shuffle in shuffles if "all_city_id" in shuffle]
    assert len(cube_shuffles) == 1 and "passenger_id" not in cube_shuffles[0]


def add_one_ride_per_passenger(spark, source, passengers):
    dimensions = {
        "country_code": "NG",
        "city_id": 1001,
        "product_id": 1,
        "driver_serv_type": 1,
        "dt": "2020-01-06",
    }
    template_df = create_dataframe(
        spark,
        "ride_orders",
        [
            {
                "driver_id": 7,
                "status": 5,
                "create_time": to_epoch_seconds("2020-01-06"),
                **dimensions,
            }
        ],
    )
    rides_df = template_df.withColumn(
        "order_id", F.explode(F.sequence(F.lit(1), F.lit(passengers).cast("bigint")))
    )
    source.add(
        "ride_orders", rides_df.withColumn("passenger_id", F.col("order_id")).toArrow()
    )


def get_max_cube_pairs_per_task(spark, source, job_name):
    """Return the number of (passenger, cube cell) pairs in the largest task of a cube job."""
    cube_patch = patch(
        "lakemart.plans.rides.passenger_cube.distinct_cube", wraps=distinct_cube
    )
    with cube_patch as cube_spy, setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        JOBS[job_name](spark, source.dir, DayRange.parse("2020-01-06..2020-01-07"))
        input_df, grouping_sets, _ = cube_spy.call_args.args
        partition_ids = input_df.withColumn("task", F.spark_partition_id()).toArrow()[
            "task"
        ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) * len(
        grouping_sets
    )


def test_cube_task_size_is_bounded_on_large_input(spark, source):
    add_one_ride_per_passenger(spark, source, passengers=400_000)
    assert (
        get_max_cube_pairs_per_task(spark, source, "passenger_cube_backfill") < 300_000
    )


def test_fraud_cube_task_size_is_bounded_on_large_input(spark, source):
    add_one_ride_per_passenger(spark, source, passengers=400_000)
    assert (
        get_max_cube_pairs_per_task(spark, source, "passenger_cube_with_fraud")
        < 300_000
    )


def test_fraud_join_task_size_is_bounded_with_too_few_shuffle_partitions(spark, source):
    add_one_ride_per_passenger(spark, source, passengers=400_000)
    template_df = create_dataframe(
        spark, "ride_payments", [{"kind": "reward", "amount": 100}]
    )
    rewards_df = template_df.withColumn(
        "order_id", F.explode(F.sequence(F.lit(1), F.lit(400_000).cast("bigint")))
    )
    source.add("ride_payments", rewards_df.toArrow())
    single_shuffle_partition = setting(spark, "spark.sql.shuffle.partitions", "1")
    with single_shuffle_partition, setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        suspects_df = ride_fraud_suspects(
            spark, source.dir, rules=FraudRules(signs_needed=1)
        )
        partition_ids = suspects_df.select(
            F.spark_partition_id().alias("task")
        ).toArrow()["task"]
    orders_per_task = partition_ids.value_counts().field("counts").to_pylist()
    assert sum(orders_per_task) == 400_000
    assert max(orders_per_task) < 250_000


@pytest.mark.parametrize(
    ("name", "levels"),
    [
        ("client_log_field_extract", 2),
        ("client_sessions", 2),
        ("client_event_properties", 3),
    ],
)
def test_each_json_nesting_level_is_parsed_once(spark, source, name, levels):
    assert (
        get_executed_plan(JOBS[name](spark, source.dir)).count("from_json(") == levels
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, source):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(JOBS["salesperson_ranking"](spark, source.dir)),
    )


def get_plan_without_auto_broadcast(spark, build_df):
    """Return the physical plan with automatic broadcast joins disabled, to simulate large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        return get_executed_plan(build_df())


def test_order_detail_has_no_redundant_scans_or_shuffles(spark, data_dir):
    table_names = ("ride_orders", "passenger_snapshots", "ride_payments")
    plan = get_plan_without_auto_broadcast(
        spark,
        lambda: build_order_detail(
            *(read_raw(spark, f"{data_dir}/sf0.001", name) for name in table_names)
        ),
    )
    assert (plan.count("FileScan"), plan.count("Exchange hashpartitioning")) == (5, 5)


def test_order_summary_uses_sort_aggregate_only_for_ratings(spark, source):
    orders_df, events_df = (
        read_raw(spark, source.dir, name) for name in ("ride_orders", "ride_events")
    )
    sort_aggregates = re.findall(
        r"SortAggregate.*",
        get_plan_without_auto_broadcast(
            spark, lambda: build_order_summary(orders_df, events_df)
        ),
    )
    assert sort_aggregates and not any("sum(" in node for node in sort_aggregates)


def test_event_properties_shuffle_digest_instead_of_full_message(spark, source):
    shuffles = re.findall(
        r"Exchange .*",
        get_executed_plan(JOBS["client_event_properties"](spark, source.dir)),
    )
    assert any("digest" in shuffle for shuffle in shuffles) and not any(
        "message" in shuffle for shuffle in shuffles
    )
