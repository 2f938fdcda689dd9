"""Streaming results match batch results regardless of arrival order, micro-batch size or restarts."""

import shutil
from random import Random

import pytest
from pyspark.errors import AnalysisException

from lakemart.errors import WarehouseError
from lakemart.sources.files import Folder
from lakemart.sources.raw import stream_raw
from lakemart.streaming.app_events import stream_client_events
from lakemart.streaming.changelogs import (
    build_change_feed_stream,
    stream_changelog_landing,
    stream_latest_state,
    stream_snapshot_upsert,
    build_upsert_stream,
)
from lakemart.streaming.commission import stream_platform_take
from lakemart.streaming.order_counts import stream_hourly_order_counts
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    make_change_record,
    collect_sorted_rows,
    run_sql,
    to_epoch_seconds,
    get_reference_sql,
)

INPUTS = {
    stream_changelog_landing: ["passenger_changes"],
    stream_latest_state: ["driver_changes"],
    stream_snapshot_upsert: ["wallet_changes"],
    stream_hourly_order_counts: ["wallet_changes"],
    stream_platform_take: ["ride_orders", "ride_payments"],
}


def add_input_batch(source, table_names, batch_index: int, num_batches: int) -> None:
    for table_name in table_names:
        rows = getattr(EdgeCaseTableGenerator(seed=3), table_name)()
        Random(0).shuffle(rows)
        source.add(table_name, rows[batch_index::num_batches])


def inject_commit_failure(patch, after_commit: bool) -> None:
    """Fail a micro-batch just before or just after its output is committed, so that Spark replays it."""
    for method_name in ("touch", "create_text"):

        def fail_commit(folder, *args, commit=getattr(Folder, method_name)):
            if after_commit:
                commit(folder, *args)
            raise InterruptedError

        patch.setattr(Folder, method_name, fail_commit)


def test_event_stream_restart_produces_no_duplicates(spark, source, warehouse):
    for batch_index in range(2):
        add_input_batch(source, ["client_logs"], batch_index, 2)
        stream_client_events(spark, source.dir, warehouse.root)
    events_df = stream_client_events(spark, source.dir, warehouse.root)
    assert_same_rows(
        events_df, run_sql(get_reference_sql(stream_client_events), source.dir)
    )


def test_change_feed_emits_deletes_and_ignores_stale_updates(spark, source, warehouse):
    def ingest_changes(*records):
        source.add("driver_changes", records)
        changelog_df = stream_raw(spark, source.dir, "driver_changes")
        return collect_sorted_rows(
            build_change_feed_stream(
                changelog_df, ["id"], ["city_id"], warehouse, "feed"
            ).catch_up(),
            "id",
        )

    assert ingest_changes(
        make_change_record(1, "2020-01-06 10:00"),
        make_change_record(2, "2020-01-06 10:00"),
    ) == [(1,), (2,)]
    assert ingest_changes(make_change_record(1, "2020-01-06 12:00", deleted=True)) == [
        (2,)
    ]
    assert ingest_changes(make_change_record(1, "2020-01-06 11:00", city_id=5)) == [
        (2,)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.path("feed/batch_id=1")), "id", "__deleted"
    ) == [(1, "true")]


def test_running_stream_processes_new_files_in_micro_batches(spark, source, warehouse):
    changelog_df = stream_raw(spark, source.dir, "driver_changes", batch_bytes=1)
    stream = build_upsert_stream(
        changelog_df, ["id"], ["city_id"], warehouse, "current"
    )
    query = stream.follow("0 seconds")
    try:
        source.add(
            "driver_changes", [make_change_record(1, "2020-01-06 12:00", city_id=2)]
        )
        source.add(
            "driver_changes",
            [
                make_change_record(1, "2020-01-06 10:00", city_id=1),
                make_change_record(2**40, "2020-01-06 10:00"),
            ],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(stream.read(), "id", "city_id") == [
        (1, 2),
        (2**40, None),
    ]


@pytest.mark.parametrize(
    "job", [*INPUTS, stream_client_events], ids=lambda job: job.__name__
)
def test_rejects_new_checkpoint_for_existing_table(
    spark, source, warehouse, tmp_path, job
):
    add_input_batch(source, INPUTS.get(job, ["client_logs"]), 0, 20)
    job(spark, source.dir, warehouse.root)
    restored_dir = tmp_path / "restored"
    shutil.copytree(
        warehouse.root.removeprefix("file:"),
        restored_dir,
        ignore=lambda *_: ["_checkpoints"],
    )
    with pytest.raises(WarehouseError, match="do not belong together"):
        job(spark, source.dir, str(restored_dir))


def test_out_of_range_payment_timestamps_are_dropped_without_failing_stream(
    spark, source, warehouse
):
    def make_fare(create_time, amount):
        return {
            "order_id": 1,
            "kind": "fare",
            "amount": amount,
            "create_time": create_time,
        }

    order_time = to_epoch_seconds("2020-01-06 23:59")
    source.add(
        "ride_orders", [{"order_id": 1, "create_time": order_time, "dt": "2020-01-07"}]
    )
    source.add(
        "ride_payments",
        [
            make_fare(create_time, 1)
            for create_time in (order_time * 1000, -5, -(2**63), 2**63 - 1)
        ],
    )
    assert (
        collect_sorted_rows(stream_platform_take(spark, source.dir, warehouse.root))
        == []
    )
    source.add("ride_payments", [make_fare(order_time + 120, 2)])
    assert collect_sorted_rows(
        stream_platform_take(spark, source.dir, warehouse.root), "order_id", "amount"
    ) == [(1, 2)]


def test_upsert_rewrites_only_affected_bucket_within_shard(spark, source, warehouse):
    def ingest_changes(*records):
        source.add("wallet_changes", records)
        return stream_snapshot_upsert(
            spark, source.dir, warehouse.root, bucket_width=10
        )

    before_df = ingest_changes(
        *(
            make_change_record(key, "2020-01-06 10:00", __table=shard)
            for key in range(0, 40, 5)
            for shard in "abc"
        )
    )
    after_df = ingest_changes(
        make_change_record(15, "2020-01-06 11:00", deleted=True, __table="b")
    )
    assert (before_df.count(), after_df.count()) == (24, 23)
    assert (
        len(before_df.inputFiles()),
        len(set(before_df.inputFiles()) & set(after_df.inputFiles())),
    ) == (12, 11)


def test_current_state_file_count_does_not_grow_with_batch_count(
    spark, source, warehouse
):
    for key in range(4):
        source.add("driver_changes", [make_change_record(key, "2020-01-06 10:00")])
    changelog_df = stream_raw(spark, source.dir, "driver_changes", batch_bytes=1)
    current_df = build_change_feed_stream(
        changelog_df, ["id"], ["city_id"], warehouse, "feed"
    ).catch_up()
    assert (current_df.count(), len(current_df.inputFiles())) == (4, 1)


def test_missing_input_raises_analysis_exception(spark, tmp_path):
    with pytest.raises(AnalysisException):
        stream_latest_state(spark, str(tmp_path))
