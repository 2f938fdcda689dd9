"""Tests for deriving current state, increments, snapshots and history from a change log."""

from datetime import date, datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from lakemart.operators.changelog import (
    changes_by_day,
    current_state,
    get_latest_records,
    drop_deletes,
    states_by_day,
)
from lakemart.operators.history import (
    split_by_day,
    build_timeline,
    is_valid_at,
    build_history,
    drop_unchanged,
)
from lakemart.operators.snapshots import (
    merge_snapshot,
    merge_snapshot_chain,
    diff_snapshots,
    upsert_snapshot,
)
from lakemart.periods import DayRange, Zone, epoch_millis
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import (
    assert_same_rows,
    make_change_record,
    create_dataframe,
    millis,
    collect_sorted_rows,
)

NOON = "2020-01-06 12:00"
KEY, CITY = ["id"], ["city_id"]


@pytest.fixture
def log(spark):
    return lambda *records: create_dataframe(spark, "driver_changes", records)


def test_timestamp_ties_resolve_to_latest_file_then_highest_position(log):
    changelog_df = log(
        make_change_record(1, NOON, pos=9, city_id=1),
        make_change_record(1, NOON, pos=10, city_id=2),
        make_change_record(2, NOON, pos=2**64 - 1, city_id=3),
        make_change_record(2, NOON, pos=2**31, city_id=4),
        make_change_record(3, NOON, pos=99, city_id=5),
        make_change_record(3, NOON, pos=1, city_id=6) | {"__file": "log.2"},
    )
    assert collect_sorted_rows(current_state(changelog_df, KEY, CITY)) == [
        (1, 2),
        (2, 3),
        (3, 6),
    ]


def test_deleted_row_is_excluded_until_reinserted(log):
    changelog_df = log(
        *(make_change_record(key, NOON, pos=1, city_id=1) for key in (1, 2)),
        *(make_change_record(key, NOON, pos=2, deleted=True) for key in (1, 2)),
        make_change_record(2, NOON, pos=3, city_id=None),
    )
    assert collect_sorted_rows(current_state(changelog_df, KEY, CITY)) == [(2, None)]


def test_same_id_is_tracked_separately_per_shard(log):
    changelog_df = log(
        make_change_record(1, NOON, city_id=1),
        make_change_record(1, NOON, pos=2, deleted=True) | {"__table": "other"},
    )
    assert collect_sorted_rows(
        current_state(changelog_df, ["id", "__table"], CITY)
    ) == [(1, "main", 1)]


def test_late_arriving_record_does_not_overwrite_newer_record(log):
    changelog_df = log(
        make_change_record(1, "2020-01-04 12:00", city_id=1),
        make_change_record(1, "2020-01-05 23:00", deleted=True),
        make_change_record(1, "2020-01-05 10:00", landed="2020-01-07 10:00", city_id=2),
    )
    states_df = states_by_day(
        changelog_df, KEY, CITY, DayRange.parse("2020-01-03..2020-01-08")
    )
    assert collect_sorted_rows(drop_deletes(states_df), "dt", "city_id") == [
        ("2020-01-04", 1),
        ("2020-01-05", 1),
    ]


@pytest.mark.parametrize(("offset", "city"), [(1, 22), (0, 23), (-2, 1)])
def test_daily_cutoff_depends_on_time_zone(log, offset, city):
    timestamps = {
        22: "2020-01-06 22:00",
        23: "2020-01-06 23:00",
        1: "2020-01-07 01:00",
        2: "2020-01-07 02:00",
    }
    changelog_df = log(
        *(make_change_record(1, ts, city_id=hour) for hour, ts in timestamps.items())
    )
    for transform in (states_by_day, changes_by_day):
        actual_df = transform(
            changelog_df, KEY, CITY, DayRange.parse("2020-01-06"), Zone(offset)
        )
        assert collect_sorted_rows(actual_df, "dt", "city_id") == [("2020-01-06", city)]


def test_merge_ignores_deletes_and_nulls_but_upsert_applies_them(spark, log):
    previous_df = create_dataframe(
        spark, "id bigint, city_id bigint", [(1, 10), (2, 20), (3, 30)]
    )
    changelog_df = log(
        make_change_record(1, NOON, deleted=True, city_id=11),
        make_change_record(2, NOON),
        make_change_record(4, NOON, city_id=40),
    )
    changes_df = get_latest_records(changelog_df, KEY, CITY)
    assert collect_sorted_rows(merge_snapshot(previous_df, changes_df, KEY)) == [
        (1, 10),
        (2, 20),
        (3, 30),
        (4, 40),
    ]
    upserted_df = upsert_snapshot(previous_df, changes_df, KEY)
    assert collect_sorted_rows(upserted_df) == [(2, None), (3, 30), (4, 40)]
    assert_same_rows(upsert_snapshot(upserted_df, changes_df, KEY), upserted_df)


def test_merge_snapshot_chain_matches_sequential_daily_merges(spark):
    rng = Random(3)
    days = DayRange.parse("2020-01-01..2020-01-04")
    changes = [
        (key, rng.choice([None, 1, 2]), str(day))
        for day in days
        for key in rng.sample(range(8), 4)
    ]
    changes_df = create_dataframe(
        spark, "id bigint, city_id bigint, dt string", changes
    )
    snapshot_df, expected = changes_df.drop("dt").limit(0), []
    for (dt,) in days.labels:
        snapshot_df = merge_snapshot(
            snapshot_df,
            changes_df.filter(F.col("dt") == dt).withColumn("is_live", F.lit(True)),
            KEY,
        )
        expected += [(key, dt, city) for key, city in snapshot_df.collect()]
    assert collect_sorted_rows(
        merge_snapshot_chain(changes_df, KEY, days.last), "id", "dt", "city_id"
    ) == sorted(expected)


def test_replaying_increments_rebuilds_every_snapshot(spark):
    rows = EdgeCaseTableGenerator(seed=2).passenger_snapshots()
    increments = diff_snapshots(
        create_dataframe(spark, "passenger_snapshots", rows), ["passenger_id"]
    ).collect()
    state = {}
    for dt in sorted({row["dt"] for row in rows}):
        for row in (row for row in increments if row.dt == dt):
            assert (row.passenger_id in state) == (row.change_type != "insert")
            state[row.passenger_id] = row.login_time
            if row.change_type == "delete":
                del state[row.passenger_id]
        assert state == {
            row["passenger_id"]: row["login_time"] for row in rows if row["dt"] == dt
        }


@pytest.mark.parametrize(
    "moment", [datetime(2019, 12, 31, 23), datetime(2020, 1, 6, 12, 0, 0, 1000), None]
)
def test_point_in_time_history_matches_changelog_state(log, moment):
    changelog_df = log(*EdgeCaseTableGenerator(seed=2).driver_changes())
    history_df = build_history(
        build_timeline(changelog_df, KEY, ["login_time"]), KEY, ["login_time"]
    )
    filtered_df = (
        changelog_df.filter(F.col("__ts_ms") <= epoch_millis(moment))
        if moment
        else changelog_df
    )
    as_of_df = history_df.filter(is_valid_at(moment)).select("id", "login_time")
    assert_same_rows(as_of_df, current_state(filtered_df, KEY, ["login_time"]))


def test_consecutive_identical_versions_merge_unless_separated_by_delete(log):
    timestamps = [f"2020-01-06 0{hour}:00" for hour in range(4)]
    changelog_df = log(
        *(make_change_record(1, ts, deleted=ts == timestamps[2]) for ts in timestamps)
    )
    history_df = build_history(
        drop_unchanged(build_timeline(changelog_df, KEY, CITY), KEY, CITY), KEY, CITY
    )
    created_ms, _, deleted_ms, reinserted_ms = map(millis, timestamps)
    assert collect_sorted_rows(history_df, "valid_from", "valid_to") == [
        (created_ms, deleted_ms),
        (reinserted_ms, None),
    ]


def test_versions_are_split_at_local_midnight(spark):
    intervals = [
        (1, millis("2020-01-05 22:59:59"), None),
        (2, 0, millis("2020-01-05 23:00")),
        (3, 0, 1),
    ]
    history_df = create_dataframe(
        spark, "id int, valid_from bigint, valid_to bigint", intervals
    )
    assert collect_sorted_rows(
        split_by_day(history_df, DayRange.parse("2020-01-05..2020-01-06")),
        "id",
        "day",
        "duration_ms",
    ) == [
        (1, date(2020, 1, 5), 1000),
        (1, date(2020, 1, 6), 86_400_000),
        (2, date(2020, 1, 5), 86_400_000),
    ]
