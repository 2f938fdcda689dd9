"""Tests that skew-resistant operators match their naive equivalents."""

from datetime import date
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.errors import DuplicateKeys
from lakemart.operators import joins
from lakemart.operators.calendar import fill_calendar
from lakemart.operators.checks import (
    with_unique_check,
    profile_key_uniqueness,
    find_missing_partitions,
    require_unique,
)
from lakemart.operators.cubes import (
    ALL,
    cube,
    distinct_cube,
    cube_grouping_sets,
    label_totals,
)
from lakemart.operators.graphs import connected_components, find_roots
from lakemart.operators.sequences import (
    BUCKET_MS,
    as_of_join,
    bucket_by_sort_range,
    bucket_by_time,
    sessionize,
    with_next,
    with_previous,
)
from lakemart.periods import DayRange
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    setting,
)


def generate_boundary_points(seed: int, num_samples: int) -> list[tuple[int, int]]:
    """Generate distinct (key, timestamp) pairs clustered at time bucket boundaries, leaving some buckets empty."""
    rng = Random(seed)
    timestamps = [
        bucket * BUCKET_MS + offset
        for bucket in range(-2, 20)
        for offset in (-1, 0, 1, 500)
    ]
    return sorted(
        {
            (rng.choice([1, 1, 1, 2, 3]), rng.choice(timestamps))
            for _ in range(num_samples)
        }
    )


@pytest.fixture(params=["broadcast", "sliced"])
def either_join(request, monkeypatch):
    if request.param == "sliced":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 4)


@pytest.mark.parametrize("buckets", ["time", "range"])
def test_bucketed_lead_and_lag_match_unbucketed_window(spark, buckets):
    df = create_dataframe(spark, "key int, at bigint", generate_boundary_points(1, 150))
    bucketed_df = (
        bucket_by_time(df, "at")
        if buckets == "time"
        else bucket_by_sort_range(df, ["key"], ["at"])
    )
    key_window = Window.partitionBy("key").orderBy("at")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for transform, column, window_fn in (
            (with_next, "next.at", F.lead),
            (with_previous, "previous.at", F.lag),
        ):
            actual_df = transform(bucketed_df, ["key"], ["at"], ["at"])
            assert collect_sorted_rows(
                actual_df, "key", "at", column
            ) == collect_sorted_rows(df.select("*", window_fn("at").over(key_window)))


def test_as_of_join_finds_latest_state_at_or_before_each_fact(spark):
    states = generate_boundary_points(2, 40)
    facts = [*generate_boundary_points(3, 120), (1, 0), (1, 0), (9, 0), (None, 0)]
    states_df = create_dataframe(spark, "key int, since bigint", [*states, (None, -1)])
    joined_df = as_of_join(
        create_dataframe(spark, "key int, at bigint", facts),
        F.col("at"),
        states_df,
        "since",
        ["key"],
    )
    expected = [
        (
            key,
            ts,
            max(
                (
                    valid_from
                    for state_key, valid_from in states
                    if state_key == key and valid_from <= ts
                ),
                default=None,
            ),
        )
        for key, ts in facts
    ]
    assert sorted(
        collect_sorted_rows(joined_df, "key", "at", "state.since"), key=str
    ) == sorted(expected, key=str)


def test_session_continues_when_gap_equals_timeout(spark):
    events_df = create_dataframe(
        spark,
        "key int, at bigint",
        [(1, 9), (1, 9), (1, 19), (1, 29), (1, 40), (2, 20)],
    )
    assert collect_sorted_rows(
        sessionize(events_df, ["key"], "at", 10, {"events": F.lit(1)})
    ) == [
        (1, 9, 29, 4),
        (1, 40, 40, 1),
        (2, 20, 20, 1),
    ]


def test_distinct_cube_matches_count_distinct_over_grouping_sets(spark):
    rng, values = Random(4), [None, 1, 2, 3]
    df = create_dataframe(
        spark,
        "a int, b int, user int, x int",
        [tuple(rng.choices(values, k=4)) for _ in range(200)],
    )
    grouping_sets = cube_grouping_sets([], ["a", "b"])
    is_large = F.col("x") > 1
    reference_aggs = {
        "users": F.count_distinct(F.when(is_large, F.col("user"))),
        "total": F.sum("x"),
    }
    assert_same_rows(
        distinct_cube(df, grouping_sets, "user", {"users": is_large}, {"total": "x"}),
        cube(df, grouping_sets, reference_aggs),
    )


def test_null_grouping_key_is_not_labelled_as_total(spark):
    cube_df = cube(
        create_dataframe(spark, "city int", [(None,), (7,)]),
        cube_grouping_sets([], ["city"]),
        {"rides": F.count("*")},
    )
    assert collect_sorted_rows(label_totals(cube_df, ["city"])) == [
        (None, 1),
        (ALL, 2),
        (7, 1),
    ]


def test_join_partition_count_scales_with_total_input_rows(spark):
    parallelism = spark.sparkContext.defaultParallelism
    empty_df = spark.range(0)
    large_df = spark.range(2 * parallelism * joins.ROWS_PER_JOIN_TASK)
    assert joins.estimate_join_partitions(empty_df, empty_df) == parallelism
    assert joins.estimate_join_partitions(empty_df, large_df) == 2 * parallelism
    assert joins.estimate_join_partitions(large_df, large_df) == 4 * parallelism


def test_join_dimension_distributes_skewed_and_null_keys_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_SLICE_ROWS", 50)
    join_key = F.when(F.col("id") % 3 == 0, 2).when(F.col("id") % 3 == 1, F.col("id"))
    facts_df = spark.range(9000).select(join_key.alias("key"), "id")
    dimension_df = spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "16"),
    ):
        joined_df = joins.join_dimension(
            facts_df, dimension_df, ["key"], spread_by="id"
        )
        assert_same_rows(joined_df, facts_df.join(dimension_df, "key", "left"))
        assert (
            max(
                row_count
                for _, row_count in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 9000 / 8
        )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(
    spark, either_join
):
    chain = [(node, node + 1) for node in range(1, 18)]
    star = [(20, None), *((node, 20) for node in range(21, 40))]
    cycles = [(50, 50), (51, 52), (52, 53), (53, 51), (54, 53)]
    assert collect_sorted_rows(
        find_roots(
            create_dataframe(spark, "node bigint, parent bigint", chain + star + cycles)
        )
    ) == [
        *((node, 17, 17 - node) for node, _ in chain),
        *((node, 20, int(node != 20)) for node, _ in star),
        *((node, None, None) for node, _ in cycles),
    ]


def test_connected_components_match_naive_union_find(spark, either_join):
    rng = Random(5)
    path = rng.sample(range(24), 24)
    random_edges = [
        (rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(30)
    ]
    edges = [
        *zip(path, path[1:]),
        *((99, node) for node in range(70, 90)),
        *random_edges,
        (7, 7),
        (300, 300),
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_fill_calendar_covers_multi_year_date_range(spark):
    metrics_df = create_dataframe(
        spark,
        "day date, terms int, loans int",
        [(date(2017, 1, 1), 3, 5), (date(2019, 5, 1), None, 7)],
    )
    filled_df = fill_calendar(metrics_df, "day", ["terms"], date(2019, 12, 31))
    assert collect_sorted_rows(
        filled_df.groupBy("terms").agg(F.count("loans"), F.sum("loans"))
    ) == [(None, 1095, 7), (3, 1095, 5)]


def test_key_profile_distinguishes_exact_duplicates_from_conflicts(spark):
    duplicates = [(1, 5, None, (None, 1))] * 3
    null_position_conflicts = [
        (2, 5, None, None),
        (2, None, 5, None),
        (3, 0, 0, (1, None)),
        (3, 0, 0, (None, 1)),
    ]
    df = create_dataframe(
        spark,
        "id int, a int, b int, pair struct<x: int, y: int>",
        [*duplicates, *null_position_conflicts, (4, 0, 0, None)],
    )
    assert collect_sorted_rows(profile_key_uniqueness(df, ["id"])) == [
        (8, 4, 4, 3, 2, False)
    ]
    assert collect_sorted_rows(profile_key_uniqueness(df.limit(0), ["id"])) == [
        (0, 0, 0, 0, 0, True)
    ]


def test_uniqueness_checks_raise_on_single_duplicate_key(spark):
    df = create_dataframe(spark, "id int, dt string", [(1, "a"), (1, "b"), (2, "a")])
    require_unique(df, ["id", "dt"])
    assert_same_rows(with_unique_check(df, ["id", "dt"]), df)
    with pytest.raises(DuplicateKeys):
        require_unique(df, ["id"])
    with pytest.raises(PySparkException, match='more than once: {"id":1}'):
        with_unique_check(df, ["id"]).collect()


def test_finds_missing_partitions_in_empty_and_partially_loaded_tables(spark):
    days = DayRange.parse("2020-01-06..2020-01-07")
    assert (
        find_missing_partitions(
            create_dataframe(spark, "client_logs", []), days
        ).count()
        == 48
    )
    orders_df = create_dataframe(
        spark, "ride_orders", [{"dt": "his"}, {"dt": "2020-01-06"}]
    )
    assert collect_sorted_rows(find_missing_partitions(orders_df, days)) == [
        ("2020-01-07", "all")
    ]
