"""Reruns, interrupted loads and schema changes do not corrupt stored data."""

import os
from pathlib import Path
from types import SimpleNamespace

import pyarrow.orc
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakemart.errors import InputNotReady, SchemaConflict, WarehouseError
from lakemart.periods import DayRange, HourRange
from lakemart.plans.quality.publishing import validate_and_publish
from lakemart.sources.catalog import CatalogTable, widen_column
from lakemart.sources.scratch import new_scratch_path
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_COUNTRY_AND_HOUR, BY_DAY
from lakemart.sources.versioned import key_range_bucket
from lakemart.sources.warehouse import Warehouse
from tests.support import get_data_file_mtimes, create_dataframe, collect_sorted_rows

MON = "2020-01-06"
TUE = "2020-01-07"
WED = "2020-01-08"
DAYS = DayRange.parse(f"{MON}..{WED}")


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(
        spark, "id bigint, country_code string, dt string", values
    )


@pytest.fixture
def table(warehouse, rows):
    rides_table = warehouse.table("rides", BY_COUNTRY_AND_DAY)
    rides_table.write(rows((1, "NG", MON), (2, "NG", TUE), (3, "GH", TUE)))
    return rides_table


@pytest.fixture
def amounts(spark, warehouse):
    schema = "id int, amount bigint COMMENT 'It\\'s money', dt string"
    amounts_table = warehouse.catalog_table("amounts", schema, BY_DAY, "Some amounts")
    amounts_table.write(
        create_dataframe(
            spark, "dt string, AMOUNT bigint, id int", [(MON, 7, 1), (MON, None, 2)]
        )
    )
    return amounts_table


def test_rerun_overwrites_only_target_day_across_all_countries(table, rows):
    monday_mtimes = get_data_file_mtimes(f"{table.path}/country_code=NG/dt={MON}")
    assert collect_sorted_rows(table.load(rows((4, "NG", TUE)))) == [(4, "NG", TUE)]
    assert collect_sorted_rows(table.read()) == [(1, "NG", MON), (4, "NG", TUE)]
    assert (
        monday_mtimes
        and get_data_file_mtimes(f"{table.path}/country_code=NG/dt={MON}")
        == monday_mtimes
    )
    assert table.pending_days(DAYS) == [DayRange.parse(WED)]


def test_overwrite_replaces_only_partitions_present_in_input(table, rows):
    assert table.overwrite(rows((4, "NG", TUE))) == [f"country_code=NG/dt={TUE}"]
    assert collect_sorted_rows(table.read(), "id") == [(1,), (3,), (4,)]


def test_rerun_with_empty_input_truncates_target_days(table, rows):
    assert table.load(rows(), DayRange.parse(f"{TUE}..{WED}")).count() == 0
    assert collect_sorted_rows(table.read_done(DAYS)) == [(1, "NG", MON)]


def test_empty_day_is_not_marked_done_when_rows_are_required(table, rows):
    table.write(rows(), DayRange.parse(TUE), require_rows=True)
    with pytest.raises(InputNotReady, match=TUE):
        table.read_done(DayRange.parse(f"{MON}..{TUE}"))


def test_failed_load_preserves_existing_rows_but_clears_success_marker(table, rows):
    failing_df = rows((4, "NG", TUE)).withColumn(
        "id", F.raise_error("lost").cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.write(failing_df, DayRange.parse(TUE))
    assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (3,)]
    assert table.done_periods(DAYS) == {(MON,)}


def test_cleared_day_is_pending_until_reloaded(table, rows):
    table.clear(DayRange.parse(MON))
    assert table.pending_days(DAYS) == [DayRange.parse(MON), DayRange.parse(WED)]
    table.write(rows((5, "NG", MON)))
    assert table.pending_days(DAYS) == [DayRange.parse(WED)]


def test_partition_values_round_trip(spark, warehouse):
    values = [
        (1, "", "his", "04"),
        (2, "a/b=%{c}", TUE, "00"),
        (3, " ng", TUE, "00"),
        (4, "NG", TUE, "09"),
    ]
    table = warehouse.table("hourly", BY_COUNTRY_AND_HOUR)
    assert (
        collect_sorted_rows(
            table.load(
                create_dataframe(
                    spark, "id int, country_code string, dt string, hour string", values
                )
            )
        )
        == values
    )
    assert (
        collect_sorted_rows(table.read_done(HourRange.parse(f"{TUE}T00")))
        == values[1:3]
    )


def test_catalog_table_is_external_snappy_orc_and_resolves_columns_by_name(
    spark, amounts
):
    assert collect_sorted_rows(spark.table(amounts.name)) == [
        (1, 7, MON),
        (2, None, MON),
    ]
    catalog_entry = spark.catalog.getTable(amounts.name)
    assert (catalog_entry.tableType, catalog_entry.description) == (
        "EXTERNAL",
        "Some amounts",
    )
    assert {
        pyarrow.orc.ORCFile(file).compression
        for file in get_data_file_mtimes(amounts.path)
    } == {"SNAPPY"}


def test_write_rejects_schema_mismatch(spark, amounts):
    with pytest.raises(SchemaConflict, match="price"):
        amounts.write(
            create_dataframe(spark, "id int, price bigint, dt string", [(1, 1, TUE)])
        )


def test_create_rejects_existing_table_name_with_different_location(
    spark, amounts, tmp_path
):
    with pytest.raises(SchemaConflict):
        CatalogTable.create(spark, amounts.name, amounts.schema, BY_DAY, str(tmp_path))


def test_relative_location_is_not_resolved_against_database_directory(
    spark, tmp_path, rows
):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "my warehouse"))
    warehouse.catalog_table("rides", rows().schema, BY_COUNTRY_AND_DAY).write(
        rows((1, "NG", MON))
    )
    assert get_data_file_mtimes(str(tmp_path / "my warehouse" / "rides"))
    assert spark.table("my_warehouse.rides").count() == 1


def test_recreated_catalog_table_recovers_existing_partitions(spark, amounts):
    schema = amounts.schema
    spark.sql(f"DROP TABLE {amounts.name}")
    assert (
        CatalogTable.create(spark, amounts.name, schema, BY_DAY, amounts.path)
        .rows()
        .count()
        == 2
    )


def test_added_columns_are_null_for_existing_rows_and_not_duplicated(spark, amounts):
    initial_mtimes = get_data_file_mtimes(amounts.path)
    amounts.add_columns("note string COMMENT 'Free text', NOTE string")
    amounts.add_columns("Note string")
    amounts.write(
        create_dataframe(
            spark, "id int, amount bigint, note string, dt string", [(3, 1, "", TUE)]
        )
    )
    assert collect_sorted_rows(amounts.rows()) == [
        (1, 7, None, MON),
        (2, None, None, MON),
        (3, 1, "", TUE),
    ]
    assert amounts.schema["note"].metadata["comment"] == "Free text"
    assert initial_mtimes.items() < get_data_file_mtimes(amounts.path).items()
    with pytest.raises(SchemaConflict):
        amounts.add_columns("note int")


def test_widened_column_preserves_existing_values_and_accepts_fractions(spark, amounts):
    widened_table = widen_column(spark, amounts.name, "Amount", "double")
    widened_table.write(
        create_dataframe(spark, "id int, amount double, dt string", [(3, 0.5, TUE)])
    )
    assert collect_sorted_rows(spark.table(amounts.name), "id", "amount") == [
        (1, 7.0),
        (2, None),
        (3, 0.5),
    ]
    assert (
        widened_table.comment,
        widened_table.schema["amount"].metadata["comment"],
    ) == ("Some amounts", "It's money")


@pytest.mark.parametrize(
    ("column", "new_type"),
    [("amount", "int"), ("amount", "float"), ("dt", "date"), ("x", "int")],
)
def test_widen_column_rejects_unsupported_type_changes(
    spark, amounts, column, new_type
):
    with pytest.raises(SchemaConflict):
        widen_column(spark, amounts.name, column, new_type)


@pytest.mark.parametrize("statement", ["ADD IF NOT EXISTS", "DROP TABLE", "RENAME TO"])
def test_interrupted_widen_column_completes_on_retry(
    spark, amounts, monkeypatch, statement
):
    original_sql = spark.sql

    def fail_on_statement(query, *args):
        if statement in query:
            raise InterruptedError
        return original_sql(query, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_statement)
        widen_column(spark, amounts.name, "amount", "double")
    widened_df = widen_column(spark, amounts.name, "amount", "double").rows()
    assert (
        dict(widened_df.dtypes)["amount"],
        collect_sorted_rows(widened_df, "amount"),
    ) == ("double", [(None,), (7.0,)])


def test_merge_rewrites_only_affected_buckets_and_commits_atomically(spark, warehouse):
    table = warehouse.versioned_table(
        "numbers", "id bigint", key_range_bucket("id", width=10)
    )

    def append_rows(df, version=None):
        table.merge(df, lambda stored_df: stored_df.union(df), version)

    assert table.read().count() == 0
    append_rows(spark.range(0, 30, 10))
    snapshot_df = table.read()
    append_rows(spark.range(21, 22))
    append_rows(spark.range(21, 22), version=1)
    with pytest.raises(PySparkException):
        table.merge(
            spark.range(1),
            lambda stored_df: stored_df.filter(F.raise_error("lost").isNull()),
        )
    assert collect_sorted_rows(table.read()) == [(0,), (10,), (20,), (21,)]
    assert collect_sorted_rows(snapshot_df) == [(0,), (10,), (20,)]
    assert {
        Path(file).parent.name
        for file in get_data_file_mtimes(warehouse.path("numbers/version=1"))
    } == {"bucket=2"}


def test_only_valid_partitions_are_published_and_marked_done(warehouse, rows):
    candidates_df = rows((1, "NG", MON), (2, "NG", MON), (1, "GH", MON), (1, "GH", MON))
    for _ in range(2):
        manifest_df = validate_and_publish(
            candidates_df, warehouse, "dim", ["id"], ["NG", "nal"], DayRange.parse(MON)
        )
        assert collect_sorted_rows(manifest_df) == [
            ("GH", MON, 2, 1, "refused", 0),
            ("NG", MON, 2, 0, "published", 2),
            ("nal", MON, 0, 0, "empty", 0),
        ]
    table = warehouse.table("dim", BY_COUNTRY_AND_DAY)
    assert (
        table.partitions() == table.done_partitions() == [f"country_code=NG/dt={MON}"]
    )


def test_partition_is_unpublished_when_rerun_fails_validation(warehouse, rows):
    for candidates_df in (rows((1, "NG", MON)), rows((1, "NG", MON), (1, "NG", MON))):
        manifest_df = validate_and_publish(
            candidates_df, warehouse, "dim", ["id"], ["NG"], DayRange.parse(MON)
        )
    assert collect_sorted_rows(manifest_df) == [("NG", MON, 2, 1, "refused", 0)]
    assert warehouse.table("dim", BY_COUNTRY_AND_DAY).done_partitions() == []


def test_failed_overwrite_leaves_stored_table_readable(spark, warehouse):
    warehouse.store("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.store(
            "numbers", spark.range(5).filter(F.assert_true(F.col("id") < 4).isNull())
        )
    assert warehouse.stored("numbers").count() == 2
    warehouse.store("numbers", spark.range(3))
    assert collect_sorted_rows(warehouse.stored("numbers")) == [(0,), (1,), (2,)]


def test_scratch_path_requires_shared_directory_on_cluster():
    def make_fake_session(master, conf):
        spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert new_scratch_path(
        make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:/work/"}), "x"
    ).startswith("hdfs:/work/x_")
    assert Path(
        new_scratch_path(make_fake_session("local[2]", {}), "x")
    ).parent.is_dir()
    with pytest.raises(WarehouseError):
        new_scratch_path(make_fake_session("yarn", {}), "x")
