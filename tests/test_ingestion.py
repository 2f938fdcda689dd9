"""Tests that change file ingestion and table promotion load every row exactly once, unmodified."""

import json
import uuid
from datetime import date

import pytest

from lakemart.errors import InputNotReady
from lakemart.periods import DayRange
from lakemart.plans.ingestion import land_changes, promote_table
from lakemart.sources.catalog import CatalogTable, widen_column
from lakemart.sources.tables import BY_DAY
from tests.support import create_dataframe, millis, collect_sorted_rows

DAY = date(2020, 1, 7)


def test_land_changes_is_idempotent_and_partitions_by_event_hour(
    spark, warehouse, tmp_path
):
    def make_json_line(key, ts):
        return json.dumps({"id": key, "__ts_ms": millis(ts)})

    def ingest(delivery, lines):
        (tmp_path / delivery).write_text("\n".join(lines))
        land_changes(
            spark,
            str(tmp_path / delivery),
            "things",
            "id bigint",
            delivery,
            warehouse.root,
        )

    # The malformed lines are synthetic test data.
    malformed_lines = [
        make_json_line(8, "2020-01-07 05:00")[:-1],
        make_json_line("nine", "2020-01-07 05:00"),
        '{"id": 10}',
    ]
    first_batch = [
        make_json_line(1, "2020-01-06 23:59:59"),
        make_json_line(2, "2020-01-07 04:00"),
        make_json_line(2, "2020-01-07 04:00"),
        "",
        *malformed_lines,
    ]
    ingest("first", first_batch)
    ingest("second", [make_json_line(3, "2020-01-06 23:00")])
    ingest("first", first_batch)

    table = CatalogTable(spark, warehouse.catalog_name("ods_things_change"))
    earlier_partition = ("2020-01-06", "23")
    later_partition = ("2020-01-07", "04")
    assert collect_sorted_rows(table.read(), "id", "dt", "hour") == [
        (1, *earlier_partition),
        (2, *later_partition),
        (2, *later_partition),
        (3, *earlier_partition),
    ]
    assert table.done_partitions() == table.partitions()
    quarantined_df = warehouse.table(
        "ods_things_change_unreadable", ["delivery"]
    ).read()
    assert collect_sorted_rows(quarantined_df, "unreadable_line") == sorted(
        (line,) for line in malformed_lines
    )

    ingest("first", first_batch[:1])
    assert collect_sorted_rows(table.read(), "id") == [(1,), (3,)]
    assert (
        warehouse.table("ods_things_change_unreadable", ["delivery"]).read().count()
        == 0
    )


def test_promotion_uses_catalog_schema_and_requires_success_markers(spark, warehouse):
    schema = "id bigint COMMENT 'Key, unique', price decimal(9,2) COMMENT '', note string, dt string"
    raw_table = warehouse.catalog_table("raw", schema, BY_DAY)
    raw_table.write(
        create_dataframe(spark, schema, [(1, None, "x", "2020-01-05")] * 2),
        DayRange.parse("2020-01-05..2020-01-06"),
    )
    raw_table.overwrite(
        create_dataframe(spark, schema, [(2, None, "half written", "2020-01-07")])
    )
    target_name = warehouse.catalog_name("detail")

    def promote(days):
        return promote_table(
            spark,
            raw_table.name,
            target_name,
            warehouse.path("detail"),
            DayRange.parse(days),
        )

    promote("2020-01-05")
    assert (
        collect_sorted_rows(promote("2020-01-05..2020-01-06"))
        == [(1, None, "x", "nal", "2020-01-05")] * 2
    )
    assert CatalogTable(spark, target_name).done_partitions() == [
        "country_code=nal/dt=2020-01-05"
    ]
    assert [
        (column.dataType, column.description)
        for column in spark.catalog.listColumns(target_name)[:3]
    ] == [
        ("bigint", "Key, unique"),
        ("decimal(9,2)", "unknown"),
        ("string", "unknown"),
    ]
    for incomplete_day in ("2020-01-07", "2020-01-08"):
        with pytest.raises(InputNotReady, match=incomplete_day):
            promote(incomplete_day)


def test_promotion_evolves_schema_for_added_and_widened_columns(spark, warehouse):
    def write_and_promote(schema, *rows):
        CatalogTable(spark, raw_table.name).write(create_dataframe(spark, schema, rows))
        promote_table(
            spark,
            raw_table.name,
            target_name,
            warehouse.path("detail"),
            DayRange.parse(rows[0][-1]),
        )

    raw_table = warehouse.catalog_table("raw", "amount bigint, dt string", BY_DAY)
    target_name = warehouse.catalog_name("detail")
    write_and_promote("amount bigint, dt string", (1, "2020-01-06"))
    widen_column(spark, raw_table.name, "amount", "double").add_columns("note string")
    write_and_promote(
        "amount double, note string, dt string", (2.5, "new", "2020-01-07")
    )
    assert collect_sorted_rows(spark.table(target_name), "amount", "note") == [
        (1.0, None),
        (2.5, "new"),
    ]
