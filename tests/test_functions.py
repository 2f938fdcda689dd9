"""Edge case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, Row
from pyspark.sql import functions as F

from lakemart.functions.json import (
    decode_json,
    parse_digits,
    is_json_object,
    strip_trailing_comma,
)
from lakemart.functions.numbers import (
    floor_div,
    format_percent,
    safe_divide,
    format_thousands,
)
from lakemart.functions.times import (
    epoch_seconds_to_date,
    format_epoch,
    to_local_epoch,
    format_local_time,
    parse_timestamp,
    week_start,
)
from lakemart.periods import UTC
from tests.support import create_dataframe, to_epoch_seconds


def assert_expression_results(
    spark, value_type: str, expression: Column, cases: dict
) -> None:
    actual_df = create_dataframe(
        spark, f"position int, value {value_type}", enumerate(cases)
    ).select("position", expression)
    assert (
        dict(zip(cases, (result for _, result in sorted(actual_df.collect())))) == cases
    )


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(spark):
    valid = ["2020-02-29 03:08:44", "2020-02-29 03:08:44.0", "2020-02-29T03:08:44Z"]
    unsupported_formats = [
        "2020-02-29",
        "2020-2-29 03:08:44",
        "2020-02-29T03:08:44",
        "2020-02-29 03:08:44.5",
    ]
    padded = [" 2020-02-29 03:08:44", "2020-02-29 03:08:44\n"]
    invalid = [
        None,
        "",
        "null",
        "0000-00-00 00:00:00",
        "2019-02-29 03:08:44",
        "2020-02-29 24:00:00",
    ]
    cases = dict.fromkeys(unsupported_formats + padded + invalid)
    cases |= dict.fromkeys(valid, datetime(2020, 2, 29, 3, 8, 44))
    assert_expression_results(spark, "string", parse_timestamp("value"), cases)


def test_local_time_ignores_session_time_zone_dst(spark):
    cases = {
        "2020-03-08T01:30:00Z": "2020-03-08 02:30:00",
        "2019-12-31 23:00:00": "2020-01-01 00:00:00",
    }
    assert_expression_results(spark, "string", format_local_time("value"), cases)


def test_local_date_rolls_over_at_23_utc(spark):
    cases = {
        to_epoch_seconds("2019-12-31 22:59:59"): date(2019, 12, 31),
        to_epoch_seconds("2019-12-31 23:00:00"): date(2020, 1, 1),
        -3601: date(1969, 12, 31),
    }
    assert_expression_results(spark, "bigint", epoch_seconds_to_date("value"), cases)


def test_zero_and_null_epochs_are_treated_as_unset(spark):
    assert_expression_results(
        spark, "bigint", to_local_epoch("value"), {0: 0, None: None, 1: 3601}
    )
    assert_expression_results(
        spark,
        "bigint",
        format_epoch("value", UTC),
        {0: None, None: None, 1578712124: "2020-01-11 03:08:44"},
    )


def test_week_starts_on_monday_across_year_boundary(spark):
    monday = date(2019, 12, 30)
    cases = {
        monday: monday,
        date(2020, 1, 5): monday,
        date(2020, 1, 6): date(2020, 1, 6),
    }
    assert_expression_results(spark, "date", week_start("value"), cases)


def test_format_percent_rounds_half_up_and_keeps_at_least_one_decimal(spark):
    cases = {
        (1, 2): "50.0%",
        (1, 3): "33.33%",
        (1, 8): "12.5%",
        (201, 20000): "1.01%",
        (0, 3): "0.0%",
        (3, 0): None,
    }
    assert_expression_results(
        spark,
        "array<bigint>",
        format_percent(F.col("value")[0], F.col("value")[1]),
        cases,
    )


def test_division_by_zero_returns_null(spark):
    assert_expression_results(
        spark, "bigint", safe_divide(F.lit(3), "value"), {0: None, None: None, 2: 1.5}
    )


def test_format_thousands_rounds_half_up(spark):
    cases = {
        Decimal("12344.5"): "12,345",
        Decimal("0.5"): "1",
        Decimal("-0.4"): "0",
        None: None,
    }
    assert_expression_results(spark, "decimal(10,1)", format_thousands("value"), cases)


def test_floor_division_is_exact_for_large_and_negative_numbers(spark):
    assert_expression_results(
        spark,
        "bigint",
        floor_div("value", 10),
        {10**18 - 1: 10**17 - 1, -1: -1, -10: -1},
    )


def test_only_well_formed_json_objects_are_decoded(spark):
    # The invalid inputs are synthetic test data.
    invalid = [
        '{"a":"x"',
        '{"a":"x"}}',
        '{"a":"x"} y',
        "{'a':'x'}",
        '{"a":"x",}',
        "",
        None,
    ]
    invalid += [
        '[{"a":"x"}]',
        "null",
        '"a"',
        '{},"x":1',
        '{},"value":{}',
        '{},"seal":1}',
        "{},{}",
    ]
    valid = {' {"a":"\\u0078","b":[1]} ': Row(a="x"), "{}": Row(a=None)}
    assert_expression_results(
        spark,
        "string",
        decode_json("value", "struct<a: string>"),
        valid | dict.fromkeys(invalid),
    )
    assert_expression_results(
        spark,
        "string",
        is_json_object("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_exact_types_rejects_object_with_field_type_mismatch(spark):
    json_text = '{"a":"x","b":2}'
    schema = "struct<a: int, b: int>"
    assert_expression_results(
        spark, "string", decode_json("value", schema), {json_text: Row(a=None, b=2)}
    )
    assert_expression_results(
        spark,
        "string",
        decode_json("value", schema, exact_types=True),
        {json_text: None},
    )


def test_only_comma_before_closing_bracket_is_removed(spark):
    assert_expression_results(
        spark,
        "string",
        strip_trailing_comma("value"),
        {'["a,]" , ]': '["a,]" ]', '["a,]"]': '["a,]"]'},
    )


def test_parse_digits_accepts_only_up_to_18_ascii_digits(spark):
    cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "-1", "+1", " 1", "1\n", "1.0", "１", ""]
    )
    assert_expression_results(spark, "string", parse_digits("value"), cases)
