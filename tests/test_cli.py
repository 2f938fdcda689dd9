"""Tests for CLI option parsing, job execution and exit codes."""

import inspect
from datetime import date, datetime

import pytest

from lakemart import cli
from lakemart.defaults import LOCAL_ZONE
from lakemart.periods import DayRange, HourRange
from tests.sample_runs import SAMPLE_TARIFF
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


@pytest.mark.parametrize(
    ("command", "name", "value"),
    [
        (
            "passenger_cube_backfill --days 2020-01-01..2020-01-03",
            "days",
            DayRange.parse("2020-01-01..2020-01-03"),
        ),
        ("loan_report_daily --day yesterday", "day", LOCAL_ZONE.yesterday()),
        (
            "passenger_history_at --moments 2020-01-02T23:00:00 now",
            "moments",
            [datetime(2020, 1, 2, 23), None],
        ),
        ("loan_mart_nightly_run --day 2020-01-07 --rerun", "rerun", True),
        (
            "driver_repayment_daily --days 2020-01-07 --tariff 300,100,180,0.5",
            "tariff",
            SAMPLE_TARIFF,
        ),
    ],
)
def test_options_are_parsed_according_to_job_signature(command, name, value):
    assert (
        vars(cli.build_parser().parse_args([*command.split(), "--source-dir", "raw"]))[
            name
        ]
        == value
    )


def test_jobs_have_no_default_run_date(capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["passenger_cube_daily", "--source-dir", "raw"])
    assert "required: --day" in capsys.readouterr().err
    defaults = [
        param.default
        for job in cli.JOBS.values()
        for param in inspect.signature(job).parameters.values()
    ]
    assert not any(
        isinstance(default, date | DayRange | HourRange) for default in defaults
    )


def test_help_lists_every_job():
    assert set(cli.JOBS) <= set(cli.build_parser().format_help().split())


def test_result_is_written_to_output_path(spark, source, tmp_path):
    output_path = str(tmp_path / "gaps")
    options = [
        "--source-dir",
        source.dir,
        "--days",
        "2020-01-07",
        "--tables",
        "ride_orders",
        "--output",
        output_path,
    ]
    assert cli.main(["partition_gaps", *options, "--format", "csv"]) == 0
    assert collect_sorted_rows(spark.read.csv(output_path, header=True)) == [
        ("ride_orders", "2020-01-07", "all")
    ]


def test_missing_input_exits_nonzero_with_error_message(source, capsys):
    assert (
        cli.main(
            [
                "passenger_snapshot_merge",
                "--source-dir",
                source.dir,
                "--day",
                "2020-01-07",
            ]
        )
        == 1
    )
    assert "no passenger snapshot of 2020-01-06" in capsys.readouterr().err
