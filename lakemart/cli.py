"""Run one job from the command line. Each job's options are generated from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.errors import AnalysisException

from lakemart.defaults import LOCAL_ZONE
from lakemart.errors import WarehouseError
from lakemart.jobs import JOBS, Job
from lakemart.periods import DayRange, HourRange
from lakemart.plans.rides.driver_accounts import Tariff
from lakemart.session import build_session


def _day(text: str) -> date:
    return LOCAL_ZONE.yesterday() if text == "yesterday" else date.fromisoformat(text)


def _parse_datetime(text: str) -> datetime | None:
    return None if text == "now" else datetime.fromisoformat(text)


# Parser and metavar for each parameter type. Parameters of unsupported types can only be set from Python.
_ARG_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "NUMBER"),
    date: (_day, "YYYY-MM-DD|yesterday"),
    datetime: (_parse_datetime, "YYYY-MM-DDTHH:MM:SS|now"),
    DayRange: (DayRange.parse, "DAY|DAY..DAY"),
    HourRange: (HourRange.parse, "HOUR|HOUR..HOUR"),
    Tariff: (Tariff.parse, "FEE,INSTALMENT,DAYS,SHARE"),
}

# Help text for options shared across jobs.
_OPTION_HELP = {
    "source_dir": "the folder of the raw tables",
    "warehouse_dir": "the folder of the warehouse tables; without it, a trial run into a scratch folder",
    "day": "the business date",
    "days": "the days to run for, such as 2020-01-01..2020-01-07",
    "hours": "the UTC hours to run for, such as 2020-01-07T00..2020-01-07T23",
    "tariff": "the daily fee, the phone instalment, its number of days, and the share of earnings to withhold",
}


def _unwrap_optional(hint):
    return get_args(hint)[0] if isinstance(hint, UnionType) else hint


def _with_argparse_errors(parse: Callable[[str], object]) -> Callable[[str], object]:
    """Wrap a parser to re-raise ``ValueError`` as ``ArgumentTypeError``, so argparse does not drop the message."""

    def wrapper(text: str) -> object:
        try:
            return parse(text)
        except ValueError as exc:
            raise argparse.ArgumentTypeError(str(exc)) from None

    return wrapper


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        hint = _unwrap_optional(hints[name])
        is_list = get_origin(hint) is Sequence
        hint = _unwrap_optional(get_args(hint)[0]) if is_list else hint
        if hint is bool:
            subparser.add_argument(option, action="store_true")
        elif hint in _ARG_PARSERS:
            parse, metavar = _ARG_PARSERS[hint]
            show_default = not is_list and parameter.default not in (
                None,
                parameter.empty,
            )
            default_suffix = f" (default: {parameter.default})" if show_default else ""
            subparser.add_argument(
                option,
                type=_with_argparse_errors(parse),
                nargs="+" if is_list else None,
                required=parameter.default is parameter.empty,
                metavar=metavar,
                help=_OPTION_HELP.get(name, name.replace("_", " ")) + default_suffix,
            )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakemart", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--output",
            default=None,
            help="a new folder for the result; without it, a preview",
        )
        subparser.add_argument(
            "--format", default="parquet", choices=("parquet", "orc", "csv", "json")
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and return the exit code: 0 on success, 1 on a ``WarehouseError`` or ``AnalysisException``."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    file_format = options.pop("format")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lakemart").setLevel(logging.INFO)
    try:
        result = JOBS[name](build_session(f"lakemart {name}"), **options)
    except (WarehouseError, AnalysisException) as exc:
        print(f"{name} refused to run: {exc}", file=sys.stderr)
        return 1
    if output:
        result.write.save(output, file_format, header=True)
    else:
        result.show(truncate=40)
    return 0
