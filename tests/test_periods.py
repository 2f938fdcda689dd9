"""Tests for business date ranges, hour ranges and time zones."""

from datetime import date, datetime, timedelta, timezone

import pytest

from lakemart.periods import DayRange, HourRange, Zone, epoch_millis


@pytest.mark.parametrize(
    ("offset", "first", "closing"),
    [
        (1, ("2019-12-31", "23"), ("2020-01-01", "22")),
        (0, ("2020-01-01", "00"), ("2020-01-01", "23")),
        (-5, ("2020-01-01", "05"), ("2020-01-02", "04")),
    ],
)
def test_local_day_maps_to_24_hourly_utc_partitions(offset, first, closing):
    hours = Zone(offset).hours_of(DayRange.parse("2020-01-01")).labels
    assert (len(hours), hours[0], hours[-1]) == (24, first, closing)
    assert Zone(offset).closing_hours(DayRange.parse("2020-01-01")).labels == [closing]


def test_month_range_includes_leap_day():
    assert DayRange.month_of(date(2020, 2, 10)) == DayRange.parse(
        "2020-02-01..2020-02-29"
    )


def test_split_covers_each_day_exactly_once():
    days = DayRange.parse("2019-12-28..2020-01-03")
    assert [len(chunk) for chunk in days.split(3)] == [3, 3, 1]
    assert [day for chunk in days.split(3) for day in chunk] == list(days)


def test_ranges_reject_end_before_start():
    with pytest.raises(ValueError):
        DayRange.parse("2020-01-02..2020-01-01")
    with pytest.raises(ValueError):
        HourRange.parse("2020-01-02T05..2020-01-02T04")


def test_naive_datetime_is_treated_as_utc():
    utc_plus_one = timezone(timedelta(hours=1))
    assert epoch_millis(datetime(1970, 1, 1, 0, 0, 1)) == 1000
    assert epoch_millis(datetime(1970, 1, 1, 1, 0, 1, tzinfo=utc_plus_one)) == 1000
