"""Test that auditing a date range returns the same rows as a full audit does for those dates."""

import pytest

from lakemart.periods import DayRange
from lakemart.plans.quality.inputs import changelog_arrival_audit
from tests.support import make_change_record, collect_sorted_rows

CHANGELOG = [
    make_change_record(1, "2020-01-05 23:30", pos=2),
    make_change_record(1, "2020-01-05 22:10", landed="2020-01-06 01:00"),
    make_change_record(1, "2020-01-05 22:10", landed="2020-01-06 01:00"),
    make_change_record(2, "2020-01-06 08:00", pos=3),
    make_change_record(2, "2020-01-07 09:00", pos=4),
]


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        ("2020-01-05", (1, 1, 0, 0, 0)),
        ("2020-01-06", (3, 2, 1, 3, 1)),
        ("2020-01-07", (1, 1, 0, 0, 0)),
    ],
)
def test_single_day_audit_accounts_for_earlier_partitions(spark, source, day, expected):
    source.add("driver_changes", CHANGELOG)
    audit_df = changelog_arrival_audit(spark, source.dir, days=DayRange.parse(day))
    assert collect_sorted_rows(audit_df) == [("driver_changes", day, *expected)]
