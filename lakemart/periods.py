"""Business date ranges, hourly partition ranges and the time zone conversions between them."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)


def epoch_millis(timestamp: datetime) -> int:
    """Return milliseconds since the Unix epoch. Naive datetimes are treated as UTC, not as system local time."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return (timestamp - _EPOCH) // timedelta(milliseconds=1)


def epoch_seconds(timestamp: datetime) -> int:
    """Return whole seconds since the Unix epoch."""
    return epoch_millis(timestamp) // 1000


def epoch_hour(timestamp: datetime) -> int:
    """Return whole hours since the Unix epoch."""
    return epoch_seconds(timestamp) // 3600


def hour_partition_values(timestamp: datetime) -> tuple[str, str]:
    """Return the ``dt`` and ``hour`` partition values for a UTC timestamp."""
    return f"{timestamp:%Y-%m-%d}", f"{timestamp:%H}"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of consecutive days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def single(cls, day: date) -> DayRange:
        return cls(day, day)

    @classmethod
    def ending(cls, last: date, num_days: int) -> DayRange:
        return cls(last - (num_days - 1) * DAY, last)

    @classmethod
    def month_of(cls, day: date) -> DayRange:
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def parse(cls, text: str) -> DayRange:
        """Parse a string such as ``2020-01-07`` or ``2020-01-01..2020-01-07``."""
        first, _, last = text.partition("..")
        return cls(date.fromisoformat(first), date.fromisoformat(last or first))

    def __str__(self) -> str:
        return f"{self.first}..{self.last}"

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + offset * DAY for offset in range(len(self)))

    def split(self, max_days: int) -> list[DayRange]:
        """Split the range into consecutive chunks of at most ``max_days`` days."""
        return [
            DayRange(first, min(first + (max_days - 1) * DAY, self.last))
            for first in list(self)[::max_days]
        ]

    @property
    def labels(self) -> list[tuple[str]]:
        """The ``(dt,)`` partition value of every day."""
        return [(day.isoformat(),) for day in self]


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of UTC hours from ``first`` to ``last``, in increments of ``step`` hours."""

    first: datetime
    last: datetime
    step: int = 1

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends at {self.last}, before it starts at {self.first}"
            )

    @classmethod
    def single(cls, day: date, hour: int) -> HourRange:
        timestamp = datetime.combine(day, time(hour))
        return cls(timestamp, timestamp)

    @classmethod
    def parse(cls, text: str) -> HourRange:
        """Parse a string such as ``2020-01-07T01`` or ``2020-01-07T00..2020-01-07T23``."""
        first, _, last = text.partition("..")
        return cls(
            *(
                datetime.strptime(bound, "%Y-%m-%dT%H")
                for bound in (first, last or first)
            )
        )

    def __str__(self) -> str:
        return f"{self.first:%Y-%m-%dT%H}..{self.last:%Y-%m-%dT%H}"

    def __len__(self) -> int:
        return (self.last - self.first) // (self.step * HOUR) + 1

    def __iter__(self) -> Iterator[datetime]:
        return (self.first + offset * self.step * HOUR for offset in range(len(self)))

    @property
    def labels(self) -> list[tuple[str, str]]:
        """The ``(dt, hour)`` partition values of every hour."""
        return [hour_partition_values(timestamp) for timestamp in self]


@dataclass(frozen=True)
class Zone:
    """A business time zone with a whole-hour UTC offset, so that a local day maps to 24 hourly partitions."""

    offset_hours: int

    @property
    def offset_seconds(self) -> int:
        return self.offset_hours * 3600

    def start_of(self, day: date) -> datetime:
        """Return the UTC timestamp at which a local day starts."""
        return datetime.combine(day, time()) - self.offset_hours * HOUR

    def bounds_of(self, days: DayRange) -> tuple[datetime, datetime]:
        """Return the UTC start (inclusive) and end (exclusive) of a range of local days."""
        return self.start_of(days.first), self.start_of(days.last + DAY)

    def closing_hour(self, day: date) -> datetime:
        """Return the last UTC hour of a local day, e.g. 22:00 for UTC+1."""
        return self.start_of(day + DAY) - HOUR

    def closing_hours(self, days: DayRange) -> HourRange:
        return HourRange(
            self.closing_hour(days.first), self.closing_hour(days.last), step=24
        )

    def hours_of(self, days: DayRange) -> HourRange:
        return HourRange(self.start_of(days.first), self.closing_hour(days.last))

    def yesterday(self) -> date:
        """Return the most recent complete local day."""
        return (datetime.now(timezone.utc) + self.offset_hours * HOUR).date() - DAY


UTC = Zone(0)
