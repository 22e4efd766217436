"""Timestamps and time ranges used as job parameters."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatecast.functions.instants import INSTANT_PATTERN


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    """Create a UTC datetime at the start of the given hour."""
    return datetime(year, month, day, hour, tzinfo=UTC)


def parse_instant(text: str | None) -> datetime:
    """Read a text like 2024-03-18T00:00:00.000Z; raise ValueError for anything else."""
    if text is None or not re.fullmatch(INSTANT_PATTERN, text):
        raise ValueError(f"{text!r} is not written like 2024-03-18T00:00:00.000Z")
    try:
        return datetime.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real instant: {error}") from error


@dataclass(frozen=True)
class TimeRange:
    """A time range from `start` to `end`, inclusive if `closed`. A reversed range is empty."""

    start: datetime
    end: datetime
    closed: bool = True

    def __post_init__(self) -> None:
        if self.start.tzinfo is None or self.end.tzinfo is None:
            raise ValueError("the bounds of a time range need a time zone")

    @classmethod
    def parse(cls, start: str | None, end: str | None) -> Self:
        """Parse both bounds with `parse_instant`."""
        return cls(parse_instant(start), parse_instant(end))

    @classmethod
    def of_days(cls, first: date, last: date) -> Self:
        """Return the range covering the full UTC days from `first` through `last`."""
        return cls(
            datetime.combine(first, time.min, UTC),
            datetime.combine(last, time.max, UTC),
        )

    @classmethod
    def around(cls, days: Iterable[str]) -> Self:
        """Return the smallest range covering the Spark-formatted dates; empty if there are none."""
        dates = [
            date.max if day.startswith("+") else date.fromisoformat(day) for day in days
        ]
        return cls.of_days(min(dates, default=date.max), max(dates, default=date.min))

    def days_among(self, days: Iterable[str]) -> list[str]:
        """Filter ISO date strings to the UTC days that the range spans."""
        first = self.first_day.isoformat()
        last = self.last_day.isoformat()
        return [day for day in days if first <= day <= last]

    @property
    def first_day(self) -> date:
        return self.start.astimezone(UTC).date()

    @property
    def last_day(self) -> date:
        return self.end.astimezone(UTC).date()

    @property
    def ends_before_last_day(self) -> bool:
        return not self.closed and self.end.astimezone(UTC).time() == time.min

    def whole_seconds(self) -> Self:
        """Return the range with both bounds truncated to whole seconds."""
        start, end = (bound.replace(microsecond=0) for bound in (self.start, self.end))
        return replace(self, start=start, end=end)

    def interior(self) -> Self:
        """Return the range with both bounds exclusive."""
        return replace(self, closed=False)

    def contains(self, column: str) -> Column:
        """Return a range predicate on `column` that Spark can push down to the source."""
        timestamp = F.col(column)
        if self.closed:
            return timestamp.between(self.start, self.end)
        return (timestamp > self.start) & (timestamp < self.end)
