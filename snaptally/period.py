"""The time range of a report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptally.functions.clock import timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """An inclusive UTC time range, given as timezone-naive datetimes."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError("a period takes UTC times without a zone")
        if self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def ending(cls, end: datetime, days: float) -> Period:
        """Create a period of the given number of days that ends at ``end``."""
        return cls(end - timedelta(days=days), end)

    def contains(self, column: str = "time") -> Column:
        """Return a predicate matching UTC timestamps within the period."""
        return F.col(column).between(
            timestamp_ntz_literal(self.start), timestamp_ntz_literal(self.end)
        )

    def touches(self, column: str = "day") -> Column:
        """Return a predicate matching dates or timestamps on any day that overlaps the period."""
        return F.col(column).cast("date").between(self.start.date(), self.end.date())

    def recent(self) -> Period:
        """Return the part of the period strictly after 00:00 on its second-to-last day."""
        midnight = datetime.combine(self.end.date() - timedelta(days=1), time.min)
        return Period(max(self.start, midnight + timedelta.resolution), self.end)

    def preceding(self) -> Period:
        """Return the period of the same length that ends where this one starts."""
        return Period(self.start - (self.end - self.start), self.start)
