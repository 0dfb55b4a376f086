"""Date ranges used by loads, purges and the date dimension."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

type Bound = date | datetime | str


def parse_day(bound: Bound) -> date:
    """Convert a date, datetime or ISO 8601 string to a date. Raise `ValueError` for anything else."""
    if isinstance(bound, str):
        bound = datetime.fromisoformat(bound)
    if not isinstance(bound, date):
        raise ValueError(f"not a date: {bound!r}")
    return bound.date() if isinstance(bound, datetime) else bound


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: Bound, end: Bound) -> Period:
        """Parse the bounds into a period. Raise `ValueError` if they are invalid or reversed."""
        period = cls(parse_day(start), parse_day(end))
        if period.start > period.end:
            raise ValueError(f"the period {period} ends before it starts")
        return period

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"


# The range covered by the date dimension. Reports treat dates outside it as data entry errors.
CALENDAR = Period(date(2010, 1, 1), date(2110, 12, 30))
