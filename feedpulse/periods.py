"""Reporting periods. Boundaries are at midnight UTC, regardless of the session time zone."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def parse_day(text: str) -> date:
    """Parse an ISO (2018-11-05) or day-first (05-11-2018) date. Month-first is not supported."""
    for date_format in ("%Y-%m-%d", "%d-%m-%Y"):
        try:
            return datetime.strptime(text, date_format).date()
        except ValueError:
            continue
    raise ValueError(f"{text!r} is not a date of the form YYYY-MM-DD or DD-MM-YYYY")


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def days_between(first: date, last: date, step: int = 1) -> list[date]:
    """Return every ``step``-th day from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"the last day {last} lies before the first day {first}")
    return [
        first + timedelta(offset) for offset in range(0, (last - first).days + 1, step)
    ]


@dataclass(frozen=True)
class Period:
    """A time range between two UTC midnights.

    Its filters compare the raw millisecond column with constants to allow predicate pushdown.
    """

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of_days(cls, first: date, last: date) -> "Period":
        """Create a period from the start of ``first`` to midnight at the end of ``last``."""
        return cls(first, last + timedelta(1))

    @classmethod
    def ending(cls, end: date, n_days: int) -> "Period":
        """Create a period covering the ``n_days`` days before the start of ``end``."""
        return cls(end - timedelta(n_days), end)

    @property
    def label(self) -> str:
        """The label used to name outputs that are stored per date range."""
        return f"{self.start}_to_{self.end}"

    def closed(self, column: str = "publish_ms") -> Column:
        """Return the predicate ``start <= time <= end``. Adjacent periods share their boundary."""
        return col(column).between(midnight_ms(self.start), midnight_ms(self.end))

    def half_open(self, column: str = "publish_ms") -> Column:
        """Return the predicate ``start <= time < end``."""
        return col(column).between(midnight_ms(self.start), midnight_ms(self.end) - 1)
