"""Business date ranges, which parameterise every mart job."""

from __future__ import annotations

import calendar
import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

ONE_DAY = timedelta(days=1)


def parse_date(value: date | str) -> date:
    """Convert a date or a yyyy-MM-dd string to a date. Raise ValueError for any other string."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        raise ValueError(f"{value!r} is not a date written as yyyy-MM-dd")
    return date.fromisoformat(value)


def month_end(year: int, month: int) -> date:
    return date(year, month, calendar.monthrange(year, month)[1])


def month_before(day: date) -> date:
    """Return the same day of the previous month, clamped to that month's last day."""
    previous_month_end = day.replace(day=1) - ONE_DAY
    return previous_month_end.replace(day=min(day.day, previous_month_end.day))


@dataclass(frozen=True, order=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the period {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first} - {self.last}"

    @classmethod
    def of_day(cls, day: date) -> Period:
        return cls(day, day)

    @classmethod
    def spanning(cls, dates: Iterable[date]) -> Period:
        dates = list(dates)
        return cls(min(dates), max(dates))

    @classmethod
    def reported_on(cls, report_date: date) -> Period:
        """Return the one-month period ending the day before ``report_date``, which can be any day of the month."""
        return cls(month_before(report_date), report_date - ONE_DAY)

    @property
    def eve(self) -> date:
        """The day before the period; its closing balances are the period's opening balances."""
        return self.first - ONE_DAY

    def days(self) -> list[date]:
        return [
            self.first + offset * ONE_DAY
            for offset in range((self.last - self.first).days + 1)
        ]

    def shifted(self, days: int) -> Period:
        return Period(self.first + days * ONE_DAY, self.last + days * ONE_DAY)

    def holds(self, date_col: str) -> Column:
        """Return a predicate for ``date_col`` falling within the period, which Spark pushes down to the scan."""
        return expr(
            f"{date_col} >= DATE '{self.first}' AND {date_col} <= DATE '{self.last}'"
        )
