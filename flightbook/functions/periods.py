"""Month and quarter helpers. Months are YYYY-MM strings, matching the billing source."""

import re
from calendar import monthrange
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from flightbook.functions.sql_text import is_in, literal

# Pacing uses an explicit as-of date instead of the current date so that rebuilds are reproducible.
DEFAULT_AS_OF = date(2026, 6, 30)


def month_of(date_expr: str) -> str:
    """Build SQL that formats a date as YYYY-MM, at half the per-row cost of `date_format`."""
    return f"concat(lpad(string(year({date_expr})), 4, '0'), '-', lpad(string(month({date_expr})), 2, '0'))"


def is_month(expression: str) -> str:
    """Build a predicate that checks whether a string expression has the YYYY-MM format."""
    return f"{expression} RLIKE " + literal(r"\A[0-9]{4}-[0-9]{2}\z")


def month_start(month: str) -> date:
    return date.fromisoformat(f"{month}-01")


def month_end(month: str) -> date:
    start = month_start(month)
    return start.replace(day=monthrange(start.year, start.month)[1])


def _offset_month(day: date, offset: int) -> str:
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return f"{year:04d}-{month + 1:02d}"


def months_through(day: date, count: int) -> list[str]:
    """Return `count` consecutive months ending with the month of `day`."""
    return [_offset_month(day, offset) for offset in range(1 - count, 1)]


def months_from(day: date, count: int) -> list[str]:
    """Return `count` consecutive months starting with the month of `day`."""
    return [_offset_month(day, offset) for offset in range(count)]


def whole_months(days: Iterable[date]) -> list[str]:
    """Return the months covered by `days`, or an empty list if any month is incomplete."""
    distinct_days = set(days)
    months = sorted({_offset_month(day, 0) for day in distinct_days})
    return (
        months
        if len(distinct_days) == sum(month_end(month).day for month in months)
        else []
    )


def date_range_filter(column: str, days: Iterable[date]) -> str:
    """Build a predicate that matches exactly the given days.

    Uses date ranges because, unlike a long IN list, they are pushed down to the scan.
    """
    groups = groupby(
        enumerate(sorted(set(days))), lambda entry: entry[1].toordinal() - entry[0]
    )
    runs = ([day for _, day in group] for _, group in groups)
    ranges = (
        f"{column} BETWEEN {literal(run[0])} AND {literal(run[-1])}" for run in runs
    )
    return f"({' OR '.join(ranges) or 'false'})"


def reporting_month_filter(months: Sequence[str]) -> str:
    """Build a predicate that filters the delivery fact to the given reporting months.

    The month list prunes partitions of the stored fact. The implied date range is pushed down to
    the Parquet scan when the fact is derived from the source.
    """
    start_date = month_start(min(months))
    end_date = month_end(max(months))
    return (
        f"{is_in('reporting_month', months)}"
        f" AND event_date_local BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )


@dataclass(frozen=True)
class Quarter:
    """A calendar quarter."""

    year: int
    number: int

    @classmethod
    def containing(cls, day: date) -> "Quarter":
        return cls(day.year, (day.month + 2) // 3)

    @classmethod
    def parse(cls, text: str) -> "Quarter":
        """Parse a quarter string such as 2026Q2."""
        match = re.fullmatch(r"(\d{4})-?Q([1-4])", text.upper())
        if not match:
            raise ValueError(f"{text!r} is not a quarter such as 2026Q2")
        return cls(int(match[1]), int(match[2]))

    @property
    def months(self) -> list[str]:
        return months_through(date(self.year, self.number * 3, 1), 3)

    def __str__(self) -> str:
        return f"Q{self.number} {self.year}"


DEFAULT_QUARTER = Quarter.containing(DEFAULT_AS_OF)
