"""Date ranges, calendar attributes and timezone-naive timestamps."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = range(1, 13)
QUARTERS = range(1, 5)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"a period cannot start on {self.first} and end on {self.last}"
            )

    @classmethod
    def of_year(cls, year: int) -> Period:
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def contains(self, column: str) -> Column:
        """Return a simple range predicate that can be pushed down to Parquet row-group statistics."""
        return F.expr(f"{column} BETWEEN DATE '{self.first}' AND DATE '{self.last}'")

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def month_ends(self) -> list[date]:
        return [
            day for day in self.days() if day.day == monthrange(day.year, day.month)[1]
        ]


def date_literal(day: date) -> Column:
    return F.expr(f"DATE '{day}'")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return the wall-clock time as a TIMESTAMP_NTZ literal, independent of the session and system time zones."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None)}'")


def date_key(column: str) -> Column:
    """Convert a date to an integer yyyymmdd key."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def calendar_attributes(column: str) -> dict[str, Column]:
    """Return the date dimension attributes. Weekdays start at Sunday = 0; the fiscal year is the calendar year."""
    return {
        "date_sk": date_key(column),
        "day": F.dayofmonth(column),
        "month": F.month(column),
        "year": F.year(column),
        "quarter": F.quarter(column),
        "day_of_week": F.dayofweek(column) - 1,
        "day_name": F.date_format(column, "EEEE"),
        "month_name": F.date_format(column, "MMMM"),
        "is_weekend": F.dayofweek(column).isin(1, 7),
        "fiscal_year": F.year(column),
        "fiscal_quarter": F.quarter(column),
    }
