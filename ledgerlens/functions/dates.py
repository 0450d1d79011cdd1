"""Reporting clock, periods and calendar arithmetic on naive local timestamps."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def ts_lit(value: datetime | date) -> Column:
    """A ``timestamp_ntz`` literal; avoids any time-zone conversion of the Python value."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(TimestampNTZType())


def month_start(value: datetime | date) -> datetime:
    return datetime(value.year, value.month, 1)


def add_months(value: datetime, months: int) -> datetime:
    """Calendar month shift that clamps the day to the month end and keeps the time of day."""
    total = value.year * 12 + (value.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    day = min(value.day, calendar.monthrange(year, month)[1])
    return value.replace(year=year, month=month, day=day)


@dataclass(frozen=True)
class Period:
    """An inclusive range of issue or order times, ``start <= ts <= end``."""

    start: datetime
    end: datetime

    def contains(self, c: str | Column) -> Column:
        col = F.col(c) if isinstance(c, str) else c
        return col.between(ts_lit(self.start), ts_lit(self.end))

    def shifted(self, months: int) -> "Period":
        """Both bounds moved by whole calendar months, each clamped to its month's end."""
        return Period(add_months(self.start, months), add_months(self.end, months))

    @property
    def start_month(self) -> tuple[int, int]:
        return self.start.year, self.start.month


def customer_period(first: date, last: date) -> Period:
    """Customer reports run from the first day's midnight to 23:59:00 on the last day."""
    return Period(datetime.combine(first, time()), datetime.combine(last, time(23, 59)))


def day_period(first: date, last: date) -> Period:
    """Channel and quota reports end at midnight *starting* the last day, which drops its hours."""
    return Period(datetime.combine(first, time()), datetime.combine(last, time()))


def month_label(c: str | Column) -> Column:
    """Calendar month as ``yyyy/MM``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy/MM")


def days_between(later: Column, earlier: Column) -> Column:
    """Midnights crossed from ``earlier`` to ``later``: the difference of calendar dates."""
    return F.datediff(later.cast("date"), earlier.cast("date"))


def shift_months(c: Column, months: int) -> Column:
    """Month shift of a timestamp column that keeps the time of day (``add_months`` drops it)."""
    return F.timestamp_add("MONTH", F.lit(months), c)
