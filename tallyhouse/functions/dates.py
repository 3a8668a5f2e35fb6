"""Calendar keys, day arithmetic and month-first text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.config import Calendar

_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sale_day(ts="sold_at") -> Column:
    """Calendar day of a timestamp without time zone."""
    return F.to_date(_c(ts))


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date."""
    return F.trunc(F.to_date(_c(ts)), "month")


def date_key(day) -> Column:
    """A date as a yyyyMMdd integer."""
    d = _c(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_key(day, calendar: Calendar) -> Column:
    """yyyyMMdd key of a day inside the calendar, else null."""
    d = _c(day)
    inside = d.between(F.lit(calendar.start), F.lit(calendar.end))
    return F.when(inside, date_key(d))


def is_midnight(ts) -> Column:
    """True when a timestamp is exactly 00:00:00.000000."""
    t = _c(ts)
    return t == F.to_date(t).cast("timestamp_ntz")


def exact_calendar_key(ts, calendar: Calendar) -> Column:
    """Calendar key only for timestamps exactly at midnight of a calendar day.

    This is how a date column compares with a full timestamp: only midnight
    is equal to the day.
    """
    t = _c(ts)
    return F.when(is_midnight(t), calendar_key(F.to_date(t), calendar))


def parse_mdy(text) -> Column:
    """Month/day/four-digit-year text to a date, zero padding optional.

    Anything that is not a real date in that reading gives null; the text is
    never re-read day-first.
    """
    t = _c(text)
    parsed = F.to_date(F.try_to_timestamp(t, F.lit("M/d/yyyy")))
    return F.when(t.rlike(_MDY_SHAPE), parsed)
