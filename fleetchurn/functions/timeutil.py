"""UTC calendar helpers that do not depend on the session time zone.

Purchase and load times are absolute instants; days, months and midnights are
taken in UTC, as the tables define them, even when a session runs in another
zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(86_400))


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def as_date(value) -> _dt.date:
    """Accept a date, datetime or ISO text and return a ``datetime.date``."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_utc_datetime(value) -> _dt.datetime:
    """Accept a datetime or ISO text; naive values are taken as UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def lit_utc_timestamp(value) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    instant = as_utc_datetime(value)
    micros = int(instant.timestamp()) * 1_000_000 + instant.microsecond
    return F.timestamp_micros(F.lit(micros))


def lit_date(value) -> Column:
    """A date literal."""
    return F.lit(as_date(value))
