"""Time-zone independent time helpers.

Chain times are UTC.  These helpers go through Unix seconds so that results do
not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockmart.functions.hexcodec import col_

SECONDS_PER_DAY = 86_400


def from_unix(seconds: Column | str) -> Column:
    """Timestamp of Unix seconds."""
    return F.timestamp_seconds(col_(seconds))


def unix_day(seconds: Column | str) -> Column:
    """UTC date of Unix seconds."""
    return F.date_from_unix_date(F.floor(col_(seconds) / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return unix_day(F.unix_seconds(col_(ts)))


def minute_floor(ts: Column | str) -> Column:
    """Timestamp truncated to its minute (UTC)."""
    secs = F.unix_seconds(col_(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(60)))


def date_lit(value: str | _dt.date) -> Column:
    """A date literal from ``YYYY-MM-DD`` text or a ``date``."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def utc_timestamp_lit(value: str | _dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text (no zone means UTC) or a ``datetime``."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))


def to_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def days_before(as_of: str | _dt.date, days: int) -> _dt.date:
    return to_date(as_of) - _dt.timedelta(days=days)
