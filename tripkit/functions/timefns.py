"""Wall-clock time helpers.

Trip times are ``timestamp_ntz``: wall-clock values with no zone. Literals
are built from ISO text cast to ``timestamp_ntz`` or ``date``, so no helper
here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _iso(value) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():  # compact yyyymmdd
        return f"{text[:4]}-{text[4:6]}-{text[6:]}"
    return text


def timestamp_literal(value) -> Column:
    """Midnight of an ISO date, or an ISO timestamp, as a ``timestamp_ntz`` literal."""
    return F.lit(_iso(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    """An ISO or compact (yyyymmdd) date as a ``date`` literal."""
    return F.lit(_iso(value)[:10]).cast("date")


def in_time_range(ts: Column, start, end) -> Column:
    """Half-open wall-clock range ``start <= ts < end``; NULL never matches."""
    return (ts >= timestamp_literal(start)) & (ts < timestamp_literal(end))


def on_date(ts: Column, day) -> Column:
    """Rows whose wall-clock timestamp falls on one calendar day.

    Written as a half-open timestamp range rather than a date cast so that
    the comparison is on the stored column itself.
    """
    start = dt.date.fromisoformat(_iso(day)[:10])
    return in_time_range(ts, start, start + dt.timedelta(days=1))


def in_year(ts: Column, year: int) -> Column:
    return in_time_range(ts, dt.date(year, 1, 1), dt.date(year + 1, 1, 1))


def date_between(d: Column, first, last) -> Column:
    """Calendar-date range with both ends included."""
    return d.between(date_literal(first), date_literal(last))


def month_label(ts: Column) -> Column:
    """'yyyy-MM' of a wall-clock timestamp or date; NULL stays NULL."""
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d", F.year(ts), F.month(ts)))


def month_start(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(ts), "month")


def outside_file_month(ts: Column, file_month: Column) -> Column:
    """Whether a time is missing or not in the month that 'yyyy-MM' text names."""
    return ts.isNull() | ~month_start(ts).eqNullSafe(file_month.try_cast("date"))


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock timestamp, zone-free.

    Built from the calendar date and the clock fields, so differences of
    two values are true wall-clock durations whatever the session zone.
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )
