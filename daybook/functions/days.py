"""Local calendar days in an IANA time zone and their UTC bounds."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Moscow"


def check_zone(zone: str) -> ZoneInfo:
    """The zone object, or ``ValueError`` for a name the zone database does not know."""
    try:
        return ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, TypeError):
        raise ValueError(f"unknown time zone: {zone!r}") from None


def local_date(ts: Column, zone: str | Column) -> Column:
    """Calendar date of an instant in ``zone``, a name or a column of names (the session zone is pinned to UTC)."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def day_start(day: Column, zone: str) -> Column:
    """UTC instant of the local midnight that starts ``day``."""
    return F.to_utc_timestamp(day.cast("timestamp"), zone)


def day_end(day: Column, zone: str) -> Column:
    """UTC instant of the local midnight that starts the next day; each midnight converts alone."""
    return day_start(F.date_add(day, 1), zone)


def utc_bounds(first: dt.date, last: dt.date, zone: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC interval covering local days ``first`` to ``last`` inclusive.

    Used as a literal range filter on ``sent_at`` so the scan pushes it down; the derived local
    date is never pushed by itself.
    """
    tz = check_zone(zone)
    start = dt.datetime.combine(first, dt.time.min, tz).astimezone(dt.UTC)
    end = dt.datetime.combine(last + dt.timedelta(days=1), dt.time.min, tz).astimezone(dt.UTC)
    return start, end


def parse_clock(as_of: str | dt.datetime) -> dt.datetime:
    """An aware clock time; a naive one is an error."""
    value = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if value.tzinfo is None or value.utcoffset() is None:
        raise ValueError("the clock time must carry a UTC offset")
    return value


def previous_local_day(as_of: str | dt.datetime, zone: str = DEFAULT_ZONE) -> dt.date:
    """The local day before ``as_of`` in ``zone``: the default digest date."""
    tz = check_zone(zone)
    return parse_clock(as_of).astimezone(tz).date() - dt.timedelta(days=1)


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value
