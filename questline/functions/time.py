"""Timestamp literals and conversions (session time zone is UTC)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime; naive input is read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def as_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for an instant (folded to a constant by Catalyst)."""
    inst = parse_instant(value)
    return F.lit(inst.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")).cast("timestamp")


def as_date(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return F.lit(value.isoformat()).cast("date")


def iso_utc(col: Column) -> Column:
    """ISO-8601 text with an explicit offset, e.g. ``2026-03-01T01:30:16+00:00`` (never ``Z``).

    Microseconds are written where there are any, so that the text reads back as the same instant.
    """
    whole = F.unix_micros(col) % 1_000_000 == 0
    return F.when(whole, F.date_format(col, "yyyy-MM-dd'T'HH:mm:ssxxx")).otherwise(F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"))


def micros(col: Column) -> Column:
    return F.unix_micros(col)


def seconds_between_micros(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole microseconds (long)."""
    return F.unix_micros(later) - F.unix_micros(earlier)
