"""Arithmetic on UTC `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    current_timestamp,
    expr,
    floor,
    hour,
    lit,
    timestamp_seconds,
    unix_date,
    unix_micros,
)

_EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Return a UTC `timestamp_ntz` literal. A naive `dt` is assumed to be in UTC."""
    if dt.tzinfo is not None:
        dt = dt.replace(tzinfo=None) - dt.utcoffset()
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(ts: Column) -> Column:
    """Convert a timezone-aware timestamp to a UTC `timestamp_ntz`."""
    return timestamp(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(ts)


def utc_now() -> Column:
    """Return the query execution time as a UTC `timestamp_ntz`."""
    return to_utc_ntz(current_timestamp())


def _exact_seconds(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed duration from `start` to `end` in fractional seconds."""
    return _exact_seconds(start, end).cast("double")


def epoch_seconds(ts: Column) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return floor(_exact_seconds(timestamp(_EPOCH), ts)).cast("bigint")


def from_utc_ntz(ts: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to a timezone-aware timestamp, as required for watermarks."""
    return timestamp_seconds(_exact_seconds(timestamp(_EPOCH), ts))


def epoch_hours(ts: Column) -> Column:
    """Return whole hours since the Unix epoch."""
    return unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)


def epoch_periods(ts: Column, period: timedelta) -> Column:
    """Return the number of periods since the Unix epoch, truncated towards zero."""
    return call_function("div", ts - timestamp(_EPOCH), lit(period))


def start_of_hour(ts: Column) -> Column:
    return timestamp(_EPOCH) + expr("INTERVAL '1' HOUR") * epoch_hours(ts)
