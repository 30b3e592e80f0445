"""Conversions between epoch seconds, ISO strings and timestamps.

All functions use UTC and are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    octet_length,
    pmod,
    replace,
    rint,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

# Epochs at or above this are assumed to be milliseconds or finer: 1e10 seconds is the year 2286.
EPOCH_LIMIT = 1e10


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to UTC, treating naive datetimes as already in UTC."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is neither NaN nor infinite, preserving nulls."""
    return F.abs(value) < float("inf")


def is_valid_epoch(epoch: Column) -> Column:
    """Return whether ``epoch`` is in range, rejecting the default 0, milliseconds and NaN."""
    return (epoch > 0) & (epoch < EPOCH_LIMIT)


def slot(epoch: Column, bucket_seconds: float) -> Column:
    """Return the index of the fixed-width time bucket containing ``epoch``."""
    return floor(epoch / bucket_seconds)


def hour_of_day(epoch: Column) -> Column:
    """Return the hour (0-23) of any finite epoch, otherwise null."""
    return when(is_finite(epoch), pmod(floor(epoch / HOUR % 24), lit(24)).cast("int"))


def minute_start(epoch: Column) -> Column:
    """Convert a valid epoch to a timestamp truncated to the minute."""
    return timestamp_seconds(slot(epoch, MINUTE) * MINUTE)


def epoch_to_date(epoch: Column) -> Column:
    """Convert epoch seconds to a date, or null if the epoch is invalid."""
    return when(is_valid_epoch(epoch), date_from_unix_date(slot(epoch, DAY)))


def week_start(epoch: Column) -> Column:
    """Return the Monday of the week containing ``epoch``, or null if the epoch is invalid."""
    return trunc(epoch_to_date(epoch), "week")


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(unix_seconds(time), DAY))


def to_epoch(time: Column) -> Column:
    """Convert a timestamp to fractional epoch seconds."""
    return unix_micros(time) / 1e6


def from_epoch(epoch: Column) -> Column:
    """Convert epoch seconds to a timestamp, rounding half-even to the nearest microsecond.

    Only the fractional part is scaled, because multiplying the full epoch by a million loses the
    precision needed to round correctly.
    """
    seconds = epoch.cast("bigint")
    micros = rint((epoch - seconds) * 1e6).cast("bigint")
    return timestamp_micros(seconds * 1_000_000 + micros)


def is_readable(text: Column) -> Column:
    """Return whether ``text`` parses as a timestamp in the format produced by ``format_iso``."""
    return _parse_timestamp_ntz(text).isNotNull()


def parse_iso(text: Column) -> Column:
    """Zoneless text like ``2025-04-24T09:05:03.120000`` as a timestamp; null if unreadable."""
    return timestamp_seconds(
        (_parse_timestamp_ntz(text) - _unix_epoch_ntz()).try_cast("decimal(18,6)")
    )


def format_iso(time: Column) -> Column:
    """Format a timestamp as a naive ISO string with six-digit microseconds, omitted if zero."""
    micros = pmod(unix_micros(time), lit(1_000_000))
    fraction = when(micros > 0, lpad(micros.cast("string"), 6, "0"))
    return concat_ws(
        ".", replace(_format_utc_datetime(time), lit(" "), lit("T")), fraction
    )


def iso_text(moment: datetime) -> str:
    """Format a datetime to match ``format_iso``. The resulting strings sort chronologically."""
    return as_utc(moment).replace(tzinfo=None).isoformat()


def run_stamp(time: Column) -> Column:
    """Format a timestamp as a run id like ``20250424_090503``."""
    return translate(_format_utc_datetime(time), " -:", "_")


def format_run_id(moment: datetime) -> str:
    """Return the id of a run started at ``moment``, in the same format as ``run_stamp``."""
    return as_utc(moment).strftime("%Y%m%d_%H%M%S")


def _format_utc_datetime(time: Column) -> Column:
    """Format as ``2025-04-24 09:05:03`` in UTC; ``date_format`` would use the session time zone."""
    return timestamp_add("SECOND", unix_seconds(time), _unix_epoch_ntz()).cast("string")


def _parse_timestamp_ntz(text: Column) -> Column:
    """Check the format before casting, since Spark accepts bare years and ignores zone offsets."""
    matches_format = octet_length(text).isin(19, 26) & (substring(text, 11, 1) == "T")
    return when(matches_format, text).try_cast("timestamp_ntz")


def _unix_epoch_ntz() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")
