"""Timestamp parsing and UTC date helpers, all independent of the session time zone."""

import re
from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of a Spark timestamp.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_FORMAT_FIELD_PATTERN = re.compile("YYYY|MM|DD|hh|mm|ss")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null for invalid input.

    The format is ``YYYY-MM-DD``, ``T`` or a space, ``hh:mm:ss``, up to six fractional digits and an
    optional ``Z`` or offset. The default zone is UTC. The regexes enforce the format because
    Spark's cast is more lenient, while the cast rejects invalid dates, times and offsets.
    """
    with_zone = when(text.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(text, lit("Z"))
    )
    return with_zone.try_cast("timestamp")


def parse_timestamp_with_format(text: Column, fmt: str) -> Column:
    """The UTC instant that text of exactly a layout such as ``DD/MM/YYYY hh:mm`` names, or null.

    ``YYYY``, ``MM``, ``DD``, ``hh``, ``mm`` and ``ss`` stand for as many ASCII digits, and all else
    for itself. The date is required, and an absent part of the time is 0.
    """
    fields = _FORMAT_FIELD_PATTERN.findall(fmt)
    if len(set(fields)) < len(fields) or not {"YYYY", "MM", "DD"} <= set(fields):
        raise ValueError(
            f"the time layout {fmt!r} needs YYYY, MM and DD, and no field twice"
        )
    pattern = _FORMAT_FIELD_PATTERN.sub(
        lambda field: f"([0-9]{{{len(field[0])}}})", re.escape(fmt)
    )
    iso_replacement = _FORMAT_FIELD_PATTERN.sub(
        lambda field: f"${fields.index(field[0]) + 1}" if field[0] in fields else "00",
        "YYYY-MM-DD hh:mm:ss",
    )
    iso_text = regexp_replace(text, pattern, iso_replacement)
    return when(text.rlike(rf"\A{pattern}\z"), parse_iso_timestamp(iso_text))


def period_index(micros: Column, period_micros: int) -> Column:
    """Return a time's period index since the Unix epoch, using exact integer floor division."""
    return call_function(
        "div", micros - pmod(micros, lit(period_micros)), lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(unix_micros(timestamp), DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def is_on_utc_date(timestamp: Column, day: date) -> Column:
    """Check whether a timestamp falls on a UTC date, using a range to allow predicate pushdown."""
    start = int(datetime.combine(day, time.min, UTC).timestamp()) * SECOND
    first, last = (timestamp_micros(lit(micros)) for micros in (start, start + DAY - 1))
    return timestamp.between(first, last)
