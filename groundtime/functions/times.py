"""Timestamp parsing and field extraction. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    cos,
    dayofmonth,
    expr,
    find_in_set,
    hour,
    lit,
    minute,
    pmod,
    raise_error,
    second,
    sin,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Month abbreviations used in the ADS-B feed.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

CALENDAR_FIELDS = {
    "year": year,
    "month": F.month,
    "day": dayofmonth,
    "hour": hour,
    "minute": minute,
    "second": second,
}
CLOCK_PERIODS = {"hour": 24, "minute": 60, "second": 60}

_CLOCK_PATTERN = r"\d\d:\d\d:\d\d"
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d {_CLOCK_PATTERN}(?:\.\d{{1,6}})?\z"
_POSITIONAL_TIMESTAMP_PATTERN = rf"(?s)\A\d\d.{{5}}(?!0000)\d{{4}}.{_CLOCK_PATTERN}"


def _cast_utc_timestamp(*parts: Column) -> Column:
    """Concatenate the parts and cast them to a UTC timestamp.

    Spark's cast is fast and validates dates, but accepts many formats, so callers also check the patterns above.
    """
    return concat(*parts, lit("Z")).try_cast("timestamp_ltz")


def parse_timestamp(text: Column, *, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with up to six fractional digits.

    The entire string must be a valid timestamp. Invalid input returns null, or fails the job if ``strict``.
    """
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), _cast_utc_timestamp(text))
    if not strict:
        return parsed
    return coalesce(
        parsed, when(text.isNotNull(), raise_error(concat(lit("Not a time: "), text)))
    )


def parse_positional_timestamp(text: Column) -> Column:
    """Read text like ``05-Mar-2021 14:07:09`` by character position, as whole epoch seconds.

    The separators between the parts and anything after the seconds are ignored. Parts that form
    no real time give null.
    """
    month = find_in_set(text.substr(4, 3), lit(",".join(MONTHS)))
    date = concat_ws("-", text.substr(8, 4), month.cast("string"), text.substr(1, 2))
    timestamp = _cast_utc_timestamp(date, lit(" "), text.substr(13, 8))
    return when(text.rlike(_POSITIONAL_TIMESTAMP_PATTERN), unix_seconds(timestamp))


def epoch_seconds(timestamp: Column) -> Column:
    """Return fractional seconds since the Unix epoch."""
    return unix_micros(timestamp) / MICROS_PER_SECOND


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), expr("timestamp_ntz'1970-01-01'")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return to_utc_ntz(timestamp).cast("date").cast("string").substr(1, 7)


def floor_to(time: Column, width: int | Column) -> Column:
    """Round an integer time down to a multiple of ``width``."""
    return time - pmod(time, lit(width))


def micros_to_seconds(micros: Column) -> Column:
    """Convert epoch microseconds to epoch seconds, rounding down."""
    return unix_seconds(timestamp_micros(micros))


def calendar_parts(
    timestamp_ntz: Column, fields: Sequence[str] = tuple(CALENDAR_FIELDS)
) -> dict[str, Column]:
    """Extract the given calendar fields from a :func:`to_utc_ntz` value."""
    return {field: CALENDAR_FIELDS[field](timestamp_ntz) for field in fields}


def encode_cyclical_time(timestamp_ntz: Column) -> dict[str, Column]:
    """Encode hour, minute and second as cyclical features, so that 23:59 is adjacent to 00:00.

    Each field produces ``<field>_sin`` and ``<field>_cos``, shifted into the range 0 to 2.
    """
    features = {}
    for field, period in CLOCK_PERIODS.items():
        angle = CALENDAR_FIELDS[field](timestamp_ntz) * math.tau / period
        features[f"{field}_sin"] = sin(angle) + 1
        features[f"{field}_cos"] = cos(angle) + 1
    return features
