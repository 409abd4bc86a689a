"""Timestamp parsing, formatting and arithmetic.

Plant-local timestamps are ``timestamp_ntz``. Nothing here depends on the session time zone, so its
daylight saving time transitions never affect timestamps or durations.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# yyyy-MM-dd HH:mm:ss.SSS or yyyy/MM/dd HH:mm:ss.SSS, with all fields zero-padded.
_LOGGER_TIME_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d \d\d:\d\d:\d\d\.\d{3}\z"
_LENGTH_TO_SECONDS = len("yyyy-MM-dd HH:mm:ss")
_LENGTH_TO_MILLIS = len("yyyy-MM-dd HH:mm:ss.SSS")


def plant_time_literal(timestamp: datetime | str) -> Column:
    """Return a plant-local timestamp literal. A date without a time is treated as midnight."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def parse_logger_time(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in the logger format or a fallback Spark pattern; null if invalid."""
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    parsed = F.when(
        text.rlike(_LOGGER_TIME_PATTERN), normalized.try_cast("timestamp_ntz")
    )
    # Use the CSV parser because it parses by pattern without applying a time zone or raising.
    fallbacks = [
        F.from_csv(
            text, "time timestamp_ntz", {"timestampNTZFormat": pattern}
        ).getField("time")
        for pattern in fallback_formats
    ]
    return F.coalesce(parsed, *fallbacks)


def format_time(timestamp: Column) -> Column:
    """Format a plant-local timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncated, not rounded."""
    text = timestamp.cast("string")
    with_decimal_point = F.when(F.length(text) > _LENGTH_TO_SECONDS, text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, _LENGTH_TO_MILLIS, "0")


def to_utc_ntz(instant: Column) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def format_zoned_time(instant: Column, zone: str = "UTC") -> Column:
    """Print an instant in ``zone`` like ``2025-01-31 08:05:09.123 +0000``. Null stays null."""
    utc = to_utc_ntz(instant)
    if zone == "UTC":
        return F.concat(format_time(utc), F.lit(" +0000"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)
    offset_minutes = _interval_to_units(local - utc, "INTERVAL 1 MINUTE")
    offset_hhmm = (offset_minutes / 60).cast("long") * 100 + offset_minutes % 60
    return F.concat(format_time(local), F.format_string(" %+05d", offset_hhmm))


def millis_between(start: Column, end: Column) -> Column:
    """Return the milliseconds from ``start`` to ``end``, truncated towards zero."""
    return _interval_to_units(end - start, "INTERVAL 1 MILLISECOND")


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the start of a timestamp's tumbling window. Selecting it drops null timestamps."""
    return F.window(timestamp, f"{int(seconds)} seconds").getField("start")


def extract_date_from_path(path: Column) -> Column:
    """Parse the first eight consecutive digits in a path as ``yyyyMMdd``; null if invalid."""
    digits = F.regexp_extract(path, r"\d{8}", 0)
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(digits >= "0001", iso_date.try_cast("date"))


def _interval_to_units(interval: Column, unit: str) -> Column:
    return F.call_function("div", interval, F.expr(unit))
