"""Calendar keys and timestamp parsing. Sessions run in UTC (see session.py)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day/month/year hour:minute, each of day, month, hour, minute one or two
# digits, a four-digit year and exactly one space.
DAY_FIRST_MINUTE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"

# yyyy-MM-dd HH:mm:ss with a space or T, optionally Z or a +HH:MM / -HH:MM offset.
REQUEST_TIMESTAMP = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])"
    r"(Z|[+-](?:0[0-9]|1[0-8]):[0-5][0-9])?\z"
)

# Text formats of the calendar parts used as lookup and partition keys.
CALENDAR_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd", "hour": "HH", "minute": "mm"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bar_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp (drops the time of day)."""
    return F.to_date(_col(c))


def calendar_parts(c: Column | str, parts: tuple[str, ...] = ("year", "month", "day", "hour", "minute")
                   ) -> dict[str, Column]:
    """Year and zero-padded month, day, hour and minute of a timestamp, as text."""
    c = _col(c)
    return {name: F.date_format(c, CALENDAR_FORMATS[name]) for name in parts}


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx)


def parse_day_first_minute(c: Column | str) -> Column:
    """Parse ``dd/MM/yyyy HH:mm`` (fields may be unpadded) into a UTC minute.

    Anything else, including impossible dates such as 31/02, seconds,
    two-digit years or surrounding spaces, gives NULL.
    """
    text = _col(c)
    p = DAY_FIRST_MINUTE
    ts = F.try_make_timestamp(
        _group(text, p, 3).cast("int"), _group(text, p, 2).cast("int"), _group(text, p, 1).cast("int"),
        _group(text, p, 4).cast("int"), _group(text, p, 5).cast("int"), F.lit(0).cast("decimal(16,6)"),
    )
    return F.when(text.rlike(p), ts)


def parse_request_timestamp(c: Column | str) -> Column:
    """Parse a request ``Date``: ``yyyy-MM-dd HH:mm:ss`` after trimming spaces.

    A ``T`` may replace the space; a trailing ``Z`` or ``+HH:MM`` offset is
    converted to UTC. Anything else gives NULL.
    """
    text = F.trim(_col(c))
    p = REQUEST_TIMESTAMP
    offset = _group(text, p, 7)
    zone = F.when(offset == "", F.lit("UTC")).when(offset == "Z", F.lit("UTC")).otherwise(offset)
    ts = F.try_make_timestamp(
        _group(text, p, 1).cast("int"), _group(text, p, 2).cast("int"), _group(text, p, 3).cast("int"),
        _group(text, p, 4).cast("int"), _group(text, p, 5).cast("int"),
        _group(text, p, 6).cast("decimal(16,6)"), zone,
    )
    return F.when(text.rlike(p), ts)


def standardize_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text, also accepting a T, Z or UTC offset."""
    return parse_request_timestamp(c)


def run_stamps(now: str) -> dict[str, Column]:
    """Stamps of a run time given as ``yyyy-MM-dd HH:mm:ss`` text.

    The clock is always an argument so that reruns give the same results.
    """
    ts = F.to_timestamp(F.lit(now), "yyyy-MM-dd HH:mm:ss")
    return {
        "scored_at": F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        "file_stamp": F.date_format(ts, "yyyy-MM-dd_HH-mm-ss"),
        "run_date": F.to_date(ts),
        "previous_day": F.date_sub(F.to_date(ts), 1),
    }
