"""Parsing of the export's wall-clock time text into ``timestamp_ntz``.

The exports write times as ``M/D/YYYY  h:mm AM`` (unpadded fields, usually two spaces
before the hour) and dates as ``M/D/YYYY``. Parsing is strict: text that does not match
the layout, or that names an impossible date or time, gives null rather than an error, so
bad rows can be set aside instead of failing the job.

The text is parsed by Spark's own formatter with an explicit ``+0000`` offset and turned
into a zone-less timestamp by adding the instant's microseconds to the epoch, so the
result never depends on the session time zone (no daylight-saving gaps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_FORMAT = "M/d/yyyy h:mm a Z"
DATE_FORMAT = "M/d/yyyy Z"


def squeeze_spaces(text: Column) -> Column:
    """Collapse each run of spaces to one space."""
    return F.regexp_replace(text, " +", " ")


def _wall_clock(text: Column, fmt: str) -> Column:
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def parse_datetime_text(text: Column) -> Column:
    """``M/D/YYYY h:mm AM|PM`` (runs of spaces as one) to ``timestamp_ntz``, null if unreadable."""
    return _wall_clock(squeeze_spaces(text), DATETIME_FORMAT)


def parse_date_text(text: Column) -> Column:
    """``M/D/YYYY`` to ``timestamp_ntz`` at midnight, null if unreadable."""
    return _wall_clock(text, DATE_FORMAT)


def has_single_space_before_hour(text: Column) -> Column:
    """True when the date and the hour are separated by exactly one space."""
    return text.rlike(r"^\S+ \S")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from one wall-clock time to another, truncated toward zero. The session
    time zone has no part in it, so a clock change adds or removes nothing."""
    return (later - earlier).cast("interval second").cast("long")
