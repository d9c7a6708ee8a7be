"""Column expressions for device timestamps.

Log timestamps have no time zone. Spark's pattern-based parsing, formatting and difference
functions use the session time zone and shift times that fall in a daylight-saving gap, so these
expressions operate on the calendar fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches yyyyMMddHHmmss but rejects year 0000 and second 60, both of which Spark would accept.
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{12}[0-5][0-9]\z"
# (position, width) of the year, month, day, hour, minute and second in that format.
_TIMESTAMP_FIELDS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def padded(number: Column, width: int = 2) -> Column:
    """Format an integer as a zero-padded string."""
    return F.lpad(number.cast("string"), width, "0")


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyyMMddHHmmss`` as ``timestamp_ntz``, returning null for invalid values."""
    fields = [
        F.substring(text, position, width).cast("int")
        for position, width in _TIMESTAMP_FIELDS
    ]
    return F.when(text.rlike(_TIMESTAMP_PATTERN), F.try_make_timestamp_ntz(*fields))


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyyMMddHHmmss``."""
    digits = F.year(timestamp).cast("long")
    for extract_field in (F.month, F.day, F.hour, F.minute, F.second):
        digits = digits * 100 + extract_field(timestamp)
    return padded(digits, 14)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz``."""
    return (end - start).cast("long")
