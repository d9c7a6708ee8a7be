"""Parsing, validation and formatting of collector log lines.

A file can contain two layouts::

    cmd||appkey||session_id||utctime||localtime||token||<six dimensions>
    EVENT||appkey||componentkey||session_id||utctime||localtime||token||<six dimensions>

Functions that read lines take a DataFrame with a ``line`` column and pass other columns through.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import format_timestamp, parse_timestamp
from footfall.functions.records import evaluate_once
from footfall.schema import COMMANDS, COMPONENT_USE, DIMENSIONS

# The field separator, and the two values that apps send for a missing field.
SEPARATOR = "||"
MISSING_VALUES = ("", "NULL")

# The error code of a valid line, and the codes classified as WASTE rather than MALFORMED.
NO_ERROR = "NONE"
UNPARSEABLE_ERRORS = ("EMPTYLINE", "ERRORFIELDCOUNT")

_COMMON_FIELDS = ("session_id", "utc_text", "local_text", "token", *DIMENSIONS)
FIELDS = ("cmd", "appkey", "componentkey", *_COMMON_FIELDS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into unvalidated string ``FIELDS``, dropping lines that match neither layout."""
    return _with_fields(lines.filter(_has_command_prefix())).filter(_has_all_fields())


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's fields, parsed timestamps, first validation ``error`` and ``quality`` level."""
    parsed = _with_fields(lines).select(
        "*",
        evaluate_once(
            utc_ts=parse_timestamp(F.col("utc_text")),
            local_ts=parse_timestamp(F.col("local_text")),
        ),
    )
    return parsed.withColumn("error", _first_error()).withColumn(
        "quality", _quality_level()
    )


def is_valid() -> Column:
    """Return whether a line passed validation and may go downstream. Missing dimensions are allowed."""
    return F.col("error") == NO_ERROR


def is_valid_key(key: Column) -> Column:
    """Return whether a field is a valid app or component key: present and alphanumeric."""
    return ~(key.isin(*MISSING_VALUES) | key.rlike("[^a-zA-Z0-9]"))


def format_lines(events: DataFrame) -> DataFrame:
    """Serialize events to ``log_date, line`` in the collector format, without quoting or escaping."""
    component = F.when(
        F.col("cmd") == COMPONENT_USE, F.coalesce("componentkey", F.lit(""))
    )
    timestamps = [format_timestamp(F.col(name)) for name in ("utc_ts", "local_ts")]
    fields = [
        "cmd",
        "appkey",
        component,
        "session_id",
        *timestamps,
        "token",
        *DIMENSIONS,
    ]
    return events.select("log_date", F.concat_ws(SEPARATOR, *fields).alias("line"))


def _with_fields(lines: DataFrame) -> DataFrame:
    """Add ``FIELDS`` for both layouts in one pass. Any extra text stays in the last field."""
    line, parts = F.col("line"), F.col("parts")
    has_component = line.startswith(COMPONENT_USE)
    offset = has_component.cast("int")
    split_line = F.split(line, r"\|\|", offset + (len(FIELDS) - 1))
    return (
        # Extract the command from the raw line so that filters on it are pushed below the split.
        lines.withColumn("cmd", F.substring_index(line, SEPARATOR, 1))
        .select("*", evaluate_once(parts=split_line, shift=offset))
        .selectExpr(
            "*",
            "get(parts, 1) AS appkey",
            "if(shift = 1, get(parts, 2), NULL) AS componentkey",
            *(
                f"get(parts, shift + {n}) AS {name}"
                for n, name in enumerate(_COMMON_FIELDS, 2)
            ),
        )
        .drop(parts, "shift")
    )


def _has_command_prefix() -> Column:
    return reduce(operator.or_, map(F.col("line").startswith, COMMANDS))


def _has_all_fields() -> Column:
    return F.col(FIELDS[-1]).isNotNull()


def _is_missing(name: str) -> Column:
    return F.col(name).isin(*MISSING_VALUES)


def _first_error() -> Column:
    cmd = F.col("cmd")
    return (
        F.when(F.col("line") == "", "EMPTYLINE")
        .when(~_has_command_prefix(), "ERRORCMD")
        .when(~_has_all_fields(), "ERRORFIELDCOUNT")
        .when(~cmd.isin(*COMMANDS), "ERRORCMD")
        .when(~is_valid_key(F.col("appkey")), "ERRORAPPKEY")
        .when(
            (cmd == COMPONENT_USE) & ~is_valid_key(F.col("componentkey")),
            "ERRORCOMPONENTKEY",
        )
        .when(_is_missing("session_id"), "ERRORSESSION")
        .when(F.isnull("utc_ts") | F.isnull("local_ts"), "ERRORTIME")
        .when(_is_missing("token"), "ERRORTOKEN")
        .otherwise(NO_ERROR)
    )


def _quality_level() -> Column:
    return (
        F.when(F.col("error").isin(*UNPARSEABLE_ERRORS), "WASTE")
        .when(~is_valid(), "MALFORMED")
        .when(reduce(operator.or_, map(_is_missing, DIMENSIONS)), "WELLFORMED")
        .otherwise("CLEAN")
    )
