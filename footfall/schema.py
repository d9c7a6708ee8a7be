"""Column names and types of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The four commands that an app sends, as they appear in the logs.
SESSION_START = "STARTSESS"
PAGE_VIEW = "PAGEVIEW"
COMPONENT_USE = "EVENT"
SESSION_END = "ENDSESS"
COMMANDS = (SESSION_START, PAGE_VIEW, COMPONENT_USE, SESSION_END)

# Placeholder session id and token, shared by unrelated devices that have none of their own.
PLACEHOLDER_SESSION = "0"
PLACEHOLDER_TOKEN = "00000000-0000-0000-0000-000000000000"

# Default value for a missing dimension, converted to that dimension's letter case.
UNKNOWN = "UNKNOWN"

DIMENSIONS = ("country", "language", "device", "osversion", "resolution", "appversion")
USER_KEYS = ("appkey", "token")
SESSION_KEYS = ("appkey", "token", "session_id")

EVENT_COLUMNS = (
    "cmd",
    "appkey",
    "componentkey",
    "session_id",
    "utc_ts",
    "local_ts",
    "token",
    *DIMENSIONS,
    "log_date",
)
QUARANTINE_COLUMNS = ("source_file", "log_date", "line", "quality", "error")

# A column has the same type in every stored table; unlisted columns are strings.
_COLUMN_TYPES = {
    **dict.fromkeys(("log_date", "first_date", "snapshot_date"), DateType()),
    **dict.fromkeys(("old_date", "new_date", "our_date", "their_date"), DateType()),
    **dict.fromkeys(("utc_ts", "local_ts", "start_ts", "end_ts"), TimestampNTZType()),
    **dict.fromkeys(
        ("line_id", "line_count", "log_count", "batch_id", "settling"), LongType()
    ),
    **dict.fromkeys(
        ("users", "new_users", "sessions", "page_views", "length_s"), LongType()
    ),
    **dict.fromkeys(("delivered", "expected"), LongType()),
    "sketch": BinaryType(),
}


def table_schema(columns: Iterable[str]) -> StructType:
    """Build the schema of a stored table with the given columns."""
    return StructType(
        [StructField(c, _COLUMN_TYPES.get(c, StringType())) for c in columns]
    )


@dataclass(frozen=True)
class StateKind:
    """Definition of a first-seen table: its key columns and retention period in months."""

    name: str
    keys: tuple[str, ...]
    keep_months: int = 36

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.keys, "first_date", "utc_ts", "local_ts", *DIMENSIONS)

    @property
    def per_component(self) -> bool:
        return "componentkey" in self.keys


APP_STATE = StateKind("app", ("appkey", "token"))
COMPONENT_STATE = StateKind("component", ("appkey", "componentkey", "token"))
STATES = (APP_STATE, COMPONENT_STATE)
