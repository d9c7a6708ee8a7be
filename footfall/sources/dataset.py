"""A folder of unpartitioned Parquet tables, used as read-only input for the built-in queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.bucketing import days_of
from footfall.schema import EVENT_COLUMNS, StateKind, table_schema
from footfall.sources.landing import landing_reader
from footfall.sources.raw_logs import add_log_date

_LOG_LINE_COLUMNS = ("line_id", "source_file", "line")


class Dataset:
    """Tables stored as ``<name>.parquet``, each either a single file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: object) -> None:
        self.spark = spark
        self.folder = str(folder).removesuffix("/")

    def event_days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the log dates in the given range that have cleaned events."""
        return days_of(self.events(first, last))

    def events(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read the cleaned events in an inclusive date range, which is pushed down to the scan."""
        events_df = self._read("app_events", EVENT_COLUMNS)
        if first > date.min:
            events_df = events_df.filter(F.col("log_date") >= first)
        if last < date.max:
            events_df = events_df.filter(F.col("log_date") <= last)
        return events_df

    def first_seen(
        self, kind: StateKind, today: date = date.max, since: date = date.min
    ) -> DataFrame:
        """Read a first-seen table. A dataset has a single snapshot, so the dates are ignored."""
        return self._read(f"{kind.name}_first_seen", kind.columns)

    def state_before(self, kind: StateKind, day: date) -> tuple[date, DataFrame]:
        """Return a first-seen table dated ``date.min``, meaning no events are merged into it."""
        return date.min, self.first_seen(kind)

    def collected_lines(self) -> DataFrame:
        """Read all raw collector lines, with their ``line_id`` and ``source_file``."""
        return self._read("sdk_log_lines", _LOG_LINE_COLUMNS)

    def log_lines(self) -> DataFrame:
        """Read the collector lines that come from log files, with their ``log_date``."""
        return add_log_date(self.collected_lines())

    def state_lines(self, kind: StateKind) -> DataFrame:
        """Read the tab-separated first-seen lines exported by another installation."""
        return self._read(f"{kind.name}_state_lines", ("line_id", "line"))

    def component_groups(self) -> DataFrame:
        """Read the component-to-group mapping defined by app owners."""
        return self._read("component_groups", ("appkey", "componentkey", "group_name"))

    def event_stream(self) -> DataFrame:
        """Read the cleaned events as a file stream."""
        return self._stream("app_events", EVENT_COLUMNS)

    def log_line_stream(self) -> DataFrame:
        """Read the raw log lines as a file stream."""
        return add_log_date(self._stream("sdk_log_lines", _LOG_LINE_COLUMNS))

    def _read(self, table: str, columns: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(table_schema(columns))
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def _stream(self, table: str, columns: Sequence[str]) -> DataFrame:
        # A file stream needs a folder or a glob; this glob matches a single file or a folder.
        return landing_reader(self.spark, columns).parquet(
            f"{self.folder}/{{{table}}}.parquet"
        )
