"""Streaming aggregations over clean events: page views, users, sessions and session durations.

There is no watermark, so late-arriving records are never dropped. Each job merges every micro-batch
into its stored table, and only the distinct counts need state from earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.calendar import is_on_time, period_label
from footfall.functions.clock import seconds_between
from footfall.functions.records import is_page_view, sums
from footfall.schema import SESSION_KEYS, USER_KEYS
from footfall.sources.live_table import LiveTable
from footfall.streaming.job import StreamJob


class HourlyPageViewStream(StreamJob):
    """Maintains page view counts per UTC hour and app, from records whose log date is on time."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        super().__init__(spark, path)
        self._counts = LiveTable(
            self.root / "page_views",
            ("period", "appkey", "page_views"),
            lambda df: df.groupBy("period", "appkey").agg(*sums("page_views")),
        )

    def read(self) -> DataFrame:
        """Read the current counts, including the most recent hours."""
        return self._counts.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour = period_label("hour", F.col("utc_ts")).alias("period")
        return stream.filter(is_page_view() & is_on_time()).select(hour, "appkey")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._counts.add(batch.withColumn("page_views", F.lit(1)), batch_id)


class UsersSessionsStream(StreamJob):
    """Keeps exact users and sessions per log date and app current.

    Spark's state store remembers in which batch each user and each session of a day first came. A
    batch looks up only its own keys there, after combining repeats where they are read, and adds
    the number of new ones to the counts.
    """

    def __init__(self, spark: SparkSession, path: object) -> None:
        super().__init__(spark, path)
        self._counts = LiveTable(
            self.root / "users_sessions",
            ("log_date", "appkey", "users", "sessions"),
            lambda df: df.groupBy("log_date", "appkey").agg(*sums("users", "sessions")),
        )

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self._counts.read()

    def prepare(self, stream: DataFrame) -> DataFrame:
        # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
        batch_ts = F.current_timestamp().alias("came")
        user_and_session = F.expr(
            "stack(2, true, '', false, session_id) AS (is_user, session_id)"
        )
        return (
            stream.select("log_date", *USER_KEYS, batch_ts, user_and_session)
            .groupBy("log_date", *SESSION_KEYS, "is_user")
            .agg((F.min("came") == F.max("came")).alias("is_new"))
            .filter("is_new")
            .selectExpr("*", "int(is_user) AS users", "int(NOT is_user) AS sessions")
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._counts.has_batch(batch_id):
            # A replayed batch is already counted, but must still run to update the state store.
            batch.write.format("noop").mode("append").save()
        else:
            self._counts.add(batch, batch_id)


class SessionDurationStream(StreamJob):
    """Maintains the start and end time of each session ID, however late its records arrive."""

    _KEYS = ("appkey", "session_id")

    def __init__(self, spark: SparkSession, path: object) -> None:
        super().__init__(spark, path)
        time_bounds = (
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
        )
        self._sessions = LiveTable(
            self.root / "sessions",
            (*self._KEYS, "start_ts", "end_ts"),
            lambda df: df.groupBy(*self._KEYS).agg(*time_bounds),
        )

    def read(self) -> DataFrame:
        """Read the sessions that currently have a positive duration."""
        duration = seconds_between(F.col("start_ts"), F.col("end_ts"))
        return (
            self._sessions.read()
            .withColumn("length_s", duration)
            .filter("length_s > 0")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(*self._KEYS, "utc_ts AS start_ts", "utc_ts AS end_ts")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._sessions.add(batch, batch_id)
