"""Data quality checks for the event log and the reports derived from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.calendar import delay_days
from footfall.functions.records import is_page_view
from footfall.operators.skew import ROWS_PER_TASK, gathered
from footfall.schema import EVENT_COLUMNS, SESSION_KEYS, USER_KEYS


def late_arrivals(events: DataFrame) -> DataFrame:
    """Count each app's records and users by days of delay, with the cumulative share of records."""
    delays = (
        events.groupBy(*USER_KEYS, delay_days().alias("delay_days"))
        .count()
        .groupBy("appkey", "delay_days")
        .agg(F.sum("count").alias("records"), F.count("*").alias("users"))
    )
    app_window = Window.partitionBy("appkey")
    record_sum = F.sum("records")
    share = record_sum.over(app_window.orderBy("delay_days")) / record_sum.over(
        app_window
    )
    return delays.withColumn("cumulative_share", share)


def usage_anomalies(events: DataFrame, baseline_days: int = 28) -> DataFrame:
    """Compute the z-score of each app's daily sessions against a trailing baseline of active days.

    Days without rows are excluded from the baseline, so a collector outage does not lower it. The
    score is null when the baseline has no variance.
    """
    sessions = F.count_distinct("token", "session_id").alias("sessions")
    baseline_window = (
        Window.partitionBy("appkey")
        .orderBy(F.unix_date("log_date"))
        .rangeBetween(-baseline_days, -1)
    )
    mean = F.avg("sessions").over(baseline_window)
    has_variance = F.min("sessions").over(baseline_window) < F.max("sessions").over(
        baseline_window
    )
    z_score = F.try_divide(
        F.col("sessions") - mean, F.stddev_samp("sessions").over(baseline_window)
    )
    return (
        events.groupBy("log_date", "appkey")
        .agg(sessions)
        .select(
            "*",
            F.count("*").over(baseline_window).alias("baseline_days"),
            mean.alias("baseline_mean"),
            F.when(has_variance, z_score).alias("z_score"),
        )
    )


def count_duplicate_records(
    events: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Count each app's daily records that duplicate one sent on the same day or an earlier day.

    Apps resend records they consider lost, and the reports do not deduplicate. ``resent_views``
    is the resulting overcount of page views. Duplicates are aggregated per day before they are
    compared across days, so even a heavily resent record produces only one row per day.

    Duplicates have the same session key, so one shuffle by session serves both steps. That shuffle
    also compresses well, since the records of a session share most of their values.
    """
    # Put the highest-cardinality column first, as it resolves most sort comparisons.
    dedup_keys = [
        "utc_ts",
        *(name for name in EVENT_COLUMNS if name not in ("utc_ts", "log_date")),
    ]
    is_first_day = F.col("log_date") == F.min("log_date").over(
        Window.partitionBy(*dedup_keys)
    )
    parts = (
        part.groupBy(*EVENT_COLUMNS).count().withColumn("is_first_day", is_first_day)
        for part in gathered(events, SESSION_KEYS, rows_per_task)
    )
    record_counts = reduce(DataFrame.union, parts)
    duplicate_count = F.expr("count - int(is_first_day)")
    return record_counts.groupBy("log_date", "appkey").agg(
        F.expr("sum(count) AS records"),
        F.expr("sum(if(is_first_day, count - 1, 0)) AS resent_same_day"),
        F.expr("sum(if(is_first_day, 0, count)) AS resent_later"),
        F.sum(F.when(is_page_view(), duplicate_count).otherwise(0)).alias(
            "resent_views"
        ),
    )
