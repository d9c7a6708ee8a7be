"""Approximate metrics using Spark's mergeable sketches, which shuffle summaries instead of tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.functions.calendar import period_label
from footfall.operators.bucketing import PERIOD_KEYS, assign_periods, label_periods
from footfall.operators.usage import to_activity, roll_up, session_durations
from footfall.periods import CALENDAR_GRAINS

# At most 16 KB per app and day, for a standard error of 0.8%.
USER_SKETCH_BITS = 14
# At most 4 MB per app; an overlap's standard error stays below 0.2% of the combined audience.
AUDIENCE_SKETCH_BITS = 18
# Quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000
MERGE_BUCKETS = 256


def user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the tokens for each log date and app."""
    sketch = F.hll_sketch_agg(_token_hash(), USER_SKETCH_BITS)
    return events.groupBy("log_date", "appkey").agg(sketch.alias("sketch"))


def estimate_users(
    sketches: DataFrame, grains: Sequence[str] = CALENDAR_GRAINS
) -> DataFrame:
    """Estimate active users per day, week or month by merging the daily sketches."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users_estimate")
    grouped = assign_periods(sketches, grains).groupBy(*PERIOD_KEYS, "appkey")
    return label_periods(grouped.agg(estimate), grains)


def session_length_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each app's exact monthly session count and approximate session length percentiles."""
    activity = to_activity(events).withColumn("month", F.trunc("log_date", "month"))
    sessions = roll_up(activity, ["month", "appkey", "session_id"])
    quantiles = F.percentile_approx(
        "length_s", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        session_durations(sessions, ["month", "appkey"])
        .groupBy("month", "appkey")
        .agg(F.count("*").alias("sessions"), quantiles.alias("lengths"))
        .select(
            period_label("month", F.col("month")).alias("period"),
            "appkey",
            "sessions",
            *(F.get("lengths", n).alias(f"p{p}_s") for n, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitters(
    events: DataFrame, share: float = 0.02, tolerance: float = 0.01
) -> DataFrame:
    """Find all tokens with at least ``share`` of their app's records, none below ``share - tolerance``.

    One scan builds a frequent-items sketch per app. Its error, as a share of the app's records, is
    at most 3.5 divided by the number of counters, which is sized to keep it below half the tolerance.
    """
    threshold = share - tolerance / 2
    max_candidates = math.ceil(1 / (share - tolerance))
    num_counters = max(max_candidates, math.ceil(10 / tolerance))
    sketch = F.expr(f"approx_top_k_accumulate(token, {num_counters}) AS sketch")
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {max_candidates})"
    return (
        _group_by_app_and_bucket(events)
        .agg(F.count("*").alias("records"), sketch)
        .groupBy("appkey")
        .agg(F.sum("records").alias("app_records"), F.expr(top_k_expr).alias("leaders"))
        .selectExpr(
            "appkey", "app_records", "inline(leaders) AS (token, records_estimate)"
        )
        .filter(F.col("records_estimate") >= F.col("app_records") * threshold)
        .select("appkey", "token", "app_records", "records_estimate")
    )


def audience_overlap(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate shared tokens for each pair of the ``top_n`` busiest apps by intersecting theta sketches."""
    ranked_apps = events.groupBy("appkey").count().orderBy(F.desc("count"), "appkey")
    top_apps = [row.appkey for row in ranked_apps.take(top_n)]
    audiences = (
        _group_by_app_and_bucket(events.filter(F.col("appkey").isin(top_apps)))
        .agg(F.theta_sketch_agg(_token_hash(), AUDIENCE_SKETCH_BITS).alias("sketch"))
        .groupBy("appkey")
        .agg(F.theta_union_agg("sketch", AUDIENCE_SKETCH_BITS))
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("audience_a", "audience_b"))
    return (
        audiences.toDF("app_a", "audience_a")
        .withColumn("app_b", F.explode(F.lit(top_apps).cast("array<string>")))
        .filter("app_a < app_b")
        .join(audiences.toDF("app_b", "audience_b"), "app_b")
        .select("app_a", "app_b", overlap.alias("shared_estimate"))
    )


def _group_by_app_and_bucket(events: DataFrame) -> GroupedData:
    """Group for tree aggregation, since one task could not merge a sketch from every scan task."""
    return events.groupBy("appkey", F.spark_partition_id() % MERGE_BUCKETS)


def _token_hash() -> Column:
    """Hash the token, since sketches skip empty strings but an empty token still counts as a user."""
    return F.xxhash64("token")
