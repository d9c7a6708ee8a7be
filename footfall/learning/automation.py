"""Anomaly detection for automated traffic, such as emulators, kiosks and scripts.

There are no labels, so the model estimates a baseline from the median and upper spread of each
signal across all users. Both statistics are robust, so automated tokens have little effect on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import period_start
from footfall.runtime.scratch import materialize
from footfall.schema import SESSION_KEYS, USER_KEYS

# Signals are one-sided: high values suggest automation, and low values are never anomalous.
SIGNALS = (
    "records_per_day",
    "sessions_per_day",
    "busiest_day_hours",
    "longest_session_hours",
    "pace_regularity",
    "devices",
)
# A signal contributes to the score only beyond this many standard deviations above the median.
NORMAL_RANGE_DEVIATIONS = 2.0
# Lower bound on the log-scale spread, for signals that barely vary between users.
MIN_SPREAD = 0.25
# Pseudo-count of hours with human-like variance, so that short histories do not look regular.
PRIOR_HOURS = 3
# The fraction of users assumed to be normal, and the z-score of that quantile.
_UPPER_QUANTILE, _UPPER_DEVIATIONS = 0.9, 1.2816


def score_automated_traffic(
    events: DataFrame, flag_threshold: float = 3.0
) -> DataFrame:
    """Return each user's ``SIGNALS``, an anomaly ``score`` from 0 to 1 and its ``main_signal``.

    The score increases with the combined distance of the signals above the normal range. At
    ``flag_threshold`` standard deviations beyond that range, it is 0.5 and the user is ``flagged``.
    """
    user_signals = materialize(behaviour(events), "behaviour")
    quantile_exprs = [
        F.percentile_approx(F.log1p(name), [0.5, _UPPER_QUANTILE]) for name in SIGNALS
    ]
    excesses = []
    for name, quantiles in zip(SIGNALS, user_signals.agg(*quantile_exprs).first()):
        median, upper = quantiles or (0.0, 0.0)
        spread = max((upper - median) / _UPPER_DEVIATIONS, MIN_SPREAD)
        excess = F.greatest(
            (F.log1p(name) - median) / spread - NORMAL_RANGE_DEVIATIONS, F.lit(0.0)
        )
        excesses.append(F.struct(excess.alias("excess"), F.lit(name).alias("signal")))
    distance = F.sqrt(sum(signal["excess"] ** 2 for signal in excesses))
    return user_signals.select(
        "*",
        (distance / (distance + flag_threshold)).alias("score"),
        (distance >= flag_threshold).alias("flagged"),
        F.when(distance > 0, F.greatest(*excesses)["signal"]).alias("main_signal"),
    )


def behaviour(events: DataFrame) -> DataFrame:
    """Compute each user's ``records`` count and ``SIGNALS``.

    Durations count distinct active UTC hours, so a bad timestamp adds one hour rather than years.
    ``pace_regularity`` is the mean records per active hour over their smoothed standard deviation.
    """
    events_with_hour = events.withColumn("hour", period_start("hour", F.col("utc_ts")))
    daily_stats = (
        events_with_hour.groupBy(*USER_KEYS, "hour")
        .count()
        .groupBy(*USER_KEYS, F.col("hour").cast("date").alias("day"))
        .agg(
            F.expr("count(*) AS day_hours"),
            F.expr("sum(count) AS day_records"),
            F.expr("sum(pow(count, 2)) AS squares"),
        )
    )
    sessions = events_with_hour.groupBy(*SESSION_KEYS).agg(
        F.count_distinct("hour").alias("session_hours")
    )
    devices = events.select(*USER_KEYS, "device").distinct()
    user_totals = (
        daily_stats.unionByName(sessions, allowMissingColumns=True)
        .unionByName(devices, allowMissingColumns=True)
        .groupBy(*USER_KEYS)
        .agg(
            F.expr("sum(day_records) AS records"),
            F.expr("count(day) AS days"),
            F.expr("count(session_id) AS sessions"),
            F.expr("sum(day_hours) AS hours"),
            F.expr("sum(squares) AS squares"),
            F.expr("max(day_hours) AS busiest_day_hours"),
            F.expr("max(session_hours) AS longest_session_hours"),
            F.expr("count(device) AS devices"),
        )
    )
    mean = "(records / hours)"
    squared_deviations = f"squares - records * {mean} + {PRIOR_HOURS} * pow({mean}, 2)"
    return user_totals.selectExpr(
        *USER_KEYS,
        "records",
        "records / days AS records_per_day",
        "sessions / days AS sessions_per_day",
        "busiest_day_hours",
        "longest_session_hours",
        f"{mean} / sqrt(({squared_deviations}) / (hours + {PRIOR_HOURS})) AS pace_regularity",
        "devices",
    )
