"""Forecast each app's daily active users as its recent level times its weekly seasonality."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize

# Half-life of the exponential weights used to estimate an app's level.
HALF_LIFE_DAYS = 10
# An app's own seasonality outweighs the global one once a weekday has this many observed users.
SEASONALITY_PRIOR_USERS = 100
# Daily counts are capped at this multiple of the app's baseline, plus a margin for random noise.
SPIKE_FACTOR = 1.5
# The baseline is a rolling median over this many days on each side, so growth is not capped.
BASELINE_DAYS = 21


def forecast_active_users(
    events: DataFrame, cut_off: date, horizon_days: int = 7
) -> DataFrame:
    """Return the ``forecast`` and ``actual_users`` for each app and day after the cut-off.

    The model is fit on all log dates up to the cut-off. Days with no records for any app are skipped
    as outages, spikes are capped, and small apps are shrunk towards the global seasonality.
    """
    end_date = cut_off + timedelta(days=horizon_days)
    log_date = F.col("log_date")
    daily_users = materialize(
        events.filter(log_date <= end_date)
        .groupBy("appkey", "log_date")
        .agg(F.count_distinct("token").alias("users")),
        "daily-users",
    )
    forecast_dates = F.explode(
        F.sequence(F.lit(cut_off + timedelta(days=1)), F.lit(end_date))
    )
    history = daily_users.filter(log_date <= cut_off)
    apps = history.groupBy("appkey").agg(F.min(log_date).alias("launched"))
    return (
        apps.select("appkey", forecast_dates.alias("log_date"))
        .withColumn("weekday", F.weekday(log_date))
        .join(_forecast_by_weekday(apps, history), ["appkey", "weekday"], "left")
        .join(daily_users, ["appkey", "log_date"], "left")
        .selectExpr(
            "appkey",
            "log_date",
            "coalesce(users, 0) AS actual_users",
            "coalesce(forecast, 0D) AS forecast",
        )
    )


def _forecast_by_weekday(apps: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the ``forecast`` for each app and ``weekday``."""
    daily_totals = dict(history.groupBy("log_date").sum("users").collect())
    global_seasonality = F.lit(_compute_global_seasonality(daily_totals))
    observed_dates = F.explode(F.lit(sorted(daily_totals)).cast("array<date>")).alias(
        "log_date"
    )
    app_window = Window.partitionBy("appkey")
    baseline_window = app_window.orderBy("log_date").rowsBetween(
        -BASELINE_DAYS, BASELINE_DAYS
    )
    baseline = F.percentile(F.expr("users / common"), 0.5).over(
        baseline_window
    ) * F.col("common")
    weighted_history = (
        apps.select("*", observed_dates)
        .filter("log_date >= launched")
        .join(history, ["appkey", "log_date"], "left")
        .fillna({"users": 0})
        .withColumn("common", F.get(global_seasonality, F.weekday("log_date")))
        .withColumn("typical", baseline)
        .withColumn("age", F.datediff(F.max("log_date").over(app_window), "log_date"))
        .selectExpr(
            "appkey",
            "common",
            "weekday(log_date) AS observed_weekday",
            f"least(users, {SPIKE_FACTOR}D * typical + 2 * sqrt(typical + 1)) AS users",
            f"pow(0.5, age / {HALF_LIFE_DAYS}) AS weight",
        )
    )
    targets = weighted_history.select(
        "*", F.posexplode(global_seasonality).alias("weekday", "target_common")
    )
    weekday_filter = "FILTER (WHERE observed_weekday = weekday)"
    fitted = targets.groupBy("appkey", "weekday", "target_common").agg(
        F.expr("sum(weight * users) / sum(weight * common) AS level"),
        F.expr(f"coalesce(sum(users) {weekday_filter}, 0) AS seen"),
        F.expr(
            f"coalesce(sum(common) {weekday_filter}, 0) * sum(users) / sum(common) AS usual"
        ),
    )
    app_seasonality = (
        f"(seen + {SEASONALITY_PRIOR_USERS}) / (usual + {SEASONALITY_PRIOR_USERS})"
    )
    # The median minimizes absolute error, and for counts it is approximately floor(mean + 1/3).
    forecast = (
        f"double(floor(level * target_common * {app_seasonality} + 1 / 3)) AS forecast"
    )
    return fitted.selectExpr("appkey", "weekday", forecast)


def _compute_global_seasonality(daily_totals: dict[date, int]) -> list[float]:
    """Return each weekday's seasonal factor across all apps, Monday first, relative to the median day."""
    totals_by_weekday = [
        [n for day, n in daily_totals.items() if day.weekday() == w] for w in range(7)
    ]
    return [
        median(totals) / median(daily_totals.values()) if totals else 1.0
        for totals in totals_by_weekday
    ]
