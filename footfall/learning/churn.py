"""Churn prediction for recently active users.

The model is a logistic regression on recency and frequency features. It is trained on earlier
weekly cut-offs whose labels are already known at the prediction cut-off.
"""

from __future__ import annotations

from datetime import date, timedelta
from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.runtime.scratch import materialize
from footfall.schema import USER_KEYS

HALF_LIFE_DAYS = 7
RIDGE_PENALTY = 0.01

_FEATURES = (
    "idle_days",
    "log1p(idle_days)",
    "ln(active_days)",
    "ln(fading_activity)",
    "log1p(known_days - idle_days)",
    # Expected active days missed while idle, given the user's previous activity rate.
    "log1p(idle_days * active_days / (known_days - idle_days + 7))",
)


def predict_churn(
    events: DataFrame, cut_off: date, history_days: int = 28, horizon_days: int = 14
) -> DataFrame:
    """Return a churn probability ``score`` per user active in the ``history_days`` up to the cut-off.

    ``churned`` is true if the user was inactive for the next ``horizon_days``. It is included for
    evaluation only; no data after the cut-off leaks into the features or the training set.
    """
    examples = materialize(
        _build_examples(events, cut_off, history_days, horizon_days), "churn"
    )
    score = _fit_churn_model(examples.filter(F.col("cut_off") < cut_off))
    return examples.filter(F.col("cut_off") == cut_off).select(
        *USER_KEYS, "idle_days", "churned", score.alias("score")
    )


def _build_examples(
    events: DataFrame, cut_off: date, history_days: int, horizon_days: int
) -> DataFrame:
    """Build one row of features and label per cut-off and user active in its history window.

    Training cut-offs step back weekly until the history window reaches the first log date.
    """
    log_date = F.col("log_date")
    last_training_cut_off = cut_off - timedelta(days=horizon_days)
    events = events.filter(log_date <= cut_off + timedelta(days=horizon_days))
    first_day = events.agg(F.min(log_date)).first()[0] or cut_off
    max_offset = max(
        ceil(((last_training_cut_off - first_day).days + 1 - history_days) / 7), 0
    )

    # Each day affects only a few cut-offs, so explode it over nearby ones instead of all of them.
    first_offset = F.floor(
        (F.datediff(F.lit(last_training_cut_off), log_date) - history_days) / 7
    ).cast("int")
    candidate_offsets = F.sequence(
        first_offset, first_offset + (history_days + horizon_days) // 7 + 1
    )
    week_offsets = F.filter(
        candidate_offsets, lambda offset: offset.between(0, max_offset)
    )
    training_cut_offs = F.transform(
        week_offsets,
        lambda offset: F.date_sub(F.lit(last_training_cut_off), 7 * offset),
    )
    days_ago = F.datediff("cut_off", log_date)
    age = F.when(days_ago >= 0, days_ago)
    return (
        events.select(*USER_KEYS, log_date)
        .distinct()
        .withColumn("cut_off", F.explode(F.array_append(training_cut_offs, cut_off)))
        .filter(days_ago.between(-horizon_days, history_days - 1))
        .groupBy("cut_off", *USER_KEYS)
        .agg(
            F.min(age).alias("idle_days"),
            F.max(age).alias("known_days"),
            F.count(age).alias("active_days"),
            F.sum(F.pow(0.5, age / HALF_LIFE_DAYS)).alias("fading_activity"),
            (F.min(days_ago) >= 0).alias("churned"),
        )
        .filter("active_days > 0")
    )


def _fit_churn_model(examples: DataFrame) -> Column:
    """Fit the model and return a scoring expression, or a smoothed base rate if a class is missing."""
    total_count, churned_count = examples.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if churned_count in (0, total_count):
        return F.lit((churned_count + 1) / (total_count + 2))
    features = [F.expr(f"double({feature})") for feature in _FEATURES]
    training_df = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("double(churned) AS label"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY).fit(
        training_df
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
