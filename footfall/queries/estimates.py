"""Approximate queries based on sketches or machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.learning import automation, churn, forecast, segments
from footfall.operators import sketches
from footfall.plans.ingest import summarize_users
from footfall.sources.dataset import Dataset
from footfall.sources.warehouse import Warehouse


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a compact sketch per app and day, and estimate daily, weekly and monthly users."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    summarize_users(warehouse, dataset.events(), dataset.event_days())
    return sketches.estimate_users(warehouse.user_sketches.read())


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of session length per app and month."""
    return sketches.session_length_quantiles(Dataset(spark, data_dir).events())


def approx_heavy_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tokens with at least 2% of an app's records, such as placeholders and test devices."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).events())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of devices shared by each pair of the 20 most active apps."""
    return sketches.audience_overlap(Dataset(spark, data_dir).events())


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 2, 23)
) -> DataFrame:
    """Predict each recently active user's churn probability for the two weeks after the cutoff."""
    return churn.predict_churn(Dataset(spark, data_dir).events(), cutoff_date)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by usage frequency and behavior."""
    return segments.segment_users(Dataset(spark, data_dir).events())


def active_user_forecast(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 3, 2)
) -> DataFrame:
    """Forecast each app's daily active users for the week after the cutoff, alongside actuals."""
    return forecast.forecast_active_users(
        Dataset(spark, data_dir).events(), cutoff_date
    )


def automated_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each token for automated behavior (emulator, kiosk or script) and give the reason."""
    return automation.score_automated_traffic(Dataset(spark, data_dir).events())
