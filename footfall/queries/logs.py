"""Queries that process raw log lines and store or export the clean log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cleaning
from footfall.operators.bucketing import days_of
from footfall.operators.log_lines import FIELDS, validate_lines, is_valid, parse_lines
from footfall.periods import Period
from footfall.plans import exports
from footfall.plans.ingest import list_keys
from footfall.runtime.scratch import create_scratch_folder
from footfall.schema import DIMENSIONS, QUARANTINE_COLUMNS
from footfall.sources.dataset import Dataset
from footfall.sources.publishing import publish
from footfall.sources.raw_logs import add_log_date
from footfall.sources.tables import DailyTable
from footfall.sources.warehouse import Warehouse


def parse_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line that matches one of the two record layouts into string fields."""
    return parse_lines(Dataset(spark, data_dir).log_lines()).select(
        "line_id", "log_date", *FIELDS
    )


def validate_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's quality level and first validation error."""
    return _load_validated_lines(spark, data_dir).select(
        "line_id", "log_date", "quality", "error"
    )


def normalize_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six dimensions of each valid line in normalized form."""
    valid_df = _load_validated_lines(spark, data_dir).filter(is_valid())
    return cleaning.normalize_dimensions(valid_df.select("line_id", *DIMENSIONS))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines by day, with their source and rejection reason."""
    dataset = Dataset(spark, data_dir)
    days = days_of(
        add_log_date(dataset.collected_lines().select("source_file").distinct())
    )
    quarantine = DailyTable(
        create_scratch_folder(spark, "quarantine"), ("line_id", *QUARANTINE_COLUMNS)
    )
    publish(
        quarantine.with_result(
            cleaning.filter_rejected_lines(_load_validated_lines(spark, data_dir)), days
        )
    )
    return quarantine.read()


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per day, quality level and error."""
    return cleaning.quality_counts(_load_validated_lines(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's lines by outcome: rejected, dropped as a superseded session end, or kept."""
    return cleaning.reconcile(_load_validated_lines(spark, data_dir))


def base_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the distinct app and component keys seen on each day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    list_keys(warehouse, dataset.events(), dataset.event_days())
    app_keys = warehouse.app_keys.read().selectExpr(
        "'app' AS kind", "*", "'' AS componentkey"
    )
    return app_keys.unionByName(
        warehouse.component_keys.read().selectExpr("'component' AS kind", "*")
    )


def read_period_events(
    spark: SparkSession,
    data_dir: str,
    week: str = "2025-04",
    today: date = date(2025, 1, 25),
) -> DataFrame:
    """Write the clean log partitioned by day, then read back the completed days of one week."""
    clean_log = Warehouse.temporary(spark).clean_log
    publish(clean_log.with_bulk(Dataset(spark, data_dir).events()))
    return clean_log.read_period(Period.parse("week", week), today)


def filter_strict_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose token and session id are safe for downstream TSV consumers."""
    return cleaning.filter_strict_ids(Dataset(spark, data_dir).events())


def export_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean log as daily text files in the collectors' format."""
    events = Dataset(spark, data_dir).events()
    return exports.export_log_lines(
        events, create_scratch_folder(spark, "log-export")
    ).read()


def _load_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(Dataset(spark, data_dir).log_lines())
