"""Streaming readers for files arriving in a landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from footfall.schema import EVENT_COLUMNS, table_schema

# Subfolder of a streaming job's folder where manifests of landed files go after ingestion.
PROCESSED_MANIFESTS_FOLDER = "_notes_done"

# By default Spark ignores files more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def landing_reader(
    spark: SparkSession, columns: Sequence[str], max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader with an explicit schema that never skips late files."""
    reader = spark.readStream.schema(table_schema(columns)).option(
        "maxFileAge", _UNLIMITED_FILE_AGE
    )
    if max_files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", max_files_per_batch)


def event_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream cleaned events from an append-only folder of Parquet files."""
    return landing_reader(spark, EVENT_COLUMNS, max_files_per_batch).parquet(path)
