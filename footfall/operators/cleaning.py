"""Cleaning of quality-graded log lines into events, with data quality and reconciliation counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.records import is_session_end
from footfall.operators.log_lines import MISSING_VALUES, is_valid
from footfall.schema import DIMENSIONS, EVENT_COLUMNS, SESSION_KEYS, UNKNOWN

# Dimensions that are stored in upper case; the other three are stored in lower case.
UPPER_CASE_DIMENSIONS = ("country", "device", "resolution")

SESSION_DAY = ("log_date", *SESSION_KEYS)
_SESSION_END_ORDER = ("utc_ts", "local_ts", *DIMENSIONS)


def normalize_dimensions(df: DataFrame) -> DataFrame:
    """Normalize each dimension's case, replace pipes with slashes and fill in missing values."""
    return df.withColumns({name: _normalize_dimension(name) for name in DIMENSIONS})


def _normalize_dimension(name: str) -> Column:
    # Case mapping follows the JVM's locale under the default collation, but not under UNICODE.
    text = F.collate(F.replace(name, F.lit("|"), F.lit("/")), "UNICODE")
    if name in UPPER_CASE_DIMENSIONS:
        upper = F.upper(text).cast("string")
        return F.when(upper.isin(*MISSING_VALUES), UNKNOWN).otherwise(upper)
    lower = F.lower(text).cast("string")
    return F.when(F.col(name).isin(*MISSING_VALUES), UNKNOWN.lower()).otherwise(lower)


def extract_valid_events(graded_df: DataFrame) -> DataFrame:
    """Return one normalized event per valid line, without deduplicating session ends."""
    return normalize_dimensions(graded_df.filter(is_valid()).select(*EVENT_COLUMNS))


def last_session_ends(events: DataFrame) -> DataFrame:
    """Return the latest end record per session and log date.

    Ties are broken by local time, then dimensions. This uses an aggregate rather than a ranking
    window, so a heavily duplicated session is reduced map-side instead of shuffled to one task.
    """
    other_cols = [
        name
        for name in events.columns
        if name not in (*SESSION_DAY, *_SESSION_END_ORDER)
    ]
    return (
        events.filter(is_session_end())
        .groupBy(*SESSION_DAY)
        .agg(F.max(F.struct(*_SESSION_END_ORDER, *other_cols)).alias("last"))
        .select(
            *(
                name if name in SESSION_DAY else f"last.{name}"
                for name in events.columns
            )
        )
    )


def keep_last_session_end(events: DataFrame) -> DataFrame:
    """Drop superseded session ends; an app sends one each time it goes to the background.

    All other records pass through without a shuffle, including exact duplicates.
    """
    return events.filter(~is_session_end()).unionByName(last_session_ends(events))


def clean_events(graded_df: DataFrame) -> DataFrame:
    """Extract the valid events from graded lines and deduplicate session ends."""
    return keep_last_session_end(extract_valid_events(graded_df))


def filter_rejected_lines(graded_df: DataFrame) -> DataFrame:
    """Return the lines graded as malformed or waste."""
    return graded_df.filter(~is_valid())


def log_counts(graded_df: DataFrame) -> DataFrame:
    """Count valid lines per log date and app, before session ends are deduplicated."""
    valid_df = graded_df.filter(is_valid())
    return valid_df.groupBy("log_date", "appkey").agg(F.count("*").alias("log_count"))


def quality_counts(graded_df: DataFrame) -> DataFrame:
    """Count lines per log date, quality level and error."""
    return graded_df.groupBy("log_date", "quality", "error").agg(
        F.count("*").alias("line_count")
    )


def reconcile(graded_df: DataFrame) -> DataFrame:
    """Break down each day's line count into rejected lines, dropped session ends and kept lines."""
    session_end_key = F.when(is_valid() & is_session_end(), F.struct(*SESSION_KEYS))
    counts = graded_df.groupBy(
        "log_date", is_valid().alias("valid"), session_end_key.alias("ended")
    ).count()
    return counts.groupBy("log_date").agg(
        F.expr("sum(count) AS line_count"),
        F.expr("sum(if(valid, 0, count)) AS rejected"),
        F.expr("sum(if(ended IS NULL, 0, count - 1)) AS dropped_ends"),
        F.expr(
            "sum(CASE WHEN ended IS NOT NULL THEN 1 WHEN valid THEN count ELSE 0 END) AS kept"
        ),
    )


def filter_strict_ids(
    df: DataFrame, columns: Sequence[str] = ("token", "session_id")
) -> DataFrame:
    """Keep rows whose ids contain only ASCII letters, digits, ``_`` and ``-``.

    Reports accept ids in any format. This filter is for text file consumers that do not.
    """
    for name in columns:
        df = df.filter(F.col(name).rlike(r"\A[a-zA-Z0-9_-]*\z"))
    return df
