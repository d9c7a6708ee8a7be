"""Bucketing of rows into time periods.

Days, weeks and months are assigned by arrival date, regardless of event time. Only hours use the
UTC event time, and they include only rows that arrived on time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.calendar import is_on_time, period_label, period_start
from footfall.periods import Period, get_log_dates

PERIOD_KEYS = ("grain", "period_start")


def is_in_period(
    period: Period, today: date | None = None, date_column: str = "log_date"
) -> Column:
    """Return a predicate for the rows of a period. Its date range enables partition pruning."""
    log_dates = period.log_days(today)
    if not log_dates:
        return F.lit(False)
    in_date_range = F.col(date_column).between(log_dates[0], log_dates[-1])
    if period.grain != "hour":
        return in_date_range
    start = F.lit(period.start.isoformat()).cast("timestamp_ntz")
    utc_ts = F.col("utc_ts")
    return (
        in_date_range & (utc_ts >= start) & (utc_ts < start + F.expr("INTERVAL 1 HOUR"))
    )


def is_in_periods(
    periods: Sequence[Period], today: date | None = None, date_column: str = "log_date"
) -> Column:
    """Like ``is_in_period``, but for multiple periods of the same grain."""
    log_dates = get_log_dates(periods, today)
    grain = periods[0].grain
    if len(periods) == 1 or not log_dates:
        return is_in_period(periods[0], today, date_column)
    label = period_label(grain, F.col("utc_ts" if grain == "hour" else date_column))
    return F.col(date_column).between(log_dates[0], log_dates[-1]) & label.isin(
        [p.label for p in periods]
    )


def assign_periods(
    df: DataFrame, grains: Sequence[str], date_column: str = "log_date"
) -> DataFrame:
    """Explode each row into one row per grain, adding ``grain`` and ``period_start``.

    Period starts are cheaper to compute and group by than labels; ``label_periods`` converts them
    to labels after aggregation.
    """
    period_structs = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(
                grain, F.col("utc_ts" if grain == "hour" else date_column)
            ).alias("period_start"),
        )
        for grain in dict.fromkeys(grains)
    ]
    exploded_df = df.select("*", F.inline(F.array(*period_structs)))
    if "hour" in grains:
        return exploded_df.filter((F.col("grain") != "hour") | is_on_time(date_column))
    return exploded_df


def label_periods(df: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Replace ``period_start`` with the ``period`` label, and put grain and period first."""
    grain = F.col("grain")
    start = F.col("period_start")
    label = F.coalesce(
        *(F.when(grain == name, period_label(name, start)) for name in grains)
    )
    other_cols = [name for name in df.columns if name not in PERIOD_KEYS]
    return df.select(grain, label.alias("period"), *other_cols)


def days_of(df: DataFrame, date_column: str = "log_date") -> list[date]:
    """Collect a column's distinct dates, sorted. The result size is bounded by the date range."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())
