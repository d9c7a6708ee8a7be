"""Column expressions for reporting periods, mirroring ``footfall.periods``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.clock import padded
from footfall.periods import MAX_ON_TIME_LAG_DAYS, validate_grain


def period_start(grain: str, timestamp: Column) -> Column:
    """Truncate a date or timestamp to the start of its period, as ``timestamp_ntz``."""
    validate_grain(grain)
    day = timestamp.cast("date")
    if grain == "hour":
        return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(timestamp))
    return (day if grain == "day" else F.trunc(day, grain)).cast("timestamp_ntz")


def period_label(grain: str, timestamp: Column) -> Column:
    """Return the period label for a date or timestamp, in the format of ``Period.label``."""
    validate_grain(grain)
    day = timestamp.cast("date")
    if grain == "week":
        week_year = F.extract(F.lit("YEAROFWEEK"), day)
        return F.concat_ws("-", padded(week_year, 4), padded(F.weekofyear(day)))
    date_str = day.cast("string")
    if grain == "hour":
        return F.concat_ws("-", date_str, padded(F.hour(timestamp)))
    return date_str if grain == "day" else F.substring(date_str, 1, 7)


def delay_days(date_column: str = "log_date") -> Column:
    """Return calendar days from UTC event time to arrival; negative if the device clock is ahead."""
    return F.datediff(date_column, F.col("utc_ts").cast("date"))


def is_on_time(date_column: str = "log_date") -> Column:
    """Check whether the arrival lag is small enough to trust the record's UTC event time."""
    return F.abs(delay_days(date_column)) <= MAX_ON_TIME_LAG_DAYS
