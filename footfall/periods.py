"""Reporting periods: the hour, day, ISO week or month that a job targets."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from footfall.errors import BadRequestError

CALENDAR_GRAINS = ("day", "week", "month")
GRAINS = ("hour", *CALENDAR_GRAINS)

# A record counts toward its UTC hour only if it arrived within this many days of that hour.
MAX_ON_TIME_LAG_DAYS = 1


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, used to resolve default target periods."""
    return datetime.now(UTC).replace(tzinfo=None)


def validate_grain(grain: str) -> None:
    """Raise ``BadRequestError`` if the grain is not one of ``GRAINS``."""
    if grain not in GRAINS:
        raise BadRequestError(
            f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}"
        )


@dataclass(frozen=True, order=True)
class Period:
    """One hour, day, Monday-based ISO week or month."""

    grain: str
    start: datetime

    @classmethod
    def holding(cls, grain: str, timestamp: date | datetime) -> Period:
        """Return the period containing the given date or datetime."""
        validate_grain(grain)
        if not isinstance(timestamp, datetime):
            timestamp = datetime.combine(timestamp, time())
        midnight = datetime.combine(timestamp.date(), time())
        start_by_grain = {
            "hour": midnight.replace(hour=timestamp.hour),
            "day": midnight,
            "week": midnight - timedelta(days=midnight.weekday()),
            "month": midnight.replace(day=1),
        }
        return cls(grain, start_by_grain[grain])

    @classmethod
    def resolve(cls, grain: str, target: str | None, now: datetime) -> Period:
        """Parse ``target``, defaulting to the previous hour or the period containing yesterday."""
        if target is not None:
            return cls.parse(grain, target)
        offset = timedelta(hours=1) if grain == "hour" else timedelta(days=1)
        return cls.holding(grain, now - offset)

    @classmethod
    def parse(cls, grain: str, label: str) -> Period:
        """Parse a period label, which must exactly match the grain's canonical format."""
        validate_grain(grain)
        try:
            date_parts = [int(part) for part in label.split("-")]
            if grain == "week":
                start = datetime.fromisocalendar(*date_parts, 1)
            else:
                start = (
                    datetime(*date_parts, 1)
                    if grain == "month"
                    else datetime(*date_parts)
                )
        except (TypeError, ValueError, OverflowError):
            start = None
        if start is None or cls(grain, start).label != label:
            raise BadRequestError(
                f"{label!r} is not the label of a period at grain {grain!r}"
            )
        return cls(grain, start)

    @property
    def label(self) -> str:
        """``yyyy-MM-dd-HH``, ``yyyy-MM-dd``, ``yyyy-ww`` (ISO week-year) or ``yyyy-MM``."""
        iso_date = self.start.date().isoformat()
        week_year, week, _ = self.start.isocalendar()
        label_by_grain = {
            "hour": f"{iso_date}-{self.start.hour:02}",
            "day": iso_date,
            "week": f"{week_year:04}-{week:02}",
            "month": iso_date[:7],
        }
        return label_by_grain[self.grain]

    def log_days(self, today: date | None = None) -> list[date]:
        """Return the log dates that may contain this period's records.

        Days, weeks and months exclude ``today`` and later dates, whose logs are incomplete. Hours
        are intraday, so they include their own date and the adjacent ones regardless of ``today``.
        """
        start_date = self.start.date()
        if self.grain == "hour":
            return [
                start_date + timedelta(days=n)
                for n in range(-MAX_ON_TIME_LAG_DAYS, MAX_ON_TIME_LAG_DAYS + 1)
            ]
        num_days_by_grain = {
            "day": 1,
            "week": 7,
            "month": calendar.monthrange(start_date.year, start_date.month)[1],
        }
        days = [
            start_date + timedelta(days=n) for n in range(num_days_by_grain[self.grain])
        ]
        return [day for day in days if today is None or day < today]

    def __str__(self) -> str:
        return f"{self.grain} {self.label}"


def get_overlapping_periods(
    days: Iterable[date], grains: Iterable[str]
) -> list[Period]:
    """Return the sorted periods at the given grains that overlap any of the days."""
    day_starts = [datetime.combine(day, time()) for day in days]
    periods = {
        Period.holding(grain, day_start.replace(hour=hour))
        for grain in grains
        for day_start in day_starts
        for hour in range(24 if grain == "hour" else 1)
    }
    return sorted(periods)


def get_log_dates(periods: Iterable[Period], today: date | None = None) -> list[date]:
    """Return the sorted log dates that may contain records for any of the periods."""
    return sorted({day for period in periods for day in period.log_days(today)})
