"""Registry of period reports. Each report is one metric, grouped by app and optional extra columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from footfall.errors import BadRequestError
from footfall.functions.records import is_component_use
from footfall.operators import usage
from footfall.operators.bucketing import PERIOD_KEYS, assign_periods, label_periods
from footfall.periods import CALENDAR_GRAINS
from footfall.schema import APP_STATE, COMPONENT_STATE, DIMENSIONS, USER_KEYS, StateKind


@dataclass(frozen=True)
class Metric:
    """An aggregation, with its input granularity and output columns.

    ``summarize`` takes one row per group and value of the ``ids`` columns, which ``by_period``
    builds from events. ``counts`` lists its measure columns and ``adds`` its extra key columns.
    User-based metrics also set ``of_users``, which gives the same result from ``sessions_per_user``.
    """

    summarize: Callable[[DataFrame, Sequence[str]], DataFrame]
    counts: tuple[str, ...]
    adds: tuple[str, ...] = ()
    ids: tuple[str, ...] = ()
    by_period: Callable[..., DataFrame] = usage.activity_by_period
    of_users: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None


@dataclass(frozen=True)
class Report:
    """A metric grouped by period, app and ``by``, over the clean log or a first-seen ``state``."""

    name: str
    metric: Metric
    by: tuple[str, ...] = ()
    state: StateKind | None = None

    @property
    def keys(self) -> tuple[str, ...]:
        return ("appkey", *self.by, *self.metric.adds)

    @property
    def columns(self) -> tuple[str, ...]:
        return ("grain", "period", *self.keys, *self.metric.counts)

    @property
    def detail(self) -> tuple[str, ...]:
        """The columns that a roll-up must keep for this report."""
        return ("appkey", *self.by, *self.metric.ids)

    @property
    def unit(self) -> tuple[str, ...]:
        """The user or session key columns by which this report's input must be co-located."""
        return USER_KEYS if self.metric.of_users else ("appkey", *usage.SESSION_ID_KEYS)

    @property
    def per_component(self) -> bool:
        return "componentkey" in self.by

    def compute(
        self, df: DataFrame, grains: Sequence[str] = CALENDAR_GRAINS
    ) -> DataFrame:
        """Compute the report for every period of the given grains, in one scan of the input."""
        if self.state:
            return self._summarize(assign_periods(df, grains, "first_date"), grains)
        events = df.filter(is_component_use()) if self.per_component else df
        return self._summarize(
            self.metric.by_period(events, grains, self.detail), grains
        )

    def from_roll_up(
        self, parts: Sequence[DataFrame], grains: Sequence[str]
    ) -> DataFrame:
        """Compute the report from the output of ``pre_aggregate_activity``.

        Each part must include the ``detail`` columns, and no ``unit`` key may span multiple parts.
        """
        if self.per_component:
            parts = [part.filter("componentkey IS NOT NULL") for part in parts]
        if not self.metric.ids:
            parts = [reduce(DataFrame.union, parts)]
        parts = [usage.aggregate_by_period(part, grains, self.detail) for part in parts]
        if not self.metric.of_users:
            return self._summarize(reduce(DataFrame.union, parts), grains)
        keys = [*PERIOD_KEYS, "appkey", *self.by]
        users = reduce(
            DataFrame.union, (usage.sessions_per_user(part, keys) for part in parts)
        )
        return label_periods(self.metric.of_users(users, keys), grains)

    def _summarize(self, df: DataFrame, grains: Sequence[str]) -> DataFrame:
        aggregated = self.metric.summarize(df, [*PERIOD_KEYS, "appkey", *self.by])
        return label_periods(aggregated, grains)


_user_session_metric = partial(
    Metric, ids=usage.USER_SESSION_KEYS, by_period=usage.presence_by_period
)
_session_metric = partial(Metric, ids=usage.SESSION_ID_KEYS)

NEW_USERS = Metric(usage.new_users, counts=("new_users",))
PAGE_VIEWS = Metric(usage.page_views, counts=("page_views",))
USERS_SESSIONS = _user_session_metric(
    usage.users_sessions, counts=("users", "sessions"), of_users=usage.total_users
)
SESSIONS_PER_USER = _user_session_metric(
    usage.sessions_per_user,
    counts=("sessions",),
    adds=("token",),
    of_users=lambda users, _: users,
)
FREQUENCY = _user_session_metric(
    usage.session_frequency,
    counts=("users",),
    adds=("sessions",),
    of_users=usage.users_by_sessions,
)
START_HOURS = _session_metric(
    usage.sessions_by_hour, counts=("sessions",), adds=("local_hour",)
)
DURATIONS = _session_metric(
    usage.session_durations, counts=("length_s",), adds=("session_id",)
)
LENGTHS = _session_metric(
    usage.session_length_histogram, counts=("sessions",), adds=("length_s",)
)

_BY_COUNTRY = ("country",)
_BY_COMPONENT = ("componentkey",)

# Reports published by every daily, weekly and monthly run.
SCHEDULED_REPORTS = (
    Report("new_users", NEW_USERS, state=APP_STATE),
    Report("users_sessions", USERS_SESSIONS),
    Report("session_frequency", FREQUENCY),
    Report("sessions_by_hour", START_HOURS),
    Report("session_length_histogram", LENGTHS),
    Report("page_views", PAGE_VIEWS),
    Report("device_distribution", USERS_SESSIONS, ("device",)),
    Report("country_distribution", USERS_SESSIONS, _BY_COUNTRY),
    Report("component_new_users", NEW_USERS, _BY_COMPONENT, state=COMPONENT_STATE),
    Report("component_users_sessions", USERS_SESSIONS, _BY_COMPONENT),
    Report("component_frequency", FREQUENCY, _BY_COMPONENT),
    Report("component_sessions_by_hour", START_HOURS, _BY_COMPONENT),
)

ON_DEMAND_REPORTS = (
    Report("sessions_per_user", SESSIONS_PER_USER),
    Report("session_durations", DURATIONS),
    Report("language_distribution", USERS_SESSIONS, ("language",)),
    Report("appversion_distribution", USERS_SESSIONS, ("appversion",)),
    Report("osversion_distribution", USERS_SESSIONS, ("osversion",)),
    Report("resolution_distribution", USERS_SESSIONS, ("resolution",)),
    Report("country_new_users", NEW_USERS, _BY_COUNTRY, state=APP_STATE),
    Report("country_sessions_by_hour", START_HOURS, _BY_COUNTRY),
    Report("country_session_durations", DURATIONS, _BY_COUNTRY),
    Report("country_session_length_histogram", LENGTHS, _BY_COUNTRY),
    Report("country_page_views", PAGE_VIEWS, _BY_COUNTRY),
    Report("component_sessions_per_user", SESSIONS_PER_USER, _BY_COMPONENT),
    *(
        Report(f"component_{name}", USERS_SESSIONS, (*_BY_COMPONENT, name))
        for name in DIMENSIONS
    ),
)

REPORTS = {report.name: report for report in (*SCHEDULED_REPORTS, *ON_DEMAND_REPORTS)}


def get_report(name: str) -> Report:
    """Return the report with the given name, or raise ``BadRequestError`` if it is unknown."""
    if name not in REPORTS:
        raise BadRequestError(
            f"unknown report {name!r}; choose from {', '.join(REPORTS)}"
        )
    return REPORTS[name]


def to_long_format(
    name: str, df: DataFrame, metric_cols: Sequence[str], with_grain: bool = False
) -> DataFrame:
    """Unpivot a report to ``report, period, appkey, componentkey, bucket, metric, amount``.

    Reports with different schemas can be unioned in this format. ``bucket`` holds any keys other
    than app and component. Both ``bucket`` and ``componentkey`` are empty strings when absent.
    """
    non_bucket_cols = ("grain", "period", "appkey", "componentkey", *metric_cols)
    bucket_exprs = [
        f"string({column})" for column in df.columns if column not in non_bucket_cols
    ]
    stack_args = ", ".join(f"'{column}', {column}" for column in metric_cols)
    return df.selectExpr(
        *(["grain"] if with_grain else []),
        f"'{name}' AS report",
        "period",
        "appkey",
        "componentkey" if "componentkey" in df.columns else "'' AS componentkey",
        f"concat_ws('/', array({', '.join(bucket_exprs)})) AS bucket",
        f"stack({len(metric_cols)}, {stack_args}) AS (metric, amount)",
    )
