"""DuckDB SQL equivalents of the period reports."""

IS_COMPONENT_USE = "(cmd = 'EVENT' AND componentkey IS NOT NULL)"
IS_PAGE_VIEW = "(cmd IN ('PAGEVIEW', 'STARTSESS'))"
IS_ON_TIME = "(abs(log_date - utc_ts::DATE) <= 1)"
USERS_AND_SESSIONS = (
    "count(DISTINCT token) AS users, count(DISTINCT (token, session_id)) AS sessions"
)


def by_period(table: str, date_column: str, condition: str = "true") -> str:
    """Return SQL that expands each matching row into one row per grain (day, week, month)."""
    formats = {"day": "%Y-%m-%d", "week": "%G-%V", "month": "%Y-%m"}
    union_sql = " UNION ALL ".join(
        f"SELECT '{grain}' AS grain, strftime({date_column}, '{pattern}') AS period, * "
        f"FROM {table} WHERE {condition}"
        for grain, pattern in formats.items()
    )
    return f"({union_sql})"


def _events_sql(keys: str) -> str:
    condition = IS_COMPONENT_USE if "componentkey" in keys else "true"
    return by_period("app_events", "log_date", condition)


def _new_users_sql(table: str, keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, count(*) AS new_users
        FROM {by_period(table, "first_date")} GROUP BY ALL"""


def _users_sessions_sql(keys: str) -> str:
    return f"SELECT grain, period, {keys}, {USERS_AND_SESSIONS} FROM {_events_sql(keys)} GROUP BY ALL"


def _sessions_per_user_sql(keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, token, count(DISTINCT session_id) AS sessions
        FROM {_events_sql(keys)} GROUP BY ALL"""


def _session_frequency_sql(keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, sessions, count(*) AS users
        FROM ({_sessions_per_user_sql(keys)}) GROUP BY ALL"""


def _sessions_by_hour_sql(keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, strftime(began, '%H') AS local_hour, count(*) AS sessions
        FROM (SELECT grain, period, {keys}, session_id, min(local_ts) AS began
              FROM {_events_sql(keys)} GROUP BY ALL)
        GROUP BY ALL"""


def _session_durations_sql(keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, session_id,
               date_diff('second', min(utc_ts), max(utc_ts)) AS length_s
        FROM {_events_sql(keys)} GROUP BY ALL HAVING length_s > 0"""


def _lengths(keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, length_s, count(*) AS sessions
        FROM ({_session_durations_sql(keys)}) GROUP BY ALL"""


def _page_views_sql(keys: str) -> str:
    return f"""
        SELECT grain, period, {keys}, count(*) AS page_views
        FROM {_events_sql(keys)} WHERE {IS_PAGE_VIEW} GROUP BY ALL"""


NEW_USERS = _new_users_sql("app_first_seen", "appkey")
USERS_SESSIONS = _users_sessions_sql("appkey")
SESSIONS_PER_USER = _sessions_per_user_sql("appkey")
SESSION_FREQUENCY = _session_frequency_sql("appkey")
SESSIONS_BY_HOUR = _sessions_by_hour_sql("appkey")
SESSION_DURATIONS = _session_durations_sql("appkey")
SESSION_LENGTH_HISTOGRAM = _lengths("appkey")
PAGE_VIEWS = _page_views_sql("appkey")

COUNTRY_DISTRIBUTION = _users_sessions_sql("appkey, country")
LANGUAGE_DISTRIBUTION = _users_sessions_sql("appkey, language")
DEVICE_DISTRIBUTION = _users_sessions_sql("appkey, device")
OSVERSION_DISTRIBUTION = _users_sessions_sql("appkey, osversion")
RESOLUTION_DISTRIBUTION = _users_sessions_sql("appkey, resolution")
APPVERSION_DISTRIBUTION = _users_sessions_sql("appkey, appversion")

COUNTRY_NEW_USERS = _new_users_sql("app_first_seen", "appkey, country")
COUNTRY_SESSIONS_BY_HOUR = _sessions_by_hour_sql("appkey, country")
COUNTRY_SESSION_DURATIONS = _session_durations_sql("appkey, country")
COUNTRY_SESSION_LENGTH_HISTOGRAM = _lengths("appkey, country")
COUNTRY_PAGE_VIEWS = _page_views_sql("appkey, country")

COMPONENT_NEW_USERS = _new_users_sql("component_first_seen", "appkey, componentkey")
COMPONENT_USERS_SESSIONS = _users_sessions_sql("appkey, componentkey")
COMPONENT_SESSIONS_PER_USER = _sessions_per_user_sql("appkey, componentkey")
COMPONENT_FREQUENCY = _session_frequency_sql("appkey, componentkey")
COMPONENT_SESSIONS_BY_HOUR = _sessions_by_hour_sql("appkey, componentkey")
COMPONENT_COUNTRY = _users_sessions_sql("appkey, componentkey, country")
COMPONENT_LANGUAGE = _users_sessions_sql("appkey, componentkey, language")
COMPONENT_DEVICE = _users_sessions_sql("appkey, componentkey, device")
COMPONENT_OSVERSION = _users_sessions_sql("appkey, componentkey, osversion")
COMPONENT_RESOLUTION = _users_sessions_sql("appkey, componentkey, resolution")
COMPONENT_APPVERSION = _users_sessions_sql("appkey, componentkey, appversion")
