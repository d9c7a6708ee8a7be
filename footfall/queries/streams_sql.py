"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from footfall.queries.logs_sql import CLEAN_EVENTS
from footfall.queries.reports_sql import IS_ON_TIME, IS_PAGE_VIEW
from footfall.queries.state_sql import (
    APP_KEYS,
    COMPONENT_KEYS,
    erasure_summary_sql,
    merge_state_sql,
    union_states_sql,
)

_LIVE_STATES = (
    f"({merge_state_sql('app_first_seen', 'clean', APP_KEYS)})",
    f"({merge_state_sql('component_first_seen', 'clean', COMPONENT_KEYS)})",
)

STREAM_CLEAN_LOGS = CLEAN_EVENTS

STREAM_FIRST_SEEN = f"WITH clean AS ({CLEAN_EVENTS}) {union_states_sql(*_LIVE_STATES)}"

ERASE_LIVE_TABLES = f"""
    WITH clean AS MATERIALIZED ({CLEAN_EVENTS})
    FROM ({erasure_summary_sql("clean", *_LIVE_STATES)})"""

STREAM_HOURLY_PAGE_VIEWS = f"""
    SELECT strftime(utc_ts, '%Y-%m-%d-%H') AS period, appkey, count(*) AS page_views
    FROM app_events WHERE {IS_PAGE_VIEW} AND {IS_ON_TIME} GROUP BY ALL"""

STREAM_USERS_SESSIONS = """
    SELECT log_date, appkey, count(DISTINCT token) AS users,
           count(DISTINCT (token, session_id)) AS sessions
    FROM app_events GROUP BY ALL"""

STREAM_SESSION_DURATIONS = """
    SELECT appkey, session_id, min(utc_ts) AS start_ts, max(utc_ts) AS end_ts,
           date_diff('second', min(utc_ts), max(utc_ts)) AS length_s
    FROM app_events GROUP BY ALL HAVING length_s > 0"""
