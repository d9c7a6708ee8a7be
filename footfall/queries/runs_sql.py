"""DuckDB SQL for the expected output of the scheduled runs."""

from footfall.queries import reports_sql as reports
from footfall.queries.reports_sql import IS_ON_TIME, USERS_AND_SESSIONS

# Report name -> (SQL, bucket column, metric columns).
_SCHEDULED_REPORT_SPECS = {
    "users_sessions": (reports.USERS_SESSIONS, "''", "users, sessions"),
    "session_frequency": (reports.SESSION_FREQUENCY, "sessions", "users"),
    "sessions_by_hour": (reports.SESSIONS_BY_HOUR, "local_hour", "sessions"),
    "session_length_histogram": (
        reports.SESSION_LENGTH_HISTOGRAM,
        "length_s",
        "sessions",
    ),
    "page_views": (reports.PAGE_VIEWS, "''", "page_views"),
    "device_distribution": (reports.DEVICE_DISTRIBUTION, "device", "users, sessions"),
    "country_distribution": (
        reports.COUNTRY_DISTRIBUTION,
        "country",
        "users, sessions",
    ),
    "component_users_sessions": (
        reports.COMPONENT_USERS_SESSIONS,
        "''",
        "users, sessions",
    ),
    "component_frequency": (reports.COMPONENT_FREQUENCY, "sessions", "users"),
    "component_sessions_by_hour": (
        reports.COMPONENT_SESSIONS_BY_HOUR,
        "local_hour",
        "sessions",
    ),
    "new_users": (reports.NEW_USERS, "''", "new_users"),
    "component_new_users": (reports.COMPONENT_NEW_USERS, "''", "new_users"),
}


def long_format_sql(grain: str) -> str:
    """Return SQL that unpivots and unions the twelve scheduled reports at one grain."""
    return " UNION ALL ".join(
        f"""
        SELECT '{name}' AS report, period, appkey,
               {"componentkey" if name.startswith("component") else "''"} AS componentkey,
               {bucket}::VARCHAR AS bucket, metric, amount
        FROM ({sql}) UNPIVOT (amount FOR metric IN ({metrics})) WHERE grain = '{grain}'"""
        for name, (sql, bucket, metrics) in _SCHEDULED_REPORT_SPECS.items()
    )


_COMPLETED_DAYS_CTE = """
    WITH finished AS (SELECT * FROM app_events WHERE log_date < DATE '2025-03-09'),
    app_events AS (SELECT * FROM finished)"""

WEEKLY_RUN = _COMPLETED_DAYS_CTE + long_format_sql("week")

MONTHLY_RUN = _COMPLETED_DAYS_CTE + long_format_sql("month")

REPORT_ENTRY_POINT = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, '{period}' AS period, appkey, {USERS_AND_SESSIONS}
    FROM app_events WHERE {condition} GROUP BY appkey"""
    for grain, period, condition in [
        (
            "hour",
            "2025-01-04-11",
            f"strftime(utc_ts, '%Y%m%d%H') = '2025010411' AND {IS_ON_TIME}",
        ),
        ("day", "2025-01-03", "log_date = DATE '2025-01-03'"),
        ("week", "2025-01", "log_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-03'"),
        (
            "month",
            "2025-01",
            "log_date BETWEEN DATE '2025-01-01' AND DATE '2025-01-03'",
        ),
    ]
)

EXPORT_REPORT_FILES = f"""
    SELECT concat_ws('/', CASE grain WHEN 'day' THEN 'daily' ELSE grain || 'ly' END,
                     replace(period, '-', '/'), 'distribute/device') AS folder,
           concat_ws(chr(9), appkey, device, users, sessions) AS line
    FROM ({reports.DEVICE_DISTRIBUTION})"""
