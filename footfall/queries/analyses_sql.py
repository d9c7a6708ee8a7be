"""Reference DuckDB SQL for the exact analyses, written for readability rather than scale."""

from footfall.queries.logs_sql import DIMENSION_LIST, VALID_LINES
from footfall.queries.reports_sql import (
    IS_COMPONENT_USE,
    IS_ON_TIME,
    IS_PAGE_VIEW,
    USERS_AND_SESSIONS,
    by_period,
)

_WEEKLY_EVENTS = "SELECT *, date_trunc('week', log_date)::DATE AS week FROM app_events"
_MONTHLY_EVENTS = "SELECT *, strftime(log_date, '%Y-%m') AS period FROM app_events"
_MONTHLY_USERS = f"""
    SELECT period, appkey, count(DISTINCT token) AS app_users
    FROM ({_MONTHLY_EVENTS}) GROUP BY ALL"""

HOURLY_USAGE = f"""
    SELECT strftime(utc_ts, '%Y-%m-%d-%H') AS period, appkey, {USERS_AND_SESSIONS},
           count(*) FILTER {IS_PAGE_VIEW} AS page_views
    FROM app_events WHERE {IS_ON_TIME} GROUP BY ALL"""

HOURLY_NEW_USERS = f"""
    SELECT log_date, strftime(utc_ts, '%Y-%m-%d-%H') AS period, appkey, count(*) AS new_users
    FROM (SELECT * FROM ({VALID_LINES}) ANTI JOIN app_first_seen USING (appkey, token)
          QUALIFY row_number() OVER (PARTITION BY appkey, token ORDER BY log_date, utc_ts) = 1)
    GROUP BY ALL"""

TODAY_SNAPSHOT = f"""
    SELECT log_date, appkey, until_hour, {USERS_AND_SESSIONS},
           count(*) FILTER {IS_PAGE_VIEW} AS page_views
    FROM (SELECT *, unnest(range(2, 25, 2))::INT AS until_hour FROM app_events)
    WHERE utc_ts::DATE = log_date AND hour(utc_ts) < until_hour GROUP BY ALL"""

PERFORMANCE_SNAPSHOT = f"""
    WITH weekly AS ({_WEEKLY_EVENTS}),
    volumes AS (
        SELECT week, appkey, {USERS_AND_SESSIONS}, count(*) FILTER {IS_PAGE_VIEW} AS page_views
        FROM weekly GROUP BY ALL),
    newcomers AS (
        SELECT week, appkey, count(*) AS new_users
        FROM (SELECT appkey, token, min(week) AS week
              FROM weekly ANTI JOIN app_first_seen USING (appkey, token) GROUP BY ALL)
        GROUP BY ALL),
    lengths AS (
        SELECT week, appkey, avg(nullif(length_s, 0)) AS avg_length_s
        FROM (SELECT week, appkey, session_id,
                     date_diff('second', min(utc_ts), max(utc_ts)) AS length_s
              FROM weekly GROUP BY ALL)
        GROUP BY ALL)
    SELECT strftime(v.week, '%G-%V') AS period, v.appkey, v.users,
           coalesce(new_users, 0) AS new_users, v.sessions, v.page_views, avg_length_s,
           v.users / earlier.users - 1 AS users_change,
           v.sessions / earlier.sessions - 1 AS sessions_change,
           v.page_views / nullif(earlier.page_views, 0) - 1 AS page_views_change
    FROM volumes v LEFT JOIN newcomers USING (week, appkey) LEFT JOIN lengths USING (week, appkey)
    LEFT JOIN volumes earlier ON earlier.appkey = v.appkey AND earlier.week = v.week - 7"""

DISTRIBUTION_SNAPSHOT = f"""
    SELECT period, appkey, dimension,
           row_number() OVER (PARTITION BY period, appkey, dimension
                              ORDER BY users DESC, dimension_value)::INT AS users_rank,
           dimension_value, users, users / app_users AS share
    FROM (SELECT period, appkey, dimension, dimension_value, count(DISTINCT token) AS users
          FROM ({_MONTHLY_EVENTS}) UNPIVOT (dimension_value FOR dimension IN ({DIMENSION_LIST}))
          GROUP BY ALL)
    JOIN ({_MONTHLY_USERS}) USING (period, appkey)
    QUALIFY users_rank <= 5"""

COMPONENTS_SNAPSHOT = f"""
    WITH uses AS (SELECT * FROM ({_MONTHLY_EVENTS}) WHERE {IS_COMPONENT_USE}),
    newcomers AS (
        SELECT period, appkey, componentkey, count(*) AS new_users
        FROM (SELECT appkey, componentkey, token, min(period) AS period
              FROM uses ANTI JOIN component_first_seen USING (appkey, componentkey, token)
              GROUP BY ALL)
        GROUP BY ALL)
    SELECT period, appkey, componentkey, events, users, coalesce(new_users, 0) AS new_users,
           users / app_users AS reach,
           rank() OVER (PARTITION BY period, appkey ORDER BY users DESC)::INT AS users_rank
    FROM (SELECT period, appkey, componentkey, count(*) AS events, count(DISTINCT token) AS users
          FROM uses GROUP BY ALL)
    JOIN ({_MONTHLY_USERS}) USING (period, appkey)
    LEFT JOIN newcomers USING (period, appkey, componentkey)"""

LATE_ARRIVALS = """
    SELECT *, sum(records) OVER (PARTITION BY appkey ORDER BY delay_days)
              / sum(records) OVER (PARTITION BY appkey) AS cumulative_share
    FROM (SELECT appkey, (log_date - utc_ts::DATE)::INT AS delay_days, count(*) AS records,
                 count(DISTINCT token) AS users
          FROM app_events GROUP BY ALL)"""

RESENT_RECORDS = f"""
    SELECT log_date, appkey, count(*) AS records,
           count(*) FILTER (copy > 1 AND log_date = first_day) AS resent_same_day,
           count(*) FILTER (log_date > first_day) AS resent_later,
           count(*) FILTER (copy > 1 AND {IS_PAGE_VIEW}) AS resent_views
    FROM (SELECT *, row_number() OVER copies AS copy, first(log_date) OVER copies AS first_day
          FROM app_events
          WINDOW copies AS (
              PARTITION BY cmd, appkey, componentkey, session_id, utc_ts, local_ts, token,
                           {DIMENSION_LIST}
              ORDER BY log_date))
    GROUP BY ALL"""

USAGE_ANOMALIES = """
    WITH daily AS (
        SELECT log_date, appkey, count(DISTINCT (token, session_id)) AS sessions
        FROM app_events GROUP BY ALL)
    SELECT d.log_date, d.appkey, d.sessions, count(past.sessions) AS baseline_days,
           avg(past.sessions) AS baseline_mean,
           CASE WHEN count(DISTINCT past.sessions) > 1
                THEN (d.sessions - avg(past.sessions)) / stddev_samp(past.sessions) END AS z_score
    FROM daily d LEFT JOIN daily past
      ON past.appkey = d.appkey AND d.log_date - past.log_date BETWEEN 1 AND 28
    GROUP BY d.log_date, d.appkey, d.sessions"""

SESSION_FACTS = f"""
    SELECT appkey, token, session_id, min(utc_ts) AS start_ts, max(utc_ts) AS end_ts,
           date_diff('second', min(utc_ts), max(utc_ts)) AS length_s,
           count(*) FILTER {IS_PAGE_VIEW} AS page_views,
           count(*) FILTER {IS_COMPONENT_USE} AS component_events,
           first(componentkey ORDER BY utc_ts, componentkey)
               FILTER {IS_COMPONENT_USE} AS entry_component,
           last(componentkey ORDER BY utc_ts, componentkey)
               FILTER {IS_COMPONENT_USE} AS exit_component,
           bool_or(cmd = 'STARTSESS') AS has_start, bool_or(cmd = 'ENDSESS') AS has_end
    FROM app_events GROUP BY ALL"""

USER_PROFILES = """
    WITH activity AS (
        SELECT appkey, token, min(log_date) AS first_active, max(log_date) AS last_date,
               count(DISTINCT log_date) AS active_days, count(DISTINCT session_id) AS sessions
        FROM app_events GROUP BY ALL),
    latest AS (
        SELECT * FROM app_events
        QUALIFY row_number() OVER (
            PARTITION BY appkey, token
            ORDER BY (log_date, utc_ts, country, device, appversion) DESC) = 1)
    SELECT appkey, token, least(first_active, s.first_date) AS first_date, last_date,
           coalesce(active_days, 0) AS active_days, coalesce(sessions, 0) AS sessions,
           coalesce(l.country, s.country) AS country, coalesce(l.device, s.device) AS device,
           coalesce(l.appversion, s.appversion) AS appversion
    FROM activity JOIN latest l USING (appkey, token)
    FULL JOIN app_first_seen s USING (appkey, token)"""

COHORT_RETENTION = f"""
    WITH weekly AS ({_WEEKLY_EVENTS}),
    members AS (
        SELECT appkey, token, min(week) AS first_week
        FROM weekly ANTI JOIN app_first_seen USING (appkey, token) GROUP BY ALL),
    sizes AS (SELECT appkey, first_week, count(*) AS cohort_size FROM members GROUP BY ALL)
    SELECT *, active_users / cohort_size AS retention
    FROM (SELECT appkey, strftime(first_week, '%G-%V') AS cohort,
                 ((week - first_week) // 7)::INT AS weeks_since, cohort_size,
                 count(DISTINCT token) AS active_users
          FROM weekly JOIN members USING (appkey, token) JOIN sizes USING (appkey, first_week)
          GROUP BY ALL)"""

USER_LIFECYCLE = f"""
    WITH active AS (SELECT DISTINCT appkey, token, week FROM ({_WEEKLY_EVENTS})),
    flagged AS (
        SELECT *,
            EXISTS (SELECT 1 FROM active e
                    WHERE e.appkey = a.appkey AND e.token = a.token AND e.week < a.week)
            OR EXISTS (SELECT 1 FROM app_first_seen s
                       WHERE s.appkey = a.appkey AND s.token = a.token) AS known,
            EXISTS (SELECT 1 FROM active e
                    WHERE e.appkey = a.appkey AND e.token = a.token AND e.week = a.week - 7) AS kept
        FROM active a),
    counts AS (
        SELECT week, appkey, count(*) FILTER (NOT known) AS new_users,
               count(*) FILTER (kept) AS retained_users,
               count(*) FILTER (known AND NOT kept) AS returned_users
        FROM flagged GROUP BY ALL)
    SELECT strftime(week, '%G-%V') AS period, appkey, new_users, retained_users, returned_users,
           (SELECT count(*) FROM active e WHERE e.appkey = c.appkey AND e.week = c.week - 7)
               - retained_users AS lapsed_users
    FROM counts c"""

ROLLING_ACTIVE_USERS = """
    SELECT *, users_1d / users_30d AS stickiness
    FROM (SELECT d.log_date, d.appkey,
                 count(DISTINCT token) FILTER (u.log_date = d.log_date) AS users_1d,
                 count(DISTINCT token) FILTER (u.log_date > d.log_date - 7) AS users_7d,
                 count(DISTINCT token) AS users_30d
          FROM (SELECT DISTINCT log_date, appkey FROM app_events) d
          JOIN (SELECT DISTINCT log_date, appkey, token FROM app_events) u
            ON u.appkey = d.appkey AND d.log_date - u.log_date BETWEEN 0 AND 29
          GROUP BY d.log_date, d.appkey)"""

INACTIVITY_VISITS = """
    WITH moments AS (
        SELECT *, date_diff('second', lag(utc_ts) OVER (PARTITION BY appkey, token ORDER BY utc_ts),
                            utc_ts) AS pause_s
        FROM (SELECT DISTINCT appkey, token, utc_ts FROM app_events)),
    starts AS (SELECT * FROM moments WHERE pause_s IS NULL OR pause_s > 1800)
    SELECT e.appkey, e.token, s.utc_ts AS start_ts, max(e.utc_ts) AS end_ts, count(*) AS records,
           count(DISTINCT session_id) AS sessions, pause_s
    FROM app_events e ASOF JOIN starts s
      ON s.appkey = e.appkey AND s.token = e.token AND s.utc_ts <= e.utc_ts
    GROUP BY ALL"""

PEAK_CONCURRENT_SESSIONS = f"""
    WITH spans AS (
        SELECT utc_ts::DATE AS utc_date, appkey, token, session_id,
               min(utc_ts) AS opened, max(utc_ts) AS closed
        FROM app_events WHERE {IS_ON_TIME} GROUP BY ALL)
    SELECT utc_date, appkey, count(*) AS peak_sessions, peak_ts
    FROM (SELECT DISTINCT utc_date, appkey, opened AS peak_ts FROM spans)
    JOIN spans USING (utc_date, appkey)
    WHERE peak_ts BETWEEN opened AND closed GROUP BY utc_date, appkey, peak_ts
    QUALIFY row_number() OVER (
        PARTITION BY utc_date, appkey ORDER BY peak_sessions DESC, peak_ts) = 1"""

APPVERSION_CHANGES = """
    WITH latest AS (
        SELECT * FROM app_events
        WHERE appversion != 'unknown' AND token != '00000000-0000-0000-0000-000000000000'
          AND utc_ts::DATE <= log_date + 1
        QUALIFY row_number() OVER (
            PARTITION BY appkey, token, log_date ORDER BY utc_ts DESC, appversion DESC) = 1),
    daily AS (
        SELECT * FROM latest d WHERE NOT EXISTS (
            SELECT 1 FROM latest e WHERE (e.appkey, e.token) = (d.appkey, d.token)
               AND e.log_date < d.log_date AND e.utc_ts >= d.utc_ts))
    SELECT d.log_date, d.appkey, earlier.appversion AS from_version, d.appversion AS to_version,
           count(*) AS users
    FROM daily d ASOF JOIN daily earlier
      ON earlier.appkey = d.appkey AND earlier.token = d.token AND earlier.log_date < d.log_date
    WHERE earlier.appversion != d.appversion GROUP BY ALL"""

LINKED_TOKENS = """
    WITH RECURSIVE sessions AS (
        SELECT DISTINCT appkey, session_id, token FROM app_events WHERE session_id != '0'),
    links AS (
        SELECT DISTINCT appkey, a.token AS reached, b.token AS neighbour
        FROM sessions a JOIN sessions b USING (appkey, session_id)),
    reach AS (
        SELECT DISTINCT appkey, token, token AS reached FROM app_events
        UNION
        SELECT appkey, token, neighbour FROM reach JOIN links USING (appkey, reached))
    SELECT appkey, token, min(reached) AS identity_token, count(*) AS identity_size
    FROM reach GROUP BY appkey, token"""

COMPONENT_GROUP_USAGE = f"""
    SELECT grain, period, appkey, coalesce(g.group_name, '(ungrouped)') AS group_name,
           count(*) AS events, {USERS_AND_SESSIONS}
    FROM {by_period("app_events", "log_date", IS_COMPONENT_USE)}
    LEFT JOIN (SELECT DISTINCT * FROM component_groups WHERE group_name IS NOT NULL) g
    USING (appkey, componentkey)
    GROUP BY ALL"""

COMPONENT_TRANSITIONS = f"""
    WITH uses AS (
        SELECT DISTINCT appkey, token, session_id, utc_ts, componentkey
        FROM app_events WHERE {IS_COMPONENT_USE}),
    moves AS (
        SELECT appkey, componentkey AS from_component, lead(componentkey) OVER (
            PARTITION BY appkey, token, session_id ORDER BY utc_ts, componentkey) AS to_component
        FROM uses)
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY appkey, from_component) AS share
    FROM (SELECT *, count(*) AS transitions
          FROM moves WHERE to_component IS NOT NULL GROUP BY ALL)"""

COMPONENT_FUNNEL = """
    WITH RECURSIVE steps(step, componentkey) AS (
        VALUES (1, 'home'), (2, 'search'), (3, 'detail'), (4, 'checkout')),
    hits AS (
        SELECT DISTINCT appkey, token, session_id, step, utc_ts
        FROM app_events JOIN steps USING (componentkey) WHERE cmd = 'EVENT'),
    reached AS (
        SELECT * FROM hits WHERE step = 1
        UNION
        SELECT h.* FROM hits h JOIN reached r USING (appkey, token, session_id)
        WHERE h.step = r.step + 1 AND h.utc_ts > r.utc_ts),
    counts AS (
        SELECT appkey, step, count(DISTINCT (token, session_id)) AS sessions,
               count(DISTINCT token) AS users
        FROM reached GROUP BY ALL)
    SELECT appkey, step, componentkey, coalesce(sessions, 0) AS sessions,
           coalesce(users, 0) AS users, coalesce(sessions, 0) / entered AS conversion
    FROM (SELECT appkey, sessions AS entered, unnest([1, 2, 3, 4]) AS step
          FROM counts WHERE counts.step = 1)
    JOIN steps USING (step) LEFT JOIN counts USING (appkey, step)"""
