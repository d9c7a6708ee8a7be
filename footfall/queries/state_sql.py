"""DuckDB SQL equivalents of the first-seen table queries."""

from footfall.queries.logs_sql import DIMENSION_LIST, parse_timestamp_sql
from footfall.queries.reports_sql import IS_COMPONENT_USE

APP_KEYS = "appkey, token"
COMPONENT_KEYS = "appkey, componentkey, token"
FIRST_SEEN_COLUMNS = f"first_date, utc_ts, local_ts, {DIMENSION_LIST}"
FIRST_SEEN_ORDER_BY = f"utc_ts, first_date, local_ts, {DIMENSION_LIST}"


def merge_state_sql(state: str, events: str, keys: str) -> str:
    """Return SQL that merges events into a state table, keeping the earliest row per key."""
    condition = IS_COMPONENT_USE if keys == COMPONENT_KEYS else "true"
    return f"""
        SELECT * FROM (
            SELECT {keys}, {FIRST_SEEN_COLUMNS} FROM {state}
            UNION ALL
            SELECT {keys}, log_date AS {FIRST_SEEN_COLUMNS} FROM {events} WHERE {condition})
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {FIRST_SEEN_ORDER_BY}) = 1"""


def daily_snapshots_sql(state: str, events: str, dates_table: str, keys: str) -> str:
    """Return SQL for one state snapshot per ``as_of`` date, each built on the previous one."""
    condition = IS_COMPONENT_USE if keys == COMPONENT_KEYS else "true"
    return f"""
        WITH RECURSIVE nights AS (
            SELECT log_date AS as_of, row_number() OVER (ORDER BY log_date) AS night
            FROM (SELECT DISTINCT log_date FROM {dates_table})),
        arrivals AS MATERIALIZED (
            SELECT night, {keys}, log_date AS {FIRST_SEEN_COLUMNS}
            FROM {events} JOIN nights ON log_date = as_of WHERE {condition}),
        states AS (
            -- A row of nulls keeps the recursion going through nights with an empty state.
            SELECT 0::BIGINT AS night, {keys}, {FIRST_SEEN_COLUMNS}
            FROM (SELECT * FROM {state} UNION ALL BY NAME SELECT NULL AS appkey)
            UNION ALL
            SELECT * FROM (
                SELECT n.night, {keys}, {FIRST_SEEN_COLUMNS}
                FROM states s JOIN nights n ON n.night = s.night + 1
                WHERE appkey IS NULL OR first_date >= as_of - INTERVAL 36 MONTH
                UNION ALL
                SELECT * FROM arrivals WHERE night = (SELECT max(night) + 1 FROM states))
            QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {FIRST_SEEN_ORDER_BY}) = 1)
        SELECT as_of, {keys}, {FIRST_SEEN_COLUMNS}
        FROM states JOIN nights USING (night) WHERE appkey IS NOT NULL"""


def parse_state_lines_sql(table: str, key_list: str) -> str:
    """Return SQL that parses tab-separated state lines into typed columns, null if rejected."""
    keys = key_list.split(", ")
    num_keys = len(keys)
    key_pattern = r"\t".join(["[a-zA-Z0-9]*"] * (num_keys - 1) + ["[a-zA-Z0-9_-]*"])
    dimension_exprs = {
        "country": f"f[{num_keys + 7}]",
        "language": f"f[{num_keys + 8}]",
        "device": f"f[{num_keys + 9}]",
        "osversion": f"f[{num_keys + 10}]",
        "resolution": f"f[{num_keys + 11}]",
        "appversion": f"array_to_string(f[{num_keys + 12}:], chr(9))",
    }
    column_exprs = {
        **{key: f"f[{index}]" for index, key in enumerate(keys, 1)},
        "first_date": "day_start::DATE",
        "utc_ts": "utc",
        "local_ts": "wall",
        **{
            name: rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
            for name, expr in dimension_exprs.items()
        },
    }
    select_list = ", ".join(
        f"CASE WHEN accepted THEN {expr} END AS {name}"
        for name, expr in column_exprs.items()
    )
    return rf"""
        SELECT line_id, accepted, {select_list}
        FROM (
            SELECT *, coalesce(len(f) >= {num_keys + 12}
                AND regexp_matches(line, '^{key_pattern}\t[0-9]{{4}}(\t[0-9]{{2}}){{3}}\t')
                AND len([x FOR x IN f[{num_keys + 11}:-2] IF regexp_full_match(x, '[a-zA-Z0-9]*')]) > 0
                AND day_start IS NOT NULL AND utc IS NOT NULL AND wall IS NOT NULL,
                false) AS accepted
            FROM (
                SELECT *, {parse_timestamp_sql(f"f[{num_keys + 5}]")} AS utc, {parse_timestamp_sql(f"f[{num_keys + 6}]")} AS wall,
                    {parse_timestamp_sql(f"(f[{num_keys + 1}] || f[{num_keys + 2}] || f[{num_keys + 3}] || '000000')")} AS day_start
                FROM (SELECT *, string_split(line, chr(9)) AS f FROM {table})))"""


def union_states_sql(app_table: str, component_table: str) -> str:
    """Return SQL that unions the app and component first-seen tables."""
    return f"""
        SELECT 'app' AS state, appkey, '' AS componentkey, token, {FIRST_SEEN_COLUMNS} FROM {app_table}
        UNION ALL
        SELECT 'component', {COMPONENT_KEYS}, {FIRST_SEEN_COLUMNS} FROM {component_table}"""


def erasure_summary_sql(
    events: str, app_table: str, component_table: str, request_filter: str = "true"
) -> str:
    """Return SQL for each table's erased and retained counts if ``profile`` users are erased."""
    return f"""
        WITH requests AS (
            SELECT DISTINCT appkey, token, true AS erased FROM {events}
            WHERE cmd = 'EVENT' AND componentkey = 'profile' AND {request_filter}
              AND token != '00000000-0000-0000-0000-000000000000'),
        stored AS (
            SELECT 'app_events' AS table_name, log_date AS row_date, appkey, token FROM {events}
            UNION ALL SELECT 'app_first_seen', first_date, appkey, token FROM {app_table}
            UNION ALL SELECT 'component_first_seen', first_date, appkey, token FROM {component_table})
        SELECT table_name, row_date, appkey, count(erased) AS erased_rows,
               count(*) - count(erased) AS kept_rows,
               count(DISTINCT token) FILTER (erased IS NULL) AS kept_users
        FROM stored LEFT JOIN requests USING (appkey, token) GROUP BY ALL"""


def _unexpired_sql(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE first_date >= DATE '2022-03-09')"


def _combined_state_sql(state_name: str, keys: str) -> str:
    external_sql = parse_state_lines_sql(f"{state_name}_state_lines", keys)
    return f"""(
        SELECT * FROM (FROM {state_name}_first_seen UNION ALL BY NAME FROM ({external_sql}) WHERE accepted)
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {FIRST_SEEN_ORDER_BY}) = 1)"""


def _imported_state_sql(state_name: str, keys: str) -> str:
    return f"""(
        SELECT * FROM ({parse_state_lines_sql(f"{state_name}_state_lines", keys)}) WHERE accepted
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {FIRST_SEEN_ORDER_BY}) = 1)"""


def _mismatched_rows_sql(left_sql: str, right_sql: str) -> str:
    select_clause = (
        f"SELECT state, {COMPONENT_KEYS}, struct_pack({FIRST_SEEN_ORDER_BY})"
    )
    return f"""
        ({select_clause} AS a FROM ({left_sql})) FULL JOIN ({select_clause} AS b FROM ({right_sql}))
        USING (state, {COMPONENT_KEYS}) WHERE a IS DISTINCT FROM b"""


_STORED_STATES = union_states_sql("app_first_seen", "component_first_seen")
_IMPORTED_STATES = union_states_sql(
    _imported_state_sql("app", APP_KEYS),
    _imported_state_sql("component", COMPONENT_KEYS),
)
_MISMATCHED_FIELDS = ", ".join(
    f"if(a.{field} != b.{field}, '{field}', NULL)"
    for field in FIRST_SEEN_ORDER_BY.split(", ")
)

MERGE_APP_FIRST_SEEN = merge_state_sql(
    _unexpired_sql("app_first_seen"), "app_events", APP_KEYS
)

MERGE_COMPONENT_FIRST_SEEN = merge_state_sql(
    _unexpired_sql("component_first_seen"), "app_events", COMPONENT_KEYS
)

_MERGED_STATES = union_states_sql(
    f"({MERGE_APP_FIRST_SEEN})", f"({MERGE_COMPONENT_FIRST_SEEN})"
)

EXPIRE_FIRST_SEEN = union_states_sql(
    _unexpired_sql("app_first_seen"), _unexpired_sql("component_first_seen")
)

FIRST_SEEN_USAGE_COUNTS = f"""
    SELECT state, CASE
        WHEN first_date < DATE '2021-12-31' THEN 'EXPIRED'
        WHEN strftime(first_date, '%Y-%m') = '2024-12' THEN 'USE'
        ELSE 'USELESS' END AS status, count(*) AS row_count
    FROM ({_STORED_STATES}) GROUP BY ALL"""

EXPORT_FIRST_SEEN = f"""
    SELECT state, concat_ws(chr(9), appkey, CASE WHEN state = 'component' THEN componentkey END,
        token, replace(strftime(first_date, '%Y %m %d %V'), ' ', chr(9)),
        strftime(utc_ts, '%Y%m%d%H%M%S'), strftime(local_ts, '%Y%m%d%H%M%S'),
        {DIMENSION_LIST}) AS line
    FROM ({_STORED_STATES})"""

COMBINE_FIRST_SEEN = union_states_sql(
    _combined_state_sql("app", APP_KEYS),
    _combined_state_sql("component", COMPONENT_KEYS),
)

MERGE_AFTER_TAKEOVER = union_states_sql(
    *(
        f"({merge_state_sql(_unexpired_sql(_combined_state_sql(state_name, keys)), 'app_events', keys)})"
        for state_name, keys in (("app", APP_KEYS), ("component", COMPONENT_KEYS))
    )
)

REPLAY_FIRST_SEEN = f"""
    SELECT as_of AS log_date, appkey, count(*) AS new_users
    FROM ({daily_snapshots_sql("app_first_seen", "app_events", "app_events", APP_KEYS)})
    WHERE first_date = as_of GROUP BY ALL"""

ERASE_USERS = erasure_summary_sql(
    "app_events",
    "app_first_seen",
    "component_first_seen",
    "log_date >= DATE '2025-03-01'",
)

FIRST_SEEN_CHANGES = f"""
    SELECT state, {COMPONENT_KEYS}, CASE
            WHEN a IS NULL THEN 'added'
            WHEN a.first_date < DATE '2022-03-09' THEN if(b IS NULL, 'expired', 'restarted')
            WHEN a.first_date != b.first_date THEN 'moved'
            ELSE 'revised' END AS change,
        a.first_date AS old_date, b.first_date AS new_date
    FROM {_mismatched_rows_sql(_STORED_STATES, _MERGED_STATES)}"""

RECONCILE_STATES = f"""
    SELECT state, {COMPONENT_KEYS}, CASE
            WHEN b IS NULL THEN 'only_ours'
            WHEN a IS NULL THEN 'only_theirs'
            ELSE if(a < b, 'ours_earlier', 'theirs_earlier') END AS finding,
        concat_ws(',', {_MISMATCHED_FIELDS}) AS fields,
        a.first_date AS our_date, b.first_date AS their_date
    FROM {_mismatched_rows_sql(_STORED_STATES, _IMPORTED_STATES)}"""
