"""DuckDB SQL equivalents of the log line queries."""

from footfall.queries.reports_sql import IS_COMPONENT_USE

DIMENSION_LIST = "country, language, device, osversion, resolution, appversion"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a ``yyyyMMddHHmmss`` string as a timestamp, or null if invalid."""
    pattern = "[0-9]{8}([01][0-9]|2[0-3])([0-5][0-9]){2}"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
               THEN try_strptime({expr}, '%Y%m%d%H%M%S') END"""


def _normalize_upper_sql(column: str) -> str:
    normalized = f"upper(replace({column}, '|', '/'))"
    return f"CASE WHEN {normalized} IN ('', 'NULL') THEN 'UNKNOWN' ELSE {normalized} END AS {column}"


def _normalize_lower_sql(column: str) -> str:
    normalized = f"lower(replace({column}, '|', '/'))"
    return f"CASE WHEN {column} IN ('', 'NULL') THEN 'unknown' ELSE {normalized} END AS {column}"


LOG_FILE_LINES = r"""
    SELECT * FROM (
        SELECT *, try_cast(regexp_extract(
            source_file, '^.*\.sdk_.*_log\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$', 1) AS DATE
        ) AS log_date
        FROM sdk_log_lines)
    WHERE log_date >= DATE '0001-01-01'"""

_SPLIT_LINES = f"""
    SELECT *, len(f) >= 12 + shift AS complete,
           f[1] AS cmd, f[2] AS appkey, CASE WHEN shift = 1 THEN f[3] END AS componentkey,
           f[3 + shift] AS session_id, f[4 + shift] AS utc_text, f[5 + shift] AS local_text,
           f[6 + shift] AS token, f[7 + shift] AS country, f[8 + shift] AS language,
           f[9 + shift] AS device, f[10 + shift] AS osversion, f[11 + shift] AS resolution,
           array_to_string(f[12 + shift:], '||') AS appversion
    FROM (SELECT *, string_split(line, '||') AS f, starts_with(line, 'EVENT')::INT AS shift,
                 regexp_matches(line, '^(STARTSESS|PAGEVIEW|ENDSESS|EVENT)') AS known
          FROM ({LOG_FILE_LINES}))"""

VALIDATED_LINES = f"""
    SELECT *, CASE
        WHEN error IN ('EMPTYLINE', 'ERRORFIELDCOUNT') THEN 'WASTE'
        WHEN error != 'NONE' THEN 'MALFORMED'
        WHEN list_has_any([{DIMENSION_LIST}], ['', 'NULL']) THEN 'WELLFORMED'
        ELSE 'CLEAN' END AS quality
    FROM (
        SELECT *, CASE
            WHEN line = '' THEN 'EMPTYLINE'
            WHEN NOT known THEN 'ERRORCMD'
            WHEN NOT complete THEN 'ERRORFIELDCOUNT'
            WHEN cmd NOT IN ('STARTSESS', 'PAGEVIEW', 'ENDSESS', 'EVENT') THEN 'ERRORCMD'
            WHEN appkey = 'NULL' OR NOT regexp_full_match(appkey, '[a-zA-Z0-9]+')
                THEN 'ERRORAPPKEY'
            WHEN componentkey = 'NULL' OR NOT regexp_full_match(componentkey, '[a-zA-Z0-9]+')
                THEN 'ERRORCOMPONENTKEY'
            WHEN session_id IN ('', 'NULL') THEN 'ERRORSESSION'
            WHEN utc_ts IS NULL OR local_ts IS NULL THEN 'ERRORTIME'
            WHEN token IN ('', 'NULL') THEN 'ERRORTOKEN'
            ELSE 'NONE' END AS error
        FROM (SELECT *, {parse_timestamp_sql("utc_text")} AS utc_ts, {parse_timestamp_sql("local_text")} AS local_ts
              FROM ({_SPLIT_LINES})))"""

VALID_LINES = f"""
    SELECT line_id, cmd, appkey, componentkey, session_id, utc_ts, local_ts, token,
           {_normalize_upper_sql("country")}, {_normalize_lower_sql("language")}, {_normalize_upper_sql("device")},
           {_normalize_lower_sql("osversion")}, {_normalize_upper_sql("resolution")}, {_normalize_lower_sql("appversion")}, log_date
    FROM ({VALIDATED_LINES}) WHERE error = 'NONE'"""

CLEAN_EVENTS = f"""
    SELECT * EXCLUDE (line_id) FROM ({VALID_LINES})
    QUALIFY cmd != 'ENDSESS' OR row_number() OVER (
        PARTITION BY cmd, log_date, appkey, token, session_id
        ORDER BY (utc_ts, local_ts, {DIMENSION_LIST}) DESC) = 1"""

PARSE_LOG_LINES = f"""
    SELECT line_id, log_date, cmd, appkey, componentkey, session_id, utc_text, local_text, token,
           {DIMENSION_LIST}
    FROM ({_SPLIT_LINES}) WHERE known AND complete"""

VALIDATE_LOG_LINES = (
    f"SELECT line_id, log_date, quality, error FROM ({VALIDATED_LINES})"
)

NORMALIZE_DIMENSIONS = f"SELECT line_id, {DIMENSION_LIST} FROM ({VALID_LINES})"

REJECTED_LINES = f"""
    SELECT line_id, source_file, log_date, line, quality, error
    FROM ({VALIDATED_LINES}) WHERE quality IN ('MALFORMED', 'WASTE')"""

QUALITY_COUNTS = f"""
    SELECT log_date, quality, error, count(*) AS line_count FROM ({VALIDATED_LINES}) GROUP BY ALL"""

INGEST_RECONCILIATION = f"""
    SELECT log_date, line_count, rejected, ends - ended_sessions AS dropped_ends,
           coalesce(kept, 0) AS kept
    FROM (
        SELECT log_date, count(*) AS line_count, count(*) FILTER (error != 'NONE') AS rejected,
               count(*) FILTER (error = 'NONE' AND cmd = 'ENDSESS') AS ends,
               count(DISTINCT (appkey, token, session_id))
                   FILTER (error = 'NONE' AND cmd = 'ENDSESS') AS ended_sessions
        FROM ({VALIDATED_LINES}) GROUP BY ALL)
    LEFT JOIN (SELECT log_date, count(*) AS kept FROM ({CLEAN_EVENTS}) GROUP BY ALL)
    USING (log_date)"""

BASE_KEYS = f"""
    SELECT 'app' AS kind, log_date, appkey, '' AS componentkey FROM app_events
    UNION
    SELECT 'component', log_date, appkey, componentkey FROM app_events WHERE {IS_COMPONENT_USE}"""

READ_PERIOD_EVENTS = """
    SELECT * FROM app_events WHERE log_date BETWEEN DATE '2025-01-20' AND DATE '2025-01-24'"""

FILTER_STRICT_IDS = """
    SELECT * FROM app_events WHERE regexp_full_match(token || session_id, '[a-zA-Z0-9_-]*')"""

EXPORT_LOG_LINES = f"""
    SELECT log_date, concat_ws('||', cmd, appkey,
        CASE WHEN cmd = 'EVENT' THEN coalesce(componentkey, '') END, session_id,
        strftime(utc_ts, '%Y%m%d%H%M%S'), strftime(local_ts, '%Y%m%d%H%M%S'), token,
        {DIMENSION_LIST}) AS line
    FROM app_events"""
