"""Small edge-case tables with frequent ties, duplicates, clock skew and malformed lines.

All rows are synthetic, and lines are corrupted deliberately for the tests.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from footfall.schema import (
    APP_STATE,
    COMPONENT_STATE,
    DIMENSIONS,
    EVENT_COLUMNS,
    StateKind,
)
from tests.builders import make_arrow_table, day, log_line, parse_timestamp

COLUMNS = {
    "app_events": EVENT_COLUMNS,
    "app_first_seen": APP_STATE.columns,
    "component_first_seen": COMPONENT_STATE.columns,
    "sdk_log_lines": ("line_id", "source_file", "line"),
    "app_state_lines": ("line_id", "line"),
    "component_state_lines": ("line_id", "line"),
    "component_groups": ("appkey", "componentkey", "group_name"),
}

APPS = ["app", "app", "app", "App", "007"]
TOKENS = ["", "a.b", "a b", "～", "📱", *(f"u{n}" for n in range(25))]
SESSIONS = ["0", "", "s 1", "s1", "S1"]
COMPONENTS = ["home", "search", "detail", "checkout", "Home", "7", "007", "", None]
VALUES = [
    "A",
    "b",
    "",
    " padded ",
    "tab\there",
    'a "b",\\',
    "é",
    "～",
    "📱",
    "null",
    "NULL",
]
BOUNDARY_TIMES = [
    time(0),
    time(1, 59, 59),
    time(2, 30),
    time(2, 30, 1),
    time(3),
    time(11, 30),
    time.max,
]
CLOCK_SKEW_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2024-03-10 02:15:00",
    "2036-02-07 06:28:16",
]

# Dates around a year boundary, a missing day, the model cutoffs and a daylight-saving gap.
LOG_DATES = """
    2024-12-29 2024-12-30 2024-12-31 2025-01-01 2025-01-03 2025-01-04 2025-01-05 2025-01-06
    2025-01-20 2025-01-24 2025-01-25 2025-01-31 2025-02-01 2025-02-23 2025-03-02 2025-03-08
    2025-03-09""".split()
RAW_DATES = ["2024-12-15", "2024-12-16", "2024-12-18", "2024-12-19"]
# Dates on both sides of the retention cutoffs, in an ISO week that belongs to another year, and
# overlapping the log dates.
FIRST_DATES = """
    2021-12-14 2021-12-15 2021-12-17 2021-12-30 2021-12-31 2022-01-04 2022-03-08 2022-03-09
    2023-01-01 2024-12-01 2024-12-14 2024-12-18 2025-01-03""".split()
FILE_NAMES = [
    "web1.sdk_android_log.{}.txt",
    "web1.sdk_ios_log.{}.txt",
    "a b+c%41[1].sdk_é_log.2020-01-01.txt.sdk_x_log.{}.txt",
    ".sdk__log.{}.txt",
    "host:80.sdk_ios_log.{}.txt",
]
NON_MATCHING_FILE_NAMES = [
    "web1.sdk_ios_log.2024-12-15.txt.tmp",
    "web1.sdk_ios_log.2024-02-30.txt",
    "web1.sdk_ios_log.0000-01-01.txt",
    "web1.SDK_ios_log.2024-12-15.txt",
    "web1.sdk_log.2024-12-15.txt",
]


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [random_event(rng, day(rng.choice(LOG_DATES))) for _ in range(1500)]
    groups = [
        {"appkey": app, "componentkey": component, "group_name": name}
        for app in APPS[1:-1]
        for component in COMPONENTS[1:-1]
        for name in rng.sample(
            ["shop", "Shop", "", "(ungrouped)", None, None], rng.randrange(3)
        )
    ]
    return {
        "app_events": events + rng.choices(events, k=200),
        "app_first_seen": _state(rng, APP_STATE, 60),
        "component_first_seen": _state(rng, COMPONENT_STATE, 300),
        "sdk_log_lines": _make_log_lines(rng),
        "app_state_lines": _state_lines(rng, APP_STATE),
        "component_state_lines": _state_lines(rng, COMPONENT_STATE),
        "component_groups": groups,
    }


def write(folder: Path, tables: dict[str, list[dict]]) -> Path:
    """Write each table as a directory of two Parquet files; omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir()
        for part in (0, 1):
            rows = tables.get(name, [])[part::2]
            pq.write_table(
                make_arrow_table(rows, columns), table_dir / f"part{part}.parquet"
            )
    return folder


def random_event(rng: random.Random, log_date: date) -> dict:
    """Return a random event with low-cardinality values; about a third share one hot token."""
    event_date = log_date - timedelta(days=rng.choice([0, 0, 0, 0, 1, 2, -1]))
    utc_ts = datetime.combine(event_date, rng.choice(BOUNDARY_TIMES)).replace(
        microsecond=0
    )
    if rng.random() < 0.02:
        utc_ts = parse_timestamp(rng.choice(CLOCK_SKEW_TIMESTAMPS))
    token = "u0" if rng.random() < 1 / 3 else rng.choice(TOKENS)
    return {
        "cmd": rng.choice(
            ["STARTSESS", "PAGEVIEW", "ENDSESS", "ENDSESS", "EVENT", "EVENT"]
        ),
        "appkey": rng.choice(APPS),
        "componentkey": rng.choice(COMPONENTS),
        "session_id": (
            rng.choice(SESSIONS) if rng.random() < 0.04 else token + rng.choice("xy")
        ),
        "utc_ts": utc_ts,
        "local_ts": utc_ts + timedelta(hours=rng.choice([0, 9, -5])),
        "token": token,
        **{name: rng.choice(VALUES) for name in DIMENSIONS},
        "log_date": log_date,
    }


def _state(rng: random.Random, kind: StateKind, num_events: int) -> list[dict]:
    rows = [random_event(rng, day(rng.choice(FIRST_DATES))) for _ in range(num_events)]
    by_key = {tuple(row[key] for key in kind.keys): row for row in rows}
    return [
        row | {"first_date": row["log_date"]}
        for key, row in by_key.items()
        if None not in key
    ]


def _corrupt_line(rng: random.Random, line: str, separator: str) -> str:
    if rng.random() < 0.7:
        return line
    fields = line.split(separator)
    position = rng.randrange(len(fields))
    bad_values = [
        "",
        "NULL",
        " ",
        "|",
        "x" * 3000,
        "20241301000000",
        "20241215000060",
        "00001215000000",
    ]
    fields[position] = rng.choice(
        [*bad_values, fields[position] + "X", fields[position] + "\u2028"]
    )
    corrupted = separator.join(fields)
    return rng.choice(
        [corrupted] * 6 + ["", line[: len(line) // 2], f"{line}{separator}More|"]
    )


def _make_log_lines(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(1200):
        log_date = day(rng.choice(RAW_DATES))
        file_name = rng.choice(FILE_NAMES * 10 + NON_MATCHING_FILE_NAMES).format(
            log_date
        )
        line = _corrupt_line(rng, log_line(random_event(rng, log_date)), "||")
        lines += [{"source_file": file_name, "line": line}] * rng.choice([1, 1, 1, 2])
    return [{"line_id": 3 * index, **line} for index, line in enumerate(lines)]


def _state_lines(rng: random.Random, kind: StateKind) -> list[dict]:
    lines = []
    for row in [row for _ in range(5) for row in _state(rng, kind, 100)]:
        time_fields = (
            f"{row['first_date']:%Y %m %d %V} {row['utc_ts']:%Y%m%d%H%M%S}".split()
        )
        fields = [
            *(row[key] for key in kind.keys),
            *time_fields,
            f"{row['local_ts']:%Y%m%d%H%M%S}",
        ]
        lines.append(
            _corrupt_line(
                rng, "\t".join([*fields, *(row[d] for d in DIMENSIONS)]), "\t"
            )
        )
    return [{"line_id": 3 * index, "line": line} for index, line in enumerate(lines)]
