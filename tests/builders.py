"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.schema import DIMENSIONS, EVENT_COLUMNS, StateKind, table_schema
from footfall.sources.raw_logs import DEFAULT_FILE_NAME, RawLogs

DEFAULT_DIMENSIONS = dict(
    zip(DIMENSIONS, ("KR", "ko", "PHONE", "4.4", "720X1184", "1.0"))
)

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def event(at: str | datetime = "2025-01-06 10:00:00", **fields) -> dict:
    """Build an event row. Defaults to a page view whose log date equals its event date."""
    at = parse_timestamp(str(at))
    return {
        "cmd": "EVENT" if "componentkey" in fields else "PAGEVIEW",
        "appkey": "app",
        "componentkey": None,
        "session_id": "s1",
        "utc_ts": at,
        "local_ts": at,
        "token": "u1",
        **DEFAULT_DIMENSIONS,
        "log_date": at.date(),
    } | fields


def sighting(at: str | datetime, **fields) -> dict:
    """Build a row for a first-seen table."""
    row = event(at, **fields)
    return {"first_date": row["log_date"]} | row


def log_line(row: dict) -> str:
    """Serialize an event as a raw collector log line."""
    timestamps = [f"{row[name]:%Y%m%d%H%M%S}" for name in ("utc_ts", "local_ts")]
    component = [row["componentkey"] or ""] if row["cmd"] == "EVENT" else []
    prefix = [
        row["cmd"],
        row["appkey"],
        *component,
        row["session_id"],
        *timestamps,
        row["token"],
    ]
    return "||".join([*prefix, *(row[name] for name in DIMENSIONS)])


def make_state_line(row: dict, kind: StateKind) -> str:
    """Serialize a first-seen row in the tab-separated format written by other installations."""
    timestamps = [f"{row[name]:%Y%m%d%H%M%S}" for name in ("utc_ts", "local_ts")]
    prefix = [
        *(row[key] for key in kind.keys),
        *f"{row['first_date']:%Y %m %d %V}".split(),
        *timestamps,
    ]
    return "\t".join([*prefix, *(row[name] for name in DIMENSIONS)])


def make_arrow_table(rows: Iterable[dict], columns: Sequence[str]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema(columns)))


def make_df(
    spark: SparkSession, rows: Iterable[dict], columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), table_schema(columns))


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    """Build a DataFrame of raw log lines with sequential IDs and a single log date."""
    rows = [
        {"line_id": line_id, "log_date": day("2025-01-06"), "line": line}
        for line_id, line in enumerate(lines)
    ]
    return make_df(spark, rows, ("line_id", "log_date", "line"))


def write_log(
    folder: Path, log_date: object, lines: Iterable[str], name: str = "web1"
) -> Path:
    """Write a collector log file and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{name}.sdk_android_log.{log_date}.txt"
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def make_raw_logs(spark: SparkSession, folder: Path) -> RawLogs:
    return RawLogs(spark, f"{folder}/{DEFAULT_FILE_NAME}")


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in result.select(*columns or result.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_concurrently[K](results: dict[K, DataFrame]) -> dict[K, list[tuple]]:
    """Apply ``rows_of`` to several DataFrames concurrently."""
    with ThreadPoolExecutor() as pool:
        return dict(zip(results, pool.map(rows_of, results.values())))


def explain_plan(result: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        result.explain(mode)
    return output.getvalue()


def list_published_files(folder: object) -> set[Path]:
    """List non-hidden files under a directory. Spark gives each output file a unique name."""
    root = Path(str(folder))
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {path for path in paths if not any(part[0] in "._" for part in path.parts)}
