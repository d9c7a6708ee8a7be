"""Streams against their batch results, under reordering, restarts and replays."""

from __future__ import annotations

import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.errors import FootfallError
from footfall.functions.records import sums
from footfall.operators.cleaning import keep_last_session_end
from footfall.operators.first_seen import merge
from footfall.queries import logs_sql, streams_sql
from footfall.queries.state import union_states
from footfall.runtime.location import Location
from footfall.schema import APP_STATE, EVENT_COLUMNS, STATES
from footfall.sources.dataset import Dataset
from footfall.sources.landing import event_stream
from footfall.sources.live_table import LiveTable
from footfall.streaming.ingest import CleanLogStream, FirstSeenStream
from footfall.streaming.log_feed import LogFeed
from footfall.streaming.usage import (
    HourlyPageViewStream,
    SessionDurationStream,
    UsersSessionsStream,
)
from tests import odd_tables
from tests.builders import (
    make_arrow_table,
    day,
    event,
    make_df,
    log_line,
    parse_timestamp,
    list_published_files,
    make_raw_logs,
    rows_of,
    write_log,
)
from tests.sql_comparison import assert_matches_sql

LINE_JOBS = (CleanLogStream, FirstSeenStream)
EVENT_JOBS = (HourlyPageViewStream, UsersSessionsStream, SessionDurationStream)


def stop(*_):
    raise OSError("stopped")


def stop_before_a_version_is_recorded(patch):
    patch.setattr(Location, "write_text", stop)


def stop_before_spark_notes_the_batch(patch):
    for job in (*LINE_JOBS, *EVENT_JOBS):
        patch.setattr(
            job, "apply_batch", lambda *args, store=job.apply_batch: stop(store(*args))
        )


@pytest.fixture(scope="module")
def jobs(spark, odd_dir, tmp_path_factory):
    """All jobs after the odd tables have landed in three shuffled parts.

    Every start is a new job object. The second and third part are each stopped once, at
    different points, and so are replayed.
    """
    folder = tmp_path_factory.mktemp("streams")
    tables = odd_tables.build_tables()
    landed = Dataset(spark, folder)

    def start_all():
        jobs = {
            job: job(spark, folder / job.__name__) for job in (*LINE_JOBS, *EVENT_JOBS)
        }
        jobs[FirstSeenStream].seed(*map(Dataset(spark, odd_dir).first_seen, STATES))
        queries = [jobs[job].start(landed.log_line_stream()) for job in LINE_JOBS]
        return jobs, queries + [
            jobs[job].start(landed.event_stream()) for job in EVENT_JOBS
        ]

    stops = [None, stop_before_a_version_is_recorded, stop_before_spark_notes_the_batch]
    for part, arrange_stop in enumerate(stops):
        for name in ("app_events", "sdk_log_lines"):
            rows = random.Random(5).sample(tables[name], len(tables[name]))[part::3]
            file = folder / f"{name}.parquet" / f"part{part}.parquet"
            file.parent.mkdir(exist_ok=True)
            pq.write_table(make_arrow_table(rows, odd_tables.COLUMNS[name]), file)
        if arrange_stop:
            with pytest.MonkeyPatch.context() as patch:
                arrange_stop(patch)
                for query in start_all()[1]:
                    with pytest.raises(StreamingQueryException, match="stopped"):
                        query.awaitTermination()
        jobs, queries = start_all()
        for query in queries:
            query.awaitTermination()
    return jobs


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (CleanLogStream, streams_sql.STREAM_CLEAN_LOGS),
        (HourlyPageViewStream, streams_sql.STREAM_HOURLY_PAGE_VIEWS),
        (UsersSessionsStream, streams_sql.STREAM_USERS_SESSIONS),
        (SessionDurationStream, streams_sql.STREAM_SESSION_DURATIONS),
    ],
    ids=["clean log", "page views", "users and sessions", "durations"],
)
def test_live_tables_survive_stops(jobs, odd_dir, job, sql):
    assert_matches_sql(jobs[job].read(), sql, odd_dir)


def test_the_live_quarantine_survives_stops(jobs, odd_dir):
    rejected = f"SELECT * EXCLUDE (line_id) FROM ({logs_sql.REJECTED_LINES})"
    assert_matches_sql(jobs[CleanLogStream].read_quarantine(), rejected, odd_dir)


def test_the_live_first_seen_tables_survive_stops(jobs, odd_dir):
    states = union_states(jobs[FirstSeenStream].read)
    assert_matches_sql(states, streams_sql.STREAM_FIRST_SEEN, odd_dir)


def test_a_superseded_session_end_stops_being_the_first_sighting(spark, tmp_path):
    job = FirstSeenStream(spark, tmp_path / "job")
    logs = tmp_path / "logs"
    arrivals = [
        ("ENDSESS", "10:00", "10:00"),
        ("PAGEVIEW", "11:00", "10:00"),
        ("ENDSESS", "10:30", "10:30"),
        ("ENDSESS", "12:00", "11:00"),
        ("ENDSESS", "09:00", "11:00"),
    ]
    for number, (cmd, at, first_sighting) in enumerate(arrivals):
        write_log(
            logs,
            "2025-01-06",
            [log_line(event(f"2025-01-06 {at}", cmd=cmd))],
            f"w{number}",
        )
        LogFeed(job, make_raw_logs(spark, logs)).run()
        assert rows_of(job.read(APP_STATE), "utc_ts") == [
            (parse_timestamp(f"2025-01-06 {first_sighting}"),)
        ]


def test_a_feed_reads_every_file_that_a_batch_job_reads(spark, tmp_path):
    job = CleanLogStream(spark, tmp_path / "job")
    logs = tmp_path / "logs"
    names = ["", "_spool", "host:80", "web1"]
    for name in names:
        write_log(logs, "2025-01-06", [log_line(event(token=f"from {name}"))], name)
    marked = f"\ufeff{log_line(event())}"
    write_log(logs, "2025-01-06", [marked], "notepad")
    for _ in range(2):
        LogFeed(job, make_raw_logs(spark, logs), files_per_batch=3).run()
    assert rows_of(job.read(), "token") == [(f"from {name}",) for name in names]
    assert rows_of(job.read_quarantine(), "line", "error") == [(marked, "ERRORCMD")]


def test_a_stopped_feed_takes_each_file_once_and_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    job = CleanLogStream(spark, tmp_path / "job")
    logs = make_raw_logs(spark, tmp_path / "in/{yyyy}")
    for year in range(2021, 2026):
        write_log(
            tmp_path / f"in/{year}", f"{year}-01-06", [log_line(event(token=str(year)))]
        )
    sizes, read_files = [], logs.read_files

    def read_or_stop(files, scratch):
        sizes.append(len(files))
        return stop() if len(sizes) == 2 else read_files(files, scratch)

    monkeypatch.setattr(logs, "files", stop)
    monkeypatch.setattr(logs, "read_files", read_or_stop)
    with pytest.raises(StreamingQueryException, match="stopped"):
        LogFeed(job, logs, files_per_batch=2).run()
    write_log(tmp_path / "in/2020", "2020-01-06", [log_line(event(token="2020"))])
    LogFeed(job, logs, files_per_batch=2).run()
    assert rows_of(job.read(), "token") == [(str(year),) for year in range(2020, 2026)]
    assert max(sizes) == 2


def test_a_running_feed_notices_files_that_land_later(spark, tmp_path):
    job = CleanLogStream(spark, tmp_path / "job")
    logs = tmp_path / "logs"
    logs.mkdir()
    with ThreadPoolExecutor() as pool:
        running = pool.submit(LogFeed(job, make_raw_logs(spark, logs)).run, 1)
        while not spark.streams.active and not running.done():
            time.sleep(0.1)
        file = write_log(tmp_path, "2025-01-06", [log_line(event())])
        file.rename(logs / file.name)
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / "job/_checkpoint/commits/0").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        running.result()
    assert job.read().count() == 1


def test_the_hourly_stream_keeps_no_state_and_drops_nothing(spark, tmp_path):
    job = HourlyPageViewStream(spark, tmp_path / "job")
    landing = tmp_path / "in"
    landing.mkdir()
    for number, at in enumerate(
        ["2025-03-09 02:30", "2025-04-01 00:00", "2025-03-09 02:45"]
    ):
        pq.write_table(
            make_arrow_table([event(at)], EVENT_COLUMNS), landing / f"{number}.parquet"
        )
        query = job.start(event_stream(spark, str(landing)))
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    assert rows_of(job.read()) == [
        ("2025-03-09-02", "app", 2),
        ("2025-04-01-00", "app", 1),
    ]


@pytest.mark.parametrize("kind", [*LINE_JOBS, *EVENT_JOBS])
def test_a_small_batch_neither_reads_nor_rewrites_what_is_stored(
    spark, odd_dir, tmp_path, kind
):
    job = kind(spark, tmp_path / "job")
    landed = Dataset(spark, tmp_path)
    name = "sdk_log_lines" if kind in LINE_JOBS else "app_events"
    stream = landed.log_line_stream if kind in LINE_JOBS else landed.event_stream

    def data_files():
        files = (tmp_path / "job" / file for file in list_published_files(job.root))
        # The list of days to settle has a row a day, and is all that a batch may read.
        return {
            f for f in files if f.suffix == ".parquet" and "days_due" not in f.parts
        }

    landing = shutil.copytree(f"{odd_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    job.catch_up(stream())
    for file in (stored := data_files()):
        file.write_bytes(b"spoiled on purpose, so that reading it fails")
    pq.write_table(pq.read_table(landing)[:3], landing / "small.parquet")
    job.catch_up(stream())

    assert data_files() >= stored
    assert sum(pq.read_metadata(file).num_rows for file in data_files() - stored) <= 6


def test_distinct_counts_touch_only_the_keys_of_their_batch(spark, tmp_path):
    job = UsersSessionsStream(spark, tmp_path / "job")
    landing = tmp_path / "in"
    landing.mkdir()
    resent = [event(token="u1")] * 500 + [event(token="u1", session_id="s2")]
    for number, rows in enumerate(
        [[event(token=f"u{n}") for n in range(1000)], resent]
    ):
        pq.write_table(
            make_arrow_table(rows, EVENT_COLUMNS), landing / f"{number}.parquet"
        )
        query = job.start(event_stream(spark, str(landing)))
        query.awaitTermination()
    [state] = query.lastProgress["stateOperators"]
    assert (state["numRowsTotal"], state["numRowsUpdated"]) == (2001, 3)
    assert 0 < state["customMetrics"]["rocksdbGetCount"] < 20
    assert rows_of(job.read(), "users", "sessions") == [(1000, 1001)]


@pytest.mark.parametrize("max_open_days", [0, 2])
def test_settling_session_ends_does_not_change_the_state(
    spark, tmp_path, max_open_days
):
    rng, arrived = random.Random(max_open_days), []
    for batch_id in range(7):
        log_date = day("2025-01-06") + timedelta(days=batch_id % 4)
        batch = [
            event(
                f"2025-01-06 {rng.randint(10, 14)}:00",
                cmd=rng.choices(["ENDSESS", "PAGEVIEW"], [9, 1])[0],
                token=f"u{rng.randrange(40)}",
                device=rng.choice("AB"),
                log_date=log_date,
            )
            for _ in range(30)
        ]
        arrived += batch
        job = FirstSeenStream(spark, tmp_path, max_open_days=max_open_days)
        job.apply_batch(make_df(spark, batch), batch_id)
        clean = keep_last_session_end(make_df(spark, arrived))
        assert rows_of(job.read(APP_STATE)) == rows_of(
            merge(None, clean, APP_STATE, log_date)
        )


def test_a_read_of_the_state_leaves_the_ends_of_settled_days_alone(spark, tmp_path):
    job = FirstSeenStream(spark, tmp_path)
    days = [f"2025-01-{n}" for n in range(10, 30)]
    visits = [
        *map(event, days),
        *(event(f"{each} 11:00", cmd="ENDSESS") for each in days),
    ]
    only_an_end = event("2025-01-12 09:00", cmd="ENDSESS", token="u2")
    job.apply_batch(make_df(spark, [*visits, only_an_end]), 0)
    job.apply_batch(make_df(spark, [event("2025-01-30 11:00", cmd="ENDSESS")]), 1)

    state = job.read(APP_STATE)
    assert rows_of(state, "token", "first_date") == [
        ("u1", day(days[0])),
        ("u2", day(days[2])),
    ]
    assert sum(pq.read_metadata(file).num_rows for file in state.inputFiles()) == 3


class TestLiveTable:
    COLUMNS = ("token", "sessions")

    def open(self, warehouse):
        def fold(rows):
            return rows.groupBy("token").agg(*sums("sessions"))

        return LiveTable(warehouse.root / "live" / "job" / "table", self.COLUMNS, fold)

    def add(self, table, batch_id, **sessions):
        rows = [
            {"token": token, "sessions": count} for token, count in sessions.items()
        ]
        table.add(make_df(table.root.spark, rows, self.COLUMNS), batch_id)

    def test_a_replay_is_ignored_and_a_foreign_checkpoint_is_noticed(self, warehouse):
        table = self.open(warehouse)
        self.add(table, 0, u=1)
        earlier = table.read()
        self.add(table, 1, u=2)
        self.add(table, 1, u=4)
        for unexpected_batch in (0, 3):
            with pytest.raises(FootfallError, match="checkpoint"):
                self.add(table, unexpected_batch, u=8)
        assert rows_of(table.read()) == [("u", 3)]
        assert rows_of(earlier) == [("u", 1)]

    def test_runs_are_merged_and_only_those_of_the_same_process_removed(
        self, warehouse
    ):
        self.add(self.open(warehouse), 0, u=1)
        restarted = self.open(warehouse)
        for batch_id in range(1, 12):
            self.add(restarted, batch_id, u=1)
        assert rows_of(restarted.read()) == [("u", 12)]
        assert len(restarted.read().inputFiles()) <= 4

        batches = {
            folder.name.partition("-")[0] for folder in restarted.root.children()
        }
        assert "batch0" in batches and "batch1" not in batches
        disposable = [
            folder.name.partition("-")[0] for folder in warehouse.disposable()
        ]
        assert disposable == [*"012345", "batch0"]
