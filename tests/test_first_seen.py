from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.operators import first_seen
from footfall.plans.state import (
    merge_external_state_files,
    export_states,
    exported_state,
    merge_state,
)
from footfall.schema import APP_STATE, COMPONENT_STATE, STATES
from tests.builders import day, event, make_df, rows_of, sighting
from tests.odd_tables import random_event

TODAY = day("2025-01-06")


def app_state(spark, rows):
    return make_df(spark, rows, APP_STATE.columns)


def test_retention_cutoff_is_inclusive_and_clamped_to_month_end(spark):
    state = app_state(
        spark, [sighting(d, token=d) for d in ("2013-02-27", "2013-02-28")]
    )
    assert rows_of(first_seen.drop_expired(state, day("2016-02-29"), 36), "token") == [
        ("2013-02-28",)
    ]


def test_merge_keeps_earliest_unexpired_record_and_is_idempotent(spark):
    existing_rows = [
        sighting("2024-01-01", token="idle"),
        sighting("2024-01-01", token="back"),
        sighting("2024-01-01", token="tied"),
        sighting("2024-01-01", token="late record"),
        sighting("2022-01-05", token="expired"),
        sighting("2022-01-05", token="expired but active"),
    ]
    new_events = [
        *(event(token=token) for token in ("back", "expired but active", "new")),
        event("2024-01-01", token="tied", log_date=TODAY, country="AA"),
        event("2023-12-31", token="late record", log_date=TODAY, country="JP"),
    ]
    merged = first_seen.merge(
        app_state(spark, existing_rows), make_df(spark, new_events), APP_STATE, TODAY
    )
    assert rows_of(merged, "token", "first_date", "country") == [
        ("back", day("2024-01-01"), "KR"),
        ("expired but active", TODAY, "KR"),
        ("idle", day("2024-01-01"), "KR"),
        ("late record", TODAY, "JP"),
        ("new", TODAY, "KR"),
        ("tied", day("2024-01-01"), "KR"),
    ]
    merged_twice = first_seen.merge(
        merged, make_df(spark, new_events), APP_STATE, TODAY
    )
    assert rows_of(merged_twice) == rows_of(merged)


@pytest.mark.parametrize("kind", STATES, ids=lambda kind: kind.name)
def test_single_pass_snapshots_match_incremental_daily_merges(spark, kind):
    rng = random.Random(3)
    kind = replace(kind, keep_months=1)
    days = [TODAY + timedelta(days=n) for n in (0, 1, 2, 31, 32, 33, 70, 120)]
    events = make_df(
        spark, [random_event(rng, rng.choice(days[:-1])) for _ in range(300)]
    )
    seed_events = [
        random_event(rng, TODAY + timedelta(days=rng.randint(-40, 2)))
        for _ in range(100)
    ]
    state = initial_state = first_seen.merge(
        None, make_df(spark, seed_events), kind, TODAY
    )

    expected, new_users = [], Counter()
    for run_date in days:
        rows = first_seen.merge(
            state, events.filter(F.col("log_date") == run_date), kind, run_date
        )
        rows = rows.collect()
        state = make_df(spark, [row.asDict() for row in rows], kind.columns)
        expected += [(*row, run_date) for row in rows]
        new_users.update(
            (run_date, row.appkey) for row in rows if row.first_date == run_date
        )

    assert rows_of(
        first_seen.build_daily_snapshots(initial_state, events, kind, days)
    ) == sorted(expected)
    if not kind.per_component:
        replayed = first_seen.replay_new_users(initial_state, events, kind.keep_months)
        assert rows_of(replayed) == sorted(
            (*key, count) for key, count in new_users.items()
        )


def test_merge_initializes_state_and_retains_earlier_snapshots(spark, warehouse):
    days = [TODAY + timedelta(days=n) for n in range(8)]
    for run_date in [*days, days[-1]]:
        merge_state(
            warehouse,
            APP_STATE,
            make_df(spark, [event(run_date, token=str(run_date))]),
            run_date,
        )
    snapshots = warehouse.snapshots(APP_STATE)
    assert [snapshots.read(run_date).count() for run_date in days] == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert [directory.name for directory in warehouse.disposable()] == [
        "_replaced",
        *(f"snapshot_date={run_date}" for run_date in days[:2]),
    ]


def test_exported_states_can_be_imported_by_another_installation(
    spark, warehouse, tmp_path
):
    base_row = sighting("2024-03-10 02:30:00", componentkey="home")
    rows = [base_row, base_row | {"token": "u2"}, base_row | {"token": "odd.token"}]
    duplicate_key_row = sighting("2024-05-01", componentkey="home")
    export_dir = warehouse.root / "export"
    states = {
        kind: make_df(spark, [*rows, duplicate_key_row], kind.columns)
        for kind in STATES
    }
    export_states(states, export_dir, TODAY)

    paths = {kind: f"{exported_state(export_dir, kind).root}/*" for kind in STATES}
    merge_external_state_files(warehouse, paths, TODAY)

    for kind in (APP_STATE, COMPONENT_STATE):
        assert rows_of(warehouse.first_seen(kind)) == rows_of(
            make_df(spark, rows[:2], kind.columns)
        )
    rejected_rows = spark.read.parquet(
        f"{warehouse.root}/imports/app/refused"
    ).collect()
    assert [row.line.split("\t")[1] for row in rejected_rows] == ["odd.token"]
