"""Tests for migrating another installation's state, cleaned logs and exported reports."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from footfall import cli
from footfall.errors import BadRequestError
from footfall.plans.daily import run_daily
from footfall.plans.preparation import run_preparation
from footfall.plans.state import bootstrap_states, merge_state
from footfall.schema import STATES
from footfall.sources.warehouse import Warehouse
from tests.builders import (
    day,
    event,
    make_df,
    log_line,
    make_raw_logs,
    rows_of,
    sighting,
    make_state_line,
    write_log,
)

MON = day("2025-01-06")
TUE = day("2025-01-07")
WED = day("2025-01-08")


def make_component_sighting(timestamp, token, **fields):
    return sighting(timestamp, token=token, componentkey="home", **fields)


def tokens(df):
    return [token for (token,) in rows_of(df, "token")]


@pytest.mark.parametrize("kind", STATES, ids=lambda kind: kind.name)
class TestMergeOnBootstrapDate:
    def test_keeps_unexpired_rows_and_reruns_from_bootstrap_state(
        self, spark, warehouse, kind
    ):
        state_rows = [
            make_component_sighting("2024-01-01", "known"),
            make_component_sighting("2022-01-05", "expired"),
        ]
        bootstrap_states(
            warehouse, {kind: make_df(spark, state_rows, kind.columns)}, MON
        )
        for new_token in ("mistake", "new"):
            merge_state(
                warehouse,
                kind,
                make_df(spark, [make_component_sighting(MON, new_token)]),
                MON,
            )
        assert tokens(warehouse.first_seen(kind)) == ["known", "new"]
        with pytest.raises(BadRequestError, match="already part"):
            merge_state(warehouse, kind, make_df(spark, []), MON - timedelta(days=1))


@pytest.fixture(scope="module")
def old(tmp_path_factory) -> Path:
    """Write a legacy installation's log and state files, with some deliberately malformed lines."""
    legacy_dir = tmp_path_factory.mktemp("old")
    session_ends = [
        event(f"{MON} {hour}:00", cmd="ENDSESS", token="known") for hour in (10, 11, 11)
    ]
    write_log(
        legacy_dir,
        MON,
        [
            *map(log_line, [*session_ends, make_component_sighting(MON, "odd.id")]),
            "broken",
        ],
    )
    write_log(
        legacy_dir,
        TUE,
        [log_line(make_component_sighting(TUE, "expired", device="A\tB"))],
    )
    state_rows = [
        make_component_sighting("2024-01-01", token)
        for token in ("known", "idle", "odd.id")
    ]
    for kind in STATES:
        lines = (
            make_state_line(row, kind)
            for row in (*state_rows, make_component_sighting("2022-01-06", "expired"))
        )
        (legacy_dir / kind.name).write_text("\n".join(lines))
    return legacy_dir


@pytest.fixture(scope="module")
def migrated(spark, old, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("migrated"))
    input_args = [f"--{kind.name}-state={old / kind.name}" for kind in STATES]
    input_args.append(f"--logs={make_raw_logs(spark, old).template}")
    assert (
        cli.main(
            ["migrate", f"--warehouse={warehouse.root}", f"--target={TUE}", *input_args]
        )
        == 0
    )
    return warehouse


def test_migration_preserves_all_records_and_existing_users(spark, migrated):
    assert tokens(migrated.events()) == ["expired", *["known"] * 3, "odd.id"]
    original_first_date = day("2024-01-01")
    for kind in STATES:
        assert rows_of(migrated.first_seen(kind), "token", "first_date") == [
            ("expired", TUE),
            ("idle", original_first_date),
            ("known", original_first_date),
            ("odd.id", MON),
        ]
        rejected_df = spark.read.parquet(f"{migrated.imports(kind)}/refused")
        assert rows_of(rejected_df, "line") == [
            (
                make_state_line(
                    make_component_sighting(original_first_date, "odd.id"), kind
                ),
            )
        ]
    assert rows_of(migrated.quarantine.read(), "log_date", "line") == [(MON, "broken")]
