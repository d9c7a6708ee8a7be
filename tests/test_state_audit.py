"""Tests for merge audits and state reconciliation between deployments, using synthetic users."""

from __future__ import annotations

import pytest

from footfall.cli import main
from footfall.plans.state import bootstrap_states, merge_state
from footfall.schema import APP_STATE, STATES
from footfall.sources.publishing import publish
from tests.builders import day, make_df, sighting, make_state_line

LONG_AGO = day("2022-01-05")
CUT_OFF = day("2022-01-06")
SAT = day("2025-01-04")
SUN = day("2025-01-05")
MON = day("2025-01-06")


def make_component_sighting(token, seen_at, **fields):
    return sighting(seen_at, token=token, componentkey="home", **fields)


def adopt(warehouse, rows, as_of):
    bootstrap_states(
        warehouse, {k: make_df(warehouse.spark, rows, k.columns) for k in STATES}, as_of
    )


@pytest.mark.parametrize("adopted_on", [SUN, MON])
def test_audit_passes_valid_merge_and_fails_on_missing_user(
    warehouse, capsys, adopted_on
):
    spark = warehouse.spark
    new_user = make_component_sighting("newcomer", MON)
    adopt(
        warehouse,
        [
            make_component_sighting("known", SAT),
            make_component_sighting("old", LONG_AGO),
        ],
        adopted_on,
    )
    for kind in STATES:
        merge_state(
            warehouse,
            kind,
            make_df(spark, [new_user, make_component_sighting("known", MON)]),
            MON,
        )
    command = ["audit-merge", "--warehouse", warehouse.root.uri, "--target", str(MON)]
    assert main(command) == 0
    expected = [
        f"{kind.name}\t{change}\t1"
        for kind in STATES
        for change in ("added", "expired")
    ]
    assert capsys.readouterr().out.splitlines() == expected

    incomplete_state = make_df(spark, [new_user], APP_STATE.columns)
    publish(warehouse.snapshots(APP_STATE).with_version(incomplete_state, MON))
    assert main(command) == 1
    assert "app\tlost\t1" in capsys.readouterr().out


def test_reconciliation_passes_exported_state_and_fails_on_extra_row(
    warehouse, tmp_path
):
    adopt(
        warehouse,
        [make_component_sighting("u1", SAT), make_component_sighting("u2", SUN)],
        SUN,
    )
    base_args = ["--warehouse", warehouse.root.uri, "--target", str(SUN)]
    assert main(["export-state", *base_args, "--to", str(tmp_path)]) == 0
    folders = {
        kind.name: tmp_path / kind.name / f"snapshot_date={SUN}" for kind in STATES
    }
    command = [
        "reconcile-state",
        *base_args,
        *(f"--{n}-state={p}" for n, p in folders.items()),
    ]
    assert main(command) == 0
    (folders["app"] / "more.txt").write_text(
        make_state_line(make_component_sighting("u3", SUN), APP_STATE)
    )
    assert main(command) == 1
