"""Tests comparing every exact query with its reference SQL on three datasets."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from footfall.errors import NoInputError
from footfall.queries import logs, runs
from tests.sql_comparison import assert_matches_sql, run_sql

EXACT_MODULES = ("logs", "state", "reports", "runs", "analyses", "streams")
TESTED_BY_BRUTE_FORCE = {"component_importance"}
FAILURES_WITHOUT_INPUT = {
    logs.read_period_events: "no finished day of week 2025-04",
    runs.report_entry_point: "grain hour.*grain day.*grain week.*grain month",
}


def _discover_queries():
    for module_name in EXACT_MODULES:
        module = import_module(f"footfall.queries.{module_name}")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_query = (
                "data_dir" in inspect.signature(query).parameters and name[0] != "_"
            )
            if is_query and name not in TESTED_BY_BRUTE_FORCE:
                yield query


def compare(spark, query, tables, data_dir):
    sql = getattr(import_module(f"{query.__module__}_sql"), query.__name__.upper())
    assert (run_sql(sql, data_dir).num_rows == 0) == (tables == "empty_dir")
    if query in FAILURES_WITHOUT_INPUT and tables == "empty_dir":
        with pytest.raises(NoInputError, match=FAILURES_WITHOUT_INPUT[query]):
            query(spark, data_dir)
    else:
        assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (query, tables): pool.submit(
            compare, spark, query, tables, request.getfixturevalue(tables)
        )
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", list(_discover_queries()))
def test_query_matches_sql(comparisons, query, tables):
    comparisons[query, tables].result()
