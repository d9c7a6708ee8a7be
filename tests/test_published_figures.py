"""Tests for reading published daily, weekly and monthly metrics as one table."""

from __future__ import annotations

from footfall.operators.reports import REPORTS
from footfall.plans.daily import read_all_metrics
from footfall.schema import table_schema
from footfall.sources.publishing import publish
from tests.builders import day, explain_plan

# Synthetic metrics, including a duplicate row, a null key and a week labelled like a month.
PAGE_VIEWS = [
    ("hour", "2025-01-06-10", "appA", 1),
    ("day", "2025-01-06", "appA", 2),
    ("day", "2025-01-06", "appA", 2),
    ("week", "2025-01", None, 3),
    ("month", "2025-01", "", None),
]


def write_report_rows(table, rows):
    df = table.root.spark.createDataFrame(rows, table_schema(table.columns))
    publish(table.replacement(df, []))


def test_reads_all_report_grains_in_single_scan(warehouse):
    write_report_rows(warehouse.report_table(REPORTS["page_views"]), PAGE_VIEWS)
    assert explain_plan(read_all_metrics(warehouse), "simple").count("FileScan") == 1


def test_empty_warehouse_has_no_metrics(warehouse):
    assert read_all_metrics(warehouse).isEmpty()
