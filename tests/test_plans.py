"""Tests for query plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import cleaning, first_seen, skew
from footfall.operators.reports import REPORTS
from footfall.periods import Period
from footfall.queries import analyses, logs
from footfall.schema import APP_STATE
from footfall.sources.dataset import Dataset
from footfall.sources.layout import repartition_if_unclustered
from tests.builders import day, explain_plan


@pytest.fixture
def dataset(spark, odd_dir):
    return Dataset(spark, odd_dir)


def scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", explain_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)
def test_report_uses_single_scan_with_column_pruning(dataset, report):
    result = report.compute(
        dataset.first_seen(report.state) if report.state else dataset.events()
    )
    [columns] = scanned_columns(result)
    extra_columns = columns - {"log_date", "first_date", "cmd", *report.detail}
    assert extra_columns in (set(), {"utc_ts"}, {"local_ts"})
    assert not re.search(
        "Python|Join|SinglePartition|SortAggregate", explain_plan(result)
    )


@pytest.mark.parametrize(
    "query",
    [
        analyses.today_snapshot,
        analyses.distribution_snapshot,
        analyses.rolling_active_users,
        analyses.component_funnel,
        analyses.session_facts,
        logs.ingest_reconciliation,
    ],
)
def test_query_uses_single_scan_and_no_joins(spark, odd_dir, query):
    result = query(spark, odd_dir)
    assert len(scanned_columns(result)) == 1
    assert not re.search("Python|Join|Cartesian|SinglePartition", explain_plan(result))


def test_date_and_command_filters_are_pushed_down(dataset):
    events = dataset.events(day("2025-01-06"), day("2025-01-12"))
    plan = explain_plan(REPORTS["component_users_sessions"].compute(events, ["week"]))
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    assert "GreaterThanOrEqual(log_date,2025-01-06)" in pushed_filters
    assert "EqualTo(cmd,EVENT)" in pushed_filters


def test_log_line_is_split_only_once(spark, odd_dir):
    assert explain_plan(logs.normalize_dimensions(spark, odd_dir)).count("split(") == 1


def test_deduplication_shuffles_only_session_ends_after_partial_aggregation(dataset):
    plan = explain_plan(cleaning.keep_last_session_end(dataset.events()), "simple")
    _, map_side_plan = plan.split("Exchange")
    assert re.search(r"partial_max.*cmd#\d+ = ENDSESS", map_side_plan, re.DOTALL)


def test_daily_snapshots_scan_state_once(dataset):
    days = Period.parse("month", "2025-01").log_days()
    state = dataset.first_seen(APP_STATE)
    snapshots = first_seen.build_daily_snapshots(
        state, dataset.events(), APP_STATE, days
    )
    assert sum("first_date" in columns for columns in scanned_columns(snapshots)) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    plan = explain_plan(analyses.distribution_snapshot(spark, odd_dir), "simple")
    assert re.search("WindowGroupLimit .* Partial", plan)


class TestHotKeys:
    @pytest.fixture
    def rows(self, spark):
        """Return a skewed DataFrame in which half of the rows have key 0.

        Auto-broadcast and AQE partition coalescing are disabled to simulate large tables.
        """
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return session.range(40_000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")

    def assert_whole_and_balanced(self, df):
        partition_sizes = [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 40_000
        assert max(partition_sizes) < 0.2 * sum(partition_sizes)

    def test_group_totals(self, rows):
        result = skew.with_group_totals(
            rows, ["key"], [F.count("*").alias("size")], ["id"]
        )
        self.assert_whole_and_balanced(result.filter("size = if(key = 0, 20000, 1)"))

    def test_repartitions_only_unclustered_data_and_splits_hot_keys(self, rows):
        base_df = rows.sparkSession.range(40_000, numPartitions=32)
        clustered_df = base_df.selectExpr("greatest(id DIV 200, 99) AS key")
        unclustered_df = base_df.selectExpr("greatest(id % 200, 99) AS key")
        assert repartition_if_unclustered(clustered_df, "key") is clustered_df

        repartitioned_df = repartition_if_unclustered(unclustered_df, "key")
        key_partition_counts = (
            repartitioned_df.groupBy("key", F.spark_partition_id()).count().collect()
        )
        assert sum(row["count"] for row in key_partition_counts) == 40_000
        assert sum(row.key != 99 for row in key_partition_counts) == 100
        assert sum(row.key == 99 for row in key_partition_counts) > 1

    def test_lookup_is_broadcast_only_when_small(self, rows):
        lookup = rows.sparkSession.range(100).selectExpr(
            "id AS key", "'known' AS label"
        )
        broadcast_join_df = skew.join_lookup(rows, lookup, ["key"], ["id"], "left")
        shuffle_join_df = skew.join_lookup(
            rows, lookup, ["key"], ["id"], "left", broadcast_bytes=100
        )

        assert "Broadcast" in explain_plan(broadcast_join_df)
        assert "Broadcast" not in explain_plan(shuffle_join_df)
        assert shuffle_join_df.exceptAll(broadcast_join_df).isEmpty()
        self.assert_whole_and_balanced(shuffle_join_df)
