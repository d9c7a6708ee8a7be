"""Repartitioning before writes, to limit the number of output files and avoid skewed tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.skew import join_lookup
from footfall.runtime.actions import cached
from footfall.runtime.location import Location
from footfall.runtime.scratch import materialize
from footfall.runtime.session import ensure_min_parallelism


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster aggregated rows by the partition columns, letting AQE size the tasks by bytes."""
    return df.hint("rebalance", *partition_by)


def write_partitions(
    target: Location,
    df: DataFrame,
    file_format: str,
    partition_by: Sequence[str],
    **options: str,
) -> None:
    """Write a folder per partition, spreading the file creation overhead across all cores."""
    with ensure_min_parallelism(df.sparkSession):
        target.save(df, file_format, partition_by, **options)


def repartition_if_unclustered(df: DataFrame, column: str) -> DataFrame:
    """Repartition a scan by its partition column, unless it is already clustered by it.

    Logs usually are, and scanning that one column is far cheaper than an unnecessary shuffle.
    Otherwise each value is salted across a number of tasks proportional to its row count.
    """
    with_task_df = df.withColumn("_task", F.spark_partition_id())
    agg_exprs = ("sum(count) AS size", "count(*) AS files", "max(_task) + 1 AS tasks")
    task_counts_df = with_task_df.groupBy(column, "_task").count()
    with cached(
        task_counts_df.groupBy(column).agg(*map(F.expr, agg_exprs))
    ) as stats_df:
        summary_exprs = ("sum(size)", "sum(files) > 2 * (count(*) + max(tasks))")
        total_rows, needs_shuffle = stats_df.selectExpr(*summary_exprs).first()
        if not needs_shuffle:
            return df
        rows_per_task = total_rows / int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salt_counts_df = stats_df.select(
            column, F.ceil(F.col("size") / rows_per_task).alias("_tasks")
        )
        salt_counts_df = materialize(salt_counts_df, "layout")
    return (
        join_lookup(with_task_df, salt_counts_df, [column], ["_task"], "left")
        .withColumn("_salt", F.col("_task") % F.col("_tasks"))
        .hint("rebalance", column, "_salt")
        .select(*df.columns)
    )
