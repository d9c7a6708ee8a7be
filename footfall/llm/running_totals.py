"""Cumulative sums over groups that are too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_cumulative_size(
    df: DataFrame, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Add ``before``, the total ``size`` of the preceding rows with the same key.

    To avoid shuffling a whole key into one partition, rows are summed within each ``stretch``
    (an ordered chunk of the key's rows), and only chunk totals are summed across the key.
    """
    chunk_keys = [*keys, "stretch"]

    def exclusive_prefix_sum(
        partition_cols: list[str], order_cols: list[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    chunk_totals = df.groupBy(*chunk_keys).agg(F.sum("size").alias("size"))
    chunk_offsets = chunk_totals.select(
        *chunk_keys, exclusive_prefix_sum(keys, ["stretch"]).alias("base")
    )
    return df.join(chunk_offsets, chunk_keys).withColumn(
        "before", F.col("base") + exclusive_prefix_sum(chunk_keys, order_by)
    )
