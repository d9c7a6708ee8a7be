"""Split an ordered corpus into consecutive segments, each written by one task as one file.

Both strategies add a ``segment`` column to ``doc_id, data`` rows, containing a name that sorts in
segment order. A segment's rows are contiguous and ordered within their partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Batches
from footfall.llm.running_totals import with_cumulative_size
from footfall.llm.workspace import Workspace, get_shuffle_partitions

# Sort by id, then by text hash. Position is only there to allow a boundary between identical rows.
_SORT_COLUMNS = ["place", "tiebreak", "position"]
_MIN_ID = -(2**63)


def segment_by_input_split(texts: DataFrame) -> DataFrame:
    """Assign one segment per input file split, or per partition if there is no input file."""
    file_name = F.input_file_name()
    start = F.when(file_name == "", F.spark_partition_id()).otherwise(
        F.input_file_block_start()
    )
    # Sort longer file names last, because part numbers gain a digit at 100000.
    return texts.withColumn(
        "segment", F.format_string("%05d%s%020d", F.length(file_name), file_name, start)
    )


def segment_by_id_range(
    texts: DataFrame, max_bytes: int, scratch: Workspace
) -> DataFrame:
    """Range-partition rows by id into evenly sized segments, with at least one per core.

    Boundaries are computed from sort keys and sizes alone. Only the boundaries are collected to
    the driver, one row per segment.
    """
    spark = texts.sparkSession
    id_key = F.coalesce("doc_id", F.lit(_MIN_ID))
    sort_keys = (id_key, F.xxhash64("data"), F.monotonically_increasing_id())
    keyed = texts.withColumns(dict(zip(_SORT_COLUMNS, sort_keys)))
    sizes = scratch.table(keyed.selectExpr(*_SORT_COLUMNS, "length(data) + 1L AS size"))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    target_bytes = min(
        max_bytes, total_bytes // spark.sparkContext.defaultParallelism + 1
    )

    partitioned = sizes.repartitionByRange(
        get_shuffle_partitions(texts), *_SORT_COLUMNS
    )
    partitioned = scratch.table(
        partitioned.withColumn("stretch", F.spark_partition_id())
    )
    # A segment ends at the row where the cumulative size reaches a multiple of the target size.
    is_boundary = f"before DIV {target_bytes} < (before + size) DIV {target_bytes}"
    boundaries = (
        with_cumulative_size(partitioned, [], _SORT_COLUMNS)
        .filter(is_boundary)
        .select(*_SORT_COLUMNS)
        .toArrow()
    )
    boundaries_bc = spark.sparkContext.broadcast(np.sort(_records(*boundaries.columns)))

    @F.arrow_udf("int")
    def find_segment_index(
        place: pa.Array, tiebreak: pa.Array, position: pa.Array
    ) -> pa.Array:
        row_keys = _records(place, tiebreak, position)
        return pa.array(np.searchsorted(boundaries_bc.value, row_keys), pa.int32())

    return (
        keyed.withColumn("number", find_segment_index(*_SORT_COLUMNS))
        .repartitionById(len(boundaries) + 1, "number")
        .sortWithinPartitions(*_SORT_COLUMNS)
        .select(
            *texts.columns,
            F.lpad(F.col("number").cast("string"), 10, "0").alias("segment"),
        )
    )


def iter_segments(batches: Batches) -> Iterator[tuple[str, Batches]]:
    """Yield ``(name, batches)`` for each segment in a partition, without buffering the segment."""

    def split_at_boundaries() -> Batches:
        for batch in batches:
            ends = pc.run_end_encode(batch["segment"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *ends]))

    return groupby(split_at_boundaries(), key=lambda batch: batch["segment"][0].as_py())


def _records(*columns: pa.Array) -> np.ndarray:
    return np.rec.fromarrays([column.to_numpy() for column in columns])
