"""Skew-resistant joins and aggregations for data with hot keys.

Joins salt each row by hashing columns that vary within the join key. The other side is replicated
only for the salts that occur for each key, so it never outgrows the salted side.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_SALTS = 1024
BROADCAST_THRESHOLD_BYTES = 32 * 1024 * 1024
ROWS_PER_TASK = 250_000

_SALT_COLUMN = "_salt"
_BYTES_PER_VALUE = 16
_NUM_SLOTS = 4096
_BITMAP_WORDS = 2**20
# Minimum fraction of rows_per_task that justifies scheduling an extra task on an idle core.
_MIN_LOAD_FACTOR = 1 / 16


def estimate_num_partitions(
    spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK
) -> int:
    """Return a partition count that caps tasks at about ``rows_per_task`` rows and uses idle cores.

    Adaptive query execution sizes partitions by compressed bytes, which is a poor proxy for the
    memory usage of a task that explodes its rows or aggregates them several times.
    """
    required_tasks = rows / rows_per_task
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        ceil(required_tasks), min(ceil(required_tasks / _MIN_LOAD_FACTOR), num_cores), 2
    )


def gathered(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> list[DataFrame]:
    """Split rows into DataFrames with disjoint keys, to be aggregated separately and unioned.

    The first DataFrame is repartitioned by key, so subsequent aggregations and windows on those
    keys need no further shuffle. Hot keys too large for one task, if any, go into a second
    DataFrame. It is not repartitioned, so it benefits from map-side partial aggregation. Hot keys
    are detected by scanning the key columns and counting rows in a fixed number of hash slots.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(_NUM_SLOTS))
    slot_sizes = dict(rows.groupBy(slot).count().collect())
    skew_threshold = sum(slot_sizes.values()) / _NUM_SLOTS + rows_per_task
    unskewed_row_count = sum(
        size for size in slot_sizes.values() if size <= skew_threshold
    )
    num_partitions = estimate_num_partitions(
        rows.sparkSession, unskewed_row_count, rows_per_task
    )
    if not (
        skewed_slots := [
            slot_id for slot_id, size in slot_sizes.items() if size > skew_threshold
        ]
    ):
        return [rows.repartition(num_partitions, *keys)]
    is_skewed = slot.isin(skewed_slots)
    return [
        rows.filter(~is_skewed).repartition(num_partitions, *keys),
        rows.filter(is_skewed),
    ]


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    aggregations: Sequence[Column],
    salt_columns: Sequence[str],
) -> DataFrame:
    """Add group-level aggregates to each row, using a salted join to avoid a skewed window."""
    salted_df = _add_salt(rows, salt_columns)
    totals_df = salted_df.groupBy(*keys).agg(
        *aggregations, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return _join_on_salts(salted_df, totals_df, keys, "inner")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Inner or left join a lookup table of any size, salting keys to spread them across tasks."""
    salted_df = _add_salt(rows, salt_columns)
    key_salts_df = salted_df.groupBy(*keys).agg(
        F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return _join_on_salts(
        salted_df, key_salts_df.join(lookup_df, list(keys)), keys, how
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Broadcast join the lookup table if its estimated size allows, else use ``salted_join``."""
    if _estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, salt_columns, how)


def bitmap_filtered_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left join like ``join_lookup``, optimized for cases where few rows match.

    The join keys must have the same types on both sides. If the lookup table is too large to
    broadcast, a bounded-size bitmap of its key hashes is broadcast instead. Only rows that pass
    the bitmap filter are shuffled and joined.
    """
    if _estimate_size_bytes(lookup_df) <= broadcast_bytes:
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap_df = lookup_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    probed_df = rows.select("*", word_index).join(
        F.broadcast(bitmap_df), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    candidates_df, unmatched_df = (
        probed_df.filter(c).select(*rows.columns) for c in (may_match, ~may_match)
    )
    joined_df = salted_join(candidates_df, lookup_df, keys, salt_columns, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def _estimate_size_bytes(df: DataFrame) -> int:
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_VALUE * len(df.columns)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _add_salt(rows: DataFrame, salt_columns: Sequence[str]) -> DataFrame:
    return rows.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(*salt_columns), F.lit(NUM_SALTS))
    )


def _join_on_salts(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return salted_df.join(
        lookup_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN)),
        [*keys, _SALT_COLUMN],
        how,
    ).drop(_SALT_COLUMN)
