"""Helpers for jobs that consist of several Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall.runtime.session import coalesce_cached_partitions


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within the context. Lost partitions are recomputed from lineage."""
    with all_cached([rows]):
        yield rows


@contextmanager
def all_cached(tables: Sequence[DataFrame]) -> Iterator[None]:
    """Cache independent DataFrames within the context, materializing them concurrently."""
    try:
        if tables:
            spark = tables[0].sparkSession
            with coalesce_cached_partitions(spark):
                count_actions = [rows.persist().count for rows in tables]
            run_concurrently(spark, count_actions)
        yield
    finally:
        for rows in tables:
            rows.unpersist()


@contextmanager
def cached_on_first_use(tables: Sequence[DataFrame]) -> Iterator[None]:
    """Lazy variant of ``all_cached``, for DataFrames that a single action will read first."""
    try:
        for rows in tables:
            with coalesce_cached_partitions(rows.sparkSession):
                rows.persist()
        yield
    finally:
        for rows in tables:
            rows.unpersist()
