"""Spark session tuning for the jobs. These settings affect performance only, never results."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # A nightly run generates more classes than Spark's default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_SETTINGS_LOCK = threading.Lock()
_SETTING_REF_COUNTS: Counter[tuple[SparkSession, str]] = Counter()


def session_builder(app_name: str = "footfall") -> SparkSession.Builder:
    """Return a session builder configured with ``SESSION_DEFAULTS``."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap listing tasks. The default of one per folder costs far more than reading small ones."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return unless_set(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def coalesce_cached_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Let AQE coalesce cached aggregates, which by default keep even tiny shuffle partitions."""
    return unless_set(
        spark, {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    )


def ensure_min_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower AQE's minimum partition size. The 1 MB default ignores how many files a task writes."""
    return unless_set(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
    )


def use_concurrent_writers(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Keep a file open for each of ``num_partitions`` output partitions instead of sorting.

    By default a task sorts its rows by partition, even if they are already clustered. Spark reads
    the setting both when planning and when executing a write, so both must happen in this context.
    """
    return unless_set(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB to hold only active state in memory. By default all state is on the heap."""
    prefix = "spark.sql.streaming.stateStore"
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    changelog_conf = {f"{prefix}.rocksdb.changelogCheckpointing.enabled": "true"}
    return unless_set(spark, {f"{prefix}.providerClass": provider, **changelog_conf})


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply the settings not already set on the session, until the last thread using them exits."""
    with _SETTINGS_LOCK:
        keys = [
            k
            for k in settings
            if _SETTING_REF_COUNTS[spark, k] or spark.conf.get(k, None) is None
        ]
        for key in keys:
            _SETTING_REF_COUNTS[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key in keys:
                _SETTING_REF_COUNTS[spark, key] -= 1
                if not _SETTING_REF_COUNTS[spark, key]:
                    del _SETTING_REF_COUNTS[spark, key]
                    spark.conf.unset(key)
