"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from footfall.runtime.location import Location, temporary_folder
from footfall.runtime.scratch import get_scratch_root, create_scratch_folder
from footfall.runtime.session import unless_set

_WRITE_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are never read again once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Full documents make large rows, and a Python worker holds several batches at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    """Manages the materialized tables of one operator run."""

    def __init__(self, folder: Location, purpose: str) -> None:
        self._folder = folder
        self._purpose = purpose
        self._steps = count()

    def table(self, df: DataFrame) -> DataFrame:
        """Truncate lineage by materializing ``df`` for the lifetime of the workspace."""
        return _materialize(df, self._folder / f"step-{next(self._steps)}")

    def result(self, df: DataFrame) -> DataFrame:
        """Truncate lineage by materializing ``df`` for the lifetime of the process."""
        return _materialize(
            df, create_scratch_folder(df.sparkSession, self._purpose) / "rows"
        )


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace and delete its intermediate tables on exit."""
    with temporary_folder(get_scratch_root(spark), f"footfall-{purpose}") as folder:
        yield Workspace(folder, purpose)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, for steps whose cost is not proportional to data size."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _materialize(df: DataFrame, location: Location) -> DataFrame:
    spark = df.sparkSession
    with unless_set(spark, _WRITE_SETTINGS):
        location.save(df)
    return spark.read.schema(df.schema).parquet(location.literal)
