"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from footfall.errors import BadRequestError
from footfall.runtime.location import Location, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint folder. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return Location.of(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise BadRequestError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return Location.of(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a scratch folder, kept until the process exits because lazy plans may read it."""
    folder = ManagedFolder(get_scratch_root(spark), f"footfall-{label}")
    atexit.register(_remove_if_reachable, folder)
    return folder.location


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate lineage by writing to scratch storage, which also gives Spark accurate size stats."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


class IterationCheckpointer:
    """Checkpoints an iterative computation in which each result supersedes the previous one."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._root = create_scratch_folder(spark, label)
        self._previous: ManagedFolder | None = None

    def hand_on(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame, then delete the previous checkpoint."""
        folder = ManagedFolder(self._root, "step")
        checkpointed_df = _write_and_reload(df, folder.location)
        if self._previous:
            self._previous.remove()
        self._previous = folder
        return checkpointed_df


def _write_and_reload(df: DataFrame, folder: Location) -> DataFrame:
    table_dir = folder / "rows"
    table_dir.save(df)
    return df.sparkSession.read.schema(df.schema).parquet(table_dir.literal)


def _remove_if_reachable(folder: ManagedFolder) -> None:
    with suppress(Py4JError, OSError):
        folder.remove()
