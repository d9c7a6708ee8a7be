"""Base class for streaming jobs, covering the output folder, checkpoint and query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.runtime.location import Location
from footfall.runtime.session import use_rocksdb_state_store


class StreamJob(ABC):
    """Maintains tables under one folder, and resumes from the checkpoint there on restart."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.root = Location.of(spark, path)

    def start(
        self, stream: DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query with the given trigger interval, or with ``availableNow`` if None."""
        interval_trigger = {"processingTime": f"{interval_seconds} seconds"}
        with use_rocksdb_state_store(stream.sparkSession):
            return (
                self.prepare(stream)
                .writeStream.option(
                    "checkpointLocation", (self.root / "_checkpoint").uri
                )
                .trigger(
                    **(
                        {"availableNow": True}
                        if interval_seconds is None
                        else interval_trigger
                    )
                )
                .outputMode("update")
                .foreachBatch(self.apply_batch)
                .start()
            )

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available input and block until done. Raises if the query fails."""
        self.start(stream).awaitTermination()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Spark may replay the last batch after a restart."""
