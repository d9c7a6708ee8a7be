"""Incremental discovery of the collectors' log files as input for a streaming job."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.periods import utc_now
from footfall.runtime.location import Location, temporary_folder
from footfall.sources.landing import PROCESSED_MANIFESTS_FOLDER
from footfall.sources.live_table import LiveTable
from footfall.sources.raw_logs import RawLogs
from footfall.streaming.ingest import LogLineStreamJob
from footfall.streaming.job import StreamJob

FILES_PER_BATCH = 10_000
# Between full scans of the archive, only the folders at these day offsets from today are listed.
RECENT_DAYS = range(-2, 2)
POLLS_PER_FULL_SCAN = 60


class LogFeed(StreamJob):
    """Passes the lines of each log file to a job once. Files must be created atomically.

    Spark's file source cannot see every file matching the template, and it tracks all file names in
    one process. Instead, executors list the archive, an anti-join with the ledger of processed files
    finds the new ones, and the stream reads manifests of those. Only one batch of file names is
    collected at a time. Every poll also applies pending erasures, so they do not wait for new input.
    """

    def __init__(
        self,
        job: LogLineStreamJob,
        raw_logs: RawLogs,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> None:
        super().__init__(job.spark, job.root)
        self._job = job
        self._raw_logs = raw_logs
        self._files_per_batch = files_per_batch
        self._ledger = LiveTable(
            self.root / "files", ("uri", "log_date"), lambda df: df
        )
        self._notes = self.root / "_notes" / "waiting"

    def run(self, interval_seconds: int | None = None) -> None:
        """Process available files, then keep polling if given an interval. Raises on failure."""
        self._notes.make_folder()
        manifest_reader = self.spark.readStream.schema(
            self._ledger.read().schema
        ).options(
            maxFilesPerTrigger=1,
            cleanSource="archive",
            sourceArchiveDir=(self.root / PROCESSED_MANIFESTS_FOLDER).uri,
        )
        query = self.start(
            manifest_reader.parquet(self._notes.literal), 1 if interval_seconds else 0
        )
        try:
            for poll_index in count():
                # Drain pending manifests first, so the ledger includes every discovered file.
                query.processAllAvailable()
                recent_days = [
                    utc_now().date() + timedelta(days=n) for n in RECENT_DAYS
                ]
                if query.isActive:
                    self._job.carry_out_erasures()
                    self._note_new_files(
                        recent_days if poll_index % POLLS_PER_FULL_SCAN else None
                    )
                if not interval_seconds or query.awaitTermination(interval_seconds):
                    break
            query.processAllAvailable()
        finally:
            query.stop()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        store = Location.of(self.spark, self._raw_logs.template)
        files = [store.at(row.uri) for row in batch.collect()]
        with temporary_folder(self.root, "_copies") as scratch:
            lines = self._raw_logs.read_files(files, scratch)
            self._job.apply_batch(self._job.prepare(lines), batch_id)
        self._ledger.add(batch, batch_id)

    def _note_new_files(self, days: Collection[date] | None) -> None:
        with temporary_folder(self.root, "_listing") as scratch:
            # The archive can change during a poll, so materialize the listing for consistent reads.
            (scratch / "files").save(self._raw_logs.listing(days))
            listed_files = self.spark.read.parquet((scratch / "files").literal)
            [min_log_date] = listed_files.agg(F.min("log_date")).first()
            processed_files = self._ledger.read().filter(
                F.col("log_date") >= F.lit(min_log_date)
            )
            new_files = listed_files.join(processed_files, "uri", "left_anti")
            if not new_files.isEmpty():
                manifest_writer = (
                    new_files.hint("rebalance")
                    .sortWithinPartitions("log_date", "uri")
                    .write
                )
                manifest_writer.option("maxRecordsPerFile", self._files_per_batch)
                manifest_writer.parquet(self._notes.uri, mode="append")
