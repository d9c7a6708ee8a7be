"""Tables with Hive-style ``column=value`` partitioning, readable by any Parquet or text reader."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import NoInputError
from footfall.operators.bucketing import is_in_period
from footfall.periods import Period
from footfall.runtime.location import Location
from footfall.runtime.session import limit_listing_parallelism
from footfall.schema import table_schema
from footfall.sources.layout import (
    rebalance_for_write,
    repartition_if_unclustered,
    write_partitions,
)
from footfall.sources.publishing import FolderReplacement

KEEP_PREVIOUS_VERSIONS = 5


def empty_table(spark: SparkSession, columns: Sequence[str]) -> DataFrame:
    """Return an empty DataFrame with the declared schema for the given columns."""
    null_columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in table_schema(columns)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def read_folders(
    root: Location,
    folders: Sequence[Location],
    columns: Sequence[str],
    file_format: str,
) -> DataFrame:
    """Read the given folders of a table without listing any others."""
    if not folders:
        return empty_table(root.spark, columns)
    reader = root.spark.read.format(file_format).schema(table_schema(columns))
    with limit_listing_parallelism(root.spark):
        df = reader.option("basePath", root.uri).load(
            [folder.literal for folder in folders]
        )
    return df.selectExpr(*columns)


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose partitions are overwritten individually. Supports one writer at a time."""

    root: Location
    columns: Sequence[str]
    partition_by: Sequence[str]
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all published rows."""
        return self._read(self.root.children())

    def replacement(
        self, df: DataFrame, partitions: Iterable[Sequence[object]]
    ) -> FolderReplacement:
        """Prepare an overwrite of the partitions in ``df``, plus ``partitions`` even if empty.

        Rows are written from the tasks that hold them, without a shuffle.
        """

        def write(staging_dir: Location) -> None:
            output_df = df.selectExpr(*self.columns)
            options = _get_compression_options(df, self.file_format)
            write_partitions(
                staging_dir, output_df, self.file_format, self.partition_by, **options
            )

        return FolderReplacement(
            self.root, write, [self._folder(values) for values in partitions]
        )

    def _folder(self, values: Sequence[object]) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.partition_by, values)
        )

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        return read_folders(self.root, folders, self.columns, self.file_format)


@dataclass(frozen=True)
class DailyTable(PartitionedTable):
    """A table partitioned by ``log_date``."""

    partition_by: Sequence[str] = ("log_date",)

    def days(self) -> list[date]:
        """Return the sorted partition dates, including those of empty partitions."""
        return _list_partition_dates(self.root)

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for the given dates, skipping any that do not exist."""
        existing_days = sorted(set(days).intersection(self.days()))
        return self._read([self.root / self._folder([day]) for day in existing_days])

    def read_period(self, period: Period, today: date | None = None) -> DataFrame:
        """Read a period's rows from existing partitions before today; raise if there are none."""
        days = set(period.log_days(today)).intersection(self.days())
        if not days:
            raise NoInputError(f"{self.root} has no finished day of {period}")
        return self.read_days(days).filter(is_in_period(period, today))

    def with_rows(self, df: DataFrame, days: Collection[date]) -> FolderReplacement:
        """Prepare an overwrite from rows already clustered by date, e.g. read from daily files."""
        return self.replacement(df, [[day] for day in days])

    def with_bulk(
        self, df: DataFrame, days: Collection[date] = ()
    ) -> FolderReplacement:
        """Prepare an overwrite from a large scan, repartitioning by date if needed."""
        return self.with_rows(repartition_if_unclustered(df, "log_date"), days)

    def with_result(self, df: DataFrame, days: Collection[date]) -> FolderReplacement:
        """Prepare an overwrite from aggregated or filtered rows, rebalanced into few files."""
        return self.with_rows(rebalance_for_write(df, self.partition_by), days)


@dataclass(frozen=True)
class ReportTable(PartitionedTable):
    """A report partitioned by ``grain`` and ``period``, as week and month labels can collide."""

    partition_by: Sequence[str] = ("grain", "period")

    def periods(self, grain: str) -> list[Period]:
        """Return the computed periods for a grain in order, including empty ones."""
        folders = (self.root / self._folder([grain])).children()
        return [
            Period.parse(grain, folder.name.partition("=")[2]) for folder in folders
        ]

    def read_periods(self, periods: Iterable[Period]) -> DataFrame:
        """Read the published rows for the given periods."""
        folders = [
            self.root / self._folder([p.grain, p.label]) for p in sorted(set(periods))
        ]
        return self._read([folder for folder in folders if folder.exists()])

    def with_periods(
        self, df: DataFrame, periods: Collection[Period]
    ) -> FolderReplacement:
        """Prepare an overwrite of the given periods, leaving the others unchanged."""
        rebalanced_df = rebalance_for_write(df, self.partition_by)
        return self.replacement(
            rebalanced_df, [[period.grain, period.label] for period in periods]
        )


@dataclass(frozen=True)
class SnapshotTable:
    """Full snapshots of a table by date. Earlier ones stay readable when one is published."""

    root: Location
    columns: Sequence[str]
    file_format: str = "parquet"

    def days(self) -> list[date]:
        """Return the sorted snapshot dates."""
        return _list_partition_dates(self.root)

    def read(self, day: date) -> DataFrame:
        """Read the snapshot for exactly this date; raise if it does not exist."""
        folder = self.root / _snapshot_folder(day)
        if not folder.exists():
            raise NoInputError(f"{self.root} has no version of {day}")
        return read_folders(folder, [folder], self.columns, self.file_format)

    def read_versions(self, days: Iterable[date]) -> DataFrame:
        """Read the snapshots that exist for the given dates, with a ``snapshot_date`` column."""
        existing_days = sorted(set(days).intersection(self.days()))
        folders = [self.root / _snapshot_folder(day) for day in existing_days]
        return read_folders(
            self.root, folders, (*self.columns, "snapshot_date"), self.file_format
        )

    def latest(self, before: date = date.max) -> DataFrame:
        """Read the latest snapshot before a date, or return an empty table if there is none."""
        earlier_days = [day for day in self.days() if day < before]
        return (
            self.read(earlier_days[-1])
            if earlier_days
            else empty_table(self.root.spark, self.columns)
        )

    def with_version(self, df: DataFrame, day: date) -> FolderReplacement:
        """Prepare a write of ``df`` as the snapshot for ``day``."""

        def write(staging_dir: Location) -> None:
            output_df = df.selectExpr(*self.columns)
            options = _get_compression_options(df, self.file_format)
            (staging_dir / _snapshot_folder(day)).save(
                output_df, self.file_format, **options
            )

        return FolderReplacement(self.root, write)

    def with_versions(self, df: DataFrame, days: Sequence[date]) -> FolderReplacement:
        """Prepare one snapshot per ``snapshot_date``; dates without rows get an empty snapshot."""
        if len(days) == 1:
            return self.with_version(df, days[0])

        def write(staging_dir: Location) -> None:
            output_df = df.selectExpr(*self.columns, "snapshot_date")
            options = _get_compression_options(df, self.file_format)
            staging_dir.save(output_df, self.file_format, ["snapshot_date"], **options)

        return FolderReplacement(
            self.root, write, [_snapshot_folder(day) for day in days]
        )

    def surplus(self, keep_previous: int = KEEP_PREVIOUS_VERSIONS) -> list[Location]:
        """List expired snapshots: all but the latest and the ``keep_previous`` before it."""
        return self.root.children()[: -(keep_previous + 1)]


def _get_compression_options(df: DataFrame, file_format: str) -> dict[str, str]:
    """Use Zstandard for Parquet unless the session sets a codec; Snappy can't shrink random IDs."""
    session_codec = df.sparkSession.conf.get(
        "spark.sql.parquet.compression.codec", None
    )
    return (
        {"compression": "zstd"}
        if file_format == "parquet" and not session_codec
        else {}
    )


def _snapshot_folder(day: date) -> str:
    return f"snapshot_date={day}"


def _list_partition_dates(root: Location) -> list[date]:
    return [
        date.fromisoformat(folder.name.partition("=")[2]) for folder in root.children()
    ]
