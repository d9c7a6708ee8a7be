"""Reader for the collectors' daily text logs, matched and dated by a file name template."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import BadRequestError, NoInputError
from footfall.functions.records import evaluate_once
from footfall.periods import Period
from footfall.runtime.location import Location
from footfall.runtime.scratch import create_scratch_folder
from footfall.runtime.session import limit_listing_parallelism
from footfall.schema import table_schema
from footfall.sources.listing import files_in
from footfall.sources.odd_files import odd_ones, original_name, stand_ins
from footfall.sources.tables import empty_table

# File naming convention used by the collectors.
DEFAULT_FILE_NAME = "*.sdk_*_log.{yyyy}-{MM}-{dd}.txt"

_DATE_PATTERNS = {
    "{yyyy}": "((?!0000)[0-9]{4})",
    "{MM}": "([0-9]{2})",
    "{dd}": "([0-9]{2})",
}


@dataclass(frozen=True)
class FileNameTemplate:
    """A file name pattern with ``*`` wildcards and ``{yyyy}``, ``{MM}``, ``{dd}`` placeholders."""

    template: str = DEFAULT_FILE_NAME

    def __post_init__(self) -> None:
        if any(self.template.count(placeholder) != 1 for placeholder in _DATE_PATTERNS):
            required = ", ".join(_DATE_PATTERNS)
            raise BadRequestError(
                f"{self.template!r} must hold each of {required} once"
            )

    def day_of(self, name: str) -> date | None:
        """Parse the log date from a file name; return None for a mismatch or an invalid date."""
        match = re.fullmatch(self._pattern, name, re.DOTALL)
        try:
            return match and date(*map(int, match.group(*self._date_groups)))
        except ValueError:
            return None

    def day_column(self, name: Column) -> Column:
        """Return the column expression equivalent of ``day_of``."""
        catch_all_pattern = rf"(?s)\A(?:{self._pattern}\z|.*)"
        iso_date = "-".join(f"${group}" for group in self._date_groups)
        return F.regexp_replace(name, catch_all_pattern, iso_date).try_cast("date")

    def matched_day_column(self, name: Column) -> Column:
        """Like ``day_column``, but for names known to match, avoiding a regex where possible."""
        suffixes = [
            self.template[self.template.index(placeholder) :]
            for placeholder in _DATE_PATTERNS
        ]
        if any("*" in suffix for suffix in suffixes):
            return self.day_column(name)
        offsets = [-len(_render_template(suffix, date.max)) for suffix in suffixes]
        return F.make_date(
            *(F.substring(name, *span).cast("int") for span in zip(offsets, (4, 2, 2)))
        )

    def wildcard(self, day: date | None) -> str:
        """Return a glob that matches the file names for a date, with possible false positives."""
        return _render_template(
            "*".join(["", *sorted(_DATE_PATTERNS, key=self.template.index), ""]), day
        )

    @cached_property
    def _pattern(self) -> str:
        token_patterns = {"*": ".*?", **_DATE_PATTERNS}
        tokens = re.split(
            f"({'|'.join(map(re.escape, token_patterns))})", self.template
        )
        return "".join(token_patterns.get(token, re.escape(token)) for token in tokens)

    @property
    def _date_groups(self) -> list[int]:
        template_order = sorted(_DATE_PATTERNS, key=self.template.index)
        return [template_order.index(placeholder) + 1 for placeholder in _DATE_PATTERNS]


def _render_template(template: str, day: date | None) -> str:
    """Fill the date placeholders with ``day``, or with digit wildcards if it is None."""
    parts = (
        day.isoformat().split("-") if day else ["[0-9]" * width for width in (4, 2, 2)]
    )
    for placeholder, part in zip(_DATE_PATTERNS, parts):
        template = template.replace(placeholder, part)
    return template


def add_log_date(
    lines: DataFrame, name_template: FileNameTemplate = FileNameTemplate()
) -> DataFrame:
    """Add ``log_date`` parsed from ``source_file``, dropping lines from non-matching files."""
    log_date = name_template.day_column(F.col("source_file"))
    return lines.select("*", evaluate_once(log_date=log_date)).filter(
        "log_date IS NOT NULL"
    )


def read_text_lines(
    spark: SparkSession, paths: str | list[str], recursive: bool = False
) -> DataFrame:
    """Read headerless UTF-8 text as one ``line`` per row, including empty lines."""
    with limit_listing_parallelism(spark):
        return spark.read.schema(table_schema(["line"])).text(
            paths, recursiveFileLookup=recursive
        )


class RawLogs:
    """Reads log files matching a template such as ``/in/{yyyy}/{MM}/*.{yyyy}-{MM}-{dd}.txt``.

    Output columns are ``source_file, log_date, line``. Input files are never moved or deleted.

    A byte order mark (BOM) at the start of an uncompressed file is preserved in its first line.
    Executors detect it through Arrow's file systems, so disable ``keep_marks`` on storage that only
    Hadoop can access.
    """

    def __init__(
        self, spark: SparkSession, template: str, keep_marks: bool = True
    ) -> None:
        self.spark = spark
        self.template = template
        self.keep_marks = keep_marks
        self.folder_template = template.rpartition("/")[0] or "."
        self.file_name = FileNameTemplate(template.rpartition("/")[2])

    def files(self, days: Iterable[date] | None = None) -> list[Location]:
        """List the files for the given dates (default: all), skipping other dates' folders."""
        days_by_folder = defaultdict(set)
        for day in [None] if days is None else days:
            days_by_folder[_render_template(self.folder_template, day)].add(day)
        store = Location.of(self.spark, self.folder_template)
        files = []
        for pattern, folder_days in days_by_folder.items():
            name_glob = f"{{{','.join(map(self.file_name.wildcard, folder_days))}}}"
            for file in (
                f
                for folder in store.at(pattern).matches()
                for f in folder.entries_like(name_glob)
            ):
                if (day := self.file_name.day_of(file.name)) and (
                    days is None or day in folder_days
                ):
                    files.append(file)
        return files

    def listing(self, days: Collection[date] | None = None) -> DataFrame:
        """List ``uri, log_date`` for every log file in these dates' folders, using executors."""
        folders = {
            _render_template(self.folder_template, day) for day in days or [None]
        }
        log_date = self.file_name.day_column(F.col("name")).alias("log_date")
        return (
            files_in(self.spark, folders)
            .select("uri", log_date)
            .filter("log_date IS NOT NULL")
        )

    def days(self, candidate_days: Iterable[date] | None = None) -> list[date]:
        """Return the sorted dates that have files, optionally limited to ``candidate_days``."""
        return sorted(
            {self.file_name.day_of(file.name) for file in self.files(candidate_days)}
        )

    def days_between(
        self, after: date, last: date, skipped: Collection[date] = ()
    ) -> list[date]:
        """Return dates with files in ``(after, last]``; only an open start lists all folders."""
        date_range = (after + timedelta(days=n + 1) for n in range((last - after).days))
        candidate_days = (
            None
            if after == date.min
            else [day for day in date_range if day not in skipped]
        )
        return [
            day
            for day in self.days(candidate_days)
            if day <= last and day not in skipped
        ]

    def days_of(self, period: Period, today: date | None = None) -> list[date]:
        """Return the period's dates before today that have files; raise if there are none."""
        days = self.days(period.log_days(today))
        if not days:
            raise NoInputError(f"no file of {period} matches {self.template}")
        return days

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the lines for the given dates (default: all) without opening other files."""
        return self.read_files(self.files(days))

    def read_period(self, period: Period, today: date | None = None) -> DataFrame:
        """Read the lines for the period's dates before today; raise if there are no files."""
        return self.read(self.days_of(period, today))

    def read_files(
        self, files: Sequence[Location], scratch: Location | None = None
    ) -> DataFrame:
        """Read the lines of the given files verbatim. The files must match the template.

        Files that Spark cannot read in place are copied to ``scratch`` or the shared scratch space.
        """
        files_to_copy = odd_ones(files, self.keep_marks)
        lines = empty_table(self.spark, ["source_file", "line"])
        if readable_files := set(files).difference(files_to_copy):
            lines = _read_lines_with_source_file(self.spark, readable_files)
        if files_to_copy:
            scratch = scratch or create_scratch_folder(self.spark, "log-copies")
            copied_lines = _read_lines_with_source_file(
                self.spark, stand_ins(files_to_copy, scratch)
            )
            lines = lines.union(
                copied_lines.withColumn(
                    "source_file", original_name(copied_lines.source_file)
                )
            )
        log_date = self.file_name.matched_day_column(F.col("source_file"))
        return lines.select("source_file", log_date.alias("log_date"), "line")


def _read_lines_with_source_file(
    spark: SparkSession, files: Iterable[Location]
) -> DataFrame:
    lines = read_text_lines(spark, sorted(file.literal for file in files))
    # Spark percent-encodes file names but leaves "+" literal, so escape it before decoding.
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    source_file = F.when(name.contains("%"), decoded).otherwise(name)
    return lines.select(source_file.alias("source_file"), "line")
