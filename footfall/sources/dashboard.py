"""The directory tree of TSV files from which the dashboard loads its reports."""

from __future__ import annotations

import re
from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.periods import Period
from footfall.runtime.location import (
    Location,
    map_concurrently,
    is_hidden,
    temporary_folder,
)
from footfall.sources.layout import rebalance_for_write, write_partitions
from footfall.sources.publishing import FolderReplacement
from footfall.sources.raw_logs import read_text_lines
from footfall.sources.tables import empty_table

# Folder names that the dashboard expects: one per grain, and one per report under each period.
GRAIN_FOLDERS = {"hour": "hourly", "day": "daily", "week": "weekly", "month": "monthly"}
REPORT_FOLDERS = {
    "log_counts": "prerole/logcount",
    "app_keys": "prerole/appkey",
    "component_keys": "prerole/componentkey",
    "new_users": "perform/newuser",
    "users_sessions": "perform/usersession",
    "session_frequency": "perform/frequency",
    "sessions_by_hour": "perform/hoursession",
    "session_length_histogram": "perform/sessionlength",
    "page_views": "perform/pageview",
    "device_distribution": "distribute/device",
    "country_distribution": "distribute/country",
    "language_distribution": "distribute/language",
    "appversion_distribution": "distribute/appversion",
    "osversion_distribution": "distribute/osversion",
    "resolution_distribution": "distribute/resolution",
    "country_new_users": "distribute/countrynewuser",
    "country_sessions_by_hour": "distribute/countryhoursession",
    "country_session_length_histogram": "distribute/countrysessionlength",
    "country_page_views": "distribute/countrypageview",
    "component_new_users": "component/componentnewuser",
    "component_users_sessions": "component/componentusersession",
    "component_frequency": "component/componentfrequency",
    "component_sessions_by_hour": "component/componenthoursession",
    "component_device": "component/componentdevice",
    "component_country": "component/componentcountry",
    "component_language": "component/componentlanguage",
    "component_appversion": "component/componentappversion",
    "component_osversion": "component/componentosversion",
    "component_resolution": "component/componentresolution",
}


def get_report_folder(name: str, period: Period) -> str:
    """Return a report's relative path for a period, e.g. ``weekly/2025/01/distribute/device``."""
    if name not in REPORT_FOLDERS:
        raise BadRequestError(f"the dashboard has no folder for {name!r}")
    return "/".join(
        [GRAIN_FOLDERS[period.grain], *period.label.split("-"), REPORT_FOLDERS[name]]
    )


class DashboardTree:
    """Reports stored as headerless, unquoted UTF-8 TSV, with the period only in the path."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.root = Location.of(spark, path)

    def with_report(
        self, name: str, df: DataFrame, periods: Collection[Period]
    ) -> FolderReplacement:
        """Prepare an overwrite of a report's periods, with all columns except grain and period."""
        data_columns = [
            column for column in df.columns if column not in ("grain", "period")
        ]
        lines_df = df.select(
            F.concat_ws(" ", "grain", "period").alias("period"),
            F.concat_ws("\t", *data_columns).alias("line"),
        )

        def write(staging_dir: Location) -> None:
            def move_partition(partition_dir: Location) -> None:
                period = Period.parse(
                    *unquote(partition_dir.name).partition("=")[2].split()
                )
                partition_dir.move_to(staging_dir / get_report_folder(name, period))

            # Write all periods in one job, then rename the partitions into the expected layout.
            with temporary_folder(staging_dir, "_periods") as temp_dir:
                rebalanced_df = rebalance_for_write(lines_df, ["period"])
                write_partitions(temp_dir / "lines", rebalanced_df, "text", ["period"])
                map_concurrently(move_partition, (temp_dir / "lines").children())

        return FolderReplacement(
            self.root, write, [get_report_folder(name, p) for p in periods]
        )

    def read(self, names: Collection[str], periods: Collection[Period]) -> DataFrame:
        """Read the published output for the given reports and periods as ``folder, line``."""
        folders = [
            self.root / get_report_folder(name, p) for name in names for p in periods
        ]
        return self._lines_below([folder for folder in folders if folder.exists()])

    def read_grains(self, grains: Collection[str]) -> DataFrame:
        """Read all files under the given grains as ``folder, line``, regardless of who wrote them.

        Only the first two levels, which are bounded by the calendar, are listed on the driver.
        Spark lists the rest.
        """
        globs = (
            self.root.at(f"{self.root.literal}/{GRAIN_FOLDERS[g]}/*/*") for g in grains
        )
        folders = [
            folder
            for glob in globs
            for folder in glob.matches()
            if not is_hidden(folder.name)
        ]
        return self._lines_below(folders)

    def _lines_below(self, folders: Collection[Location]) -> DataFrame:
        if not folders:
            return empty_table(self.root.spark, ["folder", "line"])
        depth = len(re.findall("[^/]+", self.root.qualified().uri))
        relative_dir = F.regexp_extract(
            "_metadata.file_path", f"(?:[^/]+/+){{{depth}}}(.*)/", 1
        )
        paths = [folder.literal for folder in folders]
        lines_df = read_text_lines(self.root.spark, paths, recursive=True)
        return lines_df.select(relative_dir.alias("folder"), "line")
