"""User erasure requests, and the filters that every job uses to exclude those users."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators import log_lines
from footfall.operators.skew import join_lookup, bitmap_filtered_join
from footfall.runtime.location import Location
from footfall.schema import USER_KEYS
from footfall.sources.publishing import FolderReplacement
from footfall.sources.tables import PartitionedTable

# Wildcard join key for lines without a valid appkey, so that they match requests for any app.
_ANY_APP = ""


@dataclass(frozen=True)
class ErasureList:
    """An append-only table of ``appkey, token`` pairs. The filters are no-ops while it is empty."""

    root: Location

    def read(self) -> DataFrame:
        """Read all erasure requests, which are stored without duplicates."""
        return self._table.read().select(*USER_KEYS)

    def revision(self) -> int:
        """Return the number of request batches appended so far."""
        return len(self.root.children())

    def unknown(self, requests_df: DataFrame) -> DataFrame:
        """Return the distinct requests not yet stored, dropping any with a null appkey or token."""
        return (
            requests_df.select(*USER_KEYS)
            .dropna()
            .distinct()
            .join(self.read(), list(USER_KEYS), "left_anti")
        )

    def with_more(self, new_requests_df: DataFrame) -> FolderReplacement:
        """Prepare an append of new requests, as returned by ``unknown``."""
        return self._table.replacement(
            new_requests_df.withColumn("lot", F.lit(f"x{uuid4().hex}")), []
        )

    def marked_users(self, df: DataFrame) -> DataFrame:
        """Add an ``erased`` flag that is true for rows whose user has requested erasure."""
        requests_df = self.read().withColumn("erased", F.lit(True))
        salt_columns = ["utc_ts"] if "utc_ts" in df.columns else df.columns
        return bitmap_filtered_join(df, requests_df, USER_KEYS, salt_columns).fillna(
            {"erased": False}
        )

    def marked_lines(
        self, df: DataFrame, separator: str = log_lines.SEPARATOR, appkey_field: int = 1
    ) -> DataFrame:
        """Add an ``erased`` flag to each rejected ``line``.

        The fields of a malformed line may have shifted, so a line is flagged if any field equals
        a requested token, unless the line has a valid appkey for a different app.
        """
        fields = F.split("line", rf"\Q{separator}\E")
        appkey = F.get(fields, appkey_field)
        join_appkey = (
            F.when(log_lines.is_valid_key(appkey), appkey)
            .otherwise(_ANY_APP)
            .alias("appkey")
        )
        hashed_df = df.withColumn("_digest", F.sha2("line", 256))
        candidates_df = hashed_df.select(
            "_digest", join_appkey, F.array_distinct(fields).alias("token")
        )
        candidates_df = candidates_df.withColumn("token", F.explode("token"))
        requests_df = self.read().withColumn(
            "appkey", F.explode(F.array("appkey", F.lit(_ANY_APP)))
        )
        matches_df = join_lookup(
            candidates_df, requests_df.distinct(), USER_KEYS, ["_digest"]
        )
        matches_df = matches_df.select(
            "_digest", F.lit(True).alias("erased")
        ).distinct()
        flagged_df = join_lookup(hashed_df, matches_df, ["_digest"], df.columns, "left")
        return flagged_df.drop("_digest").fillna({"erased": False})

    def without_users(self, df: DataFrame) -> DataFrame:
        """Filter out the events or first-seen rows of erased users."""
        return self._unmarked(df, self.marked_users)

    def without_lines(self, df: DataFrame, **layout: object) -> DataFrame:
        """Filter out the rejected lines that match an erasure request."""
        return self._unmarked(
            df, lambda lines_df: self.marked_lines(lines_df, **layout)
        )

    @property
    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.root, (*USER_KEYS, "lot"), ("lot",))

    def _unmarked(
        self, df: DataFrame, flag_erased: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not self.revision():
            return df
        return flag_erased(df).filter("NOT erased").select(*df.columns)
