"""Exact candidate filters for oversized buckets, where comparing all pairs is too expensive.

Each member's shingles are sorted by document frequency, rarest first. The overlap of two texts is
bounded by the number of shingles remaining in either one from their first common shingle onward. A
similar pair must therefore share one of each text's first few shingles (the prefix filter), and that
shingle's position bounds the other text's size (the positional filter of Xiao et al., 2008). A text
with too many unique shingles to reach the similarity threshold has no candidates.

Every step processes at most one row per shingle of each text, and none enumerates member pairs.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import Batches, split_batches
from footfall.llm.near_pairs import SimilarityRule
from footfall.llm.shingles import shingle_hashes
from footfall.llm.workspace import Workspace
from footfall.operators.skew import join_lookup, with_group_totals

_SIZE_FILTER = "size <= most_reach AND least_size <= reach"
_SHARD_BYTES = 2 << 20


def build_prefix_index(
    texts_df: DataFrame, rule: SimilarityRule, ws: Workspace
) -> DataFrame:
    """Index each ``doc_id, data`` row by the shingles where it could first match a similar text.

    ``reach`` is the maximum size of a matching text allowed by the shingle's position, ``centre``
    is the document with the largest reach for that shingle, and ``core`` is a hash of the shingles
    that a text shares with any other text.
    """
    percent = rule.percent
    postings_df = (
        ws.table(_compute_prefixes(texts_df, rule, ws))
        .select("*", F.posexplode("prefix").alias("place", "shingle"))
        .withColumn(
            "reach", F.expr(f"{100 + percent} * (shared - place) DIV {percent} - size")
        )
        .select("doc_id", "size", "core", "shingle", "reach")
    )
    agg_exprs = [
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max_by("doc_id", F.struct("reach", "doc_id")).alias("centre"),
    ]
    return ws.table(
        with_group_totals(postings_df, ["shingle"], agg_exprs, ["doc_id"])
        .filter(f"members > 1 AND {_SIZE_FILTER}")
        .select(*postings_df.columns, "members", "centre")
    )


def link_to_centers(postings_df: DataFrame) -> DataFrame:
    """Return ``doc_id, other`` edges from each member to the center of its largest posting list.

    That center is the member's most likely match. Among edited copies it is the least edited one,
    whose shingles are the most common.
    """
    center = F.max_by("centre", F.struct("members", "centre")).alias("other")
    return postings_df.groupBy("doc_id").agg(center).filter("doc_id <> other")


def find_unresolved_members(postings_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the members that may have a match outside their group, given the edges to centers.

    A member in the group of a shingle's center must pass the size filter against members outside
    that group. Members with the same group and core differ only in unique shingles. Any text that
    matches one of them also matches the smallest, so only that one is returned as a representative.
    """
    group_id = F.coalesce("other", "doc_id")
    grouped_df = postings_df.join(edges_df, "doc_id", "left").withColumn(
        "group", group_id
    )
    agg_exprs = [
        F.expr("min(group) < max(group) AS is_mixed"),
        F.expr("min(size) FILTER (WHERE group <> centre) AS least_size"),
        F.expr("max(reach) FILTER (WHERE group <> centre) AS most_reach"),
    ]
    return (
        with_group_totals(grouped_df, ["shingle"], agg_exprs, ["doc_id"])
        .filter(f"is_mixed AND (group <> centre OR {_SIZE_FILTER})")
        .groupBy("group", "core")
        .agg(F.min_by("doc_id", F.struct("size", "doc_id")).alias("doc_id"))
        .select("doc_id")
    )


def _compute_prefixes(
    texts_df: DataFrame, rule: SimilarityRule, ws: Workspace
) -> DataFrame:
    """Return the rarest shared shingles of each text that shares enough of them to have a match."""
    shingles_df = (
        texts_df.withColumn("version", F.xxhash64("data"))
        .mapInArrow(
            partial(_build_shingle_sets, rule=rule),
            "doc_id long, version long, set array<long>",
        )
        .selectExpr("doc_id", "version", "bigint(size(set)) AS size", "set")
        .select("doc_id", "version", "size", F.explode("set").alias("shingle"))
    )
    shared_shingles_df = ws.table(
        shingles_df.groupBy("shingle").count().filter("count > 1")
    )
    return (
        join_lookup(shingles_df, shared_shingles_df, ["shingle"], ["doc_id"])
        .groupBy("doc_id", "version", "size")
        .agg(
            F.count("*").alias("shared"),
            F.bit_xor("shingle").alias("core"),
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "rarest"
            ),
        )
        .withColumn("spare", F.expr(f"shared - ({rule.percent} * size + 99) DIV 100"))
        .filter("spare >= 0")
        .selectExpr(
            "doc_id", "size", "shared", "core", "slice(rarest, 1, spare + 1) AS prefix"
        )
    )


def _build_shingle_sets(batches: Batches, rule: SimilarityRule) -> Batches:
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        texts = shard["data"].to_pylist()
        shingle_sets = [
            shingle_hashes(text, rule.shingle_words).view("int64") for text in texts
        ]
        yield shard.drop_columns("data").append_column(
            "set", pa.array(shingle_sets, pa.list_(pa.int64()))
        )
