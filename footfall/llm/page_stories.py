"""Cluster pages that are duplicates or versions of the same story.

This keeps text shared between versions from being mistaken for the host's template. Pages with the
same headline hash (``mark``) are versions of one story. The rest are matched by prefix filtering:
an article's blocks are sorted by the number of distinct headlines they appear under, rarest first,
and its *prefix blocks* are the shared blocks that, with all later blocks, cover more than half of
its text. Two articles that share most of their text share a prefix block, so these blocks link
articles into stories without any pairwise comparison.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import find_connected_components
from footfall.llm.workspace import Workspace
from footfall.operators.skew import join_lookup, salted_join


class ArticleFingerprint(NamedTuple):
    """An article's headline hash, text length, and mapping from block hash to block length."""

    mark: int
    size: int
    texts: dict[int, int]


def cluster_stories(articles: Sequence[ArticleFingerprint]) -> dict[int, int]:
    """Map each headline hash to the representative hash of its story, using union-find."""
    block_freqs = Counter(
        block for _, block in {(a.mark, block) for a in articles for block in a.texts}
    )
    parents = {article.mark: article.mark for article in articles}
    first_headline_by_block = {}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for headline, size, block_lengths in articles:
        suffix_chars = 0
        for freq, block in sorted(
            ((block_freqs[block], block) for block in block_lengths), reverse=True
        ):
            suffix_chars += block_lengths[block]
            if freq > 1 and 2 * suffix_chars > size:
                parents[find_root(headline)] = find_root(
                    first_headline_by_block.setdefault(block, headline)
                )
    return {headline: find_root(headline) for headline in parents}


def add_story_id(pages: DataFrame, ws: Workspace) -> DataFrame:
    """Add ``story`` to ``host, page, mark, size, texts`` rows (distributed ``cluster_stories``)."""
    pages = pages.withColumn("mark", F.xxhash64("host", "mark"))
    links = ws.table(_link_to_representatives(pages, ws))
    if links.isEmpty():
        return pages.withColumn("story", F.col("mark"))
    story_ids = find_connected_components(links, ws).toDF("mark", "story")
    joined = join_lookup(pages, story_ids, ["mark"], ["page"], "left")
    return joined.withColumn("story", F.coalesce("story", "mark"))


def _link_to_representatives(pages: DataFrame, ws: Workspace) -> DataFrame:
    """Link headline hashes to their prefix blocks, buffering only one page's blocks per group."""
    blocks = pages.select(
        "host", "page", "mark", "size", F.explode("texts").alias("text", "chars")
    )
    block_freqs = blocks.groupBy("host", "text").agg(
        F.count_distinct("mark").alias("holders")
    )
    suffix_chars = F.expr(
        "sum(chars) OVER (PARTITION BY host, page ORDER BY holders DESC, text DESC)"
    )
    return (
        salted_join(
            blocks,
            ws.table(block_freqs.filter("holders > 1")),
            ["host", "text"],
            ["page"],
        )
        .withColumn("rest", suffix_chars)
        .filter("2 * rest > size")
        .selectExpr("mark AS doc_id", "xxhash64(host, text, 'lead') AS other")
    )
