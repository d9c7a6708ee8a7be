"""Main text extraction from web pages, using the slots of each host's template.

Templates are inferred from all pages of a host. A small host is processed in a single task. The
pages of a large host stay distributed and are parsed twice: once to build outlines for template
inference, and once to extract the text. ``article_slots`` selects the slots that form the article.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import Batches, as_lists, iter_groups, split_batches
from footfall.llm.article_slots import (
    extract_article_blocks,
    estimate_article_blocks,
    find_candidate_blocks,
)
from footfall.llm.host_templates import (
    OUTLINE_SCHEMA,
    PAGE_KEY,
    rows_to_batch,
    infer_host_templates,
)
from footfall.llm.html_blocks import ROLE_LIMIT, Page, PageParser, text_hash
from footfall.llm.page_templates import PageOutline, Slot, Template, infer_templates
from footfall.llm.workspace import get_shuffle_partitions, workspace
from footfall.operators.skew import join_lookup, salted_join
from footfall.runtime.scratch import materialize

_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#]*)"
_SHARD_BYTES = 2 * 1024 * 1024


def extract_main_text(pages: DataFrame, max_small_host_pages: int = 64) -> DataFrame:
    """Return ``page_id, url, text`` for each row of ``page_id, url, html``.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. The text is empty if the HTML is null or has no article. Pages
    without a URL are treated as one host. A single-page host has no repeated boilerplate to detect,
    so extraction relies only on markup and text length. Ids are passed through unchanged, and
    duplicate rows get the same text. Each page is parsed in full, so a task needs several times
    the page's size in memory.

    Hosts with at most ``max_small_host_pages`` pages are processed in a single task. This threshold
    does not affect the output.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_PATTERN, 1))
    html = F.coalesce("html", F.lit("")).alias("html")
    pages_with_host = pages.select(
        "page_id", "url", html, F.xxhash64(host).alias("host")
    )
    host_counts = pages_with_host.groupBy("host").count()
    large_hosts = materialize(
        host_counts.where(F.col("count") > max_small_host_pages), "hosts"
    )
    pages_with_count = join_lookup(
        pages_with_host, large_hosts, ["host"], ["page_id", "url"], "left"
    )
    schema = pages.select("page_id", "url", F.lit("").alias("text")).schema
    small_host_texts = (
        pages_with_count.where("count IS NULL")
        .repartition(get_shuffle_partitions(pages), "host")
        .sortWithinPartitions("host")
        .mapInArrow(_extract_by_host, schema)
    )
    if large_hosts.isEmpty():
        return small_host_texts

    large_host_pages = (
        pages_with_count.where("count IS NOT NULL")
        .drop("count")
        .withColumn("page", F.xxhash64("html"))
    )
    outlines = large_host_pages.select(*PAGE_KEY, "html").mapInArrow(
        _build_outline_batches, from_arrow_schema(OUTLINE_SCHEMA)
    )
    with workspace(pages.sparkSession, "templates") as ws:
        templates = ws.result(infer_host_templates(outlines, ws))
    pages_with_template = salted_join(
        large_host_pages, templates, PAGE_KEY, ["page_id", "url"]
    )
    return pages_with_template.mapInArrow(_extract_by_page, schema).union(
        small_host_texts
    )


def extract_host_texts(htmls: list[str | None]) -> list[str]:
    """Extract the main text of each page, given all pages of one host."""
    parser = PageParser()
    unique_htmls = list(dict.fromkeys(html or "" for html in htmls))
    pages = [parser.cut(html) for html in unique_htmls]
    templates = infer_templates([_build_outline(page) for page in pages])
    text_by_html = dict(zip(unique_htmls, map(_extract_page_text, pages, templates)))
    return [text_by_html[html or ""] for html in htmls]


def _extract_by_host(batches: Batches) -> Batches:
    for host_pages in iter_groups(batches, "host"):
        texts = pa.array(
            extract_host_texts(host_pages["html"].to_pylist()), pa.string()
        )
        yield host_pages.select(["page_id", "url"]).append_column("text", texts)


def _build_outline_batches(batches: Batches) -> Batches:
    for shard in split_batches(batches, "html", _SHARD_BYTES):
        pages = map(PageParser().cut, shard["html"].to_pylist())
        keys = zip(*(shard[name].to_pylist() for name in PAGE_KEY))
        yield rows_to_batch(
            ((*key, *_build_outline(page)) for key, page in zip(keys, pages)),
            OUTLINE_SCHEMA,
        )


def _extract_by_page(batches: Batches) -> Batches:
    for shard in split_batches(batches, "html", _SHARD_BYTES):
        pages = map(PageParser().cut, shard["html"].to_pylist())
        *other_fields, slots = (as_lists(shard[name]) for name in Template._fields)
        templates = map(
            Template,
            *other_fields,
            (list(map(Slot._make, page_slots)) for page_slots in slots),
        )
        texts = pa.array(map(_extract_page_text, pages, templates), pa.string())
        yield shard.select(["page_id", "url"]).append_column("text", texts)


def _extract_page_text(page: Page, template: Template) -> str:
    return "\n".join(block.text for block in extract_article_blocks(page, template))


def _build_outline(page: Page) -> PageOutline:
    """Build a page outline for template inference.

    The page's fingerprint is a hash of the headline of its declared article, falling back to the
    full text of its estimated article.
    """
    blocks = find_candidate_blocks(page)
    article_blocks = estimate_article_blocks(page, blocks)
    candidates = set(blocks)
    headline = [
        block
        for block in article_blocks
        if block.element.article and block.element.tag == "h1"
    ]
    chars_by_hash = {
        text_hash(block.text): len(block.text) - block.link_chars
        for block in article_blocks
    }
    return PageOutline(
        [
            t if isinstance(t, int) else ROLE_LIMIT + text_hash(t[1], t[0])
            for t in page.tokens
        ],
        [block.element.role for block in page.blocks],
        [len(block.text) if block in candidates else 0 for block in page.blocks],
        [block.link_chars for block in page.blocks],
        (
            text_hash("\n".join(block.text for block in headline or article_blocks))
            if article_blocks
            else None
        ),
        sum(chars_by_hash.values()),
        chars_by_hash,
    )
