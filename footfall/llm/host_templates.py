"""Distributed ``page_templates.infer_templates`` for hosts that are too large for one task.

Tasks process page outlines individually. Host-level statistics are computed as Spark aggregates and
attached to pages with salted joins, so neither a host nor its template is collected in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.arrays import Batches, as_lists
from footfall.llm.html_blocks import ROLE_LIMIT
from footfall.llm.page_stories import add_story_id
from footfall.llm.page_templates import (
    MENU_LINK_PERCENT,
    MIN_PAGES,
    MIN_PAGES_AMID_CONTENT,
    MIN_PERCENT_AMID_CONTENT,
    SlotContent,
    TokenClass,
    Slot,
    fit,
)
from footfall.llm.workspace import Workspace
from footfall.operators.skew import join_lookup


def _long_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.int64()) for name in names]


def _long_list_fields(*names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, pa.list_(pa.int64())) for name in names]


PAGE_KEY = ["host", "page"]
_PARSED_COLUMNS = ("tokens", "roles", "chars", "link_chars")
OUTLINE_SCHEMA = pa.schema(
    [
        *_long_fields(*PAGE_KEY),
        *_long_list_fields(*_PARSED_COLUMNS),
        *_long_fields("mark", "size"),
        ("texts", pa.map_(pa.int64(), pa.int64())),
    ]
)
_PARSE_RESULT_SCHEMA = pa.schema(
    [
        *_long_fields(*PAGE_KEY),
        *_long_list_fields("fixed_roles", "record_roles", "constant_blocks"),
        (
            "fillings",
            pa.list_(
                pa.struct(
                    [
                        *_long_fields(*SlotContent._fields[:-1]),
                        *_long_list_fields("blocks"),
                    ]
                )
            ),
        ),
        ("places", pa.list_(pa.struct(_long_fields("group", "token", "gap")))),
        *_long_fields("misfit"),
    ]
)


def infer_host_templates(outlines: DataFrame, ws: Workspace) -> DataFrame:
    """Return ``host, page`` and the ``Template`` fields for each distinct page.

    ``outlines`` must match ``OUTLINE_SCHEMA``.
    """
    outlines = ws.table(outlines.dropDuplicates(PAGE_KEY))
    constant_texts = ws.table(_find_constant_texts(outlines, ws))
    tokens = outlines.select(*PAGE_KEY, F.explode("tokens").alias("token"))
    is_text = F.col("token") >= ROLE_LIMIT
    text_tokens = join_lookup(
        tokens.where(is_text), constant_texts, ["host", "token"], ["page"]
    )
    counts = (
        tokens.where(~is_text)
        .unionByName(text_tokens)
        .groupBy(*PAGE_KEY, "token")
        .count()
    )
    parsed = reduce(
        DataFrame.unionByName, _parse_until_valid(outlines, ws.table(counts), ws)
    )

    slot_key = ["host", "gap", "role"]
    slot_contents = parsed.select(*PAGE_KEY, F.inline("fillings"))
    slot_stats = slot_contents.groupBy(*slot_key).agg(
        F.expr("count(*) AS pages"),
        F.expr("sum(chars - link_chars) AS prose"),
        F.expr(f"100 * sum(link_chars) >= {MENU_LINK_PERCENT} * sum(chars) AS is_menu"),
        F.expr("min(content) < max(content) AS varies"),
    )
    slots = (
        join_lookup(slot_contents, ws.table(slot_stats), slot_key, ["page"])
        .groupBy(*PAGE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct(*Slot._fields))).alias("slots"))
    )
    return (
        parsed.drop("fillings", "places", "misfit")
        .join(slots, PAGE_KEY, "left")
        .withColumn("slots", F.coalesce("slots", F.array()))
    )


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert row tuples to an Arrow record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def _find_constant_texts(outlines: DataFrame, ws: Workspace) -> DataFrame:
    """Return ``host, token`` for texts that meet the minimum support across a host's stories."""
    pages = add_story_id(outlines.where("mark IS NOT NULL"), ws)
    text_tokens = F.filter("tokens", lambda token: token >= ROLE_LIMIT).alias("token")
    pages = ws.table(
        pages.select("host", "story", F.col("roles").alias("role"), text_tokens)
    )
    totals = ws.table(
        pages.groupBy("host").agg(F.count_distinct("story").alias("total"))
    )
    support = ws.table(
        pages.select("host", "story", F.inline(F.arrays_zip("role", "token")))
        .groupBy("host", "role", "token")
        .agg(F.count_distinct("story").alias("support"))
    )
    min_support = f"greatest({MIN_PAGES}, total DIV 2 + 1)"
    strict_support = (
        f"greatest({MIN_PAGES_AMID_CONTENT}, total * {MIN_PERCENT_AMID_CONTENT} / 100)"
    )
    frequent = join_lookup(support, totals, ["host"], ["token"]).where(
        f"support >= {min_support}"
    )
    role_support = support.groupBy("host", "role").agg(F.min("support").alias("least"))
    return (
        frequent.join(role_support, ["host", "role"])
        .where(f"least >= {min_support} OR support >= {strict_support}")
        .select("host", "token")
    )


def _parse_until_valid(
    outlines: DataFrame, counts: DataFrame, ws: Workspace
) -> Iterator[DataFrame]:
    """Yield parsed pages, re-parsing hosts that have invalid token classes until none remain."""
    occurrence_hash = F.bit_xor(F.xxhash64("page", "count")).alias("group")
    occurs_once = (F.max("count") == 1).alias("once")
    token_classes = ws.table(
        counts.groupBy("host", "token").agg(occurrence_hash, occurs_once)
    )
    pages = outlines.select(*PAGE_KEY, *_PARSED_COLUMNS)
    while True:
        page_classes = (
            join_lookup(counts, token_classes, ["host", "token"], ["page"])
            .groupBy(*PAGE_KEY)
            .agg(F.collect_list(F.struct("token", "group", "once")).alias("kinds"))
        )
        parsed = pages.join(page_classes, PAGE_KEY).mapInArrow(
            _parse_pages, from_arrow_schema(_PARSE_RESULT_SCHEMA)
        )
        parsed = ws.table(parsed)
        invalid = ws.table(
            _find_invalid_classes(parsed).withColumn("invalid", F.lit(True))
        )
        if invalid.isEmpty():
            yield parsed
            return
        retry_hosts = invalid.select("host", F.lit(True).alias("again")).distinct()
        flagged = join_lookup(parsed, retry_hosts, ["host"], ["page"], "left")
        yield flagged.where("again IS NULL").drop("again")
        token_classes = join_lookup(token_classes, retry_hosts, ["host"], ["token"])
        token_classes = join_lookup(
            token_classes, invalid, ["host", "group"], ["token"], "left"
        )
        valid_group = F.when(F.col("invalid").isNull(), F.col("group")).alias("group")
        token_classes = ws.table(
            token_classes.select("host", "token", valid_group, "once")
        )


def _find_invalid_classes(parsed: DataFrame) -> DataFrame:
    """Return ``host, group`` for classes that fail to match a page or whose tokens change gaps."""
    return (
        parsed.select("host", F.inline("places"))
        .groupBy("host", "group", "token")
        .agg((F.min("gap") < F.max("gap")).alias("moves"))
        .where("moves")
        .select("host", "group")
        .union(parsed.where("misfit IS NOT NULL").select("host", "misfit"))
        .distinct()
    )


def _parse_pages(batches: Batches) -> Batches:
    for batch in batches:
        classes = (
            {token: TokenClass(*fields) for token, *fields in row}
            for row in as_lists(batch["kinds"])
        )
        keys = zip(*(as_lists(batch[name]) for name in PAGE_KEY))
        results = map(
            fit, *(as_lists(batch[name]) for name in _PARSED_COLUMNS), classes
        )
        yield rows_to_batch(
            ((*key, *result) for key, result in zip(keys, results)),
            _PARSE_RESULT_SCHEMA,
        )
