"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full texts.

1. Compute a signature for every text in one pass, and deduplicate identical shingle sets.
2. Combine pairs of half keys into LSH bucket keys; documents that share a key form a bucket.
3. Run members of oversized buckets through the exact filters in ``crowds``, once per document
   rather than once per bucket. Only members that may still have an undiscovered link remain.
4. Compare each bucket member with the bucket's leader. This connects a group of near-duplicates in
   a number of comparisons linear in its size.
5. If a bucket still spans several components, compare the members outside its largest component
   with all others, first by bitmap and then by text, both in bounded chunks. Every candidate pair
   is resolved without materializing the full list of pairs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.llm import crowds, near_pairs
from footfall.llm.arrays import to_document_struct, to_utf8_bytes
from footfall.llm.components import find_connected_components
from footfall.llm.near_pairs import TILE_SCHEMA, PAIR_SCHEMA, SimilarityRule
from footfall.llm.shingles import PARITY_WORDS, SUMMARY_SCHEMA, LshBanding, summarize
from footfall.llm.workspace import Workspace, get_shuffle_partitions, workspace
from footfall.operators.skew import join_lookup, with_group_totals


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    banding: LshBanding = LshBanding(),
    tile_side: int = 256,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each ``doc_id, text`` row.

    Texts are split on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``min_percent``. ``component_id`` is the
    minimum id in the connected component, and the document with that id is marked ``kept``.

    A text shorter than a shingle counts as one shingle. Null or blank texts and rows with a null
    id are never linked and always kept. Rows with the same id belong to the same component. The
    shingles of any compared text must fit in task memory, at about 200 bytes per word.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise BadRequestError(
            "shingles need a word, and the similarity is from 1 to 100 percent"
        )
    rule = SimilarityRule(shingle_words, min_percent)
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    with workspace(docs.sparkSession, "near-duplicates") as ws:
        summarizer = partial(summarize, size=shingle_words, banding=banding)
        summaries = ws.table(texts.mapInArrow(summarizer, SUMMARY_SCHEMA))
        linkable = summaries.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        sets = ws.table(
            linkable.groupBy("digest", "n_shingles", "half_keys", "parity").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        leader_pairs = ws.table(_pair_with_leaders(ws.table(_build_bucket_keys(sets))))
        candidate_texts = _select_pair_texts(leader_pairs, texts, ws)
        leader_pairs, center_links = _prune_large_buckets(
            leader_pairs, sets, candidate_texts, rule, tile_side, ws
        )
        distinct_pairs = ws.table(leader_pairs.select("doc_id", "other").distinct())
        components = find_connected_components(
            center_links.union(
                _verify_leader_pairs(distinct_pairs, sets, candidate_texts, rule)
            ),
            ws,
        )
        mixed_members = _filter_mixed_buckets(leader_pairs, components, ws)
        cross_links = _links_across_groups(
            mixed_members, sets, candidate_texts, rule, tile_side
        )
        min_id_aggs = [F.min("doc_id").alias("other")]
        exact_matches = with_group_totals(linkable, ["digest"], min_id_aggs, ["doc_id"])
        links = components.union(cross_links).union(
            exact_matches.select("doc_id", "other")
        )
        labelled = summaries.join(
            find_connected_components(links, ws), "doc_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(other, doc_id) AS component_id",
            "other IS NULL AS kept",
        )
        return ws.result(labelled)


def remove_near_duplicates(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as kept, with all their columns."""
    duplicates = (
        group_near_duplicates(docs, **options)
        .filter("NOT kept")
        .select("doc_id", "kept")
    )
    rows = to_document_struct(docs).withColumn("doc_id", F.col("document.doc_id"))
    flagged = join_lookup(rows, duplicates.distinct(), ["doc_id"], ["doc_id"], "left")
    return flagged.filter("kept IS NULL").select("document.*")


def _build_bucket_keys(sets: DataFrame) -> DataFrame:
    """Pair half keys into bucket keys, dropping those unique to one set as they cannot match."""
    half_keys = sets.select(
        "doc_id", "n_shingles", F.explode("half_keys").alias("half")
    )
    return (
        with_group_totals(half_keys, ["half"], [F.count("*").alias("sets")], ["doc_id"])
        .filter("sets > 1")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_set("half")).alias("halves"))
        .select("*", F.posexplode("halves").alias("place", "first"))
        .select("*", F.explode(F.expr("slice(halves, 1, place)")).alias("second"))
        .selectExpr("first ^ second AS bucket", "doc_id", "n_shingles")
    )


def _pair_with_leaders(keys: DataFrame) -> DataFrame:
    """Return ``bucket, size, doc_id, other`` for each non-leader, where ``other`` is the leader.

    The leader is the smallest set, as it is closest to the intersection of the bucket's members.
    Ties are broken by id so that a retried task picks the same leader.
    """
    leader = F.min_by("doc_id", F.struct("n_shingles", "doc_id"))
    bucket_aggs = [leader.alias("other"), F.count("*").alias("size")]
    members = with_group_totals(keys, ["bucket"], bucket_aggs, ["doc_id"])
    return members.filter("size > 1 AND doc_id <> other").drop("n_shingles")


def _select_pair_texts(pairs: DataFrame, texts: DataFrame, ws: Workspace) -> DataFrame:
    """Materialize the texts referenced by ``pairs`` so that later stages read only those."""
    doc_ids = ws.table(
        pairs.selectExpr("explode(array(doc_id, other)) AS doc_id").distinct()
    )
    return ws.table(join_lookup(texts, doc_ids, ["doc_id"], ["doc_id"]).distinct())


def _prune_large_buckets(
    leader_pairs: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    rule: SimilarityRule,
    side: int,
    ws: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Prune buckets larger than ``side``; return the remaining leader pairs and the links found."""
    oversized = leader_pairs.filter(F.col("size") > side)
    if oversized.isEmpty():
        return leader_pairs, oversized.select("doc_id", "other")
    texts = _select_pair_texts(oversized, texts, ws)
    prefix_index = crowds.build_prefix_index(texts, rule, ws)
    center_pairs = ws.table(crowds.link_to_centers(prefix_index))
    links = ws.table(_verify_leader_pairs(center_pairs, sets, texts, rule))
    unresolved = oversized.join(
        crowds.find_unresolved_members(prefix_index, links), "doc_id", "left_semi"
    )
    return (
        leader_pairs.filter(F.col("size") <= side).unionByName(ws.table(unresolved)),
        links,
    )


def _verify_leader_pairs(
    pairs: DataFrame, sets: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the pairs that pass the parity bitmap prefilter and the exact text comparison."""
    bitmaps = sets.select("doc_id", "n_shingles", "parity")
    joined = pairs.join(bitmaps, "doc_id").join(
        bitmaps.toDF("other", "other_size", "other_parity"), "other"
    )
    hamming_distance = sum(
        F.bit_count(F.col("parity")[word].bitwiseXOR(F.col("other_parity")[word]))
        for word in range(PARITY_WORDS)
    )
    total_size = F.col("n_shingles") + F.col("other_size")
    return (
        joined.filter(rule.allows(hamming_distance, total_size))
        .select("doc_id", "other")
        .join(texts, "doc_id")
        .join(texts.toDF("other", "other_data"), "other")
        .mapInArrow(partial(near_pairs.confirm_pairs, rule=rule), PAIR_SCHEMA)
    )


def _filter_mixed_buckets(
    leader_pairs: DataFrame, components: DataFrame, ws: Workspace
) -> DataFrame:
    """Return non-leaders of multi-component buckets, with ``size`` and ``largest`` component."""
    members = (
        leader_pairs.drop("other")
        .join(components, "doc_id", "left")
        .selectExpr("bucket", "doc_id", "coalesce(other, doc_id) AS component")
    )
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "component")).alias("largest"),
        )
        .filter("size > largest.count")
    )
    # Materialize first: AQE can split a skewed bucket in a join with a table, but not an aggregate.
    return members.join(ws.table(mixed_buckets), "bucket")


def _links_across_groups(
    members: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    rule: SimilarityRule,
    side: int,
) -> DataFrame:
    """Find links between non-leaders that share a bucket but are in different components.

    A document's block is a hash partition of its largest bucket, so similar documents are
    concentrated in a few blocks.
    """
    largest_bucket = F.max(F.struct("size", "bucket")).over(
        Window.partitionBy("doc_id")
    )
    block = F.xxhash64(
        largest_bucket.bucket,
        F.pmod(F.xxhash64("doc_id"), F.ceil(largest_bucket.size / side)),
    )
    num_partitions = get_shuffle_partitions(sets)
    return (
        members.withColumn("block", block)
        .select("doc_id", "component", "bucket", "block", F.inline(_assign_tiles(side)))
        .join(sets.drop("digest"), "doc_id")
        .repartition(num_partitions, "tile")
        .sortWithinPartitions("tile", "n_shingles")
        .mapInArrow(partial(near_pairs.call_meetings, rule=rule), TILE_SCHEMA)
        .distinct()
        .join(texts, "doc_id")
        .repartition(num_partitions, "meeting")
        .sortWithinPartitions("meeting")
        .mapInArrow(partial(near_pairs.hold_meetings, rule=rule), PAIR_SCHEMA)
    )


def _assign_tiles(side: int) -> Column:
    """Assign each member to tiles in its bucket's comparison grid.

    Every member is a target in one column. Those outside the largest component also probe one row.
    """
    num_rows = F.ceil((F.col("size") - F.col("largest.count")) / side)
    num_columns = F.ceil(F.col("size") / side)
    doc_hash = F.xxhash64("doc_id")

    def build_tile(row: Column, column: Column, is_probe: bool) -> Column:
        key = F.xxhash64("bucket", F.pmod(row, num_rows), F.pmod(column, num_columns))
        return F.struct(key.alias("tile"), F.lit(is_probe).alias("probes"))

    target_tiles = F.transform(
        F.sequence(F.lit(1), num_rows), lambda row: build_tile(row, doc_hash, False)
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(1), num_columns),
        lambda column: build_tile(doc_hash, column, True),
    )
    is_outside_largest = F.col("component") != F.col("largest.component")
    return F.when(is_outside_largest, F.concat(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
