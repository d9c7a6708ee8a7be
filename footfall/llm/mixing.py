"""Mix sources to target weights, interleaved so that any contiguous range also matches them.

Each source's documents are shuffled, concatenated once per epoch, and split into fixed-size blocks.
Each output slot takes the next point of the golden-ratio sequence, which is mapped to a source
using the cumulative targets. A source's n-th slot gets its n-th block.

The points are rounded to a lattice with one position per slot. Each position is then visited
exactly once, so every source gets its exact number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import floor, gcd, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.llm.arrays import Batches
from footfall.llm.running_totals import with_cumulative_size
from footfall.llm.workspace import workspace

MAX_SOURCES = 1_000_000

_WORD = r"[^\x20\x09-\x0D]+"
_SPACED_WORD = rf"[\x20\x09-\x0D]*+{_WORD}[\x20\x09-\x0D]*"
_TIMES = "int(round(try_divide(sum(taken), sum(size))))"
_CUT_COLUMNS = ("slot", "offset", "text")
_SHUFFLE_BUCKET_BITS = 12
_SLOTS_PER_STRETCH = 1 << 16
_LATTICE_CANDIDATES = 64


@dataclass(frozen=True)
class DataMixture:
    """Metadata tables that describe a mixture, without the document text.

    ``documents`` has ``row, doc_id, text_hash, source, size, source_size, target`` for each input
    row. ``pieces`` lists the sampled spans: in ``epoch``, ``words`` words starting at
    ``first_word`` of document ``row, doc_id`` are placed at ``offset`` in the block for ``slot``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with ``taken`` (words sampled, with repeats) and ``first_slot``."""
        aggregations = [
            F.sum("words").alias("taken"),
            F.min("slot").alias("first_slot"),
        ]
        usage_by_row = self.pieces.groupBy("row").agg(*aggregations)
        return self.documents.join(usage_by_row, "row", "left").fillna({"taken": 0})

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with all their columns, in schedule order.

        A row appears once for each epoch that samples at least half of it, at the position of its
        first piece. Rows with the same id, source and text stay adjacent and appear equally often.
        """
        key_columns = ["doc_id", "text_hash"]
        sizes = self.documents.groupBy(*key_columns).agg(F.sum("size").alias("size"))
        usage_by_epoch = (
            self.pieces.join(self.documents.select("row", "text_hash"), "row")
            .groupBy(*key_columns, "epoch")
            .agg(
                F.sum("words").alias("taken"),
                F.min(F.struct("slot", "offset")).alias("place"),
            )
        )
        positions = (
            usage_by_epoch.unionByName(sizes, allowMissingColumns=True)
            .groupBy(*key_columns)
            .agg(
                F.expr(f"slice(sort_array(collect_list(place)), 1, {_TIMES}) AS places")
            )
        )
        keyed_docs = docs.select(
            *_document_key_columns(), F.struct("*").alias("document")
        )
        return (
            keyed_docs.join(
                positions,
                [keyed_docs[name].eqNullSafe(positions[name]) for name in key_columns],
            )
            .select("document", F.explode("places").alias("place"))
            .orderBy("place.slot", "place.offset")
            .select("document.*")
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Build the text blocks from the original input rows: ``slot, source, doc_ids, texts``.

        When ordered by ``slot``, any contiguous range matches the target weights. ``texts`` holds
        the spans of the documents in ``doc_ids`` that fill the block, with whitespace preserved.
        """
        # Use a struct as a null-safe join key: unlike plain columns, null fields compare equal.
        join_key = F.struct("doc_id", "text_hash").alias("identity")
        texts = docs.select(
            F.struct(*_document_key_columns()).alias("identity"), "text"
        )
        spans = F.collect_list(F.struct("slot", "offset", "first_word", "words")).alias(
            "cuts"
        )
        extract_spans_sql = """transform(cuts, cut -> struct(cut.slot, cut.offset,
            array_join(slice(words, cut.first_word + 1, cut.words), '')))"""
        return (
            self.documents.select("row", "source", join_key)
            .join(self.pieces.groupBy("row").agg(spans), "row")
            .join(texts.dropDuplicates(["identity"]), "identity")
            .withColumn("words", F.regexp_extract_all("text", F.lit(_SPACED_WORD), 0))
            # Spark never inlines generator output, so each text is split once, not once per span.
            .withColumn("words", F.explode(F.array("words")))
            .select(
                "source",
                "identity.doc_id",
                F.inline(F.expr(extract_spans_sql)).alias(*_CUT_COLUMNS),
            )
            .groupBy("slot", "source")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("offset", "doc_id", "text"))
                ).alias("parts")
            )
            .selectExpr(
                "slot", "source", "parts.doc_id AS doc_ids", "parts.text AS texts"
            )
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[list[str | None]], Iterable[float]],
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 4096,
    seed: int = 0,
) -> DataMixture:
    """Build a mixture from ``doc_id, text, source`` rows, sized in whitespace-delimited words.

    ``weight_fn`` receives the sources, sorted by code point with null last, and returns their
    weights. A total of ``budget`` times the corpus size is allocated across the sources, each
    capped at ``max_epochs`` epochs. Each source contributes its target rounded to the nearest word,
    and the result is deterministic for a given input.

    A null source is treated as its own source. Null and blank texts have size 0 and are never
    sampled. Every row is a separate document, regardless of its id. Only word counts are kept, so
    texts may be any length. Raises ``BadRequestError`` for more than ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    size = (
        F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    with workspace(spark, "mix") as ws:
        doc_sizes = ws.table(
            docs.select(
                row_id, *_document_key_columns(), F.col("source").cast("string"), size
            )
        )
        plan = _plan_source_quotas(doc_sizes, weight_fn, budget, max_epochs)
        sources = F.broadcast(
            spark.createDataFrame(plan).withColumnRenamed("source", "name")
        )
        documents = ws.result(
            doc_sizes.join(sources, F.expr("source <=> name")).drop("name")
        )
        slots = _build_schedule(spark, -(-plan["quota"].to_numpy() // block_words))
        pieces = _split_into_blocks(documents, block_words, seed).join(
            slots, ["source_number", "block"]
        )
        pieces = ws.result(pieces.drop("source_number", "block"))
    return DataMixture(documents.drop("source_number", "quota"), pieces)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other shares."""
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        shares[i] = min(Fraction(caps[i]), total * weights[i] / remaining_weight)
        total = total - shares[i]
        remaining_weight = remaining_weight - weights[i]
    return shares


def golden_ratio_stride(num_slots: int) -> int:
    """Return a low-discrepancy stride near ``num_slots`` / golden ratio that visits every slot.

    Smaller terms in the continued fraction of ``step / num_slots`` give a more uniform lattice.
    """

    def discrepancy_score(step: int) -> int:
        dividend, score = num_slots, 0
        while step:
            score += (dividend // step) ** 2
            dividend, step = step, dividend % step
        return score

    ideal_step = (isqrt(5 * num_slots**2) - num_slots) // 2
    candidates = range(
        max(ideal_step - _LATTICE_CANDIDATES, 1), ideal_step + _LATTICE_CANDIDATES
    )
    return min(
        (step for step in candidates if gcd(step, num_slots) == 1),
        key=discrepancy_score,
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64("source", "text").alias("text_hash")]


def _plan_source_quotas(
    doc_sizes: DataFrame, weight_fn: Callable, budget: float, max_epochs: int
) -> pa.Table:
    """Return one row per source with its ``target`` word count, also rounded as ``quota``."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = totals.limit(MAX_SOURCES + 1).toArrow().sort_by("source")
    if len(plan) > MAX_SOURCES:
        raise BadRequestError(f"a mix has at most {MAX_SOURCES} sources")
    sizes = plan["source_size"].to_pylist()
    weights = list(weight_fn(plan["source"].to_pylist()))
    if len(weights) != len(sizes) or min([budget, max_epochs, *weights]) < 0:
        raise BadRequestError(
            "each source needs one weight, and no setting may be negative"
        )
    caps = [max_epochs * size for size in sizes]
    targets = allocate_capped_shares(Fraction(budget) * sum(sizes), weights, caps)
    quotas = [floor(target + Fraction(1, 2)) for target in targets]
    return (
        plan.append_column("source_number", pa.array(range(len(plan)), pa.int64()))
        .append_column("target", pa.array(map(float, targets), pa.float64()))
        .append_column("quota", pa.array(quotas, pa.int64()))
    )


def _build_schedule(spark: SparkSession, blocks: np.ndarray) -> DataFrame:
    """Build the ``slot, source_number, block`` schedule from each source's block count."""
    assign = partial(
        _assign_slots,
        bounds=np.cumsum(blocks),
        step=golden_ratio_stride(int(blocks.sum())),
    )
    slots = spark.range(int(blocks.sum())).mapInArrow(
        assign, "slot long, source_number long"
    )
    slots = slots.selectExpr(
        "*", f"slot DIV {_SLOTS_PER_STRETCH} AS stretch", "1L AS size"
    )
    ranked = with_cumulative_size(slots, ["source_number"], ["slot"])
    return ranked.selectExpr("slot", "source_number", "before AS block")


def _assign_slots(batches: Batches, bounds: np.ndarray, step: int) -> Batches:
    for batch in batches:
        # Use Python integers because the product overflows 64 bits with billions of slots.
        points = batch["id"].to_numpy().astype(object) * step % int(bounds[-1])
        sources = np.searchsorted(bounds, points.astype(np.int64), "right")
        yield pa.record_batch({"slot": batch["id"], "source_number": sources})


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs and split the first ``quota`` words into blocks."""
    epochs = (
        documents.filter("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0L, (quota - 1) DIV source_size)) AS epoch")
        .withColumn("draw", F.xxhash64("doc_id", "text_hash", "epoch", F.lit(seed)))
        .withColumn("stretch", F.shiftright("draw", 64 - _SHUFFLE_BUCKET_BITS))
    )
    return (
        with_cumulative_size(epochs, ["source_number", "epoch"], ["draw", "row"])
        .selectExpr("*", "epoch * source_size + before AS start")
        .selectExpr("*", "least(start + size, quota) AS end")
        .filter("start < end")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (end - 1) DIV {block_words})) AS block",
        )
        .selectExpr("*", f"greatest(start, block * {block_words}) AS first")
        .selectExpr(
            *("source_number", "block", "row", "doc_id", "epoch"),
            "first - start AS first_word",
            f"least(end, (block + 1) * {block_words}) - first AS words",
            f"first % {block_words} AS offset",
        )
    )
