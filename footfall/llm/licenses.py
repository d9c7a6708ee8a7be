"""License notice detection using only native Spark expressions.

Documents and templates are split into overlapping windows of two-word shingles. Templates that
share a MinHash band with a window become candidates, and each is verified by exact containment: the
fraction of its shingles found in the document at that position. Only candidate excerpts are
shuffled, never the full documents.

Windows hold four shingles and have a stride of two words, so any six consecutive words from a
template contain an identical window and are guaranteed to collide. A three-word template still
covers half a window, and collides with probability 1 - (1 - 0.5 ** 2) ** 32, or 99.99%.

A license body is indexed only at up to 48 evenly spaced *anchors* and in a single band, where an
unmodified window is guaranteed to collide. If one word in nine is changed at random, leaving less
than 80% of the shingles, the probability of missing every anchor is below one in a billion. The
index size therefore scales with the number of templates rather than their length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.functions.records import evaluate_once
from footfall.llm.license_notices import NOTICES
from footfall.runtime.scratch import materialize

WINDOW_SHINGLES = 4
STRIDE = 2
BANDS = 32
HASHES_PER_BAND = 2
MIN_TEMPLATE_WORDS = 3
# Templates at least this long are license bodies, where copyright holders insert their own names.
MIN_BODY_WORDS = 100
MAX_ANCHORS = 48

_INDEX_ROW_BYTES = 96
_VALUE_BYTES = 16
_SHINGLE_COLUMNS = [f"shingle_{i}" for i in range(WINDOW_SHINGLES)]
_LOW_32_BITS = 0xFFFFFFFF


def collision_probability(similarity: float) -> float:
    """Return the probability that two windows with this Jaccard similarity share a band."""
    return 1 - (1 - similarity**HASHES_PER_BAND) ** BANDS


def find_notices(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    min_containment: float = 0.8,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Return ``doc_id, license, first_word, containment`` for each notice in ``doc_id, text`` rows.

    ``templates`` maps each license to its notice texts. Words are case-insensitive runs of letters
    and digits, and ``first_word`` is zero-based. When several templates match at the same position,
    license bodies rank first, by matched minus missing shingles. Remaining ties are broken by
    highest containment, then longest template, then license name. Licenses that are only mentioned
    within a body are therefore not reported.

    If the estimated size of the templates and their index exceeds ``bytes_per_pass``, they are
    broadcast in chunks, with one pass over the documents per chunk.

    Null and empty texts produce no notices. Rows with the same id, including a null id, are treated
    as one document. The words of a single text must fit in a task's memory.
    """
    variants = [(name, text) for name, texts in templates.items() for text in texts]
    word_counts = [len(re.findall(r"[^\W_]+", text)) for _, text in variants]
    if min(word_counts, default=0) < MIN_TEMPLATE_WORDS:
        raise BadRequestError(
            f"templates of at least {MIN_TEMPLATE_WORDS} words are needed"
        )
    windows = _build_window_bands(
        docs.select("doc_id", _words(F.col("text")).alias("words")), STRIDE
    )
    chunks = _split_catalog(
        _build_template_catalog(docs.sparkSession, variants), bytes_per_pass
    )
    matches = reduce(
        DataFrame.union,
        (_score_candidates(windows, chunk, min_containment) for chunk in chunks),
    )
    return _deduplicate_matches(_select_best_body_matches(matches), min_containment)


def aggregate_licenses_by_document(docs: DataFrame, **options: object) -> DataFrame:
    """Aggregate ``find_notices`` into sorted ``licenses`` and ``n_notices`` for each ``doc_id``."""
    notices = find_notices(docs, **options).select("doc_id", "license")
    return (
        notices.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.count("license").alias("n_notices"),
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    leading_words = F.slice(words, 1, F.size(words) - 1)
    return F.transform(
        leading_words, lambda word, i: F.concat_ws(" ", word, words[i + 1])
    )


def _build_window_bands(df: DataFrame, stride: int) -> DataFrame:
    """Explode ``words`` to one row per window and band, with its start and shingle hashes.

    The start position is in ``place``. A short final window is padded by repeating the last
    shingle. This all runs as generated code that streams into the join, so the rows are never
    materialized.
    """
    words = F.col("words")
    last_shingle = F.size("words") - 2
    last_start = F.greatest(last_shingle - WINDOW_SHINGLES + stride, F.lit(0))
    window_starts = F.when(
        last_shingle >= 0, F.sequence(F.lit(0), last_start, F.lit(stride))
    )

    def hash_shingle(offset: int) -> Column:
        position = F.least(F.col("place") + offset, last_shingle)
        return F.xxhash64(words[position], words[position + 1]).bitwiseAND(_LOW_32_BITS)

    def minhash(multiplier: Column) -> Column:
        return F.least(
            *(
                (F.col(name) * multiplier).bitwiseAND(_LOW_32_BITS)
                for name in _SHINGLE_COLUMNS
            )
        )

    rng = Random(0)
    multipliers = [
        F.lit([rng.getrandbits(31) | 1 for _ in range(BANDS)])[F.col("band_number")]
        for _ in range(HASHES_PER_BAND)
    ]
    return (
        df.withColumn("place", F.explode(window_starts))
        .withColumns(
            {name: hash_shingle(offset) for offset, name in enumerate(_SHINGLE_COLUMNS)}
        )
        .withColumn("band_number", F.explode(F.lit(list(range(BANDS)))))
        .withColumn("band", F.xxhash64("band_number", *map(minhash, multipliers)))
    )


def _build_template_catalog(
    spark: SparkSession, variants: list[tuple[str, str]]
) -> DataFrame:
    """Build one row per ``template`` id: ``license``, ``words``, distinct shingles (``wanted``)."""
    rows = [
        F.struct(F.lit(n), F.lit(name), F.lit(text))
        for n, (name, text) in enumerate(variants)
    ]
    columns = F.inline(F.array(*rows)).alias("template", "license", "words")
    tokenized = (
        spark.range(1).select(columns).withColumn("words", _words(F.col("words")))
    )
    shingles = F.array_distinct(_build_shingles(F.col("words")))
    return materialize(tokenized.withColumn("wanted", shingles), "license-templates")


def _build_lsh_index(catalog: DataFrame) -> DataFrame:
    """Index the template windows by LSH band, using fixed-size rows."""
    is_anchor = F.col("place") % F.ceil(F.size("words") / MAX_ANCHORS) < STRIDE
    return (
        _build_window_bands(catalog, 1)
        .filter(
            (F.size("words") < MIN_BODY_WORDS)
            | (is_anchor & (F.col("band_number") == 0))
        )
        .select(
            "band",
            "template",
            F.size("words").alias("length"),
            F.col("place").alias("offset"),
            F.array(*_SHINGLE_COLUMNS).alias("template_window"),
        )
    )


def _split_catalog(catalog: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the catalog into chunks of consecutive templates.

    Each chunk, including its index, exceeds ``max_bytes`` by at most one template.
    """
    index_sizes = _build_lsh_index(catalog).selectExpr(
        "template", f"{_INDEX_ROW_BYTES} AS size"
    )
    values_sql = "concat(words, wanted)"
    size_sql = f"octet_length(array_join({values_sql}, '')) + {_VALUE_BYTES} * size({values_sql})"
    sizes = (
        index_sizes.union(catalog.selectExpr("template", size_sql))
        .groupBy("template")
        .sum("size")
    )
    chunks, cumulative_bytes = defaultdict(list), 0
    for template_id, size in sorted(sizes.collect()):
        chunks[cumulative_bytes // max_bytes].append(template_id)
        cumulative_bytes += size
    return [
        catalog.filter(F.col("template").between(ids[0], ids[-1]))
        for ids in chunks.values()
    ]


def _find_candidates(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Extract the excerpt aligned with the template at each collision, padded for insertions.

    A single shared shingle, such as "of the", is too weak to count as a collision. License bodies
    have enough anchors to require a full window match.
    """
    positions = [
        F.array_position("template_window", F.col(name)) for name in _SHINGLE_COLUMNS
    ]
    num_shared = sum((position > 0).cast("int") for position in positions)
    shifts = (
        F.when(position > 0, i + 1 - position) for i, position in enumerate(positions)
    )
    first_word = (F.col("place") - F.col("offset") + F.coalesce(*shifts)).cast("int")
    padding = F.expr("int(length / 4)")
    start = F.greatest(first_word - padding, F.lit(0))
    end = first_word + F.col("length") + padding
    excerpt = F.slice("words", start + 1, end - start)
    return (
        windows.join(F.broadcast(index), "band")
        .filter(
            num_shared
            >= F.when(F.col("length") >= MIN_BODY_WORDS, WINDOW_SHINGLES).otherwise(2)
        )
        .withColumns({"first_word": first_word, "excerpt": excerpt})
        .select("doc_id", "template", "length", "first_word", "excerpt")
    )


def _score_candidates(
    windows: DataFrame, catalog: DataFrame, min_containment: float
) -> DataFrame:
    """Compute each candidate's exact ``containment``, joining the full template only at this step.

    License bodies below ``min_containment`` are dropped. The others get a ``surplus`` (matched
    minus missing shingles) and an ``in_place`` score for how well their leading words align.
    """
    is_body = F.col("length") >= MIN_BODY_WORDS
    num_shingles = F.size("wanted")
    num_matched = F.size(F.array_intersect("wanted", _build_shingles(F.col("excerpt"))))
    start = F.expr("least(first_word, int(length / 4))")

    def score_word(word: Column, position: Column) -> Column:
        return F.when(
            F.get("excerpt", start + position) == word, 1 / (position + 1)
        ).otherwise(0.0)

    alignment_score = F.aggregate(
        F.transform("words", score_word), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        _find_candidates(windows, _build_lsh_index(catalog))
        .distinct()
        .join(F.broadcast(catalog), "template")
        .select("*", evaluate_once(found=num_matched))
        .withColumn("containment", F.col("found") / num_shingles)
        .filter(~is_body | (F.col("containment") >= min_containment))
        .withColumn("surplus", F.when(is_body, 2 * F.col("found") - num_shingles))
        .withColumn("in_place", F.when(is_body, alignment_score))
        .drop("excerpt", "words", "wanted", "found")
    )


def _select_best_body_matches(matches: DataFrame) -> DataFrame:
    """Drop misaligned matches and lower-scoring variants of a body, which mask adjacent notices.

    A license body with a repeated phrase matches at several offsets. The correct one aligns the
    leading words, regardless of later insertions. Variants are bodies that mostly overlap.
    """
    is_body = F.col("surplus").isNotNull()
    start_in_quarters = 4 * F.col("first_word").cast("long") / F.col("length")
    nearby_window = (
        Window.partitionBy("doc_id", "template")
        .orderBy(start_in_quarters)
        .rangeBetween(-3, 3)
    )
    position_window = Window.partitionBy("doc_id").orderBy(
        "first_word", F.desc("length"), "template"
    )
    return (
        matches.repartition("doc_id")
        .withColumn("best", F.max("in_place").over(nearby_window))
        .filter(~is_body | (F.col("in_place") == F.col("best")))
        .withColumn(
            "begins",
            F.when(
                is_body & _is_distinct_match(is_body, position_window),
                F.col("first_word"),
            ),
        )
        .withColumn("body", F.max("begins").over(position_window))
        .withColumn("best", F.max("surplus").over(Window.partitionBy("doc_id", "body")))
        .filter(~is_body | (F.col("surplus") == F.col("best")))
    )


def _is_distinct_match(is_eligible: Column, position_window: WindowSpec) -> Column:
    """Return whether a match's midpoint is past the end of all preceding eligible matches."""
    preceding_rows = position_window.rowsBetween(Window.unboundedPreceding, -1)
    max_end = F.max(F.when(is_eligible, F.expr("first_word + length"))).over(
        preceding_rows
    )
    return F.coalesce(F.expr("first_word + length / 2") > max_end, F.lit(True))


def _deduplicate_matches(matches: DataFrame, min_containment: float) -> DataFrame:
    """Keep the best match per notice, grouping each match with any that covers its midpoint."""
    length = F.col("length")
    is_valid = F.col("containment") >= min_containment
    position_window = Window.partitionBy("doc_id").orderBy(
        "first_word", length.desc(), "license"
    )
    rank_window = Window.partitionBy("doc_id", "notice").orderBy(
        F.desc("surplus"), F.desc("containment"), length.desc(), "license", "first_word"
    )
    return (
        matches.withColumn(
            "begins",
            F.when(_is_distinct_match(is_valid, position_window), F.col("first_word")),
        )
        .filter(is_valid)
        .withColumn("notice", F.max("begins").over(position_window))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter("rank = 1")
        .selectExpr(
            "doc_id", "license", "greatest(first_word, 0) AS first_word", "containment"
        )
    )
