"""Product quantization of vectors to one byte per subvector, in exact integer arithmetic.

Nearest centroids are found by equal-average search (Guan and Kamel, 1992). The squared distance
between two subvectors is at least the squared difference of their component sums, divided by their
dimension. Centroids are tried in order of that lower bound until it exceeds the best distance.

A training pass shuffles only each task's partial sums per centroid, and only the codebooks are
collected. Integer sums are exact, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.llm.arrays import Batches, to_binary_array, flatten_bytes

MAX_ENTRIES = 256

_TOTALS_SCHEMA = "cell long, total long, parts long"
_MAX_DISTANCE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids, as ``entries[subvector, centroid, component]`` in units of ``1/scale``."""

    entries: np.ndarray
    scale: int

    @classmethod
    def from_table(cls, table: DataFrame) -> Codebooks:
        """Deserialize codebooks from a DataFrame produced by ``as_table``."""
        rows = table.select("scale", "shape", "entries").take(2)
        if len(rows) != 1:
            raise BadRequestError("a table of codebooks has exactly one row")
        scale, shape, entries = rows[0]
        return cls(np.array(entries, np.int64).reshape(shape), scale)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to one row. Store it with the codes, which cannot be decoded without it."""
        row = {
            "scale": self.scale,
            "shape": self.entries.shape,
            "entries": self.entries.ravel(),
        }
        return spark.createDataFrame(pa.Table.from_pylist([row]))

    def decode(self, codes: bytes | np.ndarray) -> np.ndarray:
        """Reconstruct the vector for a code. Concatenated codes give concatenated vectors."""
        parts = len(self.entries)
        indexes = np.frombuffer(codes, np.uint8).reshape(-1, parts)
        return self.entries[np.arange(parts), indexes].ravel() / self.scale


def train_codebooks(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    passes: int = 2,
    scale: int = 256,
) -> Codebooks:
    """Train a k-means codebook for each of ``parts`` equal subvectors of ``vec_id, embedding``.

    All rows are used, and each component ``x`` is quantized to ``floor(scale * x)``. The vectors
    with the smallest ids are the initial centroids; null ids sort last, and ties are broken by
    embedding. Each pass moves every centroid to the floored mean of its assigned subvectors. A
    centroid with no assignments is unchanged. Duplicate rows are not removed.

    Vectors that are null or empty, or contain a null or non-finite component, are skipped. With
    fewer vectors than ``entries``, each codebook has one centroid per vector, so empty input gives
    empty codebooks. Raises ``BadRequestError`` if the valid vectors differ in length, cannot be
    split evenly, or are large enough for distances to overflow 64 bits.
    """
    if not 0 < entries <= MAX_ENTRIES or min(parts, scale) < 1:
        raise BadRequestError(
            f"a code needs parts, a scale and from 1 to {MAX_ENTRIES} entries"
        )
    valid_df = _filter_valid_vectors(vectors).select("vec_id", "embedding")
    if not (dimension := _validate_dimension(valid_df, parts, scale)):
        return Codebooks(np.empty((parts, 0, 0), np.int64), scale)
    seed_rows = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    seeds = _split_subvectors(
        seed_rows["embedding"].combine_chunks(), (parts, dimension // parts), scale
    )
    books = Codebooks(seeds, scale)
    for _ in range(passes):
        books = _update_centroids(valid_df.select("embedding"), books)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks, *carried: str) -> DataFrame:
    """Encode vectors as ``vec_id, code, error``, passing through the ``carried`` columns.

    ``code`` has one byte per subvector: the index of the nearest centroid, the lowest on a tie.
    ``error`` is the sum of squared distances to those centroids. Invalid vectors are skipped as in
    training, and the rest must have the same dimension as the training vectors.
    """
    valid_df = _filter_valid_vectors(vectors).select(
        F.struct("vec_id", *carried).alias("row"), "embedding"
    )
    schema = valid_df.select("row").schema.add("code", "binary").add("error", "long")
    encoded_df = valid_df.mapInArrow(partial(_encode, books=books), schema)
    passthrough_cols = (encoded_df["row"][name].alias(name) for name in carried)
    return encoded_df.select("row.vec_id", "code", "error", *passthrough_cols)


def decode_vectors(encoded_df: DataFrame, books: Codebooks) -> DataFrame:
    """Reconstruct ``vec_id, embedding`` from each ``vec_id, code`` row.

    A null code gives a null vector. A code that is invalid for these codebooks raises an error.
    """
    codes_df = encoded_df.select("vec_id", "code")
    schema = codes_df.select(
        "vec_id", F.lit(None).cast("array<double>").alias("embedding")
    ).schema
    return codes_df.mapInArrow(partial(_decode, books=books), schema)


def find_nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of the nearest centroid and its squared distance for each row of ``parts``.

    All rows scan outward through the sorted centroids together, alternating down and up. A
    direction is pruned for a row only when the lower bound strictly exceeds its best distance,
    because a centroid exactly at the bound may still win the tie with a lower index.
    """
    order = np.argsort(entries.sum(axis=1))
    entries, sub_dim = entries[order], parts.shape[1]
    centroid_sums = entries.sum(axis=1)
    row_sums = parts.sum(axis=1)
    nearest = np.zeros(len(parts), np.int64)
    best_distances = np.full(len(parts), _MAX_DISTANCE // sub_dim)
    all_rows = np.arange(len(parts))
    insert_positions = np.searchsorted(centroid_sums, row_sums)
    scans = deque(
        [
            (all_rows, insert_positions - 1, -1, -1),
            (all_rows, insert_positions, 1, len(order)),
        ]
    )
    while scans:
        rows, positions, step, stop = scans.popleft()
        sum_diffs = row_sums[rows] - centroid_sums.take(positions, mode="clip")
        active = np.flatnonzero(
            (positions != stop)
            & (sum_diffs * sum_diffs <= sub_dim * best_distances[rows])
        )
        if len(active):
            rows, positions = rows[active], positions[active]
            scans.append((rows, positions + step, step, stop))
            residuals = parts.take(rows, axis=0) - entries.take(positions, axis=0)
            distances = np.einsum("ij,ij->i", residuals, residuals)
            within_best = np.flatnonzero(distances <= best_distances[rows])
            rows = rows[within_best]
            candidates = order[positions[within_best]]
            distances = distances[within_best]
            is_better = (distances < best_distances[rows]) | (
                candidates < nearest[rows]
            )
            nearest[rows[is_better]], best_distances[rows] = (
                candidates[is_better],
                distances,
            )
    return nearest, best_distances


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Unlike higher-order functions, these support codegen. NaN sorts above infinity, array_max is
    # null for an empty array, and array_contains is null if there is a null element and no match.
    is_bounded = F.array_max("embedding") < inf
    return vectors.filter(
        is_bounded & ~F.array_contains("embedding", F.lit(-inf).cast("float"))
    )


def _validate_dimension(valid_df: DataFrame, parts: int, scale: int) -> int | None:
    min_dim, max_dim, max_abs = valid_df.selectExpr(
        "min(size(embedding))",
        "max(size(embedding))",
        "max(greatest(double(array_max(embedding)), -double(array_min(embedding))))",
    ).first()
    if max_dim and (min_dim != max_dim or max_dim % parts):
        raise BadRequestError(
            f"vectors of {min_dim} to {max_dim} make no {parts} equal parts"
        )
    if max_dim and 2 * max_dim * (scale * max_abs + 1) > isqrt(_MAX_DISTANCE):
        raise BadRequestError(
            f"a component of {max_abs} is too large for a scale of {scale}"
        )
    return max_dim


def _update_centroids(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Run one k-means iteration, collecting at most one row per centroid component."""
    totals = (
        vectors.mapInArrow(partial(_compute_partial_sums, books=books), _TOTALS_SCHEMA)
        .groupBy("cell")
        .agg(
            F.expr("sum(cast(total AS decimal(28))) AS total"),
            F.sum("parts").alias("parts"),
        )
    )
    means = totals.selectExpr(
        "cell", "(total - pmod(total, parts)) DIV parts AS mean"
    ).toArrow()
    entries = books.entries.copy()
    entries.put(means["cell"].to_numpy(), means["mean"].to_numpy())
    return Codebooks(entries, books.scale)


def _compute_partial_sums(batches: Batches, books: Codebooks) -> Batches:
    totals, counts = np.zeros((2, *books.entries.shape), np.int64)
    for batch in batches:
        for subspace, (subvectors, nearest, _) in enumerate(
            _iter_assignments(batch, books)
        ):
            np.add.at(totals[subspace], nearest, subvectors)
            counts[subspace] += np.bincount(nearest, minlength=counts.shape[1])[:, None]
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells, "total": totals.take(cells), "parts": counts.take(cells)}
    )


def _encode(batches: Batches, books: Codebooks) -> Batches:
    for batch in batches:
        _, nearest, distances = zip(*_iter_assignments(batch, books))
        codes = np.column_stack(nearest).astype(np.uint8).ravel()
        codes = to_binary_array(codes, len(nearest) * np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"row": batch["row"], "code": codes, "error": sum(distances)}
        )


def _decode(batches: Batches, books: Codebooks) -> Batches:
    parts, entries, sub_dim = books.entries.shape
    for batch in batches:
        codes, offsets = flatten_bytes(batch["code"].fill_null(b""))
        is_null = batch["code"].is_null()
        if (np.diff(offsets) != np.where(is_null, 0, parts)).any() or (
            codes >= entries
        ).any():
            raise ValueError(f"a code is {parts} bytes, each below {entries}")
        vectors = pa.ListArray.from_arrays(
            offsets * sub_dim, books.decode(codes), mask=is_null
        )
        yield pa.record_batch({"vec_id": batch["vec_id"], "embedding": vectors})


def _iter_assignments(
    batch: pa.RecordBatch, books: Codebooks
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the subvectors, nearest centroid indexes and squared distances for each codebook."""
    all_subvectors = _split_subvectors(
        batch["embedding"], books.entries.shape[::2], books.scale
    )
    for subvectors, centroids in zip(all_subvectors, books.entries):
        yield subvectors, *find_nearest_entries(subvectors, centroids)


def _split_subvectors(
    vectors: pa.Array, shape: tuple[int, int], scale: int
) -> np.ndarray:
    """Quantize vectors to an integer array indexed by subvector, row and component."""
    if (vectors.value_lengths().to_numpy() != shape[0] * shape[1]).any():
        raise ValueError(
            f"the codebooks are for vectors of {shape[0] * shape[1]} components"
        )
    quantized = np.floor(
        scale * vectors.flatten().to_numpy().astype(np.float64)
    ).astype(np.int64)
    return np.ascontiguousarray(quantized.reshape(len(vectors), *shape).swapaxes(0, 1))
