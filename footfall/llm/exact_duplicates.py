"""Exact duplicate detection using content-defined chunking.

Each text is split at boundaries chosen by a sliding-window hash and represented by its recipe, the
ordered list of its chunk IDs. Chunks are shuffled once to verify that there are no ID collisions.
After that only recipes are shuffled, which are about 1% of the size of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.errors import BadRequestError
from footfall.llm.arrays import (
    Batches,
    flatten_bytes,
    is_whitespace,
    split_batches,
    to_utf8_bytes,
)
from footfall.llm.workspace import workspace
from footfall.operators.skew import with_group_totals

MIN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 16384

_WINDOW_BYTES = 8
_BOUNDARY_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
# On average, 1 in 2,048 windows hashes below this threshold.
_BOUNDARY_HASH_THRESHOLD = np.uint64(1 << 53)
_SHARD_BYTES = 1 << 20
_MAX_SEED_ATTEMPTS = 16


def group_exact_duplicates(docs: DataFrame, id_bytes: int = 16) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each ``doc_id, text`` row.

    Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space;
    ``text_sha256`` is the digest of the normalized text. Null text is treated as empty. In each
    group, the row with the lowest ID is marked ``kept``. Repeated rows are counted separately and
    get the same result. A row with a null ID is kept only if all IDs in its group are null. Long
    texts are shuffled as chunks, so they only need to fit in the memory of the chunking task.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    with workspace(docs.sparkSession, "exact-duplicates") as ws:
        for seed in range(_MAX_SEED_ATTEMPTS):
            id_scheme = _ChunkIdScheme(seed, id_bytes)
            if ws.table(_find_id_collisions(texts, id_scheme)).isEmpty():
                break
        else:
            raise BadRequestError(
                f"identifiers of {id_bytes} bytes are too short for this corpus"
            )
        schema = "doc_id long, recipe binary, text_sha256 string"
        recipes = ws.result(texts.mapInArrow(id_scheme.recipes, schema))
    aggregates = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    return with_group_totals(recipes, ["recipe"], aggregates, ["doc_id"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def chunk_by_content(texts: pa.Array) -> Iterator[list[bytes]]:
    """Normalize whitespace and yield the content-defined chunks of each text."""
    data, offsets = _normalize_whitespace(*flatten_bytes(texts))
    content = data.tobytes()
    windows = np.ndarray(
        max(len(data) - _WINDOW_BYTES + 1, 0), "<u8", content, strides=1
    )
    candidates = (
        np.flatnonzero(windows * _BOUNDARY_HASH_MULTIPLIER < _BOUNDARY_HASH_THRESHOLD)
        + _WINDOW_BYTES
    )
    candidates_by_text = np.split(
        candidates, np.searchsorted(candidates, offsets[1:-1])
    )
    for (start, end), text_candidates in zip(
        pairwise(offsets.tolist()), candidates_by_text
    ):
        yield [
            content[a:b]
            for a, b in pairwise(
                _enforce_chunk_limits(start, text_candidates.tolist(), end)
            )
        ]


@dataclass(frozen=True)
class _ChunkIdScheme:
    """Assigns chunk IDs using a seeded hash truncated to ``id_bytes``."""

    seed: int
    id_bytes: int

    def identifier(self, chunk: bytes) -> bytes:
        return xxh3_128_digest(chunk, self.seed)[: self.id_bytes]

    def chunks(self, batches: Batches) -> Batches:
        for shard in split_batches(batches, "data", _SHARD_BYTES):
            chunks = [
                chunk for text in chunk_by_content(shard["data"]) for chunk in text
            ]
            chunk_ids = pa.array(map(self.identifier, chunks), pa.binary())
            yield pa.record_batch(
                {"chunk_id": chunk_ids, "chunk": pa.array(chunks, pa.binary())}
            )

    def recipes(self, batches: Batches) -> Batches:
        for shard in split_batches(batches, "data", _SHARD_BYTES):
            texts = list(chunk_by_content(shard["data"]))
            yield pa.record_batch(
                {
                    "doc_id": shard["doc_id"],
                    "recipe": [
                        b"".join(map(self.identifier, chunks)) for chunks in texts
                    ],
                    "text_sha256": [
                        sha256(b"".join(chunks)).hexdigest() for chunks in texts
                    ],
                }
            )


def _find_id_collisions(texts: DataFrame, id_scheme: _ChunkIdScheme) -> DataFrame:
    """Return IDs shared by different chunks. Chunks are deduplicated before the shuffle."""
    chunks = texts.mapInArrow(id_scheme.chunks, "chunk_id binary, chunk binary")
    return chunks.distinct().groupBy("chunk_id").count().filter("count > 1")


def _normalize_whitespace(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_space = is_whitespace(data)
    is_redundant = np.zeros(len(data) + 1, bool)
    is_redundant[1:-1] = is_space[1:] & is_space[:-1]
    is_redundant[offsets] = False
    drop_indices = np.flatnonzero(is_redundant)
    normalized = np.maximum(data, is_space * np.uint8(0x20))
    return np.delete(normalized, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


def _enforce_chunk_limits(start: int, candidates: list[int], end: int) -> list[int]:
    """Return chunk boundaries, skipping candidates or adding splits to meet the size limits."""
    boundaries = [start]
    for candidate in [*candidates, end]:
        boundaries.extend(
            range(boundaries[-1] + MAX_CHUNK_BYTES, candidate, MAX_CHUNK_BYTES)
        )
        if candidate - boundaries[-1] >= (MIN_CHUNK_BYTES if candidate < end else 1):
            boundaries.append(candidate)
    return boundaries
