"""Pack tokenized documents into training sequences with little padding and few document splits.

Each task tokenizes its own partition and packs it from bounded pools using the minimum bin slack
heuristic, so this pass shuffles neither text nor tokens. It leaves at most one unfinished window
per task. Only those windows are shuffled and repacked in a second pass.
"""

from __future__ import annotations

from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.llm.arrays import Batches, split_batches, to_utf8_bytes
from footfall.llm.bin_slack import PiecePool
from footfall.llm.encoding import WorkerEncoder
from footfall.llm.workspace import workspace

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SCHEMA = f"""sequence_id long, n_tokens long, ids binary,
    pieces array<struct<{", ".join(f"{name}: long" for name in _PIECE_FIELDS)}>>"""
_SHARD_BYTES = 2 << 20
_TOKENS_PER_BATCH = 1 << 19
_TASK_SHIFT = 33


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    If a window's best fill leaves more than ``max_slack`` tokens unused, another piece is split and
    its prefix fills the gap. Setting ``max_slack`` to ``capacity`` never splits a document that
    fits in a window. Each task buffers ``pool_tokens`` tokens at a time; a larger pool uses more
    memory but needs fewer splits.
    """

    capacity: int = 2048
    max_slack: int = 8
    pool_tokens: int = 8 << 20
    pad_id: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.capacity <= self.pool_tokens or self.max_slack < 0:
            raise BadRequestError(
                "a pool must hold a window of some size, with no negative slack"
            )

    def padded_length(self, n_tokens: int) -> int:
        """Return ``capacity``, or ``n_tokens`` if a power of two, which trainers accept as is."""
        return n_tokens if n_tokens.bit_count() == 1 else self.capacity


@dataclass(slots=True)
class _Piece:
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> _Piece:
        ids = self.ids[start * ID_BYTES : end * ID_BYTES]
        return replace(self, start=self.start + start, ids=ids)

    def entry(self, offset: int) -> tuple[int | None, ...]:
        return self.doc_id, self.start, len(self), self.doc_tokens, offset


# A window's pieces, and whether it is still open because the input was exhausted.
_Window = tuple[list[_Piece], bool]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path | str,
    end_id: int,
    windows: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack ``doc_id, text`` rows into ``sequence_id, n_tokens, ids, pieces``.

    Each document is tokenized and terminated with ``end_id``, and every token lands in exactly one
    sequence. ``ids`` holds 4-byte little-endian token ids, padded after the first ``n_tokens``.
    Each entry in ``pieces`` covers ``length`` tokens of a document with ``doc_tokens`` tokens,
    beginning at ``start`` in the document and at ``offset`` in the sequence. Sequence ids are
    unique but not consecutive. The output is deterministic for a given partitioning.

    A null text is treated as empty and yields only the end id. Every row is a separate document,
    regardless of its id. A text longer than a window is split into full windows and a remainder;
    its token ids must fit in task memory.
    """
    spark = docs.sparkSession
    encoder = WorkerEncoder(spark, Path(tokenizer_file).read_text("utf-8"))
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    pack = partial(_pack_texts, encoder=encoder, end_id=end_id, windows=windows)
    with workspace(spark, "packing") as ws:
        packed = ws.result(texts.mapInArrow(pack, f"{_SCHEMA}, is_open boolean"))
        open_windows = packed.filter("is_open")
        num_partitions = (
            open_windows.count() * windows.capacity // windows.pool_tokens + 1
        )
        repacked = ws.result(
            explode_pieces(open_windows)
            .repartition(num_partitions, "sequence_id")
            .sortWithinPartitions("sequence_id", "offset")
            .select("doc_id", "start", "doc_tokens", "ids")
            .mapInArrow(partial(_repack_leftovers, windows=windows), packed.schema)
        )
    return packed.filter("NOT is_open").union(repacked).drop("is_open")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece: ``sequence_id, doc_id, start, length, doc_tokens, offset, ids``."""
    piece_ids_expr = (
        f"substring(ids, int({ID_BYTES} * offset + 1), int({ID_BYTES} * length)) AS ids"
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    return pieces.selectExpr("sequence_id", *_PIECE_FIELDS, piece_ids_expr)


def _pack_texts(
    batches: Batches, encoder: WorkerEncoder, end_id: int, windows: PackingConfig
) -> Batches:
    def iter_pieces() -> Iterator[_Piece]:
        for shard in split_batches(batches, "data", _SHARD_BYTES):
            ids, offsets = encoder.encode(shard["data"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            bounds = pairwise((offsets + np.arange(len(offsets))).tolist())
            for doc_id, (doc_start, doc_end) in zip(
                shard["doc_id"].to_pylist(), bounds
            ):
                for piece_start in range(doc_start, doc_end, windows.capacity):
                    piece_ids = ids[
                        piece_start : min(piece_start + windows.capacity, doc_end)
                    ].tobytes()
                    yield _Piece(
                        doc_id, piece_start - doc_start, doc_end - doc_start, piece_ids
                    )

    return _build_sequence_batches(iter_pieces(), windows, first_id=0)


def _repack_leftovers(batches: Batches, windows: PackingConfig) -> Batches:
    pieces = (_Piece(**row) for batch in batches for row in batch.to_pylist())
    return _build_sequence_batches(pieces, windows, first_id=1 << _TASK_SHIFT - 1)


def _fill_windows(
    pieces: Iterable[_Piece], windows: PackingConfig
) -> Iterator[_Window]:
    pool, buffered_tokens = PiecePool(), 0
    for piece in pieces:
        pool.add(piece)
        buffered_tokens += len(piece)
        if buffered_tokens >= windows.pool_tokens:
            leftovers = yield from _drain_pool(pool, windows)
            pool, buffered_tokens = PiecePool(leftovers), 0
    if leftovers := (yield from _drain_pool(pool, windows)):
        yield leftovers, True


def _drain_pool(
    pool: PiecePool[_Piece], windows: PackingConfig
) -> Generator[_Window, None, list[_Piece]]:
    """Yield the pool's closed windows, and return the pieces of the final, open window."""
    for fill in pool.take_exact_fills(windows.capacity):
        yield fill, False
    while (fill := pool.take_closest_fill(windows.capacity)) and pool:
        # Every remaining piece is longer than the slack; otherwise it would be in the fill.
        if (slack := windows.capacity - sum(map(len, fill))) > windows.max_slack:
            piece = pool.take_longest()
            fill.append(piece.part(0, slack))
            pool.add(piece.part(slack, len(piece)))
        yield fill, False
    return fill


def _build_sequence_batches(
    pieces: Iterable[_Piece], windows: PackingConfig, first_id: int
) -> Batches:
    first_id += TaskContext.get().partitionId() << _TASK_SHIFT
    pad_bytes = windows.pad_id.to_bytes(ID_BYTES, "little")
    entry_type = pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))
    for batch in batched(
        _fill_windows(pieces, windows), _TOKENS_PER_BATCH // windows.capacity + 1
    ):
        sizes, ids, entries = [], [], []
        for fill, _ in batch:
            *offsets, size = accumulate(map(len, fill), initial=0)
            sizes.append(size)
            padding = pad_bytes * (windows.padded_length(size) - size)
            ids.append(b"".join(piece.ids for piece in fill) + padding)
            entries.append(list(map(_Piece.entry, fill, offsets)))
        yield pa.record_batch(
            {
                "sequence_id": first_id + np.arange(len(batch)),
                "n_tokens": sizes,
                "ids": pa.array(ids, pa.binary()),
                "pieces": pa.array(entries, entry_type),
                "is_open": [is_open for _, is_open in batch],
            }
        )
        first_id += len(batch)
