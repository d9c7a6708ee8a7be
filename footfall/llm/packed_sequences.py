"""Build training inputs and packing statistics from the output of ``pack_documents``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.arrays import Batches, flatten_bytes, ranges, split_batches
from footfall.llm.packing import ID_BYTES

_INPUT_COLUMNS = ("input_ids", "segment_ids", "position_ids")
_SCHEMA = ", ".join(
    ["sequence_id long", *(f"{name} array<int>" for name in _INPUT_COLUMNS)]
)
_SHARD_BYTES = 2 << 20


def build_training_inputs(sequences: DataFrame) -> DataFrame:
    """Return ``sequence_id, input_ids, segment_ids, position_ids``, with padded-length arrays.

    Segment ids number a sequence's pieces from 1, and position ids restart at 0 for each piece, so
    a model that attends only within a segment treats each piece independently. Both are 0 for
    padding. Produces one output row per input row, without a shuffle.
    """
    return sequences.select("sequence_id", "ids", "pieces").mapInArrow(
        _expand_sequences, _SCHEMA
    )


def summarize_packing(sequences: DataFrame) -> DataFrame:
    """Return one row of totals: ``sequences, tokens, padding, documents, cut_documents, pieces``.

    All totals are 0 for empty input.
    """
    metrics = {
        "sequences": "1",
        "tokens": "n_tokens",
        "padding": f"length(ids) DIV {ID_BYTES} - n_tokens",
        "documents": "size(filter(pieces, p -> p.start = 0))",
        "cut_documents": "size(filter(pieces, p -> p.start = 0 AND p.length < p.doc_tokens))",
        "pieces": "size(pieces)",
    }
    return sequences.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {name}" for name, expr in metrics.items())
    )


def _expand_sequences(batches: Batches) -> Batches:
    for shard in split_batches(batches, "ids", _SHARD_BYTES):
        data, byte_offsets = flatten_bytes(shard["ids"])
        ids, offsets = data.view("<i4"), byte_offsets // ID_BYTES
        pieces = shard["pieces"].flatten()
        piece_counts = shard["pieces"].value_lengths().to_numpy()
        lengths = pieces.field("length").to_numpy()
        starts = (
            np.repeat(offsets[:-1], piece_counts) + pieces.field("offset").to_numpy()
        )

        segments, positions = np.zeros((2, len(ids)), np.int32)
        token_indices = ranges(starts, lengths)
        segments[token_indices] = np.repeat(
            ranges(np.ones_like(piece_counts), piece_counts), lengths
        )
        positions[token_indices] = token_indices - np.repeat(starts, lengths)
        arrays = (
            pa.ListArray.from_arrays(offsets, values)
            for values in (ids, segments, positions)
        )
        yield pa.record_batch(
            {"sequence_id": shard["sequence_id"], **dict(zip(_INPUT_COLUMNS, arrays))}
        )
