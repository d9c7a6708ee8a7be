"""Token ids as Arrow IPC files of fixed-length sequences that a trainer can memory-map.

The documents' token ids are concatenated and split into sequences, and only the last sequence of a
file is padded. Each row of a file is one sequence:

``input_ids``        fixed-size list of 16-bit ids, or 32-bit ones for a larger vocabulary
``attention_mask``   fixed-size list that is false on padding
``document_starts``  fixed-size list that is true on the first token of a document
``doc_ids``          the documents that start in the sequence

Each file holds uncompressed record batches and a footer that indexes them. Every task attempt
writes to a unique file name, and the manifest lists only the attempts that Spark committed, so
failed or retried tasks do not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from footfall.errors import BadRequestError
from footfall.llm.arrays import Batches, to_binary_array, split_batches, to_utf8_bytes
from footfall.llm.encoding import WorkerEncoder
from footfall.llm.segments import (
    segment_by_input_split,
    segment_by_id_range,
    iter_segments,
)
from footfall.llm.workspace import get_shuffle_partitions, workspace
from footfall.runtime.location import Location
from footfall.runtime.task_files import resolve_file_system

_MANIFEST = "manifest"
_FILE_SCHEMA = "name string, n_tokens long, n_sequences long"
_SEQUENCES_PER_BATCH = 256
_SHARD_BYTES = 2 << 20


@dataclass(frozen=True)
class _TokenFileLayout:
    sequence_length: int
    end_id: int
    id_type: type[np.unsignedinteger]


def write_token_files(
    docs: DataFrame,
    folder: object,
    tokenizer_file: Path | str,
    end_id: int,
    sequence_length: int = 2048,
    text_bytes_per_file: int = 64 << 20,
    keep_order: bool = False,
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into a new folder in id order, appending ``end_id`` to each.

    Rows are split into files by cumulative size, so no file exceeds ``text_bytes_per_file`` by more
    than one document. With ``keep_order``, rows keep their stored order instead (e.g. after dataset
    mixing): there is no shuffle, and each input split becomes one file.

    Returns the manifest: ``part, name, n_tokens, n_sequences, first_token, first_sequence``.
    Null text is treated as empty and produces only the end id. Null ids sort first. Rows with
    duplicate ids are all written, in an order determined by their text. Empty input produces no
    files. Each text and its token ids must fit in a task's memory.
    """
    spark = docs.sparkSession
    target = Location.of(spark, folder).qualified()
    if (target / _MANIFEST).exists():
        raise BadRequestError(f"{target} already holds token files")
    target.make_folder()
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    max_token_id = max(end_id, *tokenizer.get_vocab().values())
    layout = _TokenFileLayout(
        sequence_length, end_id, np.uint16 if max_token_id < 1 << 16 else np.uint32
    )
    encoder = WorkerEncoder(spark, tokenizer.to_str())
    write_partition = partial(
        _write_files, folder=target.uri, encoder=encoder, layout=layout
    )

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    with workspace(spark, "token-files") as ws:
        segmented = (
            segment_by_input_split(texts)
            if keep_order
            else segment_by_id_range(texts, text_bytes_per_file, ws)
        )
        written_files = ws.table(
            segmented.mapInArrow(write_partition, f"segment string, {_FILE_SCHEMA}")
        )
        # The manifest has only one row per file, so an unpartitioned window is cheap.
        manifest = written_files.selectExpr(
            "row_number() OVER (ORDER BY segment) - 1 AS part",
            "* EXCEPT (segment)",
            "sum(n_tokens) OVER (ORDER BY segment) - n_tokens AS first_token",
            "sum(n_sequences) OVER (ORDER BY segment) - n_sequences AS first_sequence",
        )
        (target / _MANIFEST).save(manifest)
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, folder: object) -> DataFrame:
    """Read a folder's manifest, as returned by ``write_token_files``."""
    schema = f"part int, {_FILE_SCHEMA}, first_token long, first_sequence long"
    return spark.read.schema(schema).parquet(
        (Location.of(spark, folder) / _MANIFEST).literal
    )


def read_documents(spark: SparkSession, folder: object) -> DataFrame:
    """Read token files back as one ``doc_id, start, ids`` row per document.

    ``start`` is the document's global token offset. ``ids`` holds its token ids as binary, four
    little-endian bytes per id.
    """
    manifest = read_manifest(spark, folder)
    read_partition = partial(
        _read_files, folder=Location.of(spark, folder).qualified().uri
    )
    repartitioned = manifest.repartition(get_shuffle_partitions(manifest))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences of one file. Local files are read zero-copy."""

    def __init__(self, uri: str) -> None:
        fs, path = resolve_file_system(uri)
        is_local = isinstance(fs, LocalFileSystem)
        self._file = pa.memory_map(path) if is_local else fs.open_input_file(path)
        self._reader = pa.ipc.open_file(self._file)

    def __len__(self) -> int:
        last_index = self._reader.num_record_batches - 1
        return last_index * _SEQUENCES_PER_BATCH + len(
            self._reader.get_batch(last_index)
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_index, row_index = divmod(index, _SEQUENCES_PER_BATCH)
        batch = self._reader.get_batch(batch_index)
        return {name: batch[name][row_index].values for name in batch.column_names}

    def batches(self) -> Batches:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _write_files(
    batches: Batches, folder: str, encoder: WorkerEncoder, layout: _TokenFileLayout
) -> Batches:
    for segment, segment_batches in iter_segments(batches):
        sequences = _iter_sequence_batches(
            split_batches(segment_batches, "data", _SHARD_BYTES), encoder, layout
        )
        first_batch = next(sequences)
        n_tokens = 0
        n_sequences = 0
        file_name = f"tokens-{TaskContext.get().partitionId():06d}-{uuid4().hex}.arrow"
        fs, path = resolve_file_system(f"{folder}/{file_name}")
        with fs.open_output_stream(path) as sink, pa.ipc.new_file(
            sink, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                n_tokens += batch["attention_mask"].flatten().true_count
                n_sequences += len(batch)
        manifest_row = [[segment], [file_name], [n_tokens], [n_sequences]]
        yield pa.record_batch(
            manifest_row, ["segment", "name", "n_tokens", "n_sequences"]
        )
    pa.default_memory_pool().release_unused()


def _iter_sequence_batches(
    text_batches: Batches, encoder: WorkerEncoder, layout: _TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and yield full batches of packed sequences, then any final partial batch."""
    tokens_per_batch = _SEQUENCES_PER_BATCH * layout.sequence_length
    ids = np.empty(0, layout.id_type)
    doc_starts = np.empty(0, int)
    doc_ids = pa.array([], pa.int64())
    for shard in text_batches:
        encoded, offsets = encoder.encode(shard["data"])
        doc_starts = np.append(
            doc_starts, len(ids) + offsets[:-1] + np.arange(len(shard))
        )
        ids = np.append(
            ids, np.insert(encoded.astype(ids.dtype), offsets[1:], layout.end_id)
        )
        doc_ids = pa.concat_arrays([doc_ids, shard["doc_id"]])
        while len(ids) >= tokens_per_batch:
            n_docs = np.searchsorted(doc_starts, tokens_per_batch)
            yield _build_sequence_batch(
                ids[:tokens_per_batch], doc_starts[:n_docs], doc_ids[:n_docs], layout
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            doc_starts = doc_starts[n_docs:] - tokens_per_batch
    if len(ids):
        yield _build_sequence_batch(ids, doc_starts, doc_ids, layout)


def _build_sequence_batch(
    ids: np.ndarray, doc_starts: np.ndarray, doc_ids: pa.Array, layout: _TokenFileLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len))
    is_token, is_start = np.zeros((2, len(padded)), bool)
    is_token[: len(ids)] = is_start[doc_starts] = True
    doc_id_offsets = np.searchsorted(doc_starts, np.arange(0, len(padded) + 1, seq_len))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(is_token, seq_len),
            "document_starts": pa.FixedSizeListArray.from_arrays(is_start, seq_len),
            "doc_ids": pa.ListArray.from_arrays(doc_id_offsets, doc_ids),
        }
    )


def _read_files(manifest: Batches, folder: str) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        token_offset = entry["first_token"]
        for doc_ids, offsets, ids in _iter_document_batches(
            TokenFile(f"{folder}/{entry['name']}").batches()
        ):
            id_bytes = to_binary_array(ids.astype("<u4").view(np.uint8), offsets * 4)
            doc_starts = token_offset + offsets[:-1]
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": doc_starts, "ids": id_bytes}
            )
            token_offset += len(ids)


def _iter_document_batches(
    batches: Batches,
) -> Iterable[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield complete documents, buffering each batch's last one as it may continue in the next."""
    pending_doc_id = pa.array([], pa.int64())
    pending_chunks = []
    for batch in batches:
        n_tokens = batch["attention_mask"].flatten().true_count
        ids = batch["input_ids"].flatten().to_numpy()[:n_tokens]
        doc_starts = np.flatnonzero(batch["document_starts"].flatten())
        if not len(doc_starts):
            pending_chunks.append(ids)
            continue
        doc_ids = pa.concat_arrays([pending_doc_id, batch["doc_ids"].flatten()])
        offsets = np.append(
            np.zeros(len(pending_doc_id), int),
            sum(map(len, pending_chunks)) + doc_starts,
        )
        yield doc_ids[:-1], offsets, np.concatenate(
            [*pending_chunks, ids[: doc_starts[-1]]]
        )
        pending_doc_id = doc_ids[-1:]
        pending_chunks = [ids[doc_starts[-1] :]]
    yield pending_doc_id, np.array([0, sum(map(len, pending_chunks))]), np.concatenate(
        pending_chunks
    )
