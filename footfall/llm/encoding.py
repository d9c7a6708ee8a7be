"""Batch text encoding with the tokenizers library, using a cache to tokenize each word once."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from footfall.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    is_whitespace,
    lengths_to_offsets,
    slice_by_size,
    ranges,
    find_word_bounds,
)

# Pipeline steps of lowercasing word tokenizers. They ignore case and whitespace and end a word at
# a period or comma after a letter, so the segments in between can be encoded independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# The pre-tokenizer of byte-level tokenizers, and the symbol their vocabularies use for a space.
_BYTE_LEVEL_SPLITTER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_BYTE_LEVEL_SPACE = "\u0120"
_MAX_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_CALL = 64 << 10
_WORDS_PER_LINE = 200


class Encoder:
    """Batch encoder whose output matches ``Tokenizer.encode`` without added special tokens.

    Lowercasing word tokenizers and byte-level tokenizers can safely be applied word by word. All
    others fall back to encoding whole texts, which is much slower.
    """

    def __init__(self, definition: str) -> None:
        # Each task has one core, so extra threads would only use more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_words = _is_word_tokenizer(config)
        self._by_spaced_words = _is_plain_byte_level(config)
        if self._by_words or self._by_spaced_words:
            # Disable the model's own cache: words are already deduplicated, and the cache would
            # outlive the model in a reused worker.
            self._tokenizer.model._resize_cache(0)
        if self._by_spaced_words:
            tokens = config["model"]["vocab"].items()
            self._word_starts = [
                i for token, i in tokens if token.startswith(_BYTE_LEVEL_SPACE)
            ]
        if self._by_words:
            suffix = self._tokenizer.model.end_of_word_suffix
            vocabulary = config["model"]["vocab"]
            self._word_ends = [
                i for token, i in vocabulary.items() if token.endswith(suffix)
            ]
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets delimiting each text."""
        if self._by_words:
            words, word_offsets = _split(texts)
            variants = words.dictionary_encode()
            distinct = _folded(
                variants.dictionary.view(pa.string())
            ).dictionary_encode()
            cache_indices = self._remember(distinct.dictionary)[distinct.indices][
                variants.indices
            ]
        elif self._by_spaced_words:
            words, word_offsets = _split_keeping_spaces(texts)
            distinct = words.view(pa.string()).dictionary_encode()
            cache_indices = self._remember(distinct.dictionary)[distinct.indices]
        else:
            ids, lengths = self._tokenize(texts)
            return ids, lengths_to_offsets(lengths)
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        return (
            self._ids[ranges(starts, lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        positions = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null()] = pc.indices_nonzero(positions.is_valid())
        tokenize_alpha = (
            self._tokenize_plain if self._by_words else self._tokenize_spaced
        )
        pattern = r"^\p{L}+$" if self._by_words else r"^ \p{L}+$"
        is_miss = cache_indices < 0
        is_alpha = np.array(pc.match_substring_regex(words, pattern))
        for mask, tokenize in ((is_alpha, tokenize_alpha), (~is_alpha, self._tokenize)):
            misses = np.flatnonzero(is_miss & mask)
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            ids, lengths = tokenize(words.take(misses))
            self._words = pa.concat_arrays([self._words, words.take(misses)])
            self._offsets = np.append(
                self._offsets, self._offsets[-1] + np.cumsum(lengths)
            )
            self._ids = np.append(self._ids, ids)
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._offsets = np.zeros(1, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _tokenize_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize alphabetic words by joining them into lines and splitting at end-of-word IDs.

        This is twice as fast as ``_tokenize``.
        """
        ids, _ = self._tokenize(_join_into_lines(words, " "))
        ends = np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        return (
            (ids, np.diff(ends, prepend=0))
            if len(ends) == len(words)
            else self._tokenize(words)
        )

    def _tokenize_spaced(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize space-prefixed alphabetic words in lines, splitting at space-prefixed tokens."""
        ids, _ = self._tokenize(_join_into_lines(words, ""))
        starts = np.flatnonzero(np.isin(ids, self._word_starts, kind="table"))
        lengths = np.diff(starts, append=len(ids))
        return (ids, lengths) if len(starts) == len(words) else self._tokenize(words)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, np.uint32)]
        lengths = np.empty(len(texts), np.int64)
        for rows in slice_by_size(pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL):
            strings = texts[rows].cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths[rows] = list(map(len, id_lists))
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return np.concatenate(ids), lengths


class WorkerEncoder:
    """An ``Encoder`` built lazily once per worker, so that its tasks share the word cache.

    Workers retain broadcast values between tasks. The value is a plain dict because Spark would
    pickle a class from this package by reference, and executors may not have the package installed.
    """

    def __init__(self, spark: SparkSession, definition: str) -> None:
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        encoded = worker_state["encoder"].encode(texts)
        # Arrow's memory pool would otherwise retain old buffers as the word cache grows.
        pa.default_memory_pool().release_unused()
        return encoded


def _join_into_lines(words: pa.Array, separator: str) -> pa.Array:
    offsets = np.append(np.arange(0, len(words), _WORDS_PER_LINE), len(words))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), separator)


def _is_plain_byte_level(definition: dict) -> bool:
    return (
        definition["normalizer"] is None
        and _BYTE_LEVEL_SPLITTER.items() <= (definition["pre_tokenizer"] or {}).items()
        and definition["model"]["type"] == "BPE"
        and not definition["model"]["dropout"]
        and all(
            _is_bracketed_token(token)
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in definition["added_tokens"]
        )
    )


def _is_bracketed_token(token: dict) -> bool:
    return token["content"].startswith("<|") and token["content"].strip("<|>").isalpha()


def _is_word_tokenizer(definition: dict) -> bool:
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizers[:1] == [_WORD_SPLITTER]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and definition["model"]["type"] == "BPE"
        and bool(definition["model"]["end_of_word_suffix"])
        and not definition["model"]["dropout"]
        and all(map(_is_bracketed_token, definition["added_tokens"]))
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, returning all words and the word offsets delimiting each text."""
    data, offsets = flatten_bytes(texts)
    in_word = ~is_whitespace(data)
    starts, ends = find_word_bounds(
        in_word, np.append(offsets, _find_stops_after_letters(data))
    )
    words = to_binary_array(data.compress(in_word), lengths_to_offsets(ends - starts))
    return words, np.searchsorted(starts, offsets)


def _split_keeping_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Like ``_split``, but attach whitespace to the next word, as byte-level tokenizers do.

    Only split after a character known not to be whitespace: printable ASCII, or a two-byte letter
    or symbol from U+00C0 up. After any other character, the words stay joined.
    """
    data, offsets = flatten_bytes(texts)
    is_visible = data - np.uint8(0x21) < 0x7F - 0x21
    is_visible[1:] |= data[:-1] - np.uint8(0xC3) < 0xE0 - 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_whitespace(data[1:])
    is_boundary[offsets] = is_boundary[_find_stops_after_letters(data)] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _find_stops_after_letters(data: np.ndarray) -> np.ndarray:
    before_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return (
        before_punct[(data[before_punct] | np.uint8(0x20)) - np.uint8(ord("a")) < 26]
        + 1
    )


def _folded(words: pa.Array) -> pa.Array:
    """Lowercase A-Z, except where case affects special-token matching or accent composition."""
    is_case_sensitive = pc.match_substring_regex(words, r"<\||\p{M}")
    return pc.if_else(is_case_sensitive, words, pc.ascii_lower(words))
