"""Detect periodic runs (tandem repeats) in text, as produced by looping generators and scrapers.

If a suffix's previous occurrence ended at most its own length ago, the two occurrences overlap or
are adjacent, and so form a square. The distance between them is the smallest period, and the square
extends as far left as that period holds. The suffix automaton reports it again for each subsequent
word that continues the period, which extends it to a maximal run.

Each document is processed by the task that reads it, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.errors import BadRequestError
from footfall.llm.arrays import (
    Batches,
    chained_hash,
    lengths_to_offsets,
    split_batches,
    split_words,
    to_utf8_bytes,
    find_word_bounds,
)
from footfall.llm.suffix_automaton import SuffixAutomaton

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = """doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,
    n_dropped long, collapsed string"""
_SHARD_BYTES = 1 << 20


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``min_length`` words and at least ``min_repeats`` full periods."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise BadRequestError("a run repeats its period at least twice")

    def runs_in(self, words: Iterable[Hashable]) -> list[tuple[int, int, int]]:
        """Return ``start, length, period`` for each run, sorted by start and then period."""
        automaton, lengths = SuffixAutomaton(), {}
        for end, word in enumerate(words, 1):
            for period, match_length in automaton.append(word):
                if match_length >= (self.min_repeats - 1) * period:
                    lengths[end - match_length - period, period] = match_length + period
        runs = (
            (start, length, period)
            for (start, period), length in sorted(lengths.items())
        )
        return [run for run in runs if run[1] >= self.min_length]


def find_periodic_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Return ``doc_id, n_words, runs, n_dropped, collapsed`` for each ``doc_id, text`` row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span of words that repeats with a smallest ``period``. ``runs`` are sorted by start and period,
    and may overlap or nest. ``collapsed`` drops every word past the first period of any run and
    joins the rest with single spaces; ``n_dropped`` counts the dropped words.

    A null text is treated as empty, with no words or runs. Produces one output row per input row,
    regardless of id. Each text must fit in task memory, and its longest repetitive span needs about
    100 extra bytes per word if it is a single loop, or 300 if it is irregular.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("data")
    )
    return texts.mapInArrow(partial(_find_runs_in_batches, rule=rule), _SCHEMA)


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest exact length-to-period ratio, or null if none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _find_runs_in_batches(batches: Batches, rule: RunThresholds) -> Batches:
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        words, doc_offsets = split_words(shard["data"])
        word_ids = words.dictionary_encode().indices.to_numpy()

        runs, keep_mask = [], np.ones(len(words), bool)
        for span_start, span_end in zip(
            *_find_candidate_ranges(word_ids, doc_offsets, rule)
        ):
            for start, length, period in rule.runs_in(
                word_ids[span_start:span_end].tolist()
            ):
                runs.append((span_start + start, length, period))
                keep_mask[span_start + start + period : span_start + start + length] = (
                    False
                )

        collapsed_offsets = lengths_to_offsets(keep_mask)[doc_offsets]
        collapsed_words = pa.ListArray.from_arrays(
            collapsed_offsets, words.filter(keep_mask).view(pa.string())
        )
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_words": np.diff(doc_offsets),
                "runs": _group_runs_by_document(
                    np.array(runs, np.int64).reshape(-1, 3), doc_offsets
                ),
                "n_dropped": np.diff(doc_offsets - collapsed_offsets),
                "collapsed": pc.binary_join(collapsed_words, " "),
            }
        )


def _find_candidate_ranges(
    word_ids: np.ndarray, doc_offsets: np.ndarray, rule: RunThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the spans the automaton must scan to find every run in full.

    Every bigram in a run occurs at least ``min_repeats - 1`` times within it, so no run can cross a
    bigram that is rarer than that in its document. Hash collisions can only inflate the counts.
    """
    doc_indices = np.repeat(
        np.arange(len(doc_offsets) - 1, dtype=np.uint64), np.diff(doc_offsets)
    )
    words = word_ids.astype(np.uint64)
    bigram_hashes = chained_hash(chained_hash(doc_indices, words)[:-1], words[1:])
    _, bigram_ids, counts = np.unique(
        bigram_hashes, return_inverse=True, return_counts=True
    )
    is_frequent = (counts[bigram_ids] >= rule.min_repeats - 1) & (
        doc_indices[:-1] == doc_indices[1:]
    )
    starts, ends = find_word_bounds(is_frequent, np.empty(0, int))
    is_long = ends + 1 - starts >= rule.min_length
    return starts[is_long], ends[is_long] + 1


def _group_runs_by_document(runs: np.ndarray, doc_offsets: np.ndarray) -> pa.Array:
    """Group runs into one list per document, making shard-relative starts document-relative."""
    starts, lengths, periods = runs.T
    run_offsets = np.searchsorted(starts, doc_offsets)
    starts = starts - np.repeat(doc_offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)
    return pa.ListArray.from_arrays(run_offsets, run_structs)
