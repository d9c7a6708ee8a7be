"""Executor-side bitmap prefiltering and exact verification of near-duplicate candidate pairs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.arrays import (
    Batches,
    chained_hash,
    iter_groups,
    slice_by_size,
    ranges,
    run_start_mask,
    rebatch_by_key,
)
from footfall.llm.shingles import parity_bitmap, shingle_hashes, shingle_set

PAIR_SCHEMA = "doc_id long, other long"
TILE_SCHEMA = "meeting long, probes boolean, doc_id long, component long"

_PAIRS_PER_STEP = 1 << 16


@dataclass(frozen=True)
class SimilarityRule:
    """Shingle size and Jaccard similarity threshold for linking two texts."""

    shingle_words: int
    percent: int

    def allows[T](self, diff_size: T, total_size: T) -> T:
        """Check the threshold given two sets' symmetric difference size and combined size."""
        return diff_size * (100 + self.percent) <= total_size * (100 - self.percent)

    def links(self, text: bytes, other: bytes) -> bool:
        """Check whether two texts meet the threshold, using their exact shingle sets."""
        left, right = (shingle_set(doc, self.shingle_words) for doc in (text, other))
        total_size = len(left) + len(right)
        return self.allows(total_size - 2 * len(left & right), total_size)


def confirm_pairs(batches: Batches, rule: SimilarityRule) -> Batches:
    """Yield the id pairs of the ``doc_id, other, data, other_data`` rows that satisfy ``rule``."""
    for batch in batches:
        is_match = map(
            rule.links, batch["data"].to_pylist(), batch["other_data"].to_pylist()
        )
        yield batch.select(["doc_id", "other"]).filter(pa.array(is_match, pa.bool_()))


def call_meetings(batches: Batches, rule: SimilarityRule) -> Batches:
    """Prefilter each tile's probe-target pairs by bitmap and assign them to comparison groups.

    All pairs from the same two blocks share one group (the ``meeting`` column), which receives
    each text once. Even with many near misses, a text is therefore shuffled once per partner block
    rather than once per partner.
    """
    for batch in rebatch_by_key(batches, "tile"):
        blocks = batch["block"].to_numpy().view(np.uint64)
        for pairs in _generate_candidate_pairs(batch, rule):
            pairs = np.where(blocks[pairs[0]] <= blocks[pairs[1]], pairs, pairs[::-1])
            group_keys = chained_hash(*blocks[pairs]).view(np.int64)
            for rows, is_probe in zip(pairs, (True, False)):
                member_keys, member_rows = np.unique([group_keys, rows], axis=1)
                member_columns = (
                    batch.select(["doc_id", "component"]).take(member_rows).columns
                )
                columns = [
                    member_keys,
                    pa.repeat(is_probe, len(member_rows)),
                    *member_columns,
                ]
                yield pa.record_batch(
                    columns, ["meeting", "probes", "doc_id", "component"]
                )


def hold_meetings(batches: Batches, rule: SimilarityRule) -> Batches:
    """Yield verified probe-target links per comparison group, skipping already connected pairs."""
    for group in iter_groups(batches, "meeting"):
        ids, texts = group["doc_id"].to_numpy(), group["data"].to_pylist()
        components = group["component"].to_numpy().copy()
        sets = [shingle_hashes(text, rule.shingle_words) for text in texts]
        sizes = np.array([*map(len, sets)])
        parity = np.array([*map(parity_bitmap, sets)])
        is_probe = group["probes"].to_numpy(zero_copy_only=False)
        links = []
        for probe in np.flatnonzero(is_probe):
            is_candidate = rule.allows(
                _hamming_distance(parity, parity[probe]), sizes + sizes[probe]
            )
            for target in np.flatnonzero(is_candidate & ~is_probe):
                if components[probe] == components[target]:
                    continue
                diff_size = len(
                    np.setxor1d(sets[probe], sets[target], assume_unique=True)
                )
                is_similar = rule.allows(diff_size, sizes[probe] + sizes[target])
                if is_similar and rule.links(texts[probe], texts[target]):
                    components[components == components[target]] = components[probe]
                    links.append((probe, target))
        if links:
            yield pa.record_batch(list(ids[np.transpose(links)]), ["doc_id", "other"])


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, rule: SimilarityRule
) -> Iterator[np.ndarray]:
    """Yield row indices of candidate probe-target pairs. Each tile must be sorted by set size.

    A pair that shares several buckets is emitted only for the first of them.
    """
    sizes = tiles["n_shingles"].to_numpy()
    components = tiles["component"].to_numpy()
    parity, half_keys = (
        tiles[name].flatten().to_numpy().reshape(len(tiles), -1)
        for name in ("parity", "half_keys")
    )
    is_probe = tiles["probes"].to_numpy(zero_copy_only=False)
    buckets = tiles["bucket"].to_numpy()
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(~is_probe)

    tile_prefix = np.cumsum(run_start_mask(tiles["tile"].to_numpy())) << 40
    sort_keys = (tile_prefix + sizes)[targets]
    starts = np.searchsorted(
        sort_keys, (tile_prefix + sizes * rule.percent // 100)[probes]
    )
    counts = (
        np.searchsorted(
            sort_keys, (tile_prefix + sizes * 100 // rule.percent)[probes], "right"
        )
        - starts
    )
    for chunk in slice_by_size(counts, _PAIRS_PER_STEP):
        left = np.repeat(probes[chunk], counts[chunk])
        right = ranges(starts[chunk], counts[chunk])
        pairs = np.array([left, targets[right]])
        pairs = pairs[:, np.not_equal(*components[pairs])]
        pairs = pairs[
            :, rule.allows(_hamming_distance(*parity[pairs]), sizes[pairs].sum(axis=0))
        ]
        is_shared = np.equal(*half_keys[pairs])
        first_two_shared = half_keys[pairs[0]] * (
            is_shared & (is_shared.cumsum(axis=1) <= 2)
        )
        yield pairs[
            :, np.bitwise_xor.reduce(first_two_shared, axis=1) == buckets[pairs[0]]
        ]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1, dtype=np.int64)
