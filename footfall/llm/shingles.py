"""Word shingles, and the compact signatures that are shuffled in place of full shingle sets."""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import Batches, chained_hash, split_batches

SUMMARY_SCHEMA = "doc_id long, n_shingles long, digest binary, half_keys array<long>, parity array<long>"
PARITY_WORDS = 16

_SHINGLES_PER_CHUNK = 4096
_SHARD_BYTES = 4 << 20


@dataclass(frozen=True)
class LshBanding:
    """Tensored LSH banding (Andoni and Indyk, 2006): each pair of half keys keys one hash table.

    The defaults produce 190 tables of six MinHash values each from only 60 values, whereas
    independent bands would need 1,140. The false negative rate is 1 in 78,000 at a Jaccard
    similarity of 0.8, and lower above that.
    """

    half_keys: int = 20
    hashes_per_half: int = 3
    seed: int = 1

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets share a table key (at least two half keys match)."""
        p_match = similarity**self.hashes_per_half
        n = self.half_keys
        return 1 - (1 - p_match) ** n - n * p_match * (1 - p_match) ** (n - 1)


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``size``-word shingles. A shorter text with any words is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def summarize(batches: Batches, size: int, banding: LshBanding) -> Batches:
    """Convert ``doc_id, data`` batches to signature rows matching ``SUMMARY_SCHEMA``."""
    rng = np.random.default_rng(banding.seed)
    shape = (banding.hashes_per_half, banding.half_keys, 1)
    multipliers = rng.integers(1 << 32, size=shape, dtype=np.uint32) | np.uint32(1)
    list_type = pa.list_(pa.int64())
    for shard in split_batches(batches, "data", _SHARD_BYTES):
        hash_sets = [shingle_hashes(text, size) for text in shard["data"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": pa.array(
                    [len(hashes) for hashes in hash_sets], pa.int64()
                ),
                "digest": pa.array([sha256(hashes).digest() for hashes in hash_sets]),
                "half_keys": pa.array(
                    [_compute_half_keys(hashes, multipliers) for hashes in hash_sets],
                    list_type,
                ),
                "parity": pa.array(
                    [parity_bitmap(hashes) for hashes in hash_sets], list_type
                ),
            }
        )


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the shingles of ``shingle_set`` as sorted, distinct 64-bit hashes."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(size, len(word_hashes))):
        hashes = chained_hash(hashes[:-1], word_hashes[offset:])
    hashes = np.sort(hashes)
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def _compute_half_keys(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute each half key by hashing its index together with its MinHash values."""
    high_bits = (hashes >> np.uint64(32)).astype(np.uint32)
    minhashes = np.full(multipliers.shape[:2], np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(high_bits), _SHINGLES_PER_CHUNK):
        permuted = multipliers * high_bits[start : start + _SHINGLES_PER_CHUNK]
        minhashes = np.minimum(minhashes, permuted.min(axis=2))
    keys = np.arange(minhashes.shape[1], dtype=np.uint64)
    for row in minhashes:
        keys = chained_hash(keys, row)
    return keys.view(np.int64)


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference. This prunes dissimilar pairs with no false negatives.
    """
    n_bits = 64 * PARITY_WORDS
    toggle_counts = np.bincount(
        (hashes % np.uint64(n_bits)).view(np.int64), minlength=n_bits
    )
    return np.packbits(toggle_counts & 1).view(np.int64)
