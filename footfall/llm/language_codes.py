"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword. For each bit, a linear classifier over hashed byte n-grams
separates the languages that have the bit set from those that do not. The predicted language is the
one whose codeword has the lowest loss, with each bit weighted by its reliability for that language
(the loss-weighted decoding of Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import run_start_mask

_FEATURE_BITS = 16
NUM_FEATURES = 1 << _FEATURE_BITS

# Masks for the first two, three and four bytes of a window, and an odd hash multiplier for each.
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_NGRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
).lower()
_SMOOTHING = 1e-6
_MAX_EXHAUSTIVE_LANGUAGES = 5
_BYTES_PER_STEP = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Codewords (language x bit), classifier weights (feature x bit) and bit reliabilities."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def from_counts(cls, languages: list[str], counts: np.ndarray) -> LanguageModel:
        """Fit a model with uniform bit reliability from one row of feature counts per language."""
        codewords = build_codewords(len(languages))
        weights = _fit_bit_classifiers(
            counts / counts.sum(axis=1, keepdims=True), codewords
        )
        return cls(languages, codewords, weights, np.ones(codewords.shape))

    def margins(self, text: bytes) -> np.ndarray:
        """Return each bit classifier's margin, which is close to 1 or -1 for a typical text."""
        total, count = np.zeros(self.weights.shape[1]), 0
        for features in extract_features(text):
            total += np.ones(len(features), np.float32) @ self.weights.take(
                features, axis=0
            )
            count += len(features)
        return total / max(count, 1)

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the nearest codeword and a confidence for each row of margins.

        The confidence is ``1 - best_loss / second_best_loss``.
        """
        if len(self.languages) < 2:
            return np.zeros(len(margins), int), np.ones(len(margins))
        bit_weights = self.trust / self.trust.sum(axis=1, keepdims=True)
        losses = np.maximum(
            1 - np.clip(margins, -1, 1) @ (bit_weights * self.codewords).T, 0
        )
        best_loss, second_best_loss = np.sort(losses, axis=1)[:, :2].T
        return losses.argmin(axis=1), 1 - best_loss / second_best_loss


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: an exhaustive code for few languages, else a Hadamard code."""
    indices = np.arange(num_languages)[:, None]
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, 2 ** max(num_languages - 1, 0)) >> indices
    else:
        bits = np.bitwise_count(
            indices & np.arange(1, 2 ** (num_languages - 1).bit_length())
        )
    return np.where(bits & 1, 1, -1)


def extract_features(text: bytes) -> Iterator[np.ndarray]:
    """Yield all hashed n-grams of a text in chunks. Digits and punctuation are word separators."""
    data = np.frombuffer(
        b" " + text.translate(_LETTER_TRANSLATION_TABLE) + b" ", np.uint8
    )
    is_letter = data != 0x20
    padded = data.compress(is_letter | run_start_mask(is_letter)).tobytes() + b"  "
    windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    for start in range(0, len(windows), _BYTES_PER_STEP):
        ngrams = windows[start : start + _BYTES_PER_STEP].copy() & _NGRAM_MASKS
        yield (ngrams * _NGRAM_MULTIPLIERS >> np.uint32(32 - _FEATURE_BITS)).ravel()


def _fit_bit_classifiers(profiles: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit n-gram log-odds between each bit's two classes, weighting their languages equally.

    The weights are then calibrated with a minimum-variance correction, so that every language's
    average text has a margin of 1 or -1.
    """
    if not codewords.size:
        return np.zeros((NUM_FEATURES, 0), np.float32)
    class_weights = [
        (codewords == bit) / (codewords == bit).sum(axis=0) for bit in (1, -1)
    ]
    log_pos, log_neg = (
        np.log(profiles.T @ weight + _SMOOTHING) for weight in class_weights
    )
    weights = log_pos - log_neg
    weights /= np.abs(profiles @ weights).mean(axis=0) + _SMOOTHING
    relative_freqs = profiles / (profiles.mean(axis=0) + _SMOOTHING)
    correction = np.linalg.lstsq(
        profiles @ relative_freqs.T, codewords - profiles @ weights
    )[0]
    return (weights + relative_freqs.T @ correction).astype(np.float32)
