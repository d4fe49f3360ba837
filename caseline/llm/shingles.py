"""Task-local steps of near-duplicate detection: shingling, MinHash LSH and Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
from xxhash import xxh3_64_intdigest

from caseline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from caseline.llm.words import LOWER_CASE, split_words

# A document's half keys are flagged in one 64-bit mask; the right keys use the upper 32 bits.
RIGHT_SHIFT = 32
_MAX_HALF_KEYS = 31


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH bands: two collections of ``halves`` half keys, each of ``width`` minhashes.

    Each (left, right) pair of half keys is the key of one hash table, so ``halves ** 2`` tables
    need only ``2 * halves * width`` minhashes. Independent bands would need ``2 * width`` per
    table (Andoni and Indyk, 2006; Christiani, 2019).
    """

    halves: int
    width: int

    @classmethod
    def for_similarity(cls, similarity: float, max_miss_rate: float) -> TensoredBands:
        """Return the most selective bands that stay within ``max_miss_rate`` at this similarity."""
        for width in (4, 3, 2, 1):
            for halves in range(1, _MAX_HALF_KEYS + 1):
                if cls(halves, width).miss_rate(similarity) <= max_miss_rate:
                    return cls(halves, width)
        raise ValueError(f"No bands find a similarity of {similarity} that reliably.")

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets of this similarity collide in no hash table."""
        return 1 - (1 - math.pow(1 - similarity**self.width, self.halves)) ** 2

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set: its left half keys, then its right. Sets must be non-empty."""
        n_keys = 2 * self.halves
        keys = np.tile(np.arange(n_keys, dtype=np.uint64), (len(sets), 1))
        if sets:
            shingles = np.concatenate(sets)
            starts = lengths_to_offsets(list(map(len, sets)))[:-1]
            # Shingles are already hashed, so an odd multiplier is a good enough permutation.
            multipliers = mix64(
                np.arange(1, n_keys * self.width + 1, dtype=np.uint64)
            ) | np.uint64(1)
            permuted = np.empty_like(shingles)
            for i, multiplier in enumerate(multipliers):
                minhashes = np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
                keys[:, i % n_keys] = mix64(keys[:, i % n_keys] + minhashes)
        return keys.view(np.int64)


def compute_shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``length``-word shingles.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts, LOWER_CASE)
    ngram_hashes = words.gram_hashes(range(length))

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start < length:
            hashes = (
                [xxh3_64_intdigest(words.hashes[start:end].tobytes())]
                if end > start
                else []
            )
            return np.array(hashes, np.uint64)
        sorted_hashes = np.sort(ngram_hashes[start : end - length + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [get_shingles(start, end) for start, end in pairwise(words.offsets.tolist())]


def merge_similar(
    sets: list[np.ndarray], masks: np.ndarray, labels: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the minimum label in each set's connected component at the Jaccard ``threshold``.

    Two sets are a candidate pair if their masks share a left and a right half key. Candidates are
    verified exactly, unless they already have the same label or either shares too few shingles
    with all other sets combined to reach the threshold.
    """
    sizes = np.array(list(map(len, sets)))
    labels = labels.copy()
    _, codes, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[codes] > 1
    n_shared = np.bincount(
        offsets_to_row_indices(lengths_to_offsets(sizes))[is_shared],
        minlength=len(sets),
    )
    codes = codes[is_shared]
    offsets = lengths_to_offsets(n_shared)
    in_current_set = np.zeros(len(doc_freqs), bool)

    def meets_threshold(
        i: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        union = sizes[i] + sizes[candidates] - overlap
        return (threshold.denominator * overlap >= threshold.numerator * union) & (
            overlap > 0
        )

    for i in range(len(sets) - 1):
        shared_bits = masks[i + 1 :] & masks[i]
        has_collision = (shared_bits >> RIGHT_SHIFT != 0) & (
            shared_bits % (1 << RIGHT_SHIFT) != 0
        )
        candidates = (
            i + 1 + np.flatnonzero(has_collision & (labels[i + 1 :] != labels[i]))
        )
        candidates = candidates[
            meets_threshold(
                i, candidates, np.minimum(n_shared[i], n_shared[candidates])
            )
        ]
        if not len(candidates):
            continue
        current_codes = codes[offsets[i] : offsets[i + 1]]
        in_current_set[current_codes] = True
        matches = in_current_set[
            codes[concat_ranges(offsets[candidates], n_shared[candidates])]
        ]
        in_current_set[current_codes] = False
        overlap = np.add.reduceat(
            matches, lengths_to_offsets(n_shared[candidates])[:-1], dtype=np.int64
        )
        labels_to_merge = np.append(
            labels[candidates[meets_threshold(i, candidates, overlap)]], labels[i]
        )
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
