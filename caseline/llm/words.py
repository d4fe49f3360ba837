"""Split a batch of UTF-8 texts into dictionary-encoded words, without a Python object per word.

An alphabet is a ``bytes.translate`` table that maps every separator to a space. Separators are
always ASCII bytes, so multi-byte characters are never split.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from caseline.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Split on ASCII whitespace, either preserving case or lower-casing A-Z.
VERBATIM = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)))
LOWER_CASE = VERBATIM.lower()
# Words are runs of digits, lower-cased letters and non-ASCII characters.
ALPHANUMERIC = re.sub(rb"[^0-9a-z\x80-\xFF]", b" ", LOWER_CASE)


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts; text ``t`` spans ``offsets[t]:offsets[t + 1]``."""

    offsets: np.ndarray
    # Each word's index in the batch's vocabulary.
    codes: np.ndarray
    vocabulary: pa.LargeBinaryArray
    # Byte offsets into the space-joined texts: each word's start and end, and each text's start.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word. Unlike codes, hashes are stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window in a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return offsets_to_row_indices(lengths_to_offsets(counts)), concat_ranges(
            self.offsets[:-1], counts
        )

    def gram_hashes(self, word_offsets: Iterable[int]) -> np.ndarray:
        """Hash the n-gram formed by the relative ``word_offsets`` at each word position.

        Hashes that cross a text boundary are meaningless; ``windows`` returns the valid positions.
        """
        ngram_hashes = np.zeros(len(self.codes), np.uint64)
        for offset in word_offsets:
            shifted_hashes = self.hashes[offset:]
            ngram_hashes *= _HASH_MULTIPLIER
            ngram_hashes[: len(shifted_hashes)] += shifted_hashes
        return mix64(ngram_hashes)

    def byte_ranges(
        self, text_indices: np.ndarray, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        """Convert text-relative word spans to (text index, start byte, exclusive end byte)."""
        word_base = self.offsets[text_indices]
        byte_base = self.text_starts[text_indices]
        starts = self.starts[word_base + span_starts] - byte_base
        ends = self.ends[word_base + span_ends - 1] - byte_base
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())


def split_words(texts: Sequence[bytes], alphabet: bytes) -> Words:
    """Split texts into words using the ``alphabet`` translation table."""
    joined = b" ".join([b"", *texts, b""]).translate(alphabet)
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    buffers = map(
        pa.py_buffer, (lengths_to_offsets(ends - starts), joined.translate(None, b" "))
    )
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    encoded = words.dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets = np.searchsorted(starts, text_starts)
    return Words(
        offsets,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        starts,
        ends,
        text_starts,
    )
