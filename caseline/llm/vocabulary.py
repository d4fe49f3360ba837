"""Vocabulary file helpers and an encoding cache shared by both tokenising operators."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseline.llm.arrays import lengths_to_offsets

# Token ids are packed as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

# The hash table takes a third of the cache capacity, for a load factor of 0.2 with typical words.
_BYTES_PER_SLOT = 12


def resolve_vocabulary_file(name: str, folder: str | None = None) -> Path:
    """Return a file's path in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable.

    The driver reads the file and ships its contents, so executors need no access to the folder.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class EncodingCache:
    """Cache the token ids of distinct text pieces, resetting once ``capacity`` bytes are exceeded.

    Pieces and ids are stored in flat buffers, using a third of the memory of a dict. Each hash
    slot points to its latest entry. Lookups compare bytes, so a collision is only a cache miss.
    """

    def __init__(
        self, encode: Callable[[list[str]], Iterable[bytes]], capacity: int
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._forget()

    def __call__(self, unique_pieces: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the packed token ids of each UTF-8 piece, encoding any cache misses."""
        if (
            self._latest.nbytes + self._pieces.nbytes + self._ids.nbytes
            > self._capacity
        ):
            self._forget()
        pieces = unique_pieces.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, pieces), np.int64, len(pieces)) % len(
            self._latest
        )
        entry_indices = self._latest[slots]
        miss_indices = np.flatnonzero(
            pc.not_equal(self._pieces.take(entry_indices), unique_pieces)
        )
        uncached_pieces = pieces[miss_indices].tolist()
        encoded = list(self._encode(decoded(uncached_pieces)))
        entry_indices[miss_indices] = len(self._pieces) + np.arange(len(miss_indices))
        self._pieces.extend(uncached_pieces)
        self._ids.extend(encoded)
        self._latest[slots[miss_indices]] = entry_indices[miss_indices]
        return self._ids.take(entry_indices)

    def _forget(self) -> None:
        self._latest = np.zeros(self._capacity // _BYTES_PER_SLOT + 1, np.int32)
        self._pieces, self._ids = _ByteStrings(), _ByteStrings()


class _ByteStrings:
    """Append-only list of byte strings in Arrow's layout. The first entry is the empty string."""

    def __init__(self) -> None:
        self._offsets = array("q", [0, 0])
        self._content = bytearray()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._offsets) * self._offsets.itemsize + len(self._content)

    def extend(self, values: list[bytes]) -> None:
        end_offsets = (
            len(self._content) + lengths_to_offsets(list(map(len, values)))[1:]
        )
        self._offsets.frombytes(end_offsets.tobytes())
        self._content += b"".join(values)

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).take(
            indices
        )


def decoded(texts: Iterable[bytes]) -> list[str]:
    """Decode UTF-8 texts, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def decode_to_bytes(
    vocabulary: pa.LargeBinaryArray, codes: pa.Array | np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Look up ragged ``codes`` in ``vocabulary`` and concatenate the bytes of each row."""
    pieces = vocabulary.take(codes)
    if pieces.null_count:
        raise IndexError("An id is not in the vocabulary.")
    _, offsets_buffer, data_buffer = pieces.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[offsets].tolist()
    data = data_buffer.to_pybytes()
    return [data[start:stop] for start, stop in pairwise(bounds)]
