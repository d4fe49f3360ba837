"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013), stored as a file of named arrays.

Each id is replaced by its frequency rank within the file, and the rank is split into bytes.
Level 0 holds the lowest byte of all ranks, level 1 the next byte of those that have one, and so on.
Each level has a continuation bitmap, and the number of set bits before an entry is its index in the
next level. A rank directory sampled every 512 bits makes this a constant-time lookup, so any id can
be fetched with a few small reads and without decoding its neighbours.

    "CLDAC001" | header length, 4 bytes | JSON header {name: [offset, dtype, length]} | arrays

The arrays are ``symbols`` (rank to id), ``chunks<l>``, ``more<l>`` and ``ranks<l>`` for each level
``l`` (the last has only chunks), and any that the writer adds. All numbers are little-endian.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from itertools import count
from typing import BinaryIO

import numpy as np

from caseline.llm.arrays import lengths_to_offsets
from caseline.llm.vocabulary import TOKEN_ID_DTYPE

_MAGIC = b"CLDAC001"
_CHUNK_BITS = 8
_BLOCK_BITS = 512


def write_codes(
    stream: BinaryIO, ids: np.ndarray, extra_arrays: Mapping[str, np.ndarray]
) -> None:
    """Encode and write a sequence of ids, along with the unencoded ``extra_arrays``."""
    arrays = {**extra_arrays, **_encode_levels(ids)}
    offsets = lengths_to_offsets([values.nbytes for values in arrays.values()]).tolist()
    layout = {
        name: (offset, values.dtype.str, len(values))
        for offset, (name, values) in zip(offsets, arrays.items())
    }
    header = json.dumps(layout).encode()
    stream.write(_MAGIC + len(header).to_bytes(4, "little") + header)
    for values in arrays.values():
        stream.write(values.tobytes())


def _encode_levels(ids: np.ndarray) -> dict[str, np.ndarray]:
    frequencies = np.bincount(ids)
    symbols = np.argsort(-frequencies, kind="stable")[: np.count_nonzero(frequencies)]
    id_to_rank = np.zeros(len(frequencies), TOKEN_ID_DTYPE)
    id_to_rank[symbols] = np.arange(len(symbols))
    arrays = {"symbols": symbols.astype(TOKEN_ID_DTYPE)}
    remaining = id_to_rank[ids]
    for level in count():
        arrays[f"chunks{level}"] = remaining.astype(np.uint8)
        remaining = remaining >> _CHUNK_BITS
        has_more = remaining > 0
        if not has_more.any():
            return arrays
        bitmap = np.packbits(has_more, bitorder="little")
        arrays[f"more{level}"] = bitmap
        prefix_popcounts = lengths_to_offsets(np.bitwise_count(bitmap))
        arrays[f"ranks{level}"] = prefix_popcounts[:: _BLOCK_BITS // 8].astype("<u4")
        remaining = remaining[has_more]


class CodeReader:
    """Random-access reader for directly addressable codes that loads byte ranges on demand."""

    def __init__(self, source: BinaryIO) -> None:
        if source.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("This is no file of directly addressable codes.")
        self._layout = json.loads(source.read(int.from_bytes(source.read(4), "little")))
        self._source, self._origin = source, source.tell()
        self._symbols = self.array("symbols")

    def array(self, name: str, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Read a stored array, or a slice of it."""
        offset, dtype, length = self._layout[name]
        stop = length if stop is None else stop
        itemsize = np.dtype(dtype).itemsize
        if not 0 <= start <= stop <= length:
            raise IndexError(
                f"{start}:{stop} is outside the {length} entries of {name}."
            )
        self._source.seek(self._origin + offset + start * itemsize)
        return np.frombuffer(
            self._source.read((stop - start) * itemsize), dtype, stop - start
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids at positions ``[start, stop)``."""
        return self._symbols[self._upper_part(0, start, stop)]

    def _upper_part(self, level: int, start: int, stop: int) -> np.ndarray:
        """Decode a slice of a level into integers, combining bytes from ``level`` and above."""
        values = self.array(f"chunks{level}", start, stop).astype(TOKEN_ID_DTYPE)
        if f"more{level}" in self._layout and stop > start:
            block, bit_offset = divmod(start, _BLOCK_BITS)
            bitmap = self.array(
                f"more{level}", block * _BLOCK_BITS // 8, (stop + 7) // 8
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            rank = int(self.array(f"ranks{level}", block, block + 1)[0]) + int(
                bits[:bit_offset].sum()
            )
            continued = np.flatnonzero(bits[bit_offset : bit_offset + stop - start])
            values[continued] |= (
                self._upper_part(level + 1, rank, rank + len(continued)) << _CHUNK_BITS
            )
        return values
