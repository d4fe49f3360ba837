"""Byte-level byte-pair encoding (BPE) and decoding, using a ranks file in the tiktoken format.

Text is pre-tokenized with a regex, and the bytes of each piece are merged using a segment tree over
their positions (see ``merging``). Encoding and decoding each take a single pass with no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from caseline.llm.arrays import lengths_to_offsets
from caseline.llm.batches import add_columns
from caseline.llm.merging import BpeMerger
from caseline.llm.vocabulary import TOKEN_ID_DTYPE, EncodingCache, decode_to_bytes

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Together, these limits keep a worker process below 200 MB.
_SLICE_BYTES = 1 << 20
_CACHE_BYTES = 32 << 20


def encode_texts(
    docs: DataFrame,
    ranks_file: Path | str,
    pattern: str = SPLIT_PATTERN,
    *,
    decode: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``, packed as little-endian unsigned 32-bit integers.

    No special tokens are used, and null or empty text produces no ids. If ``decode`` is set, the
    same pass decodes the ids into a binary ``decoded`` column for round-trip validation.
    """
    fields = "n_tokens long, token_ids binary" + (", decoded binary" if decode else "")
    ranks = Path(ranks_file).read_bytes()
    return add_columns(
        docs, partial(_encode, ranks, pattern, decode), fields, _SLICE_BYTES
    )


def decode_ids(df: DataFrame, ranks_file: Path | str) -> DataFrame:
    """Decode packed ``token_ids`` into a binary ``decoded`` column, treating null as empty.

    An out-of-vocabulary id fails the job.
    """
    step = partial(_decode, Path(ranks_file).read_bytes())
    return add_columns(df, step, "decoded binary", text=coalesce("token_ids", lit(b"")))


class _Codec:
    def __init__(self, ranks_file: bytes, pattern: str) -> None:
        lines = map(bytes.split, filter(None, ranks_file.splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._merger = BpeMerger(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("The split pattern may only have non-capturing groups.")
        self._encoded = EncodingCache(self._packed, _CACHE_BYTES)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Split the texts at guaranteed piece boundaries and encode each distinct chunk once."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets(list(map(len, texts)))
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._pattern.pattern == SPLIT_PATTERN:
            # With this pattern, a space next to a visible ASCII character always starts a piece.
            content = np.frombuffer(joined, np.uint8)
            is_visible = (content > ord(" ")) & (content <= ord("~"))
            is_boundary[1:-2] = (content[1:-1] == ord(" ")) & (
                is_visible[:-2] | is_visible[2:]
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(joined)]
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        ids = self._encoded(chunks.dictionary)
        return decode_to_bytes(
            ids, chunks.indices, np.searchsorted(boundaries, text_offsets)
        )

    def decode(self, packed_ids: list[bytes]) -> list[bytes]:
        offsets = (
            lengths_to_offsets(list(map(len, packed_ids))) // TOKEN_ID_DTYPE.itemsize
        )
        return decode_to_bytes(
            self._tokens, np.frombuffer(b"".join(packed_ids), TOKEN_ID_DTYPE), offsets
        )

    def _packed(self, chunks: list[str]) -> Iterator[bytes]:
        chunk_pieces = [
            list(map(str.encode, self._pattern.findall(chunk))) for chunk in chunks
        ]
        ids_by_piece = self._merger.merge_all(chain.from_iterable(chunk_pieces))
        return (b"".join(map(ids_by_piece.get, pieces)) for pieces in chunk_pieces)


# Keep one codec per worker process so its cache of merged pieces is reused across tasks.
_get_codec = lru_cache(maxsize=1)(_Codec)


def _encode(
    ranks_file: bytes, pattern: str, decode: bool, texts: list[bytes]
) -> list[list]:
    codec = _get_codec(ranks_file, pattern)
    ids = codec.encode(texts)
    columns = [[len(packed_ids) // TOKEN_ID_DTYPE.itemsize for packed_ids in ids], ids]
    return [*columns, codec.decode(ids)] if decode else columns


def _decode(ranks_file: bytes, ids: list[bytes]) -> list[list]:
    return [_get_codec(ranks_file, SPLIT_PATTERN).decode(ids)]
