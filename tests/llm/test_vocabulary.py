from __future__ import annotations

from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseline.llm.vocabulary import EncodingCache


def encode(pieces: list[str]) -> list[bytes]:
    """Return fake token ids for each piece; whitespace-only pieces produce none."""
    return [piece.strip().encode("utf-32-le") for piece in pieces]


def look_up_pieces(cache: EncodingCache, pieces: list[str]) -> list[bytes]:
    return cache(pa.array(pieces, pa.large_binary())).to_pylist()


@pytest.mark.parametrize("capacity", [0, 100, 600, 1 << 16])
@settings(deadline=None)
@given(batches=st.lists(st.lists(st.text("aé \0", max_size=3), unique=True)))
def test_cache_returns_correct_ids_after_collisions_and_evictions(capacity, batches):
    cache = EncodingCache(encode, capacity)
    assert [look_up_pieces(cache, pieces) for pieces in batches] == list(
        map(encode, batches)
    )


def test_reencodes_piece_only_after_cache_overflow():
    encode_spy = Mock(wraps=encode)
    cache = EncodingCache(encode_spy, 1000)
    long_piece = "x" * 1000
    for piece in ("word", "word", long_piece, "word"):
        look_up_pieces(cache, [piece])
    cache_misses = [call.args[0] for call in encode_spy.call_args_list]
    assert cache_misses == [["word"], [], [long_piece], ["word"]]
