from __future__ import annotations

import base64

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from caseline.llm import bpe
from caseline.llm.merging import BpeMerger
from caseline.llm.queries import BPE_RANKS_FILE
from caseline.llm.vocabulary import resolve_vocabulary_file
from tests.llm.corpus import (
    assert_preserves_input_columns,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)

EDGE_CASE_TEXT = st.text("aest' \n\t\x1c\x85\u00a0\u2028é1=-", max_size=60)


@pytest.fixture(scope="module")
def ranks_file():
    return resolve_vocabulary_file(BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks_file):
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "bytes", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks_file):
    return bpe._Codec(ranks_file.read_bytes(), bpe.SPLIT_PATTERN)


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize(
    "piece, ids", [(b"aaa", [256, 97]), (b"aaab", [256, 257]), (b"baab", [98, 258])]
)
def test_merges_leftmost_pair_first_on_rank_tie(piece, ids):
    merger = BpeMerger(
        {bytes([n]): n for n in range(256)} | {b"aa": 256, b"ab": 257, b"aab": 258}
    )
    assert merger.merge_alone(piece) == ids
    assert list(map(unpacked, merger.merge_together([piece, b"ba"], 4))) == [
        ids,
        [98, 97],
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | EDGE_CASE_TEXT | st.text("aesté", min_size=14, max_size=40),
        max_size=4,
    )
)
def test_codec_matches_tiktoken_and_round_trips(codec, library, texts):
    utf8_texts = [text.encode() for text in texts]
    encoded = codec.encode(utf8_texts)
    assert list(map(unpacked, encoded)) == list(map(library.encode_ordinary, texts))
    assert codec.decode(encoded) == utf8_texts


def test_edge_cases_match_tiktoken_and_decode_separately(spark, ranks_file, library):
    encoded = bpe.encode_texts(
        with_conflicting_columns(table(spark, make_edge_case_documents())), ranks_file
    )
    rows = bpe.decode_ids(encoded, ranks_file).collect()
    assert [(row.doc_id, row.text) for row in rows] == make_edge_case_documents()
    for row in rows:
        assert unpacked(row.token_ids) == library.encode_ordinary(row.text or "")
        assert (row.n_tokens * 4, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
    assert_preserves_input_columns(rows)


def test_empty_input_returns_no_rows(spark, ranks_file):
    assert bpe.encode_texts(table(spark, []), ranks_file, decode=True).collect() == []
