from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseline.llm import batches
from caseline.llm.arrays import merge_spans
from caseline.llm.words import ALPHANUMERIC, LOWER_CASE, VERBATIM, split_words
from tests.llm.corpus import lower, words_of


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \t\naB_é,"), max_size=5))
def test_split_words_matches_reference_tokenizers(texts):
    tokenizers = {
        VERBATIM: words_of,
        LOWER_CASE: lambda text: words_of(lower(text)),
        ALPHANUMERIC: lambda text: re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)
        ),
    }
    for alphabet, tokenize in tokenizers.items():
        words = split_words([text.encode() for text in texts], alphabet)
        tokens = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        actual = [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ]
        assert actual == list(map(tokenize, texts))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 12), st.integers(1, 4))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    rows, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    for row, merged in enumerate(
        merge_spans(3, rows, starts, starts + lengths).to_pylist()
    ):
        covered = {
            i
            for row_id, start, n in spans
            if row_id == row
            for i in range(start, start + n)
        }
        assert [i for span in merged for i in range(*span.values())] == sorted(covered)
        assert all(span["end"] not in covered for span in merged)


def test_rebatch_does_not_split_groups_across_batches_or_slices(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 3)
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 3, 3, 4, 4, 4, 4, 4, 4, 5]
    inputs = pa.table({"key": keys, "text": [b"x"] * len(keys)}).to_batches(
        max_chunksize=5
    )
    keys_by_batch = [
        batch["key"].to_pylist() for batch in batches._rebatch_by_group(inputs, "key")
    ]
    assert sum(keys_by_batch, []) == keys
    assert (
        len(keys_by_batch) > 2 and sum(len(set(batch)) for batch in keys_by_batch) == 5
    )
