from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseline.llm.encoders import Encoder, EncodingConfig
from caseline.llm.queries import WORD_TOKENIZER_FILE
from caseline.llm.vocabulary import resolve_vocabulary_file

PIECES = [
    *"aZéÉßẞİıΣςЖǅʼª한가\u1100\u1161\u0301\u00a0 \n,.'7😀",
    "the",
    "'s",
    "<|endoftext|>",
]


def word_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_file(WORD_TOKENIZER_FILE)))


def make_comparator(tokenizer: Tokenizer):
    encoder = Encoder(tokenizer.to_str(), EncodingConfig("", 2, word_wise=True))

    def assert_matches_tokenizer(texts: list[str]) -> None:
        encoded = encoder.encode([text.encode() for text in texts])
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected

    return assert_matches_tokenizer


@pytest.fixture(scope="module")
def assert_same_ids():
    return make_comparator(word_tokenizer())


def test_matches_tokenizer_for_each_letter_and_word_position(assert_same_ids):
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    choice = random.Random(0).choice
    templates = ("{0}", "{0}{0}", "{0}{1}", "{1}{0}", "{1}{0}{2}", "A{0}", "{0}a")
    assert_same_ids(
        [
            t.format(letter, choice(letters), choice(letters))
            for letter in letters
            for t in templates
        ]
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES), max_size=10).map("".join), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(assert_same_ids, texts):
    assert_same_ids(texts)


def test_matches_added_token_inside_word():
    tokenizer = word_tokenizer()
    tokenizer.add_tokens(["zzq"])
    make_comparator(tokenizer)(["abzzqcd zzq"])
