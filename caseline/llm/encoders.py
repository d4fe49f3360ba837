"""Encode batches of texts as packed token ids using the ``tokenizers`` library."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

from tokenizers import Tokenizer

from caseline.llm.vocabulary import EncodingCache, decoded, decode_to_bytes
from caseline.llm.words import VERBATIM, split_words

# Holds about 1.3 million words per worker process.
_CACHE_BYTES = 80 << 20
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[,.](?<=[A-Za-z].)")
# Latin, Greek and Cyrillic letters, none of which compose with another under Unicode normalisation.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class EncodingConfig(NamedTuple):
    """Tokenization settings: a ``tokenizers`` file and the end-of-document token id.

    ``word_wise`` encodes each distinct word once, which is many times faster. It is only correct
    for a tokenizer that drops whitespace, splits words on whitespace, commas and full stops, and
    treats a letter the same regardless of its position in a word.
    """

    tokenizer_file: Path | str
    end_id: int
    word_wise: bool = False


class Encoder:
    """A text encoder built from a tokenizer's JSON definition and an ``EncodingConfig``."""

    def __init__(self, tokenizer_json: str, encoding: EncodingConfig) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = struct.pack("<I", encoding.end_id)
        self._words, self._spellings = None, {}
        if encoding.word_wise:
            self._words = EncodingCache(self._packed_words, _CACHE_BYTES)
            self._spellings = _build_letter_mapping(self._tokenizer)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Encode each UTF-8 text as packed token ids, followed by the end-of-document id."""
        if self._words is None:
            return [self._packed(text) + self._end for text in decoded(texts)]
        # Splitting off punctuation reduces the number of distinct words by a quarter.
        words = split_words(
            [_PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text) for text in texts],
            VERBATIM,
        )
        encoded = decode_to_bytes(
            self._words(words.vocabulary), words.codes, words.offsets
        )
        return [ids + self._end for ids in encoded]

    def _packed(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _packed_words(self, words: list[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each word.

        Words made up of mapped letters are passed directly to the model, at a third of the cost.
        """
        is_fully_mapped = frozenset(self._spellings).issuperset
        translation_table = str.maketrans(self._spellings)
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if is_fully_mapped(word):
                ids = [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
                yield struct.pack(f"<{len(ids)}I", *ids)
            else:
                yield self._packed(word)


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter the tokenizer keeps within a word to its normalised, pre-tokenized form.

    Returns an empty mapping if there is no pre-tokenizer, or if an added token is alphabetic and
    could therefore match inside a word.
    """
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        token.content.isalpha() for token in added_tokens
    ):
        return {}
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    letter_mapping = {}
    for letter in _LETTERS:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normalise(f"a{letter}a"))
        if len(pieces) == 1 and (match := re.fullmatch("a(.+)a", pieces[0][0])):
            letter_mapping[letter] = match[1]
    return letter_mapping
