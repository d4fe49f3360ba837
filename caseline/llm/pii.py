"""Redact PII: direct identifiers and the context terms that could re-identify them.

Masking an address protects little if the name beside it occurs nowhere else. Following Sanchez and
Batet, "C-sanitized" (2016), a term ``t`` discloses a protected entity ``c`` if

    PMI(c; t) = log P(c | t) / P(c)   is at least   IC(c) / alpha = -log P(c) / alpha.

Probabilities are estimated over all words in the corpus: ``P(c)`` is the fraction of words in the
context window of a mention of ``c``, and ``P(c | t)`` is that fraction among occurrences of ``t``.
A disclosing term is generalised to a prefix, or removed if the prefix also discloses the entity.

Every pair is scored, even if seen only once. A rare term that also occurs elsewhere may appear near
a mention by chance, so its ``P(c | t)`` is smoothed towards ``P(c)``. A term that occurs nowhere
else identifies the entity with certainty, and discloses it regardless of corpus size.

Only words in a mention's context window are paired with it, so the pair count scales with the
number of mentions. Documents without identifiers contribute to the counts, but are never joined,
shuffled or modified.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, log, when, xxhash64

from caseline.llm.batches import add_columns, map_texts
from caseline.llm.frames import materialize_lookup_table, text_bytes, unique_column_name
from caseline.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from caseline.llm.words import ALPHANUMERIC, split_words
from caseline.session import materialize

TERM = "term"

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"
# Matches the same words as ``ALPHANUMERIC``, but also provides their code point offsets.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Suffix of a generalised term. On its own, it is the most general term and represents any word.
_WILDCARD = "*"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings for detecting and generalising terms that disclose an entity."""

    # At 1, only terms that occur exclusively near the entity disclose it. Higher is stricter.
    alpha: float = 1.1
    # Context window size, in words on each side of a mention.
    context: int = 10
    # Pseudocount added to a term's occurrences, distributed according to the prior.
    smoothing: float = 0.5
    # Length of the prefix kept when a term is generalised.
    stem: int = 2


def sanitise(
    docs: DataFrame, disclosure: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact PII in ``text``, and add the ``spans`` that were replaced.

    A span has a ``kind`` (email, ip, card, phone or term) and ``start`` and ``end`` code point
    offsets into the input text. Spans are sorted by start and then by kind, in the order listed. An
    identifier becomes a tag such as ``[EMAIL]``. A term that discloses an entity mentioned nearby
    becomes ``Sm*`` or ``[REMOVED]`` throughout that document. Identifiers of different kinds may
    overlap, in which case they share one tag; terms never overlap identifiers.

    Texts without identifiers, including null texts, are unchanged. Document ids are not used, and
    duplicate rows count as separate documents.
    """
    annotated = add_columns(docs, _find_identifier_spans, _SPANS_SCHEMA)
    key_col = unique_column_name(annotated, "text_key")
    terms_col = unique_column_name(annotated, "terms")
    pii_docs = annotated.filter("size(spans) > 0").withColumn(key_col, xxhash64("text"))
    pii_docs = materialize(pii_docs, "identifier-holders")

    pairs = map_texts(
        pii_docs.select(col(key_col).alias("text_key"), "text", "spans"),
        partial(_count_context_terms, disclosure),
        "text_key long, entity string, term string, n long",
    )
    pairs = materialize(pairs, "entity-contexts")
    disclosing_pairs = _find_disclosing_pairs(docs, pairs, disclosure)
    terms_by_text = (
        pairs.join(
            disclosing_pairs, xxhash64("entity", "term") == col("pair"), "left_semi"
        )
        .groupBy(col("text_key").alias(key_col))
        .agg(collect_set("term").alias(terms_col))
    )
    joined = pii_docs.join(
        materialize(terms_by_text, "disclosing-terms"), key_col, "left"
    )
    redact_fn = partial(_redact_texts, disclosure)
    columns = {"spans": col("spans"), "terms": col(terms_col)}
    redacted = add_columns(
        joined, redact_fn, f"{_SPANS_SCHEMA}, text string", **columns
    )
    return annotated.filter("size(spans) = 0").unionByName(
        redacted.drop(key_col, terms_col)
    )


def _find_disclosing_pairs(
    docs: DataFrame, pairs: DataFrame, disclosure: DisclosurePolicy
) -> DataFrame:
    """Return the ``pair`` hash of each disclosing (entity, term), including generalised terms."""
    cooccurrences = (
        pairs.groupBy("entity", "term")
        .agg(F.sum("n").alias("together"))
        .selectExpr(
            "xxhash64(entity, term) AS pair",
            "xxhash64(entity) AS entity",
            "xxhash64(term) AS term",
            "together",
        )
    )
    cooccurrences = materialize(cooccurrences, "co-occurrences")
    is_wildcard = col("term") == xxhash64(lit(_WILDCARD))
    context_sizes = cooccurrences.filter(is_wildcard).selectExpr(
        "entity", "together AS near"
    )

    corpus = docs.select(text_bytes().alias("text"))
    term_counts = (
        map_texts(corpus, partial(_count_terms, disclosure), "term string, n long")
        .groupBy(xxhash64("term").alias("term"))
        .agg(F.sum("n").alias("occurrences"))
    )
    term_counts = materialize(term_counts, "term-counts")
    total_words = (
        term_counts.filter(is_wildcard).agg(F.sum("occurrences")).first()[0] or 1
    )

    prior = col("near") / total_words
    pseudocount = when(
        col("together") < col("occurrences"), disclosure.smoothing
    ).otherwise(0)
    posterior = (col("together") + pseudocount * prior) / (
        col("occurrences") + pseudocount
    )
    information_content = -log(prior)
    pmi = log(posterior) + information_content
    pair_stats = cooccurrences.join(term_counts, "term").join(
        materialize_lookup_table(context_sizes, "entity-counts"), "entity"
    )
    disclosing_pairs = pair_stats.filter(
        pmi >= information_content / disclosure.alpha
    ).select("pair")
    return materialize_lookup_table(disclosing_pairs, "disclosing-pairs")


def _find_identifier_spans(texts: list[bytes]) -> list:
    candidate_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), PREFILTER_PATTERN
    ).to_pylist()
    return [
        [
            find_identifiers(_decode_text(text)) if matched else []
            for text, matched in zip(texts, candidate_mask)
        ]
    ]


def _count_terms(disclosure: DisclosurePolicy, texts: list[bytes]) -> list:
    """Count each term, each generalised term and the total number of words in a batch."""
    words = split_words([_decode_text(text).encode() for text in texts], ALPHANUMERIC)
    terms = words.vocabulary.cast(pa.string())
    counts = np.bincount(words.codes, minlength=len(terms))
    prefixes = pc.utf8_slice_codeunits(terms, 0, disclosure.stem).dictionary_encode()
    generalised_terms = [
        f"{prefix}{_WILDCARD}" for prefix in [*prefixes.dictionary.to_pylist(), ""]
    ]
    generalised_counts = np.append(
        np.bincount(prefixes.indices, counts), len(words.codes)
    )
    return [
        pa.concat_arrays([terms, pa.array(generalised_terms)]),
        np.concatenate([counts, generalised_counts.astype(np.int64)]),
    ]


def _count_context_terms(
    disclosure: DisclosurePolicy,
    texts: list[bytes],
    text_key: pa.Array,
    spans: pa.Array,
) -> list:
    """Count terms, generalised terms and total words in each entity's context, per document."""
    rows = [
        (key, entity, term, count)
        for text, key, mentions in zip(
            texts, text_key.to_pylist(), _to_span_lists(spans)
        )
        for entity, term_counts in _iter_entity_contexts(
            _decode_text(text), mentions, disclosure
        )
        for term, count in term_counts.items()
    ]
    return list(zip(*rows)) or [[]] * 4


def _iter_entity_contexts(
    text: str, mentions: list[Span], disclosure: DisclosurePolicy
) -> Iterator[tuple[str, Counter]]:
    words = list(_WORD.finditer(text))
    positions_by_entity = defaultdict(set)
    for span in mentions:
        start = bisect_right(words, span.start, key=re.Match.end) - disclosure.context
        end = bisect_left(words, span.end, key=re.Match.start) + disclosure.context
        positions_by_entity[normalize_identifier(text, span)].update(
            range(max(start, 0), min(end, len(words)))
        )
    for entity, positions in positions_by_entity.items():
        terms = [words[i][0].translate(_LOWER) for i in positions]
        generalised_terms = [_generalise_term(term, disclosure) for term in terms]
        yield entity, Counter([*terms, *generalised_terms, *[_WILDCARD] * len(terms)])


def _redact_texts(
    disclosure: DisclosurePolicy, texts: list[bytes], spans: pa.Array, terms: pa.Array
) -> list:
    all_spans, redacted_texts = [], []
    for raw_text, mentions, disclosing_terms in zip(
        texts, _to_span_lists(spans), terms.to_pylist()
    ):
        text = _decode_text(raw_text)
        edits = [(span, f"[{span.kind.upper()}]") for span in mentions]
        if disclosing_terms:
            edits += _iter_term_replacements(
                text, mentions, set(disclosing_terms), disclosure
            )
        edits.sort(key=lambda edit: edit[0].start)
        parts, cursor = [], 0
        for span, replacement in edits:
            if span.start >= cursor:
                parts += [text[cursor : span.start], replacement]
            cursor = max(cursor, span.end)
        all_spans.append([span for span, _ in edits])
        redacted_texts.append("".join([*parts, text[cursor:]]))
    return [all_spans, redacted_texts]


def _iter_term_replacements(
    text: str,
    mentions: list[Span],
    disclosing_terms: set[str],
    disclosure: DisclosurePolicy,
) -> Iterator[tuple[Span, str]]:
    identifier_mask = np.zeros(len(text), bool)
    for span in mentions:
        identifier_mask[span.start : span.end] = True
    for word in _WORD.finditer(text):
        term = word[0].translate(_LOWER)
        if (
            term in disclosing_terms
            and not identifier_mask[word.start() : word.end()].any()
        ):
            can_generalise = (
                len(term) > disclosure.stem
                and _generalise_term(term, disclosure) not in disclosing_terms
            )
            replacement = (
                _generalise_term(word[0], disclosure) if can_generalise else "[REMOVED]"
            )
            yield Span(TERM, *word.span()), replacement


def _generalise_term(term: str, disclosure: DisclosurePolicy) -> str:
    return term[: disclosure.stem] + _WILDCARD


def _to_span_lists(spans: pa.Array) -> list[list[Span]]:
    return [[Span(**span) for span in doc_spans] for doc_spans in spans.to_pylist()]


def _decode_text(text: bytes) -> str:
    return text.decode(errors="replace")
