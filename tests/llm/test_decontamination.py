from __future__ import annotations

import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseline.llm.decontamination import (
    drop_contaminated,
    longest_matches,
    mark_contamination,
)
from caseline.llm.suffix_array import SuffixArray
from tests.llm import corpus
from tests.llm.corpus import (
    lower,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def reference_contamination(
    text: str | None, items: list[tuple]
) -> tuple[list[int], list[str]]:
    words = extract_terms(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_terms(item_text)
        size = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols.append(3)
    expected = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_mark_contamination_matches_brute_force(spark, block_bytes):
    passage = generate_text(77, 30)
    items = [(n, generate_text(100 + n, 14, vocabulary=2)) for n in range(8, 12)]
    items += [
        (1, passage),
        (1, passage),
        (20, passage),
        (2, "ONE!"),
        (3, "?!"),
        (4, None),
    ]
    items += [
        (None, generate_text(9007, 12)),
        (5, " ".join(generate_text(9005, 30_000).split()[-12:])),
    ]
    docs = [
        (n, generate_text(n, 60, vocabulary=2)) for n in range(40)
    ] + make_edge_case_documents()
    docs += [
        (50, passage.upper().replace(" ", ", ")),
        (51, " ".join(passage.split()[:9])),
    ]
    docs += [(52, " ".join(passage.split()[9:18]))]
    marked = mark_contamination(
        with_conflicting_columns(table(spark, docs)),
        table(spark, items, ITEMS_SCHEMA),
        block_bytes=block_bytes,
    ).collect()
    assert_same_rows([(row.doc_id, row.text) for row in marked], docs)
    for row in marked:
        hit_positions, matched_ids = reference_contamination(row.text, items)
        assert [i for span in row.hit_spans for i in range(*span)] == hit_positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(extract_terms(row.text)),
            len(hit_positions),
            matched_ids,
        )
        assert row.contaminated == bool(hit_positions)
    corpus.assert_preserves_input_columns(
        marked, replaced=["n_words", "hit_spans", "item_ids"]
    )


def test_finds_longest_match_and_first_occurrence_per_item_suffix(spark):
    docs = [(n * 7 % 20, generate_text(n, 25, vocabulary=3)) for n in range(20)]
    items = [(1, generate_text(50, 12, vocabulary=3)), (2, f"unheard {docs[3][1]}")]
    expected = []
    for item_id, item_text in items:
        for offset in range(len(extract_terms(item_text))):
            neg_length, doc_id, position = min(
                (
                    -len(
                        commonprefix(
                            [extract_terms(item_text)[offset:], extract_terms(text)[i:]]
                        )
                    ),
                    doc_id,
                    i,
                )
                for doc_id, text in docs
                for i in range(25)
            )
            expected += [(str(item_id), offset, -neg_length, doc_id, position)] * bool(
                neg_length
            )
    actual = longest_matches(
        table(spark, [*docs, (None, "unheard")]), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(actual.collect(), expected)


def test_only_contaminated_documents_are_dropped(spark):
    docs = with_conflicting_columns(table(spark, [(1, "a b c"), (2, "a c"), (3, None)]))
    decontaminated = drop_contaminated(docs, table(spark, [(1, "B, c")], ITEMS_SCHEMA))
    assert decontaminated.columns == docs.columns
    assert_same_rows(decontaminated.collect(), docs.filter("doc_id > 1").collect())
    assert drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count() == 3
    assert (
        drop_contaminated(
            table(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
