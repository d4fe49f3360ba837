from __future__ import annotations

import pytest

from caseline.llm.substring_dedup import remove_duplicate_substrings
from tests.llm import corpus
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows


def reference_substring_dedup(docs: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        words, removed = words_of(text), set()
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed.update(range(i, i + window))
            seen.add(ngram)
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, text] = (doc_id, len(words), len(removed), remaining_text)
    return [results[doc] for doc in docs]


def make_repetitive_documents() -> list[tuple]:
    footer = generate_text(1, 45)
    pages = (
        f"{generate_text(n + 10, n % 30)} {footer} {generate_text(n % 4 + 2, 9)}"
        for n in range(60)
    )
    docs = [(n * 7 % 60, page) for n, page in enumerate(pages)]
    docs += [(100 + n, generate_text(n, 150, vocabulary=2)) for n in range(20)]
    docs += [
        (200, "x " * 3000),
        (201, "a b\nc " * 40),
        (202, generate_text(1, 19)),
        (203, generate_text(1, 20)),
    ]
    docs += [
        (204, footer.upper()),
        (205, f"{generate_text(500, 25)} and {generate_text(500, 25)}"),
        (None, footer),
    ]
    return docs + make_edge_case_documents()


@pytest.mark.parametrize(
    "window, group_size, max_prefixes",
    [(20, 4096, 1000), (20, 3, 1000), (20, 3, 9), (3, 20, 1000)],
)
def test_dedup_matches_reference_regardless_of_suffix_grouping(
    spark, window, group_size, max_prefixes
):
    docs = make_repetitive_documents()
    rows = remove_duplicate_substrings(
        with_conflicting_columns(table(spark, docs).repartition(3)),
        window,
        group_size=group_size,
        max_prefixes=max_prefixes,
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(words_of(r.text))) for r in rows
    ]
    assert_same_rows(actual, reference_substring_dedup(docs, window))
    corpus.assert_preserves_input_columns(rows, replaced=["n_words"])


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = table(spark, [(1, " a b\tc d\n"), (2, "é\na b c d\n\nb c! a b")])
    rows = remove_duplicate_substrings(docs, window=2).orderBy("doc_id").collect()
    assert [(row.text, row.repeats) for row in rows] == [
        (" a b\tc d\n", []),
        ("é\n\n\nb c! ", [(1, 5), (7, 9)]),
    ]


def test_reuses_text_shuffle_for_both_joins(spark, tmp_path, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    table(spark, [(1, generate_text(1, 30)), (2, generate_text(1, 40))]).write.parquet(
        str(tmp_path / "docs")
    )
    deduplicated = remove_duplicate_substrings(
        spark.read.parquet(str(tmp_path / "docs"))
    )
    assert sorted(row.n_removed for row in deduplicated.collect()) == [0, 30]
    assert "ReusedExchange" in corpus.get_executed_plan(deduplicated)


def test_handles_empty_input_and_null_text(spark):
    assert remove_duplicate_substrings(table(spark, [])).collect() == []
    assert remove_duplicate_substrings(table(spark, [(1, None)])).collect() == [
        (1, "", 0, 0, [])
    ]
