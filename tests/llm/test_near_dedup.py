from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from caseline.llm.components import connected_components
from caseline.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from caseline.llm.shingles import TensoredBands, compute_shingle_sets
from tests.llm.corpus import (
    lower,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import assert_same_rows


def shingles(text: str | None) -> set[tuple]:
    words = words_of(lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_duplicate_groups(docs: list[tuple], threshold_pct: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    group_ids = {doc_id: doc_id for doc_id, _ in docs}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if (
            a
            and None not in (id_a, id_b)
            and 100 * len(a & b) >= threshold_pct * len(a | b)
        ):
            low, high = sorted((group_ids[id_a], group_ids[id_b]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(ngrams), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, ngrams in shingle_sets
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(0, len(words), 12), n_edits):
        words[i] = rng.choice(["this", "that"])
    return " ".join(words)


@pytest.mark.parametrize("block_documents", [512, 6])
def test_groups_match_all_pairs_comparison(spark, block_documents):
    chain = generate_text(2, 400).split()
    template = generate_text(3, 90)
    docs = [
        (n * 7 % 90, apply_random_edits(generate_text(1, 120), n, n % 5))
        for n in range(90)
    ]
    docs += [
        (100 + n * 5 % 12, " ".join(chain[10 * n : 10 * n + 200])) for n in range(12)
    ]
    docs += [(200 + n, f"{template} {generate_text(200 + n, 25)}") for n in range(40)]
    docs += [
        (300, generate_text(4, 104)),
        (301, generate_text(4, 89)),
        (302, generate_text(5, 104)),
        (303, generate_text(5, 88)),
    ]
    docs += [
        (400, "Two words"),
        (401, " two\nWORDS "),
        (402, "É"),
        (403, "é"),
        *make_edge_case_documents(),
    ]
    config = SimilarityConfig(0.85, block_documents=block_documents)
    rows = group_near_duplicates(
        with_conflicting_columns(table(spark, docs)), config
    ).collect()
    assert_same_rows(rows, reference_duplicate_groups(docs, 85))
    assert {(301, 85, 300, False), (303, 84, 303, True)} <= set(rows)


def test_lsh_miss_rate_matches_theoretical_rate():
    bands = TensoredBands(halves=4, width=3)
    texts = [
        generate_text(seed, length).encode()
        for seed in range(1500)
        for length in (104, 64)
    ]
    keys = bands.half_keys(compute_shingle_sets(texts, 5))
    collisions = keys[0::2] == keys[1::2]
    missed = ~(collisions[:, :4].any(axis=1) & collisions[:, 4:].any(axis=1))
    assert np.mean(missed) == pytest.approx(bands.miss_rate(0.6), abs=0.04)


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(100, 130)), (500, 500)]
    actual = connected_components(table(spark, edges, "node long, peer long"))
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 999]
    ]
    assert_same_rows(actual.collect(), expected)


def test_keeps_one_document_per_group(spark):
    expected = [
        (1, generate_text(1, 100)),
        (3, generate_text(3, 50)),
        (4, None),
        (5, None),
        (None, generate_text(1, 100)),
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            [
                *expected,
                (2, generate_text(1, 85)),
                expected[1],
                (6, generate_text(3, 50)),
            ],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.collect(),
        with_conflicting_columns(table(spark, expected)).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
