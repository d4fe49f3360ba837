from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from caseline.llm import quality, queries, query_sql
from caseline.llm.bpe import SPLIT_PATTERN
from caseline.llm.vocabulary import resolve_vocabulary_file
from tests.support.compare import assert_same_rows, run_sql

SQL = {
    queries.benchmark_overlap: query_sql.BENCHMARK_OVERLAP_SQL,
    queries.balanced_shards: query_sql.SHARD_PLACES_SQL,
    queries.url_verdicts: query_sql.URL_VERDICTS_SQL,
    queries.repeated_passages: query_sql.REPEATED_PASSAGES_SQL,
    queries.near_duplicates: query_sql.NEAR_DUPLICATES_SQL,
}


def column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("query", SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    columns, expected = run_sql(sample_dir, SQL[query])
    assert_same_rows(query(spark, sample_dir).select(columns).collect(), expected)


def test_predicts_toxicity_on_holdout_split(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert pairs.count((1, 1)) > pairs.count((1, 0))
    assert pairs.count((0, 1)) < 0.05 * pairs.count((0, 0))


def test_quality_verdicts_match_labels(spark, sample_dir):
    labels = column_by_id(sample_dir, "labels", "quality")
    rows = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    matches = [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
    assert sum(matches) > 0.98 * len(matches)


def test_quality_rules_generalize_to_holdout_split(spark, sample_dir):
    docs = queries.read_corpus_table(spark, sample_dir, "documents")
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    rules = quality.learn_quality_rules(docs, labels.filter("doc_id % 3 <> 0"))
    evaluated = quality.evaluate_quality(
        docs.join(labels.filter("doc_id % 3 = 0"), "doc_id"), rules
    )
    pairs = [
        (row.quality, row.kept) for row in evaluated.filter("NOT base_failed").collect()
    ]
    assert pairs.count((0, False)) > 3 * pairs.count((0, True))
    assert pairs.count((1, False)) < 0.02 * pairs.count((1, True))


def test_bpe_token_ids_match_tiktoken(spark, sample_dir):
    lines = map(
        bytes.split,
        resolve_vocabulary_file(queries.BPE_RANKS_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = column_by_id(sample_dir, "documents", "text")
    encoded = {
        doc_id: reference.encode_ordinary(text or "") for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), hashlib.sha256(pack_token_ids(ids)).hexdigest())
        for doc_id, ids in encoded.items()
    ]
    actual = queries.byte_pair_round_trip(spark, sample_dir).drop("decoded_sha256")
    assert_same_rows(actual.collect(), expected)


def test_decoded_digest_matches_original_text(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    actual = queries.byte_pair_round_trip(spark, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest())
        for doc_id, text in texts.items()
    ]
    assert_same_rows(actual.collect(), expected)


def test_token_stream_covers_all_documents_without_gaps(spark, sample_dir):
    rows = sorted(queries.token_file_index(spark, sample_dir).collect())
    assert [row.doc_id for row in rows] == sorted(
        column_by_id(sample_dir, "documents", "text")
    )
    assert [row.start for row in rows] == [
        0,
        *(row.start + row.n_tokens for row in rows[:-1]),
    ]
    encode = Tokenizer.from_file(
        str(resolve_vocabulary_file(queries.WORD_TOKENIZER_FILE))
    ).encode
    texts = column_by_id(sample_dir, "documents", "text")
    for row in rows:
        ids = [*encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.n_tokens, row.ids_crc32) == (
            len(ids),
            zlib.crc32(pack_token_ids(ids)),
        )


def test_base_digest_covers_all_non_term_spans(spark, sample_dir):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    for row in rows:
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert len(base_spans) == row.n_email + row.n_ip + row.n_card + row.n_phone
        assert base_spans or not row.spans
    assert any("term" in row.spans for row in rows)
