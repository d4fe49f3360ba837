from __future__ import annotations

from itertools import accumulate, groupby

import pytest

from caseline.llm.sharding import assign_shards, with_sizes, write_shards
from tests.llm import corpus
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("odd", [False, True])
def test_shards_are_contiguous_gapless_and_balanced_within_one_row(spark, odd):
    docs = [
        (n * 7 % 300, generate_text(n % 3 and n, n % 40)) for n in range(300)
    ] + make_edge_case_documents() * odd
    sharded = assign_shards(with_sizes(with_conflicting_columns(table(spark, docs))), 7)
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    assert_same_rows([(row.doc_id, row.text) for row in rows], docs)
    ids = [row.doc_id for row in rows]
    assert ids == [None] * ids.count(None) + sorted(n for n in ids if n is not None)
    sizes = [len((row.text or "").encode()) + 1 for row in rows]
    assert [row.byte_offset + row.size for row in rows] == list(accumulate(sizes))
    for shard, shard_rows in groupby(rows, lambda row: row.shard):
        shard_rows = list(shard_rows)
        assert 0 <= shard < 7 and [row.slot for row in shard_rows] == list(
            range(len(shard_rows))
        )
        assert abs(sum(row.size for row in shard_rows) - sum(sizes) / 7) <= max(sizes)
    corpus.assert_preserves_input_columns(rows, replaced=["shard", "slot", "size"])
    assert "Python" not in corpus.get_executed_plan(sharded)


def test_writes_one_directory_per_shard(spark, tmp_path):
    write_shards(
        table(spark, [(n, "same") for n in range(6)]), 3, str(tmp_path / "shards")
    )
    written = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "shard", "slot"
    )
    assert_same_rows(written.collect(), [(n, n // 2, n % 2) for n in range(6)])


def test_empty_input_returns_no_shards(spark):
    assert assign_shards(with_sizes(table(spark, [])), 4).collect() == []
