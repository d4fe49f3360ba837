"""Find benchmark items in training documents with suffix arrays, and remove those documents.

The corpus is read in shards of whole documents. A word-level suffix array is built for each shard,
and every suffix of every benchmark item is binary-searched in it to find its longest exact match
and the match positions. The corpus is never shuffled. The benchmark is broadcast in blocks of about
``block_bytes``, and each block requires one pass over the corpus.

Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. The benchmark has
``item_id`` and ``text`` columns; ids are returned as strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from caseline.llm import arrays
from caseline.llm.batches import add_columns, map_texts
from caseline.llm.frames import text_bytes, unique_column_name
from caseline.llm.suffix_array import SuffixArray
from caseline.llm.words import ALPHANUMERIC, split_words
from caseline.operators.columns import union_by_name
from caseline.session import materialize

WINDOW = 10
BLOCK_BYTES = 4 << 20

_CONTAMINATION_SCHEMA = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"
_MATCH_SCHEMA = "item_id string, offset long, length long, doc_id long, position long"
# Code for a benchmark word missing from a shard's vocabulary. It sorts before all valid codes.
_ABSENT = -1


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the spans of each document that exactly match ``window`` or more benchmark words.

    Shorter items must match in full, and empty items match nothing. Adds ``n_words``, the merged
    ``hit_spans`` as word offsets (end exclusive), ``n_hit``, the sorted distinct ``item_ids`` and
    ``contaminated``. Items with a null id produce spans but are omitted from ``item_ids``. Rows are
    processed independently, so null and duplicate document ids do not affect the result.
    """
    match_column_types = {
        "hit_spans": "array<struct<start: long, end: long>>",
        "item_ids": "array<string>",
    }
    marked = docs.withColumns(
        {name: array().cast(dtype) for name, dtype in match_column_types.items()}
    )
    for block, is_last in _broadcast_blocks(benchmark, block_bytes):
        previous_matches = {name: col(name) for name in match_column_types}
        marked = add_columns(
            marked,
            partial(_mark_matches, block, window),
            _CONTAMINATION_SCHEMA,
            **previous_matches,
        )
        marked = marked if is_last else _materialize_block_result(marked, block)
    zero = lit(0).cast("long")
    hit_word_count = aggregate(
        "hit_spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return marked.withColumns(
        {"n_hit": hit_word_count, "contaminated": size("hit_spans") > 0}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return the documents with no benchmark match, with their columns unchanged."""
    row_col = unique_column_name(docs, "row")
    marked = mark_contamination(
        docs.select("text", struct("*").alias(row_col)), benchmark, window
    )
    return marked.filter("NOT contaminated").select(f"{row_col}.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest exact match in the corpus for each ``item_id`` and word ``offset``.

    Returns the match ``length`` in words and its first occurrence, ordered by ``doc_id`` and then
    word ``position``. Offsets with no match produce no row. Documents with a null id are skipped.
    """
    corpus = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), "text"
    )
    best_match = expr("min(struct(-length AS shortness, doc_id, position)) AS best")
    block_results = []
    for block, is_last in _broadcast_blocks(benchmark, block_bytes):
        shard_matches = map_texts(
            corpus, partial(_find_longest_matches, block), _MATCH_SCHEMA
        )
        suffix_matches = shard_matches.groupBy("item_id", "offset").agg(best_match)
        block_results.append(
            suffix_matches
            if is_last
            else _materialize_block_result(suffix_matches, block)
        )
    global_matches = (
        union_by_name(block_results)
        .groupBy("item_id", "offset")
        .agg(F.min("best").alias("best"))
    )
    return global_matches.selectExpr(
        "item_id", "offset", "-best.shortness AS length", "best.doc_id", "best.position"
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items: their ids and their flattened, dictionary-encoded words."""

    ids: list[str | None]
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


class _ShardSearch:
    """A shard's suffix array and the ``longest`` match length for each benchmark item suffix."""

    def __init__(self, texts: list[bytes], items: _BenchmarkBlock) -> None:
        words = split_words(texts, ALPHANUMERIC)
        self.word_counts = words.counts
        # End each document with a unique sentinel so matches cannot cross document boundaries.
        sentinels = len(words.vocabulary) + np.arange(len(texts))
        self.index = SuffixArray(np.insert(words.codes, words.offsets[1:], sentinels))
        self.doc_starts = words.offsets + np.arange(len(texts) + 1)

        code_mapping = pc.index_in(items.vocabulary, words.vocabulary).fill_null(
            _ABSENT
        )
        self.query = code_mapping.to_numpy()[items.codes]
        self.item_of = arrays.offsets_to_row_indices(items.offsets)
        starts = np.arange(len(self.query))
        suffix_lengths = items.offsets[self.item_of + 1] - starts
        self.longest = self.index.longest_matches(self.query, starts, suffix_lengths)

    def located(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert shard positions to document indices and word offsets within those documents."""
        doc_indices = np.searchsorted(self.doc_starts, positions, "right") - 1
        return doc_indices, positions - self.doc_starts[doc_indices]


def _broadcast_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[tuple[Broadcast, bool]]:
    """Broadcast the benchmark one block at a time, yielding ``(broadcast, is_last)``."""
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    items = items.filter("length(text) > 0").distinct()
    num_blocks = (items.agg(F.sum(length("text"))).first()[0] or 0) // block_bytes + 1
    for block_idx in range(num_blocks):
        rows = items.filter(pmod(xxhash64("*"), lit(num_blocks)) == block_idx).collect()
        words = split_words([row.text for row in rows], ALPHANUMERIC)
        block = _BenchmarkBlock(
            [row.item_id for row in rows], words.offsets, words.codes, words.vocabulary
        )
        yield benchmark.sparkSession.sparkContext.broadcast(
            block
        ), block_idx == num_blocks - 1


def _materialize_block_result(df: DataFrame, block: Broadcast) -> DataFrame:
    """Materialize a block's result so its broadcast can be safely destroyed."""
    materialized = materialize(df, "benchmark-pass")
    block.destroy()
    return materialized


def _mark_matches(
    block: Broadcast,
    window: int,
    texts: list[bytes],
    hit_spans: pa.Array,
    item_ids: pa.Array,
) -> list:
    items = block.value
    search = _ShardSearch(texts, items)
    min_lengths = np.minimum(np.diff(items.offsets), window)[search.item_of]
    matched = np.flatnonzero(search.longest >= min_lengths)
    low, high = search.index.occurrences(search.query, matched, min_lengths[matched])

    # Deduplicate benchmark windows so each is expanded into its occurrences only once.
    windows, window_indices = np.unique(
        np.stack([low, high, min_lengths[matched]]), axis=1, return_inverse=True
    )
    low, high, lengths = windows
    doc_indices, starts = search.located(
        search.index.order[arrays.concat_ranges(low, high - low)]
    )
    spans = (doc_indices, starts, starts + np.repeat(lengths, high - low))
    spans = map(np.concatenate, zip(spans, arrays.flatten_spans(hit_spans)))

    item_ids_by_doc = list(map(set, item_ids.to_pylist()))
    bounds = arrays.lengths_to_offsets(high - low)
    for window_idx, item_idx in set(
        zip(window_indices.ravel().tolist(), search.item_of[matched].tolist())
    ):
        for doc_idx in np.unique(
            doc_indices[bounds[window_idx] : bounds[window_idx + 1]]
        ).tolist():
            item_ids_by_doc[doc_idx].add(items.ids[item_idx])
    merged_spans = arrays.merge_spans(len(texts), *spans)
    return [
        search.word_counts,
        merged_spans,
        [sorted(ids - {None}) for ids in item_ids_by_doc],
    ]


def _find_longest_matches(
    block: Broadcast, texts: list[bytes], doc_id: pa.Array
) -> list:
    items = block.value
    doc_order = np.argsort(doc_id.to_numpy(), kind="stable")
    search = _ShardSearch([texts[i] for i in doc_order], items)
    matched = np.flatnonzero(search.longest)
    low, high = search.index.occurrences(search.query, matched, search.longest[matched])
    first_occurrences = [
        search.index.order[start:stop].min() for start, stop in zip(low, high)
    ]
    doc_indices, positions = search.located(np.array(first_occurrences, np.int64))
    item_indices = search.item_of[matched]
    item_ids = [items.ids[i] for i in item_indices]
    offsets = matched - items.offsets[item_indices]
    return [
        item_ids,
        offsets,
        search.longest[matched],
        doc_id.take(doc_order[doc_indices]),
        positions,
    ]
