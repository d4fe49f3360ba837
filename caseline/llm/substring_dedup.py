"""Exact substring deduplication using prefix-partitioned suffix trees.

The corpus's suffix tree is too large for one machine, so suffixes are partitioned by
variable-length prefix into groups that fit in a task, and each group's subtree is built
independently (Mansour et al., "ERA", 2011). An internal node at least ``window`` words deep (a deep
node) marks a duplicate, and all but its earliest leaf are removed. Overlapping leaves within a
document are merged into maximal duplicate spans.

Emitting every suffix with its first ``window`` words would shuffle ``window`` times the corpus
size. Instead, a suffix's key starts with its anchor: the n-gram with the smallest hash in that
window (a minimizer, Roberts et al., 2004). Equal windows have equal anchors, and adjacent suffixes
usually share an anchor, so they are shuffled together as a single text fragment.

1. Count fragments per anchor. Drop anchors with only one fragment, as they have no deep node.
2. For hot anchors that exceed the group size, extend the prefix with each suffix's own words.
3. Shuffle the fragments by prefix, and build the subtrees from the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    struct,
    when,
)

from caseline.llm import arrays
from caseline.llm.arrays import is_in_multi_row_run, mix64, run_bounds, is_run_start
from caseline.llm.batches import add_columns, map_groups, map_texts
from caseline.llm.frames import text_bytes, unique_column_name
from caseline.llm.words import VERBATIM, split_words
from caseline.session import materialize

WINDOW = 20

_MAX_DOC_ID = 2**63 - 1
_LOW_BITS = np.uint64(0xFFFFFFFF)
_DOC_KEY_SCHEMA = "doc_id long, version int"
_RESULT_SCHEMA = "n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    *,
    group_size: int = 4096,
    max_prefixes: int = 1_000_000,
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id`` or an earlier start in the same text, based on the original
    input. Words are delimited by ASCII whitespace and compared verbatim; whitespace around a
    removed span is preserved. Adds ``n_words``, ``n_removed`` and ``repeats`` (the removed word
    spans). Null text becomes an empty string.

    Null ids sort last. Rows with the same id are ordered by a hash of their text, and exact
    duplicate rows all get the same result.

    A prefix is extended while it has more than ``group_size`` fragments. To bound the broadcast
    size, only the ``max_prefixes`` most frequent hot prefixes are extended. Any other group is
    processed unsplit and holds less than ``1 / max_prefixes`` of the corpus.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    id_col, version_col, spans_col = (
        unique_column_name(docs, name) for name in ("place", "version", "spans")
    )
    id_key = coalesce("doc_id", lit(_MAX_DOC_ID))
    version_key = F.hash(text_bytes())
    corpus_cols = (id_key.alias("doc_id"), version_key.alias("version"), "text")
    corpus = docs.select(*corpus_cols)
    # Both joins use ``docs`` unchanged so that Spark can reuse a single shuffle.
    join_condition = (id_key == col(id_col)) & (version_key == col(version_col))

    shared_fragments = _find_shared_fragments(corpus, window, group_size)
    hot_prefixes = _find_hot_prefixes(
        corpus, shared_fragments, window, group_size, max_prefixes
    )
    fragments_by_doc = shared_fragments.groupBy("doc_id", "version").agg(
        collect_set("fragment")
    )
    candidate_docs = docs.join(
        fragments_by_doc.toDF(id_col, version_col, spans_col), join_condition
    )
    fragments = map_texts(
        candidate_docs.select(*corpus_cols, col(spans_col).alias("wanted")),
        partial(
            _split_fragments,
            window,
            docs.sparkSession.sparkContext.broadcast(hot_prefixes),
        ),
        f"prefix long, {_DOC_KEY_SCHEMA}, start long, suffixes int, text binary",
    )
    duplicate_spans = map_groups(
        fragments,
        ["prefix", "doc_id", "version", "start"],
        partial(_find_duplicate_spans, window),
        f"{_DOC_KEY_SCHEMA}, start long, end long",
    )
    spans_by_doc = duplicate_spans.groupBy("doc_id", "version").agg(
        collect_set(struct("start", "end"))
    )
    joined_df = docs.join(
        spans_by_doc.toDF(id_col, version_col, spans_col), join_condition, "left"
    )
    deduped_df = add_columns(
        joined_df, _remove_spans, _RESULT_SCHEMA, spans=col(spans_col)
    )
    return deduped_df.withColumn("text", col("text").cast("string")).drop(
        id_col, version_col, spans_col
    )


@dataclass(frozen=True)
class _HotPrefixes:
    """Sorted hashes of the anchors and extended prefixes that are too frequent for one group.

    ``first`` has one column per extended prefix in ``longer``: the doc id, version and word offset
    of its first occurrence.
    """

    anchors: np.ndarray
    longer: np.ndarray
    first: np.ndarray


class _Suffixes:
    """A batch's suffixes of at least ``window`` words, in order, and their fragment boundaries."""

    def __init__(self, texts: list[bytes], window: int) -> None:
        self.window = window
        self.words = split_words(texts, VERBATIM)
        self.text_of, self.starts = self.words.windows(window)
        anchor_length = max(2 * window // 5, 1)
        ngram_hashes = self.words.gram_hashes(range(anchor_length))
        # Pack the position into the low bits so the minimum carries its index and ties break left.
        minimizers = ngram_hashes & ~_LOW_BITS | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window - anchor_length + 1 - width):
            minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        anchor_positions = (minimizers[self.starts] & _LOW_BITS).view(np.int64)
        self.anchors = ngram_hashes[anchor_positions].view(np.int64)
        self.opens_fragment = is_run_start(anchor_positions)

    def offsets(self, suffixes: np.ndarray) -> np.ndarray:
        """Return the word offset of each suffix within its text."""
        return self.starts[suffixes] - self.words.offsets[self.text_of[suffixes]]

    def longer_prefixes(self, suffixes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffixes' prefix hashes, extended by a quarter of the window at a time."""
        prefixes = self.anchors[suffixes].view(np.uint64)
        starts = self.starts[suffixes]
        for chunk in np.array_split(np.arange(self.window), min(self.window, 4)):
            for offset in chunk:
                prefixes = mix64(prefixes + self.words.hashes[starts + offset])
            yield prefixes.view(np.int64)


def _find_shared_fragments(
    corpus: DataFrame, window: int, group_size: int
) -> DataFrame:
    """Return the fragments that share an anchor, each identified by its starting word offset."""
    anchors = map_texts(
        corpus,
        partial(_count_anchors, window),
        f"prefix long, n int, {_DOC_KEY_SCHEMA}, fragment int",
    )
    counts_df = anchors.withColumn("n", F.sum("n").over(Window.partitionBy("prefix")))
    hot_anchor = when(col("n") > group_size, struct("n", "prefix")).alias("crowded")
    shared_fragments = counts_df.filter("n <> 1").select(
        "doc_id", "version", "fragment", hot_anchor
    )
    return materialize(shared_fragments, "shared-fragments")


def _count_anchors(
    window: int, texts: list[bytes], doc_id: pa.Array, version: pa.Array
) -> list:
    """Return one row per fragment, with each anchor's batch count pre-aggregated on its first row.

    The remaining rows are already known to be shared. They get a count of 0 and a salted prefix to
    avoid skew: a hot anchor sends only one row per batch to the task that sums it.
    """
    suffixes = _Suffixes(texts, window)
    fragments = np.flatnonzero(suffixes.opens_fragment)
    fragments = fragments[np.argsort(suffixes.anchors[fragments])]
    anchors = suffixes.anchors[fragments]
    text_indices = suffixes.text_of[fragments]
    is_first = is_run_start(anchors)
    offsets = suffixes.offsets(fragments)
    run_starts, run_ends = run_bounds(is_first)
    counts = np.zeros(len(fragments), np.int32)
    counts[run_starts] = run_ends - run_starts
    doc_ids = doc_id.to_numpy()[text_indices]
    prefixes = np.where(is_first, anchors, _make_salted_keys(doc_ids, offsets))
    # Restore text order, which compresses much better in the shuffle.
    order = np.argsort(fragments)
    return [
        prefixes[order],
        counts[order],
        doc_ids[order],
        version.take(text_indices[order]),
        offsets[order],
    ]


def _find_hot_prefixes(
    corpus: DataFrame,
    shared_fragments: DataFrame,
    window: int,
    group_size: int,
    limit: int,
) -> _HotPrefixes:
    def collect_top_prefixes(counts_df: DataFrame, *columns: str) -> np.ndarray:
        top_df = (
            counts_df.orderBy(desc("n"), "prefix")
            .limit(limit)
            .select("prefix", *columns)
        )
        return (
            np.array(sorted(top_df.collect()), np.int64)
            .reshape(-1, len(columns) + 1)
            .T.copy()
        )

    (anchors,) = collect_top_prefixes(
        shared_fragments.filter("crowded IS NOT NULL").select("crowded.*").distinct()
    )
    if not len(anchors):
        return _HotPrefixes(anchors, anchors, np.empty((3, 0), np.int64))
    count_prefixes = partial(
        _count_extended_prefixes,
        window,
        corpus.sparkSession.sparkContext.broadcast(anchors),
    )
    counts_df = (
        map_texts(
            corpus,
            count_prefixes,
            f"prefix long, n long, {_DOC_KEY_SCHEMA}, start long",
        )
        .groupBy("prefix")
        .agg(expr("sum(n) AS n"), expr("min(struct(doc_id, version, start)) AS first"))
        .filter(col("n") > group_size)
    )
    extended_prefixes = collect_top_prefixes(
        counts_df, "first.doc_id", "first.version", "first.start"
    )
    return _HotPrefixes(anchors, extended_prefixes[0], extended_prefixes[1:])


def _count_extended_prefixes(
    window: int,
    anchors: Broadcast,
    texts: list[bytes],
    doc_id: pa.Array,
    version: pa.Array,
) -> list:
    """Return the per-batch count and first position of each extended prefix of a hot anchor."""
    suffixes = _Suffixes(texts, window)
    hot_indices = np.flatnonzero(_isin_sorted(suffixes.anchors, anchors.value))
    positions = _get_suffix_positions(suffixes, hot_indices, doc_id, version)
    order = np.lexsort(positions[::-1])
    blocks = []
    for prefixes in suffixes.longer_prefixes(hot_indices[order]):
        unique_prefixes, first_indices, counts = np.unique(
            prefixes, return_index=True, return_counts=True
        )
        blocks.append(
            np.vstack([unique_prefixes, counts, positions[:, order[first_indices]]])
        )
    return list(np.hstack(blocks))


def _split_fragments(
    window: int,
    crowded: Broadcast,
    texts: list[bytes],
    doc_id: pa.Array,
    version: pa.Array,
    wanted: pa.Array,
) -> list:
    """Return the fragments in ``wanted`` with their text, split wherever the prefix changes.

    A prefix that is still hot at the full window length is itself a deep node. Its later
    occurrences need no subtree, so they are emitted with salted keys and no text. Its first
    occurrence is not emitted.
    """
    suffixes = _Suffixes(texts, window)
    text_indices, offsets = arrays.flatten_lists(wanted)
    run_starts, run_ends = run_bounds(suffixes.opens_fragment)
    is_requested = np.isin(
        suffixes.starts[run_starts],
        suffixes.words.offsets[text_indices] + offsets.to_numpy(),
    )
    indices = arrays.concat_ranges(
        run_starts[is_requested], (run_ends - run_starts)[is_requested]
    )
    positions = _get_suffix_positions(suffixes, indices, doc_id, version)

    prefixes, is_deep_node = _assign_group_prefixes(suffixes, indices, crowded.value)
    first_positions = crowded.value.first[
        :, np.searchsorted(crowded.value.longer, prefixes[is_deep_node])
    ]
    should_emit = np.ones(len(indices), bool)
    should_emit[is_deep_node] = (positions[:, is_deep_node] != first_positions).any(
        axis=0
    )
    prefixes[is_deep_node] = 0

    is_first = (
        is_run_start(prefixes, is_deep_node, should_emit)
        | suffixes.opens_fragment[indices]
    )
    run_starts, run_ends = (
        bounds[should_emit[is_first]] for bounds in run_bounds(is_first)
    )
    doc_ids, versions, starts = positions[:, run_starts]
    ends = starts + run_ends - run_starts + window - 1
    byte_ranges = suffixes.words.byte_ranges(
        suffixes.text_of[indices[run_starts]], starts, ends
    )
    fragment_texts = [
        b"" if is_known_duplicate else texts[text_index][start:end]
        for is_known_duplicate, (text_index, start, end) in zip(
            is_deep_node[run_starts].tolist(), byte_ranges
        )
    ]
    group_keys = np.where(
        is_deep_node[run_starts],
        _make_salted_keys(doc_ids, starts),
        prefixes[run_starts],
    )
    return [
        group_keys,
        doc_ids,
        versions,
        starts,
        run_ends - run_starts,
        fragment_texts,
    ]


def _assign_group_prefixes(
    suffixes: _Suffixes, indices: np.ndarray, crowded: _HotPrefixes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's shortest non-hot prefix, and whether even its longest prefix is hot."""
    prefixes = suffixes.anchors[indices]
    is_hot = _isin_sorted(prefixes, crowded.anchors)
    hot_indices = np.flatnonzero(is_hot)
    for extended_prefixes in suffixes.longer_prefixes(indices[hot_indices]):
        is_still_hot = is_hot[hot_indices]
        prefixes[hot_indices[is_still_hot]] = extended_prefixes[is_still_hot]
        is_hot[hot_indices] = is_still_hot & _isin_sorted(
            extended_prefixes, crowded.longer
        )
    return prefixes, is_hot


def _find_duplicate_spans(
    window: int,
    texts: list[bytes],
    prefix: pa.Array,
    doc_id: pa.Array,
    version: pa.Array,
    start: pa.Array,
    suffixes: pa.Array,
) -> list:
    """Return the word spans covered by all but the first leaf of each deep node in these groups.

    The fragments of each group must be in corpus order.
    """
    words = split_words(texts, VERBATIM)
    fragments, starts = words.windows(window)
    positions = np.stack([column.to_numpy() for column in (doc_id, version, start)])
    group_ids = np.cumsum(is_run_start(prefix.to_numpy()))[fragments]
    leaves, is_first = _find_deep_nodes(words.codes, starts, group_ids, window)

    leaf_positions = positions[:, fragments[leaves]]
    leaf_positions[2] += starts[leaves] - words.offsets[fragments[leaves]]
    first_indices = np.maximum.accumulate(np.arange(len(leaves)) * is_first)
    duplicates = np.sort(
        leaves[(leaf_positions != leaf_positions[:, first_indices]).any(axis=0)]
    )

    run_starts, run_ends = run_bounds(
        is_run_start(fragments[duplicates], duplicates - np.arange(len(duplicates)))
    )
    spans = positions[:, fragments[duplicates[run_starts]]]
    spans[2] += (
        starts[duplicates[run_starts]]
        - words.offsets[fragments[duplicates[run_starts]]]
    )
    is_known_duplicate = words.counts == 0
    spans = np.hstack([spans, positions[:, is_known_duplicate]])
    lengths = np.concatenate(
        [run_ends - run_starts, suffixes.to_numpy()[is_known_duplicate]]
    )
    return [*spans, spans[2] + lengths + window - 1]


def _find_deep_nodes(
    codes: np.ndarray, starts: np.ndarray, nodes: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the subtrees under ``nodes`` top-down to a depth of ``max_depth`` words.

    Each iteration reads the next words of all suffixes and splits every node on them. A suffix
    that is alone on its branch is a leaf and is pruned; with fewer nodes, more words can be packed
    into each sort key. Returns the leaves under the internal nodes that reach ``max_depth``,
    grouped by node and in input order, and a mask marking the first leaf of each node.
    """
    leaves = np.arange(len(starts))
    depth = 0
    bits_per_word = int(codes.max(initial=1)).bit_length()
    while depth < max_depth and len(leaves):
        next_depth = min(
            max_depth, depth + (63 - int(nodes.max()).bit_length()) // bits_per_word
        )
        for offset in range(depth, next_depth):
            nodes = nodes << bits_per_word | codes[starts + offset]
        order = np.argsort(nodes, kind="stable")
        is_branch_start = is_run_start(nodes[order])
        is_internal = is_in_multi_row_run(is_branch_start)
        order = order[is_internal]
        nodes = np.cumsum(is_branch_start)[is_internal]
        depth = next_depth
        leaves, starts = leaves[order], starts[order]
    return leaves, is_run_start(nodes)


def _remove_spans(texts: list[bytes], spans: pa.Array) -> list:
    words = split_words(texts, VERBATIM)
    merged_spans = arrays.merge_spans(len(texts), *arrays.flatten_spans(spans))
    text_indices, starts, ends = arrays.flatten_spans(merged_spans)
    kept_parts = [[] for _ in texts]
    cursors = [0] * len(texts)
    for text_index, start, end in words.byte_ranges(text_indices, starts, ends):
        kept_parts[text_index].append(texts[text_index][cursors[text_index] : start])
        cursors[text_index] = end
    deduped_texts = [
        b"".join([*parts, text[cursor:]])
        for parts, text, cursor in zip(kept_parts, texts, cursors)
    ]
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    return [words.counts, n_removed, merged_spans, deduped_texts]


def _get_suffix_positions(
    suffixes: _Suffixes, indices: np.ndarray, doc_id: pa.Array, version: pa.Array
) -> np.ndarray:
    """Return the doc id, version and word offset of the selected suffixes as a (3, n) array."""
    text_indices = suffixes.text_of[indices]
    offsets = suffixes.offsets(indices)
    return np.stack(
        [doc_id.to_numpy()[text_indices], version.to_numpy()[text_indices], offsets]
    )


def _make_salted_keys(doc_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return uniformly distributed shuffle keys for rows that do not need to be co-located."""
    return mix64(mix64(doc_ids.astype(np.uint64)) + offsets.astype(np.uint64)).view(
        np.int64
    )


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Test membership in a sorted array, which ``np.isin`` would re-sort for every batch."""
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values
