"""Cluster near-duplicate documents using MinHash LSH with tensored banding and exact verification.

1. Sketch each text as two collections of half keys. Documents with identical shingle sets are
   deduplicated to one representative.
2. Drop half keys unique to one document, and identify the rest by the minimum id of the documents
   that share them. Each (left, right) pair of these ids is a bucket, so hash tables that would hold
   the same documents collapse into one.
3. Compare the candidates of each bucket, in blocks of bounded size, and keep a spanning forest.
4. In a multi-block bucket, compare the documents still outside its largest component against all
   blocks. This loses no edges, and a huge cluster of near duplicates still takes linear time.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, expr, least, xxhash64
from xxhash import xxh3_128_digest

from caseline.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    run_bounds,
    is_run_start,
)
from caseline.llm.batches import map_groups, map_texts
from caseline.llm.components import connected_components
from caseline.llm.frames import materialize_lookup_table, unique_column_name
from caseline.llm.shingles import (
    RIGHT_SHIFT,
    TensoredBands,
    merge_similar,
    compute_shingle_sets,
)
from caseline.session import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection."""

    # Minimum Jaccard similarity between the shingle sets of two near duplicates.
    similarity: float = 0.8
    shingle_words: int = 5
    # False negative rate for a pair exactly at the threshold. It falls steeply above it.
    miss_rate: float = 1e-6
    # Target documents and shingles per block. Blocks of long documents hold fewer documents.
    block_documents: int = 512
    block_shingles: int = 1 << 19

    @property
    def bands(self) -> TensoredBands:
        """The LSH banding scheme that achieves ``miss_rate``."""
        return TensoredBands.for_similarity(self.similarity, self.miss_rate)

    @property
    def ratio(self) -> Fraction:
        """The similarity as a fraction, so that comparisons at the threshold are exact."""
        return Fraction(self.similarity).limit_denominator(10_000)


def group_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle counts
    as one shingle; a null or blank text has none and matches nothing. ``component_id`` is the
    minimum document id in the connected component, and the document with that id is kept.

    Rows with a null id are kept and have no component. Rows that share an id are each assigned by
    their own text, and components labelled with that id are treated as one.
    """
    return _assign_components(docs, likeness).drop("row_key")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each cluster, with its columns unchanged.

    If that document has duplicate rows, only one is kept.
    """
    id_col, row_key_col, kept_col = (
        unique_column_name(docs, name) for name in ("id", "row_key", "kept")
    )
    duplicate_keys = (
        _assign_components(docs, likeness)
        .filter("doc_id IS NOT NULL AND n_shingles > 0")
        .groupBy("doc_id", "row_key", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    duplicate_keys = materialize_lookup_table(
        duplicate_keys.toDF(id_col, row_key_col, kept_col), "contested-documents"
    )
    join_condition = (col("doc_id") == col(id_col)) & (
        xxhash64("text") == col(row_key_col)
    )
    unique_docs = docs.join(duplicate_keys, join_condition, "left_anti")
    retained_keys = duplicate_keys.filter(kept_col)
    if retained_keys.isEmpty():
        return unique_docs
    duplicate_rows = docs.join(retained_keys, join_condition, "left_semi")
    return unique_docs.union(duplicate_rows.dropDuplicates(["doc_id", "text"]))


def _assign_components(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    corpus = docs.select(col("doc_id").cast("long"), "text")
    sketches = map_texts(
        corpus.withColumn("row_key", xxhash64("text")),
        partial(_compute_sketches, likeness),
        "doc_id long, row_key long, n_shingles long, digest binary, halves array<long>",
    )
    sketches = materialize(sketches, "sketches")
    valid_sketches = sketches.filter("digest IS NOT NULL")
    representatives = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), expr("count(*) n")
    )
    representatives = materialize_lookup_table(
        representatives.filter("n > 1").drop("n"), "copies"
    )
    nodes = sketches.join(representatives, "digest", "left").selectExpr(
        "*", "coalesce(original, doc_id) AS node"
    )

    members = _assign_buckets(
        nodes.filter("digest IS NOT NULL AND node = doc_id"), likeness
    )
    candidate_ids = materialize_lookup_table(
        members.select("doc_id").distinct(), "candidates"
    )
    texts = materialize(
        corpus.join(candidate_ids, "doc_id", "left_semi").distinct(), "candidate-texts"
    )
    components = connected_components(
        _find_similarity_edges(_split_buckets_into_blocks(members), texts, likeness)
    )
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = _build_cross_component_tiles(
            multi_block_members, components, texts, likeness
        )
        components = connected_components(
            components.union(_find_similarity_edges(tiles, texts, likeness))
        )

    assignments = nodes.join(
        materialize_lookup_table(components, "components"), "node", "left"
    )
    component_expr = "if(digest IS NULL, doc_id, coalesce(peer, node))"
    return assignments.selectExpr(
        "doc_id",
        "n_shingles",
        f"{component_expr} AS component_id",
        f"doc_id <=> {component_expr} AS kept",
        "row_key",
    )


def _assign_buckets(sketches: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the members of each multi-document ``bucket``, along with its number of ``blocks``.

    A member's ``mask`` is a bitmask of the half keys that assigned it to the bucket.
    """
    keys_per_side = likeness.bands.halves
    weight_expr = f"greatest(n_shingles / {likeness.block_shingles}, 1 / {likeness.block_documents})"
    half_keys = sketches.selectExpr(
        "doc_id", f"{weight_expr} AS weight", "posexplode(halves) (slot, half)"
    )
    key_owners = half_keys.groupBy("half").agg(
        F.min("doc_id").alias("owner"), expr("count(*) n")
    )
    key_owners = materialize_lookup_table(
        key_owners.filter("n > 1").drop("n"), "half-key-owners"
    )

    bit_expr = f"shiftleft(1L, if(slot < {keys_per_side}, slot, slot - {keys_per_side} + {RIGHT_SHIFT}))"
    collect_template = "collect_list(struct(owner, mask)) FILTER (WHERE {})"
    members = (
        half_keys.join(key_owners, "half")
        .groupBy("doc_id", "owner", expr(f"slot < {keys_per_side}").alias("is_left"))
        .agg(expr(f"bit_or({bit_expr}) AS mask"), F.max("weight").alias("weight"))
        .groupBy("doc_id")
        .agg(
            expr(collect_template.format("is_left")).alias("lefts"),
            expr(collect_template.format("NOT is_left")).alias("rights"),
            F.max("weight").alias("weight"),
        )
        .withColumn("one", explode("lefts"))
        .withColumn("other", explode("rights"))
        .selectExpr(
            "xxhash64(one.owner, other.owner) AS bucket",
            "doc_id",
            "one.mask | other.mask AS mask",
            "weight",
        )
    )
    members = materialize(members, "bucket-members")
    bucket_sizes = members.groupBy("bucket").agg(
        _block_count().alias("blocks"), expr("count(*) n")
    )
    return members.join(
        materialize_lookup_table(
            bucket_sizes.filter("n > 1").drop("n"), "bucket-sizes"
        ),
        "bucket",
    )


def _block_count() -> Column:
    """Return a bucket's block count, capped so that very long documents still share blocks."""
    return ceil(least(F.sum("weight"), count("*") / 2))


def _split_buckets_into_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition buckets into blocks, splitting multi-block buckets twice so blocks overlap."""
    replicated = members.selectExpr(
        "*", "explode(sequence(1, int(least(blocks, 2)))) AS deal"
    )
    tile_expr = (
        "xxhash64(bucket, deal, pmod(xxhash64(bucket, deal, doc_id), blocks)) AS tile"
    )
    return replicated.selectExpr(tile_expr, "doc_id", "mask", "doc_id AS label")


def _build_cross_component_tiles(
    multi_block_members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Pair each block of documents outside a bucket's largest component with each member block.

    Any edge that could still connect two components has at least one endpoint outside the largest
    component.
    """
    members = (
        multi_block_members.join(
            _find_unmatchable_docs(multi_block_members, texts, likeness),
            "doc_id",
            "left_anti",
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "bucket", "doc_id", "mask", "weight", "coalesce(peer, doc_id) AS label"
        )
    )
    members = materialize(members, "crowded-members")
    plans = (
        members.groupBy("bucket", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            expr("max_by(label, weight) AS largest"),
            expr("ceil(sum(weight)) AS all_blocks"),
            expr("ceil(sum(weight) - max(weight)) AS outer_blocks"),
        )
    )
    with_plans = members.join(
        materialize_lookup_table(plans.filter("outer_blocks > 0"), "bucket-plans"),
        "bucket",
    )
    member_tiles = with_plans.selectExpr(
        "*",
        "explode(sequence(0, outer_blocks - 1)) AS row",
        "pmod(xxhash64(bucket, doc_id), all_blocks) AS column",
    )
    small_component_tiles = with_plans.filter("label <> largest").selectExpr(
        "*",
        "pmod(xxhash64(doc_id, bucket), outer_blocks) AS row",
        "explode(sequence(0, all_blocks - 1)) AS column",
    )
    tile_expr = "xxhash64(bucket, row, column) AS tile"
    return (
        member_tiles.union(small_component_tiles)
        .selectExpr(tile_expr, "doc_id", "mask", "label")
        .distinct()
    )


def _find_unmatchable_docs(
    multi_block_members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find documents in multi-block buckets with too many unique shingles to meet the threshold.

    Pages that share a template inflate a bucket without being near duplicates. This check prunes
    them in linear time.
    """
    member_texts = texts.join(
        multi_block_members.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    shingles = map_texts(
        member_texts,
        partial(_explode_shingles, likeness),
        "shingle long, doc_id long, n long",
    )
    return (
        shingles.groupBy("shingle")
        .agg(
            expr("count(*) AS holders"),
            expr("min(doc_id) AS doc_id"),
            expr("min(n) AS n"),
        )
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(expr("count(*) AS own"), expr("min(n) AS n"))
        .filter(
            f"{likeness.ratio.denominator} * (n - own) < {likeness.ratio.numerator} * n"
        )
        .join(
            member_texts.groupBy("doc_id").count().filter("count = 1"),
            "doc_id",
            "left_semi",
        )
    )


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    candidates = tiles.join(texts, "doc_id").drop("doc_id")
    return map_groups(
        candidates,
        ["tile", "label"],
        partial(_verify_candidates, likeness),
        "node long, peer long",
    )


def _compute_sketches(
    likeness: SimilarityConfig, texts: list[bytes], doc_id: pa.Array, row_key: pa.Array
) -> list:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    valid_mask = (sizes > 0) & doc_id.is_valid().to_numpy(zero_copy_only=False)
    digests = [
        xxh3_128_digest(shingles.tobytes()) if valid else None
        for shingles, valid in zip(shingle_sets, valid_mask)
    ]
    keys = likeness.bands.half_keys(
        [shingles for shingles, valid in zip(shingle_sets, valid_mask) if valid]
    )
    half_keys = to_list_array(
        lengths_to_offsets(valid_mask * keys.shape[1]), keys.ravel()
    )
    return [doc_id, row_key, sizes, digests, half_keys]


def _explode_shingles(
    likeness: SimilarityConfig, texts: list[bytes], doc_id: pa.Array
) -> list:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    sizes = list(map(len, shingle_sets))
    shingles = np.concatenate(shingle_sets).view(np.int64)
    return [shingles, np.repeat(doc_id.to_numpy(), sizes), np.repeat(sizes, sizes)]


def _verify_candidates(
    likeness: SimilarityConfig,
    texts: list[bytes],
    tile: pa.Array,
    mask: pa.Array,
    label: pa.Array,
) -> list:
    shingle_sets = compute_shingle_sets(texts, likeness.shingle_words)
    masks = mask.to_numpy()
    labels = label.to_numpy()
    threshold = likeness.ratio
    tile_slices = (
        slice(*bounds) for bounds in zip(*run_bounds(is_run_start(tile.to_numpy())))
    )
    merged = np.concatenate(
        [
            merge_similar(shingle_sets[s], masks[s], labels[s], threshold)
            for s in tile_slices
        ]
    )
    return [labels[merged != labels], merged[merged != labels]]
