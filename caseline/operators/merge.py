"""Key-based upserts in which revised values overwrite earlier ones. Rows are never deleted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, expr, lit

from caseline.model import TableSpec


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest ``order_by``, which must be unique within the key.

    Equivalent to upserting each version in order, but takes a single aggregation.
    """
    value_cols = [column for column in df.columns if column not in key]
    if len(order_by) == 1:
        # Scalar values allow a hash aggregate; structs force a sort aggregate.
        latest_exprs = (
            expr(f"max_by({name}, {order_by[0]}) AS {name}") for name in value_cols
        )
        return df.groupBy(*key).agg(*latest_exprs)
    row = expr(
        f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS newest"
    )
    return df.groupBy(*key).agg(row).selectExpr(*key, "newest.*")


def _merge_key(spec: TableSpec, alias: str) -> list[str]:
    """Return SQL expressions for the merge key of ``alias``, with null optional columns as ''."""
    return [
        (
            f"coalesce({alias}.{column}, '')"
            if column in spec.optional_key
            else f"{alias}.{column}"
        )
        for column in spec.key
    ]


def _comparison_structs(columns: Sequence[str]) -> list[str]:
    """Return SQL structs for comparing ``columns`` between the ``old`` and ``new`` aliases."""
    return [
        f"struct({', '.join(f'{side}.{name}' for name in columns)})"
        for side in ("old", "new")
    ]


def _build_join_condition(
    left: Sequence[str], right: Sequence[str], operator: str = "="
) -> Column:
    """Build a join condition from two lists of key expressions.

    The key hashes are compared first, so a sort-merge join sorts by a single number instead of
    comparing full name strings for all rows of the same country.
    """
    hash_predicate = f"xxhash64({', '.join(left)}) = xxhash64({', '.join(right)})"
    key_predicates = (f"{lhs} {operator} {rhs}" for lhs, rhs in zip(left, right))
    return expr(" AND ".join((hash_predicate, *key_predicates)))


def upsert(
    stored: DataFrame, batch: DataFrame, spec: TableSpec, *, large: bool = False
) -> DataFrame:
    """Upsert a batch with unique keys into the stored rows and return the result.

    Every matched stored row is overwritten with the batch's values, even null or smaller ones, but
    keeps its original key values and insert-only columns. Unmatched batch rows are inserted. If
    ``large`` is set, neither side is broadcast.
    """
    batch = batch.hint("merge") if large else batch
    find_unmatched = _find_unmatched_rows_large_batch if large else _find_unmatched_rows
    inserts = find_unmatched(
        stored, batch, _merge_key(spec, "old"), _merge_key(spec, "new")
    )
    return _update_matched_rows(stored, batch, spec).union(
        inserts.selectExpr(*spec.columns)
    )


def find_changed_rows(
    stored: DataFrame, batch: DataFrame, spec: TableSpec, *, large: bool = False
) -> DataFrame:
    """Return batch rows that differ from a matching stored row or have no match (``is_new``)."""
    batch = batch.hint("merge") if large else batch
    updatable_cols = [
        column for column in spec.values if column not in spec.insert_only
    ]
    old_values, new_values = _comparison_structs(updatable_cols)
    old_key = _merge_key(spec, "old")
    new_key = _merge_key(spec, "new")
    stored_key_cols = [f"taken_{column}" for column in spec.key]
    new = batch.alias("new")
    matches = (
        stored.alias("old")
        .join(new, _build_join_condition(old_key, new_key))
        .selectExpr(*old_key, f"{old_values} = {new_values}")
        .toDF(*stored_key_cols, "agrees")
        .groupBy(*stored_key_cols)
        .agg(bool_and("agrees").alias("all_agree"))
    )
    compared = new.join(
        matches, _build_join_condition(new_key, stored_key_cols), "left"
    )
    return compared.filter("all_agree IS NOT TRUE").selectExpr(
        "new.*", "all_agree IS NULL is_new"
    )


def apply_changes(stored: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Upsert the output of ``find_changed_rows``, scanning the stored rows only once."""
    inserts = changes.filter("is_new").selectExpr(*spec.columns)
    return _update_matched_rows(stored, changes.filter("NOT is_new"), spec).union(
        inserts
    )


def _update_matched_rows(
    stored: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return all stored rows, updating those that match a batch row.

    Stored keys may have any number of duplicates. Unlike a full outer join, a left join lets Spark
    split skewed partitions, or broadcast the batch when it is small enough.
    """
    old = stored.alias("old")
    old_key = _merge_key(spec, "old")
    new = batch.withColumn("matched", lit(True)).alias("new")
    new_key = _merge_key(spec, "new")
    return old.join(new, _build_join_condition(old_key, new_key), "left").selectExpr(
        *(
            (
                f"old.{column}"
                if column in spec.key + spec.insert_only
                else f"if(new.matched, new.{column}, old.{column}) AS {column}"
            )
            for column in spec.columns
        )
    )


def _find_unmatched_rows(
    stored: DataFrame,
    batch: DataFrame,
    old_key: Sequence[str],
    new_key: Sequence[str],
    operator: str = "=",
) -> DataFrame:
    """Return batch rows with a new key. A semi join first filters stored keys to the batch's."""
    new = batch.alias("new")
    stored_key_cols = [f"taken_{i}" for i in range(len(old_key))]
    condition = _build_join_condition(new_key, stored_key_cols, operator)
    stored_keys = stored.alias("old").selectExpr(*old_key).toDF(*stored_key_cols)
    return new.join(
        stored_keys.join(new, condition, "left_semi").distinct(), condition, "left_anti"
    )


def _find_unmatched_rows_large_batch(
    stored: DataFrame, batch: DataFrame, old_key: Sequence[str], new_key: Sequence[str]
) -> DataFrame:
    """Return batch rows with a new key, for a batch that is not broadcast.

    Skips the semi join of ``_find_unmatched_rows``, which would only add shuffles. Stored keys are
    deduplicated together with their hash, so the join can reuse that partitioning.
    """
    old_key, new_key = (
        [f"xxhash64({', '.join(key)})", *key] for key in (old_key, new_key)
    )
    stored_key_cols = [f"taken_{i}" for i in range(len(old_key))]
    stored_keys = (
        stored.alias("old").selectExpr(*old_key).toDF(*stored_key_cols).distinct()
    )
    condition = " AND ".join(
        f"{lhs} = {rhs}" for lhs, rhs in zip(new_key, stored_key_cols)
    )
    return batch.alias("new").join(stored_keys, expr(condition), "left_anti")


# SQL templates for combining a stored value with an incoming one.
ADD = "{old} + {new}"
GREATEST = "greatest({old}, {new})"
KEEP = "{old}"


@dataclass(frozen=True)
class MergeRule:
    """Rules for merging a stream's micro-batches into stored rows, regardless of arrival order."""

    # The row with the higher version takes precedence, or the lower if ``oldest_wins`` is set.
    version: Sequence[str]
    oldest_wins: bool = False
    # Per-column merge templates applied when both rows have the same version.
    within_version: Mapping[str, str] = field(default_factory=dict)
    # Per-column merge templates applied regardless of version.
    across_versions: Mapping[str, str] = field(default_factory=dict)


def merge_micro_batch(
    stored: DataFrame,
    batch: DataFrame,
    batch_id: int,
    spec: TableSpec,
    rule: MergeRule,
    *,
    large: bool = False,
) -> DataFrame:
    """Merge a micro-batch into the stored rows on null-safe keys, which must be unique per side.

    Each row records in ``batch_id`` the last micro-batch applied to it, which makes replaying that
    batch idempotent and keeps sums exact across restarts. An even older batch means that the
    stream has lost its checkpoint progress, and fails the merge.
    """
    new = batch.withColumn("batch_id", lit(batch_id).cast("bigint")).alias("new")
    old_key, new_key = (
        [f"{side}.{column}" for column in spec.key] for side in ("old", "new")
    )
    old_version, new_version = _comparison_structs(rule.version)
    has_precedence = f"{new_version} {'<' if rule.oldest_wins else '>'} {old_version}"
    is_newer_batch = "new.batch_id > old.batch_id"
    merge_flags = {
        "replaces": expr(f"{is_newer_batch} AND {has_precedence}"),
        "ties": expr(f"{is_newer_batch} AND {new_version} = {old_version}"),
    }

    def merge_expr(column: str) -> str:
        refs = {"old": f"old.{column}", "new": f"new.{column}"}
        default = f"if(replaces, new.{column}, old.{column})"
        if column in rule.across_versions:
            return f"if({is_newer_batch}, {rule.across_versions[column].format(**refs)}, {default})"
        if column in rule.within_version:
            return f"if(ties, {rule.within_version[column].format(**refs)}, {default})"
        if column == "batch_id":
            return f"""
                if(old.batch_id > new.batch_id,
                   raise_error('{spec.name} is ahead of the progress that its stream recorded.'),
                   greatest(old.batch_id, new.batch_id))"""
        return default

    # A full outer join shuffles each side only once, but cannot broadcast a small batch.
    condition = _build_join_condition(old_key, new_key, "<=>")
    how = "full" if large else "left"
    joined = stored.alias("old").join(new, condition, how).withColumns(merge_flags)
    if large:
        return joined.selectExpr(
            *(
                f"if(old.batch_id IS NULL, new.{c}, {merge_expr(c)}) AS {c}"
                for c in spec.columns
            )
        )
    updated = joined.selectExpr(
        *(f"{merge_expr(column)} AS {column}" for column in spec.columns)
    )
    return updated.union(
        _find_unmatched_rows(stored, new, old_key, new_key, "<=>").selectExpr(
            *spec.columns
        )
    )
