"""Fuzzy-match names against known names without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def _generate_deletion_variants(names_df: DataFrame) -> DataFrame:
    """Return each lower-cased name intact (``gap`` 0) and with each position ``gap`` deleted."""
    return (
        names_df.selectExpr("name", "lower(name) AS text")
        .selectExpr("*", "explode(sequence(0, length(text))) AS gap")
        .selectExpr(
            "name", "gap", "concat(left(text, gap - 1), substr(text, gap + 1)) AS text"
        )
    )


def match_within_one_edit(names_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Match each ``name`` to a known name, its ``suggestion``, at edit ``distance`` 0 or 1.

    Both inputs hold distinct names in a ``name`` column. Matching is case-insensitive, and ties
    go to the lexicographically smallest name. Unmatched names are dropped.

    Two strings are within one edit if and only if they are equal, deleting a character from one
    gives the other, or deleting the same position from both makes them equal. Each case is an
    equi-join on a deletion variant and a ``slot``. Known names are first reduced to the best one
    per join key, so the join stays many-to-one however many names are similar.
    """
    # Slot 0 holds intact known names, slot -1 all deletion variants, slot n deletions at index n.
    index_df = (
        _generate_deletion_variants(known_df)
        .selectExpr(
            "name", "text", "explode(if(gap = 0, array(0), array(-1, gap))) AS slot"
        )
        .groupBy("text", "slot")
        .agg(F.min("name").alias("suggestion"))
    )
    probes_df = _generate_deletion_variants(names_df).selectExpr(
        "*", "explode(array(0, if(gap = 0, -1, gap))) AS slot"
    )
    best_match = expr(
        "min(struct(if(gap = 0 AND slot = 0, 0, 1) AS distance, suggestion)) AS best"
    )
    matches_df = (
        probes_df.join(index_df, ["text", "slot"]).groupBy("name").agg(best_match)
    )
    return matches_df.select("name", "best.suggestion", "best.distance")
