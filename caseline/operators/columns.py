"""Helpers for DataFrame projections and unions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def compute_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, evaluating each expensive SQL expression only once.

    Spark inlines a plain projection into every downstream filter and lambda that references it.
    Passing the values through a single-row generator acts as an optimisation barrier.
    """
    passthrough_columns = [f"`{name}`" for name in df.columns if name not in columns]
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in columns.items()
    )
    return df.selectExpr(*passthrough_columns, f"inline(array(struct({fields})))")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )
