"""Shared DataFrame helpers. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    transform,
    xxhash64,
)

from caseline.session import materialize

MAX_BROADCAST_ROWS = 1_000_000


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def repartition_single_file(df: DataFrame) -> DataFrame:
    """Repartition a single-file input, since a single row group would use only one core."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions) if len(df.inputFiles()) == 1 else df


def materialize_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize the narrow, fixed-width side of a join, and broadcast it if it is small enough.

    Larger tables use a shuffle join. Joining to a materialized table rather than an aggregation
    lets adaptive query execution split skewed partitions.
    """
    materialized = materialize(df, label)
    return (
        broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a sample of at most ``sample_size`` labelled document ids.

    Ids are sampled by hash, so the result does not depend on the partitioning. Null labels are
    ignored, and multiple labels for the same id are averaged.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(avg(col(label_col).cast("double")).alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
