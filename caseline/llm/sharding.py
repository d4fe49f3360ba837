"""Split an ordered table into contiguous shards of nearly equal byte size.

Rows are range-partitioned, and each partition's running sum is offset by the totals of the
preceding partitions to give a global prefix sum. Every window is limited to the rows of a single
partition, or to one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    expr,
    length,
    row_number,
    spark_partition_id,
    struct,
)

from caseline.llm.frames import text_bytes, unique_column_name
from caseline.session import materialize


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add ``size`` (the text's UTF-8 byte length plus one for a separator) and ``text_crc32``.

    Null text is treated as empty, with size 1 and checksum 0.
    """
    size = length(text_bytes()).cast("long") + 1
    return docs.withColumns({"size": size, "text_crc32": crc32(text_bytes())})


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order_by: Sequence[str] = ("doc_id", "text_crc32", "size"),
) -> DataFrame:
    """Add ``shard``, ``slot`` (a consecutive index within the shard) and ``byte_offset``.

    Rows must have a positive ``size``. They are sorted ascending by ``order_by``, nulls first, and
    the total size is split into equal byte ranges. Each row goes to the shard containing its
    midpoint, so a shard deviates from its target size by at most the largest row. A shard can be
    empty if there are few rows or if one row exceeds the target size. Duplicate rows each get
    their own slot. All columns are shuffled, so pass only those that are needed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_col, offset_col, row_num_col = (
        unique_column_name(df, name) for name in ("part", "before", "number")
    )
    # Range bounds come from a random sample, so materialize the partitions before summing them.
    partitioned_df = df.repartitionByRange(n_partitions, *order_by).withColumn(
        partition_col, spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "shard-ranges")
    offsets = compute_partition_offsets(partitioned_df, partition_col, col("size"))
    offsets = offsets.select(partition_col, struct("*").alias(offset_col))

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    byte_offset = (
        col(offset_col)["size_before"]
        + F.sum("size").over(running_window)
        - col("size")
    )
    twice_midpoint = "CAST(2 * byte_offset + size AS DECIMAL(20))"
    sharded_df = (
        partitioned_df.repartitionById(n_partitions, partition_col)
        .join(offsets, partition_col)
        .withColumns(
            {
                "byte_offset": byte_offset,
                row_num_col: col(offset_col)["rows_before"]
                + row_number().over(running_window),
            }
        )
        .withColumn(
            "shard",
            expr(f"int({twice_midpoint} * {n_shards} DIV (2 * {offset_col}.total))"),
        )
        .drop(partition_col, offset_col)
    )
    shard_starts = sharded_df.groupBy("shard").agg(F.min(row_num_col).alias(offset_col))
    joined_df = sharded_df.join(broadcast(shard_starts), "shard")
    return joined_df.withColumn("slot", col(row_num_col) - col(offset_col)).drop(
        row_num_col, offset_col
    )


def write_shards(docs: DataFrame, n_shards: int, output_dir: str) -> None:
    """Write documents to a new directory partitioned by ``shard``, each file sorted by ``slot``."""
    sharded_df = assign_shards(with_sizes(docs), n_shards).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def compute_partition_offsets(
    df: DataFrame, partition_col: str, size: Column
) -> DataFrame:
    """Return each partition's offsets (``rows_before``, ``size_before``) and the ``total`` size.

    The result has only one row per Spark partition, so it carries a broadcast hint.
    """
    partition_totals = df.groupBy(partition_col).agg(
        count("*").alias("n"), F.sum(size).alias("size")
    )
    running_window = Window.orderBy(partition_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_totals.select(
        partition_col,
        (F.sum("n").over(running_window) - col("n")).alias("rows_before"),
        (F.sum("size").over(running_window) - col("size")).alias("size_before"),
        F.sum("size").over(full_window).alias("total"),
    )
    return broadcast(offsets)
