"""Spark session setup, shared working directories and concurrent execution."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A cycle uses several hundred generated classes; the default cache of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Without this, a small cached batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile larger methods, which a long list of name rules would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

MAX_BROADCAST_ROWS = 50_000


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the cluster's configured master."""
    builder = SparkSession.builder.appName("caseline").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_working_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_process(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="caseline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    columns_expr = f"inline(CAST(NULL AS array<struct<{schema}>>))"
    return spark.range(1).selectExpr(columns_expr).filter("false")


def exceeds_broadcast_limit(rows: DataFrame) -> bool:
    """Return whether a materialized or cached DataFrame has too many rows to broadcast.

    Spark bases its estimate on file size, but time series compress so well that a few megabytes
    of Parquet can expand into a hash table of hundreds of megabytes.
    """
    return rows.count() > MAX_BROADCAST_ROWS


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to shared storage and read them back, to survive loss of inputs or executors."""
    spark = rows.sparkSession
    output_dir = new_working_folder(spark, label)
    rows.write.parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    If one fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
