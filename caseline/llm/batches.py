"""Run vectorized text transforms on the executors, in batches of a few megabytes.

A transform is called as ``step(texts, **columns)`` with a list of UTF-8 texts and an Arrow array
for each additional column. It returns one array or list per output field. Texts are never split
across batches, so a transform's memory is bounded by ``SLICE_BYTES`` plus the longest text.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import caseline
from caseline import files
from caseline.llm.arrays import lengths_to_offsets, run_bounds, is_run_start
from caseline.llm.frames import text_bytes, with_struct_fields
from caseline.session import new_working_folder

SLICE_BYTES = 2 << 20

BatchTransform = Callable[..., Sequence]


def add_columns(
    docs: DataFrame,
    step: BatchTransform,
    fields: str,
    slice_bytes: int | None = None,
    /,
    **columns: Column,
) -> DataFrame:
    """Add ``fields`` from a transform returning one row per text. Other columns stay in the JVM."""
    run_batches = _make_batch_runner(docs.sparkSession, step, fields)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = slice_batches(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        )
        return map(pa.RecordBatch.to_struct_array, run_batches(slices))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    transform_udf = arrow_udf(evaluate, StructType.fromDDL(fields)).asNondeterministic()
    inputs = (
        column.alias(name) for name, column in {"text": text_bytes(), **columns}.items()
    )
    return with_struct_fields(docs, transform_udf(struct(*inputs)))


def map_texts(rows: DataFrame, step: BatchTransform, fields: str) -> DataFrame:
    """Map rows through a batch transform that may return any number of rows."""
    run_batches = _make_batch_runner(rows.sparkSession, step, fields)
    encoded_df = rows.withColumn("text", text_bytes())
    return encoded_df.mapInArrow(
        lambda batches: run_batches(slice_batches(batches)), fields
    )


def map_groups(
    rows: DataFrame, sort_cols: Sequence[str], step: BatchTransform, fields: str
) -> DataFrame:
    """Like ``map_texts``, but sort the rows and never split a group across batches.

    The first of ``sort_cols`` is the integer group key. The caller must bound the group size.
    Unlike with ``applyInArrow``, small groups are batched into a single call.
    """
    run_batches = _make_batch_runner(rows.sparkSession, step, fields)
    key = sort_cols[0]
    sorted_df = (
        rows.withColumn("text", text_bytes())
        .repartition(key)
        .sortWithinPartitions(*sort_cols)
    )
    return sorted_df.mapInArrow(
        lambda batches: run_batches(_rebatch_by_group(batches, key)), fields
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``size`` (or ``SLICE_BYTES``) bytes of text."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, stop in zip(
            *run_bounds(is_run_start(offsets // (size or SLICE_BYTES)))
        ):
            yield batch[start:stop]


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip this package into the shared directory and add it to the executors' Python path."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(caseline), caseline.__name__
        ):
            archive.writestr(name, source)
    zip_path = f"{new_working_folder(spark, 'package')}.zip"
    files.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def _make_batch_runner(
    spark: SparkSession, step: BatchTransform, fields: str
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    ship_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def transform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = dict(zip(batch.column_names, batch.columns))
        results = step(columns.pop("text").to_pylist(), **columns)
        arrays = [
            (
                values.cast(dtype)
                if isinstance(values, pa.Array)
                else pa.array(values, dtype)
            )
            for values, dtype in zip(results, schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def run_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(transform_batch, batches)
        # Release Arrow memory so an idle worker does not retain its last task's peak allocation.
        pa.default_memory_pool().release_unused()

    return run_batches


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending_group: list[pa.RecordBatch] = []
    for batch in slice_batches(batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            pending_group and pending_group[0][key][0].as_py() != keys[0]
        ):
            yield pa.concat_batches([*pending_group, batch[:last_group_start]])
            pending_group = []
        pending_group.append(batch[last_group_start:])
    if pending_group:
        yield pa.concat_batches(pending_group)
