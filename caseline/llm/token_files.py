"""Tokenise a corpus into binary files that support random access to individual tokens.

The token ids of all documents form one stream in ascending ``doc_id`` order. Each task writes its
partition as files of directly addressable codes, ``tokens-<task>-<n>.dac``, and a Parquet table
``manifest`` records each file's offset in the stream. Files are renamed into place once complete
and the manifest is written last, so task retries and aborted jobs never expose partial files.
The folder must be accessible to all executors through ``pyarrow.fs``.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseline import files
from caseline.llm.addressable import CodeReader, write_codes
from caseline.llm.arrays import lengths_to_offsets, run_bounds, is_run_start
from caseline.llm.batches import ship_package, slice_batches
from caseline.llm.encoders import Encoder, EncodingConfig
from caseline.llm.frames import text_bytes
from caseline.llm.sharding import compute_partition_offsets
from caseline.llm.vocabulary import TOKEN_ID_DTYPE
from caseline.session import materialize

TOKENS_PER_FILE = 1 << 22

_WRITE_RESULT_SCHEMA = "part int, file string, start long, n_tokens long, n_docs long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"
_TOKEN_SCHEMA = "position long, token_id long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: EncodingConfig,
    *,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenise all documents into a new folder, with about ``file_tokens`` tokens per file.

    A document is never split across files. A null or empty text encodes to just the end token.
    Every row is written: null ids sort first, and duplicate ids are ordered by text hash.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    ship_package(spark)
    tokenizer = Path(encoding.tokenizer_file).read_text(encoding="utf-8")
    write_partition = partial(
        _write_files,
        files.qualify_path(spark, folder),
        tokenizer,
        encoding,
        file_tokens,
    )
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_df = (
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    file_stats_df = materialize(
        _map_batches(sorted_df, write_partition, _WRITE_RESULT_SCHEMA), "token-files"
    )
    offsets_df = file_stats_df.join(
        compute_partition_offsets(file_stats_df, "part", col("n_tokens")), "part"
    )
    manifest_df = offsets_df.selectExpr(
        "file", "size_before + start AS start", "n_tokens", "n_docs"
    )
    manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and packed ``token_ids``."""
    ship_package(spark)
    # Repartition for parallelism: the manifest is so small that Spark would use a single task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest_df = _read_manifest(spark, folder).repartition(num_partitions)
    read_partition = partial(_read_documents, files.qualify_path(spark, folder))
    return _map_batches(manifest_df, read_partition, _DOCUMENT_SCHEMA)


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""
    spark = positions.sparkSession
    ship_package(spark)
    buckets_sql = f"sequence(start DIV {TOKENS_PER_FILE}, (start + n_tokens - 1) DIV {TOKENS_PER_FILE})"
    manifest_df = _read_manifest(spark, folder).selectExpr(
        "*", f"explode({buckets_sql}) AS stretch"
    )
    file_positions_df = (
        positions.selectExpr(
            "bigint(position) AS position", f"position DIV {TOKENS_PER_FILE} stretch"
        )
        .distinct()
        .join(manifest_df, "stretch")
        .where("position >= start AND position < start + n_tokens")
        .repartition("file")
        .sortWithinPartitions("start", "position")
    )
    return _map_batches(
        file_positions_df,
        partial(_read_tokens, files.qualify_path(spark, folder)),
        _TOKEN_SCHEMA,
    )


# Reuse one encoder, and its word cache, across the tasks of a worker process.
_get_encoder = lru_cache(maxsize=1)(Encoder)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/manifest")


def _map_batches(df: DataFrame, func: partial, schema_ddl: str) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain lists of columns."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    to_record_batch = partial(pa.record_batch, schema=schema)
    return df.mapInArrow(
        lambda batches: map(to_record_batch, func(batches)), schema_ddl
    )


def _write_files(
    folder: str,
    tokenizer: str,
    encoding: EncodingConfig,
    file_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    chunks = _iter_file_chunks(batches, _get_encoder(tokenizer, encoding), file_tokens)
    for file_index, (doc_ids, encoded_docs) in enumerate(chunks):
        name = f"tokens-{partition_id:06d}-{file_index:04d}.dac"
        num_tokens = _write_file(folder, name, doc_ids, encoded_docs)
        yield [[partition_id], [name], [offset], [num_tokens], [len(doc_ids)]]
        offset += num_tokens


def _iter_file_chunks(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, file_tokens: int
) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """Yield the document ids and packed token ids for each output file."""
    doc_ids, encoded_docs, num_tokens = [], [], 0
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        for doc_id, packed_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(texts)
        ):
            doc_ids.append(doc_id)
            encoded_docs.append(packed_ids)
            num_tokens += len(packed_ids) // TOKEN_ID_DTYPE.itemsize
            if num_tokens >= file_tokens:
                yield doc_ids, encoded_docs
                doc_ids, encoded_docs, num_tokens = [], [], 0
    if doc_ids:
        yield doc_ids, encoded_docs


def _write_file(
    folder: str, name: str, doc_ids: list[int | None], encoded_docs: list[bytes]
) -> int:
    """Write one file and return its token count. Leading nulls in ``doc_ids`` are not stored."""
    token_ids = np.frombuffer(b"".join(encoded_docs), TOKEN_ID_DTYPE)
    index = {
        "doc_ids": np.array(
            [doc_id for doc_id in doc_ids if doc_id is not None], "<i8"
        ),
        "bounds": (
            lengths_to_offsets(list(map(len, encoded_docs))) // TOKEN_ID_DTYPE.itemsize
        ).astype("<i8"),
    }
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}.unfinished"
    with fs.open_output_stream(temp_path) as sink:
        write_codes(sink, token_ids, index)
    fs.move(temp_path, f"{path}/{name}")
    return len(token_ids)


def _read_documents(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for entry in batch.to_pylist():
            with _open_reader(folder, entry["file"]) as reader:
                bounds, non_null_doc_ids = (
                    reader.array("bounds"),
                    reader.array("doc_ids").tolist(),
                )
                token_ids = reader.ids(0, int(bounds[-1]))
            encoded_docs = [
                token_ids[start:stop].tobytes()
                for start, stop in pairwise(bounds.tolist())
            ]
            doc_ids = [None] * (
                len(encoded_docs) - len(non_null_doc_ids)
            ) + non_null_doc_ids
            yield [doc_ids, entry["start"] + bounds[:-1], np.diff(bounds), encoded_docs]


def _read_tokens(folder: str, batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        positions = batch["position"].to_numpy()
        file_starts = batch["start"].to_numpy()
        for start, stop in zip(*run_bounds(is_run_start(file_starts))):
            local_positions = (positions[start:stop] - file_starts[start]).tolist()
            with _open_reader(folder, batch["file"][start].as_py()) as reader:
                yield [
                    positions[start:stop],
                    [int(reader.ids(pos, pos + 1)[0]) for pos in local_positions],
                ]


@contextmanager
def _open_reader(folder: str, name: str) -> Iterator[CodeReader]:
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{name}") as source:
        yield CodeReader(source)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder, safe="/:@"))
