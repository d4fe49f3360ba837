"""File utilities for any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import batched

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme, so it resolves identically in every process."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, path = _resolve(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = _resolve(spark, location)
    if not fs.exists(path):
        return None
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_file_headers(
    spark: SparkSession, locations: Sequence[str], size: int
) -> Iterator[bytes]:
    """Yield the first ``size`` bytes of each file, reading the files concurrently."""

    def read_header(location: str) -> bytes:
        fs, path = _resolve(spark, location)
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(size))
        finally:
            stream.close()

    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        for batch in batched(locations, 16 * _MAX_CONCURRENT_CALLS):
            yield from pool.map(read_header, batch)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, overwriting it if it exists."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file, overwriting it if it exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def claim_output_dir(spark: SparkSession, folder: str) -> None:
    """Claim an output directory with a marker file, raising if it already exists without one.

    This prevents a mistyped output path from overwriting unrelated files.
    """
    parent, _, name = folder.rstrip("/").rpartition("/")
    marker = f"{parent or '.'}/_{name}.claimed"
    if not exists(spark, marker):
        if exists(spark, folder):
            raise FileExistsError(
                f"{folder} was not written by this job, so it is left alone."
            )
        write_text(spark, marker, "")


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or directory. The destination must not exist."""
    fs, source_path = _resolve(spark, source)
    _, destination_path = _resolve(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(source_path, destination_path):
        raise OSError(f"Cannot move {source} to {destination}.")


def move_all(spark: SparkSession, destinations: Mapping[str, str]) -> None:
    """Move files or directories concurrently. Retrying resumes an interrupted call."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        list(
            pool.map(partial(_finish_move, spark), destinations, destinations.values())
        )


def _finish_move(spark: SparkSession, source: str, destination: str) -> None:
    """Move any remaining source files. Directory moves are not atomic on object stores."""
    fs, source_path = _resolve(spark, source)
    if not fs.exists(source_path):
        return
    if not exists(spark, destination):
        move(spark, source, destination)
    elif fs.isDirectory(source_path):
        for name in [
            status.getPath().getName() for status in fs.listStatus(source_path)
        ]:
            _finish_move(spark, f"{source}/{name}", f"{destination}/{name}")
