"""Order-insensitive comparison of results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        relation = connection.sql(query)
        return list(relation.columns), relation.fetchall()


def assert_same_rows(actual, expected, tolerance: float = 0.0) -> None:
    """Assert that rows match as multisets, with a relative or absolute ``tolerance`` for floats."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not tolerance:
        extra = Counter(actual) - Counter(expected)
        missing = Counter(expected) - Counter(actual)
        assert not extra and not missing, (
            f"{extra.total()} unexpected rows, such as {sorted(extra, key=repr)[:3]}; "
            f"{missing.total()} rows lacking, such as {sorted(missing, key=repr)[:3]}"
        )
        return
    assert_same_rows(map(_mask_floats, actual), map(_mask_floats, expected))
    for rows in (actual, expected):
        rows.sort(key=lambda row: repr(_mask_floats(row)))
    for left, right in zip(actual, expected):
        for a, b in zip(left, right):
            if isinstance(a, float):
                assert math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance), (
                    left,
                    right,
                )


def _mask_floats(row: tuple) -> tuple:
    return tuple("float" if isinstance(value, float) else value for value in row)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every file under a directory, recursively."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
