"""Data quality checks that fail a load before it writes any data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, xxhash64

from caseline.functions.names import blank_as_null
from caseline.model import TableSpec

_MAX_ERROR_EXAMPLES = 3
_ROWS_PER_TASK = 100_000


class DataQualityError(ValueError):
    """Raised when data violates a constraint that the load depends on."""


def find_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns``, counted in ``copies``. Nulls compare equal.

    The data is repartitioned first. Nearly all rows are distinct, so map-side aggregation would
    only make each task buffer its entire input, which is many times its size on disk.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 1 + df.count() // _ROWS_PER_TASK)
    grouped = df.repartition(num_partitions, *columns).groupBy(*columns)
    return grouped.agg(count("*").alias("copies")).filter("copies > 1")


def normalize_merge_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert empty optional key values to null, matching how the merge compares keys."""
    return df.withColumns(
        {column: blank_as_null(column) for column in spec.optional_key}
    )


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise a ``DataQualityError`` with a few example rows if there are any violations."""
    examples = violations_df.orderBy(*violations_df.columns).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )


def require_distinct_rows(df: DataFrame) -> None:
    """Raise a ``DataQualityError`` if there are duplicate rows."""
    require_no_violations(find_duplicates(df, df.columns), "Rows repeat")


def require_valid_keys(df: DataFrame, spec: TableSpec) -> None:
    """Fail on duplicate keys or nulls in required key columns. This also catches duplicate rows."""
    null_checks = [
        f"{column} IS NULL" for column in spec.key if column not in spec.optional_key
    ]
    # Distinct hashes imply distinct keys, so shuffle the full keys only if this pre-check fails.
    key_exprs = (
        f"coalesce({name}, '')" if name in spec.optional_key else name
        for name in spec.key
    )
    possible_violation_sql = " OR ".join(
        ["count(*) > 1", *(f"bool_or({check})" for check in null_checks)]
    )
    hashes_df = df.groupBy(xxhash64(*map(expr, key_exprs))).agg(
        expr(possible_violation_sql).alias("doubtful")
    )
    if not hashes_df.filter("doubtful").count():
        return
    key_counts_df = (
        normalize_merge_keys(df, spec)
        .groupBy(*spec.key)
        .agg(count("*").alias("copies"))
    )
    violations_df = key_counts_df.filter(" OR ".join(["copies > 1", *null_checks]))
    require_no_violations(
        violations_df, f"Keys for {spec.name} repeat or are incomplete"
    )
