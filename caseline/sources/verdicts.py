"""File-level validation: accept or reject each landed file as a whole.

Every file parser returns one row per file: the file-level columns, an array of typed data
``rows``, and a ``problem`` column that is set if the file is unreadable. Each file lands as a
single value, so it is validated where it is parsed, without shuffling any data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from caseline.operators.columns import compute_once

OK = "ok"
UNREADABLE = "unreadable"
MISSING_KEY = "missing_key"
REPEATED_KEY = "repeated_key"


def validate_files(
    parsed_files: DataFrame, key_cols: Sequence[str], allow_null_keys: bool = False
) -> DataFrame:
    """Add a ``verdict`` column with each file's first failed check, or ``ok``."""
    null_key_condition = " OR ".join(f"line.{column} IS NULL" for column in key_cols)
    has_missing_key = (
        "false" if allow_null_keys else f"exists(rows, line -> {null_key_condition})"
    )
    # Serialize keys so that array_distinct can hash them; structs would be compared pairwise.
    key_json = f"to_json(struct({', '.join(f'line.{column}' for column in key_cols)}))"
    verdict = f"""
        CASE WHEN problem IS NOT NULL THEN '{UNREADABLE}'
             WHEN {has_missing_key} THEN '{MISSING_KEY}'
             WHEN size(array_distinct(transform(rows, line -> {key_json}))) < size(rows)
                 THEN '{REPEATED_KEY}'
             ELSE '{OK}' END"""
    return compute_once(parsed_files, verdict=verdict)


def explode_data_rows(files: DataFrame) -> DataFrame:
    """Explode ``rows`` into one row per record, keeping the file-level columns."""
    file_cols = [
        column
        for column in files.columns
        if column not in ("rows", "problem", "verdict")
    ]
    return files.selectExpr(*file_cols, "inline(rows)")


def get_readable_rows(parsed_files: DataFrame) -> DataFrame:
    """Return the data rows of all readable files, without validating their keys."""
    return explode_data_rows(parsed_files.filter("problem IS NULL"))


def get_accepted_rows(validated_files: DataFrame) -> DataFrame:
    """Return the data rows of the files that passed validation."""
    return explode_data_rows(validated_files.filter(f"verdict = '{OK}'"))


def get_rejected_files(validated_files: DataFrame) -> DataFrame:
    """Return rejected files with the reason and, for unreadable files, the error detail."""
    rejected = validated_files.filter(f"verdict <> '{OK}'")
    return rejected.selectExpr(
        "file_id", "fetched_at", "verdict AS reason", "problem AS detail"
    )
