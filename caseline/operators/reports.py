"""Parse, validate and aggregate daily report lines into one row per report, location and day."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from caseline.functions import cells
from caseline.functions.names import NameRule
from caseline.model import STORED_REPORTS
from caseline.operators.columns import compute_once
from caseline.operators.gates import require_distinct_rows
from caseline.operators.harmonize import aggregate_by_key, harmonize_names
from caseline.operators.merge import get_latest_per_key
from caseline.session import cached

# Maps each source cell to its target column and parser.
CELLS = {
    "country_region": ("country", cells.as_text),
    "province_state": ("province", cells.as_text),
    "admin2": ("district", cells.as_text),
    "last_update": ("obs_date", cells.as_day_of_time),
    "fips": ("fips", cells.as_count),
    "lat": ("lat", cells.as_coordinate),
    "lon": ("lon", cells.as_coordinate),
    "confirmed": ("infections", cells.as_count),
    "deaths": ("deaths", cells.as_count),
    "recovered": ("recovered", cells.as_count),
}
NAME_CELLS = ("country_region", "province_state", "admin2")
_NUMBER_CELLS = ("fips", "lat", "lon", "confirmed", "deaths", "recovered")
_LINES_PER_TASK = 250_000


def _parse_cells(lines: DataFrame) -> DataFrame:
    """Parse cells into typed columns, with ``bad_<cell>`` flags and raw values in ``original``."""
    passthrough_cols = [column for column in lines.columns if column not in CELLS]
    parsed = lines.selectExpr(
        *passthrough_cols,
        f"struct({', '.join(CELLS)}) AS original",
        *(f"{parse(cell)} AS {column}" for cell, (column, parse) in CELLS.items()),
    )
    malformed_flags = (
        f"{cells.is_malformed(f'original.{cell}', column)} AS bad_{cell}"
        for cell, (column, _) in CELLS.items()
        if cell not in NAME_CELLS
    )
    return parsed.selectExpr("*", *malformed_flags)


def conform_lines(lines: DataFrame) -> DataFrame:
    """Parse every line without harmonising names. Malformed cells become null and are counted."""
    bad_cell_count = " + ".join(
        f"int(bad_{cell})" for cell in ("last_update", *_NUMBER_CELLS)
    )
    return _parse_cells(lines).selectExpr(
        "report_date", *STORED_REPORTS.columns, f"{bad_cell_count} AS bad_cells"
    )


def validate_lines(lines: DataFrame, rules: Sequence[NameRule]) -> DataFrame:
    """Parse and harmonise every line, adding a rejection ``reason`` that is null if it is valid."""
    if "malformed_line" not in lines.columns:
        lines = lines.selectExpr("*", "string(NULL) AS malformed_line")
    reason = f"""
        CASE WHEN malformed_line IS NOT NULL THEN 'malformed_line'
             WHEN bad_last_update THEN 'bad_date'
             WHEN obs_date IS NULL THEN 'no_date'
             WHEN {" OR ".join(f"bad_{cell}" for cell in _NUMBER_CELLS)} THEN 'bad_number'
             WHEN country IS NULL THEN 'no_country' END"""
    validated = compute_once(harmonize_names(_parse_cells(lines), rules), reason=reason)
    return validated.drop(*(f"bad_{cell}" for cell in CELLS))


def cache_validated_lines(
    lines: DataFrame, rules: Sequence[NameRule]
) -> AbstractContextManager[DataFrame]:
    """Cache validated lines for the batch and quarantine; only rejected lines keep raw cells."""
    original_expr = "if(reason IS NOT NULL, original, NULL) AS original"
    projection = (
        "report_date",
        *STORED_REPORTS.columns,
        "reason",
        "malformed_line",
        original_expr,
    )
    return cached(validate_lines(lines, rules).selectExpr(*projection))


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the parsed and harmonised lines that passed validation."""
    return validated.filter("reason IS NULL").drop(
        "reason", "original", "malformed_line"
    )


def get_quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw cells and rejection reason."""
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.select("report_date", "original.*", "malformed_line", "reason")


def aggregate_report_versions(
    validated: DataFrame,
    *,
    partition_by: Sequence[str] = STORED_REPORTS.key,
    total_lines: int | None = None,
) -> DataFrame:
    """Aggregate valid lines to one row per report, location and day, with a source line count.

    Counts are summed within a report. They are cumulative, so they are never summed across reports.

    Nearly every line has a distinct key, so map-side aggregation would buffer a task's whole input.
    The lines are repartitioned first, with the partition count based on the line count; pass
    ``total_lines`` if they are not cached. Rows with the same ``partition_by`` key columns are
    co-located, so the caller can group by them without another shuffle.
    """
    if total_lines is None:
        total_lines = validated.count()
    parallelism = validated.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, 1 + total_lines // _LINES_PER_TASK)
    lines = get_valid_lines(validated).repartition(num_partitions, *partition_by)
    return aggregate_by_key(
        lines, ("report_date", *STORED_REPORTS.key), count_as="line_count"
    )


def get_latest_counts(versions: DataFrame) -> DataFrame:
    """Return the row from the latest report for each location and day."""
    return get_latest_per_key(
        versions.drop("line_count"), STORED_REPORTS.key, ["report_date"]
    )


def require_distinct_lines(lines: DataFrame) -> None:
    """Raise if a report contains duplicate lines, which a load would silently double-count."""
    content_cols = [
        name for name in lines.columns if name in CELLS or name == "malformed_line"
    ]
    require_distinct_rows(lines.select("report_date", *content_cols))
