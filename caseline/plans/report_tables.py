"""Jobs that build derived tables from the daily reports and the stored report table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from caseline.functions.names import NameRule, blank_as_null
from caseline.model import LOCATION, STORED_REPORTS
from caseline.operators import reports
from caseline.operators.columns import compute_once
from caseline.operators.harmonize import aggregate_by_key, harmonize_names
from caseline.session import run_concurrently
from caseline.sinks.table import overwrite_partitions
from caseline.sinks.warehouse import Warehouse


def write_report_versions(
    lines_df: DataFrame, rules: Sequence[NameRule], target: Warehouse
) -> DataFrame:
    """Write each aggregated report as a partition of ``report_editions`` and return the table.

    Passing the lines of a single report overwrites only that report's partition.
    """
    validated_df = reports.validate_lines(lines_df, rules)
    versions_df = reports.aggregate_report_versions(
        validated_df, total_lines=lines_df.count()
    )
    output_dir = target.path("derived", "report_editions")
    overwrite_partitions(versions_df, output_dir, "report_date")
    return (
        target.spark.read.schema(versions_df.schema)
        .parquet(output_dir)
        .select(*versions_df.columns)
    )


def split_lines(
    lines_df: DataFrame, rules: Sequence[NameRule], target: Warehouse
) -> DataFrame:
    """Write valid and quarantined lines to separate tables and return the quarantined lines.

    The tables are ``report_lines/status=usable`` and ``report_lines/status=quarantined``. They are
    written in separate passes because a single partitioned write would make every task sort all
    of its input. A status with no lines produces an empty table.
    """
    validated_df = reports.validate_lines(lines_df, rules).select(
        "report_date", "original.*", "reason"
    )
    # Clear both tables first, so an interrupted run cannot leave them built from different inputs.
    target.rebuild(
        "report_lines", validated_df.limit(0).withColumn("status", lit("")), "status"
    )
    spark = target.spark
    output_dir = target.path("derived", "report_lines")
    run_concurrently(
        spark,
        lambda: validated_df.filter("reason IS NULL").write.parquet(
            f"{output_dir}/status=usable"
        ),
        lambda: validated_df.filter("reason IS NOT NULL").write.parquet(
            f"{output_dir}/status=quarantined"
        ),
    )
    return spark.read.parquet(f"{output_dir}/status=quarantined")


def repair_reports(
    stored_df: DataFrame, rules: Sequence[NameRule], target: Warehouse
) -> DataFrame:
    """Write and return ``repaired_reports``, with one row per key under the current name rules.

    Rows without a country are quarantined unchanged in the ``reports_without_country`` log. The
    run ID is a fingerprint of their content, so a retry does not log duplicates. The stored table
    is never modified, so an interrupted run loses no data.
    """
    blank_to_null_exprs = {column: blank_as_null(column) for column in LOCATION}
    original_df = stored_df.withColumn("original", struct(*stored_df.columns))
    cleaned_df = harmonize_names(original_df.withColumns(blank_to_null_exprs), rules)
    cleaned_df = compute_once(cleaned_df, has_country="country IS NOT NULL")
    repaired_df = aggregate_by_key(
        cleaned_df.filter("has_country"), STORED_REPORTS.key, count_as="merged_rows"
    )
    quarantined_df = cleaned_df.filter("NOT has_country").selectExpr(
        "original.*", "'no_country' AS reason"
    )
    quarantine_log = target.log("reports_without_country")
    result_df, _ = run_concurrently(
        target.spark,
        lambda: target.rebuild("repaired_reports", repaired_df),
        lambda: quarantine_log.write(
            _compute_fingerprint(quarantined_df), quarantined_df
        ),
    )
    return result_df


def repair_in_place(target: Warehouse, rules: Sequence[NameRule]) -> DataFrame:
    """Overwrite the warehouse's report table with its repaired copy, e.g. after a rule change."""
    table = target.table(STORED_REPORTS)
    table.recover()
    table.replace_all(repair_reports(table.read(), rules, target))
    return table.read()


def _compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order."""
    row_hash_expr = "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28))"
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"coalesce(sum({row_hash_expr}), 0)"
    ).first()
    return f"{row_count}-{int(hash_sum) % 2**64:016x}"
