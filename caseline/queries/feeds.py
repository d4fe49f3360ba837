"""Queries that parse the raw feeds into tables, before any merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseline.functions.cells import as_text
from caseline.model import (
    COUNT_WORKBOOKS,
    DAILY_REPORTS,
    FEATURE_FILES,
    NOWCAST_WORKBOOKS,
    WIDE_FILES,
)
from caseline.operators import reports, series, snapshots, wide_sets
from caseline.operators.columns import union_with_label
from caseline.plans.report_tables import write_report_versions
from caseline.queries import common_sql as sql
from caseline.session import new_working_folder
from caseline.sinks.csv_files import write_report_files
from caseline.sinks.warehouse import Warehouse
from caseline.sources import geojson, wide_csv, workbooks
from caseline.sources.dated_csv import read_report_files
from caseline.sources.tables import read_feed, read_name_rules, read_table
from caseline.sources.verdicts import get_accepted_rows, get_readable_rows

# Output column name for each report cell before type casting.
_CELL_NAMES = {cell: column for cell, (column, _) in reports.CELLS.items()} | {
    "last_update": "last_update"
}


def scan_dated_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily reports as dated CSV files in both layouts, and read them back by header."""
    output_dir = new_working_folder(spark, "report-files")
    write_report_files(read_table(spark, data_dir, DAILY_REPORTS), output_dir)
    text_exprs = (f"{as_text(cell)} AS {name}" for cell, name in _CELL_NAMES.items())
    # Raw cells may contain line breaks. Multiline parsing is safe here because the files just
    # written are complete and bounded in size.
    return read_report_files(spark, output_dir, multiline=True).selectExpr(
        "report_date", *text_exprs
    )


REPORT_FILE_LINES_SQL = f"""
    WITH marked AS (
        SELECT *, bool_and(layout = 1) OVER (PARTITION BY report_date) AS old_layout
        FROM daily_reports),
    written AS (
        SELECT * REPLACE (
            if(old_layout, NULL, admin2) AS admin2, if(old_layout, NULL, fips) AS fips,
            if(old_layout, NULL, lat) AS lat, if(old_layout, NULL, lon) AS lon)
        FROM marked)
    SELECT report_date,
        {", ".join(f"{sql.present(cell)} AS {name}" for cell, name in _CELL_NAMES.items())}
    FROM written
"""


def conform_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each daily report line to the declared types and count its invalid cells."""
    return reports.conform_lines(read_feed(spark, data_dir, DAILY_REPORTS))


CONFORMED_LINES_SQL = f"""
    WITH {sql.TYPED_LINES}
    SELECT report_date, {sql.present("country_region")} AS country,
        {sql.present("province_state")} AS province, {sql.present("admin2")} AS district,
        typed_last_update AS obs_date, typed_fips AS fips, typed_lat AS lat, typed_lon AS lon,
        typed_confirmed AS infections, typed_deaths AS deaths, typed_recovered AS recovered,
        {" + ".join(f"CAST(bad_{cell} AS INTEGER)" for cell in sql.CELL_PARSERS)} AS bad_cells
    FROM typed
"""


def consolidate_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each report and aggregate it to one row per location and day."""
    lines_df = read_feed(spark, data_dir, DAILY_REPORTS)
    rules = read_name_rules(spark, data_dir)
    return write_report_versions(lines_df, rules, Warehouse.fresh(spark))


REPORT_EDITIONS_SQL = f"WITH {sql.SCREENED_LINES} {sql.report_versions()}"


def report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's line count, backfill coverage, and the report a daily load would use."""
    return snapshots.build_report_calendar(read_table(spark, data_dir, DAILY_REPORTS))


REPORT_CALENDAR_SQL = """
    WITH sizes AS (SELECT report_date, count(*) AS lines FROM daily_reports GROUP BY ALL),
    days AS (
        SELECT CAST(unnest(generate_series(DATE '2020-01-22', max(report_date) + 10,
                                           INTERVAL 1 DAY)) AS DATE) AS run_day
        FROM sizes)
    SELECT run_day, strftime(run_day, '%m-%d-%Y.csv') AS file_name,
        coalesce(lines, 0) AS line_count,
        bool_and(lines IS NOT NULL) OVER (ORDER BY run_day) AS in_backfill,
        (SELECT max(s.report_date) FROM sizes s
         WHERE s.report_date BETWEEN run_day - 9 AND run_day) AS latest_report
    FROM days LEFT JOIN sizes ON report_date = run_day
"""


def unpivot_wide_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot all readable wide files to long format, with one row per cell."""
    lines_df = wide_csv.readable_lines(
        wide_csv.wide_lines(read_feed(spark, data_dir, WIDE_FILES))
    )
    location_columns = ("country", "province", "lat", "lon")
    long_df = wide_csv.unpivot_days(lines_df)
    return long_df.select(
        "file_id", "line_no", "obs_date", "measure_name", *location_columns, "total"
    )


def align_wide_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three measures of each accepted file set as columns, null for missing cells."""
    validated_sets = wide_sets.judge_sets(read_feed(spark, data_dir, WIDE_FILES))
    return wide_sets.align_measures(wide_sets.accepted_lines(validated_sets)).drop(
        "fetched_at"
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells from all sheets of both workbook feeds."""
    workbooks_by_feed = {
        spec.name: read_feed(spark, data_dir, spec).select("file_id", "body")
        for spec in (COUNT_WORKBOOKS, NOWCAST_WORKBOOKS)
    }
    return workbooks.workbook_cells(union_with_label("source_table", workbooks_by_feed))


def conform_count_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily-count workbooks of both header versions into one typed table."""
    parsed_df = workbooks.parse_count_workbooks(
        read_feed(spark, data_dir, COUNT_WORKBOOKS)
    )
    readable_df = get_readable_rows(parsed_df)
    return readable_df.select(
        "file_id", "row_no", "published_on", *workbooks.COUNT_COLUMNS
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's daily counts with running totals, forward-filled over empty cells."""
    validated_df = workbooks.judge_count_workbooks(
        read_feed(spark, data_dir, COUNT_WORKBOOKS)
    )
    daily_df = get_accepted_rows(validated_df).select(
        "file_id", *workbooks.COUNT_COLUMNS
    )
    return series.with_running_totals(daily_df, carry_over_empty=True)


def flatten_feature_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all GeoJSON feature properties, including nested ones, to long format."""
    return geojson.flatten_properties(read_feed(spark, data_dir, FEATURE_FILES))
