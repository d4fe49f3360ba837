"""Queries that publish CSV extracts and dashboard datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseline.model import COUNTS, REGION_CODES, STORED_SERIES
from caseline.plans import dashboards, extracts, republish
from caseline.queries import common_sql as sql
from caseline.session import new_working_folder
from caseline.sinks.warehouse import Warehouse
from caseline.sources.landing import Landing
from caseline.sources.tables import read_table, read_tables


def publish_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five sorted CSV extracts and read them back with line numbers."""
    output_dir = new_working_folder(spark, "extracts")
    tables = read_tables(spark, data_dir, extracts.EXTRACTED_TABLES)
    extracts.publish_extracts(
        tables, read_table(spark, data_dir, REGION_CODES), output_dir
    )
    return extracts.published_lines(spark, output_dir)


PUBLISHED_LINES_SQL = f"WITH {sql.CODED_COUNTIES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS extract_name,
        row_number() OVER (ORDER BY {", ".join(f"{c} NULLS FIRST" for c in sort_columns.split())})
            AS line_no,
        obs_date, nullif({location_column}, '') AS place, infections, deaths
    FROM {table}"""
    for name, table, location_column, sort_columns in (
        ("states", "stored_states", "federal_state", "obs_date federal_state"),
        ("counties", "stored_counties", "county", "obs_date county federal_state"),
        (
            "reports",
            "stored_reports",
            "country",
            "obs_date country province district fips lat lon infections deaths recovered",
        ),
        ("totals", "stored_totals", "country", "obs_date country"),
        ("county_regions", "coded", "nuts3", "obs_date nuts3 federal_state county"),
    )
)


def wide_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored time series as one wide CSV per measure, and return the lines."""
    stored_df = read_table(spark, data_dir, STORED_SERIES)
    return extracts.publish_wide_series(
        stored_df, new_working_folder(spark, "extracts")
    )


WIDE_SERIES_LINES_SQL = f"""
    WITH daily AS (
        SELECT country, nullif(province, '') AS province, obs_date, {sql.SUMMED_COUNTS}
        FROM stored_series WHERE country IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT country, province, unnest((SELECT list(DISTINCT obs_date) FROM daily)) AS obs_date
        FROM (SELECT DISTINCT country, province FROM daily))
""" + " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure_name, g.country, g.province,
        string_agg(coalesce(CAST({measure} AS VARCHAR), ''), ',' ORDER BY g.obs_date) AS cells
    FROM grid g LEFT JOIN daily d ON d.country = g.country AND d.obs_date = g.obs_date
        AND d.province IS NOT DISTINCT FROM g.province
    GROUP BY ALL""" for measure in COUNTS
)


def republish_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county snapshots, republish the changed days, and return a per-day summary."""
    target = Warehouse.fresh(spark, data_dir)
    return republish.republish_changed_days(Landing(spark, data_dir), target)


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard datasets: trend lines, KPI tiles, leaderboards and map points."""
    tables = read_tables(spark, data_dir, dashboards.LEVELS)
    return dashboards.build_dashboards(tables, Warehouse.fresh(spark))
