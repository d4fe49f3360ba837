"""Data quality reports for the feeds and the stored tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from caseline.analysis import feed_quality, stored_quality
from caseline.model import (
    COUNT_WORKBOOKS,
    DAILY_REPORTS,
    FEATURE_FILES,
    STORED_COUNTIES,
    STORED_REPORTS,
    STORED_SERIES,
    STORED_STATES,
    STORED_TOTALS,
    WIDE_FILES,
)
from caseline.operators.gates import find_duplicates
from caseline.operators.reports import CELLS
from caseline.operators.wide_sets import harmonized_lines, judge_sets
from caseline.plans.report_tables import split_lines
from caseline.queries import common_sql as sql
from caseline.queries.loads import REPORT_DAY
from caseline.sinks.warehouse import Warehouse
from caseline.sources.landing import Landing
from caseline.sources.tables import read_feed, read_name_rules, read_table, read_tables


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's validation result, including the reason for any rejection."""
    audit_df = feed_quality.audit_files(Landing(spark, data_dir))
    return audit_df.select("source_table", "file_id", "verdict", "data_rows")


def feed_freshness(
    spark: SparkSession, data_dir: str, run_day: date = REPORT_DAY
) -> DataFrame:
    """Report rejected fetches and the last valid fetch's age per feed and day up to ``run_day``."""
    return feed_quality.compute_feed_freshness(
        feed_quality.build_fetch_log(Landing(spark, data_dir)), run_day
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column and property names each feed has used and when, to detect schema drift."""
    return feed_quality.detect_schema_drift(
        read_feed(spark, data_dir, COUNT_WORKBOOKS),
        read_feed(spark, data_dir, FEATURE_FILES),
    )


def duplicate_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines within each daily report. These fail a ``strict`` load."""
    return find_duplicates(
        read_table(spark, data_dir, DAILY_REPORTS), ["report_date", *CELLS]
    )


DUPLICATE_REPORT_LINES_SQL = f"""
    SELECT report_date, {sql.LINE_CELLS}, count(*) AS copies
    FROM daily_reports GROUP BY ALL HAVING count(*) > 1
"""


def quarantine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split report lines into valid and quarantined; return the latter with rejection reasons."""
    lines_df = read_feed(spark, data_dir, DAILY_REPORTS)
    rules = read_name_rules(spark, data_dir)
    return split_lines(lines_df, rules, Warehouse.fresh(spark))


QUARANTINED_LINES_SQL = f"""
    WITH {sql.SCREENED_LINES}
    SELECT report_date, {sql.LINE_CELLS}, reason FROM screened WHERE reason IS NOT NULL
"""


def column_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, missing and invalid cell counts and maximum length per report and column."""
    return feed_quality.profile_column_completeness(
        read_feed(spark, data_dir, DAILY_REPORTS)
    )


COLUMN_FILL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT report_date, '{cell}' AS column_name, count(value) AS good_cells,
        count(*) - count(text) AS missing_cells, count(text) - count(value) AS bad_cells,
        CAST(max(length({cell})) AS INTEGER) AS max_length
    FROM (SELECT *, {sql.present(cell)} AS text, {sql.CELL_PARSERS.get(cell, sql.present)(cell)} AS value
          FROM daily_reports)
    GROUP BY ALL""" for cell in (*CELLS, "remark"))


def approx_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location counts per report and cumulatively across reports."""
    return feed_quality.estimate_location_coverage(
        read_table(spark, data_dir, DAILY_REPORTS)
    )


def approx_infection_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of infections for each day."""
    return stored_quality.estimate_infection_quantiles(
        read_table(spark, data_dir, STORED_REPORTS)
    )


def repeated_stored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate merge keys in the stored reports and series. These fail a ``strict`` load."""
    tables = read_tables(spark, data_dir, (STORED_REPORTS, STORED_SERIES))
    return stored_quality.find_duplicate_keys(tables)


REPEATED_STORED_KEYS_SQL = """
    WITH stored AS (
        SELECT 'stored_reports' AS source_table, * FROM stored_reports
        UNION ALL BY NAME SELECT 'stored_series' AS source_table, * FROM stored_series)
    SELECT source_table, country, nullif(province, '') AS province,
        nullif(district, '') AS district, obs_date, count(*) AS row_count,
        count(DISTINCT (infections, deaths, recovered)) AS versions
    FROM stored GROUP BY ALL HAVING count(*) > 1
"""


def falling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days when a location's cumulative infections are below an earlier peak."""
    return stored_quality.find_drops_below_peak(
        read_table(spark, data_dir, STORED_REPORTS)
    )


FALLING_TOTALS_SQL = f"""
    WITH {sql.LOCATION_DAYS}
    SELECT d.country, d.province, d.district, d.obs_date, d.infections,
        e.infections AS earlier_peak, e.obs_date AS peak_date,
        e.infections - d.infections AS shortfall
    FROM location_days d JOIN location_days e
        ON e.country = d.country AND e.province IS NOT DISTINCT FROM d.province
        AND e.district IS NOT DISTINCT FROM d.district
        AND e.obs_date < d.obs_date AND e.infections > d.infections
    QUALIFY row_number() OVER (PARTITION BY d.country, d.province, d.district, d.obs_date
                               ORDER BY e.infections DESC, e.obs_date DESC) = 1
"""


def stalled_locations(
    spark: SparkSession, data_dir: str, run_day: date = REPORT_DAY, min_days: int = 7
) -> DataFrame:
    """Find locations with no reports or no change in infections for at least ``min_days`` days."""
    return stored_quality.find_stale_locations(
        read_table(spark, data_dir, STORED_REPORTS), run_day, min_days
    )


STALLED_LOCATIONS_SQL = f"""
    WITH {sql.LOCATION_DAYS},
    changes AS (
        SELECT *, max(obs_date) OVER place AS last_date FROM location_days
        WHERE obs_date <= DATE '{REPORT_DAY}'
        WINDOW place AS (PARTITION BY country, province, district)
        QUALIFY infections IS DISTINCT FROM lag(infections) OVER (place ORDER BY obs_date))
    SELECT country, province, district, last_date, obs_date AS last_change, infections,
        if(DATE '{REPORT_DAY}' - last_date >= 7, 'silent', 'frozen') AS status
    FROM changes
    QUALIFY obs_date = max(obs_date) OVER (PARTITION BY country, province, district)
        AND DATE '{REPORT_DAY}' - obs_date >= 7
"""


def outdated_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find insert-only series coordinates that the publisher has since populated or changed."""
    validated_sets = judge_sets(read_feed(spark, data_dir, WIDE_FILES))
    lines_df = harmonized_lines(validated_sets, read_name_rules(spark, data_dir))
    return stored_quality.find_outdated_coordinates(
        read_table(spark, data_dir, STORED_SERIES), lines_df
    )


def state_county_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published totals with the sum of its counties for each day."""
    return stored_quality.reconcile_states(
        read_table(spark, data_dir, STORED_STATES),
        read_table(spark, data_dir, STORED_COUNTIES),
    )


STATE_COUNTY_RECONCILIATION_SQL = """
    WITH summed AS (
        SELECT federal_state, obs_date, count(*) AS members,
            CAST(sum(infections) AS BIGINT) AS county_infections,
            CAST(sum(deaths) AS BIGINT) AS county_deaths, count(infections + deaths) AS complete
        FROM stored_counties GROUP BY ALL)
    SELECT federal_state, obs_date, infections AS state_infections, deaths AS state_deaths,
        coalesce(members, 0) AS counties, county_infections, county_deaths,
        CASE WHEN s.obs_date IS NULL THEN 'no_state_row'
             WHEN members IS NULL THEN 'no_county_rows'
             WHEN complete < members OR infections + deaths IS NULL THEN 'incomplete'
             WHEN infections = county_infections AND deaths = county_deaths THEN 'equal'
             ELSE 'different' END AS status
    FROM stored_states s FULL JOIN summed USING (federal_state, obs_date)
"""


def cross_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three worldwide sources by country and day."""
    return stored_quality.reconcile_sources(
        read_table(spark, data_dir, STORED_REPORTS),
        read_table(spark, data_dir, STORED_SERIES),
        read_table(spark, data_dir, STORED_TOTALS),
        read_name_rules(spark, data_dir),
    )


CROSS_SOURCE_RECONCILIATION_SQL = f"""
    WITH {sql.NORMALIZED_TOTALS},
    a AS (SELECT country, obs_date, CAST(sum(infections) AS BIGINT) AS reports_infections
          FROM stored_reports GROUP BY ALL),
    b AS (SELECT country, obs_date, CAST(sum(infections) AS BIGINT) AS series_infections
          FROM stored_series GROUP BY ALL),
    c AS (SELECT cleaned_name AS country, obs_date,
              CAST(sum(infections) AS BIGINT) AS totals_infections
          FROM respelled GROUP BY ALL),
    aligned AS (
        SELECT *, [reports_infections, series_infections, totals_infections] AS figures
        FROM a FULL JOIN b USING (country, obs_date) FULL JOIN c USING (country, obs_date))
    SELECT * EXCLUDE (figures), CAST(list_count(figures) AS INTEGER) AS sources,
        list_max(figures) - list_min(figures) AS spread
    FROM aligned WHERE country IS NOT NULL
"""
