"""Queries that track how later publications revise earlier ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caseline.analysis import feed_quality, revisions
from caseline.model import (
    COUNT_WORKBOOKS,
    DAILY_REPORTS,
    NOWCAST_WORKBOOKS,
    STORED_REPORTS,
)
from caseline.operators.reports import (
    aggregate_report_versions,
    validate_lines,
    get_valid_lines,
)
from caseline.queries import common_sql as sql
from caseline.sinks.warehouse import Warehouse
from caseline.sources.tables import read_feed, read_name_rules, read_table
from caseline.sources.verdicts import get_accepted_rows
from caseline.sources.workbooks import judge_count_workbooks, judge_nowcast_workbooks

KNOWN_AT = datetime(2020, 4, 15)


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_lines(
        read_feed(spark, data_dir, DAILY_REPORTS), read_name_rules(spark, data_dir)
    )


def _read_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    total_lines = read_table(spark, data_dir, DAILY_REPORTS).count()
    return aggregate_report_versions(
        _read_validated_lines(spark, data_dir), total_lines=total_lines
    )


def report_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of all daily reports, labeling each key as insert, update or unchanged."""
    versions_df = _read_report_versions(spark, data_dir)
    return revisions.build_change_log(
        versions_df, read_table(spark, data_dir, STORED_REPORTS)
    )


REPORT_CHANGE_LOG_SQL = f"""
    WITH {sql.SCREENED_LINES}, batch AS ({sql.latest_counts()})
    SELECT b.country, b.province, b.district, b.obs_date,
        CASE WHEN count(s.obs_date) = 0 THEN 'insert'
             WHEN bool_and(s.infections = b.infections AND s.deaths = b.deaths
                           AND s.recovered = b.recovered) THEN 'unchanged'
             ELSE 'update' END AS change_type,
        count(s.obs_date) AS matched_rows, max(s.infections) AS old_infections,
        b.infections AS new_infections
    FROM batch b LEFT JOIN stored_reports s ON {sql.REPORT_JOIN_CONDITION} GROUP BY ALL
"""


def report_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each location's daily counts."""
    history_df = revisions.build_revision_history(
        _read_report_versions(spark, data_dir)
    )
    return Warehouse.fresh(spark).rebuild("report_revisions", history_df)


REPORT_REVISION_HISTORY_SQL = f"""
    WITH {sql.SCREENED_LINES},
    starts AS (
        SELECT * FROM ({sql.report_versions()})
        QUALIFY lag([infections, deaths, recovered])
                OVER (PARTITION BY country, province, district, obs_date ORDER BY report_date)
            IS DISTINCT FROM [infections, deaths, recovered])
    SELECT country, province, district, obs_date,
        CAST(row_number() OVER versions AS INTEGER) AS version_no, report_date AS valid_from,
        lead(report_date) OVER versions AS valid_to, infections, deaths, recovered
    FROM starts
    WINDOW versions AS (PARTITION BY country, province, district, obs_date ORDER BY report_date)
"""


def reports_as_known_at(
    spark: SparkSession, data_dir: str, known_at: datetime = KNOWN_AT
) -> DataFrame:
    """Return the report table as of ``known_at``, with current infection counts for comparison."""
    return revisions.get_reports_as_of(
        get_valid_lines(_read_validated_lines(spark, data_dir)), known_at
    )


REPORTS_AS_KNOWN_AT_SQL = f"""
    WITH {sql.SCREENED_LINES},
    b AS ({sql.latest_counts(f"arrived_at < TIMESTAMP '{KNOWN_AT}'")}),
    s AS ({sql.latest_counts()})
    SELECT b.country, b.province, b.district, b.obs_date, b.report_date, b.infections, b.deaths,
        b.recovered, s.infections AS current_infections
    FROM b JOIN s ON {sql.REPORT_JOIN_CONDITION}
"""


def reporting_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between observation date and report date for each country."""
    return feed_quality.compute_reporting_lags(
        get_valid_lines(_read_validated_lines(spark, data_dir))
    )


REPORTING_LAG_PROFILE_SQL = f"""
    WITH {sql.SCREENED_LINES},
    sorted AS (
        SELECT country, count(*) AS n, count(*) FILTER (report_date > obs_date) AS stale_lines,
            list_sort(list(CAST(report_date - obs_date AS INTEGER))) AS lags
        FROM usable GROUP BY ALL)
    SELECT country, n AS line_count, stale_lines, lags[(n + 1) // 2] AS median_lag,
        lags[(95 * n + 99) // 100] AS p95_lag, lags[n] AS max_lag
    FROM sorted
"""


def daily_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the countries and dates whose daily case count changed between workbook versions."""
    validated_df = judge_count_workbooks(read_feed(spark, data_dir, COUNT_WORKBOOKS))
    return revisions.find_case_count_corrections(get_accepted_rows(validated_df))


def nowcast_revision_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's first and latest nowcast, and check the first interval's coverage."""
    validated_df = judge_nowcast_workbooks(
        read_feed(spark, data_dir, NOWCAST_WORKBOOKS)
    )
    return revisions.compare_nowcast_revisions(get_accepted_rows(validated_df))
