"""Roll-ups, increments and rankings of the stored time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseline.analysis import trends
from caseline.model import (
    LOCATION,
    REGION_CODES,
    SERIES_COLUMNS,
    STORED_COUNTIES,
    STORED_REPORTS,
    STORED_TOTALS,
)
from caseline.operators.series import (
    aggregate_daily_totals,
    fill_gaps,
    aggregate_location_days,
    union_series_tables,
)
from caseline.queries import common_sql as sql
from caseline.sources.tables import read_table, read_tables


def series_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the country and state tables into one daily series per country or state."""
    return aggregate_daily_totals(
        union_series_tables(read_tables(spark, data_dir, SERIES_COLUMNS))
    )


SERIES_DAILY_TOTALS_SQL = " UNION ALL ".join(f"""
    SELECT '{spec.name}' AS source_table, {column} AS series, obs_date,
        CAST(sum(coalesce(infections, 0)) AS BIGINT) AS infections,
        CAST(sum(coalesce(deaths, 0)) AS BIGINT) AS deaths, count(*) AS row_count
    FROM {spec.name} GROUP BY ALL""" for spec, column in SERIES_COLUMNS.items())


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each country or state series with its date range, gaps and forecast eligibility."""
    return trends.build_series_catalog(series_daily_totals(spark, data_dir))


SERIES_CATALOG_SQL = f"""
    WITH spans AS (
        SELECT source_table, series, min(obs_date) AS first_date, max(obs_date) AS last_date,
            count(*) AS day_count, list(infections ORDER BY obs_date DESC) AS newest_first
        FROM ({SERIES_DAILY_TOTALS_SQL}) WHERE series IS NOT NULL GROUP BY ALL)
    SELECT * EXCLUDE (newest_first), last_date - first_date + 1 - day_count AS missing_days,
        newest_first[1] AS last_infections, list_max(newest_first[1:21]) AS window_max,
        day_count >= 21 AND window_max >= 10 AS eligible
    FROM spans
"""


def country_province_series(
    spark: SparkSession, data_dir: str, country: str = "United States"
) -> DataFrame:
    """Return a country's daily series by province, with each province's share of infections."""
    return trends.compute_province_shares(
        read_table(spark, data_dir, STORED_REPORTS), country
    )


COUNTRY_PROVINCE_SERIES_SQL = f"""
    SELECT *, infections / nullif(sum(infections) OVER (PARTITION BY obs_date), 0)
        AS infection_share
    FROM (SELECT nullif(province, '') AS province, obs_date, {sql.SUMMED_COUNTS}
          FROM stored_reports WHERE country = 'United States' GROUP BY ALL)
"""


def location_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals at world, country and province level in one table."""
    return trends.rollup_daily_totals(read_table(spark, data_dir, STORED_REPORTS))


LOCATION_HIERARCHY_TOTALS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, {country} AS country, {province} AS province, obs_date,
        {sql.SUMMED_COUNTS}, count(*) AS row_count
    FROM stored_reports GROUP BY ALL"""
    for grain, country, province in (
        ("province", "country", "nullif(province, '')"),
        ("country", "country", "NULL"),
        ("world", "NULL", "NULL"),
    )
)


def daily_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each location's cumulative counts to daily increments, with a 7-day rolling sum."""
    return trends.compute_daily_increments(read_table(spark, data_dir, STORED_REPORTS))


DAILY_NEW_CASES_SQL = f"""
    WITH {sql.LOCATION_DAYS},
    changes AS (
        SELECT country, province, district, obs_date,
            CAST(obs_date - lag(obs_date) OVER days AS INTEGER) AS gap_days,
            infections - lag(infections) OVER days AS new_infections,
            deaths - lag(deaths) OVER days AS new_deaths
        FROM location_days
        WINDOW days AS (PARTITION BY country, province, district ORDER BY obs_date))
    SELECT *, CAST(sum(new_infections) OVER (
            PARTITION BY country, province, district ORDER BY obs_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS new_infections_7d
    FROM changes
"""


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing dates in each location's daily series."""
    return fill_gaps(
        aggregate_location_days(read_table(spark, data_dir, STORED_REPORTS)), LOCATION
    )


FILLED_SERIES_SQL = f"""
    WITH {sql.LOCATION_DAYS},
    days AS (
        SELECT country, province, district, CAST(unnest(
            generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY)) AS DATE) AS obs_date
        FROM location_days GROUP BY country, province, district)
    SELECT d.*, o.obs_date AS observed_on, infections, deaths, recovered
    FROM days d ASOF JOIN location_days o
        ON o.country = d.country AND coalesce(o.province, '') = coalesce(d.province, '')
        AND coalesce(o.district, '') = coalesce(d.district, '') AND d.obs_date >= o.obs_date
"""


def top_locations_by_increase(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` locations by new infections for each country and day."""
    return trends.rank_top_increases(
        read_table(spark, data_dir, STORED_REPORTS), places
    )


TOP_LOCATIONS_BY_INCREASE_SQL = f"""
    WITH {sql.LOCATION_DAYS},
    rises AS (
        SELECT d.country, d.province, d.district, d.obs_date,
            d.infections - e.infections AS new_infections
        FROM location_days d JOIN location_days e
            ON e.country = d.country AND e.province IS NOT DISTINCT FROM d.province
            AND e.district IS NOT DISTINCT FROM d.district AND e.obs_date = d.obs_date - 1
        WHERE d.infections > e.infections)
    SELECT country, obs_date, CAST(row_number() OVER (
            PARTITION BY country, obs_date
            ORDER BY new_infections DESC, province NULLS FIRST, district NULLS FIRST) AS INTEGER)
        AS rank_no, province, district, new_infections
    FROM rises QUALIFY rank_no <= 3
"""


def weekly_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily country totals to the weekly schedule that the publisher later adopted."""
    return trends.compute_weekly_counts(read_table(spark, data_dir, STORED_TOTALS))


WEEKLY_COUNTRY_COUNTS_SQL = """
    SELECT *, infections - lag(infections, 1, 0) OVER weeks AS new_infections,
        deaths - lag(deaths, 1, 0) OVER weeks AS new_deaths
    FROM (SELECT country, CAST(date_trunc('week', obs_date) AS DATE) AS week_start,
              count(*) AS day_count, last(infections ORDER BY obs_date) AS infections,
              last(deaths ORDER BY obs_date) AS deaths
          FROM stored_totals GROUP BY ALL)
    WINDOW weeks AS (PARTITION BY country ORDER BY week_start)
"""


def county_weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's 7-day incidence (new infections per 100,000 inhabitants)."""
    return trends.compute_weekly_incidence(read_table(spark, data_dir, STORED_COUNTIES))


COUNTY_WEEKLY_INCIDENCE_SQL = """
    SELECT d.federal_state, d.county, d.obs_date, d.infections - e.infections AS new_infections_7d,
        CASE WHEN d.population > 0 THEN new_infections_7d * 1e5 / d.population END AS incidence
    FROM stored_counties d LEFT JOIN stored_counties e
        ON e.federal_state = d.federal_state AND e.county = d.county AND e.obs_date = d.obs_date - 7
"""


def region_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up county counts to their parent statistical regions."""
    return trends.compute_region_totals(
        read_table(spark, data_dir, STORED_COUNTIES),
        read_table(spark, data_dir, REGION_CODES),
    )


REGION_DAILY_TOTALS_SQL = f"""
    WITH {sql.CODED_COUNTIES}
    SELECT left(nuts3, -1) AS parent_region, obs_date, count(*) AS counties,
        CAST(sum(c.infections) AS BIGINT) AS infections, CAST(sum(deaths) AS BIGINT) AS deaths,
        1e5 * sum(c.infections) FILTER (population > 0)
            / sum(population) FILTER (population > 0 AND c.infections IS NOT NULL)
            AS infections_per_100k
    FROM coded c GROUP BY ALL
"""
