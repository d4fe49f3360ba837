"""Queries for location name normalization, name audits and name-based lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseline.analysis import names
from caseline.model import (
    DAILY_REPORTS,
    REGION_CODES,
    STORED_COUNTIES,
    STORED_REPORTS,
    STORED_TOTALS,
)
from caseline.operators.regions import with_region_codes
from caseline.plans.districts import link_districts
from caseline.plans.report_tables import repair_reports
from caseline.queries import common_sql as sql
from caseline.sinks.warehouse import Warehouse
from caseline.sources.tables import read_name_rules, read_table


def location_name_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw location spelling to its normalized names."""
    lines_df = read_table(spark, data_dir, DAILY_REPORTS)
    return names.build_name_mapping(lines_df, read_name_rules(spark, data_dir))


LOCATION_NAME_MAP_SQL = f"""
    WITH {sql.HARMONIZED_LINES}
    SELECT country_region, province_state, admin2, clean_country AS country,
        clean_province AS province, clean_district AS district, count(*) AS line_count
    FROM harmonized GROUP BY ALL
"""


def name_rule_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and spellings each name rule resolves, to find unused or overbroad rules."""
    lines_df = read_table(spark, data_dir, DAILY_REPORTS)
    return names.count_rule_matches(lines_df, read_name_rules(spark, data_dir))


NAME_RULE_HITS_SQL = f"""
    WITH {sql.HARMONIZED_LINES},
    hits AS (
        SELECT {sql.matching_rule_field("province", "given_province", "rule_no")} AS won,
            given_province AS tested, given_country AS before
        FROM placed
        UNION ALL
        SELECT {sql.matching_rule_field("country", "placed_country", "rule_no")}, placed_country, placed_country
        FROM placed)
    SELECT rule_no, rule_set, count(won) AS won_lines,
        count(won) FILTER (before IS DISTINCT FROM new_name) AS changed_lines,
        count(DISTINCT tested) AS spellings
    FROM name_rules LEFT JOIN hits ON won = rule_no
    WHERE rule_set IN ('province', 'country') GROUP BY ALL
"""


def name_cut_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location names that are truncated or collide at the 99-character limit."""
    return names.find_truncation_collisions(read_table(spark, data_dir, DAILY_REPORTS))


NAME_CUT_COLLISIONS_SQL = """
    WITH cells AS (
        SELECT 'country_region' AS column_name, country_region AS name FROM daily_reports
        UNION ALL SELECT 'province_state', province_state FROM daily_reports
        UNION ALL SELECT 'admin2', admin2 FROM daily_reports)
    SELECT column_name, left(name, 99) AS cut_name, count(DISTINCT name) AS spellings,
        CAST(max(length(name)) AS INTEGER) AS max_length, count(*) AS line_count
    FROM cells GROUP BY ALL HAVING max(length(name)) > 99
"""


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized workbook countries missing from the reports and suggest the closest name."""
    return names.find_unmatched_countries(
        read_table(spark, data_dir, STORED_TOTALS),
        read_table(spark, data_dir, STORED_REPORTS),
        read_name_rules(spark, data_dir),
    )


UNMATCHED_COUNTRY_NAMES_SQL = f"""
    WITH {sql.NORMALIZED_TOTALS},
    known AS (SELECT DISTINCT country AS name FROM stored_reports WHERE country IS NOT NULL),
    unmatched AS (
        SELECT DISTINCT country, cleaned_name FROM respelled
        WHERE cleaned_name NOT IN (SELECT name FROM known)),
    similar_length AS (
        SELECT country, name, lower(cleaned_name) AS a, lower(name) AS b
        FROM unmatched JOIN known ON abs(length(lower(cleaned_name)) - length(lower(name))) <= 1),
    near AS (
        SELECT country, name AS suggestion, CAST(a <> b AS INTEGER) AS distance
        FROM (SELECT *, unnest(range(length(a) + 1)) AS kept FROM similar_length)
        WHERE left(a, kept) = left(b, kept)
            AND (substr(a, kept + 2) IN (substr(b, kept + 1), substr(b, kept + 2))
                 OR substr(a, kept + 1) = substr(b, kept + 2))
        QUALIFY row_number() OVER (PARTITION BY country ORDER BY a <> b, name) = 1)
    SELECT country, cleaned_name, suggestion, distance FROM unmatched LEFT JOIN near USING (country)
"""


def repair_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current name rules to the stored reports and aggregate to one row per key."""
    stored_df = read_table(spark, data_dir, STORED_REPORTS)
    rules = read_name_rules(spark, data_dir)
    return repair_reports(stored_df, rules, Warehouse.fresh(spark))


REPAIRED_REPORTS_SQL = f"""
    WITH {
    sql.harmonized(
        "stored_reports", "nullif(country, '')", "nullif(province, '')", "nullif(district, '')"
    )
}
    SELECT clean_country AS country, clean_province AS province, clean_district AS district,
        obs_date, max(fips) AS fips, max(lat) AS lat, max(lon) AS lon, {sql.SUMMED_COUNTS},
        count(*) AS merged_rows
    FROM harmonized WHERE clean_country IS NOT NULL GROUP BY ALL
"""


def link_district_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each district's time series with the days when it was reported as a province."""
    return link_districts(
        read_table(spark, data_dir, STORED_REPORTS), Warehouse.fresh(spark)
    )


LINKED_DISTRICTS_SQL = f"""
    WITH located AS (
        SELECT * REPLACE (nullif(province, '') AS province, nullif(district, '') AS district)
        FROM stored_reports WHERE country IS NOT NULL),
    homes AS (
        SELECT *, left(district || ', ' || province, 99) AS old_name
        FROM (SELECT DISTINCT country, province, district FROM located)
        QUALIFY count(*) OVER (PARTITION BY country, old_name) = 1)
    SELECT r.country, coalesce(h.province, r.province) AS province,
        coalesce(h.district, r.district) AS district, obs_date, {sql.SUMMED_COUNTS},
        count(old_name) AS moved_rows
    FROM located r LEFT JOIN homes h
        ON r.country = h.country AND if(r.district IS NULL, r.province, NULL) = old_name
    GROUP BY ALL
"""


def enrich_county_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each county row with its region code and the number of matching lookup codes."""
    counties_df = read_table(spark, data_dir, STORED_COUNTIES)
    measures_df = counties_df.select(
        *STORED_COUNTIES.key, "population", "infections", "deaths"
    )
    return with_region_codes(measures_df, read_table(spark, data_dir, REGION_CODES))


COUNTY_REGIONS_SQL = f"""
    WITH {sql.CODED_COUNTIES}
    SELECT federal_state, county, obs_date, population, infections, deaths, nuts3, code_count
    FROM coded
"""
