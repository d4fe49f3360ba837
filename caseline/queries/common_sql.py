"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations


def present(cell: str) -> str:
    """Return SQL that converts missing-value markers in a cell to null."""
    return f"CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'NaN', 'null') THEN {cell} END"


def count(cell: str) -> str:
    """Return SQL that parses a cell as an integer count."""
    return rf"""CASE WHEN regexp_full_match({cell}, '-?\d{{1,12}}(\.0+)?')
        THEN TRY_CAST(split_part({cell}, '.', 1) AS BIGINT) END"""


def coordinate(cell: str) -> str:
    """Return SQL that parses a cell as a coordinate."""
    return rf"""CASE WHEN regexp_full_match({cell}, '-?\d{{1,3}}(\.\d+)?')
        THEN TRY_CAST({cell} AS DOUBLE) END"""


def day(cell: str) -> str:
    """Return SQL that parses a timestamp cell and casts it to a date."""
    return rf"""CAST(CASE
        WHEN regexp_matches({cell}, '^0000-|/0000 ') THEN NULL
        WHEN regexp_full_match({cell}, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
            THEN try_strptime(replace({cell}, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({cell}, '\d\d?/\d\d?/\d\d(\d\d)? \d\d?:\d\d')
            THEN try_strptime(regexp_replace({cell}, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
        END AS DATE)"""


def matching_rule_field(rule_set: str, name: str, field: str = "new_name") -> str:
    """Return a subquery that selects ``field`` from the highest-priority rule matching a name."""
    agg_function = "max_by" if rule_set == "province" else "min_by"
    return f"""(SELECT {agg_function}(r.{field}, r.rule_no) FROM name_rules r
        WHERE r.rule_set = '{rule_set}' AND CASE r.match_mode
            WHEN 'equals' THEN {name} = r.match_text
            WHEN 'contains' THEN contains({name}, r.match_text)
            ELSE contains(lower({name}), lower(r.match_text)) END)"""


def harmonized(source: str, country: str, province: str, district: str) -> str:
    """Return CTEs, ending in ``harmonized``, that add ``clean_*`` location columns to a source."""
    return f"""
    named AS (
        SELECT *,
            CASE WHEN lower({country}) <> 'none' THEN {country} END AS given_country,
            CASE WHEN lower({province}) <> 'none' AND {province} <> 'Recovered'
                THEN {province} END AS given_province,
            CASE WHEN lower({district}) <> 'none' THEN {district} END AS given_district
        FROM {source}),
    placed AS (
        SELECT *, coalesce({matching_rule_field("province", "given_province")}, given_country) AS placed_country
        FROM named),
    harmonized AS (
        SELECT *,
            left(coalesce({matching_rule_field("country", "placed_country")}, placed_country), 99)
                AS clean_country,
            left(given_province, 99) AS clean_province,
            left(given_district, 99) AS clean_district
        FROM placed)"""


CELL_PARSERS = {
    "last_update": day,
    "fips": count,
    "lat": coordinate,
    "lon": coordinate,
    "confirmed": count,
    "deaths": count,
    "recovered": count,
}
_TYPED_CELLS = ", ".join(
    f"""{parser(cell)} AS typed_{cell},
        {parser(cell)} IS NULL AND {present(cell)} IS NOT NULL AS bad_{cell}"""
    for cell, parser in CELL_PARSERS.items()
)
LINE_CELLS = """country_region, province_state, admin2, last_update, fips, lat, lon, confirmed,
    deaths, recovered"""

TYPED_LINES = f"typed AS (SELECT *, {_TYPED_CELLS} FROM daily_reports)"

HARMONIZED_LINES = f"""{TYPED_LINES},
    {harmonized("typed", present("country_region"), present("province_state"), present("admin2"))}
"""

SCREENED_LINES = f"""{HARMONIZED_LINES},
    screened AS (
        SELECT *, CASE
            WHEN bad_last_update THEN 'bad_date'
            WHEN typed_last_update IS NULL THEN 'no_date'
            WHEN bad_fips OR bad_lat OR bad_lon OR bad_confirmed OR bad_deaths OR bad_recovered
                THEN 'bad_number'
            WHEN clean_country IS NULL THEN 'no_country' END AS reason
        FROM harmonized),
    usable AS (
        SELECT report_date, arrived_at, clean_country AS country, clean_province AS province,
            clean_district AS district, typed_last_update AS obs_date, typed_fips AS fips,
            typed_lat AS lat, typed_lon AS lon, coalesce(typed_confirmed, 0) AS infections,
            coalesce(typed_deaths, 0) AS deaths, coalesce(typed_recovered, 0) AS recovered
        FROM screened WHERE reason IS NULL)
"""

SUMMED_COUNTS = """CAST(sum(infections) AS BIGINT) AS infections,
    CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered"""


def report_versions(condition: str = "true") -> str:
    """Return a query that aggregates the valid lines matching ``condition`` by report and key."""
    return f"""
        SELECT report_date, country, province, district, obs_date, max(fips) AS fips,
            max(lat) AS lat, max(lon) AS lon, {SUMMED_COUNTS}, count(*) AS line_count
        FROM usable WHERE {condition} GROUP BY ALL"""


def latest_counts(condition: str = "true") -> str:
    """Return a query for the latest version of each key among lines matching ``condition``."""
    return f"""
        SELECT * FROM ({report_versions(condition)})
        QUALIFY report_date = max(report_date)
            OVER (PARTITION BY country, province, district, obs_date)"""


REPORT_JOIN_CONDITION = """s.country = b.country AND s.obs_date = b.obs_date
    AND coalesce(s.province, '') = coalesce(b.province, '')
    AND coalesce(s.district, '') = coalesce(b.district, '')"""

LOCATION_DAYS = f"""
    location_days AS (
        SELECT country, nullif(province, '') AS province, nullif(district, '') AS district,
            obs_date, {SUMMED_COUNTS}
        FROM stored_reports WHERE country IS NOT NULL GROUP BY ALL)
"""

CODED_COUNTIES = """
    coded AS (
        SELECT c.*,
            (SELECT min(nuts3) FROM region_codes r
             WHERE r.federal_state = c.federal_state AND r.county = c.county) AS nuts3,
            (SELECT count(DISTINCT nuts3) FROM region_codes r
             WHERE r.federal_state = c.federal_state AND r.county = c.county) AS code_count
        FROM stored_counties c)
"""

NORMALIZED_TOTALS = f"""
    spaced AS (SELECT *, replace(country, '_', ' ') AS spaced_name FROM stored_totals),
    respelled AS (
        SELECT *, coalesce({matching_rule_field("country", "spaced_name")}, spaced_name) AS cleaned_name
        FROM spaced)
"""
