"""Data quality checks and cross-table reconciliation for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, percentile_approx, struct

from caseline.functions.dates import daily_window
from caseline.functions.literals import literal
from caseline.functions.names import NameRule
from caseline.model import COUNTS, LOCATION, SET_ORDER, STORED_STATES, TableSpec
from caseline.operators.columns import union_by_name, union_with_label
from caseline.operators.gates import normalize_merge_keys
from caseline.operators.harmonize import aggregate_by_key, harmonize_workbook_countries
from caseline.operators.merge import get_latest_per_key
from caseline.operators.series import aggregate_location_days
from caseline.operators.wide_sets import COORDINATES_FROM

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_EARTH_RADIUS_KM = 6371


def find_duplicate_keys(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Find duplicate merge keys, with the number of rows and distinct sets of counts for each."""
    combined = union_with_label(
        "source_table",
        {
            spec.name: normalize_merge_keys(table, spec).select(*spec.key, *COUNTS)
            for spec, table in tables.items()
        },
    )
    key_cols = [column for column in combined.columns if column not in COUNTS]
    return (
        combined.groupBy(*key_cols, *COUNTS)
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter("row_count > 1")
    )


def find_drops_below_peak(stored_reports: DataFrame) -> DataFrame:
    """Find the days on which a location's cumulative infections are below an earlier peak."""
    preceding_window = daily_window(LOCATION).rowsBetween(Window.unboundedPreceding, -1)
    peak = F.max(struct("infections", "obs_date")).over(preceding_window)
    return (
        aggregate_location_days(stored_reports)
        .withColumn("peak", peak)
        .filter("infections < peak.infections")
        .selectExpr(
            *LOCATION,
            "obs_date",
            "infections",
            "peak.infections AS earlier_peak",
            "peak.obs_date AS peak_date",
            "peak.infections - infections AS shortfall",
        )
    )


def find_stale_locations(
    stored_reports: DataFrame, run_day: date, min_days: int
) -> DataFrame:
    """Find locations whose infections have not changed for at least ``min_days`` as of ``run_day``.

    A location is ``silent`` if it has no rows in that period, and ``frozen`` if its rows keep
    repeating the same value. Both cause the country's total and forecast to be underestimated.
    """
    daily_counts = aggregate_location_days(
        stored_reports.filter(col("obs_date") <= run_day)
    )
    location_stats = (
        daily_counts.withColumn(
            "before", lag("infections").over(daily_window(LOCATION))
        )
        .withColumn("moved", expr("infections IS DISTINCT FROM before"))
        .groupBy(*LOCATION)
        .agg(
            expr("max(obs_date) AS last_date"),
            expr("max(obs_date) FILTER (WHERE moved) AS last_change"),
            expr("max_by(infections, obs_date) AS infections"),
        )
    )
    cutoff_date = literal(run_day - timedelta(min_days))
    return location_stats.filter(f"last_change <= {cutoff_date}").selectExpr(
        "*", f"if(last_date <= {cutoff_date}, 'silent', 'frozen') AS status"
    )


def find_outdated_coordinates(stored_series: DataFrame, lines: DataFrame) -> DataFrame:
    """Find stored coordinates that differ from the latest ones in the harmonised wide ``lines``.

    Loads never update coordinates, so corrections by the publisher only show up here. There is
    one row per location and stored position, with its distance from the published one.
    """
    key_cols = ["country", "province"]
    coord_lines = lines.filter(
        f"measure_name = '{COORDINATES_FROM}' AND size(days) > 0"
    )
    per_set = aggregate_by_key(
        coord_lines.fillna("", ["province"]), [*key_cols, *SET_ORDER]
    )
    published = get_latest_per_key(
        per_set.dropna(subset=["lat", "lon"]), key_cols, SET_ORDER
    )
    stored_coords = (
        stored_series.fillna("", ["province"])
        .groupBy(
            *key_cols, col("lat").alias("stored_lat"), col("lon").alias("stored_lon")
        )
        .agg(count("*").alias("stored_rows"))
    )
    haversine = """
        pow(sin(radians(lat - stored_lat) / 2), 2)
        + pow(sin(radians(lon - stored_lon) / 2), 2) * cos(radians(lat)) * cos(radians(stored_lat))
    """
    distance = f"2 * {_EARTH_RADIUS_KM} * atan2(sqrt(h), sqrt(abs(1 - h)))"
    return (
        stored_coords.join(published, key_cols)
        .filter("NOT (stored_lat <=> lat AND stored_lon <=> lon)")
        .selectExpr("*", f"abs({haversine}) AS h")
        .selectExpr(
            "country",
            "nullif(province, '') AS province",
            "stored_lat",
            "stored_lon",
            "stored_rows",
            "lat AS published_lat",
            "lon AS published_lon",
            f"bigint(rint({distance})) AS distance_km",
        )
    )


def estimate_infection_quantiles(stored_reports: DataFrame) -> DataFrame:
    """Estimate each day's median, 90th and 99th percentile of infections over all rows."""
    quantiles = percentile_approx("infections", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        stored_reports.groupBy("obs_date")
        .agg(count("*").alias("row_count"), quantiles.alias("q"))
        .selectExpr(
            "obs_date", "row_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def reconcile_states(states: DataFrame, counties: DataFrame) -> DataFrame:
    """Reconcile each state's published daily counts against the totals of its counties."""
    key_cols = list(STORED_STATES.key)
    complete = "infections IS NOT NULL AND deaths IS NOT NULL"
    state_totals = states.selectExpr(
        *key_cols,
        "infections AS state_infections",
        "deaths AS state_deaths",
        f"{complete} AS state_ok",
    )
    county_totals = counties.groupBy(*key_cols).agg(
        expr("count(*) AS counties"),
        expr("sum(infections) AS county_infections"),
        expr("sum(deaths) AS county_deaths"),
        expr(f"bool_and({complete}) AS counties_ok"),
    )
    return state_totals.join(county_totals, key_cols, "full").selectExpr(
        *key_cols,
        "state_infections",
        "state_deaths",
        "coalesce(counties, 0) AS counties",
        "county_infections",
        "county_deaths",
        """CASE WHEN state_ok IS NULL THEN 'no_state_row'
                WHEN counties_ok IS NULL THEN 'no_county_rows'
                WHEN NOT (state_ok AND counties_ok) THEN 'incomplete'
                WHEN state_infections = county_infections AND state_deaths = county_deaths
                    THEN 'equal'
                ELSE 'different' END AS status""",
    )


def reconcile_sources(
    stored_reports: DataFrame,
    stored_series: DataFrame,
    totals: DataFrame,
    rules: Sequence[NameRule],
) -> DataFrame:
    """Return infections per country and day from the three worldwide sources, with their spread.

    The tables are unioned and aggregated once to avoid separate aggregations and joins.
    """
    tables = {
        "reports_infections": stored_reports,
        "series_infections": stored_series,
        "totals_infections": harmonize_workbook_countries(totals, rules),
    }
    combined = union_by_name(
        table.selectExpr("country", "obs_date", f"infections AS {column}")
        for column, table in tables.items()
    )
    sums = combined.groupBy("country", "obs_date").agg(
        *(F.sum(name).alias(name) for name in tables)
    )
    source_cols = ", ".join(tables)
    return sums.filter("country IS NOT NULL").selectExpr(
        "*",
        " + ".join(f"int({column} IS NOT NULL)" for column in tables) + " AS sources",
        f"greatest({source_cols}) - least({source_cols}) AS spread",
    )
