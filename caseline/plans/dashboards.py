"""Build the dashboard datasets: trend lines, headline tiles, leaderboards and a map."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnull,
    last,
    lead,
    max_by,
    row_number,
    zeroifnull,
)

from caseline.functions.dates import daily_window
from caseline.model import (
    LOCATION,
    STORED_COUNTIES,
    STORED_REPORTS,
    STORED_SERIES,
    STORED_STATES,
    STORED_TOTALS,
    TableSpec,
)
from caseline.operators.columns import union_by_name, union_with_label
from caseline.operators.gates import normalize_merge_keys
from caseline.operators.harmonize import aggregate_by_key
from caseline.session import run_concurrently
from caseline.sinks.warehouse import Warehouse

# Each table's aggregation levels, with the SQL expression for the place name at each level.
_GLOBAL_LEVELS = {"world": "'World'", "country": "country"}
LEVELS = {
    STORED_REPORTS: _GLOBAL_LEVELS,
    STORED_SERIES: _GLOBAL_LEVELS,
    STORED_TOTALS: _GLOBAL_LEVELS | {"country": "replace(country, '_', ' ')"},
    STORED_STATES: {"nation": "'All states'", "state": "federal_state"},
    STORED_COUNTIES: {"county": "concat(county, ' (', federal_state, ')')"},
}
LEADERBOARD_SIZE = 10

_PLACE_KEY = ("source_table", "level", "place")
_MEASURES = ("infections", "deaths")


def build_dashboards(
    tables: Mapping[TableSpec, DataFrame], target: Warehouse
) -> DataFrame:
    """Write four datasets as ``dashboard_<name>`` and return their union, labelled by ``dataset``.

    trend     daily totals, new cases, weekly growth and case fatality rate per place
    headline  the latest trend row per place
    leaders   the top ten places by new infections in the last week, per table and level
    map       the latest counts for each report location that has coordinates
    """
    trend, map_points = run_concurrently(
        target.spark,
        lambda: target.rebuild("dashboard_trend", build_trend_lines(tables)),
        lambda: target.rebuild(
            "dashboard_map", build_map_points(tables[STORED_REPORTS])
        ),
    )
    headline = target.rebuild("dashboard_headline", trend.filter("is_latest"))
    leaders = target.rebuild("dashboard_leaders", build_leaderboards(trend))
    datasets = {
        "trend": trend,
        "headline": headline,
        "leaders": leaders,
        "map": map_points,
    }
    return union_with_label("dataset", datasets)


def build_leaderboards(trend: DataFrame) -> DataFrame:
    """Return the latest rows of the top places by new infections in their table's last seven days.

    ``new_infections_7d`` covers that period, and places with no data in it are not ranked.
    """
    latest_dates = trend.groupBy("source_table").agg(
        F.max("obs_date").alias("last_day")
    )
    last_week = (
        trend.join(broadcast(latest_dates), "source_table")
        .filter("datediff(last_day, obs_date) < 7")
        .withColumn(
            "new_infections_7d",
            F.sum("new_infections").over(Window.partitionBy(*_PLACE_KEY)),
        )
    )
    rank_window = Window.partitionBy("source_table", "level")
    rank = row_number().over(rank_window.orderBy(desc("new_infections_7d"), "place"))
    ranked = last_week.filter("is_latest").withColumn("rank_no", rank).drop("last_day")
    return ranked.filter(f"rank_no <= {LEADERBOARD_SIZE}")


def build_trend_lines(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Compute trend metrics with one row per table, level, place and day.

    A plain daily sum would dip whenever a location misses a day. Taking a running total of the
    per-location deltas instead carries each location's last values forward without adding rows.
    """
    deltas = union_by_name(_compute_deltas(df, spec) for spec, df in tables.items())
    daily = deltas.groupBy(*_PLACE_KEY, "obs_date").agg(
        *(F.sum(f"new_{measure}").alias(f"new_{measure}") for measure in _MEASURES)
    )
    window = daily_window(_PLACE_KEY)
    totals = daily.withColumns(
        {
            **{measure: F.sum(f"new_{measure}").over(window) for measure in _MEASURES},
            "new_infections_7d": F.sum("new_infections").over(
                window.rangeBetween(-6, 0)
            ),
            "week_before": F.sum("new_infections").over(window.rangeBetween(-13, -7)),
            "is_latest": isnull(lead("obs_date").over(window)),
        }
    )
    return totals.selectExpr(
        "* EXCEPT (week_before)",
        "if(week_before > 0, new_infections_7d / week_before - 1, NULL) AS weekly_growth",
        "if(infections > 0, deaths / infections, NULL) AS case_fatality",
        """if(new_infections_7d > 0 AND infections > new_infections_7d,
              7 * ln(2) / log1p(new_infections_7d / (infections - new_infections_7d)), NULL)
           AS doubling_days""",
    )


def _compute_deltas(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each location's delta from its last non-null value, once per aggregation level."""
    location_key = [column for column in spec.key if column != "obs_date"]
    normalized = normalize_merge_keys(df.filter(f"{location_key[0]} IS NOT NULL"), spec)
    daily = normalized.groupBy(*spec.key).agg(
        *(F.sum(measure).alias(measure) for measure in _MEASURES)
    )
    preceding = daily_window(location_key).rowsBetween(Window.unboundedPreceding, -1)
    deltas = daily.withColumns(
        {
            f"new_{measure}": zeroifnull(
                col(measure)
                - zeroifnull(last(measure, ignorenulls=True).over(preceding))
            )
            for measure in _MEASURES
        }
    )
    map_entries = ", ".join(
        f"'{level}', {place}" for level, place in LEVELS[spec].items()
    )
    return deltas.selectExpr(
        f"'{spec.name}' AS source_table",
        f"explode(map({map_entries})) AS (level, place)",
        "obs_date",
        *(f"new_{measure}" for measure in _MEASURES),
    )


def build_map_points(stored_reports: DataFrame) -> DataFrame:
    """Return each location's latest counts with its latest non-null coordinates."""
    normalized = normalize_merge_keys(
        stored_reports.filter("country IS NOT NULL"), STORED_REPORTS
    )
    coords_date = expr("if(lat IS NOT NULL AND lon IS NOT NULL, obs_date, NULL)")
    latest = (
        aggregate_by_key(normalized, STORED_REPORTS.key)
        .groupBy(*LOCATION)
        .agg(
            F.max("obs_date").alias("obs_date"),
            *(max_by(measure, "obs_date").alias(measure) for measure in _MEASURES),
            *(max_by(coord, coords_date).alias(coord) for coord in ("lat", "lon")),
        )
    )
    return latest.filter("lat IS NOT NULL").selectExpr(
        f"'{STORED_REPORTS.name}' AS source_table",
        "'location' AS level",
        "concat_ws(', ', district, province, country) AS place",
        "obs_date",
        *_MEASURES,
        "lat",
        "lon",
    )
