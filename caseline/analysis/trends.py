"""Totals, increments and rankings over the stored time series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    max_by,
    row_number,
    trunc,
)

from caseline.functions.dates import daily_window, value_at_day_offset
from caseline.functions.names import blank_as_null
from caseline.model import COUNTS, COUNTY, LOCATION
from caseline.operators.forecast import WINDOW, is_eligible
from caseline.operators.regions import with_region_codes
from caseline.operators.series import SERIES_KEY, aggregate_location_days, with_recency


def _sum_counts() -> list[Column]:
    return [F.sum(column).alias(column) for column in COUNTS]


def build_series_catalog(daily_totals: DataFrame) -> DataFrame:
    """List each named series with its date range, gaps, latest value and forecast eligibility."""
    series_stats = (
        with_recency(daily_totals.filter("series IS NOT NULL"), SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(
            expr("min(obs_date) AS first_date"),
            expr("max(obs_date) AS last_date"),
            expr("count(*) AS day_count"),
            expr(
                "datediff(max(obs_date), min(obs_date)) + 1 - count(*) AS missing_days"
            ),
            expr("max_by(infections, obs_date) AS last_infections"),
            expr(f"max(infections) FILTER (WHERE recency <= {WINDOW}) AS window_max"),
        )
    )
    return series_stats.withColumn(
        "eligible", is_eligible(col("day_count"), col("window_max"))
    )


def compute_province_shares(stored_reports: DataFrame, country: str) -> DataFrame:
    """Compute a country's daily counts by province, with each province's share of infections."""
    reports = stored_reports.filter(col("country") == country)
    province_totals = reports.groupBy(
        blank_as_null("province").alias("province"), "obs_date"
    ).agg(*_sum_counts())
    # One row per calendar day regardless of table size, so it is safe to broadcast.
    country_totals = reports.groupBy("obs_date").agg(F.sum("infections").alias("whole"))
    return province_totals.join(broadcast(country_totals), "obs_date").selectExpr(
        "province",
        "obs_date",
        *COUNTS,
        "try_divide(infections, whole) AS infection_share",
    )


def rollup_daily_totals(stored_reports: DataFrame) -> DataFrame:
    """Roll up daily totals to world, country and province level, as indicated by ``grain``."""
    reports = stored_reports.withColumn("province", blank_as_null("province"))
    group_cols = ["obs_date", "country", "province"]
    totals = reports.groupingSets(
        [group_cols[:1], group_cols[:2], group_cols], *group_cols
    ).agg(
        expr(
            """CASE WHEN grouping(country) = 1 THEN 'world'
                       WHEN grouping(province) = 1 THEN 'country' ELSE 'province' END AS grain"""
        ),
        *_sum_counts(),
        count("*").alias("row_count"),
    )
    return totals.select(
        "grain", "country", "province", "obs_date", *COUNTS, "row_count"
    )


def compute_daily_increments(stored_reports: DataFrame) -> DataFrame:
    """Compute each location's change since its previous observation and a 7-day rolling sum."""
    window = daily_window(LOCATION)
    increments = aggregate_location_days(stored_reports).select(
        *LOCATION,
        "obs_date",
        datediff("obs_date", lag("obs_date").over(window)).alias("gap_days"),
        (col("infections") - lag("infections").over(window)).alias("new_infections"),
        (col("deaths") - lag("deaths").over(window)).alias("new_deaths"),
    )
    rolling_sum = F.sum("new_infections").over(window.rangeBetween(-6, 0))
    return increments.withColumn("new_infections_7d", rolling_sum)


def rank_top_increases(stored_reports: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` locations by day-over-day infection increase per country and day.

    Spark applies the rank limit to each input partition before the shuffle, so a country with
    many locations does not send all of its rows to one task.
    """
    increases = compute_daily_increments(stored_reports).filter(
        "gap_days = 1 AND new_infections > 0"
    )
    window = Window.partitionBy("country", "obs_date").orderBy(
        desc("new_infections"), "province", "district"
    )
    ranked = increases.withColumn("rank_no", row_number().over(window))
    return ranked.filter(col("rank_no") <= top_n).select(
        "country", "obs_date", "rank_no", "province", "district", "new_infections"
    )


def compute_weekly_counts(totals: DataFrame) -> DataFrame:
    """Compute each country's end-of-week totals and week-over-week change (Monday to Sunday)."""
    weekly_totals = totals.groupBy(
        "country", trunc("obs_date", "week").alias("week_start")
    ).agg(
        count("*").alias("day_count"),
        max_by("infections", "obs_date").alias("infections"),
        max_by("deaths", "obs_date").alias("deaths"),
    )
    window = Window.partitionBy("country").orderBy("week_start")
    return weekly_totals.withColumns(
        {
            f"new_{column}": col(column) - lag(column, 1, 0).over(window)
            for column in ("infections", "deaths")
        }
    )


def compute_weekly_incidence(counties: DataFrame) -> DataFrame:
    """Compute each county's new infections over exactly seven days and incidence per 100,000."""
    weekly_increase = col("infections") - value_at_day_offset("infections", COUNTY, -7)
    return counties.withColumn("new_infections_7d", weekly_increase).selectExpr(
        *COUNTY,
        "obs_date",
        "new_infections_7d",
        "if(population > 0, new_infections_7d * 1e5 / population, NULL) AS incidence",
    )


def compute_region_totals(counties: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Compute daily totals per parent region (a county's NUTS 3 code minus its last character)."""
    rate_filter = "FILTER (WHERE infections IS NOT NULL AND population > 0)"
    rate = f"1e5 * sum(infections) {rate_filter} / sum(population) {rate_filter}"
    return (
        with_region_codes(counties, region_codes)
        .groupBy(expr("left(nuts3, length(nuts3) - 1) AS parent_region"), "obs_date")
        .agg(
            expr("count(*) AS counties"),
            expr("sum(infections) AS infections"),
            expr("sum(deaths) AS deaths"),
            expr(f"{rate} AS infections_per_100k"),
        )
    )
