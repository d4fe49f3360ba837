"""Daily time series operators: rollups, running totals and selection of the latest days.

Every window here runs over rows already aggregated to one per series and day, so partition size is
bounded by the number of days even if the source rows are skewed towards one location.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    desc,
    expr,
    isnotnull,
    lead,
    lit,
    row_number,
    when,
)

from caseline.functions.dates import daily_window
from caseline.model import COUNTS, SERIES_COLUMNS, STORED_REPORTS, TableSpec
from caseline.operators.columns import union_with_label
from caseline.operators.gates import normalize_merge_keys

SERIES_KEY = ("source_table", "series")


def aggregate_location_days(
    stored: DataFrame, spec: TableSpec = STORED_REPORTS
) -> DataFrame:
    """Sum the counts per location and day, excluding rows with a null country."""
    normalized = normalize_merge_keys(stored.filter("country IS NOT NULL"), spec)
    return normalized.groupBy(*spec.key).agg(
        *(F.sum(column).alias(column) for column in COUNTS)
    )


def union_series_tables(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the country and state tables, labelling rows with ``source_table`` and ``series``."""
    return union_with_label(
        "source_table",
        {
            spec.name: df.selectExpr(
                f"{SERIES_COLUMNS[spec]} AS series", "obs_date", "infections", "deaths"
            )
            for spec, df in tables.items()
        },
    )


def aggregate_daily_totals(
    df: DataFrame, series_key: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Sum infections and deaths and count rows per series and day, treating nulls as 0."""
    return df.groupBy(*series_key, "obs_date").agg(
        expr("coalesce(sum(infections), 0) AS infections"),
        expr("coalesce(sum(deaths), 0) AS deaths"),
        expr("count(*) AS row_count"),
    )


def with_running_totals(daily: DataFrame, *, carry_over_empty: bool) -> DataFrame:
    """Add cumulative ``infections`` and ``deaths`` per workbook and country.

    A null daily value adds nothing. With ``carry_over_empty``, the values 5, null, 2 give 5, 5, 7.
    Without it they give 5, 0, 7, which is how the stored totals represent a missing value.
    """
    window = daily_window(["file_id", "country"]).rowsBetween(
        Window.unboundedPreceding, 0
    )
    totals = {}
    for total_col, daily_col in (("infections", "new_cases"), ("deaths", "new_deaths")):
        running_sum = F.sum(daily_col).over(window)
        total = (
            running_sum if carry_over_empty else when(isnotnull(daily_col), running_sum)
        )
        totals[total_col] = coalesce(total, lit(0))
    return daily.withColumns(totals)


def with_recency(daily: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Add a ``recency`` row number per series, with 1 for the latest day, ignoring date gaps."""
    newest_first = Window.partitionBy(*series_key).orderBy(desc("obs_date"))
    return daily.withColumn("recency", row_number().over(newest_first))


def get_latest_days(
    daily: DataFrame, series_key: Sequence[str], count: int
) -> DataFrame:
    """Return the latest ``count`` rows of each series.

    Repartitions up front. Spark would otherwise sort every input partition to apply a partial
    limit, which is wasted work because each partition holds only a few days of any series.
    """
    return with_recency(daily.repartition(*series_key), series_key).filter(
        f"recency <= {count}"
    )


def fill_gaps(daily: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Forward-fill missing days within each series; ``observed_on`` is the source row's date."""
    value_cols = [
        column for column in daily.columns if column not in (*series_key, "obs_date")
    ]
    end = coalesce(
        date_sub(lead("obs_date").over(daily_window(series_key)), 1), "obs_date"
    )
    return daily.withColumn("until", end).selectExpr(
        *series_key,
        "explode(sequence(obs_date, until)) AS obs_date",
        "obs_date AS observed_on",
        *value_cols,
    )
