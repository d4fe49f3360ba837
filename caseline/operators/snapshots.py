"""Select which daily reports to load."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    transform,
    when,
)

from caseline.functions.dates import format_report_file_name

# Date of the first published daily report.
FIRST_REPORT_DAY = date(2020, 1, 22)
# A load accepts a report up to this many days older than its run day.
MAX_REPORT_AGE = 9


def get_earliest_fallback_date(run_day: date) -> date:
    """Return the earliest report date that a load on ``run_day`` can fall back to."""
    return run_day - timedelta(days=MAX_REPORT_AGE)


def get_latest_report_date(df: DataFrame) -> date | None:
    """Return the latest report date, or None if the DataFrame is empty."""
    return df.agg(F.max("report_date")).first()[0]


def find_first_missing_day(reports: DataFrame, start_day: date) -> date:
    """Return the first day on or after ``start_day`` that is missing from ``report_date``."""
    days = collect_set("report_date")
    candidates = array_append(transform(days, lambda day: date_add(day, 1)), start_day)
    reports_in_range = reports.filter(col("report_date") >= start_day)
    return reports_in_range.agg(array_min(array_except(candidates, days))).first()[0]


def build_report_calendar(
    lines: DataFrame, start_day: date = FIRST_REPORT_DAY
) -> DataFrame:
    """Return one row per day until the last report is too old to load, with the day's line count,
    whether a backfill from ``start_day`` includes it, and the report that day's load would select.
    """
    # This unpartitioned window holds at most one row per calendar day, regardless of input size.
    window = Window.orderBy("run_day")
    start = lit(start_day)
    reports = lines.groupBy(col("report_date").alias("run_day")).agg(
        count("*").alias("lines")
    )
    is_first = row_number().over(window) == 1
    date_ranges = reports.select(
        col("run_day").alias("report"),
        "lines",
        when(is_first, least("run_day", start))
        .otherwise(col("run_day"))
        .alias("since"),
        coalesce(
            date_sub(lead("run_day").over(window), 1),
            date_add("run_day", MAX_REPORT_AGE + 1),
        ).alias("until"),
    )
    calendar = date_ranges.withColumn("run_day", explode(sequence("since", "until")))
    report_age = datediff("run_day", "report")
    return calendar.filter(col("run_day") >= start).select(
        "run_day",
        format_report_file_name("run_day").alias("file_name"),
        when(report_age == 0, col("lines")).otherwise(0).alias("line_count"),
        bool_and(report_age == 0).over(window).alias("in_backfill"),
        when(report_age.between(0, MAX_REPORT_AGE), col("report")).alias(
            "latest_report"
        ),
    )
