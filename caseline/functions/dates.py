"""Helpers for dates in file names and calendar-day window frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, regexp_extract, try_to_date, unix_date


def format_report_file_name(report_date: Column | str) -> Column:
    """Format a date as a report file name, ``MM-DD-YYYY.csv``."""
    return date_format(report_date, "MM-dd-yyyy'.csv'")


def parse_report_file_date(file_name: Column | str) -> Column:
    """Parse the date from a report file name, or return null if the name does not match."""
    return try_to_date(file_name, "MM-dd-yyyy'.csv'")


def extract_iso_date(file_name: Column | str) -> Column:
    """Extract a ``YYYY-MM-DD`` date from a file name, or return null if there is none."""
    return regexp_extract(file_name, "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def daily_window(series_keys: Sequence[str]) -> WindowSpec:
    """Return a per-series window ordered by date, with range frames in calendar days.

    Expects one row per series and date. Partition size is then bounded by the number of days,
    regardless of how many source rows a location has.
    """
    return Window.partitionBy(*series_keys).orderBy(unix_date("obs_date"))


def value_at_day_offset(column: str, series_keys: Sequence[str], days: int) -> Column:
    """Return the series value exactly ``days`` calendar days ahead (back if negative), or null."""
    return F.max(column).over(daily_window(series_keys).rangeBetween(days, days))
