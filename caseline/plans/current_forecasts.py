"""Deduplicate the append-only forecast history to the latest forecast per series and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from caseline.model import STORED_FORECASTS, TableSpec
from caseline.plans.loads import load_batch
from caseline.sinks.warehouse import Warehouse

CURRENT_FORECASTS = TableSpec(
    "current_forecasts",
    f"{STORED_FORECASTS.schema}, runs bigint",
    key=("source_table", "series", "obs_date"),
)


def merge_current_forecasts(history: DataFrame, target: Warehouse) -> DataFrame:
    """Merge the full forecast history into ``current_forecasts`` and return that table.

    Keeps the latest run with a finite value, breaking ties by the highest value. ``runs`` counts
    the runs that forecast the day. Rows with a null series are excluded.
    """
    valid = history.filter(
        "series IS NOT NULL AND abs(forecast_infections) < double('infinity')"
    )
    latest = (
        valid.groupBy(*CURRENT_FORECASTS.key, "forecasting_date")
        .agg(F.max("forecast_infections").alias("value"))
        .groupBy(*CURRENT_FORECASTS.key)
        .agg(
            expr("max_by(value, forecasting_date) AS forecast_infections"),
            expr("max(forecasting_date) AS forecasting_date"),
            expr("count(*) AS runs"),
        )
    )
    return load_batch(target, CURRENT_FORECASTS, latest, "all", {})
