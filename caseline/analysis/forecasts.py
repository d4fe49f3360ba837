"""Subnational forecasts and forecast accuracy evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    datediff,
    element_at,
    explode,
    expr,
    lit,
    max_by,
    sequence,
)

from caseline.functions.dates import daily_window, value_at_day_offset
from caseline.functions.names import truncate_name
from caseline.model import COUNTY, LOCATION, STORED_FORECASTS, TableSpec
from caseline.operators.forecast import (
    HORIZON,
    WINDOW,
    fit_series,
    fit_windows,
    project,
    training_windows,
)
from caseline.operators.pooled import PooledModel, with_growth_features
from caseline.operators.series import (
    SERIES_KEY,
    aggregate_daily_totals,
    get_latest_days,
    aggregate_location_days,
    union_series_tables,
)


def fit_location_curves(stored_reports: DataFrame) -> DataFrame:
    """Fit the start level and daily growth factor for every eligible location."""
    return fit_series(aggregate_location_days(stored_reports), LOCATION).selectExpr(
        *LOCATION,
        "last_date",
        "rate IS NOT NULL AS fitted",
        "start_level",
        "exp(rate) AS growth_factor",
    )


def forecast_counties(counties: DataFrame) -> DataFrame:
    """Forecast each county's infections, in total and per 100,000 of its latest known population."""
    fits = fit_series(counties.fillna(0, ["infections"]), COUNTY)
    populations = (
        counties.filter("population > 0")
        .groupBy(*COUNTY)
        .agg(max_by("population", "obs_date").alias("population"))
    )
    return project(fits.join(populations, list(COUNTY), "left")).selectExpr(
        *COUNTY,
        "obs_date",
        "forecast_infections",
        "forecast_infections * 100000 / population AS forecast_per_100k",
    )


def backtest(totals: DataFrame) -> DataFrame:
    """Run a rolling-origin backtest per country, returning forecasts and actuals for every origin.

    Window functions build all sliding training windows and their actuals in one pass over each
    country's series, avoiding a self-join.
    """
    key_cols = ["country"]
    training_window = daily_window(key_cols).rowsBetween(1 - WINDOW, 0)
    actuals = [
        value_at_day_offset("infections", key_cols, n) for n in range(1, HORIZON + 1)
    ]
    origins = totals.select(
        *key_cols,
        col("obs_date").alias("last_date"),
        collect_list(col("infections").cast("double")).over(training_window).alias("y"),
        array(*actuals).alias("outcomes"),
    )
    return project(fit_windows(origins)).selectExpr(
        *key_cols,
        "last_date AS origin_date",
        "horizon",
        "forecast_infections",
        "element_at(outcomes, horizon) AS actual_infections",
    )


def _get_horizon_bounds(origin_date: date) -> tuple[date, date]:
    return origin_date + timedelta(days=1), origin_date + timedelta(days=HORIZON)


def _split_train_test(
    counties: DataFrame, last_training_day: date
) -> tuple[DataFrame, DataFrame]:
    """Split non-null infections into a training set and a test set covering the next horizon."""
    observed = counties.filter("infections IS NOT NULL").select(
        *COUNTY, "obs_date", "infections"
    )
    obs_date = col("obs_date")
    test_df = observed.filter(obs_date.between(*_get_horizon_bounds(last_training_day)))
    return (
        observed.filter(obs_date <= last_training_day),
        test_df.withColumnRenamed("infections", "actual_infections"),
    )


def evaluate_holdout(counties: DataFrame, last_training_day: date) -> DataFrame:
    """Compute the MAE of the fitted curve and a last-value baseline per state and horizon."""
    train_df, test_df = _split_train_test(counties, last_training_day)
    windows = training_windows(train_df, COUNTY).withColumn(
        "last_value", element_at("y", -1)
    )
    scored = project(fit_windows(windows)).join(test_df, [*COUNTY, "obs_date"])
    return scored.groupBy("federal_state", "horizon").agg(
        expr("count(*) AS scored"),
        expr("avg(abs(forecast_infections - actual_infections)) AS model_mae"),
        expr("avg(abs(last_value - actual_infections)) AS naive_mae"),
    )


def forecast_with_pooled_model(
    counties: DataFrame, last_training_day: date
) -> DataFrame:
    """Train the pooled model through ``last_training_day`` and forecast three days per county."""
    train_df, test_df = _split_train_test(counties, last_training_day)
    features = with_growth_features(train_df, COUNTY)
    model = PooledModel.train(features, COUNTY)
    start_date, end_date = _get_horizon_bounds(last_training_day)
    forecasts = (
        get_latest_days(features, COUNTY, 1)
        .withColumn("target_date", explode(sequence(lit(start_date), lit(end_date))))
        .withColumn("lead", datediff("target_date", "obs_date"))
        .select(
            *COUNTY,
            col("target_date").alias("obs_date"),
            col("infections").alias("last_infections"),
            model.forecast().alias("forecast_infections"),
        )
    )
    return forecasts.join(test_df, [*COUNTY, "obs_date"], "left").select(
        *COUNTY,
        "obs_date",
        "last_infections",
        "actual_infections",
        "forecast_infections",
    )


def compute_forecast_run_errors(
    history: DataFrame, tables: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Compute error metrics against reported actuals for each stored forecast run and horizon.

    Horizon 1 is a series' first day in the run. Identical rows are deduplicated. A forecast is
    ``scored`` if it is finite and has an actual; ``mape`` only includes positive actuals.
    """
    actuals = aggregate_daily_totals(
        union_series_tables(tables).withColumn("series", truncate_name("series"))
    )
    first_day = F.min("obs_date").over(
        Window.partitionBy(*SERIES_KEY, "forecasting_date")
    )
    is_finite = "abs(forecast_infections) < double('infinity')"
    return (
        history.select(*STORED_FORECASTS.columns)
        .filter("series IS NOT NULL")
        .distinct()
        .withColumn("horizon", datediff("obs_date", first_day) + 1)
        .join(actuals, [*SERIES_KEY, "obs_date"], "left")
        .withColumn(
            "error", expr(f"if({is_finite}, forecast_infections - infections, NULL)")
        )
        .groupBy("source_table", "forecasting_date", "horizon")
        .agg(
            expr("count(*) AS forecasts"),
            expr("count(error) AS scored"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(error) AS bias"),
            expr(
                "avg(if(infections > 0, 100 * abs(error) / infections, NULL)) AS mape"
            ),
        )
    )
