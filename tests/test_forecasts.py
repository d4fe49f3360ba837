"""Tests for the exponential fit, forecast histories and the pooled model."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

import pytest

from caseline.analysis.forecasts import forecast_with_pooled_model
from caseline.model import STORED_COUNTIES, STORED_TOTALS
from caseline.sources.tables import read_table
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows

START = date(2020, 3, 1)


def make_totals_df(spark, series: dict[str, list[int]], step_days: int = 1):
    rows = [
        (country, START + timedelta(step_days * t), value, 0)
        for country, values in series.items()
        for t, value in enumerate(values)
    ]
    return make_df(spark, STORED_TOTALS.schema, rows)


def squared_error(values, level, rate):
    return sum(
        (level * math.exp(rate * t) - value) ** 2 for t, value in enumerate(values)
    )


def test_pooled_model_ignores_row_order_and_rows_after_cutoff(spark, sample_dir):
    cutoff = date(2020, 4, 24)
    counties_df = read_table(spark, sample_dir, STORED_COUNTIES)
    as_of_cutoff_df = counties_df.filter(counties_df.obs_date <= cutoff).repartition(5)
    full_forecast, as_of_forecast = (
        collect_rows(forecast_with_pooled_model(df, cutoff).drop("actual_infections"))
        for df in (counties_df, as_of_cutoff_df)
    )
    assert_same_rows(full_forecast, as_of_forecast)
