"""A pooled forecast model for all series, including those too short or small for curve fitting.

The model predicts a series' growth over the next days as a weighted sum of recent growth rates. The
coefficients are shared by all series and minimise the absolute error, scaled by series size, using
iteratively reweighted least squares (IRLS). Each iteration is one aggregation to a few fixed sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    expr,
    first,
    greatest,
    lit,
    try_divide,
)

from caseline.functions.dates import daily_window, value_at_day_offset
from caseline.operators.forecast import HORIZON
from caseline.session import cached

# Errors are scaled by series size; this floor keeps tiny series from being overweighted.
MIN_SCALE = 100
GROWTH_WINDOW_DAYS = (3, 7, 14)

# Model features, in infections, for a forecast ``lead`` days after the last observation:
# the recovery from a one-day dip, linear growth for a series with no recent history, and a linear
# and a quadratic term per growth rate. The quadratic terms become linear beyond the horizon.
_FEATURE_EXPRS = (
    "level - infections",
    f"lead * if(pace_{GROWTH_WINDOW_DAYS[-1]} IS NULL, level, 0)",
    *(f"lead * usual_{days}" for days in GROWTH_WINDOW_DAYS),
    *(f"lead * least(lead, {HORIZON}) * usual_{days}" for days in GROWTH_WINDOW_DAYS),
)
_IRLS_ITERATIONS = 5
_MIN_RESIDUAL = 1e-3
_RIDGE_PENALTY = 1e-3


def with_growth_features(daily: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Add each day's model features, using only data from that day and earlier.

    ``level`` is the 7-day rolling maximum, which smooths out one-day dips. A growth rate is its
    mean daily increase over a window, or over the next longer one if the window has no other row.
    """
    window = daily_window(series_key)
    smoothed = daily.withColumn(
        "level", F.max("infections").over(window.rangeBetween(-6, 0))
    )
    growth_rates = {}
    for window_days in GROWTH_WINDOW_DAYS:
        frame = window.rangeBetween(-window_days, 0)
        increase = col("level") - first("level").over(frame)
        elapsed_days = datediff("obs_date", first("obs_date").over(frame))
        growth_rates[f"pace_{window_days}"] = try_divide(increase, elapsed_days)
    filled_rates = {
        f"usual_{window_days}": coalesce(*list(growth_rates)[i:], lit(0.0))
        for i, window_days in enumerate(GROWTH_WINDOW_DAYS)
    }
    scale = greatest("infections", lit(MIN_SCALE))
    return smoothed.withColumns(growth_rates).withColumns(
        {**filled_rates, "scale": scale}
    )


@dataclass(frozen=True)
class PooledModel:
    """A linear model with one fitted coefficient per feature."""

    weights: tuple[float, ...]

    @classmethod
    def train(cls, features: DataFrame, series_key: Sequence[str]) -> PooledModel:
        """Fit on every ``with_growth_features`` row with a later observation within the horizon."""
        targets = [
            value_at_day_offset("infections", series_key, n)
            for n in range(1, HORIZON + 1)
        ]
        examples = (
            features.withColumn("later", array(*targets))
            .selectExpr("*", "posexplode(later) AS (position, outcome)")
            .filter("outcome IS NOT NULL")
            .selectExpr("*", "position + 1 AS lead")
            .selectExpr(
                *(f"({term}) / scale AS x{i}" for i, term in enumerate(_FEATURE_EXPRS)),
                "(outcome - infections) / scale AS y",
            )
        )
        coefficients = np.zeros(len(_FEATURE_EXPRS))
        with cached(examples):
            for _ in range(_IRLS_ITERATIONS):
                coefficients = _solve_irls_step(examples, coefficients)
        return cls(tuple(coefficients.tolist()))

    def forecast(self) -> Column:
        """Return the predicted total ``lead`` days after a ``with_growth_features`` row."""
        growth = " + ".join(
            f"{w!r}D * ({term})" for w, term in zip(self.weights, _FEATURE_EXPRS)
        )
        return expr(f"greatest(infections + {growth}, 0D)")


def _solve_irls_step(examples: DataFrame, coefficients: np.ndarray) -> np.ndarray:
    """Solve the normal equations, weighting each example by the inverse of its last residual."""
    names = examples.columns
    n = len(coefficients)
    fitted = " + ".join(
        f"{w!r}D * {name}" for w, name in zip(coefficients.tolist(), names)
    )
    # A sudden drop or spike produces huge values; dividing by them limits the outlier's influence.
    leverage = " + ".join(f"{name} * {name}" for name in names)
    weight = (
        f"1 / greatest(abs(y - ({fitted})), {_MIN_RESIDUAL}) / greatest({leverage}, 1)"
    )
    row_idx, col_idx = np.triu_indices(n, m=n + 1)
    # Integer-valued doubles sum exactly (below 2^53), so the result is independent of row order.
    sums = (
        f"sum(rint(1e6 * weight * {names[i]} * {names[j]}))"
        for i, j in zip(row_idx, col_idx)
    )
    totals = examples.selectExpr("*", f"{weight} AS weight").selectExpr(*sums).first()
    gram_matrix = np.zeros((n + 1, n + 1))
    gram_matrix[row_idx, col_idx] = gram_matrix[col_idx, row_idx] = [
        (s or 0) / 1e6 for s in totals
    ]
    return np.linalg.solve(
        gram_matrix[:n, :n] + _RIDGE_PENALTY * np.eye(n), gram_matrix[:n, n]
    )
