"""Reference implementations of the forecast jobs, using plain loops and grid search."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np

from tests.support.plain_files import table

FAILED_FIT = (None, None)


def fit_curve_by_grid_search(values) -> tuple[float, float] | tuple[None, None]:
    """Return the least-squares (a, b) for ``a * exp(b * t)`` by coarse-to-fine grid search on b."""
    y = np.array(values, dtype=float)
    rates = np.linspace(-2, 2, 2001)
    for _ in range(7):
        curves = np.exp(np.outer(rates, np.arange(len(y))))
        levels = curves @ y / (curves**2).sum(axis=1)
        best_idx = ((levels[:, None] * curves - y) ** 2).sum(axis=1).argmin()
        level = float(levels[best_idx])
        rate = float(rates[best_idx])
        rates = np.linspace(
            rates[max(best_idx - 1, 0)], rates[min(best_idx + 1, len(rates) - 1)], 41
        )
    return FAILED_FIT if abs(rate) > 2 - 1e-6 else (level, rate)


def _aggregate_series(rows, key_fn) -> dict[tuple, dict[date, int]]:
    totals = defaultdict(Counter)
    for row in rows:
        if (key := key_fn(row))[0] is not None:
            totals[key][row.obs_date] += row.infections or 0
    return totals


def _fit(series: dict[date, int], cutoff_date: date = date.max):
    """Return the last training date and fitted parameters, or None if the series is skipped."""
    days = sorted(day for day in series if day <= cutoff_date)[-21:]
    values = [series[day] for day in days]
    return (
        (days[-1], fit_curve_by_grid_search(values))
        if len(days) == 21 and max(values) >= 10
        else None
    )


def _forecast(series: dict[date, int], cutoff_date: date = date.max):
    """Yield (horizon, day, value) forecasts if the series is fitted successfully."""
    last_date, (level, rate) = _fit(series, cutoff_date) or (None, FAILED_FIT)
    for horizon in () if rate is None else (1, 2, 3):
        yield horizon, last_date + timedelta(horizon), level * math.exp(
            rate * (20 + horizon)
        )


def _read_country_series(data_dir, table_name):
    return _aggregate_series(
        table(data_dir, table_name), lambda row: (row.country,)
    ).items()


def _county_key(row):
    return row.federal_state, row.county


def _truncated_name_key(row):
    name = next(iter(vars(row).values()))
    return (name and name[:99],)


def forecast_infections(data_dir, run_time):
    for source in ("stored_reports", "stored_series", "stored_totals", "stored_states"):
        for key, series in _aggregate_series(
            table(data_dir, source), _truncated_name_key
        ).items():
            yield from (
                (source, *key, day, value, run_time)
                for _, day, value in _forecast(series)
            )


def forecast_history_append(data_dir, run_times):
    for run_time in set(run_times):
        for key, series in _aggregate_series(
            table(data_dir, "stored_reports"), _truncated_name_key
        ).items():
            for _, day, value in _forecast(series, run_time.date()):
                yield *key, run_time, day, value


def stream_forecast_refresh(data_dir):
    for key, series in _read_country_series(data_dir, "stored_totals"):
        yield from ((*key, day, value) for _, day, value in _forecast(series))


def forecast_backtest(data_dir):
    for key, series in _read_country_series(data_dir, "stored_totals"):
        for origin in series:
            for horizon, day, value in _forecast(series, origin):
                yield *key, origin, horizon, value, series.get(day)


def fit_location_curves(data_dir):
    def location_key(row):
        return row.country, row.province or None, row.district or None

    for key, series in _aggregate_series(
        table(data_dir, "stored_reports"), location_key
    ).items():
        if fit := _fit(series):
            last_date, (level, rate) = fit
            yield *key, last_date, rate is not None, level, (
                None if rate is None else math.exp(rate)
            )


def forecast_counties(data_dir):
    rows = sorted(table(data_dir, "stored_counties"), key=lambda row: row.obs_date)
    populations = {
        _county_key(row): row.population for row in rows if (row.population or 0) > 0
    }
    for key, series in _aggregate_series(rows, _county_key).items():
        for _, day, value in _forecast(series):
            yield *key, day, value, (
                value * 100000 / populations[key] if key in populations else None
            )


def known_county_series(data_dir):
    rows = table(data_dir, "stored_counties")
    return _aggregate_series(
        (row for row in rows if row.infections is not None), _county_key
    )


def forecast_holdout_accuracy(data_dir, last_training_day):
    errors = defaultdict(list)
    for (state, _), series in known_county_series(data_dir).items():
        for horizon, day, value in _forecast(series, last_training_day):
            if day in series:
                predictions = (value, series[day - timedelta(horizon)])
                errors[state, horizon].append(
                    [abs(pred - series[day]) for pred in predictions]
                )
    return [
        (*key, len(abs_errors), *map(fmean, zip(*abs_errors)))
        for key, abs_errors in errors.items()
    ]
