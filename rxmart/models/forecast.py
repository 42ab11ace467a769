"""Forecast next quarter's units per prescriber and pack as a weighted sum of six monthly lags."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from rxmart.models.series import (
    FORECAST_ORIGIN,
    LAGS,
    TRAINING_ORIGIN,
    lag_features_as_of,
    unit_series,
)
from rxmart.silver.conform import SALES_KEYS

# Fitting starts from a naive forecast (repeat the last quarter) and stays near it on sparse data.
_NAIVE_WEIGHTS = np.array([1.0, 1.0, 1.0, 0.0, 0.0, 0.0])
_RIDGE_PENALTY = 100.0
_IRLS_ITERATIONS = 2


def _forecast_sql(weights: np.ndarray) -> str:
    return " + ".join(f"({weight:.6f}d) * {lag}" for weight, lag in zip(weights, LAGS))


def fit_lag_weights(examples: DataFrame) -> np.ndarray:
    """Fit weights for ``LAGS`` that approximately minimize the absolute error on ``actual_unit``.

    Uses iteratively reweighted least squares (IRLS), with one aggregation per iteration to build
    the normal equations. Examples are weighted inversely to their current error, so a few
    high-volume or outlier pairs cannot dominate the fit.
    """
    columns = [*LAGS, "actual_unit"]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    weights = _NAIVE_WEIGHTS
    for _ in range(_IRLS_ITERATIONS):
        forecast = _forecast_sql(weights)
        # Floor the error at the forecast's Poisson noise level.
        error = f"greatest(abs(actual_unit - ({forecast})), sqrt(1 + abs({forecast})))"
        sums = (
            examples.selectExpr("*", f"1 / {error} AS trust")
            .selectExpr(
                *[f"sum(trust * {columns[i]} * {columns[j]})" for i, j in index_pairs]
            )
            .first()
        )
        moments = np.zeros((len(columns), len(columns)))
        for (i, j), total in zip(index_pairs, sums):
            moments[i, j] = moments[j, i] = total or 0.0
        weights = np.linalg.lstsq(
            moments[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(LAGS)),
            moments[:-1, -1] + _RIDGE_PENALTY * _NAIVE_WEIGHTS,
        )[0]
    return weights


def forecast_quarter_units(sales: DataFrame) -> DataFrame:
    """Forecast months 10 to 12 per prescriber and pack, with actual and previous-quarter units."""
    series = unit_series(sales)
    weights = fit_lag_weights(lag_features_as_of(series, TRAINING_ORIGIN))
    return lag_features_as_of(series, FORECAST_ORIGIN).selectExpr(
        *SALES_KEYS,
        "previous_unit",
        "actual_unit",
        f"greatest({_forecast_sql(weights)}, 0d) AS forecast_unit",
    )
