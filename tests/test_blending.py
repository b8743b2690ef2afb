"""Test ensembles of any number of models against a weight grid search and worked examples."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest

from sparecast.models import arima
from sparecast.plans.forecasting import PREDICTIONS, BASE_COLUMNS, trained_predictions
from tests.forecasts import table

LONG = "pn string, month_index int, dataset string, actual long, model string, prediction double"
MEMBER_COLUMNS = ["pred_a", "pred_b", "pred_arima", "pred_tsb"]


def grid_search_min_mae(errors, steps):
    grid = [
        (*free_weights, steps - sum(free_weights))
        for free_weights in product(range(steps + 1), repeat=errors.shape[1] - 1)
    ]
    return min(
        np.abs(errors @ weights).mean() / steps for weights in grid if weights[-1] >= 0
    )


def make_correlated_errors(seed, n_members):
    rng = np.random.default_rng(seed)
    return (
        rng.standard_t(3, (400, n_members)) @ rng.normal(0.2, 1, (n_members, n_members))
        + rng.normal()
    )


def test_arima_one_step_forecasts_use_coefficients_fitted_on_training_rows():
    rng = np.random.default_rng(0)
    spec = arima.MODEL_SPECS["arima"]
    histories = [rng.poisson(9, size).astype(float) for size in (30, 14, 9)]
    train_sizes = np.array([24, 8, 3])
    one_step_forecasts = arima.forecast_one_step_ahead(histories, train_sizes, spec)
    refit_forecasts = arima.forecast_histories(
        [history[:n] for history, n in zip(histories, train_sizes)], spec, 1
    )
    np.testing.assert_allclose(
        one_step_forecasts[range(3), train_sizes], refit_forecasts[:, 0]
    )
    histories[0][26:] += 1000
    np.testing.assert_array_equal(
        arima.forecast_one_step_ahead(histories, train_sizes, spec)[0, :27],
        one_step_forecasts[0, :27],
    )
