"""Per-part ARIMA baselines: ARIMA(1,1,1) and the seasonal ARIMA(0,1,1)(1,0,1) with period 12.

Spark aggregates each part into one row that holds its history, at most one value per calendar month.
Tasks then fit whole Arrow batches of parts at once, by conditional least squares over a grid of
stationary and invertible coefficients. Unlike an iterative solver, a grid search cannot diverge.
"""

from __future__ import annotations

import sys
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import finite_or_null
from sparecast.sources.schemas import TEST, TRAIN

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASONAL_PERIOD = 12
PARTS_PER_BATCH = 128


class ArimaSpec(NamedTuple):
    """The minimum history length required for fitting, and the candidate values of each coefficient."""

    min_history: int
    ar: tuple[float, ...]
    ma: tuple[float, ...]
    seasonal_ar: tuple[float, ...] = (0.0,)
    seasonal_ma: tuple[float, ...] = (0.0,)


MA_GRID = (-0.95, -0.9, -0.8, -0.7, -0.6, -0.5, -0.35, -0.2, 0.0, 0.3)
MODEL_SPECS = {
    "arima": ArimaSpec(
        8, ar=(0.0, 0.15, -0.15, 0.3, -0.3, 0.5, -0.5, 0.8, -0.8), ma=MA_GRID
    ),
    "sarima": ArimaSpec(
        2 * SEASONAL_PERIOD + 2,
        ar=(0.0,),
        ma=MA_GRID,
        seasonal_ar=(0.0, 0.25, 0.5, 0.75, 0.95),
        seasonal_ma=(0.0, -0.25, -0.5),
    ),
}


def forecast_histories(
    histories: list[np.ndarray], spec: ArimaSpec, steps: int
) -> np.ndarray:
    """Fit each history independently and forecast ``steps`` ahead, returning NaN where it cannot be fitted.

    The differenced series are right-aligned. Left-padding a shorter series with zeros matches the
    model's assumption about pre-sample values, so parts in a batch do not affect each other.
    """
    grid = np.array(list(product(*spec[1:]))).T
    max_lag = SEASONAL_PERIOD + 1
    end = max_lag + max(map(len, histories))
    diffs = np.zeros((end + steps, len(histories), 1))
    with np.errstate(all="ignore"):
        for part, history in enumerate(histories):
            diffs[end - len(history) + 1 : end, part, 0] = np.diff(history)
        residuals = np.zeros((end + steps, len(histories), grid.shape[1]))
        squared_error = np.zeros(residuals.shape[1:])
        for month in range(max_lag, end):
            residuals[month] = diffs[month] - _predict_difference(
                month, diffs, residuals, grid
            )
            squared_error += residuals[month] ** 2
        best_indices = squared_error.argmin(axis=1)
        best_residuals = np.take_along_axis(
            residuals, best_indices[None, :, None], axis=2
        )
        for month in range(end, end + steps):
            diffs[month] = _predict_difference(
                month, diffs, best_residuals, grid[:, best_indices, None]
            )

    last_values = np.array(
        [
            history[-1] if len(history) >= spec.min_history else np.nan
            for history in histories
        ]
    )
    return last_values[:, None] + diffs[end:, :, 0].T.cumsum(axis=1)


def forecast_one_step_ahead(
    histories: list[np.ndarray], n_train: np.ndarray, spec: ArimaSpec
) -> np.ndarray:
    """Forecast each value one step ahead, with coefficients fitted on each history's first ``n_train`` values.

    The histories are left-aligned. Parts with too few training values get NaN.
    """
    grid = np.array(list(product(*spec[1:]))).T
    max_lag = SEASONAL_PERIOD + 1
    values = np.zeros((max(map(len, histories)), len(histories)))
    for part, history in enumerate(histories):
        values[: len(history), part] = history
    with np.errstate(all="ignore"):
        diffs = np.pad(np.diff(values, axis=0), [(max_lag + 1, 0), (0, 0)])[..., None]
        predicted_diffs, residuals = np.zeros(
            (2, len(diffs), len(histories), grid.shape[1])
        )
        squared_error = np.zeros(residuals.shape[1:])
        for month in range(max_lag, len(diffs)):
            predicted_diffs[month] = _predict_difference(month, diffs, residuals, grid)
            residuals[month] = diffs[month] - predicted_diffs[month]
            squared_error += np.where(
                month - max_lag < n_train[:, None], residuals[month] ** 2, 0
            )
        best_diffs = predicted_diffs[
            max_lag:, np.arange(len(histories)), squared_error.argmin(axis=1)
        ]
        forecasts = np.pad(values[:-1], [(1, 0), (0, 0)]) + best_diffs
    return np.where(n_train >= spec.min_history, forecasts, np.nan).T


def forecast_held_out_months(split_df: DataFrame, model: str) -> DataFrame:
    """Forecast each Validation and Test row one step ahead, with a model fitted on the part's Train rows.

    If there are too few Train rows or the forecast is not finite, fall back to the previous value, or 0 if none exists.
    """
    spec = MODEL_SPECS[model]

    @F.pandas_udf("array<double>")
    def forecast_one_step(histories: pd.Series, n_train: pd.Series) -> pd.Series:
        chunks = (
            slice(start, start + PARTS_PER_BATCH)
            for start in range(0, len(histories), PARTS_PER_BATCH)
        )
        results = (
            forecast_one_step_ahead(
                list(histories[chunk]), n_train.to_numpy()[chunk], spec
            )
            for chunk in chunks
        )
        return pd.Series([row for result in results for row in result], dtype=object)

    sorted_rows = F.sort_array(
        F.collect_list(F.struct("month_index", "dataset", "actual"))
    )
    parts = split_df.groupBy("pn").agg(
        sorted_rows.alias("rows"),
        F.count_if(F.col("dataset") == TRAIN).alias("n_train"),
    )
    fitted = parts.withColumn(
        "forecasts",
        forecast_one_step(F.col("rows.actual").cast("array<double>"), "n_train"),
    )
    held_out = fitted.select("*", F.posexplode("rows").alias("step", "row")).where(
        F.col("step") >= F.col("n_train")
    )
    forecast = F.coalesce(
        finite_or_null(F.get("forecasts", "step")),
        F.get("rows.actual", F.col("step") - 1).cast("double"),
    )
    return held_out.select(
        "pn", "row.*", F.greatest(forecast, F.lit(0.0)).alias("prediction")
    )


def forecast_test_months(split_df: DataFrame, steps: int) -> DataFrame:
    """Return one rolling-origin forecast per Test row and model, refitting on earlier rows every ``steps`` Test rows.

    If the history is too short or the forecast is not finite, fall back to the last observed value.
    """
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("month_index", "actual", "dataset"))
    )
    n_rows = F.size("rows")
    n_observed = F.col("known")
    origins = F.sequence(
        F.size(F.filter("rows", lambda row: row["dataset"] != TEST)),
        n_rows - 1,
        F.lit(steps),
    )
    parts = (
        split_df.groupBy("pn")
        .agg(sorted_rows.alias("rows"))
        .withColumn("known", F.explode(origins))
        .select(
            "pn",
            F.slice("rows.actual", 1, n_observed)
            .cast("array<double>")
            .alias("history"),
            F.slice("rows", n_observed + 1, steps).alias("targets"),
        )
    )
    fitted = parts.withColumns(
        {model: _forecast_column(spec, steps) for model, spec in MODEL_SPECS.items()}
    )
    exploded = fitted.unpivot(
        parts.columns, list(MODEL_SPECS), "model", "forecasts"
    ).select("*", F.posexplode("targets").alias("step", "target"))
    forecast = finite_or_null(F.get("forecasts", "step"))
    return exploded.select(
        "pn",
        "target.month_index",
        "model",
        (F.col("step") + 1).alias("horizon"),
        "target.actual",
        F.size("history").cast("long").alias("n_history"),
        F.greatest(
            F.coalesce(forecast, F.try_element_at("history", F.lit(-1))), F.lit(0.0)
        ).alias("prediction"),
        forecast.isNull().alias("used_fallback"),
    )


def _predict_difference(
    month: int, diffs: np.ndarray, residuals: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    year_ago = month - SEASONAL_PERIOD
    if not (seasonal_ar.any() or seasonal_ma.any()):
        return ar * diffs[month - 1] + ma * residuals[month - 1]
    if ar.any():
        ar_term = ar * diffs[month - 1] + seasonal_ar * (
            diffs[year_ago] - ar * diffs[year_ago - 1]
        )
    else:
        ar_term = seasonal_ar * diffs[year_ago]
    return (
        ar_term
        + ma * residuals[month - 1]
        + seasonal_ma * (residuals[year_ago] + ma * residuals[year_ago - 1])
    )


def _forecast_column(spec: ArimaSpec, steps: int) -> Column:
    @F.pandas_udf("array<double>")
    def fit_and_forecast(histories: pd.Series) -> pd.Series:
        chunks = (
            histories.iloc[start : start + PARTS_PER_BATCH]
            for start in range(0, len(histories), PARTS_PER_BATCH)
        )
        forecasts = [
            row
            for chunk in chunks
            for row in forecast_histories(list(chunk), spec, steps)
        ]
        return pd.Series(forecasts, dtype=object)

    return fit_and_forecast("history")
