"""Tests for per-horizon forecast calibration."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from sparecast.functions.forecasts import QUANTILE_LEVELS
from sparecast.models.horizons import SHRINKAGE_PRIOR_ROWS, HorizonShifts
from tests.forecasts import assert_valid_quantiles

SCHEMA = "horizon int, actual double, q10 double, q25 double, prediction double, q75 double, q90 double"


def make_random_walk_forecasts(seed, n_rows=9000):
    """Generate forecasts calibrated only at horizon 1, for demand whose square root is a random walk with drift."""
    rng = np.random.default_rng(seed)
    horizon = rng.choice([1, 4, 9], n_rows)
    level = rng.uniform(15, 30, n_rows)
    actual = (level + 0.1 * (horizon - 1) + rng.normal(0, np.sqrt(horizon))) ** 2
    quantiles = {
        name: (level + NormalDist().inv_cdf(q)) ** 2
        for name, q in QUANTILE_LEVELS.items()
    }
    return pd.DataFrame({"horizon": horizon, "actual": actual, **quantiles})


@pytest.fixture(scope="module")
def measured(spark):
    return HorizonShifts.measure(spark.createDataFrame(make_random_walk_forecasts(0)))


def test_shifts_equal_residual_quantiles_with_shrinkage(measured):
    for horizon, group in make_random_walk_forecasts(0).groupby("horizon"):
        shrinkage_factor = len(group) / (len(group) + SHRINKAGE_PRIOR_ROWS)
        raw_shifts = {
            name: (group.actual**0.5 - group[name] ** 0.5).quantile(q)
            for name, q in QUANTILE_LEVELS.items()
        }
        assert measured.rows[horizon] == len(group)
        assert measured.shifts[horizon] == pytest.approx(
            {name: shrinkage_factor * shift for name, shift in raw_shifts.items()}
        )


def test_quantiles_are_calibrated_at_every_horizon_on_holdout_data(spark, measured):
    holdout = make_random_walk_forecasts(1)
    assert holdout.query("horizon == 9").eval("q10 <= actual <= q90").mean() < 0.4
    calibrated = measured.apply(spark.createDataFrame(holdout)).toPandas()
    assert_valid_quantiles(calibrated)
    for _, group in calibrated.groupby("horizon"):
        coverage = {
            name: (group.actual <= group[name]).mean() for name in QUANTILE_LEVELS
        }
        assert coverage == pytest.approx(QUANTILE_LEVELS, abs=0.04)


def test_shifted_quantiles_are_non_negative_and_monotonic_and_other_horizons_are_unchanged(
    spark,
):
    shifts = HorizonShifts(
        {1: dict(zip(QUANTILE_LEVELS, (-5.0, 4.0, 0.0, 0.0, 0.0)))}, {1: 500}
    )
    rows = [(horizon, None, 1.0, 4.0, 9.0, 16.0, 25.0) for horizon in (1, 2, None)]
    result = shifts.apply(spark.createDataFrame(rows, SCHEMA)).collect()
    assert result == [(1, None, 0.0, 9.0, 16.0, 25.0, 36.0), *rows[1:]]


def test_calibration_ignores_rows_with_nulls(spark):
    rows = [(1, None, 0.0, 1.0, 4.0, 9.0, 16.0), (None, 4.0, 0.0, 1.0, 4.0, 9.0, 16.0)]
    forecasts_df = spark.createDataFrame(rows, SCHEMA)
    shifts = HorizonShifts.measure(forecasts_df)
    assert (
        shifts == HorizonShifts({}, {}) and shifts.apply(forecasts_df).collect() == rows
    )
