"""Shared helpers for the forecasting job tests."""

from __future__ import annotations

import numpy as np

from sparecast.functions.forecasts import QUANTILE_LEVELS
from tests.comparison import run_reference_sql

KEY = ["pn", "month_index"]
QUANTILES = list(QUANTILE_LEVELS)

# Small model settings for testing job invariants that do not depend on tree size.
FAST_TREE_SETTINGS = {"trees": 3, "depth": 2}


def table(df):
    return df.toPandas().sort_values(
        [name for name in KEY if name in df.columns], ignore_index=True
    )


def series(data_dir):
    """Return the temporal split with each row's lagged actual and its part's error scale."""
    split_pdf = (
        run_reference_sql(data_dir, "temporal_split")
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )
    actuals = split_pdf.groupby("pn").actual
    return split_pdf.assign(
        previous=actuals.shift(), scale=1 + actuals.transform("mean")
    )


def assert_valid_quantiles(forecasts):
    values = forecasts[QUANTILES].to_numpy(dtype=float)
    assert (
        np.isfinite(values).all()
        and (values >= 0).all()
        and (np.diff(values, axis=1) >= 0).all()
    )
