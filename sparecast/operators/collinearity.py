"""Remove collinear features using the variance inflation factor (VIF).

A single aggregation computes the covariance matrix. Each regression of one feature on the others is then derived from
that small matrix with the sweep operator (Goodnight, 1979), without rescanning the data.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import TOLERANCE, finite_or_null, row_count

# Conventional threshold, at which the other features explain 90% of a feature's variance.
MAX_VIF = 10.0

SELECTION_SCHEMA = "measure string, n_rows long, status string, drop_step int, vif_initial double, vif_final double"


def select_features(
    df: DataFrame,
    features: Sequence[str],
    protected: Collection[str] = (),
    threshold: float = MAX_VIF,
) -> DataFrame:
    """Iteratively drop the feature with the highest VIF until none exceeds the threshold.

    Uses only rows where all features are finite. Returns one row per feature, with a ``status`` of ``constant``,
    ``dropped`` (with its ``drop_step``) or ``kept``. ``vif_initial`` is its VIF among all non-constant features, and
    ``vif_final`` is its VIF when dropped, or among the kept features. Infinite VIFs are reported as null. On ties,
    the last feature is dropped. Features in ``protected`` are never dropped.
    """
    n_rows, non_constant, correlations = _compute_correlation_matrix(df, features)
    remaining = list(range(len(non_constant)))
    drop_steps = {}
    initial_vifs = compute_vifs(correlations, remaining)
    vifs = dict(initial_vifs)
    for step in count(1):
        candidates = [
            idx
            for idx in remaining
            if non_constant[idx] not in protected and vifs[idx] > threshold
        ]
        if not candidates:
            break
        highest_vif = max(vifs[idx] for idx in candidates)
        drop_idx = max(
            idx
            for idx in candidates
            if math.isclose(vifs[idx], highest_vif, rel_tol=TOLERANCE)
        )
        drop_steps[drop_idx] = step
        remaining.remove(drop_idx)
        # Dropping a feature cannot increase another's VIF, except through rounding error.
        vifs |= {
            idx: min(new_vif, vifs[idx])
            for idx, new_vif in compute_vifs(correlations, remaining).items()
        }

    def get_selection_result(feature: str) -> tuple:
        if feature not in non_constant:
            return "constant", None, None, None
        idx = non_constant.index(feature)
        reported_vifs = (
            None if math.isinf(vif) else vif for vif in (initial_vifs[idx], vifs[idx])
        )
        return (
            "dropped" if idx in drop_steps else "kept",
            drop_steps.get(idx),
            *reported_vifs,
        )

    return df.sparkSession.createDataFrame(
        [(name, n_rows, *get_selection_result(name)) for name in features],
        SELECTION_SCHEMA,
    )


def compute_vifs(correlations: np.ndarray, indices: Sequence[int]) -> dict[int, float]:
    """Return the VIF, 1 / (1 - R²), of each feature in ``indices`` regressed on the others."""
    submatrix = correlations[np.ix_(indices, indices)]
    unexplained_ratios = {
        idx: _unexplained_variance_ratio(submatrix, target)
        for target, idx in enumerate(indices)
    }
    return {
        idx: 1 / ratio if ratio >= TOLERANCE else math.inf
        for idx, ratio in unexplained_ratios.items()
    }


def _unexplained_variance_ratio(correlations: np.ndarray, target: int) -> float:
    """Return 1 - R² by sweeping out predictors, largest residual variance first. Fully collinear ones are skipped."""
    residual = correlations.copy()
    is_predictor = np.arange(len(correlations)) != target
    while (variances := residual.diagonal() * is_predictor).max() > TOLERANCE / 1000:
        pivot = variances.argmax()
        residual -= np.outer(residual[pivot], residual[pivot]) / residual[pivot, pivot]
    return float(residual[target, target])


def _compute_correlation_matrix(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, list[str], np.ndarray]:
    """Return the number of complete rows, the non-constant features in those rows, and their correlation matrix."""
    complete_rows = df.select(
        *(finite_or_null(F.col(name).cast("double")).alias(name) for name in features)
    ).dropna()
    n_rows, value_ranges, moments = complete_rows.agg(
        row_count(),
        F.array(*(F.max(name) - F.min(name) for name in features)),
        F.array(
            *(F.covar_pop(*pair) for pair in combinations_with_replacement(features, 2))
        ),
    ).first()
    covariances = np.zeros((len(features), len(features)))
    upper_indices = np.triu_indices(len(features))
    covariances[upper_indices] = covariances.T[upper_indices] = [
        moment or 0.0 for moment in moments
    ]
    non_constant = [
        idx
        for idx, value_range in enumerate(value_ranges)
        if value_range and value_range > TOLERANCE
    ]
    stddevs = np.sqrt(covariances[non_constant, non_constant])
    correlations = covariances[np.ix_(non_constant, non_constant)] / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlations, 1)
    return n_rows, [features[idx] for idx in non_constant], correlations
