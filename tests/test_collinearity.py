"""Test variance inflation factors (VIF) from co-moments against one least-squares regression per feature."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from sparecast.operators.collinearity import select_features
from sparecast.operators.families import KEY_FEATURES
from sparecast.plans.fleet import fleet_feature_selection
from tests.comparison import run_reference_sql


def reference_vif(pdf, feature, columns):
    standardized = ((pdf - pdf.mean()) / pdf.std())[columns]
    target = standardized.pop(feature).to_numpy()
    predictors = standardized.to_numpy()
    unexplained_fraction = (
        target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-9)[0]
    ).var() / target.var()
    return 1 / unexplained_fraction if unexplained_fraction >= 1e-9 else math.inf


def reference_selection(pdf, protected):
    pdf = pdf.astype(float).dropna()
    remaining = [name for name in pdf if pdf[name].max() - pdf[name].min() > 1e-9]
    initial_vifs = {name: reference_vif(pdf, name, remaining) for name in remaining}
    dropped = []
    final_vifs = dict(initial_vifs)
    while candidates := [
        name for name in remaining if name not in protected and final_vifs[name] > 10
    ]:
        dropped.append(
            [
                name
                for name in candidates
                if math.isclose(final_vifs[name], max(map(final_vifs.get, candidates)))
            ][-1]
        )
        remaining.remove(dropped[-1])
        final_vifs |= {name: reference_vif(pdf, name, remaining) for name in remaining}
    for name in pdf:
        status = (
            "kept"
            if name in remaining
            else "dropped" if name in dropped else "constant"
        )
        vifs = (
            value if value != math.inf else None
            for value in (initial_vifs.get(name), final_vifs.get(name))
        )
        drop_step = dropped.index(name) + 1 if name in dropped else None
        yield pytest.approx((name, len(pdf), status, drop_step, *vifs))


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
def test_fleet_feature_selection_matches_reference(spark, request, data):
    data = request.getfixturevalue(data)
    families = run_reference_sql(data, "fleet_family_features").to_pandas()[
        list(KEY_FEATURES)
    ]
    actual = map(tuple, fleet_feature_selection(spark, data).collect())
    assert list(actual) == list(reference_selection(families, ["age_mean"]))


@pytest.mark.parametrize("n_rows", [2, 4, 500])
def test_handles_constant_collinear_and_incomplete_features(spark, n_rows):
    a, b, c, noise = np.random.default_rng(n_rows).normal(size=(4, n_rows))
    pdf = pd.DataFrame(
        {
            "a": a,
            "flat": 7 + 1e-12 * c,
            "b": 1e6 + b,
            "sum": a + b,
            "twin": -2 * a,
            "c": c,
        }
    )
    pdf = pdf.assign(close=np.append(np.nan, (c + noise / 20)[1:]))
    actual = select_features(spark.createDataFrame(pdf), list(pdf), ["twin"]).collect()
    assert list(map(tuple, actual)) == list(reference_selection(pdf, ["twin"]))
    assert n_rows < 500 or [row.drop_step for row in actual[:5]] == [
        2,
        None,
        None,
        1,
        None,
    ]
