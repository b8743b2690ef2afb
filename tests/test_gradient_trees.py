"""Tests for distributed gradient boosting against a brute-force split search and known distributions."""

from __future__ import annotations

import json
import subprocess
import sys
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from sparecast.models import gradient_trees
from sparecast.models.gradient_trees import (
    GradientTrees,
    LogisticLoss,
    PinballLoss,
    TreeSettings,
)

LEVELS = (0.1, 0.5, 0.9)
LOSS = PinballLoss(LEVELS)


def make_examples(spark, features, target, model=0, start=0.0):
    constants = {
        "model": np.broadcast_to(model, len(target)),
        "start": np.broadcast_to(start, len(target)),
    }
    feature_array = pa.array(list(features), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"features": feature_array, "target": target, **constants})
    )


def predictions(trees, df):
    return np.array(
        [corrections for (corrections,) in df.select(trees.corrections()).collect()]
    )


def test_interval_widths_track_feature_dependent_variance(spark, monkeypatch):
    monkeypatch.setattr(gradient_trees, "TREES_PER_CHECKPOINT", 2)
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (40_000, 3)).astype(float)
    model = np.arange(40_000) % 2
    # The standard deviation increases with the first feature for one model and decreases for the other.
    std = 1 + np.where(model, 3 - features[:, 0], features[:, 0])
    mean = 3 * (features[:, 1] > 1)
    df = make_examples(spark, features, rng.normal(mean, std), model)
    trees = GradientTrees.fit(df, 2, 3, LOSS, TreeSettings(trees=5, learning_rate=0.7))

    reloaded = GradientTrees.from_document(json.loads(json.dumps(trees.to_document())))
    lower, median, upper = predictions(reloaded, df).T
    assert (
        np.abs((upper - lower) / (2 * NormalDist().inv_cdf(0.9) * std) - 1).mean()
        < 0.05
    )
    assert np.abs(median - mean).mean() < 0.15 and trees.importances()[2] < 0.02


def test_single_tree_matches_brute_force_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    features = rng.integers(0, 6, (3000, 4)).astype(float)
    target = rng.exponential(1 + features[:, 2]) + (features[:, 0] > 3)
    features[::7, 0] = np.nan
    df = make_examples(spark, features, target)
    settings = TreeSettings(trees=1, depth=1, learning_rate=1)
    trees = GradientTrees.fit(df, 1, 4, LOSS, settings)
    assert (
        GradientTrees.fit(df.repartition(3), 1, 4, LOSS, settings).to_document()
        == trees.to_document()
    )

    splits = [
        column > threshold
        for column in np.nan_to_num(features, nan=-1).T
        for threshold in np.unique(column)[:-1]
    ]
    for level, intercept, predicted in zip(
        LEVELS, trees.stages[0].values.ravel(), predictions(trees, df).T
    ):
        assert intercept == pytest.approx(
            np.quantile(target, level), rel=0.01, abs=0.01
        )
        gradient = level - (target <= intercept)
        best_split = max(
            splits,
            key=lambda split: sum(
                gradient[mask].sum() ** 2 / mask.sum() for mask in (split, ~split)
            ),
        )
        expected = np.where(
            best_split,
            np.quantile(target[best_split], level),
            np.quantile(target[~best_split], level),
        )
        np.testing.assert_allclose(predicted, expected, rtol=0.01, atol=0.02)


def test_grid_quantization_is_exact_and_rarely_uses_slow_path(monkeypatch):
    steps = gradient_trees.GRID_STEPS
    max_index = gradient_trees.GRID_REACH
    arcsinh = np.arcsinh
    slow_path_sizes = []
    bin_edges = np.sinh((np.arange(-max_index - 2, max_index + 2) + 0.5) / steps)
    near_edges = np.outer(
        bin_edges, 1 + np.outer([-1, 1], [0, *np.logspace(-16, -3, 27)]).ravel()
    )
    random_values = np.sinh(np.random.default_rng(0).uniform(-17, 17, (5, 50_000)))
    monkeypatch.setattr(
        np,
        "arcsinh",
        lambda values: slow_path_sizes.append(values.size) or arcsinh(values),
    )
    for values in (
        near_edges,
        np.array([np.nan, np.inf, -np.inf, 0.0, 1e300, -1e-300]),
        np.zeros(0),
        random_values,
    ):
        slow_path_sizes.clear()
        expected = (
            np.fmin(np.fmax(np.rint(arcsinh(values) * steps), -max_index), max_index)
            + max_index
        )
        np.testing.assert_array_equal(
            gradient_trees._quantize_to_grid(values), expected
        )
    assert sum(slow_path_sizes) < random_values.size / 50


def test_logistic_loss_corrects_initial_log_odds(spark):
    rng = np.random.default_rng(2)
    features = rng.integers(0, 2, (30_000, 2)).astype(float)
    base_score = rng.normal(size=30_000)
    shift = 2 * features[:, 0] * features[:, 1] - 1
    df = make_examples(
        spark,
        features,
        (rng.logistic(size=30_000) < base_score + shift).astype(float),
        start=base_score,
    )
    trees = GradientTrees.fit(
        df, 1, 2, LogisticLoss(), TreeSettings(trees=2, depth=2, learning_rate=1)
    )
    np.testing.assert_allclose(predictions(trees, df)[:, 0], shift, atol=0.1)


def test_early_stopping_truncates_only_models_that_do_not_generalize(spark):
    rng = np.random.default_rng(3)
    features = rng.integers(0, 2, (2000, 1)).astype(float)
    model = np.arange(2000) % 2
    target = rng.normal(10 * features[:, 0] - 5)
    trees = GradientTrees.fit(
        make_examples(spark, features, target, model),
        3,
        1,
        LOSS,
        TreeSettings(trees=2, depth=1),
    )
    validation_df = make_examples(
        spark, features, np.where(model, -target, target), model
    )
    assert trees.tree_counts() == [[2, 2, 2], [2, 2, 2], [0, 0, 0]]
    assert trees.stopped_early(validation_df, LOSS).tree_counts() == [
        [2, 2, 2],
        [0, 0, 0],
        [0, 0, 0],
    ]


@pytest.mark.parametrize(
    ("start", "n_stored"), [([0.5, 0.5, 0.5], 1), ([0.5, 0.5, 2.0], 3)]
)
def test_constant_base_score_is_stored_once(spark, start, n_stored):
    df = make_examples(
        spark, np.zeros((3, 1)), np.arange(3.0), start=np.array(start)
    ).coalesce(1)
    blocks_df = gradient_trees._write_blocks(
        df, lambda batch: gradient_trees._bin_examples(np.zeros((1, 1)), batch)
    )
    (stored_batch,) = blocks_df.toArrow().to_batches()
    assert len(stored_batch["scores"][0].as_py()) == 8 * n_stored
    assert next(gradient_trees._read_blocks(2, [], stored_batch)).scores.tolist() == [
        start,
        start,
    ]


@pytest.mark.parametrize(("depth", "n_rows"), [(0, 1), (2, 5000), (8, 300)])
def test_all_quantiles_share_one_bincount_per_feature(monkeypatch, depth, n_rows):
    rng = np.random.default_rng(depth)
    node_shape = (1, len(LEVELS), 2**depth - 1)
    splits = (
        rng.integers(0, 4, node_shape),
        rng.integers(0, 6, node_shape),
        np.ones(node_shape),
    )
    stage = gradient_trees.BoostingStage(*splits, np.zeros((1, len(LEVELS), 2**depth)))
    bins = rng.integers(0, 6, (4, n_rows), np.uint8)
    scores = rng.normal(size=(len(LEVELS), n_rows)).round()
    block = gradient_trees.Block(0, bins, rng.normal(size=n_rows).round(), scores)
    expected = gradient_trees._gradient_histograms(stage, LOSS, 6, block)
    input_sizes = []
    bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, **kwargs: input_sizes.append(len(x)) or bincount(x, **kwargs),
    )
    np.testing.assert_array_equal(
        gradient_trees._pinball_gradient_histograms(stage, LOSS, 6, block), expected
    )
    assert input_sizes == [n_rows] * len(bins)


def test_gradients_and_weights_are_summed_in_one_pass_per_feature(monkeypatch):
    rng = np.random.default_rng(0)
    node_shape = (1, 1, 15)
    splits = (
        rng.integers(0, 4, node_shape),
        rng.integers(0, 24, node_shape),
        np.ones(node_shape),
    )
    stage = gradient_trees.BoostingStage(*splits, np.zeros((1, 1, 16)))
    bins = rng.integers(0, 24, (4, 900), np.uint8)
    block = gradient_trees.Block(
        0, bins, rng.integers(0, 2, 900).astype(float), rng.normal(size=(1, 900))
    )
    gradient_stats = gradient_trees._quantized_negative_gradients(
        LogisticLoss(), block.target, block.scores
    )[:, 0]
    expected = [
        [
            np.bincount(indices, stat, 16 * 24)
            for indices in stage.leaves(0, bins) * 24 + bins
        ]
        for stat in gradient_stats
    ]
    monkeypatch.delattr(np, "bincount")
    np.testing.assert_array_equal(
        gradient_trees._gradient_histograms(stage, LogisticLoss(), 24, block), expected
    )
