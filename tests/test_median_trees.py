"""Tests for absolute-error boosted trees: parity with MLlib and reuse of computation across fits."""

from __future__ import annotations

import json
import subprocess
import sys
from contextlib import closing
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from sparecast.models import median_trees
from sparecast.models.gradient_trees import NO_SPLIT, compute_leaf_indices
from sparecast.models.median_trees import BoostedSettings, MedianTrees, TrainingSet
from sparecast.session import compute_task_count

FEATURES = ["constant", "wide", "few", "sparse"]


def make_examples(spark, count):
    rng = np.random.default_rng(count)
    row_ids = np.arange(count)
    continuous = rng.normal(size=count)
    discrete = rng.integers(0, 4, count).astype(float)
    values = (
        np.ones(count),
        continuous,
        discrete,
        rng.exponential(size=count) * (row_ids % 3 == 0),
    )
    targets = {
        "label": continuous * (discrete > 1) + rng.normal(size=count),
        "weight": rng.uniform(0.25, 3, count),
    }
    return spark.createDataFrame(
        pa.table(
            {
                "pn": row_ids % 97,
                "step": row_ids,
                **dict(zip(FEATURES, values)),
                **targets,
            }
        )
    )


def make_training_set(df):
    return TrainingSet(
        df, ["pn", "step"], list(map(F.col, FEATURES)), F.col("label"), F.col("weight")
    )


@pytest.mark.parametrize(("count", "depth"), [(20, 3), (500, 0), (40_000, 4)])
def test_predictions_match_mllib(spark, monkeypatch, count, depth):
    monkeypatch.setattr(median_trees, "TREES_PER_CHECKPOINT", 2)
    df = make_examples(spark, count)
    with closing(make_training_set(df)) as training_set:
        (trees,) = training_set.fit([BoostedSettings(5, depth, 0.3, 0.01)])
    reloaded = MedianTrees.from_document(json.loads(json.dumps(trees.to_document())))
    n_tasks = compute_task_count(
        count, median_trees.MIN_ROWS_PER_TASK, median_trees.MAX_ROWS_PER_TASK
    )
    partitioned_df = df.repartition(n_tasks, "pn").sortWithinPartitions("pn", "step")
    vectors_df = partitioned_df.withColumn(
        "features", array_to_vector(F.array(FEATURES))
    )
    params = {
        "maxIter": 5,
        "maxDepth": depth,
        "stepSize": 0.3,
        "minWeightFractionPerNode": 0.01,
        "seed": 42,
    }
    expected_df = (
        GBTRegressor(lossType="absolute", weightCol="weight", **params)
        .fit(vectors_df)
        .transform(vectors_df)
    )
    assert (
        expected_df.agg(
            F.max(F.abs(reloaded.prediction(FEATURES) - F.col("prediction")))
        ).first()[0]
        < 1e-10
    )


def test_hyperparameter_candidates_share_data_passes_and_initial_trees(spark):
    df = make_examples(spark, 300)
    candidates = [BoostedSettings(2, 2), BoostedSettings(3, 2), BoostedSettings(4, 1)]
    with closing(make_training_set(df)) as training_set:
        with mock.patch.object(
            RDD, "reduce", autospec=True, side_effect=RDD.reduce
        ) as reduce_spy:
            batched_models = training_set.fit(candidates)
        assert reduce_spy.call_count == 6
    for settings, trees in zip(candidates, batched_models):
        with closing(make_training_set(df)) as standalone_set:
            assert (
                standalone_set.fit([settings])[0].to_document() == trees.to_document()
            )


def test_task_code_unpickles_without_package_installed():
    task_objects = [
        median_trees._count,
        median_trees._bin_rows,
        median_trees._unpack_blocks,
        median_trees.BoostingState(()),
    ]
    script = "import pickle, sys; sys.modules['sparecast'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_objects),
        check=True,
    )


def test_features_are_passed_to_python_as_single_array_column(spark):
    df = make_examples(spark, 50)
    with mock.patch.object(
        type(df), "mapInArrow", autospec=True, side_effect=type(df).mapInArrow
    ) as map_in_arrow_spy:
        with closing(make_training_set(df)) as training_set:
            (trees,) = training_set.fit([BoostedSettings(1, 1)])
    assert map_in_arrow_spy.call_args_list[0].args[0].columns == [
        "pn",
        "step",
        "label",
        "weight",
        "features",
    ]
    assert "array(" in df.select(trees.prediction(FEATURES)).columns[0]


def test_examples_are_shuffled_as_one_row_per_series(spark):
    df = make_examples(spark, 5000).coalesce(1)
    with mock.patch.object(
        type(df), "repartition", autospec=True, side_effect=type(df).repartition
    ) as repartition_spy:
        with closing(make_training_set(df)) as training_set:
            training_set.fit([BoostedSettings(1, 1)])
    assert repartition_spy.call_args.args[0].count() == 97


def test_series_split_across_partitions_are_merged_in_key_order(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    monkeypatch.setattr(median_trees, "ROWS_PER_BLOCK", 100)
    nullable_keys = {
        "pn": F.nullif("pn", F.lit(3)).cast("string"),
        "step": F.nullif("step", F.lit(500)),
    }
    df = make_examples(spark, 600).withColumns(nullable_keys)
    df = (
        df.union(df.where("step < 50"))
        .repartition(3, "wide")
        .sortWithinPartitions("wide")
    )
    with closing(make_training_set(df)) as training_set:
        training_set.fit([BoostedSettings(1, 1)])
        labels = np.concatenate(
            [label for _, label, _, _ in training_set._blocks.collect()]
        )
    assert labels.tolist() == [row.label for row in df.orderBy("pn", "step").collect()]


@pytest.mark.parametrize("depth", range(5))
def test_scores_equal_leaf_values_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    n_nodes = 2**depth - 1
    bins = rng.integers(0, 4, (6, 2000), np.uint8)
    for _ in range(20):
        features = rng.integers(0, 6, n_nodes)
        thresholds = rng.choice([0, 1, 2, NO_SPLIT], n_nodes)
        tree = median_trees.Tree(features, thresholds, rng.normal(size=n_nodes + 1))
        assert (
            median_trees._predict_scores([tree], bins)
            == tree.values[compute_leaf_indices(features, thresholds, bins)]
        ).all()
