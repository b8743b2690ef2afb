"""Gradient-boosted trees with weighted absolute error loss, trained on a single compact copy of the data.

The algorithm follows MLlib's ``GBTRegressor``: fit the first tree with squared error, then fit trees to residual signs.
However, MLlib re-bins the data for every fit and caches several objects per row, and concurrent trials multiply that
cost. Here the training data is cached once, as blocks with one byte per feature. Each pass aggregates the histograms
for the next tree level of every model being trained. Rows are not subsampled, and tasks return only histograms.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from threading import Lock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.models.gradient_trees import NO_SPLIT, compute_leaf_indices
from sparecast.session import compute_task_count

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bounds on the number of rows per training task.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 2_000_000

# Only the bin edges come from a sample. It matches MLlib's sample for seed 42, so both produce the same trees.
BINS = 32
SAMPLE_ROWS = 10_000
SAMPLE_SEED = 444206279

ROWS_PER_BLOCK = 40_000

# Re-cache scores after this many trees so the cost of a pass does not grow with the number of earlier trees.
TREES_PER_CHECKPOINT = 25

EPSILON = np.finfo(float).eps

# Lookup tables from split bitmask to leaf index, for trees small enough to fit one bit per split node in a byte.
LEAF_BY_SPLIT_MASK = {
    n_nodes: compute_leaf_indices(
        np.arange(n_nodes),
        np.zeros(n_nodes, int),
        np.indices([2] * n_nodes).reshape(n_nodes, -1),
    )
    for n_nodes in (1, 3, 7)
}


@dataclass(frozen=True)
class BoostedSettings:
    trees: int = 20
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_share: float = 0.002

    def __post_init__(self) -> None:
        if (
            self.trees < 1
            or self.depth < 0
            or not 0 < self.learning_rate <= 1
            or not 0 <= self.min_leaf_share < 0.5
        ):
            raise ValueError(
                "need trees >= 1, depth >= 0, 0 < learning_rate <= 1 and 0 <= min_leaf_share < 0.5"
            )


class Tree(NamedTuple):
    """A complete binary tree. Node n routes bins above its threshold to 2n + 2 and the rest to 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.cuts).bit_length()


ROOT_ONLY_TREE = Tree(np.zeros(0, int), np.zeros(0, int), np.zeros(1))

# Cached data and task results pickle their classes by reference, so they use built-in types. A model key is the settings
# minus the tree count. A block holds a row of bins per feature, labels, weights, and each model's last checkpoint scores.
ModelKey = tuple[int, float, float]
Block = tuple[np.ndarray, np.ndarray, np.ndarray, dict[ModelKey, np.ndarray]]


class BoostingState(NamedTuple):
    """A model's training state: trees completed since the last checkpoint, the current tree, and its leaf sums."""

    pending: tuple[Tree, ...]
    tree: Tree = ROOT_ONLY_TREE
    sums: np.ndarray | None = None


@dataclass(frozen=True)
class MedianTrees:
    """A fitted model with per-feature bin edges and trees. The tree count and depth accessors mirror MLlib's."""

    limits: Sequence[np.ndarray]
    trees: Sequence[Tree]

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    def getMaxDepth(self) -> int:
        return self.trees[0].depth

    def prediction(self, features: Sequence[Column]) -> Column:
        limits, trees = self.limits, self.trees

        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(
                _predict_scores(
                    trees, _bin_features(limits, _to_feature_matrix(rows, len(limits)))
                )
            )

        return F.arrow_udf(predict, "double")(_as_array(features))

    def to_document(self) -> dict[str, Any]:
        trees = [[array.tolist() for array in tree] for tree in self.trees]
        return {"limits": [edges.tolist() for edges in self.limits], "trees": trees}

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> MedianTrees:
        trees = [
            Tree(*map(np.array, fields, (int, int, float)))
            for fields in document["trees"]
        ]
        return cls(list(map(np.array, document["limits"])), trees)


class TrainingSet:
    """Materialized training rows, binned and cached for reuse across fits until ``close`` is called.

    Rows are partitioned by the first ``key`` column and sorted by all key columns, so the layout is deterministic.
    The first column identifies a short series, such as a part's monthly history, and the rest are numeric sort keys.
    Spark shuffles and sorts packed series rather than individual rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        features: Sequence[Column],
        label: Column,
        weight: Column,
    ):
        feature_cols = (feature.alias(f"_{i}") for i, feature in enumerate(features))
        self._examples = rows.select(
            *key, label.alias("label"), weight.alias("weight"), *feature_cols
        )
        self._key = list(key)
        self._grown: dict[ModelKey, list[Tree]] = defaultdict(list)
        self._blocks: RDD[Block] | None = None
        self._limits: list[np.ndarray] = []
        self._weight, self._lock = 0.0, Lock()

    def fit(self, candidates: Sequence[BoostedSettings]) -> list[MedianTrees | None]:
        """Fit one model per candidate in shared passes over the data. Entries are None only if the data is empty.

        Candidates that differ only in tree count share their initial trees, including those from earlier calls.
        """
        tree_counts = {
            _model_key(settings): settings.trees
            for settings in sorted(candidates, key=lambda settings: settings.trees)
        }
        with self._lock:
            to_train = {
                model_key: n_trees
                for model_key, n_trees in tree_counts.items()
                if len(self._grown[model_key]) < n_trees
            }
            if to_train and self._blocks is None and not self._prepare():
                return [None] * len(candidates)
            if to_train:
                self._grow(to_train)
            return [
                MedianTrees(
                    self._limits, self._grown[_model_key(settings)][: settings.trees]
                )
                for settings in candidates
            ]

    def close(self) -> None:
        """Unpersist the cached training data. A later fit re-bins it if more trees are needed."""
        if self._blocks is not None:
            self._blocks.unpersist()
        self._blocks = None

    def _prepare(self) -> bool:
        examples_df, key = self._examples, self._key
        n_rows, self._weight = examples_df.agg(F.count("*"), F.sum("weight")).first()
        if not n_rows:
            return False
        n_tasks = compute_task_count(n_rows, MIN_ROWS_PER_TASK, MAX_ROWS_PER_TASK)
        fraction = min(SAMPLE_ROWS / n_rows, 1.0)

        def repartition_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
            return df.repartition(n_tasks, key[0]).sortWithinPartitions(*sort_cols)

        sample_df = examples_df
        feature_names = examples_df.columns[len(key) + 2 :]
        if fraction < 1:
            sample_df = examples_df.join(
                F.broadcast(
                    _sample_like_mllib(
                        repartition_and_sort(examples_df.select(key), key), fraction
                    )
                ),
                key,
                "left_semi",
            )
        sample = sample_df.toArrow().sort_by([(name, "ascending") for name in key])
        weights = sample["weight"].to_numpy()
        expected_weight = (
            fraction * self._weight if fraction < 1 else weights.cumsum()[-1]
        )
        self._limits = [
            _compute_bin_edges(
                sample[name].to_numpy(), weights, expected_weight, min(BINS, n_rows)
            )
            for name in feature_names
        ]
        record = np.dtype(
            [
                ("order", float, (len(key) - 1,)),
                ("targets", float, (2,)),
                ("bins", "u1", (len(feature_names),)),
            ]
        )
        schema = examples_df.select(
            key[0], F.lit(None).cast("binary").alias("records")
        ).schema
        assembled_df = examples_df.withColumn(
            "features", _as_array(feature_names)
        ).drop(*feature_names)
        packed_df = repartition_and_sort(
            assembled_df.mapInArrow(
                partial(_bin_rows, self._limits, key, record), schema
            ),
            key[:1],
        )
        self._blocks = packed_df.rdd.mapPartitions(
            partial(_unpack_blocks, record)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        return True

    def _grow(self, tree_counts: dict[ModelKey, int]) -> None:
        states = {
            model_key: BoostingState(tuple(self._grown[model_key]))
            for model_key in tree_counts
        }
        blocks = self._blocks
        checkpoints = []
        n_bins = max(map(len, self._limits)) + 1
        try:
            while states:
                if (
                    max(len(state.pending) for state in states.values())
                    >= TREES_PER_CHECKPOINT
                ):
                    blocks = blocks.map(partial(_with_scores, states)).persist(
                        StorageLevel.MEMORY_AND_DISK
                    )
                    checkpoints.append(blocks)
                    states = {
                        model_key: state._replace(pending=())
                        for model_key, state in states.items()
                    }
                histograms = blocks.mapPartitions(
                    partial(_count, states, n_bins)
                ).reduce(_merge_histograms)
                if len(checkpoints) > 1:
                    checkpoints.pop(0).unpersist()
                next_states = {
                    model_key: self._advance(model_key, states[model_key], histogram)
                    for model_key, histogram in histograms.items()
                }
                states = {
                    model_key: state
                    for model_key, state in next_states.items()
                    if len(self._grown[model_key]) < tree_counts[model_key]
                }
        finally:
            for checkpoint in checkpoints:
                checkpoint.unpersist()

    def _advance(
        self, model_key: ModelKey, growth: BoostingState, histograms: np.ndarray
    ) -> BoostingState:
        (depth, learning_rate, min_leaf_share), trees = (
            model_key,
            self._grown[model_key],
        )
        growth = _split_leaves(
            growth,
            histograms,
            self._limits,
            min_leaf_share * self._weight if depth else np.inf,
        )
        if growth.tree.depth < depth:
            return growth
        tree = (
            growth.tree
            if depth
            else ROOT_ONLY_TREE._replace(values=growth.tree.values[:1])
        )
        trees.append(
            tree._replace(values=tree.values * (learning_rate if trees else 1.0))
        )
        return BoostingState((*growth.pending, trees[-1]))


def _model_key(settings: BoostedSettings) -> ModelKey:
    return settings.depth, settings.learning_rate, settings.min_leaf_share


def _sample_like_mllib(rows: DataFrame, fraction: float) -> DataFrame:
    """Sample the underlying JVM RDD, because ``DataFrame.sample`` selects different rows than MLlib does."""
    spark, jdf = rows.sparkSession, rows._jdf
    sampled_rdd = jdf.javaRDD().sample(False, fraction, SAMPLE_SEED)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, expected_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that split a sample into roughly equal-weight bins, assigning leftover expected weight to zero."""
    nonzero = values != 0
    distinct, inverse = np.unique(values[nonzero], return_inverse=True)
    value_weights = np.bincount(inverse, weights[nonzero])
    if (zero_weight := expected_weight - value_weights.sum()) > 100 * EPSILON * len(
        inverse
    ):
        zero_index = distinct.searchsorted(0)
        distinct = np.insert(distinct, zero_index, 0)
        value_weights = np.insert(value_weights, zero_index, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    cumulative_weights = value_weights.cumsum().tolist()
    if len(midpoints) < n_bins:
        return midpoints
    edges = []
    target_weight = expected_weight / n_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints.tolist(), cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(midpoint)
            target_weight += expected_weight / n_bins
    # A sample with more weight than expected yields extra bins. Merge them evenly if their indices would overflow a byte.
    return np.array(edges[:: len(edges) // NO_SPLIT + 1])


def _as_array(features: Sequence[Column | str]) -> Column:
    """Combine features into one array column, which Spark transfers to Python faster than separate columns."""
    return F.array(*features).cast("array<double>")


def _to_feature_matrix(rows: pa.Array, n_features: int) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features).T


def _bin_features(limits: Sequence[np.ndarray], values: np.ndarray) -> np.ndarray:
    return np.array(list(map(np.searchsorted, limits, values)), np.uint8)


def _bin_rows(
    limits: Sequence[np.ndarray],
    key: Sequence[str],
    record: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one row per series, with one record per example and one byte per binned feature."""
    for batch in filter(len, batches):
        values, records = _to_feature_matrix(batch["features"], len(limits)), np.empty(
            len(batch), record
        )
        targets = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in ("label", "weight")]
        )
        if not all(np.isfinite(array).all() for array in (values, targets)):
            raise ValueError("labels, weights and features must be finite")
        records["targets"], records["bins"] = targets.T, _bin_features(limits, values).T
        for i, name in enumerate(key[1:]):
            records["order"][:, i] = np.nan_to_num(
                batch[name].to_numpy(zero_copy_only=False), nan=-np.inf
            )
        series = batch[key[0]].dictionary_encode(null_encoding="encode")
        series_ids = series.indices.to_numpy()
        offsets = np.append(
            0, np.bincount(series_ids).cumsum() * record.itemsize
        ).astype(np.int32)
        buffers = map(
            pa.py_buffer,
            (offsets, records.take(series_ids.argsort(kind="stable")).tobytes()),
        )
        packed = pa.Array.from_buffers(
            pa.binary(), len(series.dictionary), [None, *buffers]
        )
        yield pa.record_batch({key[0]: series.dictionary, "records": packed})


def _unpack_blocks(
    record: np.dtype, pieces: Iterable[tuple[Any, bytes]]
) -> Iterator[Block]:
    """Concatenate adjacent chunks of each series and yield blocks of complete series."""
    series, n_rows = [], 0
    for _, chunks in groupby(pieces, itemgetter(0)):
        series.append(b"".join(map(itemgetter(1), chunks)))
        n_rows += len(series[-1]) // record.itemsize
        if n_rows >= ROWS_PER_BLOCK:
            yield _block(record, series)
            series, n_rows = [], 0
    if series:
        yield _block(record, series)


def _block(record: np.dtype, series: Sequence[bytes]) -> Block:
    records = np.frombuffer(b"".join(series), record)
    series_ids = np.arange(len(series)).repeat(
        [len(packed) // record.itemsize for packed in series]
    )
    records = records.take(np.lexsort([*records["order"].T[::-1], series_ids]))
    label, weight = records["targets"].T.copy()
    return records["bins"].T.copy(), label, weight, {}


def _predict_scores(
    trees: Iterable[Tree], bins: np.ndarray, start: np.ndarray | float = 0.0
) -> np.ndarray:
    scores = np.zeros(bins.shape[1]) + start
    for features, thresholds, values in trees:
        if len(thresholds) in LEAF_BY_SPLIT_MASK:
            scores += values[LEAF_BY_SPLIT_MASK[len(thresholds)]].take(
                _split_bitmasks(features, thresholds, bins)
            )
        else:
            scores += values.take(compute_leaf_indices(features, thresholds, bins))
    return scores


def _split_bitmasks(
    features: np.ndarray, thresholds: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Return a bitmask per row, with a bit set for each node that would route it right. The root is the highest bit."""
    masks = np.zeros(bins.shape[1], np.uint8)
    for feature, threshold in zip(features.tolist(), thresholds.tolist()):
        masks += masks
        masks += (bins[feature] > threshold).view(np.uint8)
    return masks


def _with_scores(growing: dict[ModelKey, BoostingState], block: Block) -> Block:
    """Return the block with updated scores for every model that has a completed tree."""
    bins, label, weight, cached_scores = block
    pending_trees = {
        model_key: state.pending
        for model_key, state in growing.items()
        if state.pending or model_key in cached_scores
    }
    return (
        bins,
        label,
        weight,
        {
            model_key: _predict_scores(trees, bins, cached_scores.get(model_key, 0.0))
            for model_key, trees in pending_trees.items()
        },
    )


def _count(
    growing: dict[ModelKey, BoostingState], n_bins: int, blocks: Iterable[Block]
) -> Iterator[dict]:
    """Build each model's histograms: the target's weighted count, sum and sum of squares by feature, leaf and bin."""
    complex_sums, squared_sums = {}, {}
    for bins, label, weight, scores in map(partial(_with_scores, growing), blocks):
        for model_key, (_, tree, _) in growing.items():
            shape = (len(bins), len(tree.values) * n_bins)
            is_first_tree = model_key not in scores
            target = label if is_first_tree else 1.0 - 2.0 * (label < scores[model_key])
            leaf_offsets = (
                compute_leaf_indices(tree.features, tree.cuts, bins).astype(
                    np.min_scalar_type(shape[1])
                )
                * n_bins
            )
            # Pack two sums into a complex number to accumulate both in one operation.
            updates = [(complex_sums, weight + 1j * (weight * target))]
            if is_first_tree:
                updates.append((squared_sums, weight * target * target))
            for totals, increments in updates:
                for histogram, feature_bins in zip(
                    totals.setdefault(model_key, np.zeros(shape, increments.dtype)),
                    bins,
                ):
                    np.add.at(
                        histogram,
                        (leaf_offsets + feature_bins).astype(np.intp),
                        increments,
                    )
    if complex_sums:
        yield {
            model_key: np.array(
                [sums.real, sums.imag, squared_sums.get(model_key, sums.real)]
            )
            for model_key, sums in complex_sums.items()
        }


def _merge_histograms(one: dict, other: dict) -> dict:
    return {
        model_key: histogram + other[model_key] for model_key, histogram in one.items()
    }


def _split_leaves(
    growth: BoostingState,
    histograms: np.ndarray,
    limits: Sequence[np.ndarray],
    min_leaf_weight: float,
) -> BoostingState:
    """Split each leaf to maximize variance reduction. A leaf with no valid split routes all rows to its left child."""
    pending, tree, sums = growth
    leaves = np.arange(len(tree.values))
    n_bins = histograms.shape[2] // len(tree.values)
    left = (
        histograms.reshape(3, -1, len(leaves), n_bins)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    left, right = (
        side.reshape(3, len(leaves), -1) for side in (left, left[..., -1:] - left)
    )
    if sums is None:
        sums = (left + right)[
            ..., n_bins * np.argmax([len(edges) > 0 for edges in limits])
        ]
    with np.errstate(divide="ignore", invalid="ignore"):
        variance = _variance(sums)
        weight = left[0] + right[0]
        gains = (
            variance[:, None]
            - left[0] / weight * _variance(left)
            - right[0] / weight * _variance(right)
        )
    smaller_child_weight = np.minimum(left[0], right[0])
    gains = np.where(
        (smaller_child_weight > 0) & (smaller_child_weight >= min_leaf_weight), gains, 0
    )
    best_split = gains.argmax(axis=1)
    should_split = (gains.max(axis=1) > 0) & (np.abs(variance) >= EPSILON)
    sums = np.stack(
        [
            np.where(should_split, side[:, leaves, best_split], sums)
            for side in (left, right)
        ],
        axis=2,
    ).reshape(3, -1)
    thresholds = np.append(
        tree.cuts, np.where(should_split, best_split % n_bins, NO_SPLIT)
    )
    return BoostingState(
        pending,
        Tree(
            np.append(tree.features, best_split // n_bins),
            thresholds,
            sums[1] / sums[0],
        ),
        sums,
    )


def _variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_squares = sums
    return (sum_squares - total * total / weight) / weight
