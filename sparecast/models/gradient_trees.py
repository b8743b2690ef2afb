"""Histogram-based gradient-boosted trees for the pinball or logistic loss, with histograms aggregated by Spark.

MLlib's trees support neither a quantile loss nor an initial score. Here each example has a ``model`` id, an array of
``features``, a ``target`` and a ``start`` score. Each model has one output per quantile, and the trees of all models
and outputs are trained together, so that they share every pass over the data:

1. Two passes discretise each feature into equal-frequency bins and store the examples as blocks of bin indices.
2. One pass per tree level sums the gradients by node, feature and bin. The best splits are chosen from those sums.
3. For the pinball loss, a final pass builds a residual histogram per leaf and sets the leaf value to its quantile.

Rows are never shuffled or sampled. All sums are exact, so the trees do not depend on the partitioning.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.models.passes import sum_over_rows
from sparecast.sources.scratch import RollingCheckpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Values are quantized to a grid that is uniform in arcsinh: steps of 0.008 near 0, and of 0.8% up to 4 million.
GRID_STEPS, GRID_REACH = 128, 2048
GRID = np.sinh(np.arange(-GRID_REACH, GRID_REACH + 1) / GRID_STEPS)

# The float32 rounding error of a grid position is well below this fraction of a cell.
GRID_BOUNDARY_TOLERANCE = 0.005

# Quantize in chunks of this size so that intermediate arrays fit in the CPU cache.
VALUES_PER_CHUNK = 16_000

# Gradients are rounded to multiples of this unit, so that their sums are exact in any order.
GRADIENT_UNIT = 2.0**-12

NO_SPLIT = 255
BLOCK_SCHEMA = "model int, bins binary, target binary, scores binary"

# Checkpoint the scores after this many trees, so that the cost of a pass does not grow with the ensemble.
TREES_PER_CHECKPOINT = 12

# Stored blocks are concatenated up to this many rows and processed together.
ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters. ``min_leaf_weight`` is a row count for pinball loss and a sum of p(1 - p) for logistic loss."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.4
    min_leaf_weight: float = 50.0
    bins: int = 24

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= NO_SPLIT or self.min_leaf_weight <= 0:
            raise ValueError(
                f"bins must be from 2 to {NO_SPLIT}, and min_leaf_weight above 0"
            )


@dataclass(frozen=True)
class PinballLoss:
    """Quantile loss with one output for each of the ``levels``."""

    levels: tuple[float, ...]

    @property
    def n_outputs(self) -> int:
        return len(self.levels)

    def descent(
        self, target: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative gradient and the weight used in split finding, for each output and row."""
        return np.array(self.levels)[:, None] - (target <= scores), np.ones_like(scores)

    def values(self, target: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return self.descent(target, scores)[0] * (target - scores)


@dataclass(frozen=True)
class LogisticLoss:
    """Binary log loss with a single output: the log-odds that the target is 1 rather than 0."""

    n_outputs = 1

    def descent(
        self, target: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        probability = (1 + np.tanh(scores / 2)) / 2
        return target - probability, probability * (1 - probability)

    def values(self, target: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.logaddexp(0, scores) - target * scores


Loss = PinballLoss | LogisticLoss


class Block(NamedTuple):
    """Examples for one model. ``bins`` has one row per feature; ``scores`` has one per output, or one shared row.

    A score that is constant across examples is stored only once, since every pass has to read it.
    """

    model: int
    bins: np.ndarray
    target: np.ndarray
    scores: np.ndarray


class BoostingStage(NamedTuple):
    """One complete tree per model and output. Node n routes bins above its threshold to 2n + 2, others to 2n + 1."""

    features: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    def own_leaves(self, model: int, bins: np.ndarray) -> np.ndarray:
        """Return, for each output and row, the leaf index within that output's tree."""
        return np.array(
            [
                compute_leaf_indices(*tree, bins)
                for tree in zip(self.features[model], self.cuts[model])
            ]
        )

    def leaves(self, model: int, bins: np.ndarray) -> np.ndarray:
        """Return, for each output and row, the flat leaf index across all of the model's outputs."""
        n_outputs, n_leaves = self.values[model].shape
        return np.arange(n_outputs)[:, None] * n_leaves + self.own_leaves(model, bins)

    def steps(self, model: int, bins: np.ndarray) -> np.ndarray:
        return np.array(
            list(map(np.take, self.values[model], self.own_leaves(model, bins)))
        )

    def advance(self, block: Block) -> None:
        """Add this stage's leaf values to the block's scores in place."""
        for scores, values, leaves in zip(
            block.scores, self.values[block.model], self.own_leaves(*block[:2])
        ):
            scores += values.take(leaves)


def compute_leaf_indices(
    features: np.ndarray, thresholds: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return each row's leaf in a complete tree. Vectorised comparisons are much faster than per-row traversal."""
    leaves = np.zeros(columns.shape[1], np.min_scalar_type(len(thresholds)))
    nodes = zip(features.tolist(), thresholds.tolist())
    for level in range(len(thresholds).bit_length()):
        goes_right = np.zeros(len(leaves), bool)
        for node_idx, (feature, threshold) in zip(range(2**level), nodes):
            goes_right |= (leaves == node_idx) & (columns[feature] > threshold)
        leaves += leaves + goes_right.view(np.uint8)
    return leaves


@dataclass(frozen=True)
class GradientTrees:
    """A fitted ensemble: each feature's upper bin edges as grid cells, and the stages. The first stage is constant."""

    edges: np.ndarray
    stages: Sequence[BoostingStage]

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        n_models: int,
        n_features: int,
        loss: Loss,
        settings: TreeSettings = TreeSettings(),
    ) -> GradientTrees:
        """Fit on all examples, scanning the input twice. A model with no examples keeps its initial scores."""
        edges = _compute_bin_edges(examples_df, n_features, settings.bins)
        stages = []
        pending = []
        read = partial(_read_blocks, loss.n_outputs)
        with closing(RollingCheckpoint()) as checkpoint:
            blocks_df = checkpoint.store(
                _write_blocks(examples_df, partial(_bin_examples, edges))
            )
            for depth, learning_rate in [(0, 1.0)] + [
                (settings.depth, settings.learning_rate)
            ] * settings.trees:
                if len(pending) == TREES_PER_CHECKPOINT:
                    blocks_df, pending = (
                        checkpoint.store(
                            _write_blocks(blocks_df, partial(read, pending))
                        ),
                        [],
                    )
                aggregate = partial(
                    _aggregate_blocks, blocks_df, partial(read, pending), n_models
                )
                stage = _grow(aggregate, n_models, n_features, depth, loss, settings)
                pending = [
                    *pending,
                    stage._replace(values=learning_rate * stage.values),
                ]
                stages.append(pending[-1])
        return cls(edges, stages)

    def learning_curves(self, df: DataFrame, loss: Loss) -> np.ndarray:
        """Return the total loss on the given examples, indexed by model, output and number of trees (from 0)."""
        stages, (n_models, n_outputs, _) = self.stages, self.stages[0].values.shape

        def compute_losses(block: Block) -> np.ndarray:
            staged_scores = block.scores + np.cumsum(
                [stage.steps(block.model, block.bins) for stage in stages], axis=0
            )
            return np.array(
                [
                    loss.values(block.target, scores).sum(axis=1)
                    for scores in staged_scores
                ]
            ).T

        return _aggregate_blocks(
            df,
            partial(_bin_examples, self.edges),
            n_models,
            (n_outputs, len(stages)),
            compute_losses,
        )

    def stopped_early(self, holdout_df: DataFrame, loss: Loss) -> GradientTrees:
        """Truncate each output to the tree count with the lowest holdout loss. Without holdout data, keep all trees."""
        curves = self.learning_curves(holdout_df, loss)
        best_stage = (
            len(self.stages) - 1 - curves[..., ::-1].argmin(axis=2, keepdims=True)
        )
        stages = [
            stage._replace(
                gains=stage.gains * (i <= best_stage),
                values=stage.values * (i <= best_stage),
            )
            for i, stage in enumerate(self.stages)
        ]
        return GradientTrees(self.edges, stages)

    def tree_counts(self) -> list[list[int]]:
        """Return the number of active trees by model and output."""
        return sum(
            stage.gains.any(axis=2).astype(int) for stage in self.stages
        ).tolist()

    def importances(self) -> list[float]:
        """Return each feature's share of the total split gain."""
        gains = sum(
            np.bincount(stage.features.ravel(), stage.gains.ravel(), len(self.edges))
            for stage in self.stages
        )
        return (gains / (gains.sum() or 1)).tolist()

    def corrections(self) -> Column:
        """Return an array column of per-output corrections to the initial score, from ``model`` and ``features``."""
        edges, stages = self.edges, self.stages

        def predict(models: pa.Array, features: pa.Array) -> pa.Array:
            bins = bin_features(edges, features)
            model_ids = models.to_numpy()
            scores = np.zeros((len(model_ids), stages[0].values.shape[1]))
            for model in np.unique(model_ids):
                mask = model_ids == model
                model_bins = bins.compress(mask, axis=1)
                scores[mask] = sum(stage.steps(model, model_bins) for stage in stages).T
            return pa.ListArray.from_arrays(
                np.arange(len(scores) + 1) * scores.shape[1], scores.ravel()
            )

        return F.arrow_udf(predict, "array<double>")("model", "features")

    def to_document(self) -> dict[str, Any]:
        stages = [
            {name: array.tolist() for name, array in stage._asdict().items()}
            for stage in self.stages
        ]
        return {"edges": self.edges.tolist(), "stages": stages}

    @classmethod
    def from_document(cls, document: dict[str, Any]) -> GradientTrees:
        dtypes = dict(zip(BoostingStage._fields, (int, int, float, float)))
        stages = [
            BoostingStage(
                *(np.array(fields[name], dtype) for name, dtype in dtypes.items())
            )
            for fields in document["stages"]
        ]
        return cls(np.array(document["edges"]), stages)


BlockReader = Callable[[pa.RecordBatch], Iterator[Block]]
BlockAggregator = Callable[[tuple[int, ...], Callable[[Block], np.ndarray]], np.ndarray]


def _aggregate_blocks(
    rows: DataFrame,
    read: BlockReader,
    n_models: int,
    shape: tuple[int, ...],
    count: Callable[[Block], np.ndarray],
) -> np.ndarray:
    """Sum ``count(block)`` over each model's blocks in a single pass."""

    def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for block in read(batch):
            totals[block.model] += count(block).reshape(shape)

    return sum_over_rows(rows, (n_models, *shape), accumulate)


def _grow(
    aggregate: BlockAggregator,
    n_models: int,
    n_features: int,
    depth: int,
    loss: Loss,
    settings: TreeSettings,
) -> BoostingStage:
    """Grow the next tree for every model and output, level by level."""
    empty_nodes = np.zeros((n_models, loss.n_outputs, 0), int)
    n_outputs = loss.n_outputs
    stage = BoostingStage(
        empty_nodes,
        empty_nodes,
        empty_nodes.astype(float),
        np.zeros((n_models, n_outputs, 1)),
    )
    histogram_fn = (
        _pinball_gradient_histograms
        if isinstance(loss, PinballLoss)
        else _gradient_histograms
    )
    for level in range(depth):
        shape = (2, n_features, n_outputs, 2**level, settings.bins)
        histograms = aggregate(shape, partial(histogram_fn, stage, loss, settings.bins))
        stage = _split_leaves(
            stage, *histograms.transpose(1, 0, 3, 4, 2, 5), settings.min_leaf_weight
        )
    if not isinstance(loss, PinballLoss):
        return stage
    # The pinball loss has no curvature for a Newton step, but the optimal leaf value is a quantile of the residuals.
    cum_counts = aggregate(
        (n_outputs, 2**depth, len(GRID)), partial(_residual_histograms, stage)
    ).cumsum(axis=3)
    reaches_quantile = (
        cum_counts >= np.array(loss.levels)[:, None, None] * cum_counts[..., -1:]
    )
    return stage._replace(
        values=GRID[reaches_quantile.argmax(axis=3)] * (cum_counts[..., -1] > 0)
    )


def _split_leaves(
    stage: BoostingStage, gradients: np.ndarray, weights: np.ndarray, min_weight: float
) -> BoostingStage:
    """Apply the highest-gain split to every leaf, and set the new leaf values with a Newton step.

    The histograms are indexed by model, output, leaf, feature and bin.
    """
    n_bins = gradients.shape[-1]
    cum_sums = np.array([gradients, weights]).cumsum(axis=-1)
    child_sums = np.stack([cum_sums, cum_sums[..., -1:] - cum_sums], axis=-1)
    gradient, weight = child_sums.reshape(*child_sums.shape[:4], -1, 2)
    child_values = gradient / np.maximum(weight, min_weight)
    parent_values = gradient.sum(axis=-1) / np.maximum(weight.sum(axis=-1), min_weight)
    gains = (weight * (child_values - parent_values[..., None]) ** 2).sum(axis=-1) * (
        weight.min(axis=-1) >= min_weight
    )
    best_split = gains.argmax(axis=-1)
    best_gain = gains.max(axis=-1)
    best_values = np.take_along_axis(child_values, best_split[..., None, None], axis=3)[
        ..., 0, :
    ]
    nodes = (
        best_split // n_bins,
        np.where(best_gain > 0, best_split % n_bins, NO_SPLIT),
        best_gain,
    )
    values = np.where(
        best_gain[..., None] > 0, best_values, parent_values[..., :1]
    ).reshape(*best_gain.shape[:2], -1)
    return BoostingStage(
        *(np.concatenate(pair, axis=2) for pair in zip(stage, nodes)), values
    )


def _gradient_histograms(
    stage: BoostingStage, loss: Loss, n_bins: int, block: Block
) -> np.ndarray:
    offsets = stage.leaves(block.model, block.bins) * n_bins
    size = stage.values[0].size * n_bins
    gradients, weights = _quantized_negative_gradients(
        loss, block.target, block.scores
    ).reshape(2, -1)
    # Pack each gradient and weight into a complex number to accumulate both in one operation.
    packed = gradients + 1j * weights
    histograms = np.zeros((len(block.bins), size), complex)
    offsets = offsets.astype(np.min_scalar_type(size))
    for histogram, bins in zip(histograms, block.bins):
        np.add.at(histogram, (offsets + bins).ravel().astype(np.intp), packed)
    return np.array([histograms.real, histograms.imag])


def _pinball_gradient_histograms(
    stage: BoostingStage, loss: PinballLoss, n_bins: int, block: Block
) -> np.ndarray:
    """Compute the sums of ``_gradient_histograms`` with one count per feature instead of a sum per feature and output.

    The pinball gradient depends only on whether the target is above the score. Rows with the same leaf and gradient
    sign for all outputs contribute identically, so it is enough to group them and count each group's rows by bin.
    """
    leaves = stage.own_leaves(block.model, block.bins)
    n_leaves = stage.values.shape[2]
    group_ids, rep_indices = _factorize_columns(
        2 * leaves.astype(np.int32) + (block.target <= block.scores), 2 * n_leaves
    )
    group_stats = _quantized_negative_gradients(
        loss, block.target[rep_indices], block.scores[:, rep_indices]
    )
    in_leaf = leaves[:, None, rep_indices] == np.arange(n_leaves)[:, None]
    contributions = (group_stats[:, :, None] * in_leaf).reshape(-1, len(rep_indices))
    offsets = group_ids * n_bins
    counts = (
        np.bincount(offsets + bins, minlength=len(rep_indices) * n_bins).reshape(
            -1, n_bins
        )
        for bins in block.bins
    )
    return np.stack(
        [
            (contributions @ bin_counts.astype(float)).reshape(2, -1)
            for bin_counts in counts
        ],
        axis=1,
    )


def _factorize_columns(
    states: np.ndarray, n_states: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense, zero-based code for each column and a representative column index per code, without sorting."""
    codes = np.zeros(states.shape[1], np.intp)
    n_codes = 1
    for n_processed, row in enumerate(states, 1):
        codes = codes * n_states + row
        n_codes = n_codes * n_states
        if n_processed == len(states) or n_codes * n_states > len(codes):
            is_used = np.zeros(n_codes, bool)
            is_used[codes] = True
            codes = (is_used.cumsum() - 1)[codes]
            n_codes = np.count_nonzero(is_used)
    rep_indices = np.empty(n_codes, np.intp)
    rep_indices[codes] = np.arange(len(codes))
    return codes, rep_indices


def _quantized_negative_gradients(
    loss: Loss, target: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    return (
        np.rint(np.array(loss.descent(target, scores)) / GRADIENT_UNIT) * GRADIENT_UNIT
    )


def _residual_histograms(stage: BoostingStage, block: Block) -> np.ndarray:
    cells = stage.leaves(block.model, block.bins) * len(GRID) + _quantize_to_grid(
        block.target - block.scores
    )
    return np.bincount(cells.ravel(), minlength=stage.values[0].size * len(GRID))


def _quantize_to_grid(values: np.ndarray) -> np.ndarray:
    """Return the index of the nearest grid cell for each value. Missing values map to the lowest cell."""
    chunks = np.array_split(values.ravel(), values.size // VALUES_PER_CHUNK + 1)
    return np.concatenate(list(map(_nearest_grid_cells, chunks))).reshape(values.shape)


def _nearest_grid_cells(flat: np.ndarray) -> np.ndarray:
    """Find grid cells with float32 logarithms, falling back to the much slower ``arcsinh`` near cell boundaries."""
    approx = flat.clip(GRID[0], GRID[-1]).astype(np.float32)
    approx[np.isnan(approx)] = GRID[0]
    positions = np.log(np.abs(approx) + np.sqrt(approx * approx + 1)) * np.copysign(
        np.float32(GRID_STEPS), approx
    )
    rounded = np.rint(positions)
    near_boundary = np.flatnonzero(
        np.abs(positions - rounded) > 0.5 - GRID_BOUNDARY_TOLERANCE
    )
    rounded[near_boundary] = np.rint(np.arcsinh(flat[near_boundary]) * GRID_STEPS)
    return rounded.astype(np.int16) + GRID_REACH


def _quantize_features(features: pa.Array, n_features: int) -> np.ndarray:
    return _quantize_to_grid(
        features.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_features)
    ).T


def _compute_bin_edges(
    examples_df: DataFrame, n_features: int, n_bins: int
) -> np.ndarray:
    def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        totals += [
            np.bincount(cells, minlength=len(GRID))
            for cells in _quantize_features(batch["features"], n_features)
        ]

    cum_counts = sum_over_rows(
        examples_df.select("features"), (n_features, len(GRID)), accumulate
    ).cumsum(axis=1)
    # Reserve the first bin for the minimum value, which is often a sentinel for "unknown" or "none".
    return np.array(
        [
            counts.searchsorted(counts[-1] * np.arange(n_bins - 1) // (n_bins - 1) + 1)
            for counts in cum_counts
        ]
    )


def bin_features(edges: np.ndarray, features: pa.Array) -> np.ndarray:
    cell_to_bin = (
        feature_edges.searchsorted(np.arange(len(GRID))).astype(np.uint8)
        for feature_edges in edges
    )
    return np.array(
        list(map(np.take, cell_to_bin, _quantize_features(features, len(edges))))
    )


def _bin_examples(edges: np.ndarray, batch: pa.RecordBatch) -> Iterator[Block]:
    models, target, start = (
        batch[name].to_numpy().astype(float) for name in ("model", "target", "start")
    )
    bins = bin_features(edges, batch["features"])
    is_constant = (start == start[:1]).all()
    for model in np.unique(models):
        mask = models == model
        yield Block(
            int(model),
            bins.compress(mask, axis=1),
            target[mask],
            start[None, :1] if is_constant else start[None, mask],
        )


def _read_blocks(
    n_outputs: int, stages: Sequence[BoostingStage], batch: pa.RecordBatch
) -> Iterator[Block]:
    """Deserialize stored blocks, concatenate them by model, and apply the stages grown since the last checkpoint."""
    blocks_by_model = defaultdict(list)
    for model, bins, target, scores in zip(*batch.columns):
        target = np.frombuffer(target.as_buffer())
        bins = np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, len(target))
        stored_scores = np.frombuffer(scores.as_buffer())
        stored_scores = stored_scores.reshape(-1, min(len(stored_scores), len(target)))
        blocks_by_model[model.as_py()].append(
            (bins, target, np.broadcast_to(stored_scores, (n_outputs, len(target))))
        )
    for model, stored_blocks in blocks_by_model.items():
        chunk_size = max(
            ROWS_PER_BLOCK // max(len(target) for _, target, _ in stored_blocks), 1
        )
        for offset in range(0, len(stored_blocks), chunk_size):
            block = Block(
                model,
                *map(
                    _concat_contiguous,
                    zip(*stored_blocks[offset : offset + chunk_size]),
                ),
            )
            for stage in stages:
                stage.advance(block)
            yield block


def _concat_contiguous(pieces: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate arrays along the last axis into a C-contiguous array."""
    shape = (*pieces[0].shape[:-1], sum(piece.shape[-1] for piece in pieces))
    return np.concatenate(pieces, axis=-1, out=np.empty(shape, pieces[0].dtype))


def _write_blocks(rows: DataFrame, read: BlockReader) -> DataFrame:
    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for model, *arrays in read(batch):
                columns = [
                    pa.array([model], pa.int32()),
                    *(pa.array([array.tobytes()]) for array in arrays),
                ]
                yield pa.record_batch(columns, names=list(Block._fields))

    return rows.mapInArrow(serialize, BLOCK_SCHEMA)
