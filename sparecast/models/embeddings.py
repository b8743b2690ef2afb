"""A forecaster that learns a per-part embedding alongside weights shared by all parts.

It regresses the square root of demand, minus the part's level, on history and calendar features. A part's coefficients
are the shared coefficients plus its embedding times a few shared basis vectors. Parts can therefore differ in
seasonality, trend and speed of mean reversion, and parts that behave alike get similar embeddings.

Training uses expectation maximisation with Laplace errors, which targets the median. Given the shared weights, an
embedding depends only on its part's rows. Each task therefore computes its parts' embeddings locally and returns only
the normal equations of the shared weights. Embeddings are never collected or broadcast, and no row is shuffled twice.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.models.features import sqrt_to_demand
from sparecast.models.history import HISTORY_INPUTS, input_array
from sparecast.models.passes import sum_over_rows
from sparecast.sources.filesystem import Location
from sparecast.sources.schemas import TRAIN
from sparecast.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INPUT_EXPRS = {
    "constant": "1",
    **{
        name: HISTORY_INPUTS[name]
        for name in ("last", "momentum", "trend", "season", "neu_momentum")
    },
    "size": "log1p(level)",
    "patchiness": "level * (1 - active_medium)",
    "newness": "1 / (1 + n_history * n_history)",
    **{
        trig_fn: f"{trig_fn}(radians(30 * month(part_date))) * log1p(level)"
        for trig_fn in ("sin", "cos")
    },
}
EMBEDDING_SCHEMA = "pn string, embedding array<double>"

PARTS_PER_BATCH = 256
IRLS_ITERATIONS = 3

# Floor on absolute residuals (square-root scale), which caps the IRLS weight of any row.
MIN_ABS_RESIDUAL = 0.1


@dataclass(frozen=True)
class EmbeddingSettings:
    """Training hyperparameters. With ``size`` 0, all parts use the same coefficients."""

    size: int = 4
    passes: int = 10
    seed: int = 0


class PartBatch(NamedTuple):
    """Training rows for a batch of parts, indexed by part and row and zero-padded to equal length."""

    inputs: np.ndarray
    targets: np.ndarray
    is_row: np.ndarray


class SharedWeights(NamedTuple):
    """The shared coefficients followed by one basis vector per embedding dimension, and the mean absolute error."""

    weights: np.ndarray
    noise: float

    def embed(self, batch: PartBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the embeddings under a standard normal prior, their covariances, and the absolute residuals."""
        projections = batch.inputs @ self.weights.T
        residuals = shared_residuals = batch.targets - projections[..., :1]
        design = projections[..., 1:]
        for _ in range(IRLS_ITERATIONS):
            weighted = (design * self.precisions(residuals)).swapaxes(1, 2)
            covariances = np.linalg.inv(np.eye(design.shape[2]) + weighted @ design)
            embeddings = covariances @ weighted @ shared_residuals
            residuals = shared_residuals - design @ embeddings
        return embeddings[..., 0], covariances, np.abs(residuals)

    def precisions(self, residuals: np.ndarray) -> np.ndarray:
        return 1 / (self.noise * np.maximum(np.abs(residuals), MIN_ABS_RESIDUAL))


@dataclass(frozen=True)
class EmbeddingForecaster:
    """The shared weights and a DataFrame of each trained part's ``embedding``, which is never collected."""

    shared: SharedWeights
    embeddings: DataFrame

    @classmethod
    def fit(
        cls, parts_df: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
    ) -> EmbeddingForecaster:
        """Fit on the output of ``group_training_rows_by_part``."""
        basis = np.random.default_rng(settings.seed).normal(
            0, 0.05, (settings.size, len(INPUT_EXPRS))
        )
        shared = SharedWeights(np.pad(basis, [(1, 0), (0, 0)]), 0.5)
        for _ in range(settings.passes):
            shared = _update_shared_weights(shared, parts_df)
        return cls.of_parts(shared, parts_df)

    @classmethod
    def of_parts(
        cls, shared: SharedWeights, parts_df: DataFrame
    ) -> EmbeddingForecaster:
        """Compute part embeddings from fixed shared weights. This also works for new parts, without retraining."""

        def embed(rows: pa.Array) -> pa.Array:
            vectors = [
                vector
                for batch in _iter_padded_batches(rows)
                for vector in shared.embed(batch)[0]
            ]
            return pa.array(vectors, pa.list_(pa.float64()))

        return cls(
            shared,
            parts_df.select(
                "pn", F.arrow_udf(embed, "array<double>")("rows").alias("embedding")
            ),
        )

    def with_embedding(self, df: DataFrame) -> DataFrame:
        """Add the ``embedding`` column. Parts without Train rows get the zero vector, representing the average part."""
        zeros = F.array_repeat(F.lit(0.0), len(self.shared.weights) - 1)
        if len(self.shared.weights) == 1:
            return df.withColumn("embedding", zeros)
        return df.join(self.embeddings, "pn", "left").withColumn(
            "embedding", F.coalesce("embedding", zeros)
        )

    def with_forecast(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the forecast column to the output of ``with_history``."""
        factors = F.array_prepend("embedding", 1.0)
        weights = F.lit(self.shared.weights.tolist())
        correction = _dot(
            factors, F.transform(weights, lambda vector: _dot(vector, F.col("_inputs")))
        )
        embedded_df = self.with_embedding(df).withColumn("_inputs", _inputs())
        return embedded_df.select(
            *df.columns, sqrt_to_demand(F.col("level") + correction).alias(output_col)
        )

    def save(self, model_dir: Location) -> None:
        self.embeddings.write.parquet((model_dir / "embeddings").path)
        (model_dir / "weights.json").write_json(
            {"weights": self.shared.weights.tolist(), "noise": self.shared.noise}
        )

    @classmethod
    def load(cls, model_dir: Location) -> EmbeddingForecaster:
        params = (model_dir / "weights.json").read_json()
        embeddings = model_dir.spark.read.schema(EMBEDDING_SCHEMA).parquet(
            (model_dir / "embeddings").path
        )
        return cls(
            SharedWeights(np.array(params["weights"]), params["noise"]), embeddings
        )


def group_training_rows_by_part(df: DataFrame) -> DataFrame:
    """Materialize the Train rows of ``with_history`` as one array per part, with at most one entry per month."""
    values = F.array_append(_inputs(), F.sqrt("actual") - F.col("level")).alias(
        "values"
    )
    sorted_values = F.sort_array(F.collect_list(F.struct("month_index", values)))[
        "values"
    ]
    return materialize(
        df.where(F.col("dataset") == TRAIN)
        .groupBy("pn")
        .agg(sorted_values.alias("rows"))
    )


def _update_shared_weights(shared: SharedWeights, parts_df: DataFrame) -> SharedWeights:
    """Run one EM iteration over all parts and return the updated weights."""
    n_weights = shared.weights.size

    def accumulate(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for parts in _iter_padded_batches(batch["rows"]):
            embeddings, covariances, abs_residuals = shared.embed(parts)
            factors = np.pad(embeddings, [(0, 0), (1, 0)], constant_values=1)
            second_moments = factors[:, :, None] * factors[:, None] + np.pad(
                covariances, [(0, 0), (1, 0), (1, 0)]
            )
            weighted = (parts.inputs * shared.precisions(abs_residuals)).swapaxes(1, 2)
            gram_blocks = np.tensordot(second_moments, weighted @ parts.inputs, (0, 0))
            totals[:n_weights] += gram_blocks.swapaxes(1, 2).reshape(
                n_weights, n_weights
            )
            totals[n_weights] += (
                factors.T @ (weighted @ parts.targets)[..., 0]
            ).ravel()
            totals[n_weights + 1, :2] += abs_residuals.sum(), parts.is_row.sum()

    *gram, rhs, (error_sum, n_rows, *_) = sum_over_rows(
        parts_df.select("rows"), (n_weights + 2, n_weights), accumulate
    )
    weights = np.linalg.solve(gram + np.eye(n_weights), rhs).reshape(
        shared.weights.shape
    )
    return SharedWeights(weights, max(error_sum / max(n_rows, 1), MIN_ABS_RESIDUAL))


def _inputs() -> Column:
    return input_array(
        [f"coalesce({expression}, 0)" for expression in INPUT_EXPRS.values()]
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _iter_padded_batches(rows: pa.Array) -> Iterator[PartBatch]:
    for offset in range(0, len(rows), PARTS_PER_BATCH):
        chunk = rows.slice(offset, PARTS_PER_BATCH)
        lengths = chunk.value_lengths().to_numpy()
        row_mask = np.arange(lengths.max()) < lengths[:, None]
        values = np.zeros((*row_mask.shape, len(INPUT_EXPRS) + 1))
        values[row_mask] = (
            chunk.flatten().flatten().to_numpy().reshape(lengths.sum(), -1)
        )
        yield PartBatch(values[..., :-1], values[..., -1:], row_mask)
