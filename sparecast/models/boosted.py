"""A global boosted-tree forecaster for all parts, with calibrated quantiles.

Gradient-boosted trees predict the residual between the square root of monthly demand and the
part's level. They minimize absolute error, which makes them robust to outlier months.
Only the first tree is fitted with squared error; to keep it robust too, the target is transformed
with the inverse hyperbolic sine, which compresses large values and is invertible. The trees have no
quantile loss, so the five quantiles come from split conformal calibration on the Validation
residuals, computed separately for each demand size band.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.forecasts import QUANTILE_LEVELS, Forecast
from sparecast.models.features import LAGS, ROLLING_MEAN_WINDOWS, sqrt_to_demand
from sparecast.models.median_trees import BoostedSettings, MedianTrees, TrainingSet
from sparecast.operators.classification import DEMAND_TYPES
from sparecast.operators.quantiles import exact_quantiles
from sparecast.sources.filesystem import Location
from sparecast.sources.schemas import TRAIN, VALIDATION
from sparecast.sources.scratch import materialize

# Features as SQL expressions over the model inputs, starting with those derived from a series' own history.
_HISTORY_FEATURE_EXPRS = {
    "is_first": "int(n_history = 0)",
    **{
        name: name
        for name in ("n_history", "level", "momentum", "neu_momentum", "month")
    },
    **{f"lag_{lag}": f"coalesce(sqrt(lag_{lag}) - level, 0)" for lag in LAGS},
    **{
        f"mean_{window}": f"coalesce(sqrt(mean_{window}) - level, 0)"
        for window in ROLLING_MEAN_WINDOWS
    },
    "tightness": "coalesce(prev_tightness_eu, -1)",
}
FEATURE_EXPRS = {
    **_HISTORY_FEATURE_EXPRS,
    "demand_class": f"array_position(array{DEMAND_TYPES}, demand_type)",
    "fleet_size": "coalesce(fam_fleet_count, 0)",
    "teardown_share": "coalesce(fam_age_15_25_share, -1)",
    "part_range": "part_range",
}
HISTORY_FEATURES = tuple(_HISTORY_FEATURE_EXPRS)
DEMAND_FEATURES = (*HISTORY_FEATURES, "demand_class")

# Boundaries of the calibration bands, on the square-root scale. A part's first month has its own band.
BAND_LIMITS = (0.25, 0.6, 1.2, 2.0, 3.0, 4.5)
FIRST_MONTH_BAND = len(BAND_LIMITS) + 1
ALL_BANDS = -1

# Each band's quantiles are shrunk toward the pooled quantiles, which are weighted as this many rows.
MIN_ROWS_PER_BAND = 10

# Sample weight of a row whose part has had no demand so far.
MIN_SAMPLE_WEIGHT = 0.25

DEFAULT_SETTINGS = BoostedSettings()
TREE_FILE = "trees.json"

# Models saved in MLlib format can still be loaded and used for forecasting.
TreeModel = MedianTrees | GBTRegressionModel


def build_training_set(df: DataFrame, features: Sequence[str]) -> TrainingSet:
    """Build a training set from materialized rows.

    Rows are weighted by level, because the cost of an error on the square-root scale is proportional to the level.
    """
    label = F.asinh(_sqrt_residual("level"))
    weight = F.col("level") + MIN_SAMPLE_WEIGHT
    return TrainingSet(
        df, ["pn", "month_index"], _feature_columns(features), label, weight
    )


def fit_trees(
    training_set: TrainingSet, settings: BoostedSettings
) -> MedianTrees | None:
    """Fit the boosted trees and close the training set. Return None only if the training set is empty."""
    with closing(training_set):
        return training_set.fit([settings])[0]


def with_sqrt_prediction(
    inputs: DataFrame, features: Sequence[str], trees: TreeModel | None
) -> DataFrame:
    """Add ``centre``, the predicted square root of demand: the level plus the trees' predicted residual, if any."""
    if trees is None:
        return inputs.withColumn("centre", F.col("level"))
    if isinstance(trees, MedianTrees):
        scored = inputs.withColumn(
            "prediction", trees.prediction(_feature_columns(features))
        )
    else:
        scored = trees.transform(
            inputs.withColumn(
                "features", array_to_vector(F.array(_feature_columns(features)))
            )
        )
    return scored.select(
        *inputs.columns, (F.col("level") + F.sinh("prediction")).alias("centre")
    )


def predict_point_forecast(
    inputs: DataFrame, features: Sequence[str], trees: TreeModel | None
) -> DataFrame:
    """Add the uncalibrated ``prediction``, which can be evaluated on the Validation rows without leakage."""
    return (
        with_sqrt_prediction(inputs, features, trees)
        .withColumn("prediction", sqrt_to_demand(F.col("centre")))
        .drop("centre")
    )


@dataclass(frozen=True)
class BoostedForecaster:
    """Fitted trees, plus each band's five residual quantiles in ascending order and its calibration row count."""

    features: Sequence[str]
    trees: TreeModel | None
    offsets: list[list[float]]
    calibration_rows: list[int]

    @classmethod
    def fit(
        cls,
        inputs: DataFrame,
        features: Sequence[str] = tuple(FEATURE_EXPRS),
        settings: BoostedSettings = DEFAULT_SETTINGS,
    ) -> BoostedForecaster:
        """Fit on the Train rows and calibrate on the Validation rows. The caller should materialize ``inputs`` first."""
        trees = fit_trees(
            build_training_set(inputs.where(F.col("dataset") == TRAIN), features),
            settings,
        )
        return cls.calibrate(calibration_rows(inputs), features, trees)

    @classmethod
    def calibrate(
        cls, df: DataFrame, features: Sequence[str], trees: TreeModel | None
    ) -> BoostedForecaster:
        """Build a forecaster from fitted trees and their residuals on ``df``. If ``df`` is empty, all offsets are 0."""
        scored = with_sqrt_prediction(df, features, trees)
        residuals = materialize(
            scored.select(
                _band_index().alias("size_band"),
                _sqrt_residual("centre").alias("error"),
            )
        )
        band_sizes = dict(residuals.groupBy("size_band").count().collect())
        with_pooled_band = residuals.withColumn(
            "size_band", F.explode(F.array("size_band", F.lit(ALL_BANDS)))
        )
        quantiles = exact_quantiles(
            with_pooled_band, ["size_band"], "error", QUANTILE_LEVELS
        )
        band_quantiles = {
            band: np.array(values) for band, *values in quantiles.collect()
        }
        pooled = band_quantiles.get(ALL_BANDS, np.zeros(len(QUANTILE_LEVELS)))
        counts = [band_sizes.get(band, 0) for band in range(FIRST_MONTH_BAND + 1)]
        offsets = [
            (
                (n * band_quantiles.get(band, pooled) + MIN_ROWS_PER_BAND * pooled)
                / (n + MIN_ROWS_PER_BAND)
            ).tolist()
            for band, n in enumerate(counts)
        ]
        return cls(features, trees, offsets, counts)

    def describe(self) -> dict[str, object]:
        """Return a summary of the fit for the run metadata."""
        return {
            "fitted_trees": self.trees.getNumTrees if self.trees else 0,
            "calibration_rows": self.calibration_rows,
        }

    def forecast(self, inputs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` with the median ``prediction`` and four quantiles, all non-negative and non-crossing."""
        scored = with_sqrt_prediction(inputs, self.features, self.trees).withColumn(
            "offsets", F.lit(self.offsets)[_band_index()]
        )
        quantile_cols = {
            name: sqrt_to_demand(F.col("centre") + F.col("offsets")[index])
            for index, name in enumerate(QUANTILE_LEVELS)
        }
        return scored.select(*keep_cols, *Forecast(**quantile_cols).columns())

    def save(self, folder: Location) -> None:
        if isinstance(self.trees, MedianTrees):
            (folder / TREE_FILE).write_json(self.trees.to_document())
        elif self.trees is not None:
            self.trees.save((folder / "trees").path)
        metadata = {
            "features": list(self.features),
            "offsets": self.offsets,
            "calibration_rows": self.calibration_rows,
        }
        (folder / "forecaster.json").write_json(metadata)

    @classmethod
    def load(cls, folder: Location) -> BoostedForecaster:
        metadata = (folder / "forecaster.json").read_json()
        tree_folder = folder / "trees"
        if (folder / TREE_FILE).exists():
            return cls(
                trees=MedianTrees.from_document((folder / TREE_FILE).read_json()),
                **metadata,
            )
        return cls(
            trees=(
                GBTRegressionModel.load(tree_folder.path)
                if tree_folder.exists()
                else None
            ),
            **metadata,
        )


def calibration_rows(inputs: DataFrame) -> DataFrame:
    """Return the Validation rows plus the first-month Train rows, since few series start in the Validation period."""
    dataset = F.col("dataset")
    return inputs.where(
        (dataset == VALIDATION) | ((dataset == TRAIN) & (F.col("n_history") == 0))
    )


def _feature_columns(features: Sequence[str]) -> list[Column]:
    return [F.expr(FEATURE_EXPRS[name]).cast("double") for name in features]


def _sqrt_residual(estimate_col: str) -> Column:
    return F.sqrt("actual") - F.col(estimate_col)


def _band_index() -> Column:
    size_band = sum((F.col("level") >= limit).cast("int") for limit in BAND_LIMITS)
    return F.when(F.col("n_history") == 0, FIRST_MONTH_BAND).otherwise(size_band)
