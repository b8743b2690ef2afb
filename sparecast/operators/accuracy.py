"""Forecast accuracy by split, demand class and part.

Functions that take ``valid_df`` expect predictions in which all compared values are finite.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import (
    TOLERANCE,
    percent,
    row_count,
    share,
    has_multiple_values,
)
from sparecast.functions.dates import month_index
from sparecast.functions.forecasts import (
    QUANTILE_LEVELS,
    Forecast,
    change_direction,
    pinball_loss,
)
from sparecast.operators.classification import with_demand_type
from sparecast.operators.ensembles import AVERAGE, EVEN_WEIGHT, blended
from sparecast.operators.frames import alias_columns
from sparecast.operators.ordering import sum_adjacent_pairs
from sparecast.operators.scoring import (
    PREDICTION_KEY,
    is_complete,
    get_model_forecasts,
    unpivot_forecasts,
)
from sparecast.sources.schemas import MODELS, TEST, TRAIN, VALIDATION

ALL_CLASSES = "ALL"
HIGHER_IS_BETTER = ("r2", "picp_50", "picp_80")

POINT_METRICS = (
    *(
        "n_rows",
        "mae",
        "rmse",
        "wape",
        "smape",
        "r2",
        "mase",
        "bias",
        "directional_accuracy",
        "zero_hit_rate",
    ),
    *("mean_prediction", "std_prediction", "mean_actual", "std_actual"),
)

# Forecasts with an absolute value below this threshold count as zero demand.
ZERO_ROUNDING_THRESHOLD = 0.5


def error_metric_aggs(condition: Column | None = None) -> dict[str, Column]:
    """Return order-independent aggregations of ``actual`` and ``prediction``, optionally filtered by ``condition``."""
    actual = F.col("actual")
    prediction = F.col("prediction")
    if condition is not None:
        actual = F.when(condition, actual)
        prediction = F.when(condition, prediction)
    error = prediction - actual
    abs_error = F.abs(error)
    mse = F.avg(error * error)
    return {
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(mse),
        "wape": F.try_divide(F.sum(abs_error), F.sum(F.abs(actual))),
        "smape": F.avg(F.try_divide(abs_error * 2, F.abs(actual) + F.abs(prediction))),
        "bias": F.avg(error),
        "r2": F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ),
        "mean_prediction": F.avg(prediction),
        "std_prediction": F.stddev_pop(prediction),
        "mean_actual": F.avg(actual),
        "std_actual": F.stddev_pop(actual),
    }


def holdout_metric_aggs() -> list[Column]:
    """Return aggregations for one model's errors and interval coverage on the Validation and Test splits.

    ``mase`` is scaled by the error of a naive forecast that predicts each row's ``previous_actual``.
    """
    forecast, aggs = Forecast.of_row(), {}
    for split in (VALIDATION, TEST):
        in_split = F.col("dataset") == split
        actual, error_aggs = F.when(in_split, F.col("actual")), error_metric_aggs(
            in_split
        )
        split_aggs = {name: error_aggs[name] for name in ("mae", "rmse", "wape", "r2")}
        split_aggs["mase"] = F.try_divide(
            error_aggs["mae"], F.avg(F.abs(actual - F.col("previous_actual")))
        )
        split_aggs |= {
            f"picp_{interval.level}": F.avg(interval.covers(actual))
            for interval in forecast.intervals()
        }
        aggs |= {f"{split.lower()}_{name}": agg for name, agg in split_aggs.items()}
    return alias_columns(aggs)


def compute_change_metrics(
    valid_df: DataFrame, keys: Sequence[str], prediction_cols: Mapping[str, Column]
) -> DataFrame:
    """Compute the mean absolute change in actuals and the directional accuracy per group and model.

    Each group is treated as one sequence ordered by part and month, so changes across part boundaries are included.
    """

    def compare_adjacent_rows(previous: Column, current: Column) -> dict[str, Column]:
        change = current["actual"] - previous["actual"]
        actual_direction = change_direction(change, TOLERANCE)
        hits = {
            model: (
                change_direction(current[model] - previous[model], TOLERANCE)
                == actual_direction
            ).cast("int")
            for model in prediction_cols
        }
        return {
            "pairs": change.isNotNull().cast("int"),
            "change": F.abs(change),
            **hits,
        }

    series_df = valid_df.select(
        *keys, *PREDICTION_KEY, "actual", *alias_columns(prediction_cols)
    )
    totals_df = sum_adjacent_pairs(
        series_df,
        keys,
        *PREDICTION_KEY,
        ["actual", *prediction_cols],
        compare_adjacent_rows,
    )
    return totals_df.unpivot(
        [*keys, "pairs", "change"], list(prediction_cols), "model", "hits"
    ).select(
        *keys,
        "model",
        F.try_divide("change", "pairs").alias("naive_error"),
        F.try_divide("hits", "pairs").alias("directional_accuracy"),
    )


def with_change_metrics(
    errors_df: DataFrame,
    valid_df: DataFrame,
    keys: Sequence[str],
    prediction_cols: Mapping[str, Column],
) -> DataFrame:
    """Add ``mase`` and ``directional_accuracy`` to the ``error_metric_aggs`` results for each group and model."""
    joined_df = errors_df.join(
        compute_change_metrics(valid_df, keys, prediction_cols), [*keys, "model"]
    )
    return joined_df.withColumn("mase", F.try_divide("mae", "naive_error")).drop(
        "naive_error"
    )


def build_metric_table(
    valid_df: DataFrame, weight_a: float, include_change_metrics: bool = True
) -> DataFrame:
    """Build a table with 17 metric rows per split and a column for each model and each of the two ensembles.

    If ``include_change_metrics`` is False, omit the two metrics that require a sort.
    """
    models = {
        f"model_{model}": forecast for model, forecast in get_model_forecasts().items()
    }
    forecasts = {
        **models,
        "ensemble_avg": blended(EVEN_WEIGHT),
        "ensemble_weighted": blended(weight_a),
    }
    actual = F.col("actual")
    is_model = F.col("model").isin(*models)
    aggs = {
        **error_metric_aggs(),
        "zero_hit_rate": share((actual == 0) & (F.col("prediction") == 0)),
    }
    for interval in Forecast.of_row().intervals():
        # Score crossed bounds consistently with the scored market table for models and the blend tables for ensembles.
        score = F.when(is_model, interval.winkler(actual)).otherwise(
            interval.winkler(actual, both_sides=False)
        )
        aggs[f"picp_{interval.level}"] = F.avg(interval.covers(actual))
        aggs[f"winkler_{interval.level}"] = F.avg(score)
    errors_df = (
        unpivot_forecasts(valid_df, forecasts, ["dataset"])
        .groupBy("dataset", "model")
        .agg(*alias_columns(aggs))
    )
    metrics_df = (
        with_change_metrics(
            errors_df, valid_df, ["dataset"], _prediction_columns(forecasts)
        )
        if include_change_metrics
        else errors_df
    )
    return (
        metrics_df.unpivot(["dataset", "model"], None, "metric", "value")
        .groupBy("dataset", "metric")
        .pivot("model", list(forecasts))
        .agg(F.first("value"))
    )


def select_best_models(metrics_df: DataFrame) -> DataFrame:
    """Select the best of the two models and their average per key metric and split in ``build_metric_table`` output."""
    # Listed in tie-breaking order.
    candidates = ("ensemble_avg", "model_b", "model_a")
    metric = F.col("metric")
    best_value = F.when(
        metric.isin(*HIGHER_IS_BETTER), F.greatest(*candidates)
    ).otherwise(F.least(*candidates))
    best_model = F.coalesce(
        *(
            F.when(F.abs(F.col(name) - best_value) <= TOLERANCE, name)
            for name in candidates
        )
    )
    key_metrics_df = metrics_df.where(
        metric.isin(
            "mae", "rmse", "r2", "picp_50", "picp_80", "winkler_50", "winkler_80"
        )
    )
    return key_metrics_df.select(
        "dataset", "metric", best_model.alias("winner"), best_value.alias("best_value")
    )


def compute_weighted_ensemble_gain(metrics_df: DataFrame) -> DataFrame:
    """Compute the weighted ensemble's percentage gain over the simple average from ``build_metric_table`` output."""
    metric = F.col("metric")
    simple = F.col("ensemble_avg")
    weighted = F.col("ensemble_weighted")
    gain = F.when(metric.isin(*HIGHER_IS_BETTER), weighted - simple).otherwise(
        simple - weighted
    )
    return metrics_df.where(
        metric.isin("mae", "rmse", "r2", "picp_50", "winkler_50")
    ).select(
        "dataset",
        "metric",
        simple.alias("simple_avg"),
        weighted.alias("weighted"),
        F.when(gain.isNotNull(), F.coalesce(percent(gain, simple), F.lit(0.0))).alias(
            "improvement_pct"
        ),
    )


def explode_by_demand_class(valid_df: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its part's demand class and once with ``ALL``."""
    classified_df = with_demand_type(valid_df, classes_df)
    return classified_df.withColumn(
        "demand_type", F.explode(F.array("demand_type", F.lit(ALL_CLASSES)))
    )


def compute_point_accuracy(
    valid_df: DataFrame, keys: Sequence[str], prediction_cols: Mapping[str, Column]
) -> DataFrame:
    """Compute point-forecast metrics per group and model.

    Here, ``zero_hit_rate`` is the fraction of zero-demand months whose forecast rounds to zero.
    """
    metrics_df = with_change_metrics(
        _aggregate_point_errors(valid_df, keys, prediction_cols),
        valid_df,
        keys,
        prediction_cols,
    )
    return metrics_df.select(*keys, "model", *POINT_METRICS)


def compute_within_part_accuracy(
    valid_df: DataFrame, prediction_cols: Mapping[str, Column]
) -> DataFrame:
    """Like ``compute_point_accuracy`` per split, but compute changes only between consecutive rows of the same part."""
    skill_df = compute_within_part_skill(valid_df, prediction_cols).select(
        "dataset", "model", "mase", "directional_accuracy"
    )
    metrics_df = _aggregate_point_errors(valid_df, ["dataset"], prediction_cols).join(
        skill_df, ["dataset", "model"]
    )
    return metrics_df.select("dataset", "model", *POINT_METRICS)


def compute_forecast_quality(valid_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute point errors, interval scores and pinball losses per group for both models and their average."""
    actual = F.col("actual")
    intervals = Forecast.of_row().intervals()
    score_aggs = {
        **{
            f"picp_{interval.level}": F.avg(interval.covers(actual))
            for interval in intervals
        },
        **{
            f"winkler_{interval.level}": F.avg(interval.winkler(actual))
            for interval in intervals
        },
        **{
            f"pinball_{q}": F.avg(pinball_loss(actual, F.col(q), QUANTILE_LEVELS[q]))
            for q in Forecast._fields[1:]
        },
    }
    long_df = unpivot_forecasts(
        valid_df, {**get_model_forecasts(), AVERAGE: blended(EVEN_WEIGHT)}, keys
    )
    errors_df = long_df.groupBy(*keys, "model").agg(
        row_count().alias("n_rows"), *alias_columns(error_metric_aggs() | score_aggs)
    )
    naive_df = compute_change_metrics(valid_df, keys, {"repeated": actual}).select(
        *keys, "naive_error"
    )
    return errors_df.join(naive_df, list(keys)).select(
        *(
            *keys,
            "model",
            "n_rows",
            "mean_actual",
            "std_actual",
            "naive_error",
            "mae",
            "rmse",
            "wape",
            "r2",
        ),
        F.try_divide("mae", "naive_error").alias("mase"),
        "bias",
        *score_aggs,
    )


def compute_backtest_accuracy(forecasts_df: DataFrame) -> DataFrame:
    """Compute errors and interval coverage per origin and horizon, along with the MAE of a last-value baseline."""
    actual = F.col("actual")
    error_aggs = error_metric_aggs()
    return forecasts_df.groupBy("origin_index", "horizon").agg(
        row_count().alias("n_rows"),
        *(error_aggs[name].alias(name) for name in ("mae", "rmse", "wape", "bias")),
        F.avg(F.abs(F.col("last_actual") - actual)).alias("last_actual_mae"),
        *(
            F.avg(interval.covers(actual)).alias(f"picp_{interval.level}")
            for interval in Forecast.of_row().intervals()
        ),
    )


def model_prediction_columns() -> dict[str, Column]:
    """Return the point-forecast column for each model."""
    return {model: F.col(f"pred_{model}") for model in MODELS}


def compute_within_part_skill(
    valid_df: DataFrame, prediction_cols: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute MASE and directional accuracy per split and model, comparing only consecutive rows of the same part."""
    series_window = Window.partitionBy("pn", "dataset").orderBy("month_index")
    actual, change = F.col("actual"), F.col("change")
    model_structs = (
        F.struct(
            F.lit(model).alias("model"),
            F.abs(prediction - actual).alias("abs_error"),
            (prediction - F.lag(prediction).over(series_window)).alias("move"),
        )
        for model, prediction in (prediction_cols or model_prediction_columns()).items()
    )
    skill_df = (
        valid_df.withColumns(
            {
                "change": actual - F.lag(actual).over(series_window),
                "models": F.array(*model_structs),
            }
        )
        .select("dataset", "change", F.inline("models"))
        .groupBy("dataset", "model")
        .agg(
            F.count(change).alias("n_pairs"),
            F.avg(F.abs(change)).alias("naive_error"),
            F.avg("abs_error").alias("mae"),
            share(F.signum(change) == F.signum("move")).alias("directional_accuracy"),
        )
    )
    train_scale = F.max(F.when(F.col("dataset") == TRAIN, F.col("naive_error"))).over(
        Window.partitionBy("model")
    )
    return skill_df.select(
        *("dataset", "model", "n_pairs", "naive_error", "mae"),
        F.try_divide("mae", "naive_error").alias("mase"),
        F.try_divide("mae", train_scale).alias("mase_train_scale"),
        "directional_accuracy",
    )


def select_best_model_per_part(valid_df: DataFrame) -> DataFrame:
    """Select the model with the lower MAE for each part and report its percentage improvement."""
    actual = F.col("actual")
    mae_a = F.col("mae_a")
    mae_b = F.col("mae_b")
    part_metrics_df = valid_df.groupBy("pn").agg(
        row_count().alias("n_rows"),
        *(
            F.count_if(F.col("dataset") == split).alias(f"n_{split.lower()}")
            for split in (TRAIN, VALIDATION, TEST)
        ),
        *(
            F.avg(F.abs(prediction - actual)).alias(f"mae_{model}")
            for model, prediction in model_prediction_columns().items()
        ),
    )
    mae_diff = F.abs(mae_a - mae_b)
    return part_metrics_df.withColumns(
        {
            "better_model": F.when(mae_diff < TOLERANCE, "tie")
            .when(mae_a < mae_b, "a")
            .otherwise("b"),
            "improvement_pct": F.when(mae_diff < TOLERANCE, 0.0).otherwise(
                percent(mae_diff, F.greatest(mae_a, mae_b))
            ),
        }
    )


def compute_accuracy_by_market(
    ensemble_df: DataFrame, market_df: DataFrame
) -> DataFrame:
    """Compute one ensemble's error and 80% interval metrics per split, tightness category and end-user squeeze flag."""
    error_aggs = error_metric_aggs()
    return (
        ensemble_df.dropna(subset=["abs_error", "winkler_80"])
        .join(
            market_df.withColumn("month_index", month_index("part_date")),
            PREDICTION_KEY,
        )
        .groupBy("dataset", "tightness_category", "is_market_squeeze_eu")
        .agg(
            row_count().alias("n_rows"),
            F.count_distinct("pn").alias("n_parts"),
            *(error_aggs[name].alias(name) for name in ("mae", "wape", "bias")),
            *(F.avg(name).alias(name) for name in ("picp_80", "winkler_80")),
        )
    )


def compute_monthly_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute monthly error and coverage for both models and their average, in one aggregation to support streaming.

    Incomplete rows are counted as skipped and excluded from every forecaster's metrics.
    """
    forecasts = {**get_model_forecasts(), AVERAGE: blended(EVEN_WEIGHT)}
    masked_df = predictions_df.withColumn(
        "actual", F.when(is_complete(), F.col("actual"))
    )
    actual = F.col("actual")
    forecast = Forecast.of_row()
    return (
        unpivot_forecasts(masked_df, forecasts, ["month_index"], label="forecaster")
        .groupBy("month_index", "forecaster")
        .agg(
            F.count(actual).alias("n_rows"),
            F.count_if(actual.isNull()).alias("n_skipped"),
            F.avg(forecast.abs_error(actual)).alias("mae"),
            F.avg(forecast.prediction - actual).alias("bias"),
            *(
                F.avg(interval.covers(actual)).alias(f"picp_{interval.level}")
                for interval in forecast.intervals()
            ),
        )
    )


def _prediction_columns(forecasts: Mapping[str, Forecast]) -> dict[str, Column]:
    return {name: forecast.prediction for name, forecast in forecasts.items()}


def _aggregate_point_errors(
    valid_df: DataFrame, keys: Sequence[str], prediction_cols: Mapping[str, Column]
) -> DataFrame:
    long_df = valid_df.select(*keys, "actual", *alias_columns(prediction_cols)).unpivot(
        [*keys, "actual"], list(prediction_cols), "model", "prediction"
    )
    zero_hit_rate = share(
        F.when(F.col("actual") == 0, F.abs("prediction") < ZERO_ROUNDING_THRESHOLD)
    )
    return long_df.groupBy(*keys, "model").agg(
        row_count().alias("n_rows"),
        *alias_columns(error_metric_aggs()),
        F.coalesce(zero_hit_rate, F.lit(0.0)).alias("zero_hit_rate"),
    )
