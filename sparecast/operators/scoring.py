"""Row-level operations on a wide predictions table with forecasts from two models, a and b."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import finite_or_null, row_count
from sparecast.functions.dates import month_index
from sparecast.functions.forecasts import INTERVAL_LEVELS, Forecast, model_columns
from sparecast.operators.frames import alias_columns
from sparecast.sources.schemas import FORECAST_COLUMNS, MODELS

PREDICTION_KEY = ["pn", "month_index"]
VALUE_COLUMNS = ("actual", *FORECAST_COLUMNS)

NO_DATASET = "None"

INTERVAL_SCORES = ("picp", "winkler", "winkler_minus")
SCORES = [
    "abs_error",
    *(f"{score}_{level}" for score in INTERVAL_SCORES for level in INTERVAL_LEVELS),
]
SCORE_COLUMNS = [f"{model}_{score}" for model in MODELS for score in SCORES]


def get_model_forecasts() -> dict[str, Forecast]:
    return {model: Forecast.of_model(model) for model in MODELS}


def is_complete() -> Column:
    """Check that the actual and all ten forecast values are finite; a null result means incomplete."""
    return reduce(and_, (F.abs(name) < math.inf for name in VALUE_COLUMNS))


def filter_complete_rows(predictions: DataFrame) -> DataFrame:
    """Keep the complete rows, on which all models can be compared."""
    return predictions.where(is_complete())


def nullify_non_finite(predictions: DataFrame) -> DataFrame:
    """Replace NaN and infinite actuals and forecasts with null, keeping all rows."""
    return predictions.withColumns(
        {name: finite_or_null(F.col(name)) for name in VALUE_COLUMNS}
    )


def filter_to_demand_months(
    predictions: DataFrame, demand_months: DataFrame
) -> DataFrame:
    """Keep the predictions for part-months present in the demand data, replacing non-finite values with null."""
    demand_keys = demand_months.select(
        "pn", month_index("part_date").alias("month_index")
    )
    return nullify_non_finite(
        predictions.join(demand_keys, PREDICTION_KEY, "left_semi")
    )


def unpivot_forecasts(
    predictions: DataFrame,
    forecasts: Mapping[str, Forecast],
    keep_cols: Sequence[str],
    label: str = "model",
) -> DataFrame:
    """Unpivot forecasts from wide to long format so that a single aggregation can evaluate them all."""
    structs = (
        F.struct(F.lit(name).alias(label), *forecast.columns())
        for name, forecast in forecasts.items()
    )
    return predictions.select(*keep_cols, "actual", F.inline(F.array(*structs)))


def as_model(forecasts: DataFrame, model: str) -> DataFrame:
    """Rename the generic forecast columns to the given model's column names in the predictions table."""
    return forecasts.withColumnsRenamed(
        dict(zip(Forecast._fields, model_columns(model)))
    )


def join_on_part_month(
    monthly: DataFrame, other: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``PREDICTION_KEY`` (inner, left or full) without reshuffling inputs already partitioned by part.

    Spark shuffles by all equi-join keys, so only the part is a join key and months are matched by a range condition.
    This is cheap because ``monthly`` has at most one row per part and calendar month.
    """
    other_month = F.col("other.month_index")
    join_condition = (F.col("own.pn") == F.col("other.pn")) & F.col(
        "own.month_index"
    ).between(other_month, other_month)
    joined = monthly.alias("own").join(other.alias("other"), join_condition, how)
    keys = [
        (
            F.coalesce(f"own.{name}", f"other.{name}").alias(name)
            if how == "full"
            else F.col(f"own.{name}")
        )
        for name in PREDICTION_KEY
    ]
    return joined.select(
        *keys, *(name for name in joined.columns if name not in PREDICTION_KEY)
    )


def join_model_forecasts(forecasts_a: DataFrame, forecasts_b: DataFrame) -> DataFrame:
    """Join two models' forecasts on part and month, producing the schema of the predictions table."""
    a, b = map(as_model, (forecasts_a, forecasts_b), MODELS)
    joined = join_on_part_month(a, b.drop("dataset", "actual"))
    return joined.select(
        *PREDICTION_KEY, "dataset", F.col("actual").cast("double"), *FORECAST_COLUMNS
    )


def score_market(
    market: DataFrame, predictions: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each market row to its prediction, if any, and add both models' errors and interval scores.

    ``winkler_minus`` subtracts the penalty instead of adding it, for consumers that expect that form.
    A ``full`` join also keeps the predictions without a market row.
    """
    indexed = market.withColumn("month_index", month_index("part_date"))
    joined = join_on_part_month(indexed, nullify_non_finite(predictions), how)
    actual, scores = F.col("actual"), {}
    for model, forecast in get_model_forecasts().items():
        scores[f"{model}_abs_error"] = forecast.abs_error(actual)
        for interval in forecast.intervals():
            width = interval.width
            penalty = interval.penalty(actual)
            scores[f"{model}_picp_{interval.level}"] = interval.covers(actual)
            scores[f"{model}_winkler_{interval.level}"] = width + penalty
            scores[f"{model}_winkler_minus_{interval.level}"] = width - penalty
    return joined.select(
        *indexed.columns,
        *predictions.drop(*PREDICTION_KEY).columns,
        *alias_columns(scores),
    )


def summarise_prediction_coverage(scored: DataFrame) -> DataFrame:
    """Compute row counts, scored row counts and 80% interval coverage per month and dataset split."""
    dataset = F.coalesce("dataset", F.lit(NO_DATASET)).alias("dataset")
    return scored.groupBy("month_index", dataset, "part_date").agg(
        row_count().alias("n_rows"),
        F.count("actual").alias("n_actual"),
        *(
            F.count(f"{model}_winkler_80").alias(f"n_scored_{model}")
            for model in MODELS
        ),
        *(F.avg(f"{model}_picp_80").alias(f"coverage_80_{model}") for model in MODELS),
    )
