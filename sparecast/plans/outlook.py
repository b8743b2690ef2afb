"""Jobs that forecast beyond a model's training period: future forecasts and rolling backtests."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.dates import month_index
from sparecast.models import boosted, features
from sparecast.models.attention import AttentionForecaster
from sparecast.models.boosted import (
    HISTORY_FEATURES,
    BoostedForecaster,
    BoostedSettings,
)
from sparecast.models.features import HOLDOUT_ROWS
from sparecast.models.horizons import HorizonShifts
from sparecast.operators.accuracy import compute_backtest_accuracy
from sparecast.operators.ensembles import EVEN_WEIGHT, blended
from sparecast.operators.scoring import PREDICTION_KEY, as_model
from sparecast.plans import forecasting
from sparecast.plans.forecasting import ATTENTION, BOOSTED
from sparecast.session import run_in_parallel
from sparecast.sources.filesystem import Location
from sparecast.sources.schemas import FORECAST_COLUMNS
from sparecast.sources.scratch import materialize, temporary_table
from sparecast.sources.warehouse import Layer, Warehouse

# A backtest model has no holdout, so its initial intervals come from its residuals over this many trailing months.
CALIBRATION_MONTHS = 12

# Limit the number of origins backtested concurrently, since each caches its training set.
PARALLEL_ORIGINS = 3


def next_month_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast every part for the month after the data ends with the saved model, training one if none exists."""
    warehouse = Warehouse(spark, output_dir)
    (model_dir,) = _ensure_saved_models(warehouse, data_dir, BOOSTED)
    monthly, attributes = _read_saved_inputs(model_dir, data_dir)
    future = features.build_future_rows(monthly, features.latest_month(monthly), 1)
    inputs = future.withColumnRenamed("part_date", "forecast_month").join(
        attributes, "pn"
    )
    forecasts = BoostedForecaster.load(model_dir).forecast(
        inputs, ["pn", "forecast_month", "last_month", "last_actual"]
    )
    return warehouse.write(Layer.PREDICTIONS, "next_month_forecast", forecasts)


def ensemble_horizon_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_ahead: int = 3,
) -> DataFrame:
    """Forecast every part's next months with both saved models, and write their average with prediction intervals.

    Each month is forecast directly from the observed history. Each model's quantiles are calibrated per horizon on a
    backtest of the last three months, which are held out from training. Any model not yet saved is trained first.
    """
    name = "ensemble_horizon_forecast"
    warehouse = Warehouse(spark, output_dir)
    boosted_dir, attention_dir = _ensure_saved_models(
        warehouse, data_dir, BOOSTED, ATTENTION
    )
    monthly, attributes = _read_saved_inputs(boosted_dir, data_dir)
    models = BoostedForecaster.load(boosted_dir), AttentionForecaster.load(
        attention_dir
    )
    latest = features.latest_month(monthly)
    n_recent = models[1].network.settings.months
    build_inputs = partial(
        _build_inputs_at_origin, monthly, materialize(attributes), n_recent
    )
    future_inputs = materialize(build_inputs(latest, months_ahead))
    backtest_inputs = _build_backtest_inputs(build_inputs, latest, months_ahead)
    holdout = _select_actuals(monthly).where(
        F.col("month_index") > latest - HOLDOUT_ROWS
    )
    join_keys = ["pn", "horizon"]
    date_columns = ["forecast_month", "last_month"]

    def calibrate_and_forecast(
        model: BoostedForecaster | AttentionForecaster,
    ) -> tuple[DataFrame, HorizonShifts]:
        def forecast_horizons(series: DataFrame) -> DataFrame:
            return model.forecast(
                series, [*join_keys, *date_columns, "month_index"]
            ).where(F.col("horizon") > 0)

        backtest = reduce(
            DataFrame.unionByName, map(forecast_horizons, backtest_inputs)
        ).join(holdout, PREDICTION_KEY)
        with temporary_table(backtest) as stored_backtest:
            shifts = HorizonShifts.measure(stored_backtest)
        return (
            shifts.apply(forecast_horizons(future_inputs).drop("month_index")),
            shifts,
        )

    (forecast_a, shifts_a), (forecast_b, shifts_b) = run_in_parallel(
        spark, [partial(calibrate_and_forecast, model) for model in models]
    )
    model_a_df = as_model(forecast_a, "a")
    model_b_df = as_model(forecast_b.drop(*date_columns), "b")
    ordered_columns = sorted(
        FORECAST_COLUMNS, key=lambda column: not column.startswith("pred_")
    )
    forecasts = model_a_df.join(model_b_df, join_keys).select(
        *join_keys, *date_columns, *ordered_columns, *blended(EVEN_WEIGHT).columns()
    )
    with warehouse.draft(Layer.FINAL, name, forecasts) as stored:
        warehouse.write(Layer.FINAL, f"{name}_csv", stored, "csv")
        warehouse.write_document(
            Layer.METRICS,
            "horizon_shifts",
            {"a": asdict(shifts_a), "b": asdict(shifts_b)},
        )
        warehouse.report(
            name,
            months_ahead=months_ahead,
            model_a=boosted_dir.path,
            model_b=attention_dir.path,
        )
    return stored


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    origins: int = 4,
    months_ahead: int = 3,
    settings: Mapping | None = None,
) -> DataFrame:
    """Run a rolling-origin backtest: retrain the boosted model at each origin and forecast up to the next.

    The defaults cover the last year. Only history features are used, since a part's class and id would leak future
    data. Quantiles are calibrated per horizon on the previous origin's errors, so one extra origin is backtested.
    """
    name = "rolling_backtest"
    warehouse = Warehouse(spark, output_dir)
    model_settings = BoostedSettings(**(settings or {}))
    monthly = materialize(forecasting.read_monthly_counts(spark, data_dir))
    latest = features.latest_month(monthly)
    origin_months = [latest - months_ahead * fold for fold in range(1, origins + 2)]
    # No feature uses future data, so all origins can share one feature table.
    series = materialize(
        features.with_lags(features.with_level(features.build_demand_series(monthly)))
    )

    def backtest_origin(origin: int) -> DataFrame:
        future = features.build_future_rows(
            monthly.where(month_index("part_date") <= origin), origin, months_ahead
        )
        history = series.where(F.col("month_index") <= origin)
        trees = boosted.fit_trees(
            boosted.build_training_set(history, HISTORY_FEATURES), model_settings
        )
        calibration_set = history.where(
            F.col("month_index") > origin - CALIBRATION_MONTHS
        )
        model = BoostedForecaster.calibrate(calibration_set, HISTORY_FEATURES, trees)
        predictions = model.forecast(
            future, [*PREDICTION_KEY, "horizon", "last_actual"]
        )
        return materialize(
            predictions.join(
                _select_actuals(monthly).where(F.col("month_index") > origin),
                PREDICTION_KEY,
            )
        )

    def calibrate(current: DataFrame, previous: DataFrame) -> DataFrame:
        return HorizonShifts.measure(previous).apply(current)

    backtests = run_in_parallel(
        spark,
        [partial(backtest_origin, origin) for origin in origin_months],
        PARALLEL_ORIGINS,
    )
    calibrated = run_in_parallel(
        spark, [partial(calibrate, *pair) for pair in pairwise(backtests)]
    )
    forecasts = reduce(DataFrame.unionByName, calibrated).select(
        *PREDICTION_KEY,
        (F.col("month_index") - F.col("horizon")).alias("origin_index"),
        *("horizon", "actual", "last_actual", "prediction", "q10", "q25", "q75", "q90"),
    )
    with warehouse.draft(Layer.PREDICTIONS, name, forecasts) as stored:
        warehouse.write(Layer.METRICS, name, compute_backtest_accuracy(stored))
    return stored


def _ensure_saved_models(
    warehouse: Warehouse, data_dir: str, *names: str
) -> list[Location]:
    """Return the directories of the named models, first training any that are missing."""
    versions = {name: warehouse.versions(Layer.MODELS, name) for name in names}
    if missing := [name for name in names if versions[name].current() is None]:
        inputs, mapping = forecasting.read_inputs_and_mapping(warehouse.spark, data_dir)
        trainers = {
            BOOSTED: partial(forecasting.save_boosted, warehouse, inputs, mapping),
            ATTENTION: partial(forecasting.save_attention, warehouse, inputs),
        }
        run_in_parallel(warehouse.spark, [trainers[name] for name in missing])
    return [
        model_versions.require_current().folder for model_versions in versions.values()
    ]


def _read_saved_inputs(
    boosted_dir: Location, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized monthly table and the part attributes, using the saved part number mapping."""
    spark = boosted_dir.spark
    mapping = forecasting.read_saved_mapping(boosted_dir)
    attributes = features.with_part_range(
        forecasting.read_part_attributes(spark, data_dir), mapping
    )
    return materialize(forecasting.read_monthly_counts(spark, data_dir)), attributes


def _build_inputs_at_origin(
    monthly: DataFrame,
    attributes: DataFrame,
    n_recent: int,
    origin: int,
    months_ahead: int,
) -> DataFrame:
    """Build model inputs for the months after the origin, plus ``n_recent`` context rows for the attention model."""
    history = monthly.where(month_index("part_date") <= origin)
    series = features.build_recent_and_future_rows(
        history, origin, months_ahead, n_recent
    )
    return series.withColumnRenamed("part_date", "forecast_month").join(
        attributes, "pn"
    )


def _build_backtest_inputs(
    build_inputs: Callable[[int, int], DataFrame], latest: int, months_ahead: int
) -> list[DataFrame]:
    """Materialize inputs at enough earlier origins for every horizon to be evaluated on one holdout month."""
    offsets = range(HOLDOUT_ROWS, months_ahead + HOLDOUT_ROWS, HOLDOUT_ROWS)
    return [materialize(build_inputs(latest - offset, offset)) for offset in offsets]


def _select_actuals(monthly: DataFrame) -> DataFrame:
    return features.build_demand_series(monthly).select(*PREDICTION_KEY, "actual")
