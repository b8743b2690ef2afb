"""Jobs that build model inputs, train the models and generate forecasts for the months covered by the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.forecasts import Forecast
from sparecast.models import arima, attention, baselines, boosted, features
from sparecast.models.attention import AttentionForecaster, AttentionSettings
from sparecast.models.boosted import BoostedForecaster, BoostedSettings
from sparecast.operators.accuracy import (
    holdout_metric_aggs,
    compute_within_part_accuracy,
)
from sparecast.operators.checks import require_same_rows, require_unique
from sparecast.operators.classification import DEMAND_TYPES, classify
from sparecast.operators.demand import PART_MONTH, fill_missing_months, monthly_totals
from sparecast.operators.enrichment import enrich
from sparecast.operators.scoring import PREDICTION_KEY, join_model_forecasts
from sparecast.plans.demand import summarise_export
from sparecast.plans.enrichment import read_family_mappings, read_fleet_sizes
from sparecast.session import run_in_parallel, compute_task_count
from sparecast.sources.filesystem import Location
from sparecast.sources.json_maps import read_json_map, write_json_map
from sparecast.sources.schemas import TRAIN
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import input_fingerprint, read_table
from sparecast.sources.warehouse import Layer, Warehouse

MODEL_INPUT_TABLES = (
    "demand_detail",
    "pn_assignments",
    "app_family_map",
    "fleet_register",
)
BASE_COLUMNS = [*PREDICTION_KEY, "dataset", "actual"]
EVALUATION_COLUMNS = [*BASE_COLUMNS, "previous_actual"]

# Input columns that the boosted-tree model does not use.
TREE_EXCLUDED_COLUMNS = ("part_date", *features.SERIES_COUNTS, "neu_level")

# Bounds on the number of monthly rows per task when building and writing features.
MIN_MONTHS_PER_TASK = 4_000
MAX_MONTHS_PER_TASK = 200_000

BOOSTED = "boosted_forecaster"
ATTENTION = "attention_forecaster"
PREDICTIONS = "model_predictions"

# The part number mapping is saved in the folder of the model that was trained with it.
PART_INDEX_NAME = "part_index"
PART_INDEX_SCHEMA = "pn string, part_id long"

GROWING_MAPPING = "part_ids"
MAPPING_FILE = "part_ids.json"


def store_trained_predictions(warehouse: Warehouse, enriched: DataFrame) -> DataFrame:
    """Train both models on the stored, enriched monthly table and write their joined forecasts."""
    mapping = features.part_ids(enriched)
    monthly = enriched.select(
        *PART_MONTH, *features.SERIES_COUNTS, *features.PART_ATTRIBUTES
    )
    return _run_both_models(
        warehouse,
        materialize(
            features.with_part_range(features.with_history_features(monthly), mapping)
        ),
        mapping,
    )


def save_boosted(
    warehouse: Warehouse,
    inputs: DataFrame,
    mapping: DataFrame,
    settings: BoostedSettings = boosted.DEFAULT_SETTINGS,
    name: str = BOOSTED,
) -> BoostedForecaster:
    """Train the boosted model, and save it with the part number mapping."""
    model = BoostedForecaster.fit(inputs, settings=settings)
    with warehouse.new_version(Layer.MODELS, name, settings=asdict(settings)) as folder:
        model.save(folder)
        mapping.write.json((folder / PART_INDEX_NAME).path)
    return model


def save_attention(
    warehouse: Warehouse,
    inputs: DataFrame,
    settings: AttentionSettings = attention.DEFAULT_SETTINGS,
) -> AttentionForecaster:
    """Train the attention network and save it."""
    model = AttentionForecaster.fit(inputs, settings)
    with warehouse.new_version(Layer.MODELS, ATTENTION) as folder:
        model.save(folder)
    return model


def read_saved_mapping(model_folder: Location) -> DataFrame:
    return model_folder.spark.read.schema(PART_INDEX_SCHEMA).json(
        (model_folder / PART_INDEX_NAME).path
    )


def read_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts used to build features, aggregated by part and month."""
    return monthly_totals(
        read_table(spark, data_dir, "demand_detail"), features.SERIES_COUNTS
    )


def read_part_attributes(
    spark: SparkSession, data_dir: str, classes: DataFrame | None = None
) -> DataFrame:
    """Return each part's demand class and fleet features. If ``classes`` is omitted, scan the export to compute it."""
    if classes is None:
        classes = classify(read_table(spark, data_dir, "demand_detail"))
    enriched = enrich(
        classes,
        *read_family_mappings(spark, data_dir),
        read_fleet_sizes(spark, data_dir),
    )
    return enriched.select("pn", *features.PART_ATTRIBUTES)


def read_series_with_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series with target and dataset split columns."""
    return features.with_split(
        features.build_demand_series(read_monthly_counts(spark, data_dir))
    )


def read_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly row with its dataset split, history features, demand class and fleet features."""
    return _build_model_inputs(spark, data_dir, read_part_attributes(spark, data_dir))


def read_inputs_and_mapping(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = (),
    without: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized inputs for both models and the part number mapping, scanning the export once.

    The inputs are partitioned by the columns in ``by``. Columns in ``without`` are dropped before writing.
    """
    summary = summarise_export(
        read_table(spark, data_dir, "demand_detail"), features.SERIES_COUNTS
    )
    mapping = features.part_ids(summary.numbers)
    attributes = features.with_part_range(
        read_part_attributes(spark, data_dir, summary.classes), mapping
    )
    # The counts are small in bytes, so Spark would otherwise run a few long tasks and write files that downstream tasks cannot split.
    n_partitions = compute_task_count(
        summary.n_months, MIN_MONTHS_PER_TASK, MAX_MONTHS_PER_TASK
    )
    monthly, attributes = (
        df.repartition(n_partitions, "pn") for df in (summary.totals, attributes)
    )
    return (
        materialize(
            features.with_history_features(monthly)
            .join(attributes, "pn", "left")
            .drop(*without),
            by,
        ),
        mapping,
    )


def part_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each part number a dense ID, and publish the mapping as JSON Lines after a round-trip check."""
    mapping = features.part_ids(read_table(spark, data_dir, "demand_detail"))
    with Warehouse(spark, output_dir).draft(
        Layer.MODELS, PART_INDEX_NAME, mapping, "json"
    ) as stored:
        require_same_rows(mapping, stored, PART_INDEX_NAME)
    return stored


def extend_part_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mapping_file: str | None = None,
) -> DataFrame:
    """Assign new parts the next IDs in a part number mapping, preserving existing IDs so saved models stay valid.

    The mapping is a single JSON object of part number to ID, read from ``mapping_file`` or else from this job's latest
    output, if any. The extended mapping is written in the same format and retains parts no longer in the export.
    """
    warehouse = Warehouse(spark, output_dir)
    parts = read_table(spark, data_dir, "demand_detail").dropna(subset="pn")
    if not mapping_file and (
        latest_version := warehouse.versions(Layer.MODELS, GROWING_MAPPING).current()
    ):
        mapping_file = (latest_version.folder / MAPPING_FILE).path
    existing_ids = spark.createDataFrame([], PART_INDEX_SCHEMA).limit(0)
    if mapping_file:
        existing_ids = read_json_map(spark, mapping_file, *existing_ids.columns)
    for column in existing_ids.columns:
        require_unique(existing_ids, [column], f"the mapping {mapping_file}")
    first_seen = materialize(
        parts.groupBy("pn").agg(F.min("loaded_at").alias("first_loaded_at"))
    )
    new_ids = features.assign_new_part_ids(first_seen, existing_ids)
    mapping = materialize(
        existing_ids.withColumn("is_new", F.lit(False)).union(
            new_ids.withColumn("is_new", F.lit(True))
        )
    )
    with warehouse.new_version(Layer.MODELS, GROWING_MAPPING) as folder:
        write_json_map(mapping, folder / MAPPING_FILE, *existing_ids.columns)
    return mapping.join(first_seen, "pn")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each part's monthly series chronologically into Train, Validation and Test rows."""
    return read_series_with_splits(spark, data_dir).select(
        *PREDICTION_KEY, "part_date", "actual", "dataset"
    )


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input table: part ID, calendar, lagged demand and tightness, class and fleet features."""
    mapping = features.part_ids(read_table(spark, data_dir, "demand_detail"))
    inputs = _build_model_inputs(
        spark, data_dir, read_part_attributes(spark, data_dir).join(mapping, "pn")
    )
    return inputs.select(
        *PREDICTION_KEY,
        "part_id",
        "month",
        "actual",
        *features.LAG_COLUMNS,
        *features.PART_ATTRIBUTES,
    )


def empirical_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each part's holdout months using the empirical quantiles of its Train months."""
    return baselines.empirical_quantiles(read_series_with_splits(spark, data_dir))


def intermittent_demand_forecast(
    spark: SparkSession, data_dir: str, smoothing: float = baselines.SMOOTHING
) -> DataFrame:
    """Forecast every month in each part's series, plus one month ahead, using the Croston, SBA and TSB methods."""
    monthly = read_monthly_counts(spark, data_dir).select(
        *PART_MONTH, F.col("eu_companies").alias("actual")
    )
    return baselines.intermittent_forecasts(fill_missing_months(monthly), smoothing)


def per_part_arima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit non-seasonal and seasonal ARIMA models to each part's series, and forecast its Test months."""
    return arima.forecast_test_months(
        read_series_with_splits(spark, data_dir), features.HOLDOUT_ROWS
    )


def boosted_quantile_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | BoostedSettings | None = None,
) -> DataFrame:
    """Train one boosted-tree model across all parts, save it, and forecast every month with four quantiles.

    ``settings`` may be a mapping, such as the output of a hyperparameter search. Omitted keys use their defaults.
    """
    model_settings = _coerce_settings(BoostedSettings, settings)
    inputs, mapping = read_inputs_and_mapping(
        spark, data_dir, without=TREE_EXCLUDED_COLUMNS
    )
    return _run_boosted_model(
        Warehouse(spark, output_dir), inputs, mapping, model_settings
    )


def attention_quantile_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | AttentionSettings | None = None,
) -> DataFrame:
    """Train an attention network over each part's recent months, save it, and forecast with four quantiles."""
    model_settings = _coerce_settings(AttentionSettings, settings)
    inputs = materialize(read_model_inputs(spark, data_dir).drop(*features.LAG_COLUMNS))
    return _run_attention_model(Warehouse(spark, output_dir), inputs, model_settings)


def trained_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, Mapping] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Train both models and write their joined forecasts in the schema the scoring and ensemble jobs expect.

    ``settings`` is keyed by model: ``a`` for the boosted trees and ``b`` for the attention network. If ``buckets`` is
    set, the forecasts are bucketed by part.
    """
    warehouse = Warehouse(
        spark,
        output_dir,
        input_fingerprint(spark, data_dir, *MODEL_INPUT_TABLES),
        buckets,
    )
    return _run_both_models(
        warehouse, *read_inputs_and_mapping(spark, data_dir), **(settings or {})
    )


def per_class_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping | BoostedSettings | None = None,
) -> DataFrame:
    """Train a separate boosted-tree model per demand class, and forecast each part with its class's model.

    A class without Train rows has no model, and its forecasts are null.
    """
    warehouse = Warehouse(spark, output_dir)
    model_settings = _coerce_settings(BoostedSettings, settings)
    # Partition by demand class so each model scans only its own partition.
    inputs, mapping = read_inputs_and_mapping(spark, data_dir, by=["demand_type"])
    train_counts = dict(
        inputs.where(F.col("dataset") == TRAIN).groupBy("demand_type").count().collect()
    )
    output_columns = [*PREDICTION_KEY, "dataset", "demand_type", "n_train", "actual"]

    def forecast_class(demand_type: str) -> DataFrame:
        name = f"{BOOSTED}_{demand_type.lower()}"
        n_train = train_counts.get(demand_type, 0)
        class_inputs = inputs.where(F.col("demand_type") == demand_type).withColumn(
            "n_train", F.lit(n_train).cast("long")
        )
        if not n_train:
            return class_inputs.select(
                *output_columns,
                *(
                    F.lit(None).cast("double").alias(field)
                    for field in Forecast._fields
                ),
            )
        model = save_boosted(warehouse, class_inputs, mapping, model_settings, name)
        metadata = {
            "demand_type": demand_type,
            "n_train": n_train,
            "settings": asdict(model_settings),
            **model.describe(),
        }
        return _store_tree_run(
            warehouse,
            name,
            model.forecast(class_inputs, [*output_columns, "previous_actual"]),
            **metadata,
        )

    forecasts = run_in_parallel(
        spark, [partial(forecast_class, demand_type) for demand_type in DEMAND_TYPES]
    )
    return warehouse.write(
        Layer.PREDICTIONS,
        "per_class_forecast",
        reduce(DataFrame.unionByName, forecasts),
    )


def baseline_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train both models and compare their one-step-ahead Test forecasts with the per-part ARIMA baselines.

    Scaled error and directional accuracy only compare consecutive rows within the same part.
    """
    model_forecasts = trained_predictions(spark, data_dir, output_dir)
    arima_forecasts = (
        arima.forecast_test_months(read_series_with_splits(spark, data_dir), steps=1)
        .groupBy(*PREDICTION_KEY)
        .pivot("model", list(arima.MODEL_SPECS))
        .agg(F.first("prediction"))
    )
    prediction_columns = {
        "boosted": "pred_a",
        "attention": "pred_b",
        **{model: model for model in arima.MODEL_SPECS},
    }
    joined = materialize(
        model_forecasts.join(arima_forecasts, PREDICTION_KEY).select(
            *BASE_COLUMNS, *prediction_columns.values()
        )
    )
    return compute_within_part_accuracy(
        joined, {model: F.col(column) for model, column in prediction_columns.items()}
    )


def _coerce_settings(kind: type, settings: Any) -> Any:
    return settings if isinstance(settings, kind) else kind(**(settings or {}))


def _build_model_inputs(
    spark: SparkSession, data_dir: str, attributes: DataFrame
) -> DataFrame:
    return features.with_history_features(read_monthly_counts(spark, data_dir)).join(
        attributes, "pn", "left"
    )


def _run_boosted_model(
    warehouse: Warehouse,
    inputs: DataFrame,
    mapping: DataFrame,
    settings: BoostedSettings,
) -> DataFrame:
    model = save_boosted(warehouse, inputs, mapping, settings)
    metadata = {"settings": asdict(settings), **model.describe()}
    return _store_tree_run(
        warehouse, BOOSTED, model.forecast(inputs, EVALUATION_COLUMNS), **metadata
    )


def _run_attention_model(
    warehouse: Warehouse, inputs: DataFrame, settings: AttentionSettings
) -> DataFrame:
    model = save_attention(warehouse, inputs, settings)
    metadata = {
        "settings": asdict(model.network.settings),
        "epochs": [losses._asdict() for losses in model.epochs],
    }
    return _store_run(
        warehouse, ATTENTION, model.forecast(inputs, EVALUATION_COLUMNS), **metadata
    )


def _run_both_models(
    warehouse: Warehouse,
    inputs: DataFrame,
    mapping: DataFrame,
    a: Mapping | None = None,
    b: Mapping | None = None,
) -> DataFrame:
    runs = (
        partial(
            _run_boosted_model,
            warehouse,
            inputs,
            mapping,
            _coerce_settings(BoostedSettings, a),
        ),
        partial(
            _run_attention_model,
            warehouse,
            inputs,
            _coerce_settings(AttentionSettings, b),
        ),
    )
    return warehouse.write(
        Layer.PREDICTIONS,
        PREDICTIONS,
        join_model_forecasts(*run_in_parallel(warehouse.spark, runs)),
    )


def _store_run(
    warehouse: Warehouse, name: str, forecasts: DataFrame, **metadata: Any
) -> DataFrame:
    """Write a model's forecasts, and record the run metadata and holdout metrics."""
    observation = Observation()
    observed = forecasts.observe(observation, *holdout_metric_aggs()).drop(
        "previous_actual"
    )
    with warehouse.draft(Layer.PREDICTIONS, name, observed) as stored:
        warehouse.write_document(
            Layer.METRICS, f"{name}_run", {**metadata, **observation.get}
        )
    return stored


def _store_tree_run(
    warehouse: Warehouse, name: str, forecasts: DataFrame, **metadata: Any
) -> DataFrame:
    """Like ``_store_run``, for a model that forecasts each row independently.

    Recomputing forecasts for the small holdout set is cheaper than passing every row through the metric aggregations.
    """
    with warehouse.draft(
        Layer.PREDICTIONS, name, forecasts.drop("previous_actual")
    ) as stored:
        holdout_metrics = (
            forecasts.where(F.col("dataset") != TRAIN)
            .agg(*holdout_metric_aggs())
            .first()
        )
        warehouse.write_document(
            Layer.METRICS, f"{name}_run", {**metadata, **holdout_metrics.asDict()}
        )
    return stored
