"""Resumable end-to-end pipeline from the raw tables and supplied predictions to the final results."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.operators.ensembles import inverse_error_weighting
from sparecast.plans.catalog import store_best_codes
from sparecast.plans.demand import (
    default_bucket_count,
    store_classes,
    store_monthly_table,
)
from sparecast.plans.enrichment import store_enriched_table
from sparecast.plans.ensembles import (
    store_blends,
    store_final_results,
    store_scored_market,
)
from sparecast.plans.evaluation import store_model_summary
from sparecast.plans.fleet import store_family_features
from sparecast.plans.forecasting import (
    MODEL_INPUT_TABLES,
    PREDICTIONS,
    store_trained_predictions,
)
from sparecast.plans.market import store_market_table
from sparecast.sources.tables import input_fingerprint, read_table
from sparecast.sources.warehouse import Layer, Warehouse

log = logging.getLogger(__name__)

# Downstream stages filter scored rows on ``dataset``, selecting either rows with a prediction or a single split.
SORT_COLUMNS = {"scored_market": ["dataset"]}


def end_to_end_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_models: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Run all ten stages, and return the row and distinct part counts of each stage's output table.

    Each stage reads the stored output of its upstream stages. A rerun with the same ``output_dir``
    skips stages already completed for the same input files. With ``train_models``, an eleventh stage
    generates the predictions, so they need not be supplied. Tables are bucketed by part and partitioned
    by year, so downstream stages and jobs can join on part without a shuffle. ``buckets`` defaults to
    the session's shuffle partition count; 0 writes plain, unbucketed files.
    """
    # Schemas are validated on read, so an invalid input fails before anything is written.
    detail, assignments, family_map, register = (
        read_table(spark, data_dir, name) for name in MODEL_INPUT_TABLES
    )
    predictions = None if train_models else read_table(spark, data_dir, PREDICTIONS)
    input_tables = (
        MODEL_INPUT_TABLES if train_models else (*MODEL_INPUT_TABLES, PREDICTIONS)
    )
    buckets = default_bucket_count(detail) if buckets is None else buckets
    warehouse = Warehouse(
        spark,
        output_dir,
        input_fingerprint(spark, data_dir, *input_tables),
        buckets,
        SORT_COLUMNS,
    )
    stage_counts = {}

    def run_stage(
        layer: Layer, name: str, store_fn: Callable[..., DataFrame], *inputs: object
    ) -> DataFrame:
        if warehouse.is_finished(layer, name):
            log.info("%s is already finished", name)
            table = warehouse.read(layer, name)
        else:
            table = store_fn(warehouse, *inputs)
        stage_counts[name] = _compute_stage_counts(name, table)
        return table

    families = run_stage(
        Layer.PROCESSED, "fleet_family_features", store_family_features, register
    )
    classes = run_stage(Layer.PROCESSED, "demand_classification", store_classes, detail)
    monthly = run_stage(
        Layer.PROCESSED, "demand_preparation", store_monthly_table, detail, classes
    )
    # Collect the counts once and reuse them in both the result and the enrichment row count check.
    monthly_counts = stage_counts["demand_preparation"].first()
    stage_counts["demand_preparation"] = spark.sql(
        "VALUES (?, ?, ?) AS sizes(stage, n_rows, n_parts)", list(monthly_counts)
    )
    codes = run_stage(
        Layer.PROCESSED, "catalog_best_code", store_best_codes, assignments
    )
    enriched = run_stage(
        Layer.PROCESSED,
        "fleet_enrichment",
        store_enriched_table,
        monthly,
        codes,
        family_map,
        families,
        monthly_counts.n_rows,
    )
    if train_models:
        predictions = run_stage(
            Layer.PREDICTIONS, PREDICTIONS, store_trained_predictions, enriched
        )
    market = run_stage(Layer.PROCESSED, "market_tightness", store_market_table, monthly)
    scored = run_stage(
        Layer.PROCESSED, "scored_market", store_scored_market, market, predictions
    )
    matched = scored.where(F.col("dataset").isNotNull())
    weighting = inverse_error_weighting(matched)
    blends = run_stage(
        Layer.PREDICTIONS, "ensemble_predictions", store_blends, matched, weighting
    )
    run_stage(Layer.METRICS, "model_summary", store_model_summary, matched, weighting)
    run_stage(
        Layer.FINAL, "streamlined_results", store_final_results, market, classes, blends
    )
    return reduce(DataFrame.unionByName, stage_counts.values())


def _compute_stage_counts(stage: str, table: DataFrame) -> DataFrame:
    n_parts = (
        F.count_distinct("pn") if "pn" in table.columns else F.lit(None).cast("long")
    )
    return table.agg(
        F.lit(stage).alias("stage"),
        row_count().alias("n_rows"),
        n_parts.alias("n_parts"),
    )
