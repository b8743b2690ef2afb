"""Streaming jobs. Each returns its output table once it has processed all available input.

Late data must never be dropped, so there are no watermarks. Aggregates keyed by part or by month are kept
in Spark's state store. Keying by both would make that state as large as the data, so those aggregates use
the output table as their state. In both cases, a micro-batch writes only its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.operators import loads, quotes, report_counts
from sparecast.operators.accuracy import compute_monthly_metrics
from sparecast.operators.classification import classify
from sparecast.operators.demand import PART_MONTH
from sparecast.operators.reports import filter_rejected_reports
from sparecast.plans.quotes import read_tracked_spellings
from sparecast.sources.tables import stream_table
from sparecast.sources.warehouse import Layer, Warehouse
from sparecast.streaming.runner import (
    STREAM_FEED,
    StreamOptions,
    upsert_stream_aggregates,
    quarantine,
    run_stream,
)

DEFAULT_STREAM_OPTIONS = StreamOptions()


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally update monthly demand totals per part, including late-arriving rows."""
    name = "live_monthly_demand"
    warehouse = Warehouse(spark, output_dir)
    demand_stream = stream_table(
        spark, data_dir, "demand_detail", options.files_per_batch
    )
    schema = loads.aggregate_arrivals(demand_stream).schema
    table = warehouse.append_table(
        Layer.PROCESSED, name, schema, PART_MONTH, loads.ARRIVAL_AGG_EXPRS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(loads.aggregate_arrivals(batch_df), STREAM_FEED, batch_id)

    run_stream(demand_stream, warehouse, name, process_batch, options)
    return table.read()


def stream_demand_classes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Update each part's demand class from running aggregates, without rereading its history."""
    name = "live_demand_classes"
    warehouse = Warehouse(spark, output_dir)
    classes_stream = classify(
        stream_table(spark, data_dir, "demand_detail", options.files_per_batch)
    ).drop("std_demand")
    return upsert_stream_aggregates(
        classes_stream, ["pn"], warehouse, Layer.PROCESSED, name, options
    )


def stream_monthly_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Sum incoming quotes per tracked part and month, using a snapshot of the demand data taken at startup."""
    name = "live_monthly_quotes"
    warehouse = Warehouse(spark, output_dir)
    quotes_stream = stream_table(
        spark, data_dir, "market_quotes", options.files_per_batch
    )
    tracked_parts = read_tracked_spellings(spark, data_dir)

    def aggregate_quotes(df: DataFrame) -> DataFrame:
        return quotes.filter_to_demand_period(
            quotes.tracked_quote_totals(df, tracked_parts)
        )

    table = warehouse.append_table(
        Layer.PROCESSED,
        name,
        aggregate_quotes(quotes_stream).schema,
        quotes.QUOTE_KEY,
        quotes.QUOTE_AGG_EXPRS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine(
            warehouse, name, quotes.find_invalid_month_quotes(batch_df), batch_id
        )
        table.append(aggregate_quotes(batch_df), STREAM_FEED, batch_id)

    run_stream(quotes_stream, warehouse, name, process_batch, options)
    return table.read()


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Track the monthly error and interval coverage of both models and their average as predictions arrive."""
    name = "live_forecast_monitor"
    warehouse = Warehouse(spark, output_dir)
    metrics_stream = compute_monthly_metrics(
        stream_table(spark, data_dir, "model_predictions", options.files_per_batch)
    )
    return upsert_stream_aggregates(
        metrics_stream,
        ["month_index", "forecaster"],
        warehouse,
        Layer.METRICS,
        name,
        options,
    )


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain the latest market figures for each part, even when report files arrive out of order."""
    name = "live_report_figures"
    warehouse = Warehouse(spark, output_dir)
    reports_stream = stream_table(
        spark, data_dir, "market_reports", options.files_per_batch
    )
    schema = report_counts.LATEST_FIGURES_SCHEMA
    agg_exprs = report_counts.LATEST_FIGURES_AGG_EXPRS
    table = warehouse.append_table(Layer.PROCESSED, name, schema, ["pn"], agg_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine(warehouse, name, filter_rejected_reports(batch_df), batch_id)
        table.append(report_counts.get_latest_figures(batch_df), STREAM_FEED, batch_id)

    run_stream(reports_stream, warehouse, name, process_batch, options)
    return table.read()
