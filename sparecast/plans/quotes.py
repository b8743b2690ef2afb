"""Jobs and analyses for market quotes and their source CSV feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from sparecast.operators import quote_feed, quotes
from sparecast.operators.market import with_tightness_measures
from sparecast.plans.market import read_market_counts
from sparecast.session import run_in_parallel
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import read_table
from sparecast.sources.warehouse import Layer, Warehouse


def read_tracked_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked part number spellings, materialized because their date range is read first."""
    return materialize(
        quotes.get_tracked_part_numbers(read_table(spark, data_dir, "demand_detail"))
    )


def monthly_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the quotes per tracked part and month, within the period that the demand data covers.

    Quotes with an unparseable month are quarantined.
    """
    name = "monthly_quotes"
    warehouse = Warehouse(spark, output_dir)
    observation = Observation()
    raw = read_table(spark, data_dir, "market_quotes")
    quarantine = partial(
        warehouse.write,
        Layer.QUARANTINE,
        "quotes_without_month",
        quotes.find_invalid_month_quotes(raw),
    )
    tracked, _ = run_in_parallel(
        spark, [partial(read_tracked_spellings, spark, data_dir), quarantine]
    )
    totals = quotes.tracked_quote_totals(raw, tracked).observe(
        observation, *quotes.filter_count_aggs()
    )
    with warehouse.draft(
        Layer.PROCESSED, name, quotes.filter_to_demand_period(totals).drop("n_quotes")
    ) as stored:
        warehouse.report(name, **observation.get)
    return stored


def quote_fill_by_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate (share of requested quantity that is quoted) by market tightness."""
    raw = read_table(spark, data_dir, "market_quotes")
    tracked = read_tracked_spellings(spark, data_dir)
    totals = quotes.filter_to_demand_period(quotes.tracked_quote_totals(raw, tracked))
    return quotes.compute_fill_rate_by_tightness(
        totals, tracked, with_tightness_measures(read_market_counts(spark, data_dir))
    )


def quote_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the quote feed into a typed table and quarantine rejected lines."""
    warehouse = Warehouse(spark, output_dir)
    parsed = _read_parsed_feed(spark, data_dir)
    _quarantine_rejected_lines(warehouse, parsed)
    return warehouse.write(
        Layer.PROCESSED, "feed_quotes", quote_feed.filter_accepted_quotes(parsed)
    )


def quote_csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return each rejected feed line with its location and reason, so the sender can fix it."""
    return _quarantine_rejected_lines(
        Warehouse(spark, output_dir), _read_parsed_feed(spark, data_dir)
    )


def _read_parsed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_feed.parse_feed(read_table(spark, data_dir, "quote_csv_lines"))


def _quarantine_rejected_lines(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    return warehouse.write(
        Layer.QUARANTINE, "feed_lines", quote_feed.filter_rejected_lines(parsed)
    )
