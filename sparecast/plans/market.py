"""Jobs that build and analyse the market table of supply and demand pressure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.operators import market, profiling, sketches
from sparecast.operators.demand import PART_MONTH, filter_dated_rows, monthly_totals
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import read_table
from sparecast.sources.warehouse import Layer, Warehouse

COMBINED_TIGHTNESS_COLUMNS = [
    "market_tightness_combined",
    "stock_adjusted_tightness_combined",
]


def store_market_table(warehouse: Warehouse, monthly: DataFrame) -> DataFrame:
    """Build and write the market table from a stored monthly table, and report the squeeze thresholds."""
    name = "market_tightness"
    thresholds = market.compute_squeeze_thresholds(monthly)
    with warehouse.draft(
        Layer.PROCESSED, name, market.build_market_table(monthly, thresholds)
    ) as stored:
        warehouse.report(
            name,
            **{f"{measure}_threshold": value for measure, value in thresholds.items()},
        )
    return stored


def read_market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buyer, seller and stock totals per part and month."""
    return monthly_totals(
        read_table(spark, data_dir, "demand_detail"), market.MARKET_COUNTS
    )


def read_flagged_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full market table. The counts are materialized because the thresholds require a separate pass."""
    monthly = materialize(read_market_counts(spark, data_dir))
    return market.build_market_table(
        monthly, market.compute_squeeze_thresholds(monthly)
    )


def market_tightness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each part-month's market tightness relative to the part's history and the overall market."""
    return store_market_table(
        Warehouse(spark, output_dir), materialize(read_market_counts(spark, data_dir))
    )


def tightness_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of part-months across the four tightness categories."""
    return market.compute_category_distribution(_read_market_pressure(spark, data_dir))


def tightest_parts(spark: SparkSession, data_dir: str, size: int = 15) -> DataFrame:
    """Rank the top parts by average market tightness."""
    return market.top_parts_by_tightness(_read_market_pressure(spark, data_dir), size)


def squeeze_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of supply squeezes and very tight markets for end users, other buyers and both combined."""
    monthly = materialize(read_market_counts(spark, data_dir))
    thresholds = market.compute_squeeze_thresholds(monthly)
    return market.summarise_squeezes(
        market.with_squeeze_flags(market.with_tightness_measures(monthly), thresholds),
        thresholds,
    )


def market_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for every numeric measure in the market table."""
    measures = read_flagged_market(spark, data_dir).select(
        *market.MARKET_COUNTS, *market.MARKET_MEASURES
    )
    return profiling.describe_numeric(materialize(measures))


def market_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between buyers, sellers, stock and tightness across all part-months."""
    return profiling.compute_correlations(
        _read_market_pressure(spark, data_dir),
        [*market.MARKET_COUNTS, *COMBINED_TIGHTNESS_COLUMNS],
    )


def market_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute histograms of the five main market measures."""
    measures = [
        *COMBINED_TIGHTNESS_COLUMNS,
        "relative_market_tightness_combined",
        "eu_demand_ratio",
        "qty_per_source",
    ]
    scored = market.with_tightness_measures(
        market.with_historical_tightness(read_market_counts(spark, data_dir))
    )
    return profiling.compute_histograms(
        materialize(scored.select(*measures)), measures, bins
    )


def market_sample(
    spark: SparkSession, data_dir: str, size: int = 2000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible uniform sample of part-months for plotting buyers against sellers."""
    dated_rows = filter_dated_rows(read_table(spark, data_dir, "demand_detail"))
    sampled = sketches.sample_groups(dated_rows, PART_MONTH, monthly_totals, size, seed)
    return market.with_tightness_measures(sampled).select(
        *PART_MONTH,
        market.companies("combined").alias("companies"),
        "total_sources",
        "market_tightness_combined",
    )


def approx_market_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the squeeze thresholds and tightness quantiles in a single pass."""
    tightness = _read_market_pressure(spark, data_dir).withColumn(
        "companies", market.companies("combined")
    )
    measures = [
        "eu_companies",
        "neu_companies",
        "companies",
        "total_sources",
        *COMBINED_TIGHTNESS_COLUMNS,
    ]
    return sketches.estimate_quantiles(tightness, measures, percents=(25, 50, 75, 95))


def _read_market_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.with_tightness_measures(read_market_counts(spark, data_dir))
