"""Quote aggregation by part and month. Quotes use the raw part number as entered, not the stripped one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count, total
from sparecast.functions.dates import parse_month
from sparecast.operators.classification import UNKNOWN
from sparecast.operators.frames import with_summary_columns
from sparecast.sources.append_table import rules_for_columns
from sparecast.sources.schemas import QUOTE_QUANTITIES, QUOTE_STOCKS

QUOTE_KEY = ["pn", "quote_month"]

# Aggregations per part and month: sum the counts and quantities, take the maximum of the stock levels.
QUOTE_AGG_EXPRS = rules_for_columns(
    "coalesce(sum({}), 0)", ["n_quotes", *QUOTE_QUANTITIES]
) | rules_for_columns("max({})", QUOTE_STOCKS)


def get_tracked_part_numbers(detail: DataFrame) -> DataFrame:
    """Return each raw part number with dated demand as ``pn``, with its date range and minimum stripped number."""
    return (
        detail.groupBy("provided_pn")
        .agg(
            F.min("pn").alias("stripped_pn"),
            F.min("part_date").alias("first_month"),
            F.max("part_date").alias("last_month"),
        )
        .dropna(subset=["provided_pn", "first_month"])
        .withColumnRenamed("provided_pn", "pn")
    )


def find_invalid_month_quotes(quotes: DataFrame) -> DataFrame:
    """Return the quotes whose month is missing or not in ``yyyy-MM`` format."""
    return quotes.where(parse_month(F.col("month_text")).isNull())


def aggregate_monthly_quotes(totals: DataFrame) -> DataFrame:
    """Aggregate quotes to one row per part and month."""
    return totals.groupBy(*QUOTE_KEY).agg(
        *(F.expr(expr).alias(name) for name, expr in QUOTE_AGG_EXPRS.items())
    )


def tracked_quote_totals(quotes: DataFrame, tracked_parts: DataFrame) -> DataFrame:
    """Compute monthly totals for tracked part numbers; ``in_period`` flags months within the demand date range.

    Quotes are aggregated before the join, so a heavily quoted part contributes only one row per month.
    """
    dated_quotes = quotes.withColumns(
        {"quote_month": parse_month(F.col("month_text")), "n_quotes": F.lit(1)}
    )
    period = tracked_parts.agg(
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )
    totals = with_summary_columns(
        aggregate_monthly_quotes(dated_quotes).join(tracked_parts, "pn", "left_semi"),
        period,
    )
    in_period = F.col("quote_month").between(F.col("first_month"), F.col("last_month"))
    return totals.withColumn("in_period", in_period).drop(*period.columns)


def filter_count_aggs() -> list[Column]:
    """Build aggregates over ``tracked_quote_totals`` that count the quotes passing each filter."""
    return [
        total("n_quotes").alias("rows_after_part_filter"),
        total(F.when(F.col("in_period"), F.col("n_quotes"))).alias(
            "rows_after_date_filter"
        ),
    ]


def filter_to_demand_period(totals: DataFrame) -> DataFrame:
    """Filter the output of ``tracked_quote_totals`` to months within the demand date range."""
    return totals.where("in_period").drop("in_period")


def compute_fill_rate_by_tightness(
    quote_totals: DataFrame, tracked_parts: DataFrame, market: DataFrame
) -> DataFrame:
    """Compute the fill rate (quantity quoted / quantity requested) by each part-month's market tightness category."""
    categories = market.select(
        F.col("pn").alias("stripped_pn"),
        F.col("part_date").alias("quote_month"),
        "tightness_category",
    )
    quantity_sums = [F.sum(name).alias(name) for name in QUOTE_QUANTITIES]
    # A part can have any number of raw part numbers, so aggregate them before joining to the market data.
    return (
        quote_totals.join(tracked_parts, "pn")
        .groupBy("stripped_pn", "quote_month")
        .agg(row_count().alias("n_rows"), *quantity_sums)
        .join(categories, ["stripped_pn", "quote_month"], "left")
        .groupBy(
            F.coalesce("tightness_category", F.lit(UNKNOWN)).alias("tightness_category")
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("stripped_pn").alias("n_parts"),
            *quantity_sums,
        )
        .withColumn("fill_rate", F.try_divide("qty_quoted", "qty_requested"))
    )
