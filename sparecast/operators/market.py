"""Market tightness: monthly buyer demand for a part relative to its sellers and stock."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import flag, percent, row_count, total
from sparecast.operators.demand import PART_MONTH
from sparecast.operators.frames import unpivot_measures, alias_columns
from sparecast.operators.ordering import top_rows
from sparecast.operators.profiling import value_counts, with_share
from sparecast.operators.quantiles import exact_quantiles

# The monthly counts that tightness is computed from.
MARKET_COUNTS = ["eu_companies", "neu_companies", "total_sources", "total_quantity"]

# Buyer groups: end users, non-end users, and both combined.
BUYERS = ("eu", "neu", "combined")

# A squeeze is demand above the market-wide high quantile with a seller count at or below the low quantile.
HIGH_DEMAND_QUANTILE = 0.75
LOW_SUPPLY_QUANTILE = 0.25

# Avoids division by zero in relative tightness for a part that has had no demand yet.
HISTORY_FLOOR = 0.001

# Categories in ascending order, and the inclusive lower bound of each category after the first.
TIGHTNESS_CATEGORIES = [
    "Loose (Buyers Abundant)",
    "Moderate (Balanced)",
    "Tight (Scarce Supply)",
    "Very Tight (Critical)",
]
CATEGORY_LIMITS = (1.0, 3.0, 5.0)

MARKET_MEASURES = [
    *(
        f"{measure}_{buyer_group}"
        for measure in (
            "market_tightness",
            "stock_adjusted_tightness",
            "avg_tightness_by_part",
            "relative_market_tightness",
            "is_market_squeeze",
        )
        for buyer_group in BUYERS
    ),
    "eu_demand_ratio",
    "qty_per_source",
]
MARKET_COLUMNS = [*PART_MONTH, *MARKET_COUNTS, *MARKET_MEASURES, "tightness_category"]

# Demand thresholds keyed by buyer group, plus the supply threshold under "sources".
Thresholds = Mapping[str, float | None]


def companies(buyer_group: str) -> Column:
    """Return the number of requesting companies in a buyer group."""
    if buyer_group == "combined":
        return F.col("eu_companies") + F.col("neu_companies")
    return F.col(f"{buyer_group}_companies")


def tightness(buyer_group: str) -> Column:
    """Return requesting companies per seller, adding one to the denominator to handle markets with no sellers."""
    return companies(buyer_group) / (F.col("total_sources") + 1)


def tightness_category(score: Column) -> Column:
    """Map a tightness score to its category, or null if the score is null."""
    category_index = sum((score >= limit).cast("int") for limit in CATEGORY_LIMITS)
    return F.get(F.lit(TIGHTNESS_CATEGORIES), category_index)


def with_tightness_measures(monthly: DataFrame) -> DataFrame:
    """Add the tightness measures that depend only on the current month's counts."""
    stock = F.col("total_quantity")
    return monthly.withColumns(
        {
            **{
                f"market_tightness_{buyer_group}": tightness(buyer_group)
                for buyer_group in BUYERS
            },
            **{
                f"stock_adjusted_tightness_{buyer_group}": companies(buyer_group)
                / (stock + 1)
                for buyer_group in BUYERS
            },
            "eu_demand_ratio": companies("eu") / (companies("combined") + 1),
            "qty_per_source": stock / (F.col("total_sources") + 1),
            "tightness_category": tightness_category(tightness("combined")),
        }
    )


def with_historical_tightness(monthly: DataFrame) -> DataFrame:
    """Add each part's running mean tightness, including the current month, and the month's ratio to it.

    This shuffles, so apply it before ``with_tightness_measures``, while the rows are still narrow.
    """
    running_window = (
        Window.partitionBy("pn")
        .orderBy("part_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    averages, ratios = {}, {}
    for buyer_group in BUYERS:
        score = tightness(buyer_group)
        avg_col = f"avg_tightness_by_part_{buyer_group}"
        averages[avg_col] = F.avg(score).over(running_window)
        ratios[f"relative_market_tightness_{buyer_group}"] = score / (
            F.col(avg_col) + HISTORY_FLOOR
        )
    return monthly.withColumns(averages).withColumns(ratios)


def compute_squeeze_thresholds(monthly: DataFrame) -> Thresholds:
    """Compute the four exact market-wide quantiles that define a squeeze. All are None for empty input."""
    measures = {
        **{buyer_group: companies(buyer_group) for buyer_group in BUYERS},
        "sources": F.col("total_sources"),
    }
    values = unpivot_measures(monthly.select(*alias_columns(measures)), list(measures))
    probabilities = {"low": LOW_SUPPLY_QUANTILE, "high": HIGH_DEMAND_QUANTILE}
    quantiles = exact_quantiles(values, ["measure"], "value", probabilities).collect()
    thresholds = {
        row.measure: row.low if row.measure == "sources" else row.high
        for row in quantiles
    }
    return {measure: thresholds.get(measure) for measure in measures}


def with_squeeze_flags(monthly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Flag months with high demand and few sellers, per buyer group."""
    is_low_supply = F.col("total_sources") <= _threshold(thresholds, "sources")
    return monthly.withColumns(
        {
            f"is_market_squeeze_{group}": flag(
                is_low_supply & (companies(group) > _threshold(thresholds, group))
            )
            for group in BUYERS
        }
    )


def build_market_table(monthly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Compute all tightness measures for every part-month."""
    return with_squeeze_flags(
        with_tightness_measures(with_historical_tightness(monthly)), thresholds
    ).select(*MARKET_COLUMNS)


def compute_category_distribution(market: DataFrame) -> DataFrame:
    """Return the count and percentage of part-months in each tightness category."""
    distribution = with_share(
        value_counts(market, ["tightness_category"]), "n_rows", "pct", scale=100
    )
    order = F.array_position(
        F.lit(TIGHTNESS_CATEGORIES), F.col("tightness_category")
    ).cast("int")
    return distribution.select(
        "tightness_category", order.alias("category_order"), "n_rows", "pct"
    )


def top_parts_by_tightness(market: DataFrame, limit: int) -> DataFrame:
    """Return the top parts by mean tightness, compared at nine decimals so floating-point noise does not break ties."""
    parts = market.groupBy("pn").agg(
        F.avg("market_tightness_combined").alias("avg_tightness"),
        F.avg("eu_demand_ratio").alias("avg_eu_demand_ratio"),
        F.avg("total_sources").alias("avg_sources"),
        F.sum("eu_companies").alias("eu_companies"),
        F.sum("neu_companies").alias("neu_companies"),
        row_count().alias("n_months"),
    )
    return top_rows(
        parts, [F.round("avg_tightness", 9).desc(), "pn"], limit, "part_rank"
    )


def summarise_squeezes(market: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Summarise the frequency of squeezes and very tight markets per buyer group."""

    def build_summary_struct(buyer_group: str) -> Column:
        is_squeeze = F.col(f"is_market_squeeze_{buyer_group}") == 1
        score = F.col(f"market_tightness_{buyer_group}")
        return F.struct(
            F.lit(buyer_group).alias("buyers"),
            total(companies(buyer_group)).alias("companies"),
            _threshold(thresholds, buyer_group).alias("company_threshold"),
            _threshold(thresholds, "sources").alias("source_threshold"),
            F.count_if(is_squeeze).alias("squeeze_rows"),
            F.count_distinct(F.when(is_squeeze, F.col("pn"))).alias("squeeze_parts"),
            percent(F.count_if(is_squeeze), row_count()).alias("squeeze_pct"),
            F.count_if(score > CATEGORY_LIMITS[-1]).alias("very_tight_rows"),
            F.avg(score).alias("avg_tightness"),
            F.avg(f"stock_adjusted_tightness_{buyer_group}").alias(
                "avg_stock_tightness"
            ),
            (total("neu_companies") / (total("eu_companies") + 1)).alias("neu_per_eu"),
        )

    return market.agg(
        F.array(*map(build_summary_struct, BUYERS)).alias("figures")
    ).select(F.inline("figures"))


def _threshold(thresholds: Thresholds, measure: str) -> Column:
    return F.lit(thresholds[measure]).cast("double")
