"""Demand classification by average demand interval (ADI) and squared coefficient of variation (CV²)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import TOLERANCE, row_count, total
from sparecast.functions.dates import month_label
from sparecast.operators.demand import filter_dated_rows
from sparecast.operators.frames import alias_columns
from sparecast.operators.ordering import top_per_group
from sparecast.operators.profiling import with_share

# Cutoffs from Syntetos, Boylan and Croston (2005). A value equal to a cutoff counts as high.
ADI_CUTOFF = 1.32
CV2_CUTOFF = 0.49
DAYS_PER_MONTH = 30

SMOOTH = "Smooth"
INTERMITTENT = "Intermittent"
ERRATIC = "Erratic"
LUMPY = "Lumpy"
DEMAND_TYPES = (SMOOTH, INTERMITTENT, ERRATIC, LUMPY)
UNKNOWN = "Unknown"


def demand_type(adi: Column, cv2: Column) -> Column:
    """Classify demand as intermittent (high ADI), erratic (high CV²), lumpy (both) or smooth (neither)."""
    is_high_adi = adi > ADI_CUTOFF - TOLERANCE
    is_high_cv2 = cv2 > CV2_CUTOFF - TOLERANCE
    return (
        F.when(is_high_adi & is_high_cv2, LUMPY)
        .when(is_high_adi, INTERMITTENT)
        .when(is_high_cv2, ERRATIC)
        .otherwise(SMOOTH)
    )


def classify(
    detail: DataFrame, key: str = "pn", demand: str = "eu_inquiries"
) -> DataFrame:
    """Return the ADI, CV² and demand class per part. Each raw row is one period, with no monthly rollup.

    The intervals between a part's demand dates sum to the span from first to last, so their mean
    needs no sort. This allows a single aggregation with fixed-size state, which is robust to skew
    and supports streaming. With fewer than two demand periods, ADI falls back to the row count.
    """
    demand_date = F.when(F.col(demand) > 0, F.col("part_date"))
    moments = (
        filter_dated_rows(detail, key)
        .groupBy(key)
        .agg(
            F.avg(demand).alias("mean_demand"),
            F.stddev_pop(demand).alias("std_demand"),
            F.count(demand_date).alias("periods_with_demand"),
            row_count().alias("total_periods"),
            F.datediff(F.max(demand_date), F.min(demand_date)).alias("demand_span"),
        )
    )
    return _classify_from_moments(moments, key)


def monthly_moment_aggs(demand: str = "eu_inquiries") -> dict[str, Column]:
    """Return the part-month aggregates that let ``classify_months`` avoid rescanning the raw rows."""
    value = F.col(demand).cast("double")
    return {
        "_rows": row_count(),
        "_demands": F.count_if(value > 0),
        "_values": F.count(value),
        "_sum": F.sum(value),
        "_squares": F.sum(value * value),
    }


def classify_months(monthly: DataFrame) -> DataFrame:
    """Compute the same result as ``classify`` from a monthly table with the ``monthly_moment_aggs`` columns."""
    return _classify_from_moments(
        monthly.groupBy("pn").agg(*alias_columns(_part_moments(lambda agg: agg))), "pn"
    )


def with_demand_classification(monthly: DataFrame) -> DataFrame:
    """Add the ``classify_months`` columns using a window to avoid a join. Undated rows are classified separately."""
    part_window = Window.partitionBy("pn", F.col("part_date").isNull())
    return _classify_from_moments(
        monthly.withColumns(_part_moments(lambda agg: agg.over(part_window))),
        *monthly.columns,
    )


def with_demand_type(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Add each row's demand class; parts without demand data get ``Unknown``."""
    return df.join(classes.select("pn", "demand_type"), "pn", "left").fillna(
        {"demand_type": UNKNOWN}
    )


def format_part_metrics(classes: DataFrame, key: str = "pn") -> DataFrame:
    """Round the part metrics for display and sort them by class and ADI."""
    decimals = {"adi": 4, "cv2": 4, "mean_demand": 2, "std_demand": 2}
    rounded = {name: F.bround(name, scale) for name, scale in decimals.items()}
    return classes.withColumns(rounded).orderBy("demand_type", "adi", key)


def summarise_parts(classes: DataFrame) -> DataFrame:
    """Return part counts and summary statistics per class, weighting each part equally."""
    stat_aggs = [
        agg
        for name in ("adi", "cv2", "mean_demand")
        for agg in _min_max_mean_aggs(name)
    ]
    summary = classes.groupBy("demand_type").agg(
        row_count().alias("n_parts"), *stat_aggs
    )
    summary_with_share = with_share(summary, "n_parts", "part_share")
    return summary_with_share.select(
        "demand_type", "n_parts", "part_share", *summary.columns[2:]
    )


def summarise_part_months(prepared: DataFrame) -> DataFrame:
    """Return inquiry volume and summary statistics per class, weighting each part-month equally."""
    return prepared.groupBy("demand_type").agg(
        row_count().alias("n_rows"),
        F.count_distinct("pn").alias("n_parts"),
        F.count_distinct("part_date").alias("n_months"),
        F.sum("eu_inquiries").alias("total_inquiries"),
        F.avg("eu_inquiries").alias("avg_inquiries"),
        F.max("eu_inquiries").alias("max_inquiries"),
        *_min_max_mean_aggs("adi"),
        *_min_max_mean_aggs("cv2"),
    )


def top_parts_per_class(classes: DataFrame, size: int) -> DataFrame:
    """Return the parts with the highest mean demand in each class, with their ``part_rank``."""
    valid_parts = classes.where(F.col("mean_demand").isNotNull())
    top_parts = top_per_group(
        valid_parts, ["demand_type"], [F.desc("mean_demand"), "pn"], size, "part_rank"
    )
    return top_parts.select(
        "demand_type", "part_rank", "pn", "mean_demand", "adi", "cv2"
    )


def get_top_part_series(detail: DataFrame, size: int) -> DataFrame:
    """Return the full monthly inquiry series for the top parts in each class."""
    return _join_top_part_series(detail, top_parts_per_class(classify(detail), size))


def first_rows_per_class(detail: DataFrame, size: int) -> DataFrame:
    """Return each class's first ``size`` part-months by part and month. Only its first ``size`` parts need joining."""
    first_parts = top_per_group(
        classify(detail), ["demand_type"], ["pn"], size, "part_no"
    ).select("demand_type", "pn")
    monthly = _join_top_part_series(detail, first_parts).withColumn(
        "entry_month", month_label("part_date")
    )
    examples = top_per_group(
        monthly, ["demand_type"], ["pn", "part_date"], size, "example_no"
    )
    return examples.select(
        "demand_type", "example_no", "pn", "entry_month", "eu_inquiries"
    )


def _join_top_part_series(detail: DataFrame, top_parts: DataFrame) -> DataFrame:
    """Sum monthly inquiries for ``top_parts``, which is broadcast as it has a few rows for each of four classes."""
    joined = filter_dated_rows(detail).join(F.broadcast(top_parts), "pn")
    return joined.groupBy(*top_parts.columns, "part_date").agg(
        total("eu_inquiries").alias("eu_inquiries")
    )


def _min_max_mean_aggs(name: str) -> list[Column]:
    return [
        F.min(name).alias(f"{name}_min"),
        F.max(name).alias(f"{name}_max"),
        F.avg(name).alias(f"{name}_mean"),
    ]


def _part_moments(by_part: Callable[[Column], Column]) -> dict[str, Column]:
    n_values, value_sum, sum_squares = (
        by_part(F.sum(name)).cast("double") for name in ("_values", "_sum", "_squares")
    )
    demand_date = F.when(F.col("_demands") > 0, F.col("part_date"))
    return {
        "mean_demand": F.try_divide(value_sum, n_values),
        "std_demand": F.try_divide(
            F.sqrt(F.abs(n_values * sum_squares - value_sum * value_sum)), n_values
        ),
        "periods_with_demand": by_part(F.sum("_demands")),
        "total_periods": by_part(F.sum("_rows")),
        "demand_span": F.datediff(
            by_part(F.max(demand_date)), by_part(F.min(demand_date))
        ),
    }


def _classify_from_moments(moments: DataFrame, *passthrough_cols: str) -> DataFrame:
    n_intervals = F.col("periods_with_demand") - 1
    mean = F.col("mean_demand")
    adi = F.when(
        n_intervals > 0, F.col("demand_span") / n_intervals / DAYS_PER_MONTH
    ).otherwise(F.col("total_periods"))
    cv2 = F.when(mean > 0, (F.col("std_demand") / mean) ** 2).otherwise(0.0)
    return moments.select(
        *passthrough_cols,
        adi.alias("adi"),
        cv2.alias("cv2"),
        demand_type(adi, cv2).alias("demand_type"),
        "mean_demand",
        "std_demand",
        "periods_with_demand",
        "total_periods",
    )
