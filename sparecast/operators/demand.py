"""Monthly demand series per part.

The raw export may contain any number of rows per part. These operators aggregate by month first,
which Spark does map-side before the shuffle. Each part then has at most one row per calendar month,
which prevents skew in windows and joins keyed by part.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import percent, row_count, total
from sparecast.functions.dates import month_index, month_label
from sparecast.operators.frames import (
    alias_columns,
    numeric_columns,
    with_summary_columns,
    with_prefix,
)
from sparecast.operators.profiling import describe_text, value_counts
from sparecast.session import shuffle_partitions

PART_MONTH = ["pn", "part_date"]

# Intervals within a month are exploded in chunks of this many rows to distribute the work across tasks.
GAPS_PER_CHUNK = 10_000


def filter_dated_rows(detail: DataFrame, key: str = "pn") -> DataFrame:
    """Keep rows with a non-null part number and month, as required to build a series."""
    return detail.where(F.col(key).isNotNull() & F.col("part_date").isNotNull())


def demand_parts(detail: DataFrame) -> DataFrame:
    """Return the distinct part numbers that have a demand series."""
    return filter_dated_rows(detail).select("pn").distinct()


def distinct_part_months(detail: DataFrame) -> DataFrame:
    """Return the distinct combinations of part and month."""
    return filter_dated_rows(detail).select(*PART_MONTH).distinct()


def monthly_totals(
    detail: DataFrame, counts: Sequence[str] | None = None, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the ``counts`` columns (all numeric columns by default) per part and month.

    Duplicate rows are summed and nulls count as 0. ``also`` specifies additional aggregate expressions.
    """
    sums = [total(name).alias(name) for name in counts or numeric_columns(detail)]
    return filter_dated_rows(detail).groupBy(*PART_MONTH).agg(*sums, *also)


def prepare_monthly(monthly: DataFrame, classes: DataFrame) -> DataFrame:
    """Add calendar fields and each part's demand class to the monthly table."""
    classified = monthly.join(
        classes.select("pn", "demand_type", "adi", "cv2"), "pn", "left"
    )
    return with_calendar(classified, numeric_columns(monthly))


def with_calendar(classified: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Add calendar fields to classified monthly rows and select the prepared table's columns."""
    return classified.select(
        "pn",
        F.year("part_date").alias("year"),
        F.month("part_date").alias("month"),
        "part_date",
        *counts,
        month_label("part_date").alias("entry_month"),
        "demand_type",
        "adi",
        "cv2",
    )


def compute_period_change(
    monthly: DataFrame, cutoff_date: dt.date, counts: Sequence[str]
) -> DataFrame:
    """Return the totals before and since ``cutoff_date``, and the percent change, per part and count column."""
    is_since_cutoff = F.col("part_date") >= cutoff_date
    aggs = {}
    for count_col in counts:
        before, since = (
            total(F.when(in_period, F.col(count_col)))
            for in_period in (~is_since_cutoff, is_since_cutoff)
        )
        metrics = {
            "before": before,
            "since": since,
            "change_pct": percent(since - before, before),
        }
        aggs |= {f"{count_col}_{name}": metric for name, metric in metrics.items()}
    return monthly.groupBy("pn").agg(*alias_columns(aggs))


def fill_missing_months(monthly: DataFrame) -> DataFrame:
    """Zero-fill missing months between each part's first and last month, flagging new rows with ``is_filled``.

    Each row is exploded into the months up to the part's next row, which avoids a calendar join.
    """
    index = month_index("part_date")
    next_index = F.lead(index).over(Window.partitionBy("pn").orderBy("part_date"))
    is_filled = F.col("step") > 0
    return (
        monthly.withColumn("missing", F.coalesce(next_index - index - 1, F.lit(0)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "missing")))
        .select(
            "pn",
            F.add_months("part_date", "step").alias("part_date"),
            *(
                F.when(is_filled, 0).otherwise(F.col(name)).alias(name)
                for name in numeric_columns(monthly)
            ),
            is_filled.alias("is_filled"),
        )
    )


def compute_series_coverage(part_months: DataFrame) -> DataFrame:
    """Return each part's date range and missing month count, plus the overall range, from ``distinct_part_months``."""
    first_date = F.min("part_date")
    last_date = F.max("part_date")
    period_aggs = [
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.datediff(last_date, first_date).alias("span_days"),
        row_count().alias("n_months"),
    ]
    n_missing = month_index(last_date) - month_index(first_date) + 1 - row_count()
    overall = part_months.select("part_date").distinct().agg(*period_aggs)
    by_part = part_months.groupBy("pn").agg(
        *period_aggs, n_missing.alias("missing_months")
    )
    return with_summary_columns(by_part, with_prefix(overall, "all_", keys=()))


def compute_demand_intervals(
    detail: DataFrame, demand_col: str = "eu_inquiries"
) -> DataFrame:
    """Return the numbered intervals between each part's consecutive rows with positive demand.

    Rows within a month are interchangeable, so only their count is shuffled. Each month yields one interval from
    the previous demand month and a zero-length interval per additional row, numbered by a running count.
    """
    monthly_counts = value_counts(
        filter_dated_rows(detail).where(F.col(demand_col) > 0), PART_MONTH
    )
    part_window = Window.partitionBy("pn").orderBy("part_date")
    running_count = F.sum("n_rows").over(
        part_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    gap_ranges = monthly_counts.select(
        *PART_MONTH,
        F.lag("part_date").over(part_window).alias("previous_date"),
        (running_count - F.col("n_rows")).alias("first_gap"),
        (running_count - 1).alias("last_gap"),
    )
    chunks = gap_ranges.withColumn(
        "chunk", F.explode(F.sequence("first_gap", "last_gap", F.lit(GAPS_PER_CHUNK)))
    )
    chunk_end = F.least(F.col("chunk") + (GAPS_PER_CHUNK - 1), "last_gap")
    is_first_in_month = F.col("gap_no") == F.col("first_gap")
    from_date = F.when(is_first_in_month, F.col("previous_date")).otherwise(
        F.col("part_date")
    )
    return (
        chunks.repartition(shuffle_partitions(detail.sparkSession), "pn", "chunk")
        .withColumn("gap_no", F.explode(F.sequence("chunk", chunk_end)))
        .where(F.col("gap_no") > 0)
        .select(
            "pn",
            "gap_no",
            from_date.alias("from_date"),
            F.col("part_date").alias("to_date"),
            F.datediff("part_date", from_date).alias("gap_days"),
        )
    )


def find_attribute_conflicts(detail: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The parts that have several values for a text attribute, each with its most frequent one."""
    profile = describe_text(
        detail.where(F.col("pn").isNotNull()), attributes, keys=["pn"]
    )
    return profile.where(F.col("n_distinct") > 1).select(
        "pn",
        F.col("column_name").alias("attribute"),
        F.col("n_distinct").alias("n_values"),
        F.col("n_filled").alias("n_rows"),
        F.col("top_value").alias("usual_value"),
        F.col("top_rows").alias("usual_rows"),
    )
