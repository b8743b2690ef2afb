"""Feature engineering for the models. The target, ``actual``, is the number of end users requesting a part in a month.

All windows are partitioned by part, so each holds at most one row per month and they share a
single shuffle and sort. No feature uses demand from the current or a later month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.functions.dates import month_index, month_start
from sparecast.operators.frames import with_summary_columns
from sparecast.operators.ordering import with_row_number
from sparecast.sources.schemas import TEST, TRAIN, VALIDATION

# Monthly count columns from which the features are derived.
SERIES_COUNTS = ["eu_companies", "neu_companies", "total_sources"]

# Rows per part in each of the Test and Validation splits.
HOLDOUT_ROWS = 3

# In calendar months.
LAGS = (1, 2, 3, 12)
ROLLING_MEAN_WINDOWS = (3, 12)
LAG_COLUMNS = [
    *(f"lag_{lag}" for lag in LAGS),
    *(f"mean_{span}" for span in ROLLING_MEAN_WINDOWS),
    "prev_tightness_eu",
]

# Demand is a count, so forecasts of a few hundredths are set to zero; as lower bounds they would exclude every zero.
ZERO_DEMAND_SQRT_THRESHOLD = 0.2

PART_ATTRIBUTES = ["demand_type", "fam_fleet_count", "fam_age_15_25_share"]


def series_window() -> WindowSpec:
    return Window.partitionBy("pn").orderBy("month_index")


def part_ids(detail_df: DataFrame) -> DataFrame:
    """Assign each distinct part number a dense, zero-based ``part_id`` in code point order."""
    return with_row_number(
        detail_df.select("pn").dropna().distinct(), ["pn"], "part_id"
    )


def assign_new_part_ids(parts_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Assign each unmapped part a ``part_id`` after the current maximum, ordered by ``first_loaded_at`` and ``pn``.

    Ordering by load time gives the same ids whether the mapping is extended incrementally or in a single batch.
    """
    next_id = mapping_df.agg(F.coalesce(F.max("part_id") + 1, F.lit(0))).first()[0]
    unmapped_df = parts_df.join(mapping_df, "pn", "left_anti")
    return with_row_number(
        unmapped_df, ["first_loaded_at", "pn"], "part_id", start=next_id
    ).select("pn", "part_id")


def build_demand_series(monthly_df: DataFrame) -> DataFrame:
    """Add ``month_index`` and the target column to the monthly table."""
    return monthly_df.withColumns(
        {"month_index": month_index("part_date"), "actual": F.col("eu_companies")}
    )


def latest_month(monthly_df: DataFrame) -> int:
    """Return the latest month index in the data, or 0 if there is no data."""
    return monthly_df.agg(F.max(month_index("part_date"))).first()[0] or 0


def with_split(series_df: DataFrame, holdout_rows: int = HOLDOUT_ROWS) -> DataFrame:
    """Add ``dataset``: a part's latest rows are Test, those before them Validation, the rest Train."""
    # Use the same ordering as the other windows so that the count is computed in the same pass.
    full_window = series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    later_rows = row_count().over(full_window) - F.row_number().over(series_window())
    dataset = (
        F.when(later_rows < holdout_rows, TEST)
        .when(later_rows < 2 * holdout_rows, VALIDATION)
        .otherwise(TRAIN)
    )
    return series_df.withColumn("dataset", dataset)


def with_lags(series_df: DataFrame) -> DataFrame:
    """Add the calendar month and ``LAG_COLUMNS``. Lags are in calendar months, so a missing month gives null."""

    def lookback_window(max_lag: int, min_lag: int) -> WindowSpec:
        return series_window().rangeBetween(-max_lag, -min_lag)

    tightness = F.col("eu_companies") / (F.col("total_sources") + 1)
    return series_df.withColumns(
        {
            "month": F.month("part_date"),
            **{
                f"lag_{lag}": F.max("actual").over(lookback_window(lag, lag))
                for lag in LAGS
            },
            **{
                f"mean_{span}": F.avg("actual").over(lookback_window(span, 1))
                for span in ROLLING_MEAN_WINDOWS
            },
            "prev_tightness_eu": F.max(tightness).over(lookback_window(1, 1)),
        }
    )


def with_level(series_df: DataFrame) -> DataFrame:
    """Add each part's demand ``level`` over the preceding rows, and the deviation of recent rows from it.

    These features use the square-root scale, which stabilises the variance of counts, so that one model
    fits both high- and low-volume parts. The level is the average of a short-, medium- and long-term mean.
    The windows are row-based, so the features are defined however old the history is; with no history they are 0.
    """
    history_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    running_sums = {
        f"_{col_name}_sum": F.coalesce(
            F.sum(F.sqrt(col_name)).over(history_window), F.lit(0.0)
        )
        for col_name in ("actual", "neu_companies")
    }

    def trailing_mean(col_name: str, n_rows: int | None = None) -> Column:
        # Differencing a running sum is much cheaper than a sliding frame, which Spark recomputes for each row.
        total = F.col(f"_{col_name}_sum")
        count = F.col("n_history")
        if n_rows:
            total = total - F.lag(total, n_rows, 0.0).over(series_window())
            count = F.least(count, F.lit(n_rows))
        return total / F.greatest(count, F.lit(1))

    means = {
        "_short": trailing_mean("actual", 3),
        "_medium": trailing_mean("actual", 12),
        "_long": trailing_mean("actual"),
        "_neu_short": trailing_mean("neu_companies", 3),
        "_neu_long": trailing_mean("neu_companies", 24),
    }
    short, medium, long, neu_short, neu_long = map(F.col, means)
    level = (short + medium + long) / 3
    features = {
        "level": level,
        "momentum": short - level,
        "neu_level": neu_long,
        "neu_momentum": neu_short - neu_long,
    }
    history = {
        "n_history": row_count().over(history_window),
        "previous_actual": F.lag("actual").over(series_window()),
    }
    summed_df = series_df.withColumns(history | running_sums)
    return (
        summed_df.withColumns(means).withColumns(features).drop(*running_sums, *means)
    )


def with_part_range(
    df: DataFrame, mapping_df: DataFrame, n_ranges: int = 8
) -> DataFrame:
    """Add ``part_range``, the part's bucket among the sorted part numbers, or -1 if the part is unmapped.

    Adjacent part numbers tend to come from the same manufacturer's product line.
    """
    counted_df = with_summary_columns(
        mapping_df, mapping_df.agg(row_count().alias("n_parts"))
    )
    ranges_df = counted_df.select(
        "pn",
        F.floor(F.col("part_id") * n_ranges / F.col("n_parts")).alias("part_range"),
    )
    return df.join(ranges_df, "pn", "left").fillna({"part_range": -1})


def with_history_features(monthly_df: DataFrame) -> DataFrame:
    """Add the target, the dataset split, and the lag and level features to every monthly row."""
    return with_level(with_lags(with_split(build_demand_series(monthly_df))))


def with_future_rows(
    monthly_df: DataFrame, origin: int, months_ahead: int
) -> DataFrame:
    """Extend every series with one row per forecast month after ``origin``. No input row may be later than ``origin``.

    ``horizon`` starts at 1 for future rows and is 0 for historical rows. Future rows copy the part's last row with null
    counts, keeping its date and demand as ``last_month`` and ``last_actual``, so their features come from the same
    windows used in training. All future rows of a part share the same history.
    """
    return with_lags(_extend_series(monthly_df, origin, months_ahead))


def build_future_rows(
    monthly_df: DataFrame, origin: int, months_ahead: int
) -> DataFrame:
    """Return only the future rows of ``with_future_rows``. Months before the lag lookback only affect the level."""
    in_lookback = F.col("month_index") > origin - max(*LAGS, *ROLLING_MEAN_WINDOWS)
    return with_lags(
        _extend_series(monthly_df, origin, months_ahead).where(in_lookback)
    ).where(F.col("horizon") > 0)


def build_recent_and_future_rows(
    monthly_df: DataFrame, origin: int, months_ahead: int, n_recent: int
) -> DataFrame:
    """Return the future rows, plus at least the last ``n_recent`` rows per series. Only future rows have all lags."""
    df = _extend_series(monthly_df, origin, months_ahead)
    rows_from_end = F.max("n_history").over(Window.partitionBy("pn")) - F.col(
        "n_history"
    )
    in_lookback = F.col("month_index") > origin - max(*LAGS, *ROLLING_MEAN_WINDOWS)
    return with_lags(
        df.withColumn("_needed", in_lookback | (rows_from_end <= n_recent))
        .where("_needed")
        .drop("_needed")
    )


def _extend_series(monthly_df: DataFrame, origin: int, months_ahead: int) -> DataFrame:
    if months_ahead < 1:
        raise ValueError("months_ahead must be at least 1")
    is_last = F.col("part_date") == F.max("part_date").over(Window.partitionBy("pn"))
    is_future = F.col("horizon") > 0
    part_date = F.when(is_future, month_start(F.col("horizon") + origin)).otherwise(
        F.col("part_date")
    )
    extended_df = (
        monthly_df.withColumn(
            "copies", F.when(is_last, F.lit([0, 1])).otherwise(F.lit([0]))
        )
        .withColumn("horizon", F.explode("copies"))
        .select(
            "pn",
            "horizon",
            F.col("part_date").alias("last_month"),
            F.col("eu_companies").alias("last_actual"),
            part_date.alias("part_date"),
            *(
                F.when(~is_future, F.col(col_name)).alias(col_name)
                for col_name in SERIES_COUNTS
            ),
        )
    )
    # Levels use row-based windows and lags use month-based ones, so add the remaining horizons between the two steps.
    horizons = F.explode(F.sequence("horizon", F.col("horizon") * months_ahead))
    exploded_df = with_level(build_demand_series(extended_df)).withColumn(
        "horizon", horizons
    )
    return build_demand_series(exploded_df.withColumn("part_date", part_date))


def sqrt_to_demand(sqrt_demand: Column) -> Column:
    """Convert from the square-root scale back to demand. The transform is monotonic, so it preserves quantiles."""
    return F.when(
        sqrt_demand > ZERO_DEMAND_SQRT_THRESHOLD, sqrt_demand * sqrt_demand
    ).otherwise(0.0)
