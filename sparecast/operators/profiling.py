"""Descriptive statistics for any DataFrame, used in summary tables and charts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import (
    TOLERANCE,
    row_count,
    total,
    has_multiple_values,
)
from sparecast.operators.frames import (
    create_key_frame,
    numeric_columns,
    with_summary_columns,
)
from sparecast.operators.lookups import join_lookup
from sparecast.operators.quantiles import exact_quantiles
from sparecast.sources.scratch import materialize

# Tukey's fences lie this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def value_counts(
    df: DataFrame, columns: Sequence[str], output_col: str = "n_rows"
) -> DataFrame:
    """Count the rows for each combination of column values, including nulls."""
    return df.groupBy(*columns).agg(row_count().alias(output_col))


def with_share(
    counts: DataFrame, count_col: str, output_col: str, scale: int = 1
) -> DataFrame:
    """Add each row's share of the ``count_col`` grand total. The input is materialized to avoid recomputing it."""
    materialized = materialize(counts)
    with_sum = with_summary_columns(
        materialized, materialized.agg(F.sum(count_col).alias("_sum"))
    )
    return with_sum.withColumn(
        output_col, F.try_divide(count_col, "_sum") * scale
    ).drop("_sum")


def describe_text(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the non-null, null and distinct counts and the mode per group and text column.

    Ties go to the smallest value. Values are pre-aggregated, so no task holds all distinct values of a group.
    """
    counts = value_counts(
        df.unpivot(list(keys), list(columns), "column_name", "value"),
        [*keys, "column_name", "value"],
    )
    if not keys:
        counts = counts.unionByName(
            create_key_frame(df.sparkSession, "column_name", columns),
            allowMissingColumns=True,
        )
    is_not_null = F.col("value").isNotNull()
    n_rows = F.col("n_rows")
    return counts.groupBy(*keys, "column_name").agg(
        total(F.when(is_not_null, n_rows)).alias("n_filled"),
        total(F.when(~is_not_null, n_rows)).alias("n_null"),
        F.count("value").alias("n_distinct"),
        F.min(F.when(is_not_null, F.struct(-n_rows, "value")))["value"].alias(
            "top_value"
        ),
        F.max(F.when(is_not_null, n_rows)).alias("top_rows"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, non-null and distinct counts per column, plus a ``total`` of values, string lengths or epoch days."""
    converters = {"string": F.length, "date": F.unix_date}
    cells = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("value"),
            converters.get(dtype, F.col)(name).cast("long").alias("amount"),
        )
        for name, dtype in df.dtypes
    )
    all_columns = create_key_frame(df.sparkSession, "column_name", df.columns)
    counts = value_counts(
        df.select(F.inline(F.array(*cells))), ["column_name", "value", "amount"]
    )
    return (
        counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total("n_rows").alias("n_rows"),
            total(F.when(F.col("value").isNotNull(), F.col("n_rows"))).alias(
                "n_filled"
            ),
            F.count("value").alias("n_distinct"),
            total(F.col("amount") * F.col("n_rows")).alias("total"),
        )
    )


def describe_numeric(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles of numeric columns."""
    measures = measures or numeric_columns(df)
    values = _unpivot_with_index(df, [[measure] for measure in measures], ["value"])
    stats = values.groupBy("number").agg(
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles = exact_quantiles(
        values, ["number"], "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    )
    all_measures = create_key_frame(
        df.sparkSession, "number", range(len(measures))
    ).join(stats, "number", "left")
    return (
        all_measures.fillna(0, ["n_values"])
        .join(quartiles, "number", "left")
        .select(
            _measure_name_by_index(measures).alias("measure"),
            *(
                "n_values",
                "mean_value",
                "std_value",
                "min_value",
                "p25",
                "p50",
                "p75",
                "max_value",
            ),
        )
    )


def compute_correlations(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of measures in one pass, using rows where both are non-null.

    The result is null for a constant measure, where ``corr`` would fail with a division by zero.
    """
    pairs = list(combinations(measures, 2))
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    correlations = (
        _unpivot_with_index(df, pairs, ["x", "y"])
        .dropna()
        .groupBy("number")
        .agg(
            row_count().alias("n_rows"),
            F.when(has_multiple_values("x") & has_multiple_values("y"), pearson).alias(
                "correlation"
            ),
        )
    )
    x_names, y_names = zip(*pairs)
    all_pairs = create_key_frame(df.sparkSession, "number", range(len(pairs))).join(
        correlations, "number", "left"
    )
    return all_pairs.select(
        _measure_name_by_index(x_names).alias("measure_x"),
        _measure_name_by_index(y_names).alias("measure_y"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        "correlation",
    )


def fit_linear_regression(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """Return one row with the least-squares ``slope`` and ``intercept``. Both are null unless ``x`` varies."""
    return df.agg(
        F.when(has_multiple_values(x), F.regr_slope(y, x)).alias("slope"),
        F.when(has_multiple_values(x), F.regr_intercept(y, x)).alias("intercept"),
    )


def compute_histograms(df: DataFrame, measures: Sequence[str], bins: int) -> DataFrame:
    """Compute an equal-width histogram from each measure's minimum to its maximum, including empty bins.

    A value on an edge falls in the upper bin. A constant measure gets a range of width one centred on its value.
    """
    values = _unpivot_with_index(
        df, [[measure] for measure in measures], ["value"]
    ).dropna()
    margin = F.when(has_multiple_values("value"), 0.0).otherwise(0.5)
    ranges = values.groupBy("number").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low = F.col("low")
    span = F.col("high") - F.col("low")
    bin_no = F.col("bin_no")
    assigned_bin = F.least(
        F.floor((F.col("value") - low) * bins / span + TOLERANCE), F.lit(bins - 1)
    )
    # The broadcast side has one row per measure.
    binned = values.join(F.broadcast(ranges), "number").withColumn(
        "bin_no", assigned_bin.cast("int")
    )
    counts = value_counts(binned, ["number", "low", "high", "bin_no"])
    sparse_histograms = counts.groupBy("number", "low", "high").agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "n_rows"))).alias("filled")
    )
    return sparse_histograms.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        _measure_name_by_index(measures).alias("measure"),
        "bin_no",
        (low + bin_no * span / bins).alias("bin_low"),
        (low + (bin_no + 1) * span / bins).alias("bin_high"),
        F.coalesce(F.try_element_at("filled", bin_no), F.lit(0)).alias("n_rows"),
    )


def compute_boxplot_stats(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute exact quartiles, whiskers (min and max within Tukey's fences) and the outlier count per group."""
    quartiles = materialize(
        exact_quantiles(df, keys, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    )
    fence_margin = (F.col("q3") - F.col("q1")) * IQR_MULTIPLIER + TOLERANCE
    within_fences = F.col(value_col).between(
        F.col("q1") - fence_margin, F.col("q3") + fence_margin
    )
    return (
        join_lookup(df, quartiles, keys, "inner")
        .groupBy(*quartiles.columns)
        .agg(
            F.count(value_col).alias("n_values"),
            F.min(F.when(within_fences, F.col(value_col))).alias("whisker_low"),
            F.max(F.when(within_fences, F.col(value_col))).alias("whisker_high"),
            F.count_if(~within_fences).alias("n_outliers"),
        )
    )


def _unpivot_with_index(
    df: DataFrame, column_groups: Sequence[Sequence[str]], output_cols: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and column group, with the group's index in ``number``.

    Values are cast to double and placed in ``output_cols``. Spark groups much faster by an integer than by a name.
    """
    cast_exprs = (
        ", ".join(f"double(`{column}`)" for column in columns)
        for columns in column_groups
    )
    stack_args = ", ".join(
        f"{index}, {values}" for index, values in enumerate(cast_exprs)
    )
    return df.selectExpr(
        f"stack({len(column_groups)}, {stack_args}) AS (number, {', '.join(output_cols)})"
    )


def _measure_name_by_index(names: Sequence[str]) -> Column:
    return F.lit(list(names))[F.col("number")]
