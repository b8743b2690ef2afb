"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` collect all distinct values of a group in one task. This module
counts values into ordered buckets instead. Cumulative sums identify the few buckets that contain the
target ranks; only those are split further, until each holds a single value. Every pass is a partially
aggregated scan that shuffles bucket counts, not rows. Counts usually need one pass, continuous
measures two, and each further pass handles about ``SPLIT_FANOUT`` times as many rows.

The input is read once per pass, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.operators.lookups import join_lookup
from sparecast.sources.scratch import materialize

# First-pass buckets per unit of log(1 + |value|); integers up to about this size get their own bucket.
BUCKETS_PER_LOG_UNIT = 2048

# Buckets are split into SPLIT_FANOUT equal-width ranges, or by distinct value once none exceeds SORT_LIMIT rows.
SPLIT_FANOUT = 4096
SORT_LIMIT = 200_000

# Floating-point weight sums vary slightly between passes, so each bucket's cumulative weight is padded by this factor.
TOLERANCE_FACTOR = 1 + 1e-9


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute quantiles per group, one column per named level, interpolating linearly between adjacent ranks.

    Null and non-finite values are ignored. Groups with no valid values or with a null key are omitted.
    """
    ranks = {name: (F.col("total") - 1) * level for name, level in levels.items()}
    targets = [
        round_fn(rank) for rank in ranks.values() for round_fn in (F.floor, F.ceil)
    ]
    buckets = _locate_quantile_buckets(
        _values(df, keys, F.col(value_col), F.lit(1)), keys, targets, sort_limit
    )

    def interpolate(rank: Column) -> Column:
        lower = _value_at_cumulative_weight(F.floor(rank))
        upper = _value_at_cumulative_weight(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    quantiles = [interpolate(rank).alias(name) for name, rank in ranks.items()]
    return buckets.groupBy(*keys, "total").agg(*quantiles).drop("total")


def order_statistic(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's ``n_values`` and k-th smallest ``value``, where ``k = rank_fn(n_values)`` is 1-based."""
    target = rank_fn(F.col("total")) - 1
    buckets = _locate_quantile_buckets(
        _values(df, keys, F.col(value_col), F.lit(1)), keys, [target], SORT_LIMIT
    )
    return buckets.groupBy(*keys).agg(
        F.max("total").alias("n_values"),
        _value_at_cumulative_weight(target).alias("value"),
    )


def weighted_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute each group's weighted ``median``: a value with at most half of the positive weight on either side."""
    midpoint = F.col("total") / 2
    values = _values(
        df.where(F.col(weight_col) > 0), keys, F.col(value_col), F.col(weight_col)
    )
    return (
        _locate_quantile_buckets(values, keys, [midpoint], sort_limit)
        .groupBy(*keys)
        .agg(_value_at_cumulative_weight(midpoint).alias("median"))
    )


def _values(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Select finite values with non-null keys, their weight, and a log-scale ``band`` that is monotonic in the value."""
    double_value = F.col("value")
    return (
        df.select(*keys, value.cast("double").alias("value"), weight.alias("weight"))
        .dropna(subset=list(keys))
        .where(F.abs(double_value) < math.inf)
        .withColumn(
            "band",
            F.floor(
                F.signum(double_value)
                * F.log1p(F.abs(double_value))
                * BUCKETS_PER_LOG_UNIT
            ),
        )
    )


def _locate_quantile_buckets(
    values: DataFrame, keys: Sequence[str], targets: Sequence[Column], sort_limit: int
) -> DataFrame:
    """Find the single-value buckets that contain the target positions in each group's cumulative weight.

    Each bucket has the bounds ``low`` and ``high``, its ``weight``, the cumulative weight ``before`` it,
    and the ``total`` weight of its group. The targets are expressions over ``total``.
    """
    start = F.col("before")
    end = (F.col("before") + F.col("weight")) * TOLERANCE_FACTOR
    contains_target = reduce(
        or_, ((start <= target) & (target < end) for target in targets)
    )
    needs_split = F.col("low") < F.col("high")
    group_window = Window.partitionBy(*keys)

    buckets = _aggregate_buckets(values, [*keys, "band"]).withColumns(
        {"total": F.sum("weight").over(group_window), "before": _preceding_weight(keys)}
    )
    while True:
        observation = Observation()
        sizes = F.when(needs_split, F.col("size"))
        metrics = F.count(sizes).alias("cells"), F.max(sizes).alias("largest")
        buckets = materialize(
            buckets.where(contains_target).observe(observation, *metrics)
        )
        n_to_split = observation.get["cells"]
        max_size = observation.get["largest"]
        if not n_to_split:
            return buckets
        children = _split_buckets(
            values,
            buckets.where(needs_split),
            n_to_split,
            keys,
            by_value=max_size <= sort_limit,
        )
        buckets = buckets.where(~needs_split).unionByName(children)


def _split_buckets(
    values: DataFrame,
    buckets: DataFrame,
    n_buckets: int,
    keys: Sequence[str],
    by_value: bool,
) -> DataFrame:
    parents = buckets.select(
        *keys,
        "band",
        "total",
        "before",
        F.col("low").alias("from"),
        F.col("high").alias("to"),
    )
    value = F.col("value")
    lower = F.col("from")
    upper = F.col("to")
    in_range = join_lookup(values, parents, [*keys, "band"], "inner", n_buckets).where(
        value.between(lower, upper)
    )
    child_key = (
        value if by_value else F.floor((value - lower) / (upper - lower) * SPLIT_FANOUT)
    )
    children = _aggregate_buckets(
        in_range.withColumn("piece", child_key),
        [*keys, "band", "total", "before", "from", "piece"],
    )
    return children.withColumn(
        "before", F.col("before") + _preceding_weight([*keys, "from"])
    ).drop("from", "piece")


def _aggregate_buckets(values: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*bucket_keys).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        row_count().alias("size"),
        F.sum("weight").alias("weight"),
    )


def _preceding_weight(partition_keys: Sequence[str]) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("weight").over(preceding_window), F.lit(0))


def _value_at_cumulative_weight(target: Column) -> Column:
    """Build an aggregate over the located buckets that returns the value at the target cumulative weight."""
    return F.max(F.when(F.col("before") <= target, F.col("low")))
