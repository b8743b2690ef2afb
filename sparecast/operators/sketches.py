"""Estimates from fixed-size sketches and samples, which scan their input but do not shuffle it."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import total
from sparecast.operators.frames import create_key_frame, unpivot_measures

# Per-partition sketches are merged into this many buckets before the final merge.
MERGE_BUCKETS = 256

# With these sizes, distinct counts have a standard error below 1%, and quantiles have a rank error
# below 0.02% of the rows with 99% confidence.
HLL_BITS = 14
THETA_BITS = 17
KLL_SIZE = 16_384


class Sketch(NamedTuple):
    """A pair of aggregates: one builds a sketch from rows, the other merges a column of partial sketches."""

    build: Column
    merge: Callable[[str], Column]


def count_sketch(value: Column) -> Sketch:
    """Return a mergeable, exact count of the non-null values."""
    return Sketch(F.count(value), total)


def distinct_sketch(value: Column) -> Sketch:
    """Return a HyperLogLog sketch of the non-null values, for use with ``hll_sketch_estimate``."""
    return Sketch(F.hll_sketch_agg(_hash_value(value), HLL_BITS), F.hll_union_agg)


def set_sketch(value: Column) -> Sketch:
    """Return a theta sketch of the non-null values, which also supports set intersection."""
    return Sketch(
        F.theta_sketch_agg(_hash_value(value), THETA_BITS),
        lambda name: F.theta_union_agg(name, THETA_BITS),
    )


def quantile_sketch(value: Column) -> Sketch:
    """Return a KLL sketch of doubles, for use with ``kll_sketch_get_quantile_double``. It is non-deterministic."""
    return Sketch(
        F.kll_sketch_agg_double(value, KLL_SIZE),
        lambda name: F.kll_merge_agg_double(name, KLL_SIZE),
    )


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Aggregate sketches per group in two stages, so that no single task merges a sketch from every partition."""
    bucketed = df.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS).groupBy(
        *keys, "_lane"
    )
    partial_sketches = bucketed.agg(
        *(sketch.build.alias(name) for name, sketch in sketches.items())
    )
    return partial_sketches.groupBy(*keys).agg(
        *(sketch.merge(name).alias(name) for name, sketch in sketches.items())
    )


def estimate_quantiles(
    df: DataFrame, measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one row per measure and percentile with the exact value count and an ``estimate`` (null if no values)."""
    value = F.col("value")
    values = unpivot_measures(df, measures).where(value.isNotNull())
    sketches = aggregate_sketches(
        values,
        ["measure"],
        {"n_rows": count_sketch(value), "values": quantile_sketch(value)},
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "values", F.lit([percent / 100 for percent in percents])
    )
    estimates = sketches.select("measure", "n_rows", quantiles.alias("estimate"))
    all_measures = (
        create_key_frame(df.sparkSession, "measure", measures)
        .join(estimates, "measure", "left")
        .fillna(0, ["n_rows"])
    )
    with_levels = all_measures.withColumns(
        {
            "pct_level": F.lit(list(percents)),
            "estimate": F.coalesce("estimate", F.array()),
        }
    )
    by_level = with_levels.select(
        "measure", "n_rows", F.inline(F.arrays_zip("pct_level", "estimate"))
    )
    return by_level.select("measure", "pct_level", "n_rows", "estimate")


def sample_groups(
    df: DataFrame,
    keys: Sequence[str],
    summarise: Callable[[DataFrame], DataFrame],
    sample_size: int,
    seed: int,
    n_groups: int | None = None,
) -> DataFrame:
    """Sample ``sample_size`` groups uniformly at random and ``summarise`` them into one row each.

    The groups with the lowest key hashes are selected, so the sample is independent of partitioning and row order.
    ``n_groups``, estimated by an extra scan if omitted, sets a hash threshold that keeps about twice the requested
    number of groups, and only those are summarised. This margin is many times the estimation error.
    """
    uniform_hash = F.xxhash64(F.lit(seed), *keys) / 2.0**64 + 0.5
    if n_groups is None:
        n_groups = df.agg(F.approx_count_distinct(uniform_hash)).first()[0]
    candidates = df.where(uniform_hash <= (2 * sample_size + 100) / max(n_groups, 1))
    return summarise(candidates).orderBy(uniform_hash, *keys).limit(sample_size)


def _hash_value(value: Column) -> Column:
    """Hash non-null values so that the sketches count empty strings, which they would otherwise skip."""
    return F.when(value.isNotNull(), F.xxhash64(value))
