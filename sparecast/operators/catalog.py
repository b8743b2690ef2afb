"""Resolve conflicting codes in the part catalog and measure its coverage of the demand data.

A part may have any number of catalog rows, so deduplication uses ``min`` over a sort key
instead of a window function. This lets Spark partially aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import flag, percent, row_count, total
from sparecast.operators.frames import alias_columns
from sparecast.operators.profiling import value_counts
from sparecast.operators.sketches import (
    count_sketch,
    sample_groups,
    set_sketch,
    aggregate_sketches,
)
from sparecast.sources.scratch import materialize

# Placeholder codes that carry no information about a part.
GENERIC_TYPE = "OTHER"
UNKNOWN_APP = "_"
PLACEHOLDER_APPS = (UNKNOWN_APP, "CR")

# Points awarded for a non-generic type, a non-placeholder application and a non-null application, respectively.
TYPE_POINTS = 10
APP_POINTS = 5
APP_PRESENT_POINTS = 5

# This sample size keeps the overlap estimate's standard error below 0.4% of the smaller side's part count.
PART_SAMPLE_SIZE = 16_384

CODE_COLUMNS = ["type_code", "app_code"]
VARIATION_MEASURES = ["n_rows", "n_type_codes", "n_app_codes"]


def catalog_row_score() -> Column:
    """Score how informative a catalog row is. A null code counts as neither generic nor a placeholder."""
    type_code = F.col("type_code")
    app_code = F.col("app_code")
    return (
        F.when(type_code == GENERIC_TYPE, 0).otherwise(TYPE_POINTS)
        + F.when(app_code.isin(*PLACEHOLDER_APPS), 0).otherwise(APP_POINTS)
        + F.when(app_code.isNull(), 0).otherwise(APP_PRESENT_POINTS)
    )


def best_codes(catalog: DataFrame) -> DataFrame:
    """Return the codes and score of the highest-scoring row for each part."""
    best_df = (
        _drop_null_part_numbers(catalog)
        .groupBy("pn")
        .agg(_preferred_codes_agg(-catalog_row_score()).alias("best"))
    )
    return best_df.select("pn", "best.type_code", "best.app_code").withColumn(
        "score", catalog_row_score()
    )


def select_dominant_codes(catalog: DataFrame) -> DataFrame:
    """Select one code pair per part, ranking by specific type, then specific application, then frequency."""
    is_specific_type = flag(F.col("type_code") != GENERIC_TYPE)
    is_specific_app = flag(~F.col("app_code").isin(*PLACEHOLDER_APPS))
    best_pair = _preferred_codes_agg(
        -is_specific_type, -is_specific_app, (-F.col("n_rows")).alias("minus_rows")
    )
    by_part_df = (
        _count_code_pairs(catalog)
        .groupBy("pn")
        .agg(best_pair.alias("best"), F.sum("n_rows").alias("n_rows"))
    )
    return by_part_df.select(
        "pn",
        "best.type_code",
        "best.app_code",
        (-F.col("best.minus_rows")).alias("pair_rows"),
        "n_rows",
    )


def match_parts(parts_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each part to its best codes and label whether it has zero, one or multiple code pairs in the catalog."""
    matches_df = (
        _count_code_pairs(catalog)
        .groupBy("pn")
        .agg(
            _preferred_codes_agg(-catalog_row_score()).alias("best"),
            row_count().alias("n_options"),
        )
    )
    n_options = F.coalesce("n_options", F.lit(0))
    confidence = (
        F.when(n_options == 0, "no_match")
        .when(n_options == 1, "exact")
        .otherwise("multiple_options")
    )
    return parts_df.join(matches_df, "pn", "left").select(
        "pn",
        "best.type_code",
        "best.app_code",
        n_options.alias("n_options"),
        confidence.alias("match_confidence"),
    )


def compute_code_variation(catalog: DataFrame) -> DataFrame:
    """Count the rows and the distinct non-null type and application codes for each part."""
    return (
        _drop_null_part_numbers(catalog)
        .groupBy("pn")
        .agg(
            row_count().alias("n_rows"),
            F.count_distinct("type_code").alias("n_type_codes"),
            F.count_distinct("app_code").alias("n_app_codes"),
        )
    )


def summarise_code_ambiguity(variation_df: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicate parts and code conflicts from ``compute_code_variation`` output."""
    has_multiple_types = F.col("n_type_codes") > 1
    has_multiple_apps = F.col("n_app_codes") > 1
    conflict_counts = {
        "multi_type": F.count_if(has_multiple_types),
        "multi_app": F.count_if(has_multiple_apps),
        "multi_both": F.count_if(has_multiple_types & has_multiple_apps),
    }
    return variation_df.agg(
        total("n_rows").alias("n_rows"),
        row_count().alias("n_parts"),
        F.avg(variation_df["n_rows"]).alias("rows_per_part"),
        F.count_if(variation_df["n_rows"] > 1).alias("repeated_parts"),
        *(n_parts.alias(f"{name}_parts") for name, n_parts in conflict_counts.items()),
        *(
            percent(n_parts, row_count()).alias(f"{name}_pct")
            for name, n_parts in conflict_counts.items()
        ),
    )


def count_variation_frequencies(variation_df: DataFrame) -> DataFrame:
    """Compute the distribution of per-part row, type and application counts from ``compute_code_variation`` output."""
    long_df = variation_df.unpivot([], VARIATION_MEASURES, "measure", "measure_value")
    counts_df = value_counts(long_df, ["measure", "measure_value"], "n_parts")
    # With n rows there are fewer than sqrt(2n) distinct counts, so the window partitions stay small.
    return counts_df.withColumn(
        "part_share",
        F.col("n_parts") / F.sum("n_parts").over(Window.partitionBy("measure")),
    )


def profile_parts(parts_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """List the catalog codes for each given part and flag those with multiple types and meaningful applications."""
    type_code = F.col("type_code")
    app_code = F.col("app_code")
    part_codes_df = (
        _count_code_pairs(catalog)
        .join(parts_df, "pn", "left_semi")
        .groupBy("pn")
        .agg(
            F.sum("n_rows").alias("record_count"),
            F.sort_array(F.collect_set(type_code)).alias("types"),
            F.sort_array(F.collect_set(app_code)).alias("apps"),
            F.bool_or(type_code.isNull()).alias("has_null_type"),
            F.bool_or(app_code.isNull()).alias("has_null_app"),
        )
    )
    has_unknown_app = F.array_contains("apps", UNKNOWN_APP)
    n_types = F.size("types") + F.col("has_null_type").cast("long")
    n_meaningful_apps = F.size("apps") - has_unknown_app.cast("long")
    return part_codes_df.select(
        "pn",
        "record_count",
        n_types.alias("n_type_codes"),
        F.array_join("types", ", ").alias("type_codes"),
        (F.size("apps") + F.col("has_null_app").cast("long")).alias("n_app_codes"),
        F.array_join("apps", ", ").alias("app_codes"),
        n_meaningful_apps.alias("n_meaningful_apps"),
        F.array_contains("types", GENERIC_TYPE).alias("has_other_type"),
        has_unknown_app.alias("has_underscore_app"),
        "has_null_app",
        ((n_types > 1) & (n_meaningful_apps > 1)).alias("is_problematic"),
    )


def overlap(demand_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row counting the distinct parts in each table, in both and in only one, using a single shuffle."""
    by_part = _union_part_numbers(demand_df, catalog).groupBy("pn")
    membership_df = by_part.agg(
        F.bool_or("is_demand").alias("in_demand"),
        F.bool_or(~F.col("is_demand")).alias("in_catalog"),
    )
    n_demand = F.count_if("in_demand")
    n_catalog = F.count_if("in_catalog")
    n_shared = F.count_if(F.col("in_demand") & F.col("in_catalog"))
    return membership_df.agg(
        n_demand.alias("demand_parts"),
        n_catalog.alias("catalog_parts"),
        n_shared.alias("shared_parts"),
        (n_demand - n_shared).alias("demand_only"),
        (n_catalog - n_shared).alias("catalog_only"),
        percent(n_shared, n_demand).alias("shared_pct_of_demand"),
        percent(n_shared, n_catalog).alias("shared_pct_of_catalog"),
    )


def estimate_overlap(demand_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row with exact row counts and approximate distinct and shared part counts for the two tables.

    Both sides are sketched in one scan. The smaller side's parts with the lowest hashes are then looked up in the
    larger side, and the match rate is extrapolated. This keeps the error small relative to the smaller side,
    regardless of the size imbalance, and avoids shuffling either table.
    """
    is_demand, sketches = F.col("is_demand"), {}
    for side, side_filter in (("demand", is_demand), ("catalog", ~is_demand)):
        part_number = F.when(side_filter, F.col("pn"))
        sketches |= {
            f"{side}_rows": count_sketch(part_number),
            side: set_sketch(part_number),
        }
    distinct_estimates = {
        f"{side}_parts": F.theta_sketch_estimate(side) for side in ("demand", "catalog")
    }
    sketches_df = aggregate_sketches(
        _union_part_numbers(demand_df, catalog), [], sketches
    )
    sizes = sketches_df.select(
        "demand_rows", "catalog_rows", *alias_columns(distinct_estimates)
    ).first()

    smaller_df, larger_df = (
        (demand_df, catalog)
        if sizes.demand_parts <= sizes.catalog_parts
        else (catalog, demand_df)
    )
    n_smaller = min(sizes.demand_parts, sizes.catalog_parts)
    parts_df = _drop_null_part_numbers(smaller_df.select("pn"))
    sample_df = materialize(
        sample_groups(
            parts_df, ["pn"], lambda df: df.distinct(), PART_SAMPLE_SIZE, 0, n_smaller
        )
    )
    match_sketch_df = aggregate_sketches(
        larger_df.join(F.broadcast(sample_df), "pn", "left_semi"),
        [],
        {"found": set_sketch(F.col("pn"))},
    )
    n_shared = F.round(
        F.theta_sketch_estimate("found") * (n_smaller / max(sample_df.count(), 1))
    )
    metrics = {
        **{name: F.lit(size) for name, size in sizes.asDict().items()},
        "shared_parts": n_shared,
    }
    return match_sketch_df.select(
        *(metric.cast("long").alias(name) for name, metric in metrics.items())
    )


def _union_part_numbers(demand_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Union the non-null part numbers from both tables, with ``is_demand`` marking each row's source."""
    return _drop_null_part_numbers(
        demand_df.select("pn", F.lit(True).alias("is_demand")).unionByName(
            catalog.select("pn", F.lit(False).alias("is_demand"))
        )
    )


def _drop_null_part_numbers(df: DataFrame) -> DataFrame:
    return df.where(F.col("pn").isNotNull())


def _count_code_pairs(catalog: DataFrame) -> DataFrame:
    return value_counts(_drop_null_part_numbers(catalog), ["pn", *CODE_COLUMNS])


def _preferred_codes_agg(*sort_keys: Column) -> Column:
    """Build an aggregation that returns the first row by ``sort_keys`` as a struct, breaking ties by code, nulls last."""
    tie_breakers = [
        expr for code in CODE_COLUMNS for expr in (F.col(code).isNull(), F.col(code))
    ]
    return F.min(F.struct(*sort_keys, *tie_breakers))
