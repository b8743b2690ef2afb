"""Jobs and analyses on the aircraft register."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from sparecast.operators import collinearity, families, fleet
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import read_table
from sparecast.sources.warehouse import Layer, Warehouse


def store_cleaned_register(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Write the cleaned aircraft register and report exclusion counts by reason."""
    name = "fleet_cleaning"
    observation = Observation()
    aircraft = fleet.clean_register(register).observe(
        observation, *fleet.status_count_aggs()
    )
    with warehouse.draft(Layer.PROCESSED, name, aircraft) as stored:
        warehouse.report(name, **observation.get)
    return stored


def store_family_features(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Clean the register, then write the family features for downstream stages, plus a CSV export."""
    name = "fleet_family_features"
    features = fleet.build_family_features(store_cleaned_register(warehouse, register))
    with warehouse.draft(Layer.PROCESSED, name, features) as stored:
        warehouse.write(
            Layer.PROCESSED, f"{name}_csv", stored.orderBy("aircraft_family"), "csv"
        )
    return stored


def read_family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the family features, excluding medians, lazily so Spark can prune unused aggregates."""
    return fleet.aggregate_family_totals(_read_clean_register(spark, data_dir))


def fleet_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw register, flag each aircraft's ownership and use, and mark those to exclude."""
    stored = store_cleaned_register(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "fleet_register")
    )
    return stored.drop(*fleet.DISTINCT_COUNTS.values())


def fleet_family_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the register into age, ownership and operator features per aircraft family."""
    return store_family_features(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "fleet_register")
    )


def fleet_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained and excluded aircraft per family, broken down by exclusion reason."""
    return (
        _read_clean_register(spark, data_dir)
        .groupBy("aircraft_family")
        .agg(*fleet.status_count_aggs())
    )


def approx_family_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the expensive family features (distinct company counts and median age) in a single pass."""
    return fleet.estimate_family_features(_read_clean_register(spark, data_dir))


def fleet_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redundant fleet features by correlating them across families."""
    return families.compute_feature_correlations(
        fleet.build_family_features(materialize(_read_clean_register(spark, data_dir)))
    )


def fleet_feature_selection(
    spark: SparkSession, data_dir: str, limit: float = collinearity.MAX_VIF
) -> DataFrame:
    """Iteratively drop collinear fleet features by variance inflation factor (VIF), always keeping mean age."""
    features = fleet.build_family_features(
        materialize(_read_clean_register(spark, data_dir))
    )
    selection = collinearity.select_features(
        features, families.KEY_FEATURES, ["age_mean"], limit
    )
    return selection.withColumnRenamed("n_rows", "n_families")


def family_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the largest families in each category: mostly leased, mostly owned, teardown-age and young."""
    return families.build_watchlists(
        read_family_totals(spark, data_dir), _read_major_families(spark, data_dir)
    )


def family_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build scorecards for the largest families per scope (all, commercial, major), formatting shares as percentages."""
    return families.build_scorecards(
        read_family_totals(spark, data_dir), _read_major_families(spark, data_dir)
    )


def fleet_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each family's fragmentation across operators, and rank the most fragmented."""
    return families.compute_fragmentation(read_family_totals(spark, data_dir))


def operator_scaling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law of operator count against fleet size, and compare each family with the trend."""
    return families.fit_operator_power_law(read_family_totals(spark, data_dir))


def top_family_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the twenty largest families by age structure, life-cycle stage and market segment."""
    return families.segment_largest_families(read_family_totals(spark, data_dir))


def fleet_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each family to a quadrant by teardown-age share and commercial share."""
    return families.assign_quadrants(read_family_totals(spark, data_dir))


def prime_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the top quartile of families by teardown-age share per scope (all, commercial, major)."""
    return families.select_top_quartile_targets(
        read_family_totals(spark, data_dir), _read_major_families(spark, data_dir)
    )


def fleet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total fleet size and the largest families' share of it per scope (all, commercial, major)."""
    return families.compute_concentration(
        read_family_totals(spark, data_dir), _read_major_families(spark, data_dir)
    )


def family_group_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the major families' aircraft by manufacturer, inferred from the family name."""
    return families.compute_maker_shares(
        read_family_totals(spark, data_dir), _read_major_families(spark, data_dir)
    )


def _read_clean_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.clean_register(read_table(spark, data_dir, "fleet_register"))


def _read_major_families(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "major_families")
