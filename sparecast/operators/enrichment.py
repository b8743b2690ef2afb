"""Enrich part-months with aircraft data by joining from part to application code, family and fleet features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.operators.frames import with_prefix
from sparecast.operators.lookups import join_lookup
from sparecast.operators.profiling import value_counts, with_share

FEATURE_PREFIX = "fam_"
NO_FAMILY = "(none)"

# Ordered by the join at which a part-month can fail to match.
MATCH_OUTCOMES = (
    "not_in_catalog",
    "code_not_mapped",
    "family_without_fleet",
    "matched",
)


def with_family(df: DataFrame, codes: DataFrame, family_map: DataFrame) -> DataFrame:
    """Add each part's best catalog codes, their ``score``, and the family that its application code maps to."""
    return df.join(join_lookup(codes, family_map, ["app_code"]), "pn", "left").select(
        *df.columns, "type_code", "app_code", "score", "aircraft_family"
    )


def with_family_features(df: DataFrame, families: DataFrame) -> DataFrame:
    """Join the features of each ``aircraft_family``, prefixed with ``fam_``. ``families`` must be materialized."""
    features = with_prefix(families, FEATURE_PREFIX, keys=["aircraft_family"])
    feature_cols = [name for name in features.columns if name != "aircraft_family"]
    return join_lookup(df, features, ["aircraft_family"]).select(
        *df.columns, *feature_cols
    )


def enrich(
    df: DataFrame, codes: DataFrame, family_map: DataFrame, families: DataFrame
) -> DataFrame:
    """Add codes, family and fleet features by ``pn``, without dropping or duplicating rows."""
    return with_family_features(with_family(df, codes, family_map), families)


def match_outcome() -> Column:
    """Label an enriched row with one of ``MATCH_OUTCOMES``."""
    not_in_catalog, code_not_mapped, family_without_fleet, matched = MATCH_OUTCOMES
    return (
        F.when(F.col("score").isNull(), not_in_catalog)
        .when(F.col("aircraft_family").isNull(), code_not_mapped)
        .when(F.col("fam_fleet_count").isNull(), family_without_fleet)
        .otherwise(matched)
    )


def outcome_count_aggs() -> list[Column]:
    """Return aggregate expressions that count the enriched rows with each match outcome."""
    outcome = match_outcome()
    return [F.count_if(outcome == name).alias(name) for name in MATCH_OUTCOMES]


def compute_match_coverage(
    part_months: DataFrame, codes: DataFrame, family_map: DataFrame, families: DataFrame
) -> DataFrame:
    """Count part-months and parts per outcome and family. Neither varies by month, so joins run at part level."""
    parts = enrich(value_counts(part_months, ["pn"]), codes, family_map, families)
    family = F.coalesce("aircraft_family", F.lit(NO_FAMILY))
    groups = parts.groupBy(
        match_outcome().alias("outcome"), family.alias("aircraft_family")
    )
    return with_share(
        groups.agg(F.sum("n_rows").alias("n_rows"), row_count().alias("n_parts")),
        "n_rows",
        "row_share",
    )


def compute_code_usage(
    part_months: DataFrame, codes: DataFrame, family_map: DataFrame
) -> DataFrame:
    """Count part-months and parts per application code and family, to help prioritise unmapped codes."""
    parts = with_family(value_counts(part_months, ["pn"]), codes, family_map).where(
        F.col("app_code").isNotNull()
    )
    return parts.groupBy("app_code", "aircraft_family").agg(
        F.sum("n_rows").alias("n_rows"), row_count().alias("n_parts")
    )


def compute_demand_intensity(
    market: DataFrame, codes: DataFrame, family_map: DataFrame, families: DataFrame
) -> DataFrame:
    """Aggregate end-user demand and market squeezes per family and month, and normalise demand by fleet size."""
    monthly = (
        with_family(market, codes, family_map)
        .where(F.col("aircraft_family").isNotNull())
        .groupBy("aircraft_family", "part_date")
        .agg(
            row_count().alias("n_parts"),
            F.sum("eu_companies").alias("eu_companies"),
            F.sum("is_market_squeeze_eu").alias("squeezed_parts"),
            F.avg("market_tightness_eu").alias("avg_tightness_eu"),
        )
    )
    fleet_sizes = families.select("aircraft_family", "fleet_count", "age_15_25_share")
    demand_per_aircraft = F.col("eu_companies") / F.col("fleet_count")
    return monthly.join(fleet_sizes, "aircraft_family", "left").withColumn(
        "demand_per_aircraft", demand_per_aircraft
    )
