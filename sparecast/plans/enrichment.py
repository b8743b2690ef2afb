"""Jobs and analyses that join demand, catalog and fleet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from sparecast.operators import enrichment, fleet
from sparecast.operators.catalog import best_codes
from sparecast.operators.checks import require_row_count
from sparecast.operators.demand import distinct_part_months, prepare_monthly
from sparecast.plans.demand import summarise_export
from sparecast.plans.fleet import read_family_totals
from sparecast.plans.market import read_flagged_market
from sparecast.session import run_in_parallel
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import read_table
from sparecast.sources.warehouse import Layer, Warehouse


def store_enriched_table(
    warehouse: Warehouse,
    prepared: DataFrame,
    codes: DataFrame,
    family_map: DataFrame,
    families: DataFrame,
    n_prepared: int | None = None,
) -> DataFrame:
    """Write the monthly table with fleet features, failing if the joins change its row count (``n_prepared``)."""
    name = "fleet_enrichment"
    observation = Observation()
    enriched = enrichment.enrich(prepared, codes, family_map, families).observe(
        observation, *enrichment.outcome_count_aggs()
    )
    with warehouse.draft(Layer.PROCESSED, name, enriched.drop("score")) as stored:
        outcome_counts = observation.get
        n_rows = sum(outcome_counts.values())
        require_row_count(
            prepared.count() if n_prepared is None else n_prepared, n_rows, name
        )
        warehouse.report(
            name,
            rows=n_rows,
            unmatched=n_rows - outcome_counts["matched"],
            **outcome_counts,
        )
    return stored


def read_family_mappings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the lookup tables that map parts to their best codes, and codes to aircraft families."""
    return best_codes(read_table(spark, data_dir, "pn_assignments")), read_table(
        spark, data_dir, "app_family_map"
    )


def read_fleet_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each family's fleet size and teardown-age share, materialized so Spark has accurate size statistics."""
    totals = read_family_totals(spark, data_dir)
    return materialize(
        totals.select("aircraft_family", "fleet_count", "age_15_25_share")
    )


def fleet_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each part-month with its catalog codes, aircraft family and that family's fleet features."""

    def build_fleet_features() -> DataFrame:
        aircraft = materialize(
            fleet.clean_register(read_table(spark, data_dir, "fleet_register"))
        )
        return materialize(fleet.build_family_features(aircraft))

    detail = read_table(spark, data_dir, "demand_detail")
    families, summary = run_in_parallel(
        spark, [build_fleet_features, lambda: summarise_export(detail)]
    )
    prepared = prepare_monthly(summary.totals, summary.classes)
    mappings = read_family_mappings(spark, data_dir)
    stored = store_enriched_table(
        Warehouse(spark, output_dir), prepared, *mappings, families, summary.n_months
    )
    return stored.select(
        *(
            "pn",
            "part_date",
            "demand_type",
            "eu_companies",
            "type_code",
            "app_code",
            "aircraft_family",
        ),
        *(enrichment.FEATURE_PREFIX + feature for feature in fleet.FEATURES),
    )


def family_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many part-months match a family and its features, and at which join the rest fail to match."""
    part_months = distinct_part_months(read_table(spark, data_dir, "demand_detail"))
    return enrichment.compute_match_coverage(
        part_months,
        *read_family_mappings(spark, data_dir),
        read_fleet_sizes(spark, data_dir),
    )


def application_code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count part-months per application code to identify codes worth adding to the family map."""
    part_months = distinct_part_months(read_table(spark, data_dir, "demand_detail"))
    return enrichment.compute_code_usage(
        part_months, *read_family_mappings(spark, data_dir)
    )


def family_demand_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's monthly demand and supply squeezes relative to its fleet size."""
    market = read_flagged_market(spark, data_dir)
    return enrichment.compute_demand_intensity(
        market,
        *read_family_mappings(spark, data_dir),
        read_fleet_sizes(spark, data_dir),
    )
