"""Jobs and analyses on the part catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.operators import catalog, code_suggestions, profiling
from sparecast.operators.demand import filter_dated_rows, demand_parts
from sparecast.operators.lookups import join_lookup
from sparecast.operators.near_numbers import find_nearest_part_numbers
from sparecast.sources.schemas import SHEET_TITLES
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import read_table
from sparecast.sources.warehouse import Layer, Warehouse


def store_best_codes(warehouse: Warehouse, assignments: DataFrame) -> DataFrame:
    """Write one pair of codes per part, and report the row counts before and after deduplication."""
    name = "catalog_best_code"
    with warehouse.draft(
        Layer.PROCESSED, name, catalog.best_codes(assignments)
    ) as stored:
        warehouse.report(
            name, rows_before=assignments.count(), rows_after=stored.count()
        )
    return stored


def catalog_best_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the catalog, keeping the most informative type and application code per part."""
    return store_best_codes(
        Warehouse(spark, output_dir), _read_assignments(spark, data_dir)
    )


def catalog_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match every demand part to its best codes with a confidence flag, and export the unmatched parts."""
    warehouse = Warehouse(spark, output_dir)
    matches = catalog.match_parts(
        demand_parts(_read_demand_detail(spark, data_dir)),
        _read_assignments(spark, data_dir),
    )
    with warehouse.draft(Layer.PROCESSED, "catalog_match", matches) as stored:
        warehouse.write(
            Layer.REPORTS,
            "unmatched_parts",
            stored.where(F.col("n_options") == 0).select("pn"),
            "csv",
        )
    return stored


def catalog_near_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 5,
    max_distance: int = 2,
) -> DataFrame:
    """Fuzzy-match demand parts missing from the catalog to the closest catalog part numbers and their codes.

    Many unmatched parts are just typos. The matches are written to the reports layer as CSV for review.
    """
    name = "catalog_near_matches"
    warehouse = Warehouse(spark, output_dir)
    codes = materialize(
        catalog.best_codes(_read_assignments(spark, data_dir)).drop("score")
    )
    unmatched = demand_parts(_read_demand_detail(spark, data_dir)).join(
        codes, "pn", "left_anti"
    )
    nearest = find_nearest_part_numbers(unmatched, codes, top_k, max_distance)
    # Parts without a match bypass the join, where their null keys would cause skew by landing in a single task.
    with_codes = nearest.join(codes.withColumnRenamed("pn", "catalog_pn"), "catalog_pn")
    near_matches = nearest.where(F.col("match_rank") == 0).unionByName(
        with_codes, allowMissingColumns=True
    )
    with warehouse.draft(Layer.PROCESSED, name, near_matches) as stored:
        warehouse.write(
            Layer.REPORTS, f"{name}_csv", stored.orderBy("pn", "match_rank"), "csv"
        )
    return stored


def catalog_code_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top_k: int = 5,
    max_distance: int = 2,
    min_reliability: float = 0.8,
) -> DataFrame:
    """Suggest an application and aircraft family for demand parts without one, from the nearest catalog part numbers.

    A suggestion is accepted only if the same kind of evidence is reliable on parts with known codes. The reliability
    scores are written to the metrics layer, and accepted suggestions are exported as CSV rows to add to the catalog.
    """
    name = "catalog_code_suggestions"
    warehouse = Warehouse(spark, output_dir)
    codes = materialize(
        catalog.best_codes(_read_assignments(spark, data_dir)).drop("score")
    )
    parts = materialize(demand_parts(_read_demand_detail(spark, data_dir)))
    votes = materialize(
        code_suggestions.vote_on_codes(parts, codes, top_k, max_distance)
    )
    reliability = warehouse.write(
        Layer.METRICS, name, code_suggestions.compute_evidence_reliability(votes)
    )
    suggestions = code_suggestions.suggest_codes(votes, reliability, min_reliability)
    with_family = join_lookup(
        suggestions, read_table(spark, data_dir, "app_family_map"), ["app_code"]
    )
    with warehouse.draft(
        Layer.PROCESSED,
        name,
        with_family.select(*suggestions.columns, "aircraft_family"),
    ) as stored:
        # An added row becomes the part's best catalog row, so it must include the type code too.
        additions = (
            stored.where("is_accepted")
            .join(codes.drop("app_code"), "pn", "left")
            .select("pn", *catalog.CODE_COLUMNS)
        )
        export = additions.withColumnsRenamed(SHEET_TITLES["pn_assignments"])
        warehouse.write(Layer.FINAL, "catalog_additions_csv", export, "csv")
        counts = stored.agg(
            row_count(), F.count("app_code"), F.count_if("is_accepted")
        ).first()
        warehouse.report(
            name, **dict(zip(("parts_without_code", "suggested", "accepted"), counts))
        )
    return stored


def catalog_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the catalog as CSV, read it back and count the occurrences of each distinct row."""
    headers = SHEET_TITLES["pn_assignments"]
    export = _read_assignments(spark, data_dir).withColumnsRenamed(headers)
    reloaded = Warehouse(spark, output_dir).write(
        Layer.FINAL, "catalog_csv", export, "csv"
    )
    return profiling.value_counts(reloaded.toDF(*headers), list(headers))


def catalog_dominant_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve catalog conflicts by selecting the most frequent pair among each part's most specific codes."""
    return catalog.select_dominant_codes(_read_assignments(spark, data_dir))


def catalog_variation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct codes per catalog part."""
    return catalog.compute_code_variation(_read_assignments(spark, data_dir))


def catalog_ambiguity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the catalog is duplicated or conflicting."""
    return catalog.summarise_code_ambiguity(catalog_variation(spark, data_dir))


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of row, type and application counts per catalog part."""
    return catalog.count_variation_frequencies(catalog_variation(spark, data_dir))


def catalog_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each catalog column: non-null count, distinct count and most frequent value."""
    assignments = _read_assignments(spark, data_dir)
    return profiling.describe_text(assignments, assignments.columns)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog's codes for every part with demand data, and flag the true conflicts."""
    return catalog.profile_parts(
        demand_parts(_read_demand_detail(spark, data_dir)),
        _read_assignments(spark, data_dir),
    )


def part_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parts present in both the demand data and the catalog, and those present in only one."""
    return catalog.overlap(
        filter_dated_rows(_read_demand_detail(spark, data_dir)),
        _read_assignments(spark, data_dir),
    )


def approx_part_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the catalog's coverage of demand parts from sketches, as a cheap check before a full match."""
    return catalog.estimate_overlap(
        filter_dated_rows(_read_demand_detail(spark, data_dir)),
        _read_assignments(spark, data_dir),
    )


def _read_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pn_assignments")


def _read_demand_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_detail")
