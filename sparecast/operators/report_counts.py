"""Extract demand counts from the reports' month tables, reconcile them with the export and upsert them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparecast.functions.arithmetic import row_count
from sparecast.operators.demand import PART_MONTH, monthly_totals
from sparecast.operators.reports import (
    END_USER,
    NON_END_USER,
    RECENCY_COLUMNS,
    get_latest_reports,
    month_cells,
    with_part_number,
)
from sparecast.sources.append_table import rules_for_columns
from sparecast.sources.schemas import DEMAND_COUNTS
from sparecast.sources.scratch import materialize

# Maps each count to its line in the month table: heading, subheading (None matches any) and label.
COUNT_LINES = {
    "eu_companies": ("Part Number Inquiries", END_USER, "Companies"),
    "eu_inquiries": ("Part Number Inquiries", END_USER, "Total Inquiries"),
    "neu_companies": ("Part Number Inquiries", NON_END_USER, "Companies"),
    "neu_inquiries": ("Part Number Inquiries", NON_END_USER, "Total Inquiries"),
    "total_sources": ("Inventory Availability", None, "Total Sources"),
    "total_quantity": ("Inventory Availability", None, "Total Quantity"),
    "oh_eu_companies": ("Overhaul Inquiries", END_USER, "Companies"),
    "oh_eu_inquiries": ("Overhaul Inquiries", END_USER, "Total Inquiries"),
    "oh_neu_companies": ("Overhaul Inquiries", NON_END_USER, "Companies"),
    "oh_neu_inquiries": ("Overhaul Inquiries", NON_END_USER, "Total Inquiries"),
    "oh_sources": ("Overhaul Capability", None, "Total Sources"),
}

FROM_DETAIL = "detail"
FROM_REPORT = "report"
FROM_BOTH = "both"

LATEST_FIGURES_SCHEMA = (
    StructType()
    .add("pn", "string")
    .add("n_files", "long")
    .add("file_name", "string")
    .add("fetched_at", "timestamp_ntz")
    .add("latest_month", "date")
    .add("eu_companies", "double")
    .add("total_sources", "double")
    .add("market_tightness_eu", "double")
)

# Aggregations that merge ``get_latest_figures`` results per part: sum the file counts, keep the latest file's figures.
LATEST_FIGURES_AGG_EXPRS = {
    **rules_for_columns(
        f"max_by({{}}, struct({', '.join(RECENCY_COLUMNS)}))",
        LATEST_FIGURES_SCHEMA.names[1:],
    ),
    "n_files": "sum(n_files)",
}


def count_measure_name() -> Column:
    """Map a month table cell to the name of its demand count, or null if its line is not in ``COUNT_LINES``."""

    def matches_line(heading: str, subheading: str | None, label: str) -> Column:
        matches = (F.col("heading") == heading) & (F.col("label") == label)
        return (
            matches
            if subheading is None
            else matches & (F.col("subheading") == subheading)
        )

    return F.coalesce(
        *(F.when(matches_line(*line), name) for name, line in COUNT_LINES.items())
    )


def filter_count_cells(cells: DataFrame) -> DataFrame:
    """Keep the cells that map to both a demand count (``measure``) and a month (``part_date``)."""
    named_cells = cells.withColumn("measure", count_measure_name()).withColumnRenamed(
        "report_month", "part_date"
    )
    return named_cells.dropna(subset=["measure", "part_date"])


def pivot_reported_counts(cells: DataFrame) -> DataFrame:
    """Pivot the counts into columns, one row per part and month, keeping the last of any duplicate lines."""
    counts = (
        _last_cell_value(name).try_cast("long").alias(name) for name in DEMAND_COUNTS
    )
    return filter_count_cells(cells).groupBy(*PART_MONTH).agg(*counts)


def overlay_counts(stored: DataFrame, reported: DataFrame) -> DataFrame:
    """Upsert the reported counts into the stored monthly table by part and month.

    A count missing from the report keeps its stored value. ``origin`` records which sources contain
    the row. The operation is idempotent.
    """
    old = stored.alias("old")
    new = reported.withColumn("is_reported", F.lit(True)).alias("new")
    old_origin = F.col("old.origin")
    origin = (
        F.when(F.col("is_reported").isNull(), old_origin)
        .when(old_origin.isin(FROM_DETAIL, FROM_BOTH), FROM_BOTH)
        .otherwise(FROM_REPORT)
    )
    counts = (
        F.coalesce(f"new.{name}", f"old.{name}", F.lit(0)).alias(name)
        for name in DEMAND_COUNTS
    )
    return old.join(new, PART_MONTH, "full").select(
        *PART_MONTH, *counts, origin.alias("origin")
    )


def reconcile_counts(cells: DataFrame, detail: DataFrame) -> DataFrame:
    """Count the reported values that are missing from, equal to or different from the export, per part and measure.

    Reports cover about a year, so their date range is computed first to avoid scanning the rest of the export.
    """
    reported = materialize(
        filter_count_cells(cells).select(*PART_MONTH, "measure", "cell_value")
    ).dropna()
    first_month, last_month = reported.agg(
        F.min("part_date"), F.max("part_date")
    ).first()
    monthly = monthly_totals(
        detail.where(F.col("part_date").between(first_month, last_month))
    )
    measure = F.col("measure")
    difference = F.col("difference")
    export_value = F.coalesce(
        *(F.when(measure == name, F.col(name)) for name in DEMAND_COUNTS)
    )
    return (
        reported.join(monthly, PART_MONTH, "left")
        .withColumn("difference", F.abs(F.col("cell_value") - export_value))
        .groupBy("pn", "measure")
        .agg(
            row_count().alias("n_cells"),
            F.count_if(difference.isNull()).alias("n_new"),
            F.count_if(difference == 0).alias("n_equal"),
            F.count_if(difference > 0).alias("n_different"),
            F.max(difference).alias("max_difference"),
        )
    )


def get_latest_figures(reports: DataFrame) -> DataFrame:
    """Return each part's file count, its latest file, and the market figures for that file's latest month."""
    file_summary = (
        with_part_number(reports)
        .dropna(subset=["pn"])
        .groupBy("pn")
        .agg(
            row_count().alias("n_files"),
            F.max(F.struct(*RECENCY_COLUMNS)).alias("newest"),
        )
        .select("pn", "n_files", "newest.*")
    )
    latest_figures = (
        month_cells(get_latest_reports(reports))
        .where(F.col("report_month").isNotNull())
        .withColumn("measure", count_measure_name())
        .groupBy("pn", F.col("report_month").alias("latest_month"))
        .agg(
            *(
                _last_cell_value(name).alias(name)
                for name in ("eu_companies", "total_sources")
            )
        )
        .groupBy("pn")
        .agg(
            F.max(F.struct("latest_month", "eu_companies", "total_sources")).alias(
                "figures"
            )
        )
        .select("pn", "figures.*")
    )
    tightness = F.try_divide("eu_companies", F.col("total_sources") + 1)
    return file_summary.join(latest_figures, "pn", "left").withColumn(
        "market_tightness_eu", tightness
    )


def _last_cell_value(measure: str) -> Column:
    """Build an aggregate that returns the measure's last cell value, ordered by line and column."""
    # Packing the position into a long instead of a struct lets Spark use hash aggregation and avoid a sort.
    position = F.shiftleft(F.col("line_no").cast("long"), 32) + F.col("column_no")
    return F.max_by("cell_value", F.when(F.col("measure") == measure, position))
