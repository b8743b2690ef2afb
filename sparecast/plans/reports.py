"""Jobs and analyses for downloaded market reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.dates import quarter_label
from sparecast.operators import report_counts, reports
from sparecast.operators.demand import monthly_totals
from sparecast.session import run_in_parallel
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import input_fingerprint, read_table
from sparecast.sources.warehouse import Layer, Warehouse

# Maps each row count column of the file audit to its typed table's name and extractor.
TYPED_TABLES = {
    "month_rows": ("report_months", reports.month_cells),
    "quote_rows": ("report_quotes", reports.quote_history),
    "repair_rows": ("report_repairs", reports.repair_history),
    "price_rows": ("report_prices", reports.price_lists),
}


def report_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each part's latest report into four typed tables, and write an audit row for every file.

    The file index and the latest reports' lines are materialized once, and the tables are written in parallel.
    """
    warehouse = Warehouse(spark, output_dir)
    files = read_table(spark, data_dir, "market_reports")
    inputs = reports.build_file_index(files), reports.get_latest_reports(files)
    index, latest = run_in_parallel(spark, [partial(materialize, df) for df in inputs])
    writes = [
        partial(warehouse.write, Layer.PROCESSED, name, extract(latest))
        for name, extract in TYPED_TABLES.values()
    ]
    quarantine = partial(
        warehouse.write,
        Layer.QUARANTINE,
        "report_files",
        index.where("pn IS NULL").drop("pn"),
    )
    *tables, _ = run_in_parallel(spark, [*writes, quarantine])
    audit = reports.build_file_audit(index, latest, dict(zip(TYPED_TABLES, tables)))
    return warehouse.write(Layer.REPORTS, "report_ingest", audit)


def report_demand_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest reports' counts into the monthly table, inserting new months and updating existing ones.

    The table is rebuilt whenever the demand export changes. Only quarters with reported months
    are rewritten, and the report files are not read if they match the most recently applied load.
    """
    monthly = monthly_totals(read_table(spark, data_dir, "demand_detail"))
    exported = monthly.withColumn("origin", F.lit(report_counts.FROM_DETAIL))
    table = Warehouse(spark, output_dir).merge_table(
        Layer.PROCESSED,
        "monthly_demand_with_reports",
        exported.schema,
        quarter_label("part_date"),
    )
    export_load_id = f"export {input_fingerprint(spark, data_dir, 'demand_detail')}"
    if export_load_id not in table.applied():
        table.replace(exported, export_load_id)
    report_load_id = f"reports {input_fingerprint(spark, data_dir, 'market_reports')}"
    applied = table.applied()
    if applied.get(report_load_id) != (latest_position := max(applied.values())):
        reported = report_counts.pivot_reported_counts(report_months(spark, data_dir))
        table.merge(
            reported, report_counts.overlay_counts, report_load_id, latest_position + 1
        )
    return table.read()


def report_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the monthly table of each part's latest report into one row per cell."""
    return reports.month_cells(_read_current_reports(spark, data_dir))


def report_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the quote history from each part's latest report."""
    return reports.quote_history(_read_current_reports(spark, data_dir))


def report_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the repair and overhaul quotes from each part's latest report, with prices and turnaround days."""
    return reports.repair_history(_read_current_reports(spark, data_dir))


def report_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the published and suggested prices from each part's latest report into one table."""
    return reports.price_lists(_read_current_reports(spark, data_dir))


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reports' counts with the demand export before they overwrite it."""
    return report_counts.reconcile_counts(
        report_months(spark, data_dir), read_table(spark, data_dir, "demand_detail")
    )


def _read_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.get_latest_reports(read_table(spark, data_dir, "market_reports"))
