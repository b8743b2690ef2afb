"""Jobs and analyses on the demand export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import total
from sparecast.operators import classification, demand, loads, profiling
from sparecast.operators.checks import require_single_valued
from sparecast.operators.frames import alias_columns
from sparecast.session import shuffle_partitions
from sparecast.sources.append_table import AppendTable
from sparecast.sources.ledger import LEDGER_SCHEMA, plan_ingestion
from sparecast.sources.schemas import DEMAND_COUNTS, SCHEMAS
from sparecast.sources.scratch import materialize
from sparecast.sources.tables import locate_table, read_row_hashes, read_table
from sparecast.sources.warehouse import Layer, Warehouse

# Rows that arrived before this date belong to the initial load.
HISTORY_BEFORE = dt.date(2025, 10, 1)

# Staging dataset for the latest batch's totals, partitioned by load, and its subfolder for the file ingestion ledger.
DELIVERY = "demand_delivery"
LEDGER_FOLDER = "ledger"


class MonthlySummary(NamedTuple):
    """Monthly totals, demand classes, all ``pn`` values and the part-month count from a single scan of the export."""

    totals: DataFrame
    classes: DataFrame
    numbers: DataFrame
    n_months: int


def summarise_export(
    detail: DataFrame, count_columns: Sequence[str] = DEMAND_COUNTS
) -> MonthlySummary:
    """Aggregate counts and the moments needed for classification by part and month in a single scan."""
    observation = Observation()
    aggregated = materialize(
        _observe_row_counts(
            _aggregate_monthly_moments(detail, count_columns), observation
        )
    )
    monthly = demand.filter_dated_rows(aggregated)
    totals = monthly.drop(*classification.monthly_moment_aggs())
    classes = classification.classify_months(monthly)
    return MonthlySummary(
        totals, classes, aggregated.select("pn"), observation.get["n_months"]
    )


def default_bucket_count(detail: DataFrame) -> int:
    """Return the session's shuffle partition count, or 0 if there are no part-months.

    Bucketing is disabled in that case because Spark drops metrics observed before an empty shuffle.
    """
    return (
        0
        if demand.filter_dated_rows(detail).isEmpty()
        else shuffle_partitions(detail.sparkSession)
    )


def store_classes(
    warehouse: Warehouse, detail: DataFrame, key: str = "pn"
) -> DataFrame:
    """Write full-precision part metrics for downstream stages, plus a rounded CSV report."""
    name = "demand_classification" if key == "pn" else f"demand_classification_by_{key}"
    classes = classification.classify(detail, key)
    with warehouse.draft(Layer.PROCESSED, name, classes) as stored:
        warehouse.write(
            Layer.METRICS,
            f"{name}_csv",
            classification.format_part_metrics(stored, key),
            "csv",
        )
    return stored


def store_monthly_table(
    warehouse: Warehouse, detail: DataFrame, classes: DataFrame | None = None
) -> DataFrame:
    """Write the monthly table, validate its classes before publishing, and report the count of rows with null keys."""
    name = "demand_preparation"
    observation = Observation()
    monthly = _aggregate_monthly_moments(detail, DEMAND_COUNTS)
    if classes is None:
        classified = classification.with_demand_classification(monthly)
    else:
        classified = monthly.join(classes, "pn", "left")
    # Observe in the final stage, since Spark drops observed metrics from an earlier stage that produces no rows.
    prepared = demand.with_calendar(
        demand.filter_dated_rows(_observe_row_counts(classified, observation)),
        DEMAND_COUNTS,
    )
    with warehouse.draft(Layer.PROCESSED, name, prepared) as stored:
        # Joined classes can only conflict within a part if the much smaller classes table does, so validate that instead.
        require_single_valued(
            stored if classes is None else classes,
            "pn",
            ["demand_type", "adi", "cv2"],
            name,
        )
        warehouse.report(
            name, rows_without_pn_or_part_date=observation.get["n_unplaced"]
        )
    return stored


def read_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly table lazily, so Spark can prune unused count columns."""
    detail = _read_demand_detail(spark, data_dir)
    return demand.prepare_monthly(
        demand.monthly_totals(detail), classification.classify(detail)
    )


def demand_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each part's demand as smooth, intermittent, erratic or lumpy, and export the part metrics."""
    return store_classes(
        Warehouse(spark, output_dir), _read_demand_detail(spark, data_dir)
    )


def provided_number_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify demand by the part number as entered, which is the key used in quotes."""
    return store_classes(
        Warehouse(spark, output_dir),
        _read_demand_detail(spark, data_dir),
        key="provided_pn",
    )


def demand_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the raw export by part and month, adding calendar fields and demand class."""
    return store_monthly_table(
        Warehouse(spark, output_dir), _read_demand_detail(spark, data_dir)
    )


def incremental_demand_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_before: dt.date = HISTORY_BEFORE,
    rebuild: bool = False,
) -> DataFrame:
    """Incrementally merge new loads of the export into the stored monthly totals, including late-arriving rows.

    New files are detected by content, so rows are ingested regardless of arrival time, and renamed, moved or
    redelivered files are deduplicated. Merged files are never read again and may be archived. If one has been
    rewritten, the table is rebuilt, or the job fails if rebuilding would lose archived rows. ``rebuild`` discards
    all merged state and runs a full refresh from the files currently present.
    """
    name = "monthly_demand_by_load"
    warehouse = Warehouse(spark, output_dir)
    schema = (
        loads.aggregate_by_load(
            spark.createDataFrame([], SCHEMAS["demand_detail"]), history_before
        )
        .drop("load")
        .schema
    )
    table = warehouse.append_table(
        Layer.PROCESSED, name, schema, demand.PART_MONTH, loads.LOAD_AGG_EXPRS
    )
    # An interrupted run may have left staged loads unmerged.
    _merge_staged_loads(warehouse, table)
    if _stage_new_files(warehouse, data_dir, history_before, rebuild):
        _merge_staged_loads(warehouse, table)
    return table.read()


def class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the part metrics per demand class, weighting each part equally."""
    return classification.summarise_parts(
        classification.classify(_read_demand_detail(spark, data_dir))
    )


def demand_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise inquiries and their variability per demand class, weighting each part-month equally."""
    return classification.summarise_part_months(read_monthly_table(spark, data_dir))


def demand_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the monthly table's counts, ADI and squared CV."""
    measures = read_monthly_table(spark, data_dir).select(*DEMAND_COUNTS, "adi", "cv2")
    return profiling.describe_numeric(materialize(measures))


def top_part_trends(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the monthly series of the top parts by demand in each class."""
    return classification.get_top_part_series(
        _read_demand_detail(spark, data_dir), size
    )


def class_examples(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Return the first monthly rows of each demand class for a spot check."""
    return classification.first_rows_per_class(
        _read_demand_detail(spark, data_dir), size
    )


def demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inter-demand intervals used to compute each part's average demand interval."""
    return demand.compute_demand_intervals(_read_demand_detail(spark, data_dir))


def adi_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the average demand interval for each class."""
    intervals = materialize(
        classification.classify(_read_demand_detail(spark, data_dir)).select(
            "demand_type", "adi"
        )
    )
    return profiling.compute_boxplot_stats(intervals, ["demand_type"], "adi").select(
        "demand_type",
        F.col("n_values").alias("n_parts"),
        *(F.col(name).alias(f"adi_{name}") for name in ("q1", "median", "q3")),
        "whisker_low",
        "whisker_high",
        "n_outliers",
    )


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each part's date range and missing months, along with the export's overall date range."""
    return demand.compute_series_coverage(
        demand.distinct_part_months(_read_demand_detail(spark, data_dir))
    )


def demand_calendar_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill the missing months in each part's monthly series."""
    return demand.fill_missing_months(
        demand.monthly_totals(_read_demand_detail(spark, data_dir))
    )


def attribute_constancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parts that have more than one part number spelling or description."""
    return demand.find_attribute_conflicts(
        _read_demand_detail(spark, data_dir), ["provided_pn", "description"]
    )


def _read_demand_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "demand_detail")


def _aggregate_monthly_moments(
    detail: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Aggregate counts and moments by part and month, keeping groups with null keys."""
    sum_exprs = (total(name).alias(name) for name in count_columns)
    return detail.groupBy(*demand.PART_MONTH).agg(
        *sum_exprs, *alias_columns(classification.monthly_moment_aggs())
    )


def _observe_row_counts(monthly: DataFrame, observation: Observation) -> DataFrame:
    """Observe the number of part-months and the number of source rows with a null ``pn`` or ``part_date``."""
    has_keys = F.col("pn").isNotNull() & F.col("part_date").isNotNull()
    metrics = {
        "n_months": F.count_if(has_keys),
        "n_unplaced": total(F.when(~has_keys, F.col("_rows"))),
    }
    return monthly.observe(observation, *alias_columns(metrics))


def _stage_new_files(
    warehouse: Warehouse, data_dir: str, history_before: dt.date, rebuild: bool
) -> bool:
    """Aggregate unprocessed files and stage them as the next batch. Return False if the export is unchanged."""
    spark = warehouse.spark
    name = "demand_detail"
    last_batch = warehouse.versions(Layer.PROCESSED, DELIVERY).current()
    ledger = spark.createDataFrame([], LEDGER_SCHEMA).limit(0)
    if last_batch and not rebuild:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(
            (last_batch.folder / LEDGER_FOLDER).path
        )
    ingestion_plan = plan_ingestion(
        locate_table(spark, data_dir, name),
        ledger,
        partial(read_row_hashes, spark, data_dir, name),
    )
    if ingestion_plan is None:
        return False
    manifest = {
        "number": last_batch.manifest["number"] + 1 if last_batch else 1,
        "starts_over": rebuild or ingestion_plan.starts_over,
    }
    with warehouse.new_version(Layer.PROCESSED, DELIVERY, **manifest) as folder:
        if ingestion_plan.files:
            totals = loads.aggregate_by_load(
                read_table(spark, data_dir, name, ingestion_plan.files), history_before
            )
            totals.write.partitionBy("load").parquet(folder.path)
        ingestion_plan.ledger.hint("rebalance").write.parquet(
            (folder / LEDGER_FOLDER).path
        )
    return True


def _merge_staged_loads(warehouse: Warehouse, table: AppendTable) -> None:
    """Append the latest staged batch's unmerged loads to the table in chronological order."""
    batch = warehouse.versions(Layer.PROCESSED, DELIVERY).current()
    if batch is None:
        return
    if batch.manifest["starts_over"]:
        table.start_over("rebuild", batch.manifest["number"])
    load_names = [
        name.removeprefix("load=")
        for name in batch.folder.children()
        if name.startswith("load=")
    ]
    for load in sorted(load_names, key=lambda name: (name != loads.INITIAL_LOAD, name)):
        totals = warehouse.spark.read.schema(table.schema).parquet(
            f"{batch.folder.path}/load={load}"
        )
        table.append(totals, load, batch.manifest["number"])
