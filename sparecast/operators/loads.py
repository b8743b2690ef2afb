"""Aggregate monthly demand totals from incremental loads of the export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count, total
from sparecast.functions.dates import month_index, month_label
from sparecast.operators.demand import PART_MONTH, filter_dated_rows, monthly_totals
from sparecast.sources.append_table import rules_for_columns
from sparecast.sources.schemas import DEMAND_COUNTS

# A month's rows are expected the following month; a lag of this many months or more counts as late.
LATE_AFTER_MONTHS = 2

INITIAL_LOAD = "history"

# Expressions for merging the totals of a part-month. A load split across batches is counted only once.
_DISTINCT_LOADS_EXPR = "array_distinct(flatten(collect_list(_loads)))"
LOAD_AGG_EXPRS = {
    **rules_for_columns("sum({})", [*DEMAND_COUNTS, "source_rows"]),
    "n_loads": f"bigint(size({_DISTINCT_LOADS_EXPR}))",
    "last_loaded_at": "max(last_loaded_at)",
    "_loads": _DISTINCT_LOADS_EXPR,
}
ARRIVAL_AGG_EXPRS = rules_for_columns(
    "sum({})", [*DEMAND_COUNTS, "source_rows", "late_rows"]
)


def aggregate_by_load(detail: DataFrame, history_cutoff: dt.date) -> DataFrame:
    """Compute monthly totals per ``load``: one initial load before ``history_cutoff``, then one per calendar month."""
    load_date = F.col("loaded_at").cast("date")
    load_label = F.when(load_date >= history_cutoff, month_label(load_date)).otherwise(
        INITIAL_LOAD
    )
    labelled = filter_dated_rows(detail).withColumn("load", load_label)
    return labelled.groupBy("load", *PART_MONTH).agg(
        *(total(name).alias(name) for name in DEMAND_COUNTS),
        row_count().alias("source_rows"),
        F.lit(1).cast("long").alias("n_loads"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.array("load").alias("_loads"),
    )


def aggregate_arrivals(detail: DataFrame) -> DataFrame:
    """Compute monthly totals with counts of source rows and late-arriving rows."""
    is_late = month_index("loaded_at") - month_index("part_date") >= LATE_AFTER_MONTHS
    audit_aggs = [
        row_count().alias("source_rows"),
        F.count_if(is_late).alias("late_rows"),
    ]
    return monthly_totals(detail, DEMAND_COUNTS, also=audit_aggs)
