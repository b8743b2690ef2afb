"""Monthly demand and catalog tables, bucketed by part for reuse across jobs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.functions.dates import BASE_MONTH
from sparecast.operators import catalog, demand
from sparecast.session import run_in_parallel, shuffle_partitions
from sparecast.sources.layout import YEAR, in_period, list_stored_years
from sparecast.sources.tables import input_fingerprint, read_table
from sparecast.sources.warehouse import Layer, Warehouse

MONTHLY, CODES = "demand_by_part", "codes_by_part"


class PartStore(NamedTuple):
    """Monthly counts per part, partitioned by year, and each part's best codes. The tables join without a shuffle."""

    monthly: DataFrame
    codes: DataFrame
    years: list[int]


def read_part_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> PartStore:
    """Read the part store in the output directory, building each table only if it is missing or its input changed.

    ``buckets`` caps the parallelism of downstream jobs. It defaults to the session's shuffle partition count.
    """
    output, buckets = Warehouse(spark, output_dir), buckets or shuffle_partitions(spark)

    def read_or_build_table(
        name: str, source: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        fingerprint = f"{input_fingerprint(spark, data_dir, source)}:{buckets}"
        warehouse = Warehouse(spark, output.root.path, fingerprint, buckets)
        if warehouse.is_finished(Layer.PROCESSED, name):
            return warehouse.read(Layer.PROCESSED, name)
        return warehouse.write(
            Layer.PROCESSED, name, transform(read_table(spark, data_dir, source))
        )

    def aggregate_monthly(detail: DataFrame) -> DataFrame:
        return demand.monthly_totals(detail).withColumn(YEAR, F.year("part_date"))

    table_specs = (MONTHLY, "demand_detail", aggregate_monthly), (
        CODES,
        "pn_assignments",
        catalog.best_codes,
    )
    monthly, codes = run_in_parallel(
        spark, [partial(read_or_build_table, *spec) for spec in table_specs]
    )
    return PartStore(
        monthly,
        codes,
        list_stored_years(
            output.versions(Layer.PROCESSED, MONTHLY).require_current().folder
        ),
    )


def recent_demand_change(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: int = 12,
    buckets: int | None = None,
) -> DataFrame:
    """Compare each part's buyers and sellers in the latest months with the preceding period of the same length.

    Uses the part store, so only the year partitions of the two periods are scanned and no rows are shuffled.
    """
    store = read_part_store(spark, data_dir, output_dir, buckets)
    latest_year_df = store.monthly.where(F.col(YEAR) == max(store.years, default=None))
    latest = F.coalesce(F.max("part_date"), F.lit(BASE_MONTH))
    start, cutoff, end = latest_year_df.agg(
        *(F.add_months(latest, 1 - offset) for offset in (2 * months, months, 1))
    ).first()
    change = demand.compute_period_change(
        in_period(store.monthly, start, end), cutoff, ["eu_companies", "total_sources"]
    )
    return change.join(store.codes.drop("score"), "pn", "left")
