"""Order-dependent operations that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count, total
from sparecast.session import shuffle_partitions
from sparecast.sources.scratch import materialize

Order = Sequence[Column | str]

# Takes the previous and current rows as structs and returns named expressions to sum.
PairMeasures = Callable[[Column, Column], Mapping[str, Column]]

POSITIONS_PER_BLOCK = 4096


def top_rows(df: DataFrame, order_by: Order, limit: int, rank_col: str) -> DataFrame:
    """Return the top ``limit`` rows overall, ranked from 1. The limit is applied before the unpartitioned window."""
    limited = df.orderBy(*order_by).limit(limit)
    return limited.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1.

    Spark also applies limits of up to 1,000 before the shuffle (``WindowGroupLimit``), so even
    a very large group shuffles at most ``limit`` rows from each input partition.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(F.col(rank_col) <= limit)


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    keys: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers per group, or across the whole DataFrame, using a distributed sort.

    Rows are range-partitioned into sorted blocks and numbered within each, then offset by the row count of
    the preceding blocks. The blocks are materialized first, because range boundaries are sampled and both
    downstream scans must see the same ones. Keys must not be null.
    """
    numbered = df.orderBy(*keys, *order_by).select(
        "*",
        F.spark_partition_id().alias("_block"),
        F.monotonically_increasing_id().alias("_serial"),
    )
    return with_global_row_number(materialize(numbered), output_col, keys, start)


def with_global_row_number(
    blocks: DataFrame, output_col: str, keys: Sequence[str], start: int
) -> DataFrame:
    """Convert ``_serial``, which is consecutive within each ``_block`` of a group, into one sequence per group."""
    block_keys = [*keys, "_block"]
    block_stats = blocks.groupBy(*block_keys).agg(
        row_count().alias("size"), F.min("_serial").alias("first")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_start = F.coalesce(F.sum("size").over(preceding_window), F.lit(0)) + start
    offsets = block_stats.select(
        *block_keys, (block_start - F.col("first")).alias("_shift")
    )
    if not keys:
        # Safe to broadcast: one row per partition, regardless of data size.
        offsets = F.broadcast(offsets)
    numbered = blocks.join(offsets, block_keys).withColumn(
        output_col, F.col("_serial") + F.col("_shift")
    )
    return numbered.drop("_block", "_serial", "_shift")


def with_exclusive_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per group, ordered by ``position_col`` and excluding the current row.

    Sums are computed within blocks of positions and then across block totals, so no window holds an entire large group.
    The input is scanned twice. Positions must be unique within a group, and keys must not be null.
    """

    def sum_preceding(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value_col).over(window), F.lit(0))

    block_keys = [*keys, "_block"]
    blocks = df.withColumn(
        "_block", F.expr(f"{position_col} div {POSITIONS_PER_BLOCK}")
    )
    totals = blocks.groupBy(*block_keys).agg(F.sum(value_col).alias(value_col))
    with_offsets = blocks.join(
        totals.select(*block_keys, sum_preceding(keys, "_block").alias("_shift")),
        block_keys,
    )
    return with_offsets.withColumn(
        output_col, F.col("_shift") + sum_preceding(block_keys, position_col)
    ).drop("_block", "_shift")


def sum_adjacent_pairs(
    df: DataFrame,
    keys: Sequence[str],
    series_col: str,
    step_col: str,
    columns: Sequence[str],
    measures: PairMeasures,
) -> DataFrame:
    """Sum measures over all pairs of adjacent rows in each group, ordered by ``series_col`` and ``step_col``.

    A run of consecutive rows is represented by its first row, its last row and the totals over its internal pairs.
    Runs are merged per series, then per range partition, then per group, so only one row per series has to be
    range-sorted. Each series is expected to be short.
    """
    row = F.struct(*columns)
    zero_totals = (F.lit(0).alias(name) for name in measures(row, row))
    row_runs = df.select(
        *keys,
        series_col,
        step_col,
        row.alias("_first"),
        row.alias("_last"),
        *zero_totals,
    )
    series_runs = _merge_runs(
        row_runs, [*keys, series_col], [step_col], measures
    ).repartitionByRange(*keys, series_col)
    with_block_id = series_runs.withColumn("_block", F.spark_partition_id())
    # Partition by block ID, since the window's default hash partitioning would put several blocks in one task.
    repartitioned = with_block_id.repartitionById(
        shuffle_partitions(df.sparkSession), "_block"
    )
    block_runs = _merge_runs(repartitioned, [*keys, "_block"], [series_col], measures)
    return _merge_runs(block_runs, keys, ["_block"], measures).drop("_first", "_last")


def _merge_runs(
    runs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: PairMeasures,
) -> DataFrame:
    """Merge each group's runs into one, adding the measures for pairs that cross run boundaries."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    boundary_measures = measures(F.col("_previous"), F.col("_first"))
    lagged = runs.withColumns(
        {"_previous": F.lag("_last").over(window), "_no": F.row_number().over(window)}
    )
    return lagged.groupBy(*keys).agg(
        F.min_by("_first", "_no").alias("_first"),
        F.max_by("_last", "_no").alias("_last"),
        *(
            (total(name) + total(value)).alias(name)
            for name, value in boundary_measures.items()
        ),
    )
