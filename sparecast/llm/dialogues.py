"""Group conversation turns into bounded-size segments using built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.operators.ordering import with_row_number
from sparecast.sources.scratch import materialize

SEGMENT_KEY = ["conversation", "segment"]


def segment_conversations(
    turns_df: DataFrame, turn_struct: Column, segment_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-segment conversations and the materialized segments of longer ones (None if there are none).

    Both DataFrames have ``conversation``, ``segment`` (0-based), ``n_segments`` and ``turns``, a sorted array of
    ``turn_struct`` values. Only turns of long conversations need row numbers, which are assigned by a distributed sort.
    """
    # Wrap the join key in a struct to make it null-safe: structs containing null compare equal, unlike bare nulls.
    keyed_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), turn_struct.alias("turn")
    )
    segment_counts_df = keyed_df.groupBy("conversation").agg(
        F.ceil(F.count(F.lit(1)) / segment_turns).alias("n_segments")
    )
    long_conversations_df = materialize(
        segment_counts_df.where(F.col("n_segments") > 1)
    )
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")

    def collect_single_segments(short_turns_df: DataFrame) -> DataFrame:
        collected_df = short_turns_df.groupBy("conversation").agg(sorted_turns)
        return collected_df.selectExpr(
            "conversation", "0L AS segment", "1L AS n_segments", "turns"
        )

    if long_conversations_df.isEmpty():
        return collect_single_segments(keyed_df), None
    # Add a unique tiebreaker so the sort can split identical turns across partitions; their order does not matter.
    long_turns_df = keyed_df.join(long_conversations_df, "conversation").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    numbered_df = with_row_number(
        materialize(long_turns_df), ["turn", "serial"], "position", ["conversation"]
    )
    by_segment = numbered_df.withColumn(
        "segment", F.expr(f"position div {segment_turns}")
    ).groupBy(*SEGMENT_KEY, "n_segments")
    return collect_single_segments(
        keyed_df.join(long_conversations_df, "conversation", "left_anti")
    ), materialize(by_segment.agg(sorted_turns))
