"""Generic DataFrame reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expression.alias(name) for name, expression in expressions.items()]


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def with_prefix(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    """Prefix all non-key columns to keep them unambiguous after a join."""
    return df.toDF(*(name if name in keys else prefix + name for name in df.columns))


def with_summary_columns(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row, using a scalar subquery instead of a join."""
    constants = summary.select(F.struct(*summary.columns)).scalar()
    return df.withColumn("_constants", constants).select(*df.columns, "_constants.*")


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown for downstream filters on them.

    The optimizer pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push the filter below a generator, so the columns are wrapped in a single-row one.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols, F.inline(F.array(F.struct(*alias_columns(columns))))
    )


def unpivot_measures(
    df: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the measures to long format: the ``keep`` columns, ``measure`` and a double ``value``."""
    unpivoted = df.unpivot(list(keep), list(measures), "measure", "value")
    return unpivoted.withColumn("value", F.col("value").cast("double"))


def explode_by_group(
    df: DataFrame, output_col: str, groups: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per group whose condition it matches, with the group label in ``output_col``."""
    labels = F.array(*(F.when(condition, label) for label, condition in groups.items()))
    return df.withColumn(output_col, F.explode(labels)).where(
        F.col(output_col).isNotNull()
    )


def create_key_frame(
    spark: SparkSession, key: str, values: Iterable[str | int]
) -> DataFrame:
    """Create a DataFrame with one row per key value, so summaries can include keys that have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(key)
    )
