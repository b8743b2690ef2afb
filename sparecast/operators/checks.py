"""Data quality checks that a table must pass before it is joined or published."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.errors import DataCheckError

# Maximum number of offending keys to include in an error message.
MAX_ERROR_EXAMPLES = 3


def require_unique(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Fail on duplicate keys, which would cause join fan-out."""
    duplicates_df = df.groupBy(*keys).count().where(F.col("count") > 1)
    _require_no_violations(duplicates_df, f"{table_name} repeats {', '.join(keys)}")


def require_single_valued(
    df: DataFrame, key: str, attributes: Sequence[str], table_name: str
) -> None:
    """Fail if rows with the same key have conflicting attribute values."""
    conflicts_df = (
        df.select(key, *attributes)
        .distinct()
        .groupBy(key)
        .count()
        .where(F.col("count") > 1)
    )
    _require_no_violations(
        conflicts_df,
        f"{table_name} has several values of {', '.join(attributes)} for one {key}",
    )


def require_same_rows(
    expected_df: DataFrame, actual_df: DataFrame, table_name: str
) -> None:
    """Fail unless both DataFrames contain the same rows, including duplicate counts."""
    signed_df = expected_df.withColumn("surplus", F.lit(-1)).unionByName(
        actual_df.withColumn("surplus", F.lit(1))
    )
    diff_df = signed_df.groupBy(*expected_df.columns).agg(
        F.sum("surplus").alias("surplus")
    )
    _require_no_violations(
        diff_df.where(F.col("surplus") != 0),
        f"{table_name} does not read back as written",
    )


def require_row_count(expected: int, actual: int, table_name: str) -> None:
    if expected != actual:
        raise DataCheckError(f"{table_name} has {actual} rows instead of {expected}")


def _require_no_violations(violations_df: DataFrame, message: str) -> None:
    examples = violations_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )
