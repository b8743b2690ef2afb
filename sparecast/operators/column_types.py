"""Infer the type of a string column from all of its values.

Types widen from integer to decimal to text. Each value gets the narrowest lossless type, and a column gets the widest
type among its values. This is a ``max`` aggregation that Spark merges across tasks, so no sampling is needed.
Unlike Spark's schema inference, a leading zero or an exponent makes a value text: 0851 and 123456E78 are part numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = INTEGER, DECIMAL, TEXT = "integer", "decimal", "text"
SPARK_TYPES = {INTEGER: "long", DECIMAL: "double"}
NUMBER_PATTERN = r"\A-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"


def infer_types(df: DataFrame, columns: Mapping[str, Column]) -> dict[str, str]:
    """Infer each string column's type in one pass. Values are not trimmed; empty columns default to decimal."""
    if not columns:
        return {}
    max_ranks = df.agg(
        *(F.max(_type_rank(value)) for value in columns.values())
    ).first()
    return {
        name: DECIMAL if rank is None else TYPES[rank]
        for name, rank in zip(columns, max_ranks)
    }


def _type_rank(value: Column) -> Column:
    """Return the index of the value's type in ``TYPES``, or null if empty. A number's integer part must fit 64 bits."""
    is_number = (
        value.rlike(NUMBER_PATTERN)
        & F.substring_index(value, ".", 1).try_cast("long").isNotNull()
    )
    return F.when(is_number, value.contains(".").cast("int")).when(
        value != "", TYPES.index(TEXT)
    )
