"""Join a large DataFrame to a lookup table on low-cardinality, potentially skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast; larger ones use a salted join with this many buckets per key.
MAX_BROADCAST_ROWS = 100_000
SALT_BUCKETS = 64


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    table_rows: int | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``df`` (left or inner), using a broadcast or salted join to avoid skew.

    A small lookup table is broadcast; its rows are counted unless ``table_rows`` is provided.
    Otherwise it is replicated per salt bucket, and each row of ``df`` is salted with a hash of its values and
    partition ID. This spreads even duplicate rows and keeps the salt deterministic across task retries.
    """
    if table_rows is None:
        table_rows = lookup.count()
    if table_rows <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    salted = df.withColumn(
        "_salt",
        F.pmod(F.hash(*df.columns, F.spark_partition_id()), F.lit(SALT_BUCKETS)),
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    # Force a sort-merge join so the planner does not broadcast the replicated table based on its original size.
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")
