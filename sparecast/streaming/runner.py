"""Run streaming queries that write to warehouse tables.

The checkpoint records which files belong to each micro-batch, and each table records its last
committed batch ID. Writes are therefore exactly-once, even when a batch is replayed after a restart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.sources.append_table import rules_for_columns
from sparecast.sources.warehouse import Layer, Warehouse

STREAM_FEED = "stream"

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Without an ``interval`` a job stops when it has caught up; with one, such as "5 minutes", it keeps running."""

    files_per_batch: int = 1000
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handle_batch: BatchHandler,
    options: StreamOptions,
) -> None:
    """Call ``handle_batch`` on each micro-batch in update mode: new rows, or the updated groups of an aggregation."""
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", (warehouse.root / f"checkpoints/{name}").path)
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregates(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    warehouse: Warehouse,
    layer: Layer,
    name: str,
    options: StreamOptions,
) -> DataFrame:
    """Run a stateful aggregation, upsert the updated groups into a table by ``keys``, and return the table's rows."""
    schema = _with_batch_id(aggregated_df, "_batch_id", 0).schema
    merge_rules = rules_for_columns(
        "max_by({}, _batch_id)",
        [column for column in schema.names if column not in keys],
    )
    table = warehouse.append_table(layer, name, schema, keys, merge_rules)

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        if not table.append(
            _with_batch_id(batch_df, "_batch_id", batch_id), STREAM_FEED, batch_id
        ):
            # This replayed batch is already committed, but it must still be evaluated for the state store to advance.
            batch_df.write.format("noop").mode("append").save()

    run_stream(aggregated_df, warehouse, name, upsert, options)
    return table.read()


def quarantine(
    warehouse: Warehouse, name: str, invalid_df: DataFrame, batch_id: int
) -> None:
    """Idempotently append a batch's invalid rows to a quarantine table."""
    tagged_df = _with_batch_id(invalid_df, "batch_id", batch_id)
    warehouse.append_table(Layer.QUARANTINE, name, tagged_df.schema).append(
        tagged_df, STREAM_FEED, batch_id
    )


def _with_batch_id(df: DataFrame, column_name: str, batch_id: int) -> DataFrame:
    return df.withColumn(column_name, F.lit(batch_id).cast("long"))
