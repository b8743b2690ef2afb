"""Parallel reader for large files of quoted, multiline records.

A separator inside quotes does not end a record, so a task that starts mid-file cannot find its first record boundary.
Spark's built-in readers therefore read such a file in a single task. Here, Spark splits it at every separator into
fragments (the ``piece`` column). Each task marks record boundaries for both possible initial quote states: outside and
inside. A prefix scan over one row per split resolves the actual state. Only multi-fragment records are shuffled.

The marked fragments are materialized, so the files are read once and later steps do not depend on the input splits.
Reassembled records are materialized too, so each use of the result scans the fragments once, without a shuffle.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparecast.operators.frames import alias_columns
from sparecast.operators.lookups import join_lookup
from sparecast.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_KEY = ["file", "split"]
QUOTE_STATES = ("outside", "inside")
PASSTHROUGH_FIELDS = {
    "file": "long",
    "split": "long",
    "modified": "long",
    "piece": "string",
}
MARKER_FIELDS = {
    "place": "long",
    "is_first": "boolean",
    "is_last": "boolean",
    "is_whole_outside": "boolean",
}
MARKER_FIELDS |= {
    f"{marker}_{state}": dtype
    for state in QUOTE_STATES
    for marker, dtype in (("start", "long"), ("is_open", "boolean"))
}

# Sentinel start position for a record that began in an earlier split.
STARTS_IN_EARLIER_SPLIT = -1


class QuotingRules(NamedTuple):
    """The record separator and a regex matching fragments that start outside quotes and leave one unclosed."""

    separator: str
    unclosed: str


def file_id() -> Column:
    """Return a numeric ID for a row's source file, hashed from its path."""
    return F.xxhash64("_metadata.file_path")


def read_records(
    spark: SparkSession, paths: list[str], quoting: QuotingRules
) -> DataFrame:
    """Read each ``record`` with its ``file`` ID and ``modified`` time. ``is_first`` flags a file's first non-blank record."""
    fragment = F.col("value")
    has_quote = fragment.contains('"')
    columns = {
        "file": file_id(),
        "split": F.col("_metadata.file_block_start"),
        "modified": F.unix_micros("_metadata.file_modification_time"),
        "piece": fragment,
        "is_filled": fragment.rlike(r"\S"),
        "outside": has_quote & fragment.rlike(quoting.unclosed),
        "inside": ~has_quote | F.concat(F.lit('"'), fragment).rlike(quoting.unclosed),
    }
    text_df = spark.read.text(paths, lineSep=quoting.separator).select(
        *alias_columns(columns)
    )
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (PASSTHROUGH_FIELDS | MARKER_FIELDS).items()
    )
    fragments_df = materialize(text_df.mapInArrow(_mark_record_boundaries, schema))

    is_continuation = F.col("resumed").isNotNull()
    start, is_open = (
        F.when(is_continuation, F.col(f"{marker}_inside")).otherwise(
            F.col(f"{marker}_outside")
        )
        for marker in ("start", "is_open")
    )
    continuations_df = materialize(_find_continuation_splits(fragments_df))
    n_continuations = continuations_df.count()
    resolved_df = join_lookup(
        fragments_df, continuations_df, SPLIT_KEY, table_rows=n_continuations
    )
    if n_continuations:
        is_complete = (start == F.col("place")) & ~is_open
        complete_df = resolved_df.where(is_complete)
        partial_df = resolved_df.where(~is_complete)
    else:
        # Filtering on a materialized flag lets Parquet skip pages that contain only complete records.
        is_complete = F.col("is_whole_outside")
        complete_df = fragments_df.where(is_complete)
        partial_df = resolved_df.where(~is_complete)
    record_key = F.when(start == STARTS_IN_EARLIER_SPLIT, F.col("resumed")).otherwise(
        F.array("split", start)
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "place", "piece")))["piece"],
        quoting.separator,
    )
    by_record = partial_df.groupBy("file", "modified", record_key.alias("beginning"))
    reassembled_df = by_record.agg(
        F.max("is_first").alias("is_first"), record_text.alias("piece")
    ).drop("beginning")
    records_df = (
        complete_df.select(*reassembled_df.columns)
        .union(materialize(reassembled_df))
        .withColumnRenamed("piece", "record")
    )
    return records_df.withColumn("modified", F.timestamp_micros("modified"))


def _find_continuation_splits(fragments_df: DataFrame) -> DataFrame:
    """Return the splits that start inside quotes. ``resumed`` holds the continued record's starting split and position."""
    last_fragments_df = fragments_df.where("is_last")
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    outside, inside = (F.col(f"is_open_{state}").cast("long") for state in QUOTE_STATES)
    # The same prefix scan as in _ends_inside_quotes, over splits instead of fragments.
    flips_df = last_fragments_df.withColumn(
        "flips", F.count_if(outside > inside).over(file_window)
    )
    parity_offset = F.coalesce(
        F.last(F.when(outside == inside, outside - F.col("flips")), True).over(
            preceding_window
        ),
        F.lit(0),
    )
    states_df = flips_df.withColumn(
        "starts_open", (parity_offset + F.lag("flips", 1, 0).over(file_window)) % 2 == 1
    )
    start = F.when(F.col("starts_open"), F.col("start_inside")).otherwise(
        F.col("start_outside")
    )
    record_key = F.last(
        F.when(start != STARTS_IN_EARLIER_SPLIT, F.array("split", start)), True
    ).over(preceding_window)
    return (
        states_df.withColumn("resumed", record_key)
        .where("starts_open")
        .select(*SPLIT_KEY, "resumed")
    )


def _mark_record_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each fragment's position in its split and, per initial quote state, its record start and ending quote state."""
    current_key = None
    for (key, batch), (next_key, _) in pairwise(
        chain(_slice_batches_by_split(batches), [(None, None)])
    ):
        if key != current_key:
            current_key = key
            n_fragments = 0
            n_nonblank = 0
            scan_states = {
                "outside": (0, False),
                "inside": (STARTS_IN_EARLIER_SPLIT, True),
            }
        is_nonblank, outside, inside = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_filled", *QUOTE_STATES)
        )
        positions = n_fragments + np.arange(len(batch))
        nonblank_counts = n_nonblank + np.cumsum(is_nonblank)
        markers = {
            "place": positions,
            "is_first": is_nonblank & (nonblank_counts == 1) & (key[1] == 0),
        }
        markers["is_last"] = (positions == positions[-1]) & (key != next_key)
        for initial_state, (start, was_open) in scan_states.items():
            is_open = _ends_inside_quotes(was_open, outside, inside)
            starts = np.maximum.accumulate(
                np.where(np.append(was_open, is_open[:-1]), start, positions)
            )
            markers |= {
                f"start_{initial_state}": starts,
                f"is_open_{initial_state}": is_open,
            }
            scan_states[initial_state] = starts[-1], is_open[-1]
        markers["is_whole_outside"] = (
            markers["start_outside"] == positions
        ) & ~markers["is_open_outside"]
        n_fragments = positions[-1] + 1
        n_nonblank = nonblank_counts[-1]
        yield pa.record_batch(
            {name: batch[name] for name in PASSTHROUGH_FIELDS}
            | {name: markers[name] for name in MARKER_FIELDS}
        )


def _slice_batches_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Slice the batches at split boundaries and yield each split key with its slice."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in SPLIT_KEY])
        for start, end in pairwise(
            [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(batch)]
        ):
            yield keys[start].tolist(), batch.slice(start, end - start)


def _ends_inside_quotes(
    was_open: bool, outside: np.ndarray, inside: np.ndarray
) -> np.ndarray:
    """Return whether each fragment ends inside quotes, given its outcome when starting ``outside`` and ``inside`` them.

    A fragment preserves the quote state, flips it, or resets it to a fixed value. The state is therefore the last reset
    value XOR the parity of the flips since. Unlike counting all quotes, this tolerates a stray quote in an unquoted field.
    """
    outside = np.append(was_open, outside)
    inside = np.append(was_open, inside)
    flips = np.cumsum(outside & ~inside)
    last_reset = np.maximum.accumulate(
        np.where(outside == inside, np.arange(len(flips)), 0)
    )
    return ((outside[last_reset] + flips - flips[last_reset]) % 2 == 1)[1:]
