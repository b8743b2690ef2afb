"""Helpers for running NumPy code in Spark tasks on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparecast.sources.scratch import new_scratch_folder

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]

# Processing a chunk takes about 15 times its size in memory. Each row counts as its text plus a fixed overhead.
CHUNK_BYTES = 3 << 20
ROW_BYTES = 256

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Call ``func`` once per partition with its batches. It must yield mappings of column name to values."""
    arrow_schema = prepare_result_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pydict(c, arrow_schema) for c in func(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. Groups are loaded into memory, so ``keys`` must bound their size."""
    arrow_schema = prepare_result_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def map_values(
    spark: SparkSession, func: Callable[..., Any], return_type: str, *args: Column | str
) -> Column:
    """Apply ``func`` to ``args`` row by row as an Arrow UDF returning ``return_type``. Other columns stay in the JVM."""
    arrow_type = prepare_result_schema(spark, f"value {return_type}")[0].type

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, return_type)(*args)


def compute_text_columns(
    documents: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Return ``doc_id`` and the columns that ``func`` computes from the text for each input row."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            yield {"doc_id": chunk["doc_id"], **func(chunk["text"])}

    return map_batches(
        select_id_and_text(documents), process_partition, f"doc_id long, {schema}"
    )


def transform_texts(
    documents: DataFrame, func: Callable[[pa.Array], Sequence[str | None]]
) -> DataFrame:
    """Replace the ``text`` column with the output of ``func``, leaving all other columns unchanged."""

    def transform_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        text_index = chunk.schema.get_field_index("text")
        return chunk.set_column(
            text_index,
            chunk.field(text_index),
            pa.array(func(chunk["text"]), chunk["text"].type),
        )

    return _map_row_chunks(documents, transform_chunk)


def filter_texts(
    documents: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``predicate``, preserving all columns."""
    return _map_row_chunks(
        documents, lambda chunk: chunk.filter(predicate(chunk["text"]))
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def iter_text_chunks(
    batches: Batches, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into evenly sized chunks of at most ``max_bytes``, excluding each one's first row."""
    for batch in batches:
        if not len(batch):
            continue
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + ROW_BYTES
        )
        split_indices = (
            np.flatnonzero(
                np.diff(
                    (end_offsets - 1)
                    * -(-end_offsets[-1] // max_bytes)
                    // end_offsets[-1]
                )
            )
            + 1
        )
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that all rows with the same key are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if split_index := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch.slice(0, split_index)])
            pending = []
        pending.append(batch.slice(split_index))
    if pending:
        yield pa.concat_batches(pending)


def prepare_result_schema(spark: SparkSession, schema: str) -> pa.Schema:
    """Convert a task's DDL result schema to an Arrow schema, and ensure that executors can import this package."""
    _prepare_session(spark)
    return to_arrow_schema(StructType.fromDDL(schema))


def _map_row_chunks(
    documents: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``func`` to chunks of full rows.

    Columns other than ``text`` are temporarily renamed by position, since Arrow cannot handle every column name.
    """
    _prepare_session(documents.sparkSession)
    names = documents.columns
    renamed = documents.toDF(
        *("text" if name.lower() == "text" else f"_{i}" for i, name in enumerate(names))
    )
    return renamed.mapInArrow(
        lambda batches: map(func, iter_text_chunks(batches)), renamed.schema
    ).toDF(*names)


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size, unless the user has configured one.

    Text batches can otherwise grow to 64 MB, and an executor holds several off-heap copies of each batch.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * CHUNK_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the package source and send it to the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    scratch_dir = new_scratch_folder(spark, "code")
    zip_path = scratch_dir / f"{package_dir.name}-{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    scratch_dir.remove_at_exit()
    spark.sparkContext.addPyFile(zip_path.uri())
