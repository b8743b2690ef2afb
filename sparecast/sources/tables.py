"""Readers that load input tables from a data folder using their declared schemas.

A table is ``<name>.parquet`` or, for sheets exported from a workbook, ``<name>.csv`` with a
header. Either may be one file or a folder of files. The market reports and the quote feed may also
be supplied as raw downloads in a folder ``<name>``. A warehouse layer can also serve as a data
folder for the input tables that jobs have written to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparecast.errors import SchemaError
from sparecast.sources.filesystem import Location
from sparecast.sources.records import file_id
from sparecast.sources.schemas import SCHEMAS
from sparecast.sources.sheets import GENERATED_COLUMNS, read_sheet
from sparecast.sources.text_files import read_numbered_lines, read_report_files
from sparecast.sources.versions import VersionedFolder

RAW_READERS = {
    "market_reports": read_report_files,
    "quote_csv_lines": read_numbered_lines,
}

# For each declared type, the file types that the Parquet reader converts to it losslessly.
COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"timestamp"},
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str] = ()
) -> DataFrame:
    """Read an input table, or only the given ``files``. A missing or mistyped column fails instead of reading as null."""
    table = locate_table(spark, data_dir, name)
    if table.name == name:
        return RAW_READERS[name](table)
    return _read_files(table, name, files).select(*SCHEMAS[name].names)


def read_row_hashes(
    spark: SparkSession, data_dir: str, name: str, files: Sequence[str]
) -> DataFrame:
    """Return the ``file`` ID and content ``hash`` of each row in ``files``. The table must have ``loaded_at``.

    ``loaded_at`` is ignored when it equals the file's modification time, so a copied sheet hashes like the original.
    """
    df = _read_files(locate_table(spark, data_dir, name), name, files)
    if "file" not in df.columns:
        df = df.withColumns(
            {"file": file_id(), "modified": F.col("_metadata.file_modification_time")}
        )
    normalized_df = df.withColumn(
        "loaded_at", F.nullif("loaded_at", GENERATED_COLUMNS["loaded_at"]())
    )
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = (
        expr
        for column in SCHEMAS[name].names
        for expr in (F.col(column), F.isnull(column))
    )
    return normalized_df.select("file", F.xxhash64(*hash_inputs).alias("hash"))


def locate_table(spark: SparkSession, data_dir: str, name: str) -> Location:
    """Return the file or folder that holds an input table."""
    for suffix in (".parquet", ".csv", *([""] if name in RAW_READERS else [])):
        if (table := Location(spark, f"{data_dir}/{name}{suffix}")).exists():
            return table
    if version := VersionedFolder(Location(spark, f"{data_dir}/{name}")).current():
        return version.folder
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files of an input table as a stream, including those that arrive later."""
    table = Location(spark, f"{data_dir}/{name}.parquet")
    if not table.exists():
        raise FileNotFoundError(f"{data_dir} has no {name}.parquet to watch")
    try:
        check_schema(name, spark.read.parquet(table.path).schema)
    except AnalysisException as error:
        # An empty folder has no schema to validate yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    # The streaming file source treats a plain path as a folder, so a single file needs a glob pattern.
    path = table.path if table.is_folder() else f"{data_dir}/{{{name}}}.parquet"
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def input_fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a short hash that changes when any of the named tables changes."""
    fingerprints = "\n".join(
        locate_table(spark, data_dir, name).fingerprint() for name in names
    )
    return hashlib.sha256(fingerprints.encode()).hexdigest()[:16]


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` if any declared column is missing or has an incompatible type."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] not in {
            expected_type,
            *COMPATIBLE_TYPES.get(expected_type, ()),
        }:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")


def _read_files(table: Location, name: str, files: Sequence[str]) -> DataFrame:
    paths = list(files) or [table.path]
    reader = table.spark.read
    if table.name == f"{name}.csv":
        return read_sheet(table.spark, paths, name)
    if files and table.is_folder():
        reader = reader.option("basePath", table.path)
    check_schema(name, reader.parquet(paths[0]).schema)
    return reader.schema(SCHEMAS[name]).parquet(*paths)
