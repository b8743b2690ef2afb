"""Readers for folders of raw text files: downloaded reports and the quote feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.operators.ordering import with_global_row_number
from sparecast.sources.filesystem import Location
from sparecast.sources.scratch import materialize


def read_report_files(folder: Location) -> DataFrame:
    """Read a folder recursively into one row per file, with its full text. Spark's file sources skip zero-byte files.

    ``fetched_at`` is the file's modification time.
    """
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder.path)
    )
    return files_df.select(
        _relative_file_name(folder).alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("report_text"),
    )


def read_numbered_lines(folder: Location) -> DataFrame:
    """Read a folder recursively into one row per line, numbered from 1 in each file. Large files are read in parallel."""
    lines_df = folder.spark.read.text(folder.path, recursiveFileLookup=True).select(
        _relative_file_name(folder).alias("file_name"),
        F.col("value").alias("line_text"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_serial"),
    )
    numbered_df = with_global_row_number(
        materialize(lines_df), "line_no", keys=["file_name"], start=1
    )
    return numbered_df.select("file_name", "line_no", "line_text")


def _relative_file_name(folder: Location) -> Column:
    encoded_path = F.substr(F.col("_metadata.file_path"), F.lit(len(folder.uri()) + 2))
    # Escape literal plus signs, which url_decode would otherwise convert to spaces.
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
