"""Read and write RFC 4180 CSV files so that strings round-trip unchanged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark escapes with backslashes and trims leading and trailing whitespace on write.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new directory of CSV files, each with a header."""
    writer = df.write.options(
        **CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*partition_by).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by ``write_csv``. Empty strings are read as null; other values are unchanged."""
    reader = spark.read.options(
        **CSV_OPTIONS, lineSep="\n", multiLine="true", mode="FAILFAST"
    )
    return reader.schema(schema).csv(path)
