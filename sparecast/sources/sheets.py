"""Reader for supplier sheets: CSV files whose header lists columns by supplier title or schema name, in any order.

Quoted fields may contain line breaks, and large files are still read in parallel.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from sparecast.errors import SchemaError
from sparecast.operators.frames import with_pushdown_barrier
from sparecast.sources.csv_files import CSV_OPTIONS
from sparecast.sources.records import QuotingRules, read_records
from sparecast.sources.schemas import SCHEMAS, SHEET_TITLES

UNREADABLE_COLUMN = "unreadable_record"

# Maximum number of lines, and characters per line, to scan for the header.
HEADER_LINES, HEADER_CHARS = 256, 100_000

# A quote opens a quoted field only at the start of the field. Elsewhere, as in 5" BOLT, it is a literal character.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
UNCLOSED_FIELD_PATTERN = (
    rf'\A(?:(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_FIELD_PREFIX}\z'
)

# Optional columns and the expressions that generate them when they are missing from a sheet.
GENERATED_COLUMNS: dict[str, Callable[[], Column]] = {
    "aircraft_id": F.monotonically_increasing_id,
    "loaded_at": lambda: F.col("modified").cast("timestamp_ntz"),
}


@dataclass(frozen=True)
class Sheet:
    """A set of CSV files with the same header. Duplicate ``titles`` are suffixed with their column index."""

    spark: SparkSession
    paths: list[str]
    titles: list[str]
    line_end: str

    @classmethod
    def open(cls, spark: SparkSession, paths: list[str]) -> Sheet:
        """Create a sheet by reading only its header."""
        lines = (
            spark.read.text(paths, lineSep="\n")
            .select(F.substring("value", 1, HEADER_CHARS))
            .take(HEADER_LINES)
        )
        sample = "".join(f"{line}\n" for (line,) in lines).lstrip("\r\n")
        header = next(csv.reader(buffer := io.StringIO(sample, newline="")), [])
        titles = [
            title if header.index(title) == i else f"{title}_{i}"
            for i, title in enumerate(header)
        ]
        return cls(
            spark,
            paths,
            titles,
            "\r" if sample[: buffer.tell()].endswith("\r") else "\n",
        )

    def parse(self, types: Mapping[str, DataType], lenient: bool = False) -> DataFrame:
        """Parse each record into a ``fields`` struct, alongside its ``file`` ID and ``modified`` time.

        Fields are strings unless listed in ``types``. Blank lines are skipped, and empty fields are null. A record with
        the wrong field count or a mistyped value is an error; with ``lenient``, its text goes to ``unreadable_record``.
        """
        record = F.col("record")
        quoting = QuotingRules(self.line_end, UNCLOSED_FIELD_PATTERN)
        without_cr = F.when(
            record.endswith("\r"), F.left(record, F.length(record) - 1)
        ).otherwise(record)
        records_df = read_records(self.spark, self.paths, quoting).withColumn(
            "record", without_cr
        )

        def parse_fields(field_types: Mapping[str, DataType], mode: str) -> Column:
            ddl_fields = (
                f"_{i} {field_types.get(title, StringType()).simpleString()}"
                for i, title in enumerate(self.titles)
            )
            options = {
                **CSV_OPTIONS,
                "mode": mode,
                "columnNameOfCorruptRecord": UNREADABLE_COLUMN,
            }
            return F.from_csv(
                record, ", ".join([*ddl_fields, f"{UNREADABLE_COLUMN} string"]), options
            )

        if (
            len(
                records_df.where("is_first")
                .select(parse_fields({}, "PERMISSIVE"))
                .distinct()
                .take(2)
            )
            > 1
        ):
            raise SchemaError(
                f"the files of {self.paths[0]} do not all have the same header"
            )
        data_df = records_df.where(~F.col("is_first") & (record != ""))
        return with_pushdown_barrier(
            data_df,
            {"fields": parse_fields(types, "PERMISSIVE" if lenient else "FAILFAST")},
        )

    def field(self, title: str) -> Column:
        """Return the parsed field for a header title."""
        return F.col(f"fields._{self.titles.index(title)}")


def read_sheet(
    spark: SparkSession, paths: list[str], name: str, lenient: bool = False
) -> DataFrame:
    """Read a sheet with the table's declared schema, plus ``file``, ``modified`` and ``unreadable_record``.

    Unknown columns are ignored, and a missing required column is an error. See ``Sheet.parse`` for parsing rules.
    """
    titles = SHEET_TITLES.get(name, {})
    types = {field.name: field.dataType for field in SCHEMAS[name]}
    sheet = Sheet.open(spark, paths)
    matched_titles = {
        column: title
        for column in types
        for title in (column, titles.get(column))
        if title in sheet.titles
    }
    if missing := [
        titles.get(column, column)
        for column in types
        if column not in matched_titles and column not in GENERATED_COLUMNS
    ]:
        raise SchemaError(
            f"{name}: {'; '.join(f'column {title} is missing' for title in missing)}"
        )
    parsed_df = sheet.parse(
        {title: types[column] for column, title in matched_titles.items()}, lenient
    )
    columns = (
        (
            sheet.field(matched_titles[column])
            if column in matched_titles
            else GENERATED_COLUMNS[column]()
        ).alias(column)
        for column in types
    )
    return parsed_df.select(*columns, "file", "modified", f"fields.{UNREADABLE_COLUMN}")
