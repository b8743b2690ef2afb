"""Read and write string-to-integer JSON objects as DataFrames, without loading the whole object on any one node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparecast.errors import DataCheckError
from sparecast.operators.frames import alias_columns, with_summary_columns
from sparecast.sources.filesystem import Location
from sparecast.sources.records import QuotingRules, read_records
from sparecast.sources.scratch import materialize, new_scratch_folder

# Object members are delimited by commas outside string literals.
_UNCLOSED_STRING = r'"(?:[^"\\]++|\\.)*+'
JSON_MEMBER_QUOTING = QuotingRules(
    ",", rf'\A(?:[^"]++|{_UNCLOSED_STRING}")*+{_UNCLOSED_STRING}\z'
)
JSON_MEMBER_PATTERN = (
    rf'\A\s*+\{{?\s*+({_UNCLOSED_STRING}"\s*+:\s*+-?[0-9]++)\s*+\}}?\s*+\z'
)


def read_json_map(
    spark: SparkSession, path: str, key_column: str, value_column: str
) -> DataFrame:
    """Read one row per object member, in parallel even for single-line files. Raise ``DataCheckError`` if malformed."""
    text = F.col("record")
    member = F.from_json(
        F.concat(
            F.lit("{"), F.regexp_extract(text, JSON_MEMBER_PATTERN, 1), F.lit("}")
        ),
        "map<string, long>",
    )
    has_open_brace, has_close_brace, is_empty = (
        text.rlike(pattern)
        for pattern in (r"\A\s*+\{", r"\}\s*+\z", r"\A\s*+\{\s*+\}\s*+\z")
    )
    flags = {
        "opens": has_open_brace,
        "closes": has_close_brace,
        "is_empty": is_empty,
        "is_first": F.col("is_first"),
    }
    records = read_records(spark, [path], JSON_MEMBER_QUOTING)
    members = materialize(
        records.select(
            *alias_columns(flags),
            F.explode_outer(member).alias(key_column, value_column),
        )
    )
    is_malformed = (F.col(value_column).isNull() & ~F.col("is_empty")) | (
        F.col("opens") != F.col("is_first")
    )
    if members.agg(
        F.count_if("opens"), F.count_if("closes"), F.count_if(is_malformed)
    ).first() != (1, 1, 0):
        raise DataCheckError(f"{path} is not one JSON object of whole numbers")
    return members.where(~F.col("is_empty")).select(key_column, value_column)


def write_json_map(
    df: DataFrame, file: Location, key_column: str, value_column: str
) -> None:
    """Write a new file containing one JSON object, ordered by value. Keys must be unique.

    Tasks write the members to part files, which are then concatenated because the format requires a single file.
    """
    member_json = F.to_json(F.create_map(key_column, value_column))
    members = with_summary_columns(
        df.select(key_column, value_column),
        df.agg(F.min(F.struct(value_column, key_column)).alias("_first")),
    )
    separator = F.when(F.col(key_column) == F.col("_first")[key_column], " ").otherwise(
        ","
    )
    lines = members.orderBy(value_column, key_column).select(
        F.concat(separator, F.substring(member_json, 2, F.length(member_json) - 2))
    )
    scratch_dir = new_scratch_folder(df.sparkSession, "scratch")
    try:
        lines.write.text(scratch_dir.path)
        file.write_joined(
            b"{\n",
            [
                scratch_dir / name
                for name in scratch_dir.children()
                if name.startswith("part-")
            ],
            b"}\n",
        )
    finally:
        scratch_dir.remove()
