"""Parsing and validation of the quote feed, whose CSV files hold one record per line.

Spark's CSV reader silently repairs malformed quoting and cannot report why a line is invalid, so lines
are split here using the RFC 4180 grammar. All transformations are narrow: nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sparecast.functions.dates import parse_month
from sparecast.functions.text import full_match_or_empty
from sparecast.operators.frames import with_pushdown_barrier
from sparecast.sources.schemas import QUOTE_QUANTITIES, QUOTE_STOCKS

NUMERIC_COLUMNS = (*QUOTE_QUANTITIES, *QUOTE_STOCKS)

# The feed's header line and the schema of its parsed records.
HEADER = "P/N,DATE,Qty Requested,Qty Quoted,STOCK_READY,STOCK_NOT_READY"
RECORD_SCHEMA = StructType(
    [
        StructField("pn", StringType()),
        StructField("quote_month", DateType()),
        *(StructField(name, LongType()) for name in NUMERIC_COLUMNS),
    ]
)

# Both patterns match a field and its trailing comma; the second captures the unquoted text and assumes a well-formed line.
# Possessive quantifiers avoid backtracking on long fields.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+),'
FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?,'


def parse_feed(lines: DataFrame) -> DataFrame:
    """Parse non-header, non-empty lines into typed columns, with the first validation failure, if any, in ``reason``."""
    terminated_line = F.concat("line_text", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:{FIELD_PATTERN}){{{len(RECORD_SCHEMA)}}}\z"
    )
    records = lines.where(~F.col("line_text").isin("", HEADER))
    fields = F.regexp_extract_all(terminated_line, F.lit(FIELD_CONTENT_PATTERN), 1)
    tokenized = with_pushdown_barrier(
        records, {"fields": F.when(is_well_formed, fields)}
    )
    raw_values = {
        name: F.get("fields", index) for index, name in enumerate(RECORD_SCHEMA.names)
    }
    typed_values = {
        field.name: _parse_field(raw_values[field.name], field.dataType)
        for field in RECORD_SCHEMA
    }
    reason = (
        F.when(F.col("fields").isNull(), "bad_shape")
        .when(F.col("pn") == "", "missing_pn")
        .when(F.col("quote_month").isNull(), "bad_month")
        .when(
            reduce(
                or_,
                (
                    F.col(name).isNull() & (raw_values[name] != "")
                    for name in NUMERIC_COLUMNS
                ),
            ),
            "bad_number",
        )
    )
    return (
        with_pushdown_barrier(tokenized, typed_values)
        .withColumn("reason", reason)
        .drop("fields")
    )


def filter_accepted_quotes(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_name", *RECORD_SCHEMA.names
    )


def filter_rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def _parse_field(text: Column, data_type: DataType) -> Column:
    if data_type == DateType():
        return parse_month(text)
    if data_type == LongType():
        return full_match_or_empty(text, "-?[0-9]+").try_cast(data_type)
    return F.replace(text, F.lit('""'), F.lit('"'))
