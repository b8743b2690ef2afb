"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "digest",
        "document",
        "lines",
        "dropped",
        "spans",
        "base",
        "size",
        "target",
        "position",
        "node",
    ),
    *(
        "root",
        "kept",
        "score",
        "rank",
        "offset",
        "tokens",
        "weight",
        "segment",
        "turns",
        "others",
        "_1",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: object, n_words: int, words_per_line: int = 10**9) -> str:
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line])
        for start in range(0, n_words, words_per_line)
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    return table(spark, rows, "doc_id long, text string, source string")


def make_numbered_documents(
    spark: SparkSession, texts: Sequence[str | None]
) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def assert_keeps_clashing_columns(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.columns[: len(input_df.columns)] == input_df.columns
    assert {
        tuple(row[name] for name in CLASHING_COLUMNS) for row in result_df.collect()
    } == {tuple(f"own {n}" for n in CLASHING_COLUMNS)}


def read_stored_texts(data_dir: str) -> dict[int, str | None]:
    docs_table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(docs_table["doc_id"].to_pylist(), docs_table["text"].to_pylist()))


LONG_TEXT = generate_text("long", 60_000, 500)

# Covers null and empty text, a null ID, a null source, a duplicate row, unusual whitespace and very long text.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\x0b\x0c", None),
    (None, generate_text("nameless", 70), "b"),
    (5, generate_text("twice", 80), None),
    (5, generate_text("twice", 80), None),
    (-7, "Ünï code 😀\x1c\x85 words\r\nÀ B\x00C ", ""),
    (8, LONG_TEXT, "b"),
    (9, "x" * 200_000, "a"),
]
