"""Test that corpus queries with a reference SQL definition return the same rows as that SQL."""

from __future__ import annotations

import duckdb
import pytest

from sparecast.llm import queries
from sparecast.llm.definitions import build_corpus_sql


@pytest.mark.parametrize(
    "name",
    [
        "chat_perspectives",
        "nearest_embeddings",
        "near_duplicate_groups",
        "benchmark_rankings",
    ],
)
def test_query_matches_reference_sql(spark, medium_data, name):
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table in ("documents", "embeddings", "conversations", "benchmark"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{medium_data}/{table}.parquet'")
        expected = conn.sql(build_corpus_sql(name)).to_arrow_table().to_pylist()
    actual = getattr(queries, name)(spark, medium_data).toArrow().to_pylist()
    assert sorted(actual, key=str) == sorted(expected, key=str) != []
