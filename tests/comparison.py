"""Helpers for comparing a job's output with its reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sparecast.definitions import build_sql
from sparecast.sources.schemas import SCHEMAS


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a query in an in-memory DuckDB database with the tables in ``data_dir`` registered as views."""
    # DuckDB would otherwise spill large results into the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return conn.sql(sql).to_arrow_table()


def run_reference_sql(data_dir: str | Path, name: str) -> pa.Table:
    return run_sql(data_dir, build_sql(name))


def assert_matches_reference_sql(
    result_df: DataFrame, data_dir: str | Path, name: str
) -> None:
    assert_tables_equal(result_df.toArrow(), run_reference_sql(data_dir, name))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance as summation order can vary."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in expected.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(left).equals(
                pc.is_null(right)
            ), f"nulls of {field.name} differ"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{field.name} differs in {len(mismatches)} rows, first {mismatches[:3]}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
