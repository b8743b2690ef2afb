"""Helpers for building small input tables. All part numbers, companies and reports in the tests are fictional."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sparecast.sources.schemas import SCHEMAS


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def make_dataframe(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Append one Parquet file to each named table in the data folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(folder)


def collect_by_key(df: DataFrame, *keys: str) -> dict[object, Row]:
    """Collect rows into a dict by key, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def month(index: int) -> dt.date:
    """Return the first day of the given month, where index 1 is January 2021."""
    years, months = divmod(index - 1, 12)
    return dt.date(2021 + years, months + 1, 1)


def demand_row(pn: str | None, index: int, **values: object) -> dict:
    """Build a demand export row loaded on the first day of the following month."""
    load_time = dt.datetime.combine(month(index + 1), dt.time(6))
    return {
        "pn": pn,
        "provided_pn": pn,
        "part_date": month(index),
        "loaded_at": load_time,
        **values,
    }


def prediction_row(
    pn: str,
    index: int,
    dataset: str,
    actual: float,
    forecast_a: float,
    forecast_b: float,
    **values: object,
) -> dict:
    """Build a prediction row for both models, with quantiles one and two units either side of each point forecast."""
    offsets = {"q10": -2, "q25": -1, "q75": 1, "q90": 2}
    quantiles = {
        f"{model}_{name}": forecast + offset
        for model, forecast in (("a", forecast_a), ("b", forecast_b))
        for name, offset in offsets.items()
    }
    keys = {"pn": pn, "month_index": index, "dataset": dataset}
    return {
        **keys,
        "actual": actual,
        "pred_a": forecast_a,
        "pred_b": forecast_b,
        **quantiles,
        **values,
    }


def report_row(file_name: str, day: int, lines: Sequence[str], end: str = "\n") -> dict:
    return {
        "file_name": file_name,
        "fetched_at": dt.datetime(2025, 11, day),
        "report_text": end.join(lines),
    }


def format_fixed_width(widths: Sequence[int], *fields: str) -> str:
    """Format fields as a fixed-width line, leaving the last field unpadded."""
    return "".join(field.ljust(width) for field, width in zip(fields, [*widths, 0]))
