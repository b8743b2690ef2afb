"""Jobs that ingest supplier CSV sheets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from sparecast.errors import SchemaError
from sparecast.operators.column_types import SPARK_TYPES, infer_types
from sparecast.operators.demand import PART_MONTH, monthly_totals, distinct_part_months
from sparecast.operators.frames import alias_columns
from sparecast.operators.profiling import profile_columns
from sparecast.session import run_in_parallel
from sparecast.sources.schemas import SCHEMAS
from sparecast.sources.scratch import temporary_table
from sparecast.sources.sheets import (
    GENERATED_COLUMNS,
    UNREADABLE_COLUMN,
    Sheet,
    read_sheet,
)
from sparecast.sources.warehouse import Layer, Warehouse

SHEETS = ("fleet_register", "demand_detail")


def load_supplier_sheets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fleet and demand sheets into typed tables, and return control totals for each source column.

    The sheets are ``fleet_register.csv`` and ``demand_detail.csv``, each a file or a directory of files. Malformed
    records are quarantined. The output's ``raw`` layer can then be used as ``data_dir`` for the fleet and demand jobs.
    """
    warehouse = Warehouse(spark, output_dir)
    # Validate both headers before writing anything.
    sheets = {
        name: read_sheet(spark, [f"{data_dir}/{name}.csv"], name, lenient=True)
        for name in SHEETS
    }
    totals = run_in_parallel(
        spark,
        [
            partial(_store_sheet, warehouse, name, sheet)
            for name, sheet in sheets.items()
        ],
    )
    return reduce(DataFrame.unionByName, totals)


def sum_sheet_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sheet_name: str = "demand_detail",
    key_titles: Sequence[str] = tuple(PART_MONTH),
) -> DataFrame:
    """Load a demand sheet with an unknown schema, and sum each numeric column per part and month.

    Only ``key_titles``, the part number and month headers, must be known. Other column types are inferred from all
    values and reported. The stored table is wide, with one typed column per measure; the result is in long format.
    """
    name = f"{sheet_name}_monthly"
    warehouse = Warehouse(spark, output_dir)
    sheet, (part_header, month_header) = (
        Sheet.open(spark, [f"{data_dir}/{sheet_name}.csv"]),
        key_titles,
    )
    if missing := [header for header in key_titles if header not in sheet.titles]:
        raise SchemaError(f"{sheet_name}: column {missing[0]} is missing")
    records = sheet.parse({month_header: DateType()})
    types = infer_types(
        records,
        {
            header: sheet.field(header)
            for header in sheet.titles
            if header not in key_titles
        },
    )
    numeric_types = {
        header: dtype for header, dtype in types.items() if dtype in SPARK_TYPES
    }
    # Headers may contain any character, so use positional column names until the table is written.
    measures = {
        f"_{i}": sheet.field(header).cast(SPARK_TYPES[numeric_types[header]])
        for i, header in enumerate(numeric_types)
    }
    typed = records.select(
        sheet.field(part_header).alias("pn"),
        sheet.field(month_header).alias("part_date"),
        *alias_columns(measures),
    )
    monthly = monthly_totals(typed) if measures else distinct_part_months(typed)
    with warehouse.draft(
        Layer.PROCESSED, name, monthly.toDF(*key_titles, *numeric_types)
    ) as stored:
        warehouse.report(name, column_types=types)
    headers, dtypes = (
        F.lit(list(values)).cast("array<string>")
        for values in (numeric_types, numeric_types.values())
    )
    unpivot_arrays = {
        "column_name": headers,
        "column_type": dtypes,
        "total": F.array(*measures).cast("array<double>"),
    }
    return stored.toDF(*PART_MONTH, *measures).select(
        *PART_MONTH, F.inline(F.arrays_zip(*alias_columns(unpivot_arrays)))
    )


def _store_sheet(warehouse: Warehouse, name: str, sheet: DataFrame) -> DataFrame:
    with temporary_table(sheet) as records:
        is_valid = F.col(UNREADABLE_COLUMN).isNull()
        warehouse.write(
            Layer.QUARANTINE,
            f"{name}_records",
            records.where(~is_valid).select(UNREADABLE_COLUMN),
        )
        stored = warehouse.write(
            Layer.RAW, name, records.where(is_valid).select(*SCHEMAS[name].names)
        )
    return profile_columns(stored.drop(*GENERATED_COLUMNS)).select(
        F.lit(name).alias("table_name"), "*"
    )
