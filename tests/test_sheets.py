"""Tests for loading supplier CSV sheets."""

from __future__ import annotations

import csv
from pathlib import Path
from unittest import mock

import pytest

from sparecast.errors import SchemaError
from sparecast.plans.demand import demand_preparation, incremental_demand_merge
from sparecast.plans.fleet import fleet_family_features
from sparecast.plans.sheets import SHEETS, load_supplier_sheets, sum_sheet_columns
from sparecast.sources.schemas import SHEET_TITLES
from sparecast.sources.scratch import temporary_table
from sparecast.sources.tables import read_table
from sparecast.sources.warehouse import Layer, Warehouse
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_matches_reference_sql
from tests.plans import physical_plan
from tests.tables import collect_by_key, demand_row, month, write_tables


def write_sheet(directory, name, rows, line_terminator="\r\n", without=None):
    """Write a spreadsheet-style CSV export with reversed column order and one extra column."""
    headers = {
        column: header
        for column, header in reversed(SHEET_TITLES[name].items())
        if header != without
    }
    with Path(directory, f"{name}.csv").open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file,
            ["note", *headers],
            extrasaction="ignore",
            lineterminator=line_terminator,
        )
        writer.writerows([{"note": "Notes (misc.)", **headers}, *rows])
    return str(directory)


def test_csv_and_parquet_inputs_produce_same_results(spark, tmp_path, output):
    for name in SHEETS:
        rows = make_edge_case_tables()[name]
        data_dir = write_sheet(tmp_path, name, rows)
        # CSV sheets do not distinguish empty strings from nulls.
        normalized_rows = [
            {column: value for column, value in row.items() if value != ""}
            for row in rows
        ]
        parquet_dir = write_tables(tmp_path / "parquet", **{name: normalized_rows})
    assert load_supplier_sheets(spark, data_dir, output).count() == 28
    assert_matches_reference_sql(
        fleet_family_features(spark, data_dir), parquet_dir, "fleet_family_features"
    )
    assert_matches_reference_sql(
        demand_preparation(spark, f"{output}/raw"), parquet_dir, "demand_preparation"
    )


def test_quoted_line_breaks_are_preserved(spark, tmp_path):
    description = ' two\nlines, "quoted"\r\nand\rmore '
    data_dir = write_sheet(
        tmp_path, "demand_detail", [demand_row("007", 1, description=description)], "\n"
    )
    assert read_table(spark, data_dir, "demand_detail").select(
        "pn", "description"
    ).collect() == [("007", description)]


def test_malformed_records_are_quarantined_and_excluded_from_totals(
    spark, tmp_path, output
):
    write_sheet(tmp_path, "fleet_register", [])
    rows = [
        demand_row("007", 1, eu_companies=n, description="") for n in (2, 2, "2 EA")
    ]
    data_dir = write_sheet(tmp_path, "demand_detail", rows, "\n")
    with Path(data_dir, "demand_detail.csv").open("a") as file:
        # Deliberately malformed records: one with too few fields, one with too many.
        file.write("cut,1\n" + "long" + "," * 17 + "\n")
    totals = collect_by_key(
        load_supplier_sheets(spark, data_dir, output), "column_name"
    )
    actual = [
        totals[name][2:]
        for name in ("pn", "eu_companies", "part_date", "description", "country")
    ]
    assert actual == [
        (2, 2, 1, 6),
        (2, 2, 1, 4),
        (2, 2, 1, 2 * 18_628),
        (2, 0, 0, 0),
        (0, 0, 0, 0),
    ]
    assert (
        Warehouse(spark, output).read(Layer.QUARANTINE, "demand_detail_records").count()
        == 3
    )


def test_each_sheet_is_parsed_in_single_scan(spark, tmp_path, output):
    write_sheet(tmp_path, "fleet_register", [{}, {}])
    rows = [demand_row(pn, 1, description="two\nlines") for pn in ("007", "007", None)]
    # The last record is deliberately malformed.
    data_dir = write_sheet(
        tmp_path, "demand_detail", [*rows, demand_row("007", 1, eu_companies="2\nEA")]
    )
    with mock.patch(
        "sparecast.plans.sheets.temporary_table", wraps=temporary_table
    ) as temp_table_spy:
        totals = collect_by_key(
            load_supplier_sheets(spark, data_dir, output), "column_name"
        )
    plans = [physical_plan(call.args[0]) for call in temp_table_spy.call_args_list]
    assert len(plans) == 2 and not any(
        "Exchange" in plan or "collect_list" in plan for plan in plans
    )
    actual = [totals[name][2:] for name in ("pn", "description", "country")]
    assert actual == [(3, 2, 1, 6), (3, 3, 1, 27), (2, 0, 0, 0)]
    assert (
        Warehouse(spark, output).read(Layer.QUARANTINE, "demand_detail_records").count()
        == 1
    )


def test_missing_header_fails_job_before_writing(spark, tmp_path, output):
    write_sheet(tmp_path, "fleet_register", [])
    with pytest.raises(SchemaError, match="Total Sources is missing"):
        load_supplier_sheets(
            spark,
            write_sheet(tmp_path, "demand_detail", [], without="Total Sources"),
            output,
        )
    assert not Path(output).exists()


def test_redelivered_sheet_is_merged_once(spark, tmp_path, output):
    for name in ("first", "second"):
        (tmp_path / name).mkdir()
        data_dir = write_sheet(
            tmp_path / name, "demand_detail", [demand_row("007", 1, eu_companies=2)]
        )
        assert incremental_demand_merge(spark, data_dir, output).select(
            "pn", "eu_companies"
        ).collect() == [("007", 2)]


def test_unknown_sheet_column_types_are_inferred_from_all_values(
    spark, tmp_path, output
):
    cases = {
        "Extra `count`.1": (["5", "", "-7"], "integer"),
        "pn": (["0", "-0", str(2**63 - 1)], "integer"),
        "price": (["1", "2.50", ""], "decimal"),
        "blank": (["", "", ""], "decimal"),
        **{
            f"code {index}": (["1", "2", text_value], "text")
            for index, text_value in enumerate(
                [
                    "0851",
                    "123456E78",
                    " 3",
                    "3\n",
                    "+3",
                    "3.",
                    ".5",
                    "1,000",
                    "٣",
                    str(2**63),
                ]
            )
        },
    }
    columns = [
        ["P/N", "007", "007", ""],
        ["Month", *["2021-01-01"] * 3],
        *([header, *values] for header, (values, _) in cases.items()),
    ]
    with (tmp_path / "offer.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(zip(*columns))
    totals = sum_sheet_columns(
        spark, str(tmp_path), output, "offer", ["P/N", "Month"]
    ).collect()
    expected_sums = dict(zip(cases, (5, 0, 3.5, 0)))
    assert totals == [
        ("007", month(1), header, cases[header][1], total)
        for header, total in expected_sums.items()
    ]

    warehouse = Warehouse(spark, output)
    inferred_types = warehouse.read_document(Layer.REPORTS, "offer_monthly")[
        "column_types"
    ]
    assert inferred_types == {
        header: expected_type for header, (_, expected_type) in cases.items()
    }
    dtypes = warehouse.read(Layer.PROCESSED, "offer_monthly").dtypes
    assert dtypes == [
        ("P/N", "string"),
        ("Month", "date"),
        *zip(expected_sums, ("bigint", "bigint", "double", "double")),
    ]


def test_sheet_without_numeric_columns_has_no_totals(spark, tmp_path):
    (tmp_path / "demand_detail.csv").write_text("pn,part_date\n007,2021-01-01\n")
    assert sum_sheet_columns(spark, str(tmp_path)).collect() == []
    with pytest.raises(SchemaError, match="Month is missing"):
        sum_sheet_columns(spark, str(tmp_path), key_titles=["pn", "Month"])
