"""Tests for batch job outputs, crash recovery and idempotency."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparecast.errors import DataCheckError, SchemaError
from sparecast.plans import catalog, demand, enrichment, forecasting, quotes, reports
from sparecast.plans.full_run import end_to_end_run
from sparecast.sources.warehouse import Layer, Warehouse
from tests.awkward import make_edge_case_tables
from tests.comparison import assert_matches_reference_sql, run_reference_sql
from tests.stopping import SimulatedCrash, stopped_before_publishing
from tests.tables import make_arrow_table, demand_row, write_tables

TABLES = make_edge_case_tables()


def folder(warehouse, layer, name):
    return Path(warehouse.versions(layer, name).require_current().folder.path)


def sheet(path):
    """Read all rows from a directory of CSV files without using Spark."""
    rows = []
    for file in sorted(path.glob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


@pytest.fixture(scope="module")
def resumed_run(spark, awkward_data, tmp_path_factory):
    """Return the warehouse of an end-to-end run resumed after a crash in its sixth stage."""
    output = str(tmp_path_factory.mktemp("run"))
    with stopped_before_publishing("processed/market_tightness"), pytest.raises(
        SimulatedCrash
    ):
        end_to_end_run(spark, awkward_data, output)
    assert_matches_reference_sql(
        end_to_end_run(spark, awkward_data, output), awkward_data, "end_to_end_run"
    )
    return Warehouse(spark, output)


def test_invalid_input_schema_fails_run_before_writing(spark, tmp_path, output):
    valid_tables = {
        name: rows for name, rows in TABLES.items() if name != "model_predictions"
    }
    data_dir = write_tables(tmp_path / "data", **valid_tables)
    pq.write_table(
        pa.table({"pn": ["007"]}), Path(data_dir, "model_predictions.parquet")
    )
    with pytest.raises(SchemaError, match="model_predictions"):
        end_to_end_run(spark, data_dir, output)
    assert not Path(output).exists()


def test_enrichment_with_join_fanout_is_not_published(spark, tmp_path, output):
    duplicate_key_rows = [
        {"app_code": "ZZ", "aircraft_family": family} for family in ("F1", "F2")
    ]
    data_dir = write_tables(tmp_path, **TABLES | {"app_family_map": duplicate_key_rows})
    with pytest.raises(DataCheckError, match="fleet_enrichment has"):
        enrichment.fleet_enrichment(spark, data_dir, output)
    assert (
        Warehouse(spark, output).versions(Layer.PROCESSED, "fleet_enrichment").current()
        is None
    )


def test_loads_are_merged_exactly_once_despite_crashes_and_partial_months(
    spark, tmp_path, output
):
    name = "incremental_demand_merge"
    cutoff = dt.datetime(2025, 11, 1, 3)
    early_rows = [row for row in TABLES["demand_detail"] if row["loaded_at"] < cutoff]
    data_dir = write_tables(tmp_path, demand_detail=early_rows)
    versions = Warehouse(spark, output).versions(
        Layer.PROCESSED, "monthly_demand_by_load"
    )

    with stopped_before_publishing("monthly_demand_by_load/v00002"), pytest.raises(
        SimulatedCrash
    ):
        demand.incremental_demand_merge(spark, data_dir, output)
    assert list(versions.current().manifest["applied"]) == ["history"]
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, data_dir, output), data_dir, name
    )
    assert list(versions.current().manifest["applied"]) == [
        "history",
        "2025-10",
        "2025-11",
    ]

    write_tables(
        tmp_path,
        demand_detail=[
            row for row in TABLES["demand_detail"] if row["loaded_at"] >= cutoff
        ],
    )
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, data_dir, output), data_dir, name
    )
    last_version = versions.current()
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, data_dir, output), data_dir, name
    )
    assert versions.current().folder.name == last_version.folder.name
    assert "v00001" in last_version.manifest["parts"]


def test_merge_includes_late_files_and_skips_already_merged_files(
    spark, tmp_path, output
):
    name = "incremental_demand_merge"
    load_time = dt.datetime(2025, 11, 3)
    first = [demand_row("A", 57, eu_companies=1, loaded_at=load_time)]
    arrivals = [
        ("A", load_time),
        ("A", dt.datetime(2025, 10, 20)),
        ("B", load_time),
        ("C", dt.datetime(2024, 1, 1)),
    ]
    second = [
        demand_row(pn, 57, eu_companies=2, loaded_at=loaded_at)
        for pn, loaded_at in arrivals
    ]
    data_dir = write_tables(tmp_path / "with space", demand_detail=first)
    demand.incremental_demand_merge(spark, data_dir, output)

    # Corrupt the merged file so a re-read would fail. Keep its size and mtime so the job detects no change.
    (merged_file,) = Path(data_dir).glob("*/*.parquet")
    original_stat = merged_file.stat()
    merged_file.write_bytes(bytes(original_stat.st_size))
    os.utime(merged_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_tables(Path(data_dir), demand_detail=second)
    full_dir = write_tables(tmp_path / "whole", demand_detail=first + second)
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, data_dir, output), full_dir, name
    )
    assert_matches_reference_sql(
        Warehouse(spark, output).read(Layer.PROCESSED, "monthly_demand_by_load"),
        full_dir,
        name,
    )

    pq.write_table(make_arrow_table("demand_detail", first * 3), merged_file)
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, data_dir, output), data_dir, name
    )
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, full_dir, output, rebuild=True),
        full_dir,
        name,
    )


def test_renamed_redelivered_archived_and_moved_files_are_merged_once(
    spark, tmp_path, output
):
    first, second, third = (
        [demand_row(pn, index, eu_companies=index) for pn in "AB"]
        for index in (50, 57, 58)
    )
    for rows in (first, first, second):
        data_dir = write_tables(tmp_path / "old place", demand_detail=rows)
    demand.incremental_demand_merge(spark, data_dir, output)

    # In the new directory, the first two files are missing and the third appears twice under different names.
    moved_dir = tmp_path / "new place" / "demand_detail.parquet"
    moved_dir.mkdir(parents=True)
    for name, rows in {
        "renamed": second,
        "sent again": second[::-1],
        "new": third,
    }.items():
        pq.write_table(
            make_arrow_table("demand_detail", rows), moved_dir / f"{name}.parquet"
        )
    full_dir = write_tables(
        tmp_path / "whole", demand_detail=first + first + second + third
    )
    merged_df = demand.incremental_demand_merge(spark, str(moved_dir.parent), output)
    assert_matches_reference_sql(merged_df, full_dir, "incremental_demand_merge")


def test_merge_that_would_lose_or_duplicate_rows_is_rejected(spark, tmp_path, output):
    first, second = (
        [demand_row(pn, index, eu_companies=index) for pn in "ABC"]
        for index in (50, 57)
    )
    for rows in (first, second):
        data_dir = write_tables(tmp_path / "data", demand_detail=rows)
    demand.incremental_demand_merge(spark, data_dir, output)

    rewritten_dir = write_tables(tmp_path / "rewritten", demand_detail=first * 2)
    with pytest.raises(
        DataCheckError,
        match="changed after it was merged, and other merged files are gone",
    ):
        demand.incremental_demand_merge(spark, rewritten_dir, output)
    pq.write_table(
        make_arrow_table("demand_detail", first + second),
        tmp_path / "demand_detail.parquet",
    )
    with pytest.raises(DataCheckError, match="its rows have come again"):
        demand.incremental_demand_merge(spark, str(tmp_path), output)
    assert_matches_reference_sql(
        demand.incremental_demand_merge(spark, data_dir, output),
        data_dir,
        "incremental_demand_merge",
    )


def test_same_size_input_rewrite_restarts_run_from_first_stage(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        **{name: rows for name, rows in TABLES.items() if name != "app_family_map"},
    )
    (tmp_path / "app_family_map.csv").mkdir()
    for family, expected_version in (
        ("F1", "v00001"),
        (None, "v00001"),
        ("F2", "v00002"),
    ):
        if family:
            (tmp_path / "app_family_map.csv" / "map.csv").write_text(
                f"app_code,aircraft_family\nZZ,{family}\n"
            )
        with stopped_before_publishing("demand_classification"), pytest.raises(
            SimulatedCrash
        ):
            end_to_end_run(spark, data_dir, output)
        assert (
            folder(
                Warehouse(spark, output), Layer.PROCESSED, "fleet_family_features"
            ).name
            == expected_version
        )


def test_report_upsert_recovers_from_crash_and_is_idempotent(
    spark, awkward_data, output
):
    versions = Warehouse(spark, output).versions(
        Layer.PROCESSED, "monthly_demand_with_reports"
    )
    with stopped_before_publishing("monthly_demand_with_reports/v00002"), pytest.raises(
        SimulatedCrash
    ):
        reports.report_demand_upsert(spark, awkward_data, output)
    assert all(
        shard.startswith("v00001/")
        for shard in versions.current().manifest["shards"].values()
    )
    for _ in range(2):
        upserted_df = reports.report_demand_upsert(spark, awkward_data, output)
        assert_matches_reference_sql(upserted_df, awkward_data, "report_demand_upsert")


def test_report_upsert_writes_only_when_reports_change(spark, tmp_path, output):
    versions = Warehouse(spark, output).versions(
        Layer.PROCESSED, "monthly_demand_with_reports"
    )
    data_dir = write_tables(
        tmp_path, demand_detail=TABLES["demand_detail"], market_reports=[]
    )
    for new_reports, expected_version in (
        (None, "v00002"),
        (None, "v00002"),
        (TABLES["market_reports"], "v00003"),
    ):
        if new_reports:
            write_tables(tmp_path, market_reports=new_reports)
        upserted_df = reports.report_demand_upsert(spark, data_dir, output)
        assert versions.current().folder.name == expected_version
    assert_matches_reference_sql(upserted_df, data_dir, "report_demand_upsert")


def test_report_ingest_is_idempotent(spark, awkward_data, output):
    for _ in range(2):
        reports.report_ingest(spark, awkward_data, output)
    warehouse = Warehouse(spark, output)
    for name in ("report_months", "report_quotes", "report_repairs", "report_prices"):
        assert_matches_reference_sql(
            warehouse.read(Layer.PROCESSED, name), awkward_data, name
        )
    rejected_rows = warehouse.read(Layer.QUARANTINE, "report_files").collect()
    assert sorted(row.file_name for row in rejected_rows) == [
        "empty.txt",
        "error.txt",
        "nameless.txt",
    ]


def test_quote_feed_ingest_is_idempotent(spark, awkward_data, output):
    for _ in range(2):
        quotes.quote_csv_ingest(spark, awkward_data, output)
    warehouse = Warehouse(spark, output)
    assert_matches_reference_sql(
        warehouse.read(Layer.PROCESSED, "feed_quotes"), awkward_data, "quote_csv_ingest"
    )
    assert_matches_reference_sql(
        warehouse.read(Layer.QUARANTINE, "feed_lines"),
        awkward_data,
        "quote_csv_rejects",
    )


def test_monthly_quotes_reports_filter_counts_and_quarantines_invalid_months(
    spark, awkward_data, output
):
    quotes.monthly_quotes(spark, awkward_data, output)
    warehouse = Warehouse(spark, output)
    tracked_parts = {
        row["provided_pn"] for row in TABLES["demand_detail"] if row["part_date"]
    } - {None}
    valid_months = {
        f"{year}-{month:02d}" for year in range(2020, 2026) for month in range(1, 13)
    }
    assert warehouse.read_document(Layer.REPORTS, "monthly_quotes") == {
        "rows_after_part_filter": sum(
            row["pn"] in tracked_parts for row in TABLES["market_quotes"]
        ),
        "rows_after_date_filter": sum(
            run_reference_sql(awkward_data, "tracked_quote_totals")[
                "n_quotes"
            ].to_pylist()
        ),
    }
    invalid_month_count = sum(
        row["month_text"] not in valid_months for row in TABLES["market_quotes"]
    )
    assert (
        warehouse.read(Layer.QUARANTINE, "quotes_without_month").count()
        == invalid_month_count
    )


def test_catalog_jobs_export_unmatched_parts_and_catalog_as_csv(
    spark, awkward_data, output
):
    matches = catalog.catalog_match(spark, awkward_data, output).collect()
    catalog.catalog_csv_roundtrip(spark, awkward_data, output)
    warehouse = Warehouse(spark, output)
    unmatched_parts = sorted(
        row["pn"] for row in sheet(folder(warehouse, Layer.REPORTS, "unmatched_parts"))
    )
    assert (
        unmatched_parts
        == sorted(row.pn for row in matches if row.match_confidence == "no_match")
        != []
    )
    exported_rows = sheet(folder(warehouse, Layer.FINAL, "catalog_csv"))
    assert list(exported_rows[0]) == ["P/N", "P/N Type Code", "P/N Application Code"]
    expected = [
        [value or "" for value in row.values()] for row in TABLES["pn_assignments"]
    ]
    assert sorted(list(row.values()) for row in exported_rows) == sorted(expected)


def test_part_index_is_stored_as_json(spark, awkward_data, output):
    forecasting.part_index(spark, awkward_data, output)
    files = folder(Warehouse(spark, output), Layer.MODELS, "part_index").glob(
        "part-*.json"
    )
    entries = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    parts = sorted({row["pn"] for row in TABLES["demand_detail"]} - {None})
    assert sorted((entry["part_id"], entry["pn"]) for entry in entries) == list(
        enumerate(parts)
    )
