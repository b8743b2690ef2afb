"""Tests for reading inputs and storing results."""

from __future__ import annotations

import datetime as dt
import os
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.errors import DataCheckError, SchemaError
from sparecast.sources import append_table
from sparecast.sources.filesystem import Location
from sparecast.sources.merge_table import MergeTable
from sparecast.sources.schemas import SCHEMAS
from sparecast.sources.scratch import (
    RollingCheckpoint,
    materialize,
    get_shared_root,
    temporary_table,
)
from sparecast.sources.tables import input_fingerprint, read_table
from sparecast.sources.warehouse import Layer, Warehouse
from tests.tables import make_arrow_table, make_dataframe, write_tables


def test_missing_or_mistyped_column_raises_instead_of_reading_as_null(spark, tmp_path):
    pq.write_table(
        pa.table({"pn": [7], "type_code": ["RTB"]}), tmp_path / "pn_assignments.parquet"
    )
    with pytest.raises(
        SchemaError, match="pn is bigint, not string; column app_code is missing"
    ):
        read_table(spark, str(tmp_path), "pn_assignments")
    with pytest.raises(FileNotFoundError, match="no table fleet_register"):
        read_table(spark, str(tmp_path), "fleet_register")


@pytest.mark.parametrize(
    ("name", "column", "stored_as", "value"),
    [
        ("demand_detail", "eu_companies", pa.int32(), 7),
        (
            "demand_detail",
            "loaded_at",
            pa.timestamp("us", "UTC"),
            dt.datetime(2025, 11, 3, 6),
        ),
        ("sweep_trials", "nhead", pa.int8(), 4),
        ("sweep_trials", "lr", pa.float32(), 0.5),
        ("sweep_trials", "val_mae", pa.int32(), 3),
    ],
)
def test_compatible_types_are_cast_and_extra_columns_dropped(
    spark, tmp_path, name, column, stored_as, value
):
    base_table = (
        make_arrow_table(name, [{}]).drop_columns(column).append_column("note", [["x"]])
    )
    pq.write_table(
        base_table.append_column(column, pa.array([value], stored_as)),
        tmp_path / f"{name}.parquet",
    )
    df = read_table(spark, str(tmp_path), name)
    assert (df.schema, df.first()[column]) == (SCHEMAS[name], value)


def test_csv_columns_resolve_by_name_or_title_and_part_numbers_stay_strings(
    spark, tmp_path
):
    content = (
        b'app_code,note,P/N,P/N Type Code\r\n"A,""3""",x,007,\r\n_,y,12E45,RTB\r\n'
    )
    (tmp_path / "pn_assignments.csv").write_bytes(content)
    rows = read_table(spark, str(tmp_path), "pn_assignments").collect()
    assert rows == [("007", None, 'A,"3"'), ("12E45", "RTB", "_")]


def test_reports_are_read_as_whole_files_with_name_and_modification_time(
    spark, tmp_path
):
    reports_dir = tmp_path / "with space" / "market_reports" / "2025-11"
    reports_dir.mkdir(parents=True)
    texts = {"A+1 (retry).txt": "Part Number - Ø\r\nMonth\r\n", "blank.txt": "\n"}
    (reports_dir / "zero bytes.txt").touch()
    for name, text in texts.items():
        (reports_dir / name).write_bytes(text.encode())
        os.utime(
            reports_dir / name, (0, dt.datetime(2025, 11, 3, tzinfo=dt.UTC).timestamp())
        )
    rows = read_table(spark, str(tmp_path / "with space"), "market_reports").collect()
    assert sorted(rows) == [
        (f"2025-11/{name}", dt.datetime(2025, 11, 3), text)
        for name, text in texts.items()
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long.csv": [
            f"line {number}" if number % 7 else "" for number in range(1, 400)
        ],
        "short.csv": ["only"],
    }
    (tmp_path / "quote_csv_lines").mkdir()
    for name, lines in files.items():
        (tmp_path / "quote_csv_lines" / name).write_bytes(
            "".join(f"{line}\r\n" for line in lines).encode()
        )
    expected = [
        (name, number, line)
        for name, lines in files.items()
        for number, line in enumerate(lines, 1)
    ]
    assert (
        sorted(read_table(spark, str(tmp_path), "quote_csv_lines").collect())
        == expected
    )


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    def get_fingerprint():
        return input_fingerprint(spark, str(tmp_path), "major_families")

    write_tables(tmp_path, major_families=[{"aircraft_family": "A"}])
    initial_fingerprint = get_fingerprint()
    assert get_fingerprint() == initial_fingerprint
    write_tables(tmp_path, major_families=[{"aircraft_family": "B"}])
    assert get_fingerprint() != initial_fingerprint


def test_intermediate_tables_are_written_under_shared_root(spark):
    root = get_shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_temporary_table_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with temporary_table(materialized_df) as temp_df:
        files = [Path(path.removeprefix("file://")) for path in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(file.exists() for file in files)
    assert materialized_df.count() == 3 and not any(file.exists() for file in files)


def test_checkpoint_dir_is_required_unless_session_is_local():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, folder=None)
        context.getCheckpointDir = lambda: context.folder
        context.setCheckpointDir = partial(setattr, context, "folder")
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_root(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_fake_session("yarn", {}))
    session = make_fake_session("local[2]", {})
    assert (
        Path(get_shared_root(session)).is_dir()
        and get_shared_root(session) == session.sparkContext.folder
    )


# Synthetic strings that exercise CSV parser edge cases.
EDGE_CASE_TEXT = st.none() | st.text(
    alphabet='0 ,"\\\r\n\t#\0é\N{WRENCH}\N{ZERO WIDTH NO-BREAK SPACE}', max_size=6
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=40,
        max_size=60,
    )
)
@example(
    [
        ("pn", "type_code", "app_code"),
        (None, None, None),
        ("007", " 1e5 ", "null"),
        ('""', "\r", "\\"),
    ]
)
def test_csv_roundtrip_preserves_text_but_reads_empty_strings_as_null(spark, rows):
    columns = SCHEMAS["pn_assignments"].names
    input_df = make_dataframe(
        spark, "pn_assignments", [dict(zip(columns, row)) for row in rows]
    )
    stored_df = Warehouse(spark).write(Layer.FINAL, "sheet", input_df, "csv")
    expected = [tuple(value or None for value in row) for row in rows]
    assert sorted(map(tuple, stored_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_overwrite_does_not_affect_existing_readers(spark, output):
    warehouse = Warehouse(spark, output)
    original_df = warehouse.write(Layer.PROCESSED, "numbers", spark.range(3))
    warehouse.write(Layer.PROCESSED, "numbers", original_df.where("id > 0"))
    assert (
        original_df.count(),
        warehouse.read(Layer.PROCESSED, "numbers").count(),
    ) == (3, 2)


def test_table_that_fails_validation_is_not_published(spark, output):
    Warehouse(spark, output, inputs="old").write(
        Layer.PROCESSED, "numbers", spark.range(3)
    )
    warehouse = Warehouse(spark, output, inputs="new")
    with pytest.raises(DataCheckError), warehouse.draft(
        Layer.PROCESSED, "numbers", spark.range(9)
    ):
        raise DataCheckError("made up for the test")
    assert not warehouse.is_finished(Layer.PROCESSED, "numbers")
    assert warehouse.read(Layer.PROCESSED, "numbers").count() == 3
    warehouse.write(Layer.PROCESSED, "numbers", spark.range(5))
    assert warehouse.is_finished(Layer.PROCESSED, "numbers")
    assert warehouse.read(Layer.PROCESSED, "numbers").count() == 5


@pytest.fixture
def tens(spark, output):
    """Return a MergeTable of IDs 0 to 29, with ten consecutive IDs per shard."""
    versions = Warehouse(spark, output).versions(Layer.PROCESSED, "tens")
    table = MergeTable(versions, spark.range(0).schema, F.expr("id div 10"))
    table.merge(spark.range(30), DataFrame.unionByName, "feed", 4)
    return table


def test_merge_rewrites_only_affected_shards(spark, tens):
    tens.merge(spark.range(25, 35), DataFrame.unionByName, "feed", 5)
    shard_dirs = {
        "/".join(Path(path).parts[-3:-1]) for path in tens.read().inputFiles()
    }
    assert shard_dirs == {
        "v00001/shard=0",
        "v00001/shard=1",
        "v00002/shard=2",
        "v00002/shard=3",
    }
    assert sorted(row.id for row in tens.read().collect()) == sorted(
        [*range(30), *range(25, 35)]
    )


def test_version_is_superseded_only_when_all_its_shards_are_replaced(spark, tens):
    tens.merge(spark.range(15), DataFrame.unionByName, "feed", 5)
    assert tens.versions.superseded() == []
    tens.merge(spark.range(15, 30), DataFrame.unionByName, "feed", 6)
    assert [Path(path).name for path in tens.versions.superseded()] == ["v00001"]


def test_merge_is_idempotent_and_rejects_earlier_offsets(spark, tens):
    assert not tens.merge(spark.range(30), DataFrame.unionByName, "feed", 4)
    with pytest.raises(DataCheckError, match="went back"):
        tens.merge(spark.range(30), DataFrame.unionByName, "feed", 3)
    assert (tens.read().count(), tens.applied()) == (30, {"feed": 4})


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, tens):
    def merge_with_failure(target_df, updates_df):
        return target_df.unionByName(updates_df).where(
            F.assert_true(F.col("id") != 31, "made-up failure").isNull()
        )

    with pytest.raises(Exception, match="made-up failure"):
        tens.merge(spark.range(25, 35), merge_with_failure, "feed", 5)
    assert (tens.read().count(), tens.applied()) == (30, {"feed": 4})
    assert tens.merge(spark.range(25, 35), DataFrame.unionByName, "feed", 5)
    assert tens.read().count() == 40


def test_append_is_idempotent_and_compacts_parts_by_level(spark, output, monkeypatch):
    monkeypatch.setattr(append_table, "PARTS_PER_LEVEL", 2)
    warehouse = Warehouse(spark, output)
    batch_df = spark.range(3).selectExpr("id", "id AS amount")
    table = warehouse.append_table(
        Layer.PROCESSED, "sums", batch_df.schema, ["id"], {"amount": "sum(amount)"}
    )
    assert [
        table.append(batch_df, "feed", offset) for offset in (0, 1, 1, 2, 3, 4)
    ] == [True, True, False, *[True] * 3]
    assert sorted(warehouse.read(Layer.PROCESSED, "sums").collect()) == [
        (0, 0),
        (1, 5),
        (2, 10),
    ]
    assert table.versions.current().manifest["parts"] == {"v00007": 2, "v00008": 0}
    assert len(table.versions.superseded()) == 6


def test_current_version_lookup_needs_no_directory_listing_or_older_versions(
    spark, output, monkeypatch
):
    monkeypatch.delattr(Location, "children")
    versions = Warehouse(spark, output).versions(Layer.PROCESSED, "numbers")
    version_dirs = [versions.next_folder() for _ in range(21)]
    assert versions.current() is None
    versions.publish(version_dirs[18], {})
    assert (versions.current().folder.name, versions.next_folder().name) == (
        "v00019",
        "v00022",
    )


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = RollingCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    second_df = checkpoint.store(first_df.selectExpr("id + 1 AS id"))
    files = [Location(spark, df.inputFiles()[0]) for df in (first_df, second_df)]
    assert [file.exists() for file in files] == [False, True] and sorted(
        second_df.collect()
    ) == [(1,), (2,), (3,)]
    checkpoint.close()
    assert not files[1].exists()
