"""Tests that bucketing by part and partitioning by year let downstream jobs avoid shuffles and prune reads."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparecast.plans.forecasting import trained_predictions
from sparecast.plans.full_run import end_to_end_run
from sparecast.plans.part_store import read_part_store, recent_demand_change
from sparecast.sources.warehouse import Layer, Warehouse
from tests.comparison import assert_matches_reference_sql
from tests.plans import physical_plan
from tests.tables import demand_row, write_tables

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def current(spark, output, name):
    return Warehouse(spark, output).versions(Layer.PROCESSED, name).require_current()


def test_bucketed_tables_support_pruning_and_shuffle_free_joins_and_windows(
    spark, small_data, tmp_path
):
    output = str(tmp_path / "it's 100% stored")
    monthly_df, codes_df, _ = read_part_store(spark, small_data, output, buckets=4)
    running_total = F.sum("eu_companies").over(
        Window.partitionBy("pn").orderBy("part_date")
    )
    plan = physical_plan(
        monthly_df.join(codes_df, "pn", "left").withColumn("running", running_total)
    )
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert "SelectedBucketsCount: 1 out of 4" in physical_plan(
        monthly_df.where("pn = '007'").groupBy("pn").count()
    )

    # Drop the catalog entries to simulate a new session. Corrupt the older partitions so that reading them would fail.
    for name in ("demand_by_part", "codes_by_part"):
        spark.sql(
            f"DROP TABLE {current(spark, output, name).manifest['layout']['table']}"
        )
    old_files = list(
        Path(current(spark, output, "demand_by_part").folder.path).glob(
            "year=202[12]/*.parquet"
        )
    )
    for file in old_files:
        file.write_bytes(bytes(file.stat().st_size))
    change_df = recent_demand_change(spark, small_data, output, buckets=4)
    plan = physical_plan(change_df)
    assert (
        len(old_files) == 2 * 4
        and "Exchange" not in plan
        and re.search(r"PartitionFilters: \[.*year#\d+ >= 2023", plan)
    )
    assert_matches_reference_sql(change_df, small_data, "recent_demand_change")


def test_rebuilds_only_tables_with_changed_inputs(spark, tmp_path, output):
    data = write_tables(
        tmp_path, demand_detail=[demand_row("A", 1)], pn_assignments=[{"pn": "A"}]
    )
    read_part_store(spark, data, output, buckets=2)
    write_tables(tmp_path, demand_detail=[demand_row("B", 20)])
    assert read_part_store(spark, data, output, buckets=2).monthly.count() == 2
    versions = [
        current(spark, output, name).folder.name
        for name in ("demand_by_part", "codes_by_part")
    ]
    assert versions == ["v00002", "v00001"]


@pytest.fixture
def shuffled(configure, monkeypatch):
    """Count hash exchanges per written table, including bucketing, under Spark's default co-partitioning rules."""
    configure(
        {
            "spark.sql.requireAllClusterKeysForCoPartition": "true",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    exchange_counts = {}
    original_draft = Warehouse.draft

    def draft_spy(warehouse, layer, table, df, *options):
        bucketed_df = (
            df.repartition(warehouse.buckets, "pn")
            if warehouse.buckets and "pn" in df.columns
            else df
        )
        exchange_counts[table] = physical_plan(bucketed_df).count(
            "Exchange hashpartitioning"
        )
        return original_draft(warehouse, layer, table, df, *options)

    monkeypatch.setattr(Warehouse, "draft", draft_spy)
    return exchange_counts
