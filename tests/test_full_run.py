"""Tests that the end-to-end run enforces data quality checks even though it skips redundant reads and computation."""

from __future__ import annotations

import pytest

from sparecast.errors import DataCheckError
from sparecast.plans import demand
from sparecast.plans.full_run import end_to_end_run
from sparecast.sources.warehouse import Layer, Warehouse
from tests.tables import demand_row, make_dataframe, prediction_row, write_tables

PARTS = [f"{i:03d}" for i in range(50)]
SPLITS = {57: "", 58: "Train", 59: "Validation", 60: "Test"}
TABLES = {
    "demand_detail": [
        demand_row(pn, index)
        for pn in (*PARTS, "007", "", None)
        for index in range(1, 61)
    ],
    "model_predictions": [
        prediction_row(pn, index, split, None if pn == "007" else 3.0, 1.0, 2.0)
        for pn in (*PARTS, "unknown")
        for index, split in SPLITS.items()
    ],
    "pn_assignments": [{"pn": "007", "app_code": "ZZ"}],
    "app_family_map": [],
    "fleet_register": [],
}


def test_run_fails_on_enrichment_join_fanout(spark, tmp_path):
    duplicate_mappings = [
        {"app_code": "ZZ", "aircraft_family": family} for family in ("F1", "F2")
    ]
    with pytest.raises(
        DataCheckError, match="fleet_enrichment has 3120 rows instead of 3060"
    ):
        end_to_end_run(
            spark,
            write_tables(tmp_path, **TABLES | {"app_family_map": duplicate_mappings}),
        )


def test_monthly_table_with_conflicting_demand_classes_is_not_published(spark, output):
    warehouse = Warehouse(spark, output)
    rows = [("007", demand_type, 1.0, 0.0) for demand_type in ("Smooth", None)]
    classes_df = spark.createDataFrame(
        rows, "pn string, demand_type string, adi double, cv2 double"
    )
    with pytest.raises(DataCheckError, match="several values"):
        demand.store_monthly_table(
            warehouse,
            make_dataframe(spark, "demand_detail", [demand_row("007", 1)]),
            classes_df,
        )
    assert warehouse.versions(Layer.PROCESSED, "demand_preparation").current() is None
