"""Test sketches, sampling and fitted ensembles against exact or brute-force results."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparecast.operators.catalog import estimate_overlap
from sparecast.operators.fleet import DISTINCT_COUNTS, estimate_family_features
from sparecast.operators.sketches import estimate_quantiles
from sparecast.plans.catalog import approx_part_overlap
from sparecast.plans.fleet import approx_family_features
from sparecast.plans.market import approx_market_quantiles, market_sample
from tests.awkward import make_edge_case_tables
from tests.comparison import run_reference_sql, run_sql
from tests.plans import physical_plan
from tests.tables import collect_by_key, write_tables


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def complete_predictions(data, dataset):
    predictions = run_reference_sql(data, "finite_predictions").to_pandas()
    return predictions[
        predictions.is_complete & (predictions.dataset == dataset)
    ].sort_values(["pn", "month_index"])


def test_family_estimates_are_close_to_exact_features(spark, data):
    estimates = collect_by_key(approx_family_features(spark, data), "aircraft_family")
    aircraft = (
        run_reference_sql(data, "fleet_cleaning").to_pandas().query("status == 'kept'")
    )
    families = run_reference_sql(data, "fleet_family_features").to_pylist()
    assert len(estimates) == len(families)
    for exact in families:
        estimate = estimates[exact["aircraft_family"]]
        ages = aircraft.age_years[aircraft.aircraft_family == exact["aircraft_family"]]
        assert estimate.fleet_count == exact["fleet_count"]
        assert all(
            estimate[name] == pytest.approx(exact[name], rel=0.05)
            for name in DISTINCT_COUNTS
        )
        assert (
            max(
                (ages < estimate.age_median).mean(), (ages > estimate.age_median).mean()
            )
            <= 0.51
        )


def test_estimates_stay_accurate_far_beyond_sketch_capacity(spark):
    aircraft = spark.range(1_000_000, numPartitions=20).selectExpr(
        "'F' AS aircraft_family",
        "'kept' AS status",
        "double(id) AS age_years",
        "string(id) AS current_operator",
        "string(id % 5000) AS current_owner",
        "string(null) AS country",
    )
    family = estimate_family_features(aircraft).first()
    assert family[1:5] == pytest.approx((1_000_000, 1_000_000, 5000, 0), rel=0.03)
    assert family.age_median == pytest.approx(500_000, abs=1000)
    estimates = dict(
        estimate_quantiles(aircraft, ["age_years"], (25, 95))
        .select("pct_level", "estimate")
        .collect()
    )
    assert estimates == pytest.approx({25: 250_000, 95: 950_000}, abs=1000)


@pytest.mark.parametrize("job", [approx_family_features, market_sample])
def test_empty_input_returns_no_rows(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_empty_market_data_returns_a_row_per_quantile(spark, empty_data):
    assert [
        row[2:] for row in approx_market_quantiles(spark, empty_data).collect()
    ] == [(0, None)] * 24


@pytest.mark.parametrize("folder", ["medium_data", "awkward_data", "empty_data"])
def test_overlap_is_exact_within_sketch_capacity(spark, request, folder):
    data = request.getfixturevalue(folder)
    row_counts_sql = """SELECT (SELECT count(pn) FROM demand_detail WHERE part_date IS NOT NULL) AS demand_rows,
        (SELECT count(pn) FROM pn_assignments) AS catalog_rows"""
    exact = (
        run_sql(data, row_counts_sql).to_pylist()[0]
        | run_reference_sql(data, "part_overlap").to_pylist()[0]
    )
    assert approx_part_overlap(spark, data).first().asDict().items() <= exact.items()


@pytest.mark.parametrize(
    ("demand", "shared"),
    [(200_000, 90_000), (40, 25)],
    ids=["similar sides", "tiny side"],
)
def test_overlap_stays_accurate_beyond_sketch_capacity(spark, demand, shared):
    def make_parts(start, count):
        return spark.range(start, start + count).select(
            F.col("id").cast("string").alias("pn")
        )

    estimate = estimate_overlap(
        make_parts(shared - demand, demand), make_parts(0, 900_000)
    ).first()
    assert estimate[:2] == (demand, 900_000)
    assert estimate[2:4] == pytest.approx((demand, 900_000), rel=0.03)
    assert estimate.shared_parts == pytest.approx(shared, abs=0.05 * demand)


def test_overlap_uses_broadcast_join_without_shuffling_large_catalog(spark):
    catalog = spark.range(1_520_000).selectExpr("string(id) AS pn")
    estimate = estimate_overlap(
        spark.range(409 - 987, 409).selectExpr("string(id) AS pn"), catalog
    )
    assert "BroadcastHashJoin" in physical_plan(
        estimate
    ) and "hashpartitioning(pn" not in physical_plan(estimate)
    assert estimate.first()[2:] == (987, pytest.approx(1_520_000, rel=0.03), 409)


def test_sample_depends_on_seed_but_not_file_layout(spark, awkward_data, tmp_path):
    rows = make_edge_case_tables()["demand_detail"][::-1]
    for file_index in range(3):
        write_tables(tmp_path, demand_detail=rows[file_index::3])

    def collect_sample(data, **options):
        return set(market_sample(spark, str(data), **options).collect())

    assert (
        collect_sample(awkward_data, size=50)
        == collect_sample(tmp_path, size=50)
        != collect_sample(tmp_path, size=50, seed=1)
    )
    assert (
        len(collect_sample(awkward_data))
        == run_reference_sql(awkward_data, "monthly_demand").num_rows
    )
