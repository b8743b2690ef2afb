"""Physical plan tests for performance regressions that would go unnoticed on small datasets."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from sparecast.cli import discover_jobs
from sparecast.operators import quote_feed
from sparecast.operators.catalog import best_codes
from sparecast.operators.classification import classify
from sparecast.plans import forecasting
from sparecast.plans.demand import summarise_export
from sparecast.sources.tables import read_table
from tests.plans import physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(spark, small_data, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: physical_plan(discover_jobs()[name](spark, small_data))


@pytest.mark.parametrize(
    ("operator", "table"), [(classify, "demand_detail"), (best_codes, "pn_assignments")]
)
def test_partial_aggregation_precedes_single_shuffle(
    spark, small_data, operator, table
):
    plan = physical_plan(operator(read_table(spark, small_data, table)))
    assert (
        plan.count("Exchange") == 1
        and "partial_" in plan.split("Exchange")[1]
        and "Window" not in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "demand_gaps",
        "demand_calendar_fill",
        "temporal_split",
        "empirical_quantile_forecast",
    ],
)
def test_per_part_windows_run_after_monthly_aggregation(plan_of, name):
    window_input_plan = plan_of(name).rsplit("Window ", 1)[1]
    assert re.search(
        r"HashAggregate\(keys=\[pn#\d+, part_date#\d+\], functions=\[partial_",
        window_input_plan,
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("temporal_split", 2),
        ("per_part_arima", 2),
        ("report_months", 1),
        ("report_prices", 1),
    ],
)
def test_downstream_steps_reuse_partitioning_by_part(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


@pytest.mark.parametrize(
    "name", ["top_part_trends", "family_watchlists", "report_quotes"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(name))


@pytest.mark.parametrize(
    "name",
    ["date_coverage", "class_summary", "quote_fill_by_tightness", "fleet_quadrants"],
)
def test_global_aggregates_use_subquery_instead_of_cross_join(plan_of, name):
    plan = plan_of(name)
    assert "Subquery" in plan and not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        (
            "temporal_split",
            "pn:string,part_date:date,eu_companies:bigint",
            "IsNotNull(part_date)",
        ),
        (
            "fleet_exclusions",
            "aircraft_family:string,build_year:string,search_age:string",
            "PushedFilters: []",
        ),
        ("part_overlap", "pn:string", "IsNotNull(pn)"),
    ],
)
def test_scans_prune_columns_and_push_down_filters(plan_of, name, columns, pushed):
    plan = plan_of(name)
    assert f"ReadSchema: struct<{columns}>" in plan and pushed in plan


def test_filtering_does_not_reparse_feed_lines(spark, small_data):
    rejected_df = quote_feed.filter_rejected_lines(
        quote_feed.parse_feed(read_table(spark, small_data, "quote_csv_lines"))
    )
    plan = physical_plan(rejected_df)
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan


@pytest.mark.parametrize("name", ["report_months", "report_prices"])
def test_report_is_split_into_lines_once(plan_of, name):
    assert plan_of(name).count("split(report_text") == 1


def test_reconciliation_pushes_down_report_date_filter(plan_of):
    assert "GreaterThanOrEqual(part_date," in plan_of("report_reconciliation")


def test_monthly_totals_and_classes_do_not_rescan_source(spark, small_data):
    summary = summarise_export(read_table(spark, small_data, "demand_detail"))
    assert not any(
        "demand_detail" in path
        for path in summary.totals.join(summary.classes, "pn").inputFiles()
    )


def test_temporal_split_uses_single_window_operator(plan_of):
    assert plan_of("temporal_split").count("Window ") == 1


def test_model_input_write_parallelism_scales_with_row_count(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(forecasting, "MAX_MONTHS_PER_TASK", 100)
    inputs_df, _ = forecasting.read_inputs_and_mapping(spark, small_data)
    assert len(inputs_df.inputFiles()) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_boosted_forecast_aggregates_errors_over_holdout_rows_only(spark, small_data):
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "agg", autospec=True, side_effect=df_class.agg
    ) as agg_spy:
        forecast_df = forecasting.boosted_quantile_forecast(
            spark, small_data, settings={"trees": 1}
        )
    (evaluated_df,) = (
        call.args[0] for call in agg_spy.call_args_list if "q90" in call.args[0].columns
    )
    assert sorted(evaluated_df.select(forecast_df.columns).collect()) == sorted(
        forecast_df.where("dataset != 'Train'").collect()
    )
    assert "Filter" in physical_plan(evaluated_df).split("ArrowEvalPython")[1]
