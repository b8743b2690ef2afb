"""Test forecast metrics, ensembles and report parsing against hand-computed values."""

from __future__ import annotations

import datetime as dt

import pytest

from sparecast.operators import accuracy, report_counts, reports
from sparecast.plans.forecasting import intermittent_demand_forecast
from tests.tables import (
    collect_by_key,
    demand_row,
    format_fixed_width,
    make_dataframe,
    month,
    prediction_row,
    report_row,
    write_tables,
)

METRICS = "dataset string, metric string, model_a double, model_b double, ensemble_avg double, ensemble_weighted double"


@pytest.fixture
def predictions(spark):
    """Model a predicts 10 with intervals [9, 11] and [8, 12]; actuals fall on a bound, between bounds, and outside both."""
    rows = [
        prediction_row("A", month_index, "Test", actual, 10.0, actual)
        for month_index, actual in enumerate((11.0, 8.5, 16.0))
    ]
    return make_dataframe(spark, "model_predictions", rows)


def classes(spark, **demand_type_by_part):
    return spark.createDataFrame(
        list(demand_type_by_part.items()), "pn string, demand_type string"
    )


def make_current_report(spark, *lines):
    return reports.get_latest_reports(
        make_dataframe(
            spark, "market_reports", [report_row("a", 1, ["Part Number - 007", *lines])]
        )
    )


def test_segment_metrics_pool_rows_and_lag_across_parts(spark):
    values = [
        ("A", 1, 0.0, 0.49),
        ("A", 2, 4.0, 2.0),
        ("B", 1, 0.0, 0.5),
        ("B", 2, 2.0, 0.01),
    ]
    predictions_df = make_dataframe(
        spark,
        "model_predictions",
        [
            prediction_row(pn, month_index, "Test", actual, predicted, actual)
            for pn, month_index, actual, predicted in values
        ],
    )
    segments_df = accuracy.explode_by_demand_class(
        predictions_df, classes(spark, A="Smooth")
    )
    segment_metrics = collect_by_key(
        accuracy.compute_point_accuracy(
            segments_df, ["demand_type"], accuracy.model_prediction_columns()
        ),
        "demand_type",
        "model",
    )
    assert {demand_type for demand_type, _ in segment_metrics} == {
        "Smooth",
        "Unknown",
        "ALL",
    }
    overall = segment_metrics["ALL", "a"]
    assert (overall.mae, overall.wape, overall.bias, overall.mase) == pytest.approx(
        (1.245, 0.83, -0.75, 1.245 / (10 / 3))
    )
    assert (overall.directional_accuracy, overall.zero_hit_rate) == pytest.approx(
        (2 / 3, 0.5)
    )
    within_part = collect_by_key(
        accuracy.compute_within_part_accuracy(
            predictions_df, accuracy.model_prediction_columns()
        ),
        "model",
    )["a"]
    assert (within_part.mase, within_part.directional_accuracy) == pytest.approx(
        (1.245 / 3, 0.5)
    )


def test_best_model_and_ensemble_gain_respect_metric_direction(spark):
    rows = [
        ("mae", 1.0, 2.0, 4.0, 3.0),
        ("r2", 0.1, 0.8, 0.5, 0.4),
        ("rmse", 2.0, 2.0, 2.0, 1.0),
    ]
    rows += [
        ("picp_50", 0.5, 0.5, 0.0, 0.9),
        ("winkler_50", *[None] * 4),
        ("bias", 0.0, 1.0, 2.0, 3.0),
    ]
    metrics_df = spark.createDataFrame([("Test", *row) for row in rows], METRICS)
    assert {
        row.metric: row[2:] for row in accuracy.select_best_models(metrics_df).collect()
    } == {
        "mae": ("model_a", 1),
        "r2": ("model_b", 0.8),
        "rmse": ("ensemble_avg", 2),
        "picp_50": ("model_b", 0.5),
        "winkler_50": (None, None),
    }
    gains = {
        row.metric: row.improvement_pct
        for row in accuracy.compute_weighted_ensemble_gain(metrics_df).collect()
    }
    assert gains == pytest.approx(
        {"mae": 25, "r2": -20, "rmse": 50, "picp_50": 0, "winkler_50": None}
    )


def test_intermittent_forecast_smooths_demand_size_interval_and_probability(
    spark, tmp_path
):
    rows = [
        demand_row("A", month_index, eu_companies=count)
        for month_index, count in ((1, 0), (2, 10), (5, 20))
    ]
    forecasts = collect_by_key(
        intermittent_demand_forecast(spark, write_tables(tmp_path, demand_detail=rows)),
        "part_date",
    )
    assert [forecasts[month(month_index)].actual for month_index in range(1, 7)] == [
        0,
        10,
        0,
        0,
        20,
        None,
    ]
    assert forecasts[month(2)][3:] == (None, None, 0, 0, 0, 0)
    assert forecasts[month(3)][3:] == pytest.approx((10, 2, 0.1, 5, 4.75, 1))
    assert forecasts[month(6)][3:] == pytest.approx(
        (11, 2.1, 0.1729, 11 / 2.1, 0.95 * 11 / 2.1, 11 * 0.1729)
    )


def test_title_inside_open_section_is_parsed_as_data_row(spark):
    published_line = format_fixed_width(
        (14, 25, 25, 25, 10), "02/29/24", "ACME", "PUMP", "net", "NE", "12.5/ea"
    )
    suggested_line = format_fixed_width(
        (14, 25, 45, 45), "02/30/24", "", "VALVE", "list", "CALL/"
    )
    published_section = ["Published Prices", "header", published_line]
    suggested_section = ["Other Suggested Prices", "header", suggested_line]
    prices_by_line = collect_by_key(
        reports.price_lists(
            make_current_report(
                spark,
                "",
                *published_section,
                *suggested_section,
                "",
                *suggested_section,
            )
        ),
        "line_no",
    )
    kinds = {line_no: row.kind for line_no, row in prices_by_line.items()}
    assert kinds == dict.fromkeys((5, 6, 7, 8), "published") | {12: "suggested"}
    assert prices_by_line[5][3:] == (
        dt.date(2024, 2, 29),
        "ACME",
        "PUMP",
        "net",
        "NE",
        12.5,
        "EA",
    )
    assert prices_by_line[12][3:] == (None, None, "VALVE", "list", None, None, None)


def test_repair_history_parses_fixed_width_fields(spark):
    widths = (14, 25, 15, 15, 10)
    full_width_line = format_fixed_width(
        widths, "11/03/25", "D" * 25, "S" * 15, "123456789012.25", "1234567.50", "21"
    )
    malformed_line = format_fixed_width(widths, *"????", "1", "1.5")
    repairs_df = reports.repair_history(
        make_current_report(
            spark, "MROHistory", "header", full_width_line, malformed_line
        )
    )
    assert sorted(row[1:] for row in repairs_df.collect()) == [
        (4, dt.date(2025, 11, 3), "D" * 25, "S" * 15, 123456789012.25, 1234567.5, 21),
        (5, None, "?", "?", None, 1, None),
    ]


def test_reconciliation_counts_new_matching_and_mismatched_cells(spark):
    lines = [
        "Month\t01/21\t02/21\t03/21\t04/21\t05/21\t12 Mo. Avg.",
        "Part Number Inquiries",
        "End User",
    ]
    cells_df = reports.month_cells(
        make_current_report(spark, *lines, "Companies\t5\t1\t9\t4\tN/A\t3")
    )
    exported_rows = [
        demand_row("007", month_index, eu_companies=count)
        for month_index, count in ((1, 2), (1, 3), (2, 8), (3, 7), (5, 1))
    ]
    reconciliation_df = report_counts.reconcile_counts(
        cells_df, make_dataframe(spark, "demand_detail", exported_rows)
    )
    assert reconciliation_df.collect() == [("007", "eu_companies", 4, 1, 1, 2, 7)]
