"""Tests for the forecasting models: holdout accuracy, data leakage, edge cases and persistence."""

from __future__ import annotations

import subprocess
import sys
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from sparecast.functions.forecasts import Forecast, model_columns
from sparecast.models import arima
from sparecast.plans import forecasting, outlook
from sparecast.sources.schemas import SCHEMAS
from sparecast.sources.warehouse import Layer, Warehouse
from tests.awkward import make_edge_case_tables
from tests.forecasts import (
    KEY,
    QUANTILES,
    FAST_TREE_SETTINGS,
    assert_valid_quantiles,
    series,
    table,
)
from tests.tables import collect_by_key, demand_row, month, write_tables

MODELS = {
    forecasting.BOOSTED: forecasting.boosted_quantile_forecast,
    forecasting.ATTENTION: forecasting.attention_quantile_forecast,
}


@pytest.fixture(scope="module")
def trained(spark, medium_data, tmp_path_factory):
    """Train both models on realistic data and return the warehouse and the comparison metrics by model."""
    output = str(tmp_path_factory.mktemp("trained"))
    return Warehouse(spark, output), collect_by_key(
        forecasting.baseline_comparison(spark, medium_data, output), "model"
    )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_forecasts_are_calibrated_and_beat_naive_baseline(
    trained, medium_data, model
):
    warehouse, _ = trained
    forecasts = table(warehouse.read(Layer.PREDICTIONS, model))
    actuals = series(medium_data)
    pd.testing.assert_frame_equal(
        forecasts[forecasting.BASE_COLUMNS], actuals[forecasting.BASE_COLUMNS]
    )
    assert_valid_quantiles(forecasts)
    test = forecasts.join(actuals[["previous", "scale"]]).query("dataset == 'Test'")
    assert 0.75 <= test.actual.between(test.q10, test.q90).mean() <= 0.9
    assert 0.43 <= test.actual.between(test.q25, test.q75).mean() <= 0.7
    valid = test.dropna()
    mase = {
        name: ((valid[name] - valid.actual).abs() / valid.scale).mean()
        for name in ("prediction", "previous")
    }
    assert mase["prediction"] < 0.9 * mase["previous"]

    metrics = warehouse.read_document(Layer.METRICS, f"{model}_run")
    assert metrics["settings"] and metrics["validation_mae"] > 0
    abs_error = (test.prediction - test.actual).abs()
    assert metrics["test_mae"] == pytest.approx(abs_error.mean())
    assert metrics["test_wape"] == pytest.approx(abs_error.sum() / test.actual.sum())
    assert metrics["test_r2"] == pytest.approx(
        1 - (abs_error**2).mean() / test.actual.var(ddof=0)
    )
    assert metrics["test_mase"] == pytest.approx(
        abs_error.mean() / (valid.actual - valid.previous).abs().mean()
    )


def test_boosted_trees_beat_baseline_level(spark, trained, medium_data):
    metrics = trained[0].read_document(Layer.METRICS, f"{forecasting.BOOSTED}_run")
    test_df = forecasting.read_model_inputs(spark, medium_data).where(
        "dataset = 'Test'"
    )
    assert metrics["fitted_trees"] == metrics["settings"]["trees"]
    assert (
        metrics["test_mae"]
        < 0.98 * test_df.selectExpr("avg(abs(level * level - actual))").first()[0]
    )


def test_attention_forecasts_are_independent_of_cluster_size(
    spark, trained, medium_data
):
    warehouse, _ = trained
    assert (
        warehouse.read_document(Layer.METRICS, f"{forecasting.ATTENTION}_run")[
            "settings"
        ]["copies"]
        >= 1
    )
    with mock.patch.object(SparkContext, "defaultParallelism", 1000):
        rerun = table(forecasting.attention_quantile_forecast(spark, medium_data))
    pd.testing.assert_frame_equal(
        rerun,
        table(warehouse.read(Layer.PREDICTIONS, forecasting.ATTENTION)),
        atol=1e-5,
    )


def test_ensemble_averages_saved_models_at_each_horizon(
    spark, trained, medium_data, configure
):
    warehouse, _ = trained
    forecasts = outlook.ensemble_horizon_forecast(
        spark, medium_data, warehouse.root.path
    ).toPandas()
    actuals = series(medium_data)
    report = warehouse.read_document(Layer.REPORTS, "ensemble_horizon_forecast")
    assert (report["months_ahead"], report["model_a"][-6:], report["model_b"][-6:]) == (
        3,
        "v00001",
        "v00001",
    )
    a, b = (
        forecasts[model_columns(model)].set_axis(Forecast._fields, axis=1)
        for model in "ab"
    )
    assert_valid_quantiles(pd.concat([a, b]))
    np.testing.assert_allclose(forecasts[QUANTILES], (a + b)[QUANTILES] / 2)
    recent_mean = (
        actuals[actuals.month_index > actuals.month_index.max() - 12]
        .groupby("pn")
        .actual.mean()
    )
    for horizon, group in forecasts.set_index("pn").groupby("horizon"):
        assert sorted(group.index) == sorted(set(actuals.pn))
        assert set(group.forecast_month) == {month(actuals.month_index.max() + horizon)}
        assert (group.prediction / recent_mean[recent_mean >= 5]).dropna().between(
            0.5, 2
        ).mean() >= 0.9
    assert (
        forecasts.groupby("pn").prediction.nunique()[
            recent_mean[recent_mean >= 5].index
        ]
        == 3
    ).mean() > 0.9

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    extended = outlook.ensemble_horizon_forecast(
        spark, medium_data, warehouse.root.path, months_ahead=5
    ).toPandas()
    joined = forecasts.merge(extended, on=["pn", "horizon"])
    np.testing.assert_allclose(joined.prediction_x, joined.prediction_y, atol=1e-4)


def test_demand_class_models_are_trained_independently(spark, tmp_path, output):
    def make_part_rows(pn, months, inquiries_fn, base):
        return [
            demand_row(pn, n, eu_inquiries=inquiries_fn(n), eu_companies=base + n % 5)
            for n in range(1, months + 1)
        ]

    def run_forecast(name, erratic_base, output_dir=None):
        rows = make_part_rows("steady", 30, lambda n: 5, 9) + make_part_rows(
            "wild", 20, lambda n: 1 + 90 * (n == 3), erratic_base
        )
        tables = {name: [] for name in SCHEMAS} | {
            "demand_detail": rows + make_part_rows("new", 3, lambda n: 0, 1)
        }
        return table(
            forecasting.per_class_forecast(
                spark,
                write_tables(tmp_path / name, **tables),
                output_dir,
                FAST_TREE_SETTINGS,
            )
        )

    original = run_forecast("first", 2, output)
    modified = run_forecast("second", 700)
    expected_train_sizes = {
        ("steady", "Smooth", 24),
        ("wild", "Erratic", 14),
        ("new", "Intermittent", 0),
    }
    assert (
        set(zip(original.pn, original.demand_type, original.n_train))
        == expected_train_sizes
    )
    assert_valid_quantiles(original.query("n_train > 0"))
    assert original.query("n_train == 0")[QUANTILES].isna().all(axis=None)
    pd.testing.assert_frame_equal(
        original.query("pn == 'steady'"), modified.query("pn == 'steady'")
    )
    metrics = Warehouse(spark, output).read_document(
        Layer.METRICS, "boosted_forecaster_erratic_run"
    )
    assert (metrics["demand_type"], metrics["fitted_trees"]) == (
        "Erratic",
        3,
    ) and metrics["validation_mase"] > 0


def test_comparison_evaluates_all_models_on_same_rows(trained, medium_data):
    warehouse, comparison = trained
    assert set(comparison) == {"boosted", "attention", "arima", "sarima"}
    assert {row.n_rows for row in comparison.values()} == {
        (series(medium_data).dataset == "Test").sum()
    }
    for name in ("boosted", "attention"):
        metrics = warehouse.read_document(Layer.METRICS, f"{name}_forecaster_run")
        assert comparison[name].mae == pytest.approx(metrics["test_mae"])
        assert comparison[name].mae < comparison["arima"].mae


def test_next_month_forecast_uses_saved_model_and_tracks_recent_demand(
    spark, trained, medium_data
):
    warehouse, _ = trained
    forecasts = table(
        outlook.next_month_forecast(spark, medium_data, warehouse.root.path)
    ).set_index("pn")
    assert (
        warehouse.versions(Layer.MODELS, forecasting.BOOSTED)
        .require_current()
        .folder.name
        == "v00001"
    )
    assert_valid_quantiles(forecasts)
    actuals = series(medium_data)
    recent_mean = (
        actuals[actuals.month_index > actuals.month_index.max() - 12]
        .groupby("pn")
        .actual.mean()
    )
    assert (forecasts.prediction / recent_mean[recent_mean >= 5]).dropna().between(
        0.5, 2
    ).mean() >= 0.9


def test_reloaded_model_has_no_training_serving_skew(spark, tmp_path, output):
    tables = make_edge_case_tables()
    # Demand class depends only on inquiries. Zero them so that dropping the last month cannot change any class.
    rows = [{**row, "eu_inquiries": 0} for row in tables["demand_detail"]]
    history_rows = [row for row in rows if row["part_date"] != month(58)]
    full_data = write_tables(tmp_path / "full", **tables | {"demand_detail": rows})
    unseen_row = demand_row("UNSEEN", 3, eu_companies=4)
    history_data = write_tables(
        tmp_path / "earlier", **tables | {"demand_detail": [*history_rows, unseen_row]}
    )

    forecasts_df = forecasting.boosted_quantile_forecast(spark, full_data, output)
    expected = table(forecasts_df.where("month_index = 58 and pn != 'ONCE'"))
    next_month = table(
        outlook.next_month_forecast(spark, history_data, output)
    ).set_index("pn")
    np.testing.assert_allclose(
        next_month.loc[expected.pn, QUANTILES], expected[QUANTILES], rtol=1e-12
    )

    latest = series(history_data).groupby("pn").last()
    assert (next_month.forecast_month == month(58)).all()
    assert next_month.last_month.equals(
        latest.part_date
    ) and next_month.last_actual.equals(latest.actual)
    assert_valid_quantiles(next_month)


@pytest.mark.parametrize("model", MODELS)
def test_holdout_targets_do_not_leak_into_earlier_forecasts(
    spark, awkward_data, tmp_path, model
):
    actuals = series(awkward_data)
    tables = make_edge_case_tables()
    is_test = actuals.dataset == "Test"
    test_keys = set(zip(actuals.pn[is_test], actuals.part_date[is_test]))
    for row in tables["demand_detail"]:
        if (row["pn"], row["part_date"]) in test_keys:
            row.update(eu_companies=500, neu_companies=900)
    original, modified = (
        table(MODELS[model](spark, data))
        for data in (awkward_data, write_tables(tmp_path, **tables))
    )
    pd.testing.assert_frame_equal(
        original[forecasting.BASE_COLUMNS], actuals[forecasting.BASE_COLUMNS]
    )
    assert_valid_quantiles(original)
    unaffected = is_test.groupby(actuals.pn).cumsum() <= 1
    pd.testing.assert_frame_equal(
        original[unaffected][QUANTILES], modified[unaffected][QUANTILES], atol=1e-5
    )
    assert (modified.prediction > original.prediction)[~unaffected].mean() > 0.8


@pytest.mark.parametrize("months", [0, 1, 4])
def test_series_too_short_to_train_on_still_get_forecasts(spark, tmp_path, months):
    rows = [demand_row("A", index, eu_companies=9) for index in range(months)]
    data = write_tables(
        tmp_path, **{name: [] for name in SCHEMAS} | {"demand_detail": rows}
    )
    row_counts = dict.fromkeys(MODELS.values(), months) | {
        outlook.next_month_forecast: min(months, 1)
    }
    for job, expected in row_counts.items():
        forecasts = job(spark, data).toPandas()
        assert len(forecasts) == expected
        assert_valid_quantiles(forecasts)


def test_arima_beats_naive_baseline_and_fits_long_series(spark, medium_data):
    actuals = series(medium_data)
    last_actual = (
        actuals[actuals.dataset != "Test"]
        .groupby("pn")
        .actual.last()
        .rename("fallback")
    )
    forecasts = (
        forecasting.per_part_arima(spark, medium_data)
        .toPandas()
        .merge(actuals, on=[*KEY, "actual"])
    )
    forecasts = forecasts.join(last_actual, on="pn").fillna({"fallback": 0})
    assert (forecasts.dataset == "Test").all() and len(forecasts) == 2 * (
        actuals.dataset == "Test"
    ).sum()
    assert not forecasts[forecasts.n_history >= 48].used_fallback.any()
    for _, group in forecasts.groupby("model"):
        model_mase, naive_mase = (
            ((group[name] - group.actual).abs() / group.scale).mean()
            for name in ("prediction", "fallback")
        )
        assert model_mase < naive_mase


def test_arima_handles_constant_short_declining_and_seasonal_series(spark, tmp_path):
    season = [0, 0, 10, 40, 90, 40, 10, 0, 0, 5, 60, 5]
    demand = {
        "flat": [7] * 40 + [0, 99, 0],
        "new": [5, 6],
        "short": [1, 8, 2, 2, 2],
        "falling": [*range(200, -1, -5), 0, 0, 0],
        "seasonal": season * 4 + season[:5],
    }
    rows = [
        demand_row(pn, index, eu_companies=n)
        for pn, values in demand.items()
        for index, n in enumerate(values)
    ]
    data = write_tables(tmp_path, demand_detail=rows)
    forecasts = collect_by_key(
        forecasting.per_part_arima(spark, data), "pn", "model", "horizon"
    )
    for model in arima.MODEL_SPECS:
        assert [forecasts["flat", model, step][-3:] for step in (1, 2, 3)] == [
            (40, 7, False)
        ] * 3
        assert [forecasts["new", model, step][-4:] for step in (1, 2)] == [
            (5, 0, 0, True),
            (6, 0, 0, True),
        ]
        assert forecasts["short", model, 3][-3:] == (2, 8, True)
        assert forecasts["falling", model, 3][-2:] == (0, False)
    assert [
        forecasts["seasonal", "sarima", step].prediction for step in (1, 2, 3)
    ] == pytest.approx(season[2:5], rel=0.1)


def test_batched_arima_fits_are_independent_even_when_one_fails():
    rng = np.random.default_rng(1)
    histories = [rng.poisson(9, length).astype(float) for length in (30, 55, 41)]
    for spec in arima.MODEL_SPECS.values():
        batched = arima.forecast_histories(
            [*histories, np.full(60, np.inf), np.array([])], spec, 3
        )
        individual = [
            arima.forecast_histories([history], spec, 3)[0] for history in histories
        ]
        np.testing.assert_array_equal(batched[:3], individual)
        assert np.isnan(batched[3:]).all()


def test_arima_without_autoregression_is_exponential_smoothing():
    history = np.random.default_rng(2).poisson(9, 30).astype(float)
    smoothed = pd.Series(history).ewm(alpha=0.3, adjust=False).mean().iloc[-1]
    forecasts = arima.forecast_histories(
        [history], arima.ArimaSpec(2, ar=(0.0,), ma=(-0.7,)), 2
    )
    np.testing.assert_allclose(forecasts, [[smoothed, smoothed]])


def test_per_class_model_inputs_are_materialized_once(spark, awkward_data):
    with mock.patch.object(
        forecasting, "materialize", wraps=forecasting.materialize
    ) as materialize_spy:
        forecasting.per_class_forecast(
            spark, awkward_data, settings={"trees": 1, "depth": 1}
        )
    assert (
        sum("level" in call.args[0].columns for call in materialize_spy.call_args_list)
        == 1
    )
