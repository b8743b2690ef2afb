"""Unit tests for column expressions, evaluated on literal values."""

from __future__ import annotations

import datetime as dt
import math
from functools import partial

import pytest
from pyspark.sql import functions as F

from sparecast.functions import dates, text
from sparecast.functions.arithmetic import finite_or_null
from sparecast.functions.forecasts import Interval, change_direction, pinball_loss
from sparecast.operators.classification import demand_type
from sparecast.operators.market import TIGHTNESS_CATEGORIES, tightness_category


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def number(value):
    return F.lit(value).cast("double")


def expect_nulls(*inputs):
    return dict.fromkeys(inputs)


@pytest.mark.parametrize(
    ("parse", "cases"),
    [
        (
            text.strip,
            {"\t\xa0 a  b\r\n": "a  b", "\N{IDEOGRAPHIC SPACE}": "", None: None},
        ),
        (
            partial(text.is_label, label="owned"),
            {"\tOWNED\xa0": True, "Jointly Owned": False, None: False},
        ),
        (
            partial(text.mentions, word="lease"),
            {"Sale And Leaseback": True, "Owned": False, None: False},
        ),
        (
            text.parse_decimal,
            {"2004.0": 2004, "-0.5": -0.5, "+7": 7}
            | expect_nulls("NaN", "1e3", "2d", "1.", "1\n", ""),
        ),
        (
            text.parse_integer,
            {"007": 7, "-3": -3} | expect_nulls("1.0", "2147483648", " 1"),
        ),
        (
            dates.parse_month,
            {"2024-02": dt.date(2024, 2, 1)}
            | expect_nulls("2024-13", "2024-2", "2024-02-01", "2024"),
        ),
        (
            dates.parse_iso_date,
            {"2020-02-29 08:00:00": dt.date(2020, 2, 29)}
            | expect_nulls("2019-02-29", "2019-02"),
        ),
        (
            dates.parse_short_date,
            {"12/31/99": dt.date(2099, 12, 31)}
            | expect_nulls("02/30/24", "1/2/24", "01/02/2024"),
        ),
        (
            dates.parse_short_month,
            {"11/25": dt.date(2025, 11, 1)} | expect_nulls("13/25", "12 Mo. Avg."),
        ),
    ],
)
def test_string_parsing_is_strict(spark, parse, cases):
    assert evaluate_expressions(
        spark, *(parse(F.lit(raw).cast("string")) for raw in cases)
    ) == list(cases.values())


def test_month_index_counts_from_december_2020_and_round_trips(spark):
    month_starts = [dt.date(2020, 11, 1), dt.date(2021, 1, 1), dt.date(2022, 5, 1)]
    indexes = [dates.month_index(F.lit(date)) for date in month_starts]
    assert evaluate_expressions(spark, *indexes) == [-1, 1, 17]
    assert evaluate_expressions(spark, *map(dates.month_start, indexes)) == month_starts


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate_expressions(
        spark, *(finite_or_null(number(value)) for value in values)
    ) == [1.5, None, None, None, None]


def test_format_percent(spark):
    assert evaluate_expressions(
        spark, text.format_percent(number(0.1234)), text.format_percent(number(None))
    ) == ["12.3%", None]


@pytest.mark.parametrize(
    ("level", "lower", "upper", "actual", "expected"),
    [
        (50, 2, 6, 4, [1, 4, 4]),
        (50, 2, 6, 6, [1, 4, 4]),
        (50, 2, 6, 1, [0, 8, 8]),
        (80, 2, 6, 8, [0, 24, 24]),
        (50, 6, 2, 3, [0, 12, 8]),
        (50, 2, 6, None, [None, None, None]),
        (50, None, 6, 9, [None, None, None]),
    ],
)
def test_interval_coverage_and_winkler_score_variants(
    spark, level, lower, upper, actual, expected
):
    interval = Interval(level, number(lower), number(upper))
    actual = number(actual)
    scores = (
        interval.covers(actual),
        interval.winkler(actual),
        interval.winkler(actual, both_sides=False),
    )
    assert evaluate_expressions(spark, *scores) == expected


def test_pinball_loss_weights_errors_by_quantile_level(spark):
    losses = [pinball_loss(number(actual), number(10), 0.25) for actual in (14, 6, 10)]
    assert evaluate_expressions(spark, *losses) == [1, 3, 0]


def test_direction_ignores_changes_within_tolerance(spark):
    assert evaluate_expressions(
        spark,
        *(change_direction(number(change), 1e-9) for change in (2, -2, 1e-12, None)),
    ) == [1, -1, 0, None]


def test_demand_type_treats_threshold_values_as_high(spark):
    cases = {
        (1.31, 0.48): "Smooth",
        (1.32, 0.48): "Intermittent",
        (1.31, 0.7**2): "Erratic",
        (1.32, 0.49): "Lumpy",
    }
    assert evaluate_expressions(
        spark, *(demand_type(number(adi), number(cv2)) for adi, cv2 in cases)
    ) == list(cases.values())


def test_tightness_category_lower_bounds_are_inclusive(spark):
    scores = [0.999, 1, 3, 5, None]
    assert evaluate_expressions(
        spark, *(tightness_category(number(score)) for score in scores)
    ) == [*TIGHTNESS_CATEGORIES, None]
