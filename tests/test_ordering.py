"""Tests for order-dependent operators against a pure Python reference, with groups that span multiple partitions."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from sparecast.operators.ordering import (
    sum_adjacent_pairs,
    top_per_group,
    top_rows,
    with_row_number,
    with_exclusive_cumsum,
)
from tests.plans import physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RNG = random.Random(11)
GROUPS = ["alone", *["hot"] * 600, *RNG.choices(["a", "m", "z"], k=200)]
POSITIONS = RNG.sample(range(5000), len(GROUPS))
ROWS = [
    (group, position, RNG.randint(-50, 50))
    for group, position in zip(GROUPS, POSITIONS)
]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "name string, place int, x int").repartition(6)


def sorted_group_rows(group):
    return sorted(row for row in ROWS if row[0] == group)


def test_global_row_numbers_are_consecutive(rows):
    numbered_df = with_row_number(rows, ["place"], "position").select(
        "position", "place"
    )
    assert sorted(numbered_df.collect()) == list(
        enumerate(sorted(sort_key for _, sort_key, _ in ROWS))
    )


def test_row_numbers_restart_in_each_group(rows):
    numbered_df = with_row_number(
        rows, ["place"], "position", keys=["name"], start=1
    ).select(*rows.columns, "position")
    expected = [
        (*row, position)
        for group in sorted(set(GROUPS))
        for position, row in enumerate(sorted_group_rows(group), 1)
    ]
    assert sorted(numbered_df.collect()) == expected


def test_adjacent_rows_are_paired_across_partition_boundaries(rows):
    def build_pair_metrics(previous, current):
        return {
            "pairs": previous.isNotNull().cast("int"),
            "mixed": previous["x"] * (current["x"] + 100),
        }

    series_df = rows.selectExpr("*", "place div 40 AS series")
    result_df = sum_adjacent_pairs(
        series_df, ["name"], "series", "place", ["x"], build_pair_metrics
    )
    upstream_plan = physical_plan(result_df).split("rangepartitioning")[1]
    assert "Aggregate" in upstream_plan and upstream_plan.count("hashpartitioning") == 1
    assert sorted(result_df.collect()) == [
        (
            group,
            len(sorted_group_rows(group)) - 1,
            sum(a[2] * (b[2] + 100) for a, b in pairwise(sorted_group_rows(group))),
        )
        for group in sorted(set(GROUPS))
    ]


def test_top_rows_are_ranked_in_sort_order(rows):
    expected = sorted(ROWS, key=lambda row: -row[1])[:4]
    assert top_rows(rows, [F.desc("place")], 4, "rank").collect() == [
        (n, *row) for n, row in enumerate(expected, 1)
    ]


def test_top_per_group_returns_all_rows_of_groups_below_limit(rows):
    expected = [
        (*row, rank)
        for group in sorted(set(GROUPS))
        for rank, row in enumerate(sorted_group_rows(group)[:2], 1)
    ]
    assert (
        sorted(top_per_group(rows, ["name"], ["place"], 2, "rank").collect())
        == expected
    )


def test_exclusive_cumsum_accumulates_across_blocks(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS key", "id * 1000 AS position", "id AS amount"
    )
    result = (
        with_exclusive_cumsum(df, ["key"], "position", "amount", "before")
        .select("amount", "before")
        .collect()
    )
    assert sorted(result) == [(n, sum(range(n % 2, n, 2))) for n in range(60)]
