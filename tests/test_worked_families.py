"""Tests for aircraft family analyses, with hand-computed results and boundary cases for every threshold."""

from __future__ import annotations

import pyarrow as pa
import pytest

from sparecast.operators import families
from tests.tables import collect_by_key, make_dataframe

COUNTS = dict.fromkeys(("fleet_count", "num_operators", "num_owners"), 10)
SHARES = (
    "share_leased",
    "share_owned",
    "age_0_8_share",
    "age_8_15_share",
    "age_25_plus_share",
    "age_mean",
)


def family(name, teardown=0.2, commercial=0.5, **values):
    shares = {
        **dict.fromkeys(SHARES, 0.0),
        "age_15_25_share": teardown,
        "share_commercial": commercial,
    }
    return {"aircraft_family": name, **COUNTS, **shares, **values}


def make_fleet_df(spark, *rows):
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def make_major_families_df(spark, *names):
    return make_dataframe(
        spark, "major_families", [{"aircraft_family": name} for name in names]
    )


def test_watchlists_select_largest_families_using_strict_thresholds(spark):
    at_threshold = [
        family("on 1", 0.3, share_leased=0.5),
        family("on 2", 0.15, share_owned=0.8),
    ]
    past_threshold = [
        family("leased", share_leased=0.51),
        family("owned", share_owned=0.81),
        family("young", 0.14),
    ]
    high_teardown = [
        family(f"ripe {n}", 0.31, fleet_count=size)
        for n, size in enumerate((5, 9, 9, 7, 6, 8))
    ]
    major_df = make_major_families_df(
        spark,
        *(
            row["aircraft_family"]
            for row in (*at_threshold, *past_threshold, *high_teardown)
        ),
    )
    watchlists_df = families.build_watchlists(
        make_fleet_df(
            spark, *at_threshold, *past_threshold, *high_teardown, family("minor", 0.9)
        ),
        major_df,
    )
    assert sorted(row[:3] for row in watchlists_df.collect()) == [
        ("growth_opportunity", 1, "young"),
        ("high_lease", 1, "leased"),
        ("high_ownership", 1, "owned"),
        *(
            ("immediate_demand", rank, f"ripe {n}")
            for rank, n in enumerate((1, 2, 5, 3, 4), 1)
        ),
    ]


def test_segments_and_life_cycle_use_strict_comparisons(spark):
    cases = {
        (0.26, 0.71): "prime",
        (0.24, 0.71): "growth",
        (0.26, 0.29): "government",
        **dict.fromkeys(
            [(0.25, 0.71), (0.26, 0.7), (0.24, 0.7), (0.26, 0.3), (0.25, 0.29)], "none"
        ),
    }
    deltas = {"on": 0, "over": 0.01}
    age_rows = [
        family(name, age_0_8_share=0.3 + delta, age_25_plus_share=0.2 + delta)
        for name, delta in deltas.items()
    ]
    fleet_df = make_fleet_df(
        spark, *(family(str(case), *case) for case in cases), *age_rows
    )
    actual = collect_by_key(
        families.segment_largest_families(fleet_df), "aircraft_family"
    )
    assert {case: actual[str(case)].segment for case in cases} == cases
    assert [actual[name][-3:-1] for name in ("on", "over")] == [
        (False, False),
        (True, True),
    ]


def test_quadrants_treat_share_equal_to_median_as_low(spark):
    shares = {
        "prime": (0.4, 0.9),
        "growth": (0.1, 0.8),
        "government": (0.5, 0.2),
        "niche": (0.2, 0.1),
    }
    shares["on"] = (0.3, 0.5)
    actual = families.assign_quadrants(
        make_fleet_df(
            spark, *(family(name, *values) for name, values in shares.items())
        )
    ).collect()
    assert {row[0]: row[-3:] for row in actual} == {
        name: (0.3, 0.5, name.replace("on", "niche")) for name in shares
    }


def test_targets_exceed_upper_quartile_of_their_scope(spark):
    shares = {
        "a": (0.1, 0.91),
        "b": (0.2, 0.92),
        "c": (0.3, 0.1),
        "d": (0.4, 0.9),
        "e": (0.5, 0.92),
    }
    fleet_df = make_fleet_df(
        spark, *(family(name, *values) for name, values in shares.items())
    )
    actual = families.select_top_quartile_targets(
        fleet_df, make_major_families_df(spark, "a", "c")
    ).collect()
    # Across all families, only e passes the age threshold, but its commercial share only equals the upper quartile.
    thresholds = {row[:2]: row.age_threshold for row in actual}
    assert thresholds == pytest.approx(
        {("commercial", "e"): 0.35, ("major", "c"): 0.25}
    )


def test_fragmentation_ranks_only_outliers_above_quantile(spark):
    actual = families.compute_fragmentation(
        make_fleet_df(spark, *(family(str(n), num_operators=n) for n in range(11)))
    ).collect()
    assert [row.threshold for row in actual] == pytest.approx([0.85] * 11)
    assert {
        row.fragmentation_ratio: row.outlier_rank for row in actual if row.outlier_rank
    } == {1.0: 1, 0.9: 2}


def test_operator_fit_recovers_power_law_parameters(spark):
    operators_by_fleet_size = {4: 6, 100: 30, 400: 60, 7: 0}
    fleet_df = make_fleet_df(
        spark,
        *(
            family(str(n), fleet_count=n, num_operators=k)
            for n, k in operators_by_fleet_size.items()
        ),
    )
    rows = families.fit_operator_power_law(fleet_df).collect()
    assert len(rows) == 3
    assert all(
        (row.slope, 10**row.intercept, row[-1])
        == pytest.approx((0.5, 3, row.num_operators))
        for row in rows
    )


def test_concentration_by_scope(spark):
    rows = [
        family(
            f"f{n}",
            n / 100,
            0.91 if n > 10 else 0.9,
            fleet_count=n,
            share_leased=n / 20,
        )
        for n in range(1, 13)
    ]
    actual = collect_by_key(
        families.compute_concentration(
            make_fleet_df(spark, *rows), make_major_families_df(spark)
        ),
        "scope",
    )
    assert set(actual) == {"all", "commercial"}
    assert actual["all"][1:] == pytest.approx(
        (12, 78, 6.5, 1, 50 / 78, 75 / 78, 0.065, 0, 0.325)
    )
    assert actual["commercial"][1:] == pytest.approx(
        (2, 23, 11.5, 23 / 78, 1, 1, 0.115, 0, 0.575)
    )


def test_family_is_counted_for_every_matching_maker_pattern(spark):
    names = ["A320", "A737", "ERJ 1", "E-2", "a32 7x7"]
    shares_df = families.compute_maker_shares(
        make_fleet_df(spark, *map(family, [*names, "A1"])),
        make_major_families_df(spark, *names),
    )
    expected = [
        ("a_series", 2, 20, 0.4),
        ("e_series", 2, 20, 0.4),
        ("other", 1, 10, 0.2),
        ("seven_series", 1, 10, 0.2),
    ]
    assert sorted(shares_df.collect()) == expected


def test_correlations_are_classified_by_magnitude_and_scorecards_format_percentages(
    spark,
):
    feature_values = [
        (1.0, 4.0, 1.0, 2.0),
        (2.0, 3.0, 3.0, 1.0),
        (3.0, 2.0, 2.0, 4.0),
        (4.0, 1.0, 4.0, 2.0),
    ]
    feature_rows = [
        dict(
            zip(("age_mean", "age_median", "build_year_mean", "share_gov_mil"), values)
        )
        for values in feature_values
    ]
    fleet_df = make_fleet_df(
        spark,
        *(
            family(str(n), 0.1234, **features)
            for n, features in enumerate(feature_rows)
        ),
    )
    actual = collect_by_key(
        families.compute_feature_correlations(fleet_df), "measure_x", "measure_y"
    )
    strengths = {
        "age_median": "redundant",
        "build_year_mean": "moderate",
        "share_gov_mil": "weak",
        "fleet_count": None,
    }
    assert {
        feature: actual["age_mean", feature].strength for feature in strengths
    } == strengths
    assert actual["age_mean", "build_year_mean"].correlation == pytest.approx(0.8)
    scorecards_df = families.build_scorecards(
        fleet_df, make_major_families_df(spark), size=1
    ).select("scope", "aircraft_family", "age_15_25_share")
    assert scorecards_df.collect() == [("all", "0", "12.3%")]
