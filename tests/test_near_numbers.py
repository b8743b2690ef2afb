"""Tests for the part number similarity join against a brute-force edit distance search."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from sparecast.operators import near_numbers
from sparecast.operators.deletion_variants import (
    generate_deletion_variants,
    build_bloom_filter,
)
from sparecast.operators.near_numbers import find_nearest_part_numbers
from sparecast.plans.catalog import catalog_near_matches
from sparecast.sources.warehouse import Layer, Warehouse
from tests.tables import demand_row, write_tables


def plain(pn):
    return re.sub("[^A-Za-z0-9]", "", pn).upper()


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_matches(queries, catalog, top_k, max_distance):
    for query in queries:
        scored = sorted(
            (distance(plain(query), plain(pn)), pn)
            for pn in catalog
            if plain(pn) and plain(query)
        )
        matches = [
            (query, rank, pn, edits)
            for rank, (edits, pn) in enumerate(scored[:top_k], 1)
            if edits <= max_distance
        ]
        yield from matches or [(query, 0, None, None)]


def numbers(spark, values):
    return spark.createDataFrame(pa.table({"pn": sorted(values)}))


@pytest.mark.parametrize(
    ("size", "limit", "longest_by_deletion"),
    [(5, 2, 40), (5, 2, 4), (2, 3, 6), (1, 1, 0)],
)
def test_similarity_join_matches_brute_force_on_dense_catalog(
    spark, like_a_cluster, size, limit, longest_by_deletion
):
    rng = random.Random(longest_by_deletion)
    queries, catalog = (
        {"".join(rng.choices("0011223aA-é", k=rng.randrange(13))) for _ in range(count)}
        for count in (80, 600)
    )
    matches_df = find_nearest_part_numbers(
        numbers(spark, queries),
        numbers(spark, catalog),
        size,
        limit,
        longest_by_deletion,
    )
    assert sorted(matches_df.collect()) == sorted(
        brute_force_matches(queries, catalog, size, limit)
    )


def test_candidates_are_pruned_for_sequential_part_numbers(spark):
    catalog_df = spark.range(10_000).selectExpr(
        "format_string('K%04d', id) AS catalog_pn", "catalog_pn AS other"
    )
    n_candidates = (
        near_numbers._by_deletions(
            numbers(spark, ["K5555"]).toDF("plain"), catalog_df, 5, 2
        )
        .distinct()
        .count()
    )
    assert 3 * n_candidates < sum(
        distance("5555", f"{i:04d}") <= 2 for i in range(10_000)
    )


def test_long_common_prefix_avoids_pairwise_comparison(spark, like_a_cluster):
    prefix = "HYDRAULICRETURNLINEASSEMBLYLEFTWINGSTATION"
    catalog = [f"{prefix}{i:04d}" for i in range(0, 4000, 3)]
    queries = [
        f"{prefix}0001",
        f"{prefix}2222X",
        f"{prefix[1:]}0999",
        f"Q{prefix[1:]}3000",
        f"{prefix}WXYZ",
    ]
    queries_df = numbers(spark, queries).toDF("plain")
    catalog_df = numbers(spark, catalog).selectExpr("pn AS catalog_pn", "pn AS other")
    pairs_df, _, hot_catalog_df = near_numbers._find_segment_candidates(
        queries_df, catalog_df, 2
    )
    assert pairs_df.count() < 2 * len(queries) and hot_catalog_df.count() == len(
        catalog
    )
    matches_df = find_nearest_part_numbers(
        numbers(spark, queries), numbers(spark, catalog)
    )
    assert sorted(matches_df.collect()) == sorted(
        brute_force_matches(queries, catalog, 5, 2)
    )


def test_near_match_report_includes_candidate_codes_even_for_long_part_numbers(
    spark, tmp_path, output
):
    long_pn = "7Z" * 2000
    demand = [
        demand_row(pn, 1)
        for pn in ("ab-100", "ab-100", "BA100", "KNOWN", "--", "", f"{long_pn}1")
    ]
    type_codes = {
        "AB 100": "ROT",
        "AB100": "EXP",
        "KNOWN": "X",
        "-": "X",
        f"9{long_pn}": "LONG",
        None: "X",
    }
    catalog = [
        {"pn": pn, "type_code": code}
        for pn, first_code in type_codes.items()
        for code in (first_code, "OTHER")
    ]
    data = write_tables(tmp_path, demand_detail=demand, pn_assignments=catalog)
    assert sorted(
        row[:5] for row in catalog_near_matches(spark, data, output).collect()
    ) == [
        ("", 0, None, None, None),
        ("--", 0, None, None, None),
        (f"{long_pn}1", 1, f"9{long_pn}", 2, "LONG"),
        ("BA100", 1, "AB 100", 2, "ROT"),
        ("BA100", 2, "AB100", 2, "EXP"),
        ("ab-100", 1, "AB 100", 0, "ROT"),
        ("ab-100", 2, "AB100", 0, "EXP"),
    ]
    assert (
        Warehouse(spark, output).read(Layer.REPORTS, "catalog_near_matches_csv").count()
        == 7
    )


@pytest.mark.parametrize("room", [6_000, 3_000_000])
def test_bloom_filter_prunes_only_unmatched_variants_before_shuffle(spark, room):
    rng = random.Random(0)
    catalog = [f"{rng.randrange(10**10):010d}" for _ in range(3000)]
    query_keys_df = generate_deletion_variants(
        numbers(spark, [f"X{pn[1:]}" for pn in catalog[:100]]), "pn", "pn", 2
    )
    all_variants_df = generate_deletion_variants(numbers(spark, catalog), "pn", "pn", 2)
    filtered_variants = generate_deletion_variants(
        numbers(spark, catalog),
        "pn",
        "pn",
        2,
        build_bloom_filter(query_keys_df, room, 4),
    ).collect()
    matching_variants = all_variants_df.join(
        query_keys_df, "key", "left_semi"
    ).collect()
    assert len(matching_variants) >= 1000 and set(matching_variants) <= set(
        filtered_variants
    )
    assert all_variants_df.count() == 3000 * (1 + 10 + 45) > 20 * len(filtered_variants)


@pytest.mark.parametrize(
    ("enough", "widened"), [(None, ["K55XY", "LONE1"]), (2, ["K55XY"])]
)
def test_search_distance_increases_only_for_queries_with_too_few_matches(
    spark, monkeypatch, enough, widened
):
    queries = ["K5555", "K55XY", "LONE1"]
    catalog = ["LONE2", "LONE3", *(f"K5{i:03d}" for i in range(1000))]
    queries_by_distance = {}
    original_by_deletions = near_numbers._by_deletions

    def by_deletions_spy(queries_df, catalog_df, top_k, max_distance):
        queries_by_distance[max_distance] = sorted(
            row.plain for row in queries_df.collect()
        )
        return original_by_deletions(queries_df, catalog_df, top_k, max_distance)

    monkeypatch.setattr(near_numbers, "_by_deletions", by_deletions_spy)
    matches_df = find_nearest_part_numbers(
        numbers(spark, queries), numbers(spark, catalog), enough=enough
    )
    assert sorted(matches_df.collect()) == sorted(
        brute_force_matches(queries, catalog, 5, 2)
    )
    assert queries_by_distance == {1: queries, 2: widened}
