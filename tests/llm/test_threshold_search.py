"""Test the threshold algorithm against brute-force top-k search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sparecast.llm.threshold_search import (
    SearchSettings,
    SortedLists,
    quantize,
    top_inner_products,
)
from tests.llm.corpus import table, with_clashing_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(
    ("spread", "dimensions"), [(1, 3), (40, 16), (10**5, 4), (10**9, 2)]
)
def test_block_search_returns_exact_top_k_with_ties_and_large_values(
    spark, like_a_cluster, spread, dimensions
):
    samples = np.random.default_rng(spread).integers(
        -spread, spread + 1, (400, dimensions)
    )
    samples[::3] = samples[0]
    vectors = dict(enumerate(samples.tolist(), -100))
    vectors_df = table(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"),
        vectors_df,
        7,
        SearchSettings(block_rows=150, block_queries=15),
    )
    assert sorted(result_df.collect()) == brute_force_search(
        vectors, range(-100, 300, 10), 7
    )


def test_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors = np.rint(rng.normal(0, 100, (20_000, 3)))
    sorted_lists = SortedLists(vectors)
    for query in np.rint(rng.normal(0, 100, (20, 1, 3))):
        top_indices, _, depths = sorted_lists.search(query, np.array([-1]), 5)
        assert (
            top_indices[0].tolist()
            == np.argsort(-vectors @ query[0], kind="stable")[:5].tolist()
        )
        assert depths[0] < len(vectors) / 10


def test_prunes_block_with_upper_bound_below_score_floor():
    sorted_lists = SortedLists(np.array([[1.0, 2.0], [3.0, 1.0]]))
    queries = np.ones((2, 2))
    _, scores, depths = sorted_lists.search(
        queries, np.array([-1, -1]), 1, floors=np.array([6, 4])
    )
    assert depths[0] == 0 and scores[1].tolist() == [4]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [0.5, -0.01]),
        (2, [1.0]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 0.0]),
        (5, [-0.3, 0.7, 9.0]),
    ]
    invalid_rows = [
        (None, [1.0]),
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
    ]
    embeddings_df = with_clashing_columns(
        table(spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>")
    )
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 64))
    vectors = {
        vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in valid_rows
    }
    assert sorted(
        top_inner_products(vectors_df, vectors_df, 20).collect()
    ) == brute_force_search(vectors, vectors, 20)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert (
        top_inner_products(vectors_df, empty_df, 3).collect()
        == top_inner_products(empty_df, vectors_df, 3).collect()
        == []
    )


def test_large_magnitude_vectors_are_searched_and_raise_only_on_overflow(spark):
    def search(vectors):
        df = table(spark, list(vectors.items()), "vec_id long, embedding array<double>")
        df = df.withColumn("vector", quantize("embedding", 64))
        return sorted(top_inner_products(df.where("vec_id % 20 = 0"), df, 20).collect())

    vectors = {0: [1.0, 0.0], 1: [0.5, 0.0], 2: [5e7, 0.0], 20: [0.0, 5e7]}
    assert search(vectors) == brute_force_search(
        {vec_id: [int(64 * x) for x in vector] for vec_id, vector in vectors.items()},
        [0, 20],
        20,
    )
    with pytest.raises(Exception, match="OverflowError"):
        search({0: [5e7], 1: [5e7]})
    with pytest.raises(Exception, match="exceeds 64 bits"):
        search({0: [1e30]})
