"""Tests for ball-tree ranked search, compared with brute-force scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sparecast.llm.ball_tree import BallTreeNode, TopKMatches, SparseRows
from sparecast.llm.lexical_search import RankingSettings, rank_documents
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)

QUERIES_SCHEMA = "query_id long, text string"


def count_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def brute_force_search(queries, rows, k, k1=12, b=25):
    doc_term_counts = [
        (doc_id, terms) for doc_id, text, *_ in rows if (terms := count_terms(text))
    ]
    n_docs = len(doc_term_counts)
    total_length = sum(terms.total() for _, terms in doc_term_counts)
    doc_freqs = Counter(term for _, terms in doc_term_counts for term in terms)

    def score(query, terms):
        length_norm = 100 - b + b * terms.total() * n_docs // total_length
        idf_weights = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query & terms
        }
        return sum(
            query[t] * w * (10**9 * terms[t] // (1000 * terms[t] + k1 * length_norm))
            for t, w in idf_weights.items()
        )

    ranked = []
    for query_id, query in (
        (query_id, count_terms(text)) for query_id, text in queries
    ):
        top_k = sorted(
            (-score(query, terms), doc_id)
            for doc_id, terms in doc_term_counts
            if doc_id is not None
        )[:k]
        ranked += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(ranked)


def build_ball_tree(matrix, leaf_rows):
    rows, terms = matrix.nonzero()
    sparse = SparseRows(
        np.arange(len(matrix)),
        np.bincount(rows, minlength=len(matrix)),
        terms,
        matrix[rows, terms],
    )
    return BallTreeNode(sparse, np.arange(matrix.shape[1]), leaf_rows)


def collect_leaf_ids(node):
    return (
        np.concatenate([collect_leaf_ids(child) for child in node.children])
        if node.children
        else node.ids
    )


@pytest.mark.parametrize(
    "settings",
    [
        RankingSettings(),
        RankingSettings(20, 75, block_bytes=5000, tree_entries=150, leaf_rows=2),
    ],
)
def test_ranking_matches_brute_force_regardless_of_partitioning(
    spark, like_a_cluster, settings
):
    rng = random.Random(1)
    vocabulary = generate_text("vocabulary", 60).split()

    def make_random_text():
        return (
            rng.choice(" ,_")
            .join(rng.choices(vocabulary, range(60, 0, -1), k=rng.randint(1, 15)))
            .title()
        )

    rows = [
        (doc_id, make_random_text() if doc_id % 3 else " ".join(vocabulary[:4]))
        for doc_id in range(-50, 450)
    ]
    queries = [(query_id, make_random_text()) for query_id in range(30)]
    ranked_df = rank_documents(
        table(spark, queries, QUERIES_SCHEMA),
        documents(spark, rows).repartition(3),
        7,
        settings,
    )
    assert sorted(ranked_df.collect()) == brute_force_search(
        queries, rows, 7, settings.k1_tenths, settings.b_pct
    )


def test_row_scores_never_exceed_node_upper_bound():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 10**6, (60, 4)) * (rng.random((60, 4)) < 0.6) + np.eye(
        60, 4, dtype=int
    ).max(axis=0)
    nodes = [build_ball_tree(matrix, 1)]
    for node in nodes:
        nodes += node.children
        for query in rng.integers(0, 10**11, (10, 4)):
            bound = node.bound(*node.overlap(np.arange(4), query))
            max_score = (matrix[collect_leaf_ids(node)] @ query).max()
            assert bound >= max_score and (node.children or bound == max_score)


def test_radius_bound_prunes_most_rows_of_dense_matrix():
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 10**6, (40, 12)).repeat(100, axis=0) + rng.integers(
        0, 30_000, (4000, 12)
    )
    tree = build_ball_tree(matrix, 16)
    for query in rng.integers(1, 5000, (10, 12)):
        top_k = TopKMatches(np.arange(12), query, 5)
        assert top_k.search(tree) < len(matrix) / 4
        assert [row for row, _ in top_k.found()] == np.argsort(
            -matrix @ query, kind="stable"
        )[:5].tolist()


def test_duplicate_rows_are_pruned_by_id():
    top_k = TopKMatches(np.array([0]), np.array([3]), 2)
    assert top_k.search(
        build_ball_tree(np.full((1024, 2), 5), 8)
    ) == 8 and top_k.found() == [(0, 15), (1, 15)]


def test_handles_edge_case_documents_and_queries(spark, odd_documents, no_documents):
    queries = [
        (1, LONG_TEXT),
        (2, "ÜNï b CODE c code"),
        (3, ""),
        (4, "?!"),
        (5, "unheard"),
        (6, "x" * 200_000),
    ]
    ignored_queries = [
        (None, "code"),
        (2, None),
        (2, "ü a later text"),
        (6, "x" * 200_000),
        (7, None),
    ]
    queries_df = with_clashing_columns(
        table(spark, queries + ignored_queries, QUERIES_SCHEMA)
    )
    assert (
        sorted(rank_documents(queries_df, odd_documents).collect())
        == brute_force_search(queries, EDGE_CASE_ROWS, 20)
        != []
    )
    assert rank_documents(queries_df, no_documents).collect() == []
    for queries_without_terms in ([], [(1, "--")]):
        assert (
            rank_documents(
                table(spark, queries_without_terms, QUERIES_SCHEMA), odd_documents
            ).collect()
            == []
        )
