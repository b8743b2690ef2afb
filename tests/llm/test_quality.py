"""Test document statistics against a pure Python reference, and boosted trees on held-out labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparecast.llm import quality
from sparecast.llm.boosting import fit_trees
from sparecast.llm.quality import assess_quality, filter_quality, train_quality_model
from sparecast.llm.queries import document_quality, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    make_numbered_documents,
    generate_text,
    read_stored_texts,
    table,
    split_words,
)

BASE_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABELS_SCHEMA = "doc_id long, quality int"


def plain_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("ab#é😀\xa0 \t\r\n", max_size=40), min_size=2, max_size=6
    )
)
def test_statistics_match_reference_for_arbitrary_texts(texts):
    actual = quality._compute_text_statistics(pa.array(texts, pa.string())[1:])
    assert list(zip(*(actual[name] for name in BASE_FEATURES))) == list(
        map(plain_statistics, texts[1:])
    )


def test_query_computes_statistics_and_applies_hard_rules(spark, medium_data):
    texts = read_stored_texts(medium_data)
    rows = document_quality(spark, medium_data).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: plain_statistics(text) for doc_id, text in texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.base_failed and row.kept for row in rows)
    assert any(not row.base_failed and not row.kept for row in rows)


def test_model_predicts_held_out_labels(spark, medium_data):
    documents, labels = (
        read_corpus_table(spark, medium_data, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    model = train_quality_model(documents, labels.where(~is_held_out), max_examples=250)
    rows = (
        assess_quality(documents, model)
        .join(labels.where(is_held_out), "doc_id")
        .collect()
    )
    assert np.mean([(row.score >= 0.5) == row.quality for row in rows]) >= 0.97


def test_values_exactly_at_threshold_pass(spark, no_documents):
    model = train_quality_model(no_documents, table(spark, [], LABELS_SCHEMA))
    repeated_text = " ".join(["again"] * 50)
    texts = [
        generate_text(1, 50),
        generate_text(1, 49),
        f"{repeated_text} {generate_text(2, 50)}",
        f"{repeated_text} {generate_text(2, 49)}",
    ]
    result_df = assess_quality(make_numbered_documents(spark, texts), model).select(
        "doc_id", "kept", "score"
    )
    assert sorted(result_df.collect()) == [
        (0, True, 0.5),
        (1, False, 0.5),
        (2, True, 0.5),
        (3, False, 0.5),
    ]
    assert (
        assess_quality(no_documents, model).collect()
        == filter_quality(no_documents, model).collect()
        == []
    )


def test_handles_edge_case_rows_and_labels(spark, odd_documents):
    labels = table(
        spark,
        [(5, 1), (5, 1), (8, 1), (None, 0), (2, None), (1, 0), (1, 1), (99, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(odd_documents, labels)
    assert model.prior == np.log(3 / 2)
    actual = Counter(row[:6] for row in assess_quality(odd_documents, model).collect())
    assert actual == Counter(
        (doc_id, *plain_statistics(text)) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    filtered_df = filter_quality(odd_documents, model)
    assert Counter(row.doc_id for row in filtered_df.collect()) == {None: 1, 5: 2, 8: 1}
    assert_keeps_clashing_columns(filtered_df, odd_documents)


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        + 0.3 * np.sin(15 * features[:, 0])
        - features[:, 1]
        - 0.3 * np.sin(15 * features[:, 1])
    )
    labels = signal + abs(features[:, 2] - 0.5) > 0.25

    def compute_log_odds_deltas(model, feature_index):
        sweeps = features[:40].repeat(50, axis=0)
        sweeps[:, feature_index] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(model.log_odds(sweeps).reshape(40, 50))

    constrained = fit_trees(features, labels, [1, -1, 0])
    unconstrained = fit_trees(features, labels)
    assert (
        compute_log_odds_deltas(constrained, 0).min() >= -1e-9
        and compute_log_odds_deltas(constrained, 1).max() <= 1e-9
    )
    assert (
        compute_log_odds_deltas(unconstrained, 0).min() < -0.1
        and compute_log_odds_deltas(constrained, 2).min()
        < 0
        < compute_log_odds_deltas(constrained, 2).max()
    )
    assert ((constrained.probability(features) > 0.5) == labels).mean() > 0.8
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.95


def test_vectorized_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(0).normal(size=(400, 3))
    trees = fit_trees(features, features[:, 0] * features[:, 1] > 0.1)

    def traverse(node, row):
        if trees.left[node] == node:
            return trees.value[node]
        return traverse(
            trees.left[node] + (row[trees.feature[node]] > trees.threshold[node]), row
        )

    expected = [
        trees.prior + sum(traverse(root, row) for root in trees.roots)
        for row in features
    ]
    np.testing.assert_allclose(trees.log_odds(features), expected)
