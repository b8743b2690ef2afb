"""Tests for near-duplicate clustering against an all-pairs reference, and for its underlying algorithms."""

from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from sparecast.llm import near_duplicates
from sparecast.llm.arrays import sizes_to_offsets, mix64
from sparecast.llm.components import connected_components
from sparecast.llm.near_duplicates import (
    NearDuplicateSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from sparecast.llm.superminhash import FRACTION_BITS, compute_signatures
from sparecast.sources import scratch
from tests.llm.corpus import (
    LONG_TEXT,
    assert_keeps_clashing_columns,
    documents,
    make_numbered_documents,
    generate_text,
    table,
    split_words,
)
from tests.plans import physical_plan


def brute_force_clusters(texts, similarity_pct):
    shingle_sets = []
    for text in texts:
        words = split_words(text.encode().lower().decode())
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    roots = list(range(len(texts)))
    for a, b in combinations(roots[:], 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity_pct * len(shingle_sets[a] | shingle_sets[b]):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts():
    """Generate variants near the similarity threshold, a chain of edits, texts sharing a passage, and short texts."""
    rng = random.Random(3)
    original = generate_text("cloud", 150)
    edit_chain = [generate_text("chain", 120)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], 1, rng))
    variants = [
        apply_random_edits(original, rng.randint(0, 4), rng) for _ in range(150)
    ]
    edited_variants = [apply_random_edits(text, 1, rng) for text in variants[:50]]
    shared_passage_texts = [
        f"{generate_text('passage', 100)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(60)
    ]
    short_texts = [
        "One two",
        "ONE\ttwo ",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        "",
    ]
    texts = [
        *edit_chain,
        *variants,
        *edited_variants,
        *shared_passage_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity_pct", "tile_shingles"), [(80, 1_000_000), (85, 8_000)]
)
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, like_a_cluster, similarity_pct, tile_shingles
):
    texts = make_near_duplicate_texts()
    settings = NearDuplicateSettings(similarity_pct, tile_shingles=tile_shingles)
    assert sorted(
        group_near_duplicates(make_numbered_documents(spark, texts), settings).collect()
    ) == brute_force_clusters(texts, similarity_pct)


def test_skips_pairwise_comparison_of_documents_that_only_share_a_passage(spark):
    texts = [
        f"{generate_text('passage', 100)} {generate_text(seed, 20)}"
        for seed in range(200)
    ]
    texts.append(f"{texts[150]} copied")
    with mock.patch.object(
        near_duplicates, "_stray_tiles", wraps=near_duplicates._stray_tiles
    ) as tiling_spy:
        clusters_df = group_near_duplicates(
            make_numbered_documents(spark, texts),
            NearDuplicateSettings(tile_shingles=3000),
        )
    assert [
        (row.doc_id, row.component_id) for row in clusters_df.collect() if not row.kept
    ] == [(200, 150)]
    assert {row.node for row in tiling_spy.call_args.args[0].collect()} == {150, 200}


def test_similarity_threshold_is_inclusive_and_long_texts_are_not_truncated(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BROADCAST_IDS", 0)
    at_threshold = generate_text("on", 104).split()
    below_threshold = generate_text("below", 104).split()
    different_ending = LONG_TEXT[: len(LONG_TEXT) * 3 // 4] + generate_text(
        "ending", 15_000
    )
    texts = [
        *map(
            " ".join,
            (at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]),
        ),
        LONG_TEXT,
        f"{LONG_TEXT} more",
        different_ending,
    ]
    assert sorted(
        row.doc_id
        for row in drop_near_duplicates(make_numbered_documents(spark, texts)).collect()
    ) == [0, 2, 3, 4, 6]


def test_edge_case_rows_form_separate_clusters(odd_documents, no_documents):
    actual = sorted(
        group_near_duplicates(odd_documents).collect(), key=lambda row: row.doc_id or 0
    )
    shingle_counts = [
        (-7, 1),
        (None, 66),
        (1, 0),
        (2, 0),
        (3, 0),
        (5, 76),
        (5, 76),
        (8, 59_996),
        (9, 1),
    ]
    assert actual == [
        (doc_id, n_shingles, doc_id, True) for doc_id, n_shingles in shingle_counts
    ]
    assert_keeps_clashing_columns(drop_near_duplicates(odd_documents), odd_documents)
    assert group_near_duplicates(no_documents).collect() == []


def test_connected_components_of_long_paths_and_large_star_graphs(
    spark, like_a_cluster, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100"})
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    actual = dict(
        connected_components(table(spark, edges, "node long, root long")).collect()
    )
    assert actual == dict.fromkeys(path, 0) | dict.fromkeys(
        [*range(1000, 1400), 5000], 1000
    )


def test_early_stopping_signatures_match_full_permutations():
    signature_size, set_sizes = 16, [1, 2, 0, 7, 90]
    elements = mix64(np.arange(sum(set_sizes)))
    offsets = sizes_to_offsets(set_sizes)
    expected = np.full((len(set_sizes), signature_size), 2**64 - 1, np.uint64)
    for signature, members in zip(expected, np.split(elements, offsets[1:-1])):
        for element in members[:, None]:
            slots = list(range(signature_size))
            for rank in range(signature_size):
                swap_index = rank + (
                    (int(mix64(element, 2 * rank)[0]) >> 32) * (signature_size - rank)
                    >> 32
                )
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                candidate_hash = rank << FRACTION_BITS | int(
                    mix64(element, 2 * rank + 1)[0]
                ) >> (64 - FRACTION_BITS)
                signature[slots[rank]] = min(
                    int(signature[slots[rank]]), candidate_hash
                )
    np.testing.assert_array_equal(
        compute_signatures(elements, offsets, signature_size), expected
    )


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    n_pairs, signature_size = 400, 128
    elements = mix64(np.arange(n_pairs * 40)).reshape(n_pairs, 40)
    offsets = np.arange(n_pairs + 1) * 30
    first, second = (
        compute_signatures(subset.ravel(), offsets, signature_size)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (first == second).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / signature_size


def test_finds_near_duplicates_of_each_text_sharing_a_doc_id(spark):
    text_a = generate_text("one", 200)
    text_b = generate_text("other", 200)
    clusters_df = group_near_duplicates(
        documents(
            spark,
            [(1, text_a), (1, text_b), (2, f"{text_a} more"), (3, f"{text_b} more")],
        )
    )
    assert sorted(clusters_df.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 1),
    ]


def test_large_duplicate_clusters_and_star_graphs_use_skew_joins(
    spark, like_a_cluster, configure, monkeypatch
):
    size_config_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{name}": "4k" for name in size_config_keys})
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})

    def get_executed_plan(df):
        df.collect()
        return physical_plan(df)

    text = generate_text("copied", 40)
    assert "skew=true" in get_executed_plan(
        group_near_duplicates(
            make_numbered_documents(spark, [text] * 6000 + [f"{text} more"])
        )
    )

    plans, original_store = [], scratch._store
    monkeypatch.setattr(
        scratch,
        "_store",
        lambda df, *args: plans.append(get_executed_plan(df))
        or original_store(df, *args),
    )
    components_df = connected_components(
        spark.range(20_000).selectExpr("id AS node", "1L AS root")
    )
    assert components_df.select("root").distinct().collect() == [(0,)] and any(
        "skew=true" in plan for plan in plans
    )
