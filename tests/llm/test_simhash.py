"""Test SimHash and anchor-based matching against per-shingle hashing and brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sparecast.llm import anchors, queries
from sparecast.llm.anchors import CoveringCode, link_fingerprints
from sparecast.llm.simhash import fingerprint_documents, group_by_simhash
from sparecast.llm.tasks import rebatch_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    generate_text,
    read_stored_texts,
    table,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def classes(nodes, edges):
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_pairs(fingerprints, max_distance=3):
    return (
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    )


def reference_groups(rows):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    components = classes(
        fingerprints := {value for _, value in doc_fingerprints},
        brute_force_pairs(fingerprints),
    )
    docs_with_id = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    min_doc_ids = {
        node: min(
            (doc_id for doc_id, value in docs_with_id if value in components[node]),
            default=None,
        )
        for node in components
    }
    return sorted(
        (
            (doc_id, value, min_doc_ids[value], doc_id in (None, min_doc_ids[value]))
            for doc_id, value in doc_fingerprints
        ),
        key=str,
    )


def collect_simhash_groups(df):
    return sorted(
        (
            (doc_id, value % 2**64, *rest)
            for doc_id, value, *rest in group_by_simhash(df).collect()
        ),
        key=str,
    )


def make_clustered_fingerprints(seed, n_centres, flippable=range(64), per_centre=3):
    """Generate fingerprints up to six bits from their centres, so many pairs are at the Hamming distance threshold."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_centres)] * per_centre
    perturbed = {
        centre ^ sum(1 << bit for bit in rng.sample(flippable, rng.randint(0, 6)))
        for centre in centres
    }
    return [value - 2**63 for value in {*centres, *perturbed}]


def test_query_matches_reference(spark, medium_data):
    actual = queries.simhash_groups(spark, medium_data).collect()
    expected = reference_groups(read_stored_texts(medium_data).items())
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, f"{value:016x}", *rest) for doc_id, value, *rest in expected
    )


def test_near_duplicates_are_grouped_transitively(spark, like_a_cluster):
    words = generate_text("drift", 700).split()
    rows = [
        (start * 37 % 101, " ".join(words[3 * start : 3 * start + 400]))
        for start in range(100)
    ]
    expected = reference_groups(rows)
    assert collect_simhash_groups(documents(spark, rows)) == expected
    assert any(
        a[2] == b[2] and (a[1] ^ b[1]).bit_count() > 6
        for a in expected
        for b in expected
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    df = make_numbered_documents(spark, ["one", "two wörds", "all three words"])
    assert (
        fingerprint_documents(df).collect()
        == df.select("doc_id", F.xxhash64("text")).collect()
    )


@pytest.mark.parametrize(
    ("covering", "n_centres"),
    [
        (CoveringCode(), 300),
        (CoveringCode(parity_bits=4), 100),
        (CoveringCode(max_distance=5), 60),
        (CoveringCode(parity_bits=6), 8),
    ],
)
def test_covering_code_components_match_brute_force(spark, covering, n_centres):
    fingerprints = make_clustered_fingerprints(n_centres, n_centres)
    edges = link_fingerprints(
        table(spark, [(value,) for value in fingerprints], "fingerprint long"), covering
    ).collect()
    assert edges and classes(fingerprints, edges) == classes(
        fingerprints, brute_force_pairs(fingerprints, covering.max_distance)
    )


def test_tiling_skewed_anchor_preserves_components(spark, like_a_cluster):
    fingerprints = make_clustered_fingerprints(
        0, 1, flippable=range(31, 64), per_centre=900
    )
    edges_df = link_fingerprints(
        table(spark, [(value,) for value in fingerprints], "fingerprint long"),
        CoveringCode(tile_size=50),
    )
    assert classes(fingerprints, edges_df.collect()) == classes(
        fingerprints, brute_force_pairs(fingerprints)
    )

    skewed_df = spark.range(900).selectExpr(
        "7L AS anchor", "id AS fingerprint", "id % 2 = 0 AS is_home"
    )
    assert (
        anchors._assign_tiles(skewed_df, 50)
        .groupBy("tile")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )


def test_each_word_has_exactly_one_anchor_within_covering_radius():
    covering = CoveringCode()
    words = np.random.default_rng(0).integers(0, 2**31, 2000)
    nearby_anchors, word_indices = covering.anchors_near(words)
    distances = np.bitwise_count(nearby_anchors ^ words[word_indices])
    assert (
        not covering.syndromes(nearby_anchors).any()
        and distances.max() == covering.reach == 2
    )
    assert word_indices[distances <= anchors.COVERING_RADIUS].tolist() == list(
        range(len(words))
    )


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3, 3, 4],
    ]


def test_handles_edge_case_documents(spark, odd_documents, no_documents):
    assert collect_simhash_groups(odd_documents) == reference_groups(EDGE_CASE_ROWS)
    rows = [
        (4, "A b"),
        (None, "a  B\n"),
        (2, "tied votes give no bit here"),
        (2, generate_text(1, 30)),
        (3, generate_text(1, 30)),
    ]
    assert collect_simhash_groups(documents(spark, rows)) == reference_groups(rows)
    assert collect_simhash_groups(no_documents) == []
