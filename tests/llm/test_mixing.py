"""Tests that source mixing meets its targets exactly and outputs the texts specified by the mixture plan."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import cycle, groupby, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from sparecast.llm.arrays import mix64
from sparecast.llm.mixing import (
    N_BUCKETS,
    MixSettings,
    build_mixed_blocks,
    build_mixed_documents,
    permute,
    plan_mixture,
)
from sparecast.llm.queries import source_mix, plan_weighted_mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_keeps_clashing_columns,
    documents,
    table,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((3, 1, 2))
        )
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while capped_sources := [
        source
        for source, w in weights.items()
        if remaining * w / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets | {
        source: float(remaining * weight / sum(weights.values()))
        for source, weight in weights.items()
    }


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 over byte strings, using each hash as the seed for the next value."""
    return reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)


def reference_sampled_words(texts, source, target, block_words):
    """Concatenate a source's words, shuffle full blocks per epoch, and count the first `target` words by document."""

    def get_sort_key(doc_id):
        digest = spark_xxhash64(texts[doc_id].encode())
        return (
            spark_xxhash64(
                doc_id.to_bytes(8, "little"), digest.to_bytes(8, "little"), bytes(4)
            )
            % N_BUCKETS,
            doc_id,
        )

    word_doc_ids = [
        doc_id
        for doc_id in sorted(texts, key=get_sort_key)
        for _ in split_words(texts[doc_id])
    ]
    n_full = len(word_doc_ids) // block_words
    key = spark_xxhash64(f"={source}".encode(), bytes(4))
    stream = []
    for epoch in range(2):
        order = permute(
            np.arange(n_full),
            np.full(n_full, n_full),
            mix64(np.full(n_full, key ^ epoch, np.uint64)),
        )
        stream += [
            doc_id
            for block in [*order, n_full]
            for doc_id in word_doc_ids[block * block_words :][:block_words]
        ]
    return Counter(stream[: int(target + 0.5)])


def collect_by_partition(df):
    rows = df.selectExpr("*", "spark_partition_id() AS partition").collect()
    return [list(group) for _, group in groupby(rows, lambda row: row.partition)]


def assert_meets_targets(rows):
    sizes, sampled_counts = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = reference_targets(sizes)
    assert all(
        row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        for row in rows
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert sampled_counts == pytest.approx(targets, abs=0.5)


def test_query_meets_targets_and_is_independent_of_partitioning(
    spark, medium_data, configure
):
    rows = sorted(source_mix(spark, medium_data).collect())
    assert_meets_targets(rows)
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(source_mix(spark, medium_data).collect()) == rows


def test_sampled_words_per_document_match_reference(spark):
    rows = [(n, f"w{n} " * (n % 29), "aaabbc"[n % 6]) for n in range(300)]
    weights_df = table(spark, [("a", 3.0), ("b", 1.0), ("c", 2.0)], WEIGHTS_SCHEMA)
    usage = (
        plan_mixture(
            documents(spark, rows),
            weights_df,
            MixSettings(block_words=7, shard_blocks=3),
        )
        .usage()
        .collect()
    )
    expected, sizes = Counter(), Counter(
        source for _, text, source in rows for _ in split_words(text)
    )
    for source, target in reference_targets(sizes).items():
        expected += reference_sampled_words(
            {n: text for n, text, doc_source in rows if doc_source == source},
            source,
            target,
            7,
        )
    assert {row.doc_id: row.taken for row in usage} == {
        n: expected[n] for n in range(300)
    }


def test_edge_case_rows_are_mixed_normally(odd_documents, no_documents):
    mixture = plan_weighted_mixture(odd_documents)
    usage = mixture.usage().collect()
    mixed_df = build_mixed_documents(odd_documents, mixture)
    assert Counter(row[:2] for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert_meets_targets(usage)
    word_counts = Counter(
        row.doc_id for row in mixed_df.collect() for _ in split_words(row.text)
    )
    assert word_counts == Counter(row.doc_id for row in usage for _ in range(row.taken))
    assert_keeps_clashing_columns(mixed_df, odd_documents)
    blocks = build_mixed_blocks(odd_documents, mixture).collect()
    assert (
        Counter(
            n
            for row in blocks
            for n, text in zip(row.doc_ids, row.texts)
            for _ in split_words(text)
        )
        == word_counts
    )
    empty_mixture = plan_weighted_mixture(no_documents)
    assert build_mixed_blocks(no_documents, empty_mixture).collect() == []
    assert (
        empty_mixture.usage().collect()
        == build_mixed_documents(no_documents, empty_mixture).collect()
        == []
    )


def test_shards_have_full_blocks_with_multinomial_source_counts_and_texts_match_plan(
    spark, like_a_cluster
):
    sources = ["big"] * 5 + ["small", "unweighted"]
    texts = {
        n: "\n" + " ".join(f"{n}.{position}" for position in range(1 + n % 23))
        for n in range(700)
    }
    corpus_df = documents(
        spark, [(n, text, sources[n % 7]) for n, text in texts.items()]
    )
    weights_df = table(
        spark, [("big", 2.0), ("small", 1.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    mixture = plan_mixture(
        corpus_df, weights_df, MixSettings(volume=0.6, block_words=4, shard_blocks=10)
    )
    placements = mixture.placements.collect()

    slot_sizes, shards = Counter(), defaultdict(dict)
    for row in placements:
        slot_sizes[row.shard, row.slot] += row.n_words
        shards[row.shard][row.slot] = row.source
    assert (
        sum(size != 4 for size in slot_sizes.values()) <= 3
        and max(slot_sizes.values()) == 4
    )
    small_source_counts = [
        list(shard.values()).count("small")
        for shard in shards.values()
        if len(shard) == 10
    ]
    assert len(small_source_counts) >= len(shards) - 2 > 100
    assert (np.mean(small_source_counts), np.var(small_source_counts)) == pytest.approx(
        (10 / 3, 20 / 9), rel=0.35
    )

    planned_words = Counter(
        f"{row.doc_id}.{row.first_word + i}"
        for row in placements
        for i in range(row.n_words)
    )
    mixed_rows = build_mixed_documents(corpus_df, mixture).collect()
    assert (
        Counter(word for row in mixed_rows for word in split_words(row.text))
        == planned_words
    )
    assert all(row.text in texts[row.doc_id] for row in mixed_rows)
    assert {text for n, text in texts.items() if n % 7 == 5} <= {
        row.text for row in mixed_rows
    }
    repeat_counts = {
        (sources[int(float(word)) % 7], n) for word, n in planned_words.items()
    }
    assert repeat_counts == {("big", 1), ("small", 1), ("small", 2)}


def test_blocks_and_documents_preserve_sampling_order(spark, like_a_cluster):
    texts = [
        " ".join(f"{n}.{position}" for position in range(1 + n % 9 if n else 900))
        for n in range(600)
    ]
    corpus_df = documents(
        spark,
        [(n, text, "early" if n < 400 else "late") for n, text in enumerate(texts)],
    )
    weights_df = table(spark, [("early", 1.0), ("late", 1.0)], WEIGHTS_SCHEMA)
    mixture = plan_mixture(
        corpus_df, weights_df, MixSettings(block_words=8, shard_blocks=5)
    )
    planned_words = defaultdict(list)
    for row in mixture.placements.orderBy("shard", "slot", "offset").collect():
        planned_words[row.shard, row.slot] += [
            f"{row.doc_id}.{row.first_word + i}" for i in range(row.n_words)
        ]

    partitions = collect_by_partition(build_mixed_blocks(corpus_df, mixture))
    blocks = [row for rows in partitions for row in rows]
    assert sorted((row[:2], " ".join(row.texts).split()) for row in blocks) == list(
        planned_words.items()
    )
    assert all(
        row.lengths == [len(text.split()) for text in row.texts] for row in blocks
    )
    assert all(
        previous[:2] < current[:2]
        for rows in partitions
        for previous, current in pairwise(rows)
    )
    assert sum(len({row.shard for row in rows}) for rows in partitions) == len(
        {row.shard for row in blocks}
    )

    partitions = collect_by_partition(build_mixed_documents(corpus_df, mixture))
    for rows in partitions:
        remaining_words = (word for words in planned_words.values() for word in words)
        assert all(row.text.split()[0] in remaining_words for row in rows)
    short_doc_ids = [row.doc_id for rows in partitions for row in rows if row.doc_id]
    n_repeats = len(short_doc_ids) - len(set(short_doc_ids))
    n_adjacent = sum(a == b for a, b in pairwise(short_doc_ids))
    assert n_repeats > 200 and n_adjacent < n_repeats / 10


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key)).tolist()
        for key in (1, 2**40)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or sorted(first) != first != second
