"""Hash keys for the deletion variants of part numbers, and a Bloom filter over those keys.

A key is the sum of the remaining characters, each multiplied by a random 64-bit weight for its position. Keys can
therefore be computed from prefix sums without building the variant strings.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VARIANTS_PER_BATCH = 200_000

# Filters are capped at 2^24 64-bit words (128 MB) and built in shards of 2^14 words. Overfilling adds false positives.
KEYS_PER_WORD = 5
MOST_WORD_BITS = 24
PIECE_BITS = 14


def variant_count(length: Column, max_deletions: int) -> Column:
    """Count the ways to delete up to ``max_deletions`` characters."""
    n_combinations = total = F.lit(1.0)
    for i in range(max_deletions):
        n_combinations = n_combinations * (length - i) / (i + 1)
        total = total + n_combinations
    return total.cast("long")


def generate_deletion_variants(
    df: DataFrame,
    text_col: str,
    passthrough_col: str,
    max_deletions: int,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return one row per deletion variant, with its hash ``key`` and an ID for the deleted positions (``places``).

    ``text_col`` must be ASCII, and ``passthrough_col`` is copied to the output. Given a ``bloom_filter`` from
    ``build_bloom_filter``, return only the variants whose keys it contains, plus a few false positives.
    """

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, keys, pattern_ids in _iter_variant_batches(
                batch["text"], max_deletions
            ):
                mask = (
                    _might_contain(bloom_filter.value, keys)
                    if bloom_filter
                    else np.ones(keys.shape, bool)
                )
                row_idx, pattern_idx = mask.nonzero()
                columns = [
                    keys[row_idx, pattern_idx].view(np.int64),
                    pattern_ids[pattern_idx],
                    batch["kept"].take(row_indices[row_idx]),
                ]
                yield pa.record_batch(columns, names=["key", "places", passthrough_col])

    texts = df.select(
        F.col(text_col).alias("text"), F.col(passthrough_col).alias("kept")
    )
    return texts.mapInArrow(
        expand_batches, f"key long, places long, {passthrough_col} string"
    )


def build_bloom_filter(keys: DataFrame, n_keys: int, n_partitions: int) -> Broadcast:
    """Build and broadcast a Bloom filter over ``key``, sized for ``n_keys``. Shards are built in parallel."""
    index_bits = min(
        max((n_keys // KEYS_PER_WORD).bit_length(), PIECE_BITS + 1), MOST_WORD_BITS
    )

    def build_shard(group: pa.Table) -> pa.Table:
        words, (word_indices, masks) = np.zeros(
            2**PIECE_BITS, np.uint64
        ), _bloom_positions(group["key"].to_numpy(), index_bits)
        np.bitwise_or.at(words, word_indices % len(words), masks)
        return pa.table({"piece": group["piece"][:1], "words": [words.tobytes()]})

    sharded_keys = keys.select(
        "key", F.shiftrightunsigned("key", 64 - index_bits + PIECE_BITS).alias("piece")
    )
    shards = (
        sharded_keys.repartition(n_partitions, "piece")
        .groupBy("piece")
        .applyInArrow(build_shard, "piece long, words binary")
    )
    bitset = np.zeros((2 ** (index_bits - PIECE_BITS), 2**PIECE_BITS), np.uint64)
    for shard_id, words in shards.collect():
        bitset[shard_id] = np.frombuffer(words, np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitset.ravel())


def _bloom_positions(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and three-bit mask in the Bloom filter."""
    keys = keys.view(np.uint64)
    bit1, bit2, bit3 = (
        np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
        for shift in (22, 28, 34)
    )
    return (keys >> np.uint64(64 - index_bits)).view(np.int64), bit1 | bit2 | bit3


def _might_contain(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    word_indices, masks = _bloom_positions(keys, len(words).bit_length() - 1)
    return words[word_indices] & masks == masks


def _iter_variant_batches(
    texts: pa.Array, max_deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (row indices, keys by row and deletion pattern, pattern IDs) for strings of equal length."""
    lengths = pc.binary_length(texts).to_numpy()
    for length in np.unique(lengths).tolist():
        row_indices = np.flatnonzero(lengths == length)
        next_pattern_id = length << 44
        characters = np.frombuffer(
            "".join(texts.take(row_indices).to_pylist()).encode(), np.uint8
        ).reshape(len(row_indices), length)
        weights = np.random.PCG64(0).random_raw(length)
        # Deleting n preceding characters shifts a character n positions to the left.
        terms = (
            characters * np.roll(weights, shift) for shift in range(max_deletions + 1)
        )
        prefix_sums = [np.pad(term.cumsum(axis=1), [(0, 0), (1, 0)]) for term in terms]
        for n_deletions in range(max_deletions + 1):
            patterns = combinations(range(length), n_deletions)
            while pattern_batch := list(
                islice(patterns, max(VARIANTS_PER_BATCH // len(row_indices), 1))
            ):
                keys = prefix_sums[n_deletions][:, -1:].repeat(
                    len(pattern_batch), axis=1
                )
                for i, positions in enumerate(np.array(pattern_batch, np.intp).T):
                    keys += (
                        prefix_sums[i][:, positions]
                        - prefix_sums[i + 1][:, positions + 1]
                    )
                yield row_indices, keys, next_pattern_id + np.arange(len(pattern_batch))
                next_pattern_id += len(pattern_batch)
