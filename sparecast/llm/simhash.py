"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before comparison, so a group of exact duplicates
costs no more than a single document. Distinct fingerprints are bucketed by anchor point to find candidate pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.anchors import CoveringCode, link_fingerprints
from sparecast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from sparecast.llm.components import connected_components
from sparecast.llm.tasks import Columns, compute_text_columns
from sparecast.llm.words import Words
from sparecast.sources.scratch import materialize

# This seed makes shingle hashes match Spark's xxhash64.
SEED = 42
BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint``, as a signed 64-bit integer, for each input row.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64. A bit
    is set if it is set in more than half of the hashes, so a tie gives 0. A shorter text forms a single shingle. A text
    that is null or has no words gets fingerprint 0.
    """
    return compute_text_columns(
        documents,
        partial(_compute_fingerprints, width=shingle_words),
        "fingerprint long",
    )


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    covering: CoveringCode = CoveringCode(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` (the component's minimum id) and ``kept`` for each row.

    Fingerprints within Hamming distance ``covering.max_distance`` are linked, with no false negatives. Texts are
    never truncated. Null and empty texts share fingerprint 0, which is linked like any other. Each row is
    fingerprinted from its own text, so duplicate rows get the same result. A row with a null id can still link other
    rows and is always kept; its ``component_id`` is null if its component has no non-null id. Extra columns are
    ignored, and empty input gives empty output.
    """
    # Materialize both sides of each join so that Spark can split partitions skewed by a hot fingerprint or component.
    fingerprints = materialize(fingerprint_documents(documents, shingle_words))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    roots = connected_components(
        link_fingerprints(distinct, covering)
    ).withColumnRenamed("node", "fingerprint")
    linked = materialize(distinct.join(roots, "fingerprint"))
    min_id_by_root = materialize(
        linked.groupBy("root").agg(F.min("first").alias("leader"))
    )
    linked_labels = linked.join(min_id_by_root, "root").select("fingerprint", "leader")
    component_id = F.coalesce("leader", "first").alias("component_id")
    labels = materialize(
        distinct.join(linked_labels, "fingerprint", "left").select(
            "fingerprint", component_id
        )
    )
    is_kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return fingerprints.join(labels, "fingerprint").select(
        "doc_id", "fingerprint", "component_id", is_kept.alias("kept")
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> Columns:
    hashes, counts = _hash_shingles(Words(texts, fold_case=True), width)
    bin_offsets = sizes_to_segment_ids(counts) * 256
    # Building a histogram per byte takes 8 passes over the hashes, whereas counting bits directly would take 64.
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(counts))
        for byte in hashes.view("u1").reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ BYTE_TO_BITS for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > counts[:, None], bitorder="little"
        ).view("<i8")
    }


def _hash_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingle hashes of all texts and the number of shingles per text."""
    word_offsets = sizes_to_offsets(words.ends - words.starts)
    joined = np.insert(words.data[words.in_word], word_offsets[1:], ord(" ")).tobytes()
    joined_offsets = word_offsets + np.arange(len(word_offsets))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    first_words = concat_ranges(words.bounds[:-1], counts)
    starts = joined_offsets[first_words]
    stops = (
        joined_offsets[first_words + np.repeat(np.minimum(words.counts, width), counts)]
        - 1
    )
    hashes = (
        xxhash.xxh64_intdigest(joined[start:stop], SEED)
        for start, stop in zip(starts.data, stops.data)
    )
    return np.fromiter(hashes, "<u8", len(first_words)), counts
