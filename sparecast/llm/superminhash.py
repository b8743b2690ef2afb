"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from sparecast.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
)
from sparecast.llm.words import Words

UNSET = np.uint64(2**64 - 1)
FRACTION_BITS = 48


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, with the offsets that delimit each set.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms one shingle; one with no words has none.
    """
    words = Words(texts, fold_case=True)
    shingle_starts, counts = words.windows(width)
    bounds = sizes_to_offsets(np.maximum(counts, words.counts > 0))
    shingles = np.empty(bounds[-1], np.uint64)
    shingles[concat_ranges(bounds[:-1], counts)] = words.phrase_hashes(
        shingle_starts, width
    )
    for length in range(1, width):
        short_rows = np.flatnonzero(words.counts == length)
        shingles[bounds[short_rows]] = words.phrase_hashes(
            words.bounds[short_rows], length
        )
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    return (
        shingles[is_first_occurrence[:-1]],
        sizes_to_offsets(is_first_occurrence)[bounds],
    )


def compute_signatures(
    elements: np.ndarray, bounds: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` slots per set. Two sets match in a slot with probability equal to their Jaccard index.

    Each element generates its own permutation of the slots, and its candidate value for the slot at rank ``j`` is
    ``j`` plus a random fraction. Each slot keeps its minimum candidate. Because an element cannot rank first in two
    slots, the estimate has lower variance than with independent hashes. Ranks are generated one at a time, and a set
    stops early once all its slots are filled, since later ranks only produce larger values.
    """
    signatures = np.full((len(bounds) - 1, size), UNSET)
    set_ids = sizes_to_segment_ids(np.diff(bounds))
    swaps = np.empty((0, len(elements)), np.uint16)
    for rank in range(size):
        if not len(elements):
            break
        swap = (
            rank + ((mix64(elements, 2 * rank) >> 32) * (size - rank) >> 32)
        ).astype(np.uint16)
        # Undo the earlier Fisher-Yates swaps to find the slot without storing a permutation per element.
        slots = swap.copy()
        for prev_rank in reversed(range(rank)):
            slots[slots == swaps[prev_rank]] = prev_rank
        candidates = mix64(elements, 2 * rank + 1) >> (64 - FRACTION_BITS) | np.uint64(
            rank << FRACTION_BITS
        )
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)
        active = np.flatnonzero((signatures.max(axis=1) == UNSET)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        swaps = np.vstack([swaps[:, active], swap[active]])
    return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per signature and band. Signatures that match on a whole band get the same key."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for values in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys) ^ values
    return keys.view(np.int64)
