"""Vectorized word and line splitting for a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from sparecast.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    to_binary,
)

NEWLINE = 10


class Words:
    """The whitespace-delimited words of a batch of texts, in order. A null text has no words.

    ``data`` holds the UTF-8 bytes with a newline after each text, so no word or line spans two
    texts. ``starts`` and ``ends`` are the words' byte offsets in it, ``byte_bounds`` the texts' byte
    offsets, and ``bounds`` the index of each text's first word.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        data, offsets = from_binary(texts)
        self.data = np.insert(data, offsets[1:], NEWLINE)
        if fold_case:
            self.data |= (self.data - ord("A") < 26).view(np.uint8) * 32
        self.byte_bounds = offsets + np.arange(len(offsets))
        self.in_word = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        word_boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return to_binary(
            self.data[self.in_word], sizes_to_offsets(self.ends - self.starts)
        ).dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in ``distinct``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def distinct_hashes(self) -> np.ndarray:
        return hash_values(self.distinct)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.distinct_hashes[self.codes]

    @cached_property
    def line_byte_bounds(self) -> np.ndarray:
        return np.concatenate([[0], np.flatnonzero(self.data == NEWLINE) + 1])

    @cached_property
    def line_word_bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.line_byte_bounds)

    @cached_property
    def line_counts(self) -> np.ndarray:
        """The number of lines in each text, including blank lines."""
        return np.diff(np.searchsorted(self.line_byte_bounds, self.byte_bounds))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word n-gram within a text, and the n-gram count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def phrase_hashes(self, start_indices: np.ndarray, width: int) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word n-gram starting at each given word index."""
        combined = np.zeros(len(start_indices), np.uint64)
        for offset in range(width):
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset:][start_indices]
        return mix64(combined, width)


def hash_values(column: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary column, which must not contain nulls."""
    values = column.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
