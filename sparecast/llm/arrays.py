"""NumPy helpers for hashing, ragged arrays and Arrow binary columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the bijective SplitMix64 hash to 64-bit values. Each ``seed`` gives an independent hash."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(GOLDEN_GAMMA) % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def from_binary(
    column: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column to a flat array and its row offsets. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from a flat array and its row offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_strings(column: pa.Array) -> list[str]:
    """Decode a column to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = (
        column.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [value.decode(errors="replace") for value in values]
