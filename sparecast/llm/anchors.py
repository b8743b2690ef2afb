"""Hamming-distance similarity join on 64-bit fingerprints, using anchor points (Afrati et al., 2012).

The anchors are the codewords of a Hamming code, a perfect covering code of radius 1: every bit string is within one
bit of exactly one anchor, its home anchor. Each string is replicated to every anchor within that radius plus the
distance threshold. This includes the home anchor of every match, so comparisons are only needed within each anchor.

The fingerprint is split into as many code-length sections as fit, and the threshold is divided among them: two
fingerprints within 3 bits are within 1 bit on one of two sections. The 31-bit code therefore produces 31 replicas
across 2^27 anchors, versus about 10,000 replicas for the 63-bit code. The choice of code does not affect the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from sparecast.llm.components import LINKS_SCHEMA, union_find
from sparecast.llm.tasks import Batches, Columns, map_batches, rebatch_by_key
from sparecast.sources.scratch import materialize

COVERING_RADIUS = 1
PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class CoveringCode:
    """A Hamming code with ``parity_bits`` check bits, used to match fingerprints within ``max_distance`` bits.

    An anchor with more than ``tile_size`` replicas is split into tiles of about ``tile_size`` by ``tile_size``.
    """

    max_distance: int = 3
    parity_bits: int = 5
    tile_size: int = 2048

    def __post_init__(self) -> None:
        if not 2 <= self.parity_bits <= 6:
            raise ValueError("parity_bits must be from 2 to 6")

    @property
    def length(self) -> int:
        return 2**self.parity_bits - 1

    @property
    def n_sections(self) -> int:
        return 64 // self.length

    @property
    def reach(self) -> int:
        """Maximum Hamming distance between a section and the anchors it is replicated to."""
        return COVERING_RADIUS + self.max_distance // self.n_sections

    def anchors_near(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all codewords within ``reach`` bits of each input word, along with that word's index."""
        flip_masks, offsets = self._flips
        syndromes = self.syndromes(words)
        sizes = np.diff(offsets)[syndromes]
        return np.repeat(words, sizes) ^ flip_masks[
            concat_ranges(offsets[syndromes], sizes)
        ], sizes_to_segment_ids(sizes)

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Compute each word's syndrome: the XOR of the 1-based positions of its set bits, which is 0 for codewords."""
        result = np.zeros_like(words)
        for bit in range(self.length):
            result ^= (words >> bit & 1) * (bit + 1)
        return result

    @cached_property
    def _flips(self) -> tuple[np.ndarray, np.ndarray]:
        """All XOR masks that flip at most ``reach`` bits, sorted by syndrome, and the offsets of each syndrome."""
        bits = [1 << bit for bit in range(self.length)]
        flip_masks = np.array(
            [
                sum(subset)
                for n_bits in range(self.reach + 1)
                for subset in combinations(bits, n_bits)
            ]
        )
        syndromes = self.syndromes(flip_masks)
        return flip_masks[np.argsort(syndromes)], sizes_to_offsets(
            np.bincount(syndromes)
        )


def link_fingerprints(
    fingerprints_df: DataFrame, covering: CoveringCode = CoveringCode()
) -> DataFrame:
    """Return ``(node, root)`` edges with the same connected components as all pairs within the distance threshold.

    ``fingerprints_df`` must be materialized and unique on ``fingerprint``. Tasks emit spanning forests, not all pairs.
    """
    schema = "anchor long, fingerprint long, is_home boolean"
    replicas_df = map_batches(
        fingerprints_df.select("fingerprint"),
        partial(_replicate_to_anchors, covering=covering),
        schema,
    )
    tiles_df = (
        _assign_tiles(replicas_df, covering.tile_size)
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("is_home"))
    )
    return map_batches(
        tiles_df,
        partial(_compare_within_tiles, max_distance=covering.max_distance),
        LINKS_SCHEMA,
    )


def _replicate_to_anchors(
    batches: Batches, covering: CoveringCode
) -> Iterator[Columns]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for section in range(covering.n_sections):
            words = (fingerprints >> section * covering.length) & (
                2**covering.length - 1
            )
            anchors, row_indices = covering.anchors_near(words)
            yield {
                "anchor": anchors * covering.n_sections + section,
                "fingerprint": fingerprints[row_indices],
                "is_home": np.bitwise_count(anchors ^ words[row_indices])
                <= COVERING_RADIUS,
            }


def _assign_tiles(replicas_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign a ``tile`` key: one per anchor, or one per cell of a skewed anchor's grid of home rows by all replicas."""
    grid_dims = {
        "n_rows": F.ceil(F.count_if("is_home") / tile_size),
        "n_columns": F.ceil(row_count() / tile_size),
    }
    grids_df = replicas_df.groupBy("anchor").agg(
        *(expr.alias(name) for name, expr in grid_dims.items())
    )
    # Materialize the aggregate before joining it back so Spark can split skewed anchors.
    joined_df = replicas_df.join(
        materialize(grids_df.where(F.col("n_columns") > 1)), "anchor", "left"
    )

    def build_cell(row: Column, column: Column, is_home: Column) -> Column:
        return F.struct(
            F.xxhash64("anchor", row, column).alias("tile"), is_home.alias("is_home")
        )

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), count_col)

    def all_buckets(count_col: str) -> Column:
        return F.array_remove(F.sequence(F.lit(0), count_col), F.col(count_col))

    probe_cells = F.transform(
        all_buckets("n_rows"),
        lambda row: build_cell(row, hash_bucket("n_columns"), F.lit(False)),
    )
    home_cells = F.transform(
        all_buckets("n_columns"),
        lambda column: build_cell(hash_bucket("n_rows"), column, F.lit(True)),
    )
    cells = (
        F.when(
            F.col("n_columns").isNull(),
            F.array(build_cell(F.lit(0), F.lit(0), F.col("is_home"))),
        )
        .when(F.col("is_home"), F.concat(probe_cells, home_cells))
        .otherwise(probe_cells)
    )
    return joined_df.select("fingerprint", F.inline(cells))


def _compare_within_tiles(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Compare each home row with all subsequent rows in its tile. Home rows must be sorted first."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        home_indices = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        n_candidates = (
            np.searchsorted(tiles, tiles[home_indices], "right") - home_indices - 1
        )
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(n_candidates) // PAIR_BATCH_SIZE)) + 1
        )
        distinct, inverse = np.unique(fingerprints, return_inverse=True)
        labels = np.arange(len(distinct))
        for chunk, counts in zip(
            np.split(home_indices, split_points), np.split(n_candidates, split_points)
        ):
            left = np.repeat(chunk, counts)
            right = concat_ranges(chunk + 1, counts)
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            endpoints = labels[inverse[[left[is_match], right[is_match]]]]
            nodes, roots = union_find(*endpoints[:, endpoints[0] != endpoints[1]])
            labels[nodes] = roots
            labels = labels[labels]
        non_root_indices = np.flatnonzero(labels != np.arange(len(labels)))
        yield {
            "node": distinct[non_root_indices],
            "root": distinct[labels[non_root_indices]],
        }
