"""Near-duplicate detection using SuperMinHash, LSH banding, exact verification and union-find.

1. A single pass computes each text's shingle set digest and the band keys of its signature.
2. Identical sets are deduplicated to their smallest id, so exact duplicates add no further cost.
3. LSH buckets with the same smallest member form one neighbourhood. Shingle sets are recomputed only for
   documents in a neighbourhood, and each is shuffled once per neighbourhood rather than per band or pair.
4. Neighbourhoods are split into tiles of bounded size. Each task verifies edges within a tile against the
   full sets and returns a spanning forest instead of all pairs.
5. In multi-tile neighbourhoods, a second pass compares members outside the largest component with all other
   members, pruning those with too many unique shingles. This loses no edges and avoids all-pairs comparison
   both in large duplicate clusters and among documents that only share a passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import has_multiple_values
from sparecast.llm.arrays import sizes_to_offsets, sizes_to_segment_ids
from sparecast.llm.components import LINKS_SCHEMA, connected_components
from sparecast.llm.superminhash import (
    compute_band_keys,
    compute_shingle_sets,
    compute_signatures,
)
from sparecast.llm.tasks import (
    Columns,
    compute_text_columns,
    select_id_and_text,
    map_groups,
)
from sparecast.operators.profiling import value_counts
from sparecast.sources.scratch import materialize

# Broadcast id lists up to this length to avoid shuffling the texts.
BROADCAST_IDS = 1_000_000
# Fixed overhead added to each member's shingle count, which also bounds the number of members per tile.
MEMBER_WEIGHT = 200


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Detection settings. The default bands have a false negative rate of 3e-6 at 80% similarity and 7e-9 at 85%."""

    similarity_pct: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_width: int = 5
    tile_shingles: int = 1_000_000


def group_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` per input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``similarity_pct``. Texts are
    never truncated. Null texts and texts without words are never linked. Rows with a null id are never linked and are
    always kept. Duplicate rows get the same result. Rows with the same id but different texts are each matched on
    their own text, so the shared id may merge their components. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    sketch_fn = partial(_compute_sketches, settings=settings)
    sketches = materialize(
        compute_text_columns(
            documents, sketch_fn, "n_shingles long, digest binary, buckets array<long>"
        )
    )
    is_linkable = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    # Materialize aggregates before joining them back so that Spark can split skewed keys.
    canonical_ids = materialize(
        sketches.where(is_linkable)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
    )
    nodes = materialize(
        sketches.join(canonical_ids, "digest", "left").select(
            "doc_id",
            "n_shingles",
            F.when(is_linkable, F.col("original"))
            .otherwise(F.col("doc_id"))
            .alias("node"),
        )
    )
    distinct_sketches = sketches.join(
        nodes.where(is_linkable & (F.col("doc_id") == F.col("node"))),
        "doc_id",
        "left_semi",
    )
    roots = _link_neighbourhoods(
        documents, materialize(_build_neighbourhoods(distinct_sketches)), settings
    )
    component_id = F.coalesce("root", "node")
    return nodes.join(roots, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` marks as ``kept``, with all their columns."""
    groups = group_near_duplicates(documents, settings)
    return _filter_by_ids(
        documents, groups.where(~F.col("kept")).select("doc_id"), "left_anti"
    )


def _compute_sketches(texts: pa.Array, settings: NearDuplicateSettings) -> Columns:
    shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
    band_keys = compute_band_keys(
        compute_signatures(shingles, offsets, settings.bands * settings.band_width),
        settings.bands,
    )
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ],
        "buckets": pa.FixedSizeListArray.from_arrays(band_keys.ravel(), settings.bands),
    }


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``weight`` once per ``pivot``, the smallest member of a bucket that it shares."""
    weight = (F.col("n_shingles") + MEMBER_WEIGHT).alias("weight")
    entries = sketches.select(
        F.col("doc_id").alias("node"), weight, F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_buckets = buckets.where(F.col("pivot") != F.col("last")).select(
        "bucket", "pivot"
    )
    return (
        entries.join(materialize(shared_buckets).hint("shuffle_hash"), "bucket")
        .select("pivot", "node", "weight")
        .distinct()
    )


def _link_neighbourhoods(
    documents: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that has a verified edge."""
    with_digest = _compute_member_shingles(documents, members, settings).withColumn(
        "digest", F.xxhash64("shingles")
    )
    shingle_sets = (
        with_digest.repartition("node")
        .dropDuplicates(["node", "digest"])
        .drop("digest")
    )

    def verify_edges(tiles: DataFrame) -> DataFrame:
        tile_sets = shingle_sets.join(
            tiles.select("pivot", "row", "column", "node", "root").hint("shuffle_hash"),
            "node",
        )
        link_fn = partial(_link_tile, similarity_pct=settings.similarity_pct)
        return map_groups(tile_sets, ["pivot", "row", "column"], link_fn, LINKS_SCHEMA)

    multi_tile_pivots = materialize(
        _count_tiles(members, "n_rows", settings).where(F.col("n_rows") > 1)
    )
    with_tile_counts = members.join(multi_tile_pivots, "pivot", "left").fillna(
        1, ["n_rows"]
    )
    # Replicate the pivot to every tile of its neighbourhood so that a duplicate cluster stays connected across tiles.
    tile_rows = F.when(F.col("node") == F.col("pivot"), _all_tiles("n_rows")).otherwise(
        F.array(_assigned_tile("n_rows"))
    )
    tiles = with_tile_counts.withColumn("row", F.explode(tile_rows)).withColumns(
        {"column": F.lit(0), "root": F.col("node")}
    )
    roots = connected_components(verify_edges(tiles))
    if multi_tile_pivots.isEmpty():
        return roots
    multi_tile_members = members.join(multi_tile_pivots, "pivot", "left_semi")
    labelled = multi_tile_members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    candidates = materialize(
        _prune_candidates(documents, materialize(labelled), settings)
    )
    return connected_components(
        roots.unionByName(verify_edges(_stray_tiles(candidates, settings)))
    )


def _compute_member_shingles(
    documents: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Compute the ``shingles`` of every ``node`` in ``members``."""

    def compute_shingles(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, settings.shingle_words)
        return {"shingles": pa.ListArray.from_arrays(offsets, shingles.view(np.int64))}

    member_docs = _filter_by_ids(
        select_id_and_text(documents),
        members.select(F.col("node").alias("doc_id")).distinct(),
        "left_semi",
    )
    return compute_text_columns(
        member_docs, compute_shingles, "shingles array<long>"
    ).withColumnRenamed("doc_id", "node")


def _prune_candidates(
    documents: DataFrame, members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the members that could still gain an edge, in neighbourhoods with multiple components.

    Shingles unique to either member of a pair count towards the union but never the intersection, which bounds the
    Jaccard similarity from above. Counting them takes one aggregation and prunes most texts that only share a passage.
    """
    unresolved_pivots = (
        members.groupBy("pivot")
        .agg(has_multiple_values("root").alias("is_open"))
        .where("is_open")
    )
    members = members.join(materialize(unresolved_pivots), "pivot", "left_semi")
    shingles = _compute_member_shingles(documents, members, settings).select(
        "node", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), has_multiple_values("node").alias("is_shared")
    )
    unique_counts = value_counts(
        shingle_stats.where(~F.col("is_shared")), ["node"], "n_private"
    )
    with_counts = materialize(
        members.join(unique_counts, "node", "left").fillna(0, ["n_private"])
    )
    n_shingles = F.col("weight") - MEMBER_WEIGHT
    minimums = with_counts.groupBy("pivot").agg(
        F.min("n_private").alias("least_private"), F.min(n_shingles).alias("least_size")
    )
    max_intersection = n_shingles - F.col("n_private")
    min_union = n_shingles + F.greatest(
        "least_private", F.col("least_size") - max_intersection
    )
    with_bounds = with_counts.join(materialize(minimums), "pivot")
    return with_bounds.where(
        100 * max_intersection >= settings.similarity_pct * min_union
    ).select(*members.columns)


def _stray_tiles(members: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Build tiles that pair each member outside its neighbourhood's largest component with every other member."""
    members = members.join(
        materialize(_count_tiles(members, "n_rows", settings)), "pivot"
    )
    components = members.groupBy("pivot", "root").agg(F.sum("weight").alias("weight"))
    largest = components.groupBy("pivot").agg(
        F.max(F.struct("weight", "root"))["root"].alias("root")
    )
    outside_largest = members.join(materialize(largest), ["pivot", "root"], "left_anti")
    column_counts = materialize(_count_tiles(outside_largest, "n_columns", settings))
    column_members = outside_largest.join(column_counts, "pivot").select(
        "*",
        F.explode(_all_tiles("n_rows")).alias("row"),
        _assigned_tile("n_columns").alias("column"),
    )
    row_members = members.join(column_counts, "pivot").select(
        "*",
        _assigned_tile("n_rows").alias("row"),
        F.explode(_all_tiles("n_columns")).alias("column"),
    )
    return column_members.unionByName(row_members)


def _count_tiles(
    members: DataFrame, output_col: str, settings: NearDuplicateSettings
) -> DataFrame:
    return members.groupBy("pivot").agg(
        F.ceil(F.sum("weight") / settings.tile_shingles).alias(output_col)
    )


def _assigned_tile(count_col: str) -> Column:
    return F.pmod(F.xxhash64("pivot", "node"), count_col)


def _all_tiles(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _link_tile(tile: pa.Table, similarity_pct: int) -> Columns:
    """Merge the components of tile members whose shingle sets meet the similarity threshold.

    Skips pairs that are already in the same component or whose parity bitmaps prove too many differences.
    """
    shingles = pc.list_flatten(tile["shingles"]).to_numpy().view(np.uint64)
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    shingle_sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
    bitmaps = _build_parity_bitmaps(shingles, sizes)
    initial_roots = tile["root"].to_numpy()
    roots = initial_roots.copy()
    for member in range(1, len(roots)):
        candidates = np.flatnonzero(roots[:member] != roots[member])
        hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[member]).sum(
            axis=1, dtype=np.int64
        )
        min_differences = np.maximum(
            hamming_distances, np.abs(sizes[candidates] - sizes[member])
        )
        can_match = (100 + similarity_pct) * min_differences <= (
            100 - similarity_pct
        ) * (sizes[candidates] + sizes[member])
        candidates = candidates[can_match][np.argsort(min_differences[can_match])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            n_common = len(
                np.intersect1d(
                    shingle_sets[member], shingle_sets[candidate], assume_unique=True
                )
            )
            if 100 * n_common >= similarity_pct * (
                sizes[member] + sizes[candidate] - n_common
            ):
                min_root, max_root = sorted((roots[member], roots[candidate]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    nodes, first_idx = np.unique(initial_roots, return_index=True)
    is_merged = nodes != roots[first_idx]
    return {"node": nodes[is_merged], "root": roots[first_idx][is_merged]}


def _build_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a bitmap per set, toggling one bit per shingle, so Hamming distance lower-bounds symmetric difference."""
    width = int(sizes.mean()) // 8 + 1
    bitmaps = np.zeros(len(sizes) * width, np.uint64)
    flat_idx = sizes_to_segment_ids(sizes) * width + ((shingles >> 6) % width).astype(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, flat_idx, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(-1, width)


def _filter_by_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``. Counts the ids and broadcasts them if there are at most ``BROADCAST_IDS``."""
    ids = materialize(ids)
    strategy = "broadcast" if ids.count() <= BROADCAST_IDS else "shuffle_hash"
    return documents.join(ids.hint(strategy), documents["doc_id"] == ids["doc_id"], how)
