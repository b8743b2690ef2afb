"""Local and distributed connected components using union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.llm.tasks import Batches, Columns, map_batches
from sparecast.sources.scratch import RollingCheckpoint

LINKS_SCHEMA = "node long, root long"


def union_find(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the given edges and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return nodes, nodes[parent]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` or ``root`` linked to another id, with its component's smallest id as ``root``.

    Each iteration repoints every edge to its root's smallest known root, repartitions by node, and contracts
    each batch with union-find, halving path lengths. Both sides of the join on ``root`` are checkpointed, as is
    the result. This lets Spark split skewed join keys, so components can be arbitrarily large.
    """
    edges_df = edges_df.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    edges_df = edges_df.where(F.col("node") != F.col("root"))
    edges_checkpoint = RollingCheckpoint()
    roots_checkpoint = RollingCheckpoint()
    while True:
        edges_df = edges_checkpoint.store(edges_df)
        by_node = edges_df.select(
            F.explode(F.array("node", "root")).alias("node"), "root"
        ).groupBy("node")
        roots_df = roots_checkpoint.store(
            by_node.agg(F.min("root").alias("root"), F.max("root").alias("highest"))
        )
        if roots_df.where(F.col("root") != F.col("highest")).isEmpty():
            return roots_df.select("node", "root")
        next_roots_df = roots_df.select(
            F.col("node").alias("root"), F.col("root").alias("next")
        )
        relinked_df = edges_df.join(next_roots_df, "root").select(
            "node", F.col("next").alias("root")
        )
        edges_df = map_batches(
            relinked_df.repartition("node").sortWithinPartitions("node"),
            _contract_edges,
            LINKS_SCHEMA,
        )


def _contract_edges(batches: Batches) -> Iterator[Columns]:
    """Contract each batch into star graphs, carrying over the last node since its edges may span batches."""
    carry_node = carry_root = np.empty(0, np.int64)
    for batch in batches:
        last_node = batch["node"][-1].as_py()
        nodes, roots = union_find(
            np.append(carry_node, batch["node"]), np.append(carry_root, batch["root"])
        )
        emit_mask = (nodes != roots) & (nodes != last_node)
        yield {"node": nodes[emit_mask], "root": roots[emit_mask]}
        carry_node = nodes[nodes == last_node]
        carry_root = roots[nodes == last_node]
    yield {"node": carry_node, "root": carry_root}
