"""Exact top-k inner product search using the threshold algorithm of Fagin, Lotem and Naor.

The corpus is materialized once and is not shuffled again. Queries scan it block by block, and each query carries its
k-th best score to the next block as a lower bound, so it can terminate early or skip the block entirely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.llm.arrays import sizes_to_segment_ids, concat_ranges
from sparecast.llm.tasks import Batches, Columns, map_batches
from sparecast.operators.ordering import top_per_group
from sparecast.sources.scratch import materialize

MATCHES_SCHEMA = "query_id long, vec_id long, score long"
NO_SCORE = -(2**63) + 1
QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class SearchSettings:
    """Block sizes: a task searches at most ``block_rows`` rows at a time, for about ``block_queries`` queries."""

    block_rows: int = 16_384
    block_queries: int = 8_192


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to floor(scale * x).

    Returns null if the vector is null or has a null or non-finite component. Raises an error if a finite component
    overflows 64 bits after scaling.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error("a component exceeds 64 bits")
        )

    return F.when(
        F.forall(vector, lambda x: F.abs(x) < math.inf),
        F.transform(vector, quantize_component),
    )


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantize``; other columns are ignored. Ties
    go to the smaller ``vec_id``, and a query never matches the row with its own id. Rows with a null id or vector are
    dropped. Duplicate ids are deduplicated, keeping the minimum vector. Shorter vectors are zero-padded. If either
    input is empty, so is the result. Both inputs are partitioned by id, so identical vectors do not cause skew.
    Vectors of any size are supported, but a score that overflows 64 bits raises an error.
    """
    queries, corpus = _clean_vectors(queries), _clean_vectors(corpus)
    n_blocks = max(1, math.ceil(queries.count() / settings.block_queries))

    def search_query_block(block_id: int) -> DataFrame:
        query_block = queries.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == block_id
        ).toArrow()
        matches = map_batches(
            corpus,
            partial(
                _search_partition,
                queries=query_block,
                k=k,
                block_rows=settings.block_rows,
            ),
            MATCHES_SCHEMA,
        )
        top_matches = top_per_group(
            matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return materialize(top_matches.select("query_id", "rank", "vec_id", "score"))

    return reduce(DataFrame.union, map(search_query_block, range(n_blocks)))


class SortedLists:
    """An index over a block of rows, with one list per dimension sorted by component in descending order."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(-vectors, axis=0, kind="stable")
        self.components = np.take_along_axis(vectors, self.rows, axis=0)

    def search(
        self,
        queries: np.ndarray,
        self_rows: np.ndarray,
        k: int,
        floors: np.ndarray | int = NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top-k row indices, their scores, and the depth to which the lists were scanned.

        A query scans a list from the top if its component is positive and from the bottom if it is negative, and
        computes the full score of each row it visits. The threshold, the score of the components at the current
        depth, is an upper bound for all unseen rows. A query stops once its k-th score strictly exceeds it; on
        equality, an unseen row could still win the tie. Queries advance in lockstep, and a row visited by one is
        scored for all active queries. ``floors`` are the k-th scores from other blocks, which also stop a query early.
        """
        n_rows = len(self.vectors)
        top_rows = np.full((len(queries), k), n_rows)
        scores = np.full((len(queries), k), NO_SCORE)
        active = np.flatnonzero(floors <= self._threshold(queries, 1))
        depths = np.zeros(len(queries), int)
        seen, depth = np.zeros(n_rows, bool), 0
        while len(active) and not seen.all():
            active_queries, scan_range = queries[active], slice(
                depth, depth := min(n_rows, max(k, 2 * depth))
            )
            visited = np.full(n_rows, depth == n_rows)
            visited[self.rows[scan_range, (active_queries > 0).any(axis=0)]] = True
            visited[self.rows[::-1][scan_range, (active_queries < 0).any(axis=0)]] = (
                True
            )
            new_rows = np.flatnonzero(visited & ~seen)
            seen |= visited

            # Mask self-matches before casting: they are excluded from the results and may overflow 64 bits.
            is_self_match = self_rows[active, None] == new_rows
            new_scores = np.where(
                is_self_match, 0, active_queries @ self.vectors[new_rows].T
            ).astype(np.int64)
            new_scores[is_self_match] = NO_SCORE
            top_rows[active], scores[active] = _merge_top_k(
                top_rows[active], scores[active], new_rows, new_scores
            )
            depths[active] = depth
            active = active[
                np.maximum(scores[:, -1], floors)[active]
                <= self._threshold(active_queries, depth)
            ]
        return top_rows, scores, depths

    def _threshold(self, queries: np.ndarray, depth: int) -> np.ndarray:
        return np.maximum(
            queries * self.components[depth - 1], queries * self.components[-depth]
        ).sum(axis=1)


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return materialize(
        typed_df.groupBy("vec_id").agg(F.min("vector").alias("vector")).dropna()
    )


def _search_partition(
    batches: Batches, queries: pa.Table, k: int, block_rows: int
) -> Iterator[Columns]:
    """Yield each query's top-k matches within one partition."""
    ids = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), NO_SCORE)
    for batch in batches:
        for start in range(0, len(batch) if len(queries) else 0, block_rows):
            new_ids, new_scores = _search_block(
                queries, batch.slice(start, block_rows), scores[:, -1], k
            )
            ids = np.hstack([ids, new_ids])
            scores = np.hstack([scores, new_scores])
            top_indices = np.lexsort((ids, -scores))[:, :k]
            ids = np.take_along_axis(ids, top_indices, 1)
            scores = np.take_along_axis(scores, top_indices, 1)
    found = scores != NO_SCORE
    yield {
        "query_id": queries["vec_id"].to_numpy()[found.nonzero()[0]],
        "vec_id": ids[found],
        "score": scores[found],
    }


def _search_block(
    queries: pa.Table, rows: pa.RecordBatch, floors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    # Sort by id so that breaking ties by row index favours the smaller id.
    rows = rows.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    self_rows = np.where(
        np.isin(query_ids, row_ids), np.searchsorted(row_ids, query_ids), -1
    )
    query_matrix, row_matrix = np.split(
        _to_padded_matrix(
            pa.chunked_array([*queries["vector"].chunks, rows["vector"]])
        ),
        [len(queries)],
    )
    index = SortedLists(row_matrix)
    chunks = (
        slice(n, n + QUERY_BATCH_SIZE)
        for n in range(0, len(query_matrix), QUERY_BATCH_SIZE)
    )
    results = [
        index.search(query_matrix[chunk], self_rows[chunk], k, floors[chunk])
        for chunk in chunks
    ]
    top_rows, scores, _ = map(np.concatenate, zip(*results))
    return row_ids.take(top_rows, mode="clip"), scores


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix, using the fastest dtype that keeps all inner products exact."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    score_bound = int(np.abs(values).max(initial=0)) ** 2 * int(lengths.max())
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**53 else object
    )
    matrix = np.zeros((len(lengths), lengths.max()), dtype)
    matrix[sizes_to_segment_ids(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _merge_top_k(
    top_rows: np.ndarray,
    scores: np.ndarray,
    new_rows: np.ndarray,
    new_scores: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Merge newly scored rows into each query's top k and return the updated row indices and scores."""
    n_queries, k = top_rows.shape
    cutoff = scores[:, -1:]
    if len(new_rows) > k:
        cutoff = np.maximum(cutoff, np.partition(new_scores, -k, axis=1)[:, [-k]])
    query_indices, candidates = np.nonzero(new_scores >= cutoff)
    all_rows = np.append(top_rows, new_rows[candidates])
    all_scores = np.append(scores, new_scores[query_indices, candidates])
    query_indices = np.append(np.arange(n_queries).repeat(k), query_indices)
    order = np.lexsort((all_rows, -all_scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_rows[top_indices], all_scores[top_indices]
