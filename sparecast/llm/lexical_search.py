"""Exact top-k BM25 search, computed as an inner product of sparse integer vectors.

Query vectors hold inverse document frequencies, and document vectors hold saturated term frequencies. Queries are
sent to the executors in bounded-size blocks, so neither document texts nor postings are shuffled. For each block:

1. A single pass reduces each document to its length and its term frequencies for the block's vocabulary.
2. Spark aggregates those into corpus statistics.
3. Each task builds ball trees over its documents and runs a best-first search. Each query's top-k matches carry over
   between trees, so later trees are pruned more aggressively.
4. Spark merges the per-task top-k matches.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count, total
from sparecast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    sizes_to_segment_ids,
    to_binary,
)
from sparecast.llm.ball_tree import BallTreeNode, TopKMatches, SparseRows
from sparecast.llm.tasks import (
    ROW_BYTES,
    Batches,
    Columns,
    compute_text_columns,
    map_batches,
)
from sparecast.llm.words import Words
from sparecast.operators.ordering import top_per_group
from sparecast.sources.scratch import materialize, temporary_table

MATCHES_SCHEMA = "query_id long, doc_id long, score long"
MERGE_BUCKETS = 64

# Byte translation table applied before splitting on spaces: non-alphanumeric ASCII bytes become term delimiters.
TERM_BYTE_TABLE = np.array(
    [
        byte if byte > 127 or chr(byte) in string.ascii_letters + string.digits else 32
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class RankingSettings:
    """BM25 parameters (k1 in tenths, b in percent) and performance settings, which do not affect results.

    A query block holds at most ``block_bytes``, unless it is a single query. A tree holds about ``tree_entries``
    term frequencies.
    """

    k1_tenths: int = 12
    b_pct: int = 25
    block_bytes: int = 4 << 20
    tree_entries: int = 400_000
    leaf_rows: int = 64


class CorpusStats(NamedTuple):
    """Number of documents with at least one term, total token count, and document frequency of each query term."""

    n_documents: int
    n_terms: int
    holders: np.ndarray


def rank_documents(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 20,
    settings: RankingSettings = RankingSettings(),
) -> DataFrame:
    """Return each query's top ``k`` documents scoring above 0: ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``.

    ``queries`` has an integer ``query_id`` and a ``text``. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with A to Z lower-cased; repeated query terms count once per occurrence. Scores are integers: each term
    contributes its inverse document frequency in thousandths times its saturated term frequency in millionths.

    Texts of any length are processed in full; null and empty texts match nothing. Ties go to the smaller ``doc_id``.
    ``documents`` is not deduplicated, so a repeated row can occupy two ranks; rows with a null id only contribute to
    corpus statistics. Queries are deduplicated by ``query_id``, keeping the minimum text, and null ids are dropped.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    empty_df = documents.sparkSession.createDataFrame([], MATCHES_SCHEMA).limit(0)
    block_results = (
        _search_block(*block, documents, k, settings)
        for block in _iter_query_blocks(queries, settings.block_bytes)
    )
    matches_df = reduce(DataFrame.union, block_results, empty_df)
    order_by = [F.desc("score"), "doc_id"]
    # Take the top k per bucket first, so a single task never has to merge the results of a very large number of tasks.
    bucketed_df = matches_df.withColumn("lane", F.spark_partition_id() % MERGE_BUCKETS)
    bucket_top_k_df = top_per_group(
        bucketed_df, ["query_id", "lane"], order_by, k, "rank"
    )
    return top_per_group(bucket_top_k_df, ["query_id"], order_by, k, "rank").select(
        "query_id", "rank", "doc_id", "score"
    )


def _iter_query_blocks(
    queries: DataFrame, max_bytes: int
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield query ids and texts in blocks, bisecting by hash until each block fits ``max_bytes`` or has one query."""
    valid_df = queries.select(
        F.col("query_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    with temporary_table(
        valid_df.groupBy("query_id").agg(F.min("text").alias("text"))
    ) as deduplicated_df:
        pending = [(1, 0)]
        while pending:
            modulus, remainder = pending.pop()
            block_df = deduplicated_df.where(
                F.pmod(F.xxhash64("query_id"), F.lit(modulus)) == remainder
            )
            n_queries, n_bytes = block_df.agg(
                row_count(), total(F.octet_length("text") + ROW_BYTES)
            ).first()
            if n_bytes > max_bytes and n_queries > 1:
                pending += [
                    (2 * modulus, remainder),
                    (2 * modulus, remainder + modulus),
                ]
            elif n_queries:
                table = block_df.toArrow()
                yield table["query_id"].to_numpy(), table["text"].combine_chunks()


def _search_block(
    query_ids: np.ndarray,
    texts: pa.Array,
    documents: DataFrame,
    k: int,
    settings: RankingSettings,
) -> DataFrame:
    """Return each task's top-k matches for a block of queries."""
    vocabulary = _tokenize(texts).distinct
    count_terms = partial(_count_terms, vocabulary=vocabulary)
    with temporary_table(
        compute_text_columns(
            documents, count_terms, "length long, terms array<int>, counts array<int>"
        )
    ) as term_counts_df:
        corpus = _compute_corpus_stats(term_counts_df, len(vocabulary))
        query_counts = count_terms(texts)
        idf = [
            math.log((2 * corpus.n_documents + 2) / (2 * doc_freq + 1))
            for doc_freq in corpus.holders.tolist()
        ]
        terms = query_counts["terms"].values.to_numpy().astype(np.int64)
        split_offsets = query_counts["terms"].offsets.to_numpy()[1:-1]
        weights = (
            query_counts["counts"].values.to_numpy()
            * np.floor(1000 * np.array(idf)).astype(np.int64)[terms]
        )
        query_vectors = dict(
            zip(
                query_ids.tolist(),
                zip(np.split(terms, split_offsets), np.split(weights, split_offsets)),
            )
        )
        search = partial(
            _search_partition,
            queries=query_vectors,
            corpus=corpus,
            k=k,
            settings=settings,
        )
        candidates_df = term_counts_df.where(
            F.col("doc_id").isNotNull() & (F.size("terms") > 0)
        )
        return materialize(map_batches(candidates_df, search, MATCHES_SCHEMA))


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = from_binary(texts)
    return Words(to_binary(TERM_BYTE_TABLE[data], offsets), fold_case=True)


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> Columns:
    """Return each text's ``length`` in tokens, the vocabulary indices of its matching ``terms``, and their ``counts``."""
    words = _tokenize(texts)
    stride = max(1, len(vocabulary))
    term_ids = (
        pc.index_in(words.distinct, vocabulary).fill_null(-1).to_numpy()[words.codes]
    )
    flat_indices, counts = np.unique(
        (sizes_to_segment_ids(words.counts) * stride + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * stride)
    return {
        "length": words.counts,
        "terms": pa.ListArray.from_arrays(
            offsets, (flat_indices % stride).astype(np.int32)
        ),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _compute_corpus_stats(
    term_counts_df: DataFrame, vocabulary_size: int
) -> CorpusStats:
    n_documents, n_terms = term_counts_df.agg(
        F.count_if(F.col("length") > 0), total("length")
    ).first()
    doc_freq_table = (
        term_counts_df.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(vocabulary_size, np.int64)
    doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table["count"].to_numpy()
    return CorpusStats(n_documents, n_terms, doc_freqs)


def _search_partition(
    batches: Batches,
    queries: dict[int, tuple[np.ndarray, ...]],
    corpus: CorpusStats,
    k: int,
    settings: RankingSettings,
) -> Iterator[Columns]:
    top_k_by_query = {
        query_id: TopKMatches(*vector, k) for query_id, vector in queries.items()
    }
    for batch in filter(len, batches):
        doc_vectors = _build_document_vectors(batch, corpus, settings)
        tree_ids = (
            sizes_to_offsets(doc_vectors.sizes)[:-1]
            * math.ceil(len(doc_vectors.terms) / settings.tree_entries)
            // len(doc_vectors.terms)
        )
        for tree_id in np.unique(tree_ids):
            tree = BallTreeNode(
                doc_vectors.where(tree_ids == tree_id),
                np.arange(len(corpus.holders)),
                settings.leaf_rows,
            )
            for top_k in top_k_by_query.values():
                top_k.search(tree)
    if matches := [
        (query_id, *match)
        for query_id, top_k in top_k_by_query.items()
        for match in top_k.found()
    ]:
        yield dict(zip(("query_id", "doc_id", "score"), zip(*matches)))


def _build_document_vectors(
    batch: pa.RecordBatch, corpus: CorpusStats, settings: RankingSettings
) -> SparseRows:
    """Build sparse document vectors with weights tf / (tf + k1 * (1 - b + b * length / mean length)), in millionths."""
    sizes = pc.list_value_length(batch["terms"]).to_numpy()
    terms, counts = (
        pc.list_flatten(batch[name]).to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    # Use arbitrary-precision Python integers so that length * n_documents cannot overflow.
    scaled_lengths = (
        batch["length"].to_numpy().astype(object)
        * settings.b_pct
        * corpus.n_documents
        // corpus.n_terms
    )
    length_norms = settings.k1_tenths * (
        100 - settings.b_pct + scaled_lengths.astype(np.int64)
    )
    weights = 10**9 * counts // (1000 * counts + np.repeat(length_norms, sizes))
    return SparseRows(batch["doc_id"].to_numpy(), sizes, terms, weights)
