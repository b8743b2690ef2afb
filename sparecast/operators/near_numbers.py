"""Fuzzy-match part numbers against a catalog by edit distance, without a cross join.

Two numbers within k edits become equal when at most k characters are deleted from each, so deletion variants serve as
join keys. In dense number series, thousands share a variant. However, numbers that produce it by deleting the same
positions differ only in the deleted characters, so an alignment valid for one is valid for all. Only the top few of
each such group can be among a query's nearest matches, and the rest are pruned before the join. This loses no matches
and bounds the candidates per query, regardless of catalog size or density. Most catalog variants match no query;
a Bloom filter, which has no false negatives, drops them before the shuffle.

In a dense series a number has hundreds of neighbours at distance two, but already enough at distance one. The search
distance is therefore increased one edit at a time, and only for queries that still need matches.

The variant count grows with the k-th power of the length, so very long numbers are joined on segments instead: k edits
leave at least one of k + 1 segments intact. A segment is a hot key if more catalog numbers share it than each has
variants, as in a series with a long prefix. All numbers with such a segment fall back to the deletion variant join.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.operators.deletion_variants import (
    generate_deletion_variants,
    build_bloom_filter,
    variant_count,
)
from sparecast.operators.ordering import top_per_group
from sparecast.session import shuffle_partitions
from sparecast.sources.scratch import materialize

MAX_DELETION_INDEX_LENGTH = 40

# Target number of query variants per join task, so that the variants and their matches can be sorted in memory.
VARIANTS_PER_TASK = 400_000


def normalise_part_number(number: Column | str) -> Column:
    """Strip everything except ASCII letters and digits from a part number and convert it to upper case."""
    return F.upper(F.regexp_replace(number, "[^A-Za-z0-9]", ""))


def find_nearest_part_numbers(
    queries: DataFrame,
    catalog: DataFrame,
    size: int = 5,
    max_distance: int = 2,
    max_deletion_length: int = MAX_DELETION_INDEX_LENGTH,
    enough: int | None = None,
) -> DataFrame:
    """Return the nearest catalog matches per query ``pn``: 1-based ``match_rank``, ``catalog_pn`` and ``distance``.

    ``pn`` must be unique in both inputs. Matches are ranked by Levenshtein distance between normalised numbers, with
    ties broken by ``catalog_pn``. An empty normalised number matches nothing. A query with no match within
    ``max_distance`` gets a single row with rank 0. ``max_deletion_length`` does not affect the result. If ``enough``
    is set, a query's search stops at the first distance, starting from one, that yields that many matches.
    """
    queries, n_partitions = _with_normalised_number(queries), shuffle_partitions(
        queries.sparkSession
    )
    pending = (
        queries.where(F.col("plain") != "")
        .select("plain")
        .repartition(n_partitions, "plain")
        .distinct()
    )
    normalised_catalog = (
        _with_normalised_number(catalog)
        .where(F.col("plain") != "")
        .toDF("catalog_pn", "other")
    )
    results = []
    required_matches = min(enough or size, size)
    for distance in range(1, max_distance):
        matches = _find_matches_within_distance(
            pending, normalised_catalog, size, distance, max_deletion_length
        )
        resolved = matches.where(F.col("match_rank") == required_matches).select(
            "plain"
        )
        results.append(matches.join(resolved, "plain", "left_semi"))
        pending = materialize(pending.join(resolved, "plain", "left_anti"))
    results.append(
        _find_matches_within_distance(
            pending, normalised_catalog, size, max_distance, max_deletion_length
        )
    )
    # Materialize so Spark can split skewed join partitions when many part numbers normalise to the same value.
    matches = materialize(reduce(DataFrame.unionByName, results))
    joined = queries.join(matches, "plain", "left").fillna(0, ["match_rank"])
    return joined.select("pn", "match_rank", "catalog_pn", "distance")


def _find_matches_within_distance(
    asked: DataFrame,
    offered: DataFrame,
    size: int,
    max_distance: int,
    max_deletion_length: int,
) -> DataFrame:
    """Materialize the nearest matches within ``max_distance`` per normalised query, omitting unmatched queries."""
    query_length = F.length("plain")
    candidate_length = F.length("other")
    segment_pairs, hot_queries, hot_catalog = _find_segment_candidates(
        asked.where(query_length > max_deletion_length),
        offered.where(candidate_length > max_deletion_length - max_distance),
        max_distance,
    )
    is_short = candidate_length <= max_deletion_length + max_distance
    deletion_pairs = _by_deletions(
        asked.where(query_length <= max_deletion_length).unionByName(hot_queries),
        offered.where(is_short).unionByName(hot_catalog.where(~is_short)),
        size,
        max_distance,
    )
    distance = F.levenshtein("plain", "other", max_distance)
    matches = (
        deletion_pairs.unionByName(segment_pairs)
        .withColumn("distance", distance)
        .where("distance >= 0")
        .distinct()
    )
    return materialize(
        top_per_group(
            matches, ["plain"], ["distance", "catalog_pn"], size, "match_rank"
        )
    )


def _with_normalised_number(df: DataFrame) -> DataFrame:
    """Normalise ``pn`` and materialize across many files, since each small row later explodes into dozens of keys."""
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), "pn")
    return materialize(
        repartitioned.select("pn", normalise_part_number("pn").alias("plain"))
    )


def _by_deletions(
    asked: DataFrame, offered: DataFrame, size: int, max_distance: int
) -> DataFrame:
    asked = materialize(asked)
    n_keys = (
        asked.agg(F.sum(variant_count(F.length("plain"), max_distance))).first()[0] or 0
    )
    n_partitions = max(
        shuffle_partitions(asked.sparkSession), n_keys // VARIANTS_PER_TASK
    )
    query_keys = generate_deletion_variants(
        asked.repartition(n_partitions, "plain"), "plain", "plain", max_distance
    ).drop("places")
    # Also prune catalog numbers with the same normalised value: only the top few can be among the nearest matches.
    pruned_catalog = top_per_group(offered, ["other"], ["catalog_pn"], size, "spelling")
    catalog_keys = generate_deletion_variants(
        pruned_catalog,
        "other",
        "catalog_pn",
        max_distance,
        build_bloom_filter(query_keys, n_keys, n_partitions),
    )
    pruned_keys = top_per_group(
        catalog_keys.repartition(n_partitions, "key"),
        ["key", "places"],
        ["catalog_pn"],
        size,
        "place_in_group",
    )
    candidates = pruned_keys.select(
        "key", "catalog_pn", normalise_part_number("catalog_pn").alias("other")
    )
    return (
        query_keys.repartition(n_partitions, "key")
        .join(candidates.hint("merge"), "key")
        .drop("key")
    )


def _find_segment_candidates(
    asked: DataFrame, offered: DataFrame, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return candidate pairs that share a rare segment, plus the query and catalog numbers with a hot segment key."""
    query_keys = materialize(
        _generate_segment_keys(
            asked, "plain", max_distance, leeway=max_distance
        ).distinct()
    )
    catalog_keys = materialize(
        _generate_segment_keys(offered, "other", max_distance, leeway=0)
    )
    n_variants = F.max(F.length("other")) ** max_distance / math.factorial(max_distance)
    flagged_keys = catalog_keys.groupBy("key").agg(
        (row_count() > n_variants).alias("is_crowded")
    )
    hot_keys = materialize(
        flagged_keys.where("is_crowded")
        .select("key")
        .join(query_keys.select("key").distinct(), "key")
    )

    def filter_by_hot_keys(keyed: DataFrame, number: str) -> DataFrame:
        hot_rows = keyed.join(hot_keys, "key", "left_semi").drop("key")
        return hot_rows.repartition(
            shuffle_partitions(keyed.sparkSession), number
        ).distinct()

    # Both sides are materialized so Spark can split skewed join partitions when many queries share a segment.
    pairs = query_keys.join(
        materialize(catalog_keys.join(hot_keys, "key", "left_anti")), "key"
    )
    return (
        pairs.select("plain", "catalog_pn", "other"),
        filter_by_hot_keys(query_keys, "plain"),
        filter_by_hot_keys(catalog_keys, "catalog_pn"),
    )


def _generate_segment_keys(
    df: DataFrame, column: str, max_distance: int, leeway: int
) -> DataFrame:
    """Generate a join ``key`` per segment of a number, for every length difference and offset within +/- ``leeway``."""
    offsets = F.sequence(F.lit(-leeway), F.lit(leeway))
    segments = F.sequence(F.lit(0), F.lit(max_distance))
    exploded = df
    for name, values in {
        "growth": offsets,
        "shift": offsets,
        "segment": segments,
    }.items():
        exploded = exploded.withColumn(name, F.explode(values))
    length = F.length(column) + F.col("growth")
    start, stop = (
        F.floor(length * (F.col("segment") + end) / (max_distance + 1)).cast("int")
        for end in (0, 1)
    )
    segment_text = F.substring(column, start + F.col("shift") + 1, stop - start)
    return exploded.select(
        *df.columns, F.xxhash64(length, "segment", segment_text).alias("key")
    )
