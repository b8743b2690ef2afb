"""Suggest missing application codes by nearest-neighbour voting on catalog part numbers, with reliability scores.

Part numbers in the same series often fit the same aircraft, but this has to be measured for each catalog.
Reliability is estimated by leave-one-out validation: parts with a known code go through the same vote, and each
evidence group is scored by how often it predicts that code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count
from sparecast.operators.catalog import PLACEHOLDER_APPS
from sparecast.operators.lookups import join_lookup
from sparecast.operators.near_numbers import find_nearest_part_numbers
from sparecast.operators.ordering import top_per_group

EVIDENCE_COLUMNS = ["distance", "n_votes", "is_unanimous"]
RELIABILITY_COLUMNS = ["n_checked", "n_confirmed", "reliability"]

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def vote_on_codes(
    parts: DataFrame, codes: DataFrame, n_neighbours: int = 5, max_distance: int = 2
) -> DataFrame:
    """Return ``in_catalog``, ``known_code``, the predicted ``app_code`` and the ``EVIDENCE_COLUMNS`` per part.

    Both inputs must be unique on ``pn``, and ``codes`` must be materialized. Placeholder codes count as missing. Of the
    ``n_neighbours`` nearest other part numbers with a code, only those at the minimum distance vote. Ties go to the
    smallest code. Parts without such neighbours get a null prediction and evidence.
    """
    valid_code = F.when(~F.col("app_code").isin(*PLACEHOLDER_APPS), F.col("app_code"))
    coded_parts = codes.where(valid_code.isNotNull()).select("pn", "app_code")
    # Stop at two matches: at most one is a self-match, so more distant matches could never vote.
    neighbours = find_nearest_part_numbers(
        parts, coded_parts, n_neighbours + 1, max_distance, enough=2
    ).where(F.col("catalog_pn") != F.col("pn"))
    part_window = Window.partitionBy("pn")
    nearest = top_per_group(neighbours, ["pn"], ["match_rank"], n_neighbours, "place")
    voting_neighbours = nearest.withColumn(
        "least", F.min("distance").over(part_window)
    ).where(F.col("distance") == F.col("least"))
    votes = voting_neighbours.join(
        coded_parts.withColumnRenamed("pn", "catalog_pn"), "catalog_pn"
    ).repartition("pn")
    vote_counts = votes.groupBy("pn", "distance", "app_code").agg(
        row_count().alias("n_votes")
    )
    vote_counts = vote_counts.withColumn(
        "is_unanimous", row_count().over(part_window) == 1
    )
    predictions = top_per_group(
        vote_counts, ["pn"], [F.desc("n_votes"), "app_code"], 1, "place"
    )
    known_codes = codes.select(
        "pn", F.lit(True).alias("in_catalog"), valid_code.alias("known_code")
    )
    catalog_status = (
        parts.select("pn").join(known_codes, "pn", "left").fillna({"in_catalog": False})
    )
    return catalog_status.join(
        predictions.select("pn", "app_code", *EVIDENCE_COLUMNS), "pn", "left"
    )


def compute_evidence_reliability(votes: DataFrame) -> DataFrame:
    """Count checked and correct predictions and compute ``reliability``, grouped by ``EVIDENCE_COLUMNS``.

    Reliability is the Wilson lower bound of the accuracy on known codes, which penalises small samples.
    """
    evidence_groups = votes.dropna(subset=["known_code", "app_code"]).groupBy(
        *EVIDENCE_COLUMNS
    )
    n_confirmed = F.count_if(F.col("app_code") == F.col("known_code"))
    counts = evidence_groups.agg(
        row_count().alias("n_checked"), n_confirmed.alias("n_confirmed")
    )
    return counts.withColumn(
        "reliability", _wilson_lower_bound(F.col("n_confirmed"), F.col("n_checked"))
    )


def suggest_codes(
    votes: DataFrame, reliability_scores: DataFrame, min_reliability: float
) -> DataFrame:
    """Return the prediction, its stored reliability score and ``is_accepted`` for each part without a known code.

    Evidence groups with no validation data get a reliability of 0. Parts without a prediction are never accepted.
    """
    scored = join_lookup(
        votes.where(F.col("known_code").isNull()), reliability_scores, EVIDENCE_COLUMNS
    ).fillna(0, RELIABILITY_COLUMNS)
    is_accepted = F.col("app_code").isNotNull() & (
        F.col("reliability") >= min_reliability
    )
    return scored.select(
        "pn",
        "in_catalog",
        "app_code",
        *EVIDENCE_COLUMNS,
        *RELIABILITY_COLUMNS,
        is_accepted.alias("is_accepted"),
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    z_squared = CONFIDENCE_Z**2
    margin = CONFIDENCE_Z * F.sqrt(
        successes / trials * (trials - successes) + z_squared / 4
    )
    return F.greatest(
        (successes + z_squared / 2 - margin) / (trials + z_squared), F.lit(0.0)
    )
