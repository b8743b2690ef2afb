"""Market views of the family feature table, used to identify aircraft families worth stocking spares for.

Views that read the table more than once first materialize the few features they need.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import TOLERANCE, row_count
from sparecast.functions.text import format_percent
from sparecast.operators.frames import (
    unpivot_measures,
    explode_by_group,
    with_summary_columns,
)
from sparecast.operators.ordering import top_per_group, top_rows
from sparecast.operators.profiling import compute_correlations, fit_linear_regression
from sparecast.operators.quantiles import exact_quantiles
from sparecast.sources.scratch import materialize

FAMILY_COLUMN = "aircraft_family"
TEARDOWN_SHARE_COLUMN = "age_15_25_share"

ALL = "all"
COMMERCIAL = "commercial"
MAJOR = "major"

# A family is in the commercial scope if airlines operate more than this share of its fleet.
COMMERCIAL_SCOPE_SHARE = 0.9

# A family is mostly leased or mostly owned above these shares.
LEASED_SHARE_THRESHOLD = 0.5
OWNED_SHARE_THRESHOLD = 0.8

# Teardown-age shares: young fleet below the first, teardown candidate above the second, current demand above the third.
YOUNG_FLEET_THRESHOLD = 0.15
TEARDOWN_SHARE_THRESHOLD = 0.25
CURRENT_DEMAND_THRESHOLD = 0.3

# Commercial shares: mostly government below the first, mostly commercial above the second.
GOVERNMENT_SHARE_THRESHOLD = 0.3
COMMERCIAL_SHARE_THRESHOLD = 0.7

# Fleet shares above which a family is growing (aircraft under 8 years old) or retiring (25 years or older).
GROWING_SHARE_THRESHOLD = 0.3
RETIRING_SHARE_THRESHOLD = 0.2

# Features checked for redundancy, and the absolute correlation thresholds used to label them.
KEY_FEATURES = (
    "age_mean",
    "age_median",
    "build_year_mean",
    "age_15_25_share",
    "age_25_plus_share",
    "share_leased",
    "share_commercial",
    "share_gov_mil",
    "num_operators",
    "fleet_count",
)
REDUNDANT_CORRELATION = 0.9
MODERATE_CORRELATION = 0.6

# Regex patterns that identify the manufacturer from a family name.
MAKER_PATTERNS = {
    "a_series": "A[0-9]",
    "seven_series": "7[0-9]{2}",
    "e_series": "E-|ERJ",
}


def with_major_flag(families: DataFrame, major_families: DataFrame) -> DataFrame:
    """Add ``is_major``, which flags the listed families of major commercial manufacturers."""
    major_flags = major_families.select(FAMILY_COLUMN, F.lit(True).alias("is_major"))
    return families.join(major_flags, FAMILY_COLUMN, "left").fillna({"is_major": False})


def explode_by_scope(families: DataFrame, major_families: DataFrame) -> DataFrame:
    """Return one row per family and matching ``scope`` (all, commercial or major)."""
    scopes = {
        ALL: F.lit(True),
        COMMERCIAL: F.col("share_commercial") > COMMERCIAL_SCOPE_SHARE,
        MAJOR: F.col("is_major"),
    }
    return explode_by_group(with_major_flag(families, major_families), "scope", scopes)


def compute_feature_correlations(families: DataFrame) -> DataFrame:
    """Compute pairwise correlations of the key features across families and label their strength."""
    abs_correlation = F.abs("correlation")
    strength = (
        F.when(abs_correlation > REDUNDANT_CORRELATION, "redundant")
        .when(abs_correlation > MODERATE_CORRELATION, "moderate")
        .when(abs_correlation.isNotNull(), "weak")
    )
    pairs = compute_correlations(families, KEY_FEATURES).withColumnRenamed(
        "n_rows", "n_families"
    )
    return pairs.withColumn("strength", strength)


def build_watchlists(families: DataFrame, major_families: DataFrame) -> DataFrame:
    """Rank the largest families that are mostly leased, mostly owned, at teardown age or still young."""
    is_major = F.col("is_major")
    teardown_share = F.col(TEARDOWN_SHARE_COLUMN)
    # Filter condition and maximum size of each watchlist.
    watchlists = {
        "high_lease": (F.col("share_leased") > LEASED_SHARE_THRESHOLD, 10),
        "high_ownership": (F.col("share_owned") > OWNED_SHARE_THRESHOLD, 10),
        "immediate_demand": (is_major & (teardown_share > CURRENT_DEMAND_THRESHOLD), 5),
        "growth_opportunity": (is_major & (teardown_share < YOUNG_FLEET_THRESHOLD), 5),
    }
    conditions = {name: condition for name, (condition, _) in watchlists.items()}
    sizes = {name: size for name, (_, size) in watchlists.items()}
    candidates = explode_by_group(
        with_major_flag(families, major_families), "watchlist", conditions
    )
    ranked = top_per_group(
        candidates,
        ["watchlist"],
        _order_by_fleet_size_desc(),
        max(sizes.values()),
        "list_rank",
    )
    list_size = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        F.col("watchlist")
    ]
    return ranked.where(F.col("list_rank") <= list_size).select(
        "watchlist",
        "list_rank",
        FAMILY_COLUMN,
        "fleet_count",
        "share_leased",
        "share_owned",
        TEARDOWN_SHARE_COLUMN,
        "age_mean",
    )


def compute_fragmentation(
    families: DataFrame, quantile: float = 0.85, max_outliers: int = 5
) -> DataFrame:
    """Compute operators per aircraft and rank the most fragmented families above the given quantile."""
    ratio = F.col("fragmentation_ratio")
    fragmentation = families.select(
        FAMILY_COLUMN,
        "fleet_count",
        "num_operators",
        "num_owners",
        (F.col("num_operators") / F.col("fleet_count")).alias("fragmentation_ratio"),
    )
    fragmentation = _with_overall_quantiles(
        materialize(fragmentation), {"threshold": "fragmentation_ratio"}, quantile
    )
    outliers = fragmentation.where(ratio > F.col("threshold") + TOLERANCE)
    ranked = top_rows(
        outliers, [ratio.desc(), FAMILY_COLUMN], max_outliers, "outlier_rank"
    )
    return fragmentation.join(
        ranked.select(FAMILY_COLUMN, "outlier_rank"), FAMILY_COLUMN, "left"
    )


def fit_operator_power_law(families: DataFrame) -> DataFrame:
    """Fit a power law of operator count against fleet size and predict each family's operator count."""
    active_families = materialize(
        families.where(F.col("num_operators") > 0).select(
            FAMILY_COLUMN, "fleet_count", "num_operators"
        )
    )
    log_fleet_size = F.log10("fleet_count")
    fitted = with_summary_columns(
        active_families,
        fit_linear_regression(
            active_families, log_fleet_size, F.log10("num_operators")
        ),
    )
    return fitted.withColumn(
        "expected_operators",
        F.pow(10.0, F.col("intercept") + F.col("slope") * log_fleet_size),
    )


def segment_largest_families(families: DataFrame, size: int = 20) -> DataFrame:
    """Return the largest families with their age distribution, life-cycle stage and market segment."""
    teardown_share = F.col(TEARDOWN_SHARE_COLUMN)
    commercial_share = F.col("share_commercial")
    segment = (
        F.when(
            (teardown_share > TEARDOWN_SHARE_THRESHOLD)
            & (commercial_share > COMMERCIAL_SHARE_THRESHOLD),
            "prime",
        )
        .when(
            (teardown_share < TEARDOWN_SHARE_THRESHOLD)
            & (commercial_share > COMMERCIAL_SHARE_THRESHOLD),
            "growth",
        )
        .when(
            (teardown_share > TEARDOWN_SHARE_THRESHOLD)
            & (commercial_share < GOVERNMENT_SHARE_THRESHOLD),
            "government",
        )
        .otherwise("none")
    )
    segmented = families.select(
        FAMILY_COLUMN,
        "fleet_count",
        "num_operators",
        "age_mean",
        *(f"age_{band}_share" for band in ("0_8", "8_15", "15_25", "25_plus")),
        "share_commercial",
        "share_leased",
        (F.col("age_0_8_share") > GROWING_SHARE_THRESHOLD).alias("is_growing"),
        (F.col("age_25_plus_share") > RETIRING_SHARE_THRESHOLD).alias("is_retiring"),
        segment.alias("segment"),
    )
    return top_rows(segmented, _order_by_fleet_size_desc(), size, "size_rank")


def assign_quadrants(families: DataFrame) -> DataFrame:
    """Assign each family a quadrant by comparing its teardown-age and commercial shares to the medians."""
    shares = materialize(
        families.select(
            FAMILY_COLUMN, "fleet_count", TEARDOWN_SHARE_COLUMN, "share_commercial"
        )
    )
    medians = {
        "age_share_median": TEARDOWN_SHARE_COLUMN,
        "commercial_median": "share_commercial",
    }
    is_aging, is_commercial = (
        F.col(share) > F.col(median) for median, share in medians.items()
    )
    quadrant = (
        F.when(is_aging & is_commercial, "prime")
        .when(is_commercial, "growth")
        .when(is_aging, "government")
        .otherwise("niche")
    )
    return _with_overall_quantiles(shares, medians, 0.5).withColumn(
        "quadrant", quadrant
    )


def select_top_quartile_targets(
    families: DataFrame, major_families: DataFrame
) -> DataFrame:
    """Select the families in each scope's top quartile of teardown-age share.

    In the ``all`` scope, a family must also be in the top quartile of commercial share.
    """
    output_cols = [
        "scope",
        FAMILY_COLUMN,
        "fleet_count",
        "num_operators",
        TEARDOWN_SHARE_COLUMN,
        "share_commercial",
        "age_mean",
    ]
    scoped = materialize(
        explode_by_scope(families, major_families).select(*output_cols)
    )
    thresholds = {
        "age_threshold": TEARDOWN_SHARE_COLUMN,
        "commercial_threshold": "share_commercial",
    }
    is_aging, is_commercial = (
        F.col(share) > F.col(threshold) for threshold, share in thresholds.items()
    )
    return (
        scoped.join(_compute_scope_quantiles(scoped, thresholds, 0.75), "scope")
        .where(is_aging & (is_commercial | (F.col("scope") != ALL)))
        .select(*output_cols, "age_threshold")
    )


def compute_concentration(families: DataFrame, major_families: DataFrame) -> DataFrame:
    """Compute each scope's size, the fleet share of its top 5 and top 10 families, and family means and medians."""
    medians = {
        f"median_{share}": share
        for share in (TEARDOWN_SHARE_COLUMN, "age_25_plus_share")
    }
    required_cols = [
        "scope",
        FAMILY_COLUMN,
        "fleet_count",
        "share_leased",
        *medians.values(),
    ]
    scoped = materialize(
        explode_by_scope(families, major_families).select(*required_cols)
    )
    fleet_count = F.col("fleet_count")
    n_aircraft = F.col("n_aircraft")
    totals = scoped.groupBy("scope").agg(
        row_count().alias("n_families"),
        F.sum(fleet_count).alias("n_aircraft"),
        F.avg("share_leased").alias("mean_share_leased"),
    )
    top_totals = (
        top_per_group(scoped, ["scope"], _order_by_fleet_size_desc(), 10, "size_rank")
        .groupBy("scope")
        .agg(
            F.sum(F.when(F.col("size_rank") <= 5, fleet_count)).alias("top_5"),
            F.sum(fleet_count).alias("top_10"),
        )
    )
    fleet_total = scoped.where(F.col("scope") == ALL).agg(
        F.sum(fleet_count).alias("whole_fleet")
    )
    by_scope = totals.join(top_totals, "scope").join(
        _compute_scope_quantiles(scoped, medians, 0.5), "scope"
    )
    return with_summary_columns(by_scope, fleet_total).select(
        "scope",
        "n_families",
        "n_aircraft",
        (n_aircraft / F.col("n_families")).alias("mean_family_size"),
        (n_aircraft / F.col("whole_fleet")).alias("share_of_fleet"),
        (F.col("top_5") / n_aircraft).alias("top_5_share"),
        (F.col("top_10") / n_aircraft).alias("top_10_share"),
        *medians,
        "mean_share_leased",
    )


def compute_maker_shares(families: DataFrame, major_families: DataFrame) -> DataFrame:
    """Compute manufacturer shares of the major fleets. A family counts under each matching pattern, else ``other``."""
    major_fleets = materialize(
        families.join(major_families, FAMILY_COLUMN, "left_semi").select(
            FAMILY_COLUMN, "fleet_count"
        )
    )
    family_name = F.col(FAMILY_COLUMN)
    conditions = {
        group: family_name.rlike(pattern) for group, pattern in MAKER_PATTERNS.items()
    }
    conditions["other"] = ~family_name.rlike("|".join(MAKER_PATTERNS.values()))
    by_maker = (
        explode_by_group(major_fleets, "maker_group", conditions)
        .groupBy("maker_group")
        .agg(row_count().alias("n_families"), F.sum("fleet_count").alias("n_aircraft"))
    )
    with_total = with_summary_columns(
        by_maker, major_fleets.agg(F.sum("fleet_count").alias("whole"))
    )
    return with_total.withColumn(
        "aircraft_share", F.col("n_aircraft") / F.col("whole")
    ).drop("whole")


def build_scorecards(
    families: DataFrame, major_families: DataFrame, size: int = 20
) -> DataFrame:
    """Return each scope's largest families, with shares formatted as percentages for display."""
    share_cols = (
        TEARDOWN_SHARE_COLUMN,
        "age_25_plus_share",
        "share_commercial",
        "share_owned",
        "share_leased",
    )
    return top_per_group(
        explode_by_scope(families, major_families),
        ["scope"],
        _order_by_fleet_size_desc(),
        size,
        "size_rank",
    ).select(
        "scope",
        "size_rank",
        FAMILY_COLUMN,
        "fleet_count",
        "num_operators",
        "age_mean",
        *(format_percent(F.col(share)).alias(share) for share in share_cols),
    )


def _order_by_fleet_size_desc() -> list[Column]:
    return [F.desc("fleet_count"), F.asc(FAMILY_COLUMN)]


def _compute_scope_quantiles(
    scoped: DataFrame, measures: Mapping[str, str], quantile: float
) -> DataFrame:
    """Compute the given quantile of each measure per scope. ``measures`` maps output names to input columns."""
    unpivoted = unpivot_measures(scoped, list(measures.values()), keep=["scope"])
    quantiles = exact_quantiles(
        unpivoted, ["scope", "measure"], "value", {"quantile": quantile}
    )
    pivoted = (
        quantiles.groupBy("scope")
        .pivot("measure", list(measures.values()))
        .agg(F.first("quantile"))
    )
    return pivoted.toDF("scope", *measures)


def _with_overall_quantiles(
    families: DataFrame, measures: Mapping[str, str], quantile: float
) -> DataFrame:
    overall = _compute_scope_quantiles(
        families.withColumn("scope", F.lit(ALL)), measures, quantile
    )
    return with_summary_columns(families, overall.drop("scope"))
