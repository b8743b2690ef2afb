"""Build age, ownership and operator features per aircraft family from the raw aircraft register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.arithmetic import row_count, share
from sparecast.functions.dates import parse_iso_date
from sparecast.functions.text import is_label, mentions, parse_decimal, strip
from sparecast.operators.frames import (
    with_pushdown_barrier,
    unpivot_measures,
    alias_columns,
)
from sparecast.operators.quantiles import exact_quantiles
from sparecast.operators.sketches import (
    count_sketch,
    distinct_sketch,
    quantile_sketch,
    aggregate_sketches,
)

# Reference year for computing ages. Aircraft built later are still on order and excluded from the fleet.
AS_OF_YEAR = 2026

KEPT = "kept"
BAD_BUILD_YEAR = "bad_build_year"
NEGATIVE_AGE = "negative_age"

# Age bands in years, as [start, end) intervals. The first five partition the fleet; the last two are
# the teardown age, at which most used spares reach the market, and the retirement age.
AGE_BANDS = {
    "0_8": (0, 8),
    "8_15": (8, 15),
    "15_20": (15, 20),
    "20_30": (20, 30),
    "30_plus": (30, None),
    "15_25": (15, 25),
    "25_plus": (25, None),
}

AIRCRAFT_FLAGS = (
    "owned",
    "leased",
    "operating_lease",
    "finance_lease",
    "gov_mil",
    "commercial",
)

# Feature name -> source column.
DISTINCT_COUNTS = {
    "num_operators": "current_operator",
    "num_owners": "current_owner",
    "num_countries_operated_for": "country",
}
MEDIANS = {"age_median": "age_years", "lease_start_year_median": "lease_start_year"}

FEATURES = [
    "fleet_count",
    *(f"age_{statistic}" for statistic in ("mean", "median", "min", "max")),
    *(
        f"{year}_{statistic}"
        for year in ("build_year", "order_year")
        for statistic in ("min", "max", "mean")
    ),
    "lease_start_year_median",
    *DISTINCT_COUNTS,
    *(
        f"age_{band}_{statistic}"
        for band in AGE_BANDS
        for statistic in ("count", "share")
    ),
    *(f"share_{flag}" for flag in AIRCRAFT_FLAGS),
]


def clean_register(register: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Parse the register's text fields and add ownership flags, usage flags and a validation ``status``.

    A missing or unparseable age is derived from the build year. Company and country names are left unchanged.
    """
    parsed = with_pushdown_barrier(
        register,
        {name: parse_decimal(strip(name)) for name in ("build_year", "search_age")},
    )
    build_year = F.col("build_year")
    age = F.coalesce("search_age", as_of_year - build_year)
    status = (
        F.when(build_year.isNull() | (build_year > as_of_year), BAD_BUILD_YEAR)
        .when(age < 0, NEGATIVE_AGE)
        .otherwise(KEPT)
    )
    return parsed.select(
        "aircraft_id",
        "aircraft_family",
        status.alias("status"),
        "build_year",
        age.alias("age_years"),
        F.year(parse_iso_date(strip("order_date"))).alias("order_year"),
        F.year(parse_iso_date(strip("lease_start"))).alias("lease_start_year"),
        is_label("ownership_type", "owned").alias("is_owned"),
        mentions("ownership_type", "lease").alias("is_leased"),
        mentions("lease_type", "operating").alias("is_operating_lease"),
        mentions("lease_type", "finance").alias("is_finance_lease"),
        is_label("category", "government/military").alias("is_gov_mil"),
        is_label("category", "commercial operator").alias("is_commercial"),
        *DISTINCT_COUNTS.values(),
    )


def status_count_aggs() -> list[Column]:
    """Return aggregate expressions that count cleaned aircraft by status: kept, or each exclusion reason."""
    return [
        F.count_if(F.col("status") == status).alias(status)
        for status in (KEPT, BAD_BUILD_YEAR, NEGATIVE_AGE)
    ]


def aggregate_family_totals(aircraft: DataFrame) -> DataFrame:
    """Compute all family features except the medians in one lazy aggregation. Spark prunes unused aggregates."""
    age, fleet_count = F.col("age_years"), row_count()
    features = {"fleet_count": fleet_count}
    for prefix, column in (
        ("age", "age_years"),
        ("build_year", "build_year"),
        ("order_year", "order_year"),
    ):
        features |= {
            f"{prefix}_mean": F.avg(column),
            f"{prefix}_min": F.min(column),
            f"{prefix}_max": F.max(column),
        }
    for band, (start, end) in AGE_BANDS.items():
        band_count = F.count_if(
            age >= start if end is None else (age >= start) & (age < end)
        )
        features |= {
            f"age_{band}_count": band_count,
            f"age_{band}_share": band_count / fleet_count,
        }
    features |= {
        name: F.count_distinct(column) for name, column in DISTINCT_COUNTS.items()
    }
    features |= {f"share_{flag}": share(F.col(f"is_{flag}")) for flag in AIRCRAFT_FLAGS}
    fleet = _filter_valid_aircraft(aircraft).withColumn(
        "order_year", F.col("order_year").cast("double")
    )
    return fleet.groupBy("aircraft_family").agg(*alias_columns(features))


def build_family_features(aircraft: DataFrame) -> DataFrame:
    """Build the full feature table. The exact medians rescan ``aircraft``, so materialize it first."""
    values = unpivot_measures(
        _filter_valid_aircraft(aircraft),
        list(MEDIANS.values()),
        keep=["aircraft_family"],
    )
    medians = (
        exact_quantiles(
            values, ["aircraft_family", "measure"], "value", {"median": 0.5}
        )
        .groupBy("aircraft_family")
        .pivot("measure", list(MEDIANS.values()))
        .agg(F.first("median"))
        .toDF("aircraft_family", *MEDIANS)
    )
    return (
        aggregate_family_totals(aircraft)
        .join(medians, "aircraft_family", "left")
        .select("aircraft_family", *FEATURES)
    )


def estimate_family_features(aircraft: DataFrame) -> DataFrame:
    """Compute each family's exact size and sketch-based estimates of its distinct counts and median age in one pass."""
    sketches = {
        "fleet_count": count_sketch(F.lit(1)),
        "ages": quantile_sketch(F.col("age_years")),
        **{
            name: distinct_sketch(F.col(column))
            for name, column in DISTINCT_COUNTS.items()
        },
    }
    return aggregate_sketches(
        _filter_valid_aircraft(aircraft), ["aircraft_family"], sketches
    ).select(
        "aircraft_family",
        "fleet_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in DISTINCT_COUNTS),
        F.kll_sketch_get_quantile_double("ages", F.lit(0.5)).alias("age_median"),
    )


def _filter_valid_aircraft(aircraft: DataFrame) -> DataFrame:
    return aircraft.where(
        (F.col("status") == KEPT) & F.col("aircraft_family").isNotNull()
    )
