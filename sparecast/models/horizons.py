"""Per-horizon calibration for any quantile forecaster.

Intervals calibrated one month ahead are too narrow at longer horizons when demand drifts. A backtest corrects this:
forecast from an earlier origin, compare with the actuals, and shift each quantile at each horizon by the amount needed
to reach its nominal coverage. This is conformalised quantile regression (Romano et al., 2019), applied per quantile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparecast.functions.forecasts import QUANTILE_LEVELS
from sparecast.models.features import sqrt_to_demand
from sparecast.operators.quantiles import exact_quantiles

# Shrink shifts towards zero so that small samples cannot distort a model. A shift based on this many rows is halved.
SHRINKAGE_PRIOR_ROWS = 100


@dataclass(frozen=True)
class HorizonShifts:
    """Quantile shifts on the square-root scale for each calibrated horizon, and the row counts they are based on."""

    shifts: dict[int, dict[str, float]]
    rows: dict[int, int]

    @classmethod
    def measure(cls, backtest_df: DataFrame) -> HorizonShifts:
        """Estimate the shifts from materialized out-of-sample forecasts with ``horizon`` and ``actual`` columns.

        Uses all rows without sorting an entire horizon, and collects only five rows per horizon to the driver.
        """
        valid_df = backtest_df.dropna(subset=["horizon", "actual", *QUANTILE_LEVELS])
        row_counts = dict(sorted(valid_df.groupBy("horizon").count().collect()))
        errors_df = valid_df.select(
            "horizon",
            *(
                (F.sqrt("actual") - F.sqrt(name)).alias(name)
                for name in QUANTILE_LEVELS
            ),
        )
        unpivoted_df = errors_df.unpivot(
            "horizon", list(QUANTILE_LEVELS), "quantile", "error"
        )
        quantiles_df = exact_quantiles(
            unpivoted_df, ["horizon", "quantile"], "error", QUANTILE_LEVELS
        )
        raw_shifts = {
            (row.horizon, row.quantile): row[row.quantile]
            for row in quantiles_df.collect()
        }
        shifts = {
            horizon: {
                name: raw_shifts[horizon, name] * count / (count + SHRINKAGE_PRIOR_ROWS)
                for name in QUANTILE_LEVELS
            }
            for horizon, count in row_counts.items()
        }
        return cls(shifts, row_counts)

    def apply(self, forecasts_df: DataFrame) -> DataFrame:
        """Shift each row's quantiles, keeping them non-negative and non-crossing. Uncalibrated horizons get no shift."""

        def shift_quantile(name: str) -> Column:
            cases = (
                F.when(F.col("horizon") == horizon, shifts[name])
                for horizon, shifts in self.shifts.items()
            )
            return sqrt_to_demand(F.sqrt(name) + F.coalesce(*cases, F.lit(0.0)))

        shifted_df = forecasts_df.withColumn(
            "_ordered", F.sort_array(F.array(*map(shift_quantile, QUANTILE_LEVELS)))
        )
        quantile_cols = {
            name: F.col("_ordered")[i] for i, name in enumerate(QUANTILE_LEVELS)
        }
        return shifted_df.withColumns(quantile_cols).drop("_ordered")
