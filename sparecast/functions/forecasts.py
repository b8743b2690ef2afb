"""Column expressions for quantile forecasts and their evaluation metrics."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantile level of each forecast column, in ascending order.
QUANTILE_LEVELS = {"q10": 0.1, "q25": 0.25, "prediction": 0.5, "q75": 0.75, "q90": 0.9}

# Nominal coverage, in percent, of the two central intervals.
INTERVAL_LEVELS = (50, 80)


class Interval(NamedTuple):
    """A central prediction interval. Crossed bounds are scored as is, not swapped."""

    level: int
    lower: Column
    upper: Column

    @property
    def width(self) -> Column:
        return self.upper - self.lower

    def covers(self, actual: Column) -> Column:
        """Return 1 if the actual is within the inclusive bounds, else 0; null if the actual or a bound is null."""
        return (self.lower <= actual).cast("int") * (actual <= self.upper).cast("int")

    def penalty(self, actual: Column, *, both_sides: bool = True) -> Column:
        """Return the distance by which the actual falls outside the interval, scaled by 2/alpha.

        An actual between crossed bounds violates both of them. It is penalized for both, or only
        for the lower bound when ``both_sides=False``.
        """
        below = _positive_part(self.lower - actual)
        above = _positive_part(actual - self.upper)
        distance = (
            below + above
            if both_sides
            else F.when(below > 0, below).when(below == 0, above)
        )
        return distance * (200 / (100 - self.level))

    def winkler(self, actual: Column, *, both_sides: bool = True) -> Column:
        """Return the Winkler interval score: width plus penalty. Lower is better."""
        return self.width + self.penalty(actual, both_sides=both_sides)


class Forecast(NamedTuple):
    """A point forecast with its four quantiles."""

    prediction: Column
    q10: Column
    q25: Column
    q75: Column
    q90: Column

    @classmethod
    def of_model(cls, model: str) -> Forecast:
        """Build a forecast from one model's columns in a wide, multi-model table."""
        return cls(*map(F.col, model_columns(model)))

    @classmethod
    def of_row(cls) -> Forecast:
        """Build a forecast from the columns of a table with one forecast per row."""
        return cls(*map(F.col, cls._fields))

    def columns(self) -> list[Column]:
        """Return the five columns, aliased to their field names."""
        return [value.alias(name) for name, value in zip(self._fields, self)]

    def blend(self, other: Forecast, weight: Column | float) -> Forecast:
        """Return the element-wise weighted mean of two forecasts; ``weight`` applies to ``self``."""
        return Forecast(
            *(left * weight + right * (1 - weight) for left, right in zip(self, other))
        )

    def intervals(self) -> tuple[Interval, Interval]:
        """Return the 50% and 80% prediction intervals."""
        return Interval(50, self.q25, self.q75), Interval(80, self.q10, self.q90)

    def abs_error(self, actual: Column) -> Column:
        return F.abs(self.prediction - actual)


def model_columns(model: str) -> list[str]:
    """Return a model's column names in the predictions table, in ``Forecast`` field order."""
    return [
        f"pred_{model}",
        *(f"{model}_{quantile}" for quantile in Forecast._fields[1:]),
    ]


def pinball_loss(actual: Column, forecast: Column, level: Column | float) -> Column:
    """Return the pinball (quantile) loss at the given quantile level."""
    residual = actual - forecast
    return F.greatest(residual * level, residual * (level - 1))


def change_direction(change: Column, tolerance: float = 0.0) -> Column:
    """Return 1 for an increase, -1 for a decrease, and 0 for no change or one smaller than the tolerance."""
    return F.when(F.abs(change) < tolerance, 0.0).otherwise(F.signum(change))


def _positive_part(value: Column) -> Column:
    """Return ``max(0, value)``, preserving nulls, which ``greatest`` would skip."""
    return F.when(value < 0, 0.0).otherwise(value)
