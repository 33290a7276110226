"""Floating-point checks and threshold bands."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums of doubles depend on the order in which partitions finish. Differences this small are rounding error.
FLOAT_TOLERANCE = 1e-9


def is_number(value: Column | str) -> Column:
    """Return whether `value` is neither null nor NaN."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return a predicate that matches finite numbers. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def snap_to_zero(value: Column) -> Column:
    """Replace values within `FLOAT_TOLERANCE` of zero with exactly 0."""
    return F.when(F.abs(value) <= FLOAT_TOLERANCE, 0.0).otherwise(value)


def is_at_least(value: Column, threshold: float) -> Column:
    """Return whether a computed `value` is at least `threshold`, within `FLOAT_TOLERANCE`."""
    return value > threshold - FLOAT_TOLERANCE


@dataclass(frozen=True)
class Bands:
    """Named value ranges. `starts` maps each band to its inclusive lower bound; `lowest` covers everything below."""

    lowest: str
    starts: Mapping[str, float]

    def of(self, value: Column) -> Column:
        """Return the name of the band containing `value`. Null and NaN map to the lowest band."""
        band = F.when(~is_number(value), self.lowest)
        for name in sorted(self.starts, key=self.starts.get, reverse=True):
            band = band.when(value >= self.starts[name], name)
        return band.otherwise(self.lowest)


# Minimum risk score for each severity level.
SEVERITIES = Bands("low", {"medium": 0.10, "high": 0.25, "critical": 0.5})


def risk_severity(score: Column) -> Column:
    """Map `score` to `low`, `medium`, `high` or `critical`, allowing `FLOAT_TOLERANCE` below each threshold."""
    return SEVERITIES.of(score + FLOAT_TOLERANCE)


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a non-null `value` to the range from `min_value` to `max_value`."""
    return F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value))


def shrink_to_prior(
    estimate: Column, sample_size: Column, prior: Column, prior_weight: float
) -> Column:
    """Return the weighted mean of `estimate` and `prior`, or just `prior` if `sample_size` is zero or null."""
    return (F.zeroifnull(estimate * sample_size) + prior * prior_weight) / (
        F.zeroifnull(sample_size) + prior_weight
    )
