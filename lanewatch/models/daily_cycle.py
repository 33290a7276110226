"""Model the daily seasonality of each hub's delays as a level plus one sinusoid with a 24-hour period.

The three coefficients are fitted per hub by ridge regression, which shrinks low-traffic hubs toward the
network baseline. The fit needs only nine sums per hub, so it runs as a single aggregation.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COEFFICIENTS = ("level", "sine", "cosine")


def _basis(hour: Column) -> list[Column]:
    angle = (hour + 0.5) * (2 * math.pi / 24)
    return [F.lit(1.0), F.sin(angle), F.cos(angle)]


def _determinant(matrix: list[list[Column]]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)


def fit_daily_cycles(
    counts: DataFrame,
    hour: Column,
    cases: Column,
    excess_delays: Column,
    prior_cases: float,
) -> DataFrame:
    """Fit `COEFFICIENTS` per `hub_id` from counts of `cases` and their `excess_delays` (observed minus expected).

    `hour` is each row's hour of day. `prior_cases` is the ridge penalty, expressed as the number of cases at
    which a hub's own data and the prior have equal weight.
    """
    basis = _basis(hour)
    indices = range(len(COEFFICIENTS))
    sums = counts.groupBy("hub_id").agg(
        *(
            F.sum(cases * basis[i] * basis[j]).alias(f"xx_{i}_{j}")
            for i in indices
            for j in indices
            if i <= j
        ),
        *(F.sum(excess_delays * basis[i]).alias(f"xy_{i}") for i in indices),
    )
    gram = [
        [
            F.col(f"xx_{min(i, j)}_{max(i, j)}") + (prior_cases if i == j else 0)
            for j in indices
        ]
        for i in indices
    ]
    moments = [F.col(f"xy_{i}") for i in indices]
    # Cramer's rule; the matrix is symmetric, so a row can be replaced instead of a column.
    solution = [
        _determinant([*gram[:i], moments, *gram[i + 1 :]]) / _determinant(gram)
        for i in indices
    ]
    return sums.select(
        "hub_id",
        *(
            value.alias(name)
            for name, value in zip(COEFFICIENTS, solution, strict=True)
        ),
    )


def cycle_effect(hour: Column) -> Column:
    """Return the additive effect of a row's `COEFFICIENTS` on the delay rate at `hour`, or 0 if they are null."""
    level, sine, cosine = (
        F.col(name) * term
        for name, term in zip(COEFFICIENTS, _basis(hour), strict=True)
    )
    return F.zeroifnull(level + sine + cosine)
