"""Predict whether a shipment will be delayed at a hub, at the time it arrives.

The probability is a base rate conditioned on the outcome at the previous hub, plus the current hub's daily cycle.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from lanewatch.functions.numbers import clamp
from lanewatch.functions.times import resolve_as_of, utc_hour
from lanewatch.models.daily_cycle import COEFFICIENTS, cycle_effect, fit_daily_cycles
from lanewatch.operators.network import compute_hub_visits
from lanewatch.plans.columns import with_summary
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.scratch import materialize
from lanewatch.schemas import make_schema
from lanewatch.sources.stored import filter_time_range
from lanewatch.sources.tables import SnapshotTable

_UPSTREAM_STATES = ("first_hub", "after_delay", "after_no_delay")
_CYCLE_PRIOR_VISITS = 20
_PROBABILITY_EPSILON = 0.001

# One row of daily cycle coefficients per hub, plus one row with a null `hub_id` that holds the base rates.
_MODEL_SCHEMA = make_schema(
    hub_id=StringType(),
    **dict.fromkeys([*COEFFICIENTS, *_UPSTREAM_STATES], DoubleType())
)


def _with_upstream_state(visits: DataFrame) -> DataFrame:
    """Add `upstream`, one of `_UPSTREAM_STATES`, using only scans dated strictly before the visit's arrival."""
    shipment_window = Window.partitionBy("shipment_id").orderBy(
        F.unix_micros("arrived_at")
    )
    previous_visit = F.max(F.struct("arrived_at", "hub_id", "delayed_at")).over(
        shipment_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    state = (
        F.when(F.col("previous").isNull(), "first_hub")
        .when(F.col("previous.delayed_at") < F.col("arrived_at"), "after_delay")
        .otherwise("after_no_delay")
    )
    return (
        visits.withColumn("previous", previous_visit)
        .withColumn("upstream", state)
        .drop("previous")
    )


def _with_base_rate(df: DataFrame, base_rates: DataFrame) -> DataFrame:
    rate = F.coalesce(
        *(
            F.when(F.col("upstream") == state, F.col(state))
            for state in _UPSTREAM_STATES
        )
    )
    return with_summary(df, base_rates).select(*df.columns, rate.alias("base_rate"))


@dataclass(frozen=True)
class VisitDelayModel:
    """Visit delay model that stores fitted coefficients as one row per hub plus a row of base rates."""

    coefficients: DataFrame

    @classmethod
    def fit(cls, features: DataFrame, cutoff: datetime) -> Self:
        """Fit the model on events dated before `cutoff`."""
        visits = _with_upstream_state(
            compute_hub_visits(
                filter_time_range(features, "event_ts", end=resolve_as_of(cutoff))
            )
        )
        visit_counts = materialize(
            visits.groupBy(
                "hub_id", "upstream", utc_hour("arrived_at").alias("hour")
            ).agg(
                F.count("*").alias("visits"), F.count_if("was_delayed").alias("delayed")
            )
        )

        def sum_for_state(column: str, state: str):
            return F.zeroifnull(
                F.sum(F.when(F.col("upstream") == state, F.col(column)))
            )

        # Laplace smoothing gives an unseen state a base rate of 0.5.
        base_rates = visit_counts.agg(
            *(
                (
                    (sum_for_state("delayed", state) + 1)
                    / (sum_for_state("visits", state) + 2)
                ).alias(state)
                for state in _UPSTREAM_STATES
            )
        )
        excess_delays = F.col("delayed") - F.col("visits") * F.col("base_rate")
        cycles = fit_daily_cycles(
            _with_base_rate(visit_counts, base_rates),
            F.col("hour"),
            F.col("visits"),
            excess_delays,
            _CYCLE_PRIOR_VISITS,
        )
        return cls(cycles.unionByName(base_rates, allowMissingColumns=True))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(SnapshotTable(spark, path, _MODEL_SCHEMA).read_published())

    def save(self, path: str) -> None:
        SnapshotTable(self.coefficients.sparkSession, path, _MODEL_SCHEMA).replace(
            self.coefficients
        )

    def score(self, features: DataFrame, since: datetime) -> DataFrame:
        """Return the delay `probability` and actual outcome for each visit that began at or after `since`."""
        visits = _with_upstream_state(compute_hub_visits(features)).filter(
            F.col("arrived_at") >= resolve_as_of(since)
        )
        base_rates = self.coefficients.filter(F.col("hub_id").isNull()).select(
            *_UPSTREAM_STATES
        )
        cycles = broadcast_if_small(self.coefficients.select("hub_id", *COEFFICIENTS))
        probability = clamp(
            F.col("base_rate") + cycle_effect(utc_hour("arrived_at")),
            _PROBABILITY_EPSILON,
            1 - _PROBABILITY_EPSILON,
        )
        return (
            _with_base_rate(visits, base_rates)
            .join(cycles, "hub_id", "left")
            .select(
                "shipment_id",
                "hub_id",
                "arrived_at",
                "was_delayed",
                probability.alias("probability"),
            )
        )
