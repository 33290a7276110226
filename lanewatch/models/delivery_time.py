"""Predict a new shipment's delivery time more accurately than its route's baseline ETA.

The model is the per-route median ratio of actual to planned time, shrunk towards the network-wide median.
Medians are used because clock errors produce outliers of decades in the history. Among recent shipments only the
fast ones have been delivered, so the rest are right-censored: their observed travel time is a lower bound.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from lanewatch.functions.numbers import FLOAT_TOLERANCE, shrink_to_prior
from lanewatch.functions.times import resolve_as_of, minutes_between
from lanewatch.operators.journeys import build_shipment_journeys
from lanewatch.plans.columns import with_summary
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.ordered import OrderedGroups, group_sum, running_sum
from lanewatch.plans.scratch import materialize, materialize_and_observe
from lanewatch.schemas import make_schema
from lanewatch.sources.stored import filter_time_range
from lanewatch.sources.tables import SnapshotTable

# Producers encode a missing baseline as 0, -1 or this value.
_NO_BASELINE_SENTINEL = 2**31 - 1
_FALLBACK_MINUTES = 24 * 60
_ROUTE_PRIOR_DELIVERIES = 5
_RATIO_STEPS = 1000

_MODEL_SCHEMA = make_schema(
    is_network=BooleanType(),
    route_id=StringType(),
    deliveries=LongType(),
    ratio=DoubleType(),
    minutes=DoubleType(),
)


def _usable_baseline() -> Column:
    baseline = F.col("eta_baseline_minutes")
    return F.when((baseline > 0) & (baseline != _NO_BASELINE_SENTINEL), baseline)


def _kaplan_meier_medians(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the Kaplan-Meier `median` of `amount` for each group with at least one delivery.

    Rows where `ended` is false are right-censored. If survival stays above 0.5, the largest observed amount is used.
    """
    histogram, metrics = materialize_and_observe(
        observations.groupBy(*keys, "amount").agg(
            F.count("*").alias("seen"), F.count_if("ended").alias("ended")
        ),
        rows=F.count("*"),
    )
    observation_count = F.col("seen")
    conditional_survival = 1 - F.col("ended") / (
        F.col("everyone") - F.col("up_to_here") + observation_count
    )
    curve = OrderedGroups(histogram, keys, ["amount"], metrics["rows"]).scan_in_stages(
        histogram,
        {
            "up_to_here": running_sum(observation_count),
            "everyone": group_sum(observation_count),
        },
        {
            "halvings": running_sum(
                -F.log2(F.greatest(conditional_survival, F.lit(FLOAT_TOLERANCE)))
            )
        },
    )
    median = F.coalesce(
        F.min(F.when(F.col("halvings") > 1 - FLOAT_TOLERANCE, F.col("amount"))),
        F.max("amount"),
    )
    return (
        curve.groupBy(*keys)
        .agg(F.sum("ended").alias("deliveries"), median.alias("median"))
        .filter("deliveries > 0")
    )


@dataclass(frozen=True)
class DeliveryTimeModel:
    """Delivery time model that stores fitted medians as one row per route plus a network-wide row."""

    medians: DataFrame

    @classmethod
    def fit(cls, features: DataFrame, cutoff: datetime) -> Self:
        """Fit the model on journeys created before `cutoff`, using only events dated before it."""
        transit_minutes = F.col("transit_minutes")
        duration = F.coalesce(
            transit_minutes, minutes_between("created_at", "last_event_ts")
        )
        quantities = F.create_map(
            F.lit("ratio"),
            duration / _usable_baseline() * _RATIO_STEPS,
            F.lit("minutes"),
            duration,
        )
        observations = (
            build_shipment_journeys(
                filter_time_range(features, "event_ts", end=resolve_as_of(cutoff))
            )
            .select(
                "route_id",
                transit_minutes.isNotNull().alias("ended"),
                F.explode(quantities).alias("quantity", "amount"),
            )
            .dropna(subset="amount")
            .withColumn("is_network", F.explode(F.lit([False, True])))
            .withColumns(
                {
                    "route_id": F.when(~F.col("is_network"), F.col("route_id")),
                    "amount": F.rint("amount").cast("long"),
                }
            )
        )

        def get_median(quantity: str) -> Column:
            return F.max(F.when(F.col("quantity") == quantity, F.col("median"))).cast(
                "double"
            )

        medians = (
            _kaplan_meier_medians(observations, ["is_network", "route_id", "quantity"])
            .groupBy("is_network", "route_id")
            .agg(
                F.max(F.when(F.col("quantity") == "ratio", F.col("deliveries"))).alias(
                    "deliveries"
                ),
                (get_median("ratio") / _RATIO_STEPS).alias("ratio"),
                get_median("minutes").alias("minutes"),
            )
        )
        return cls(materialize(medians))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(SnapshotTable(spark, path, _MODEL_SCHEMA).read_published())

    def save(self, path: str) -> None:
        SnapshotTable(self.medians.sparkSession, path, _MODEL_SCHEMA).replace(
            self.medians
        )

    def predict(self, shipments: DataFrame) -> DataFrame:
        """Add `predicted_minutes` to rows with a `route_id` and an `eta_baseline_minutes`.

        Rows without a usable baseline fall back to the route's median duration, then to the network-wide median.
        """
        network_medians = self.medians.filter("is_network").agg(
            F.coalesce(F.max("ratio"), F.lit(1.0)).alias("network_ratio"),
            F.coalesce(F.max("minutes"), F.lit(_FALLBACK_MINUTES)).alias(
                "network_minutes"
            ),
        )
        route_medians = broadcast_if_small(self.medians.filter(~F.col("is_network")))
        ratio = shrink_to_prior(
            F.col("ratio"),
            F.col("deliveries"),
            F.col("network_ratio"),
            _ROUTE_PRIOR_DELIVERIES,
        )
        prediction = F.coalesce(
            _usable_baseline() * ratio, "minutes", "network_minutes"
        )
        return (
            with_summary(shipments, network_medians)
            .join(route_medians, "route_id", "left")
            .select(
                *shipments.columns,
                F.greatest(prediction, F.lit(1.0)).alias("predicted_minutes")
            )
        )
