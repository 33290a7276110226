"""Learn a next-hub routing policy from historical journeys that minimizes expected delivery time.

This is offline, model-based reinforcement learning. A state is a hub, a destination and the period of
the day of arrival at the hub; an action is a planned lane with at least one recorded trip. Each action's
expected duration and period transition probabilities are estimated from history, and value iteration finds
the optimal policy. Lanes with few trips get an uncertainty penalty so sampling noise is not mistaken for speed.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.numbers import shrink_to_prior
from lanewatch.functions.times import micros_to_minutes
from lanewatch.models.profiles import PERIOD_HOURS, PERIODS, period_number
from lanewatch.operators.network import (
    LANE_KEYS,
    get_planned_lanes,
    compute_shipment_hops,
    winsorize_hops,
)
from lanewatch.plans.scratch import IterationCheckpointer, materialize

_PERIOD_PRIOR_TRIPS = 10
# Relative cost penalty for a lane with a single trip. It scales with 1 / sqrt(trips).
_RISK_AVERSION = 0.25
# Keep costs strictly positive so that no policy benefits from a cycle.
_MIN_COST_MINUTES = 1.0
_CONVERGENCE_TOLERANCE_MINUTES = 0.01


def estimate_lane_costs(features: DataFrame, routes: DataFrame) -> DataFrame:
    """Estimate costs and transition probabilities for each planned lane with recorded trips.

    `cost_PERIOD` is in minutes, and `shift_N` is the probability of arriving N periods later (modulo one day).
    """
    minutes = micros_to_minutes(F.col("took"))
    trip_count = F.count("*")
    agg_exprs = []
    for index, period in enumerate(PERIODS):
        period_duration = F.when(period_number("arrived_at") == index, minutes)
        expected_minutes = shrink_to_prior(
            F.avg(period_duration),
            F.count(period_duration),
            F.avg(minutes),
            _PERIOD_PRIOR_TRIPS,
        )
        cost = F.greatest(
            expected_minutes * (1 + _RISK_AVERSION / F.sqrt(trip_count)),
            F.lit(_MIN_COST_MINUTES),
        )
        # Assuming a uniform start time, a trip lasting 1.25 periods ends 1 period later with probability 0.75.
        distance = F.abs(
            F.pmod(minutes / (PERIOD_HOURS * 60) - index + 1, F.lit(len(PERIODS))) - 1
        )
        agg_exprs += [
            cost.alias(f"cost_{period}"),
            F.avg(F.greatest(1 - distance, F.lit(0.0))).alias(f"shift_{index}"),
        ]
    lane_costs = (
        winsorize_hops(compute_shipment_hops(features))
        .groupBy(*LANE_KEYS)
        .agg(trip_count.alias("trips"), *agg_exprs)
    )
    return lane_costs.join(get_planned_lanes(routes), LANE_KEYS, "left_semi")


def _compute_action_values(lane_costs: DataFrame, state_values: DataFrame) -> DataFrame:
    """Compute the expected remaining minutes in each period, per hub, destination and next hub."""

    def compute_cost_to_go(period_index: int) -> Column:
        future_costs = (
            F.col(f"shift_{n}") * F.col(PERIODS[(period_index + n) % len(PERIODS)])
            for n in range(len(PERIODS))
        )
        return reduce(add, future_costs, F.col(f"cost_{PERIODS[period_index]}"))

    return (
        lane_costs.join(state_values.withColumnRenamed("hub_id", "to_hub"), "to_hub")
        .filter(F.col("from_hub") != F.col("destination"))
        .select(
            F.col("from_hub").alias("hub_id"),
            "destination",
            F.col("to_hub").alias("next_hub"),
            "trips",
            *(
                compute_cost_to_go(index).alias(period)
                for index, period in enumerate(PERIODS)
            ),
        )
    )


def _run_value_iteration(lane_costs: DataFrame, destinations: DataFrame) -> DataFrame:
    """Run value iteration to convergence, re-evaluating only the predecessors of hubs whose value just improved."""
    state_values = destinations.withColumns(
        {
            "hub_id": F.col("destination"),
            **dict.fromkeys(PERIODS, F.lit(0.0)),
            "improved": F.lit(True),
        }
    )
    cost_reductions = [
        F.min(F.when(F.col("next_hub").isNull(), F.col(period))) - F.min(period)
        for period in PERIODS
    ]
    has_improved = F.coalesce(
        F.greatest(*cost_reductions) > _CONVERGENCE_TOLERANCE_MINUTES, F.lit(True)
    )
    checkpointer = IterationCheckpointer()
    while True:
        candidates = _compute_action_values(
            lane_costs, state_values.filter("improved")
        ).unionByName(state_values, allowMissingColumns=True)
        best_values = candidates.groupBy("hub_id", "destination").agg(
            *(F.min(period).alias(period) for period in PERIODS),
            has_improved.alias("improved"),
        )
        state_values, metrics = checkpointer.write(
            best_values, improved=F.count_if("improved")
        )
        if not metrics["improved"]:
            return state_values


def learn_routing_policy(features: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the best `next_hub` for each hub, destination (a route's last hub) and `period` of the day.

    `expected_minutes` is the remaining time, including the uncertainty penalty. `advantage_minutes` is the time
    saved over the second-best action, or null if there is none. `trips` is the chosen lane's historical trip count.
    """
    lane_costs = materialize(estimate_lane_costs(features, routes))
    destinations = (
        routes.select(F.try_element_at("hubs", F.lit(-1)).alias("destination"))
        .dropna()
        .distinct()
    )
    action_values = _compute_action_values(
        lane_costs, _run_value_iteration(lane_costs, destinations)
    ).unpivot(
        ["hub_id", "destination", "next_hub", "trips"],
        list(PERIODS),
        "period",
        "expected_minutes",
    )
    rank_window = Window.partitionBy("hub_id", "destination", "period").orderBy(
        "expected_minutes", "next_hub"
    )
    advantage = F.lead("expected_minutes").over(rank_window) - F.col("expected_minutes")
    return (
        action_values.withColumns(
            {"place": F.row_number().over(rank_window), "advantage_minutes": advantage}
        )
        .filter(F.col("place") == 1)
        .select(
            "hub_id",
            "destination",
            "period",
            "next_hub",
            "expected_minutes",
            "advantage_minutes",
            "trips",
        )
    )
