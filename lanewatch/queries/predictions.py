"""Queries that train models on the stored history and run inference with them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewatch.functions.times import resolve_as_of
from lanewatch.models.delivery_time import DeliveryTimeModel
from lanewatch.models.hub_forecast import forecast_hub_delays
from lanewatch.models.profiles import cluster_profiles, build_delay_profiles
from lanewatch.models.propagation import forecast_propagation
from lanewatch.models.routing import learn_routing_policy
from lanewatch.models.unusual_journeys import (
    JourneyAnomalyModel,
    compute_journey_signals,
)
from lanewatch.models.visit_delay import VisitDelayModel
from lanewatch.operators.journeys import build_shipment_journeys
from lanewatch.plans.scratch import materialize, create_scratch_folder
from lanewatch.queries.period import AS_OF, FORECAST_CUTOFF, TRAINING_CUTOFF
from lanewatch.sources.stored import filter_time_range, load


def next_hub_delay_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Train a hub visit delay classifier, save it to `model`, and score the visits from `cutoff` onward.

    Returns one row per visit, with the delay `probability` predicted at arrival and the `was_delayed` label.
    Data from `cutoff` onward is excluded from training, so the rows form a holdout set.
    """
    features = load(spark, data_dir, "shipment_features")
    model = model or create_scratch_folder(spark, "visit-delay-model").path
    VisitDelayModel.fit(features, cutoff).save(model)
    return VisitDelayModel.load(spark, model).score(features, since=cutoff)


def delivery_time_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = TRAINING_CUTOFF,
    model: str | None = None,
) -> DataFrame:
    """Train a delivery time model, save it to `model`, and score the shipments created from `cutoff` onward.

    Returns one row per shipment, with `predicted_minutes` and the planned and actual transit times. Data from
    `cutoff` onward is excluded from training.
    """
    features = load(spark, data_dir, "shipment_features")
    model = model or create_scratch_folder(spark, "delivery-time-model").path
    DeliveryTimeModel.fit(features, cutoff).save(model)
    holdout = filter_time_range(
        build_shipment_journeys(features), "created_at", start=resolve_as_of(cutoff)
    )
    return DeliveryTimeModel.load(spark, model).predict(
        holdout.select(
            "shipment_id",
            "route_id",
            "created_at",
            "eta_baseline_minutes",
            "transit_minutes",
        )
    )


def hub_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = FORECAST_CUTOFF,
    hours: int = 24,
) -> DataFrame:
    """Forecast each hub's hourly delay rate from `cutoff` onward, alongside the actual values.

    Returns one row per hub and hour. The forecast uses only events before `cutoff`.
    """
    return forecast_hub_delays(
        load(spark, data_dir, "shipment_features"), cutoff, hours
    )


def hub_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster route-hub keys by their time-of-day delay profile.

    Returns one row per key with at least ten events, with its delay rate in each six-hour period of the UTC day
    and its assignment to one of four clusters.
    """
    return cluster_profiles(
        build_delay_profiles(load(spark, data_dir, "shipment_features"))
    )


# SQL equivalent of `hub_profile_clusters`, excluding the `cluster_id` column.
DELAY_PROFILES_SQL = """
WITH dated AS (
    SELECT route_hub_key, hour(event_ts AT TIME ZONE 'UTC') // 6 AS period, (is_delayed IS TRUE)::INT AS delayed
    FROM shipment_features WHERE route_hub_key IS NOT NULL AND event_ts IS NOT NULL
)
SELECT route_hub_key, count(*) AS events,
       coalesce(avg(delayed) FILTER (period = 0), avg(delayed)) AS night_rate,
       coalesce(avg(delayed) FILTER (period = 1), avg(delayed)) AS morning_rate,
       coalesce(avg(delayed) FILTER (period = 2), avg(delayed)) AS afternoon_rate,
       coalesce(avg(delayed) FILTER (period = 3), avg(delayed)) AS evening_rate
FROM dated GROUP BY 1 HAVING count(*) >= 10
"""


def learned_telemetry_anomalies(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Train a journey anomaly detection model, save it to `model`, and score every shipment.

    Returns one row per shipment, with an `anomaly_score` based on its scans and GPS track, and the `main_signal`
    that explains the score.
    """
    features = load(spark, data_dir, "shipment_features")
    points = load(spark, data_dir, "gps_points")
    signals = materialize(compute_journey_signals(features, points))
    model = model or create_scratch_folder(spark, "journey-norms").path
    JourneyAnomalyModel.fit(signals).save(model)
    return JourneyAnomalyModel.load(spark, model).score(signals)


def delay_propagation_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, hours: int = 12
) -> DataFrame:
    """Forecast the impact of ongoing incidents on downstream hubs over the coming hours.

    Returns one row per incident hub, downstream hub and hour, with the exposed shipments and the expected
    additional delays.
    """
    features = load(spark, data_dir, "shipment_features")
    routes = load(spark, data_dir, "route_catalog")
    return forecast_propagation(features, routes, as_of, hours)


def routing_policy_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the best next hub for every hub, destination and period of the day.

    Each row has the expected remaining transit time and the time saved over the second-best option.
    """
    return learn_routing_policy(
        load(spark, data_dir, "shipment_features"),
        load(spark, data_dir, "route_catalog"),
    )
