"""Forecast each hub's hourly delay rate.

The forecast is the sum of the network-wide rate, the hub's daily cycle and the hub's recent residual, which
decays exponentially to model incident recovery. The constants were tuned on rolling one-day backtests.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.numbers import clamp
from lanewatch.functions.times import (
    HOUR,
    resolve_as_of,
    to_micros,
    micros_between,
    slot_start,
    utc_hour,
)
from lanewatch.models.daily_cycle import COEFFICIENTS, cycle_effect, fit_daily_cycles
from lanewatch.operators.rollups import explode_hours
from lanewatch.plans.columns import with_summary
from lanewatch.plans.scratch import materialize
from lanewatch.sources.stored import filter_time_range

_CYCLE_PRIOR_EVENTS = 100
_INCIDENT_PRIOR_EVENTS = 50
_MEMORY_HALF_LIFE_HOURS = 6
_INCIDENT_HALF_LIFE_HOURS = 12


def forecast_hub_delays(
    features: DataFrame, cutoff: datetime, horizon_hours: int = 24
) -> DataFrame:
    """Return an hourly `forecast_rate` for `horizon_hours` from `cutoff`, for each hub seen before `cutoff`.

    `cutoff` must be on an hour boundary. The forecast uses only earlier events. Later events, if available,
    populate `events` and `actual_rate`.
    """
    cutoff = resolve_as_of(cutoff)
    hourly_counts = materialize(
        filter_time_range(features, "event_ts", end=cutoff + horizon_hours * HOUR)
        .filter(all_non_empty("hub_id"))
        .groupBy("hub_id", slot_start("event_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("events"), F.count_if("is_delayed").alias("delayed"))
    )
    events = F.col("events")
    delayed = F.col("delayed")
    hour = utc_hour("hour_start")
    hours_from_cutoff = F.abs(
        micros_between(F.lit(cutoff), "hour_start") / to_micros(HOUR) + 0.5
    )
    expected_rate = F.col("network_rate") + cycle_effect(hour)

    history = hourly_counts.filter(F.col("hour_start") < cutoff)
    history = with_summary(
        history, history.agg((F.sum(delayed) / F.sum(events)).alias("network_rate"))
    )
    cycles = fit_daily_cycles(
        history,
        hour,
        events,
        delayed - events * F.col("network_rate"),
        _CYCLE_PRIOR_EVENTS,
    )

    weight = F.pow(0.5, hours_from_cutoff / _MEMORY_HALF_LIFE_HOURS)
    residual = F.sum(weight * (delayed - events * expected_rate)) / (
        F.sum(weight * events) + _INCIDENT_PRIOR_EVENTS
    )
    hub_params = (
        history.join(cycles, "hub_id")
        .groupBy("hub_id", "network_rate", *COEFFICIENTS)
        .agg(residual.alias("unusual"))
    )

    forecast = expected_rate + F.col("unusual") * F.pow(
        0.5, hours_from_cutoff / _INCIDENT_HALF_LIFE_HOURS
    )
    return (
        hub_params.withColumn(
            "hour_start", explode_hours(cutoff, cutoff + horizon_hours * HOUR)
        )
        .join(
            hourly_counts.filter(F.col("hour_start") >= cutoff),
            ["hub_id", "hour_start"],
            "left",
        )
        .select(
            "hub_id",
            "hour_start",
            F.zeroifnull(events).alias("events"),
            (delayed / events).alias("actual_rate"),
            clamp(forecast, 0.0, 1.0).alias("forecast_rate"),
        )
    )
