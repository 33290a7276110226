"""Forecast how delays from an ongoing incident propagate to downstream hubs.

A shipment delayed at one hub is more likely to be delayed at the next. Excess delays at an incident hub
are therefore propagated along the planned routes: each lane adds its mean travel time as a lag and
scales the delays by its historical propagation rate.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.numbers import clamp, shrink_to_prior
from lanewatch.functions.times import (
    HOUR,
    resolve_as_of,
    to_micros,
    micros_between,
    slot_start,
    utc_hour,
)
from lanewatch.models.daily_cycle import cycle_effect, fit_daily_cycles
from lanewatch.operators.network import (
    LANE_KEYS,
    compute_hub_visits,
    pair_with_next_visit,
    winsorize_hops,
)
from lanewatch.operators.rollups import explode_hours
from lanewatch.plans.columns import with_summary
from lanewatch.plans.scratch import materialize
from lanewatch.sources.stored import filter_time_range

_CYCLE_PRIOR_VISITS = 20
_LANE_PRIOR_HOPS = 100
_INCIDENT_HALF_LIFE = timedelta(hours=12)


def _compute_recent_excess_delays(visits: DataFrame, since: datetime) -> DataFrame:
    """Compute visit counts, excess delays and expected variance per hub, route and hour, starting at `since`."""
    hourly_counts = visits.groupBy(
        "hub_id", "route_id", slot_start("arrived_at", HOUR).alias("hour_start")
    ).agg(F.count("*").alias("visits"), F.count_if("was_delayed").alias("delayed"))
    hourly_counts = materialize(hourly_counts)
    visit_count = F.col("visits")
    delayed_count = F.col("delayed")
    hour = utc_hour("hour_start")
    is_recent = F.col("hour_start") >= since
    network_stats = hourly_counts.filter(~is_recent).agg(
        (F.sum(delayed_count) / F.sum(visit_count)).alias("network_rate")
    )
    hourly_counts = with_summary(hourly_counts, network_stats)
    excess_delays = delayed_count - visit_count * F.col("network_rate")
    cycles = fit_daily_cycles(
        hourly_counts.filter(~is_recent),
        hour,
        visit_count,
        excess_delays,
        _CYCLE_PRIOR_VISITS,
    )
    expected_rate = clamp(F.col("network_rate") + cycle_effect(hour), 0.01, 0.99)
    return (
        hourly_counts.filter(is_recent & F.col("network_rate").isNotNull())
        .join(cycles, "hub_id", "left")
        .select(
            F.col("hub_id").alias("incident_hub"),
            "route_id",
            "hour_start",
            "visits",
            (delayed_count - visit_count * expected_rate).alias("surplus"),
            (visit_count * expected_rate * (1 - expected_rate)).alias("variance"),
        )
    )


def _compute_lane_stats(visits: DataFrame) -> DataFrame:
    """Compute each lane's mean travel time (`took`) and increase in delay probability after a delay (`lift`).

    The row with null lane keys holds the network-wide values.
    """
    delayed_before = F.col("delayed_before")
    delayed_after = F.col("delayed_after").cast("double")
    return (
        winsorize_hops(pair_with_next_visit(visits))
        .groupingSets([LANE_KEYS, []], *LANE_KEYS)
        .agg(
            F.avg("took").alias("took"),
            (
                F.avg(F.when(delayed_before, delayed_after))
                - F.avg(F.when(~delayed_before, delayed_after))
            ).alias("lift"),
            F.least(F.count_if(delayed_before), F.count_if(~delayed_before)).alias(
                "evidence"
            ),
        )
    )


def _find_downstream_hubs(
    incident_routes: DataFrame, routes: DataFrame, lane_stats: DataFrame
) -> DataFrame:
    """Return downstream hubs per `incident_hub` and route, with cumulative `lag` and propagation rate (`passed_on`)."""
    network_stats = (
        lane_stats.filter(F.col("from_hub").isNull())
        .select("took", "lift")
        .toDF("network_took", "network_lift")
    )
    incident_position = F.array_position("hubs", F.col("incident_hub")).cast("int")
    downstream_legs = (
        incident_routes.join(routes, "route_id")
        .filter(incident_position > 0)
        .select(
            "incident_hub",
            "route_id",
            "hubs",
            F.posexplode("hubs").alias("at", "to_hub"),
        )
        .withColumns(
            {
                "hops_away": F.col("at") + 1 - incident_position,
                "from_hub": F.get("hubs", F.col("at") - 1),
            }
        )
        .filter(F.col("hops_away") > 0)
    )
    lift = shrink_to_prior(
        F.col("lift"), F.col("evidence"), F.zeroifnull("network_lift"), _LANE_PRIOR_HOPS
    )
    cumulative_window = Window.partitionBy("incident_hub", "route_id").orderBy(
        "hops_away"
    )
    return (
        with_summary(downstream_legs, network_stats)
        .join(lane_stats, LANE_KEYS, "left")
        .select(
            "incident_hub",
            "route_id",
            F.col("to_hub").alias("hub_id"),
            "hops_away",
            F.sum(F.coalesce("took", "network_took"))
            .over(cumulative_window)
            .cast("long")
            .alias("lag"),
            F.product(clamp(lift, 0.0, 1.0)).over(cumulative_window).alias("passed_on"),
        )
        .dropna(subset="hub_id")
    )


def forecast_propagation(
    features: DataFrame,
    routes: DataFrame,
    as_of: datetime,
    hours: int = 12,
    lookback_hours: int = 12,
    min_excess_rate: float = 0.10,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Forecast each incident's hourly impact on downstream hubs for `hours` from `as_of` (an hour boundary).

    A hub has an incident if its delay rate over the last `lookback_hours` exceeds the rate expected from its
    daily cycle by at least `min_excess_rate` and `min_z_score` standard deviations. Observed visits are propagated
    from their actual hours; future visits are projected at the same volume with a decaying excess delay rate.

    `exposed_shipments` is the number of shipments expected to arrive via the incident hub, and `extra_delays`
    is how many of them are expected to be delayed at `hub_id` because of the incident.
    """
    now = resolve_as_of(as_of)
    visits = materialize(
        compute_hub_visits(filter_time_range(features, "event_ts", end=now))
    )

    def sum_by_hub(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("incident_hub"))

    observed_cohorts = materialize(
        _compute_recent_excess_delays(visits, now - lookback_hours * HOUR)
        .withColumns(
            {
                "surplus_rate": sum_by_hub("surplus") / sum_by_hub("visits"),
                "z": sum_by_hub("surplus") / F.sqrt(sum_by_hub("variance")),
            }
        )
        .filter(
            (F.col("surplus_rate") >= min_excess_rate) & (F.col("z") >= min_z_score)
        )
        .select("incident_hub", "route_id", "hour_start", "visits", "surplus_rate")
    )
    hourly_flows = observed_cohorts.groupBy("incident_hub", "route_id").agg(
        (F.sum("visits") / lookback_hours).alias("visits"),
        F.max("surplus_rate").alias("surplus_rate"),
    )
    cohorts = observed_cohorts.unionByName(
        hourly_flows.withColumn("hour_start", explode_hours(now, now + hours * HOUR))
    )

    midpoint_micros = F.unix_micros("hour_start") + to_micros(HOUR) // 2
    lead_micros = F.greatest(
        micros_between(F.lit(now), F.timestamp_micros(midpoint_micros)), F.lit(0)
    )
    excess_delays = (
        F.col("visits")
        * F.col("surplus_rate")
        * F.pow(0.5, lead_micros / to_micros(_INCIDENT_HALF_LIFE))
    )
    arrival_hour = slot_start(F.timestamp_micros(midpoint_micros + F.col("lag")), HOUR)
    downstream_hubs = _find_downstream_hubs(
        hourly_flows.select("incident_hub", "route_id"),
        routes,
        materialize(_compute_lane_stats(visits)),
    )
    return (
        cohorts.join(downstream_hubs, ["incident_hub", "route_id"])
        .filter((arrival_hour >= now) & (arrival_hour < now + hours * HOUR))
        .groupBy("incident_hub", "hub_id", arrival_hour.alias("hour_start"))
        .agg(
            F.min("hops_away").alias("hops_away"),
            F.sum("visits").alias("exposed_shipments"),
            F.sum(excess_delays * F.col("passed_on")).alias("extra_delays"),
        )
        .withColumn(
            "added_delay_rate", F.col("extra_delays") / F.col("exposed_shipments")
        )
    )
