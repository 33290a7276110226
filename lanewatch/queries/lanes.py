"""Queries over the network of hubs and lanes."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import network
from lanewatch.queries.shipments import SCANS_SQL
from lanewatch.sources.stored import load

VISITS_SQL = f"""
visits AS (
    SELECT shipment_id, hub_id, min(event_ts) AS arrived_at, count(*) FILTER (is_delayed) > 0 AS delayed
    FROM {SCANS_SQL} WHERE hub_id <> '' GROUP BY 1, 2
),
steps AS (
    SELECT hub_id AS from_hub, lead(hub_id) OVER journey AS to_hub, delayed, lead(delayed) OVER journey AS delayed_next,
           (epoch_us(lead(arrived_at) OVER journey) - epoch_us(arrived_at)) / 6e7 AS minutes
    FROM visits WINDOW journey AS (PARTITION BY shipment_id ORDER BY arrived_at, hub_id)
)"""


def lane_transit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment volume and transit times for each observed lane.

    A hop is measured from a shipment's first scan at one hub to its first scan at the next. Returns one row per
    ordered pair of hubs, with exact percentiles.
    """
    return network.compute_lane_transit_times(
        load(spark, data_dir, "shipment_features")
    )


LANE_TRANSIT_TIMES_SQL = f"""
WITH {VISITS_SQL}
SELECT from_hub, to_hub, count(*) AS hops, quantile_disc(minutes, 0.5) AS median_minutes,
       quantile_disc(minutes, 0.9) AS p90_minutes
FROM steps WHERE to_hub IS NOT NULL GROUP BY 1, 2
"""


def delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lane's delay rate at the destination hub with and without a delay at the origin hub.

    A `rate_after_delay` well above `rate_otherwise` indicates that delays propagate along the lane.
    """
    return network.compute_delay_carryover(load(spark, data_dir, "shipment_features"))


DELAY_CARRYOVER_SQL = f"""
WITH {VISITS_SQL}
SELECT from_hub, to_hub, count(*) AS hops, count(*) FILTER (delayed) AS hops_after_delay,
       avg(delayed_next::INT) FILTER (delayed) AS rate_after_delay,
       avg(delayed_next::INT) FILTER (NOT delayed) AS rate_otherwise
FROM steps WHERE to_hub IS NOT NULL GROUP BY 1, 2
"""


def fastest_hub_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-pairs shortest paths between hubs over the planned lanes.

    Lanes are weighted by observed median transit time, so lanes with no traffic are excluded. Returns one row per
    connected pair, with the first hop of the path in `next_hub`.
    """
    return network.find_fastest_hub_paths(
        load(spark, data_dir, "shipment_features"),
        load(spark, data_dir, "route_catalog"),
    )


def hub_criticality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hubs by their centrality in the shipment network.

    `score` is PageRank over the observed lanes, weighted by hop count, and sums to 1. A high score indicates a
    hub whose failure would have a widespread impact.
    """
    return network.compute_hub_pagerank(load(spark, data_dir, "shipment_features"))


def downstream_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a shipment reaching a hub is delayed there or downstream.

    `local_risk` covers only the hub itself, while `onward_risk` also includes all downstream paths.
    """
    return network.compute_downstream_delay_risk(
        load(spark, data_dir, "shipment_features")
    )
