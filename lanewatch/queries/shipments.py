"""Queries over the scan history of individual shipments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.refresh import refresh_watch_list, watch_list_table
from lanewatch.operators import journeys
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.queries.hubs import HUB_RISK_HISTORY_SQL
from lanewatch.queries.period import AS_OF, AS_OF_SQL
from lanewatch.sources.stored import load

SCANS_SQL = (
    "(SELECT * FROM shipment_features WHERE event_ts IS NOT NULL AND shipment_id <> '')"
)


def shipment_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each shipment's events into a single journey record.

    The route and ETA baseline come from the first scan and the status from the last. `transit_minutes` is the
    time from creation to delivery, or null if the delivery timestamp precedes the creation timestamp.
    """
    return journeys.build_shipment_journeys(load(spark, data_dir, "shipment_features"))


SHIPMENT_JOURNEYS_SQL = f"""
SELECT shipment_id, first(route_id ORDER BY event_ts, seq) AS route_id,
       first(eta_baseline_minutes ORDER BY event_ts, seq) AS eta_baseline_minutes,
       min(event_ts) FILTER (status = 'CREATED') AS created_at,
       min(event_ts) FILTER (status = 'DELIVERED') AS delivered_at,
       count(*) FILTER (status = 'CANCELLED') > 0 AS cancelled,
       if(delivered_at >= created_at, (epoch_us(delivered_at) - epoch_us(created_at)) / 6e7, NULL) AS transit_minutes,
       last(status ORDER BY event_ts, seq) AS last_status, last(hub_id ORDER BY event_ts, seq) AS last_hub_id,
       max(event_ts) AS last_event_ts, count(*) AS events, count(*) FILTER (is_delayed) AS delayed_events
FROM {SCANS_SQL} GROUP BY 1
"""


def route_eta_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each route's actual delivery times with its ETA baseline.

    Returns one row per route with deliveries, with the on-time share and the exact median and 90th percentile
    transit times.
    """
    return journeys.compute_route_eta_adherence(shipment_journeys(spark, data_dir))


ROUTE_ETA_ADHERENCE_SQL = f"""
SELECT route_id, count(*) AS deliveries, avg((transit_minutes <= eta_baseline_minutes)::INT) AS on_time_share,
       quantile_disc(transit_minutes, 0.5) AS median_minutes, quantile_disc(transit_minutes, 0.9) AS p90_minutes
FROM ({SHIPMENT_JOURNEYS_SQL}) WHERE transit_minutes >= 0 AND eta_baseline_minutes > 0 GROUP BY 1
"""


def overdue_shipments(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the open shipments that are past due, with their last known location.

    A shipment is due at its creation time plus its ETA baseline, and is open until delivered or cancelled.
    """
    return journeys.find_overdue_shipments(shipment_journeys(spark, data_dir), as_of)


OVERDUE_SHIPMENTS_SQL = f"""
SELECT shipment_id, route_id, created_at + to_minutes(eta_baseline_minutes) AS due_at,
       (epoch_us({AS_OF_SQL}) - epoch_us(due_at)) / 6e7 AS overdue_minutes, last_status, last_hub_id, last_event_ts
FROM ({SHIPMENT_JOURNEYS_SQL})
WHERE eta_baseline_minutes > 0 AND delivered_at IS NULL AND NOT cancelled AND due_at < {AS_OF_SQL}
"""


def hub_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipment dwell time statistics to identify slow hubs.

    Returns one row per hub. A stay without a departure is open and has no duration. A `vs_network` of 2 means
    that the hub's median dwell time is twice the network median.
    """
    return journeys.compute_hub_dwell_times(load(spark, data_dir, "shipment_features"))


HUB_DWELL_TIMES_SQL = f"""
WITH scans AS (
    SELECT *, min(event_ts) FILTER (status = 'AT_HUB') OVER (PARTITION BY shipment_id, hub_id) AS began
    FROM {SCANS_SQL} WHERE hub_id <> ''
),
stays AS (
    SELECT hub_id, min((epoch_us(event_ts) - epoch_us(began)) / 6e7)
                       FILTER (status IN ('IN_TRANSIT', 'OUT_FOR_DELIVERY') AND event_ts >= began) AS minutes
    FROM scans WHERE began IS NOT NULL GROUP BY shipment_id, hub_id
)
SELECT hub_id, count(minutes) AS closed_stays, count(*) - count(minutes) AS open_stays,
       quantile_disc(minutes, 0.5) AS median_minutes, quantile_disc(minutes, 0.9) AS p90_minutes,
       median_minutes / (SELECT nullif(quantile_disc(minutes, 0.5), 0) FROM stays) AS vs_network
FROM stays GROUP BY 1
"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and median duration of each status transition.

    Returns one row per status pair, with its `share` of all transitions out of `from_status`. Duplicate scans
    do not count as transitions.
    """
    return journeys.summarize_status_transitions(
        load(spark, data_dir, "shipment_features")
    )


STATUS_TRANSITIONS_SQL = f"""
WITH scans AS (
    SELECT shipment_id, event_ts, coalesce(nullif(status, ''), 'unknown') AS status, min(seq) AS seq
    FROM {SCANS_SQL} GROUP BY 1, 2, 3
),
moves AS (
    SELECT lag(status) OVER journey AS from_status, status AS to_status,
           (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER journey)) / 6e7 AS minutes
    FROM scans WINDOW journey AS (PARTITION BY shipment_id ORDER BY event_ts, seq)
)
SELECT from_status, to_status, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share, quantile_disc(minutes, 0.5) AS median_minutes
FROM moves WHERE from_status IS NOT NULL GROUP BY 1, 2
"""


def open_shipment_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh and return the watch list of each open shipment's remaining hubs.

    Returns one row per shipment and planned stop, with the route-hub key's risk if it alerted in the last hour.
    """
    tables = (
        load(spark, data_dir, name)
        for name in ("shipment_features", "shipment_alerts", "route_catalog")
    )
    target_path = create_scratch_folder(spark, "watch-list").path
    refresh_watch_list(*tables, target_path, as_of)
    return watch_list_table(spark, target_path).read()


OPEN_SHIPMENT_RISK_SQL = f"""
WITH under_way AS (
    SELECT shipment_id, route_id, hub_id AS last_hub_id FROM {SCANS_SQL} WHERE event_ts <= {AS_OF_SQL}
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts DESC, seq DESC) = 1
        AND count(*) FILTER (status IN ('DELIVERED', 'CANCELLED')) OVER (PARTITION BY shipment_id) = 0
),
stops AS (SELECT route_id, unnest(hubs) AS hub_id, generate_subscripts(hubs, 1)::INT AS stop_no FROM route_catalog),
passed AS (SELECT route_id, hub_id AS last_hub_id, min(stop_no) AS last_stop FROM stops GROUP BY ALL)
SELECT shipment_id, stop_no, route_id, last_hub_id, hub_id, current_delay_rate, risk_score, severity
FROM under_way JOIN passed USING (route_id, last_hub_id) JOIN stops USING (route_id)
LEFT JOIN ({HUB_RISK_HISTORY_SQL}) ON route_hub_key = route_id || ':' || hub_id AND as_of = {AS_OF_SQL}
WHERE stop_no > last_stop AND hub_id IS NOT NULL
"""
