"""Queries that aggregate volumes and delay rates by time and location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import rollups
from lanewatch.queries.period import AS_OF, AS_OF_SQL, PERIOD_START, PERIOD_START_SQL
from lanewatch.sources.stored import load


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, shipment counts and delay rate by day, route and hub, including all subtotals.

    `by_day`, `by_route` and `by_hub` flag each row's grouping dimensions. `shipments` is an exact distinct count.
    """
    return rollups.build_delay_rollup(load(spark, data_dir, "shipment_features"))


DELAY_ROLLUP_SQL = """
SELECT grouping(event_date) = 0 AS by_day, grouping(route_id) = 0 AS by_route, grouping(hub_id) = 0 AS by_hub,
       event_date, route_id, hub_id, count(*) AS events, count(*) FILTER (is_delayed) AS delayed_events,
       count(*) FILTER (is_delayed) / count(*) AS delay_rate, count(DISTINCT nullif(shipment_id, '')) AS shipments
FROM (SELECT *, (event_ts AT TIME ZONE 'UTC')::DATE AS event_date FROM shipment_features)
GROUP BY CUBE (event_date, route_id, hub_id) HAVING count(*) > 0
"""


def rolling_delay_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = PERIOD_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build a gap-filled hourly time series for each hub, with its trailing 24-hour delay rate.

    Returns one row per hub and hour from `start` up to `as_of`. Hours with no events are zero-filled so that
    charts have no gaps.
    """
    return rollups.compute_rolling_delay_series(
        load(spark, data_dir, "shipment_features"), start, as_of
    )


ROLLING_DELAY_SERIES_SQL = f"""
WITH tallies AS (
    SELECT hub_id, date_trunc('hour', event_ts) AS hour, count(*) AS n, count(*) FILTER (is_delayed) AS delayed
    FROM shipment_features WHERE hub_id <> '' GROUP BY 1, 2
),
grid AS (
    SELECT hub_id, unnest(range({PERIOD_START_SQL}, {AS_OF_SQL}, INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT hub_id FROM tallies)
)
SELECT grid.hub_id, hour_start, coalesce(sum(n) FILTER (hour = hour_start), 0)::BIGINT AS events,
       coalesce(sum(delayed) FILTER (hour = hour_start), 0)::BIGINT AS delayed_events,
       coalesce(sum(n), 0)::BIGINT AS events_24h, sum(delayed) / sum(n) AS delay_rate_24h
FROM grid LEFT JOIN tallies
  ON tallies.hub_id = grid.hub_id AND hour BETWEEN hour_start - INTERVAL 23 HOUR AND hour_start
GROUP BY 1, 2
"""


def approx_distinct_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hub's distinct shipment count per day and over the trailing week.

    Returns one row per hub and UTC day with events. The estimates are typically within 1%; `events` is exact.
    """
    return rollups.distinct_shipments(load(spark, data_dir, "shipment_features"))
