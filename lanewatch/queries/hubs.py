"""Hub status queries: KPIs, top delays, timelines and risk."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import insights, risk
from lanewatch.queries.period import AS_OF, AS_OF_SQL
from lanewatch.sources.stored import load


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary KPIs from the stored tables.

    Returns a single row. `total_shipments` counts stored events rather than distinct shipments, and `route_hubs`
    is an exact distinct count of the keys.
    """
    return insights.compute_kpi_overview(
        load(spark, data_dir, "shipment_features"),
        load(spark, data_dir, "shipment_alerts"),
    )


KPI_OVERVIEW_SQL = """
SELECT count(*) AS total_shipments, (SELECT count(*) FROM shipment_alerts) AS total_alerts,
       count(DISTINCT route_hub_key) AS route_hubs, max(event_ts) AS last_event_ts
FROM shipment_features
"""


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest alerts per key, including ties.

    Alerts are ordered by event time, so a late-arriving alert does not replace a more recent one. Alerts with a
    null key or timestamp are excluded.
    """
    return insights.get_latest_alerts(load(spark, data_dir, "shipment_alerts"))


LATEST_ALERTS_SQL = """
SELECT seq, route_hub_key, route_id, hub_id, delay_rate, total_events::BIGINT AS total_events,
       delayed_events::BIGINT AS delayed_events, last_event_ts
FROM shipment_alerts WHERE route_hub_key IS NOT NULL
QUALIFY last_event_ts = max(last_event_ts) OVER (PARTITION BY route_hub_key)
"""


def top_delays(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Find the route-hub pairs with the highest delay rate in their latest alert.

    Returns the top `limit` (1 to 50) rows of `latest_alerts`, with the rank in `place`. A recovered key emits no
    further alerts, so its last alert is still ranked.
    """
    return insights.top_delays(load(spark, data_dir, "shipment_alerts"), limit)


TOP_DELAYS_SQL = f"""
SELECT row_number() OVER (ORDER BY delay_rate DESC NULLS FIRST, route_hub_key, seq)::INT AS place, * EXCLUDE (seq)
FROM ({LATEST_ALERTS_SQL}) QUALIFY place <= 5
"""


def hub_timelines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int = 6,
    key: str | None = None,
) -> DataFrame:
    """Return each key's recent alerts in chronological order, optionally filtered by `key`.

    Returns one row per alert in the last `hours` (1 to 72), numbered within its key by `point_no`. Alerts with
    an event time after `as_of` are included.
    """
    return insights.hub_timelines(
        load(spark, data_dir, "shipment_alerts"), as_of, hours, key
    )


HUB_TIMELINES_SQL = f"""
SELECT route_hub_key, row_number() OVER (PARTITION BY route_hub_key ORDER BY last_event_ts, seq) AS point_no,
       last_event_ts AS ts, delay_rate, total_events::BIGINT AS total_events, delayed_events::BIGINT AS delayed_events
FROM shipment_alerts WHERE route_hub_key IS NOT NULL AND last_event_ts >= {AS_OF_SQL} - INTERVAL 6 HOUR
"""


def nested_hub_timelines(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hours: int = 6,
    key: str | None = None,
    page_size: int | None = None,
) -> DataFrame:
    """Return `hub_timelines` as one record per key, with its points nested in order.

    If `page_size` is set, each key is paginated into records of at most `page_size` points.
    """
    return insights.nest_timelines(
        hub_timelines(spark, data_dir, as_of, hours, key), page_size
    )


def recent_vs_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the mean delay rate of each key's alerts in the last hour with its seven-day baseline.

    Only keys with an alert in the last hour are included. The two rates are the inputs to `hub_risk`.
    """
    return risk.compare_recent_to_baseline(
        load(spark, data_dir, "shipment_alerts"), as_of
    )


RECENT_VS_BASELINE_SQL = f"""
WITH recent AS (
    SELECT route_hub_key, max(hub_id) AS hub_id, max(route_id) AS route_id, avg(delay_rate) AS current_delay_rate
    FROM shipment_alerts WHERE last_event_ts >= {AS_OF_SQL} - INTERVAL 1 HOUR GROUP BY 1
),
baseline AS (
    SELECT route_hub_key, avg(delay_rate) AS baseline_delay_rate
    FROM shipment_alerts WHERE last_event_ts >= {AS_OF_SQL} - INTERVAL 168 HOUR GROUP BY 1
)
SELECT * FROM recent JOIN baseline USING (route_hub_key)
"""

_RISK_SQL = """
scored AS (
    SELECT *, CASE WHEN baseline_delay_rate = 0 OR abs(current_delay_rate / baseline_delay_rate - 1) <= 1e-9 THEN 0
                   ELSE (current_delay_rate - baseline_delay_rate) / baseline_delay_rate END AS risk_score
    FROM rates
),
risk AS (
    SELECT *, CASE WHEN isnan(risk_score) THEN 'low' WHEN risk_score >= 0.5 - 1e-9 THEN 'critical'
                   WHEN risk_score >= 0.25 - 1e-9 THEN 'high' WHEN risk_score >= 0.10 - 1e-9 THEN 'medium'
                   ELSE 'low' END AS severity
    FROM scored
)"""


def hub_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, limit: int = 10
) -> DataFrame:
    """Rank keys by their delay rate in the last hour relative to their seven-day baseline.

    Returns the top `limit` (1 to 100) keys. A `risk_score` of 0.5 means 50% above the baseline. The `severity`
    thresholds are 0.10 for medium, 0.25 for high and 0.5 for critical.
    """
    return risk.hub_risk(load(spark, data_dir, "shipment_alerts"), as_of, limit)


HUB_RISK_SQL = f"""
WITH rates AS ({RECENT_VS_BASELINE_SQL}), {_RISK_SQL}
SELECT route_hub_key, row_number() OVER (ORDER BY risk_score DESC NULLS FIRST, route_hub_key)::INT AS place,
       * EXCLUDE (route_hub_key)
FROM risk QUALIFY place <= 10
"""


def hub_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly risk score and severity per key over the full history.

    Returns one row per key and hour boundary with an alert in the preceding hour, giving the point-in-time result
    of `hub_risk`.
    """
    return risk.compute_hub_risk_history(load(spark, data_dir, "shipment_alerts"))


HUB_RISK_HISTORY_SQL = f"""
WITH usable AS (
    SELECT route_hub_key, last_event_ts AS ts, delay_rate FROM shipment_alerts
    WHERE route_hub_key IS NOT NULL AND last_event_ts IS NOT NULL AND isfinite(delay_rate)
),
hours AS (
    SELECT route_hub_key, date_trunc('hour', ts) AS as_of FROM usable
    UNION SELECT route_hub_key, date_trunc('hour', ts) + INTERVAL 1 HOUR FROM usable
),
rates AS (
    SELECT route_hub_key, as_of, count(*) FILTER (ts >= as_of - INTERVAL 1 HOUR) AS recent_alerts,
           avg(delay_rate) FILTER (ts >= as_of - INTERVAL 1 HOUR) AS current_delay_rate,
           avg(delay_rate) AS baseline_delay_rate
    FROM hours JOIN usable USING (route_hub_key) WHERE ts BETWEEN as_of - INTERVAL 168 HOUR AND as_of
    GROUP BY 1, 2 HAVING recent_alerts > 0
), {_RISK_SQL}
SELECT * FROM risk
"""
