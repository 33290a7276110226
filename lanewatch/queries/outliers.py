"""Queries that detect anomalies by comparing delay rates across keys."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import anomalies, incidents
from lanewatch.operators.anomalies import WINDOW, Z_THRESHOLD
from lanewatch.operators.delays import KEY
from lanewatch.queries.exported import SNAPSHOTS_SQL
from lanewatch.queries.period import AS_OF, AS_OF_SQL
from lanewatch.sources.stored import load


def hub_window_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Compute the delay rate and event count per key over the trailing window.

    The window uses event time and ends at `as_of` (exclusive). Keys with no events in the window are omitted.
    """
    return anomalies.hub_window_stats(
        load(spark, data_dir, "shipment_features"), as_of, window
    )


HUB_WINDOW_STATS_SQL = f"""
SELECT route_hub_key, max(hub_id) AS hub_id, count(*) FILTER (is_delayed) / count(*) AS delay_rate,
       count(*) AS event_count, {AS_OF_SQL} - INTERVAL 5 MINUTE AS window_start, {AS_OF_SQL} AS window_end
FROM shipment_features
WHERE route_hub_key IS NOT NULL AND event_ts >= {AS_OF_SQL} - INTERVAL 5 MINUTE AND event_ts < {AS_OF_SQL}
GROUP BY 1
"""

_SCORED_SQL = f"""
stats AS ({HUB_WINDOW_STATS_SQL}),
summary AS (
    SELECT {AS_OF_SQL} AS generated_at, avg(delay_rate) AS mean_delay_rate,
           CASE WHEN min(delay_rate) = max(delay_rate) THEN 1e-6 ELSE stddev_pop(delay_rate) END AS stdev_delay_rate,
           count(*) AS sample_size
    FROM stats
),
scored AS (SELECT *, (SELECT (delay_rate - mean_delay_rate) / stdev_delay_rate FROM summary) AS z FROM stats),
outliers AS (SELECT * EXCLUDE (z), abs(z) AS anomaly_score FROM scored WHERE abs(z) > 1.5 - 1e-9)"""


def delay_z_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Compute the z-score of each key's current delay rate relative to all keys.

    `z` uses the population standard deviation of the rates in `hub_window_stats`. Keys are weighted equally,
    regardless of event count.
    """
    scored = anomalies.add_z_scores(hub_window_stats(spark, data_dir, as_of, window))
    return scored.select(KEY, "event_count", "delay_rate", "z")


DELAY_Z_SCORES_SQL = f"""
WITH {_SCORED_SQL}
SELECT route_hub_key, event_count, delay_rate, CASE WHEN abs(z) <= 1e-9 THEN 0 ELSE z END AS z FROM scored
"""


def delay_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window: timedelta = WINDOW,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """List the keys whose current delay rate is an outlier, highest score first."""
    return anomalies.detect_delay_anomalies(
        hub_window_stats(spark, data_dir, as_of, window), z_threshold
    )


DELAY_ANOMALIES_SQL = f"WITH {_SCORED_SQL} SELECT * FROM outliers"


def anomaly_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window: timedelta = WINDOW,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return the current outliers, each with summary statistics across all keys.

    An outlier has an absolute z-score of at least `z_threshold`. If there are no outliers, a single summary-only
    row is returned to show that the check ran.
    """
    return anomalies.build_anomaly_report(
        hub_window_stats(spark, data_dir, as_of, window), as_of, z_threshold
    )


ANOMALY_REPORT_SQL = f"WITH {_SCORED_SQL} SELECT * FROM summary LEFT JOIN outliers ON window_end = generated_at"


def nested_anomaly_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window: timedelta = WINDOW,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return `anomaly_report` as one record, with its anomalies nested in descending score order."""
    return anomalies.nest_report(
        anomaly_report(spark, data_dir, as_of, window, z_threshold)
    )


def nested_hub_insights(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hub_id: str | None = None,
) -> DataFrame:
    """Return `hub_insights` with each hub's anomalies in a nested column."""
    stats = hub_window_stats(spark, data_dir, as_of)
    return anomalies.build_hub_insights(
        load(spark, data_dir, "shipment_alerts"), stats, as_of, hub_id
    )


def hub_insights(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    hub_id: str | None = None,
) -> DataFrame:
    """Return each hub's pooled delay rate, volume, alert count and anomaly summary, optionally filtered by `hub_id`.

    The rate and volume are aggregated from the latest alert of each of the hub's routes. `anomaly_count` and
    `top_anomaly_score` summarize the hub's rows in `anomaly_report`.
    """
    return nested_hub_insights(spark, data_dir, as_of, hub_id).drop("anomalies")


HUB_INSIGHTS_SQL = f"""
WITH {_SCORED_SQL}, {SNAPSHOTS_SQL}
SELECT hub_id,
       coalesce(sum(coalesce(delayed_events, 0)) / nullif(sum(total_events), 0), 0) AS delay_rate,
       coalesce(sum(total_events), 0)::BIGINT AS total_events,
       (SELECT count(*) FROM shipment_alerts a WHERE a.hub_id = s.hub_id) AS alerts,
       (SELECT generated_at FROM summary) AS generated_at, (SELECT mean_delay_rate FROM summary) AS mean_delay_rate,
       (SELECT stdev_delay_rate FROM summary) AS stdev_delay_rate, (SELECT sample_size FROM summary) AS sample_size,
       (SELECT count(*) FROM outliers o WHERE o.hub_id = s.hub_id) AS anomaly_count,
       (SELECT max(anomaly_score) FROM outliers o WHERE o.hub_id = s.hub_id) AS top_anomaly_score
FROM snapshots s WHERE hub_id IS NOT NULL GROUP BY hub_id
"""


def anomaly_history(
    spark: SparkSession,
    data_dir: str,
    window: timedelta = WINDOW,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Detect outliers in each tumbling window over the full history.

    Returns one row per window and outlier key, with the window's mean and standard deviation.
    """
    return anomalies.detect_historical_anomalies(
        load(spark, data_dir, "shipment_features"), window, z_threshold
    )


TUMBLING_WINDOW_STATS_SQL = """
SELECT route_hub_key, time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_ts) + INTERVAL 5 MINUTE AS window_end, max(hub_id) AS hub_id,
       count(*) AS event_count, count(*) FILTER (is_delayed) / count(*) AS delay_rate
FROM shipment_features WHERE route_hub_key IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2, 3
"""

ANOMALY_HISTORY_SQL = f"""
SELECT window_start, route_hub_key, event_count, delay_rate, count(*) OVER peers AS sample_size,
       avg(delay_rate) OVER peers AS mean_delay_rate, stddev_pop(delay_rate) OVER peers AS stdev_delay_rate,
       abs(delay_rate - mean_delay_rate) / stdev_delay_rate AS anomaly_score
FROM ({TUMBLING_WINDOW_STATS_SQL}) WINDOW peers AS (PARTITION BY window_start)
QUALIFY min(delay_rate) OVER peers < max(delay_rate) OVER peers AND anomaly_score > 1.5 - 1e-9
"""


def hub_incidents(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Detect hub incidents: the hours in which delays were well above the hub's daily seasonal baseline.

    Returns one row per incident, with its start and end. `score` is a log-likelihood ratio, which must exceed
    `penalty` for the period to count as an incident.
    """
    return incidents.detect_hub_incidents(
        load(spark, data_dir, "shipment_features"), penalty
    )
