"""Queries for the counters and gauges that the platform exports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.refresh import (
    extend_metric_history,
    gauges_table,
    metric_history_table,
    refresh_gauges,
)
from lanewatch.operators import metrics
from lanewatch.operators.broker import LOOKBACK, SCRAPE_INTERVAL, filter_lookback
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.queries.period import AS_OF, AS_OF_SQL
from lanewatch.sources.stored import load
from lanewatch.sources.tables import DAY_COLUMN

_PLACE_SQL = """
coalesce(nullif(route_id, ''), 'unknown') AS route_id, coalesce(nullif(hub_id, ''), 'unknown') AS hub_id"""

SNAPSHOTS_SQL = """
snapshots AS (
    SELECT * FROM shipment_alerts
    QUALIFY row_number() OVER (PARTITION BY route_hub_key ORDER BY last_event_ts DESC NULLS FIRST, seq DESC) = 1
)"""


def shipment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored events per route, hub and status."""
    return metrics.compute_shipment_counters(load(spark, data_dir, "shipment_features"))


SHIPMENT_COUNTERS_SQL = f"""
SELECT {_PLACE_SQL}, coalesce(nullif(status, ''), 'unknown') AS status, count(*) AS n
FROM shipment_features GROUP BY 1, 2, 3
"""


def delayed_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delayed events per route and hub."""
    return metrics.compute_delayed_counters(load(spark, data_dir, "shipment_features"))


DELAYED_COUNTERS_SQL = f"SELECT {_PLACE_SQL}, count(*) AS n FROM shipment_features WHERE is_delayed GROUP BY 1, 2"


def alert_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored alerts per route, hub and type."""
    return metrics.compute_alert_counters(load(spark, data_dir, "shipment_alerts"))


ALERT_COUNTERS_SQL = f"""
SELECT {_PLACE_SQL}, coalesce(nullif(alert_type, ''), 'unknown') AS alert_type, count(*) AS n
FROM shipment_alerts GROUP BY 1, 2, 3
"""


def latest_rate_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delay rate per route and hub, by arrival order."""
    return metrics.compute_latest_rate_gauge(load(spark, data_dir, "shipment_alerts"))


LATEST_RATE_GAUGE_SQL = f"""
SELECT {_PLACE_SQL}, last(delay_rate ORDER BY seq) AS delay_rate
FROM shipment_alerts WHERE delay_rate IS NOT NULL GROUP BY 1, 2
"""


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-count gauge for each stored table."""
    features = load(spark, data_dir, "shipment_features")
    alerts = load(spark, data_dir, "shipment_alerts")
    return metrics.count_table_rows(features, alerts)


TABLE_ROW_COUNTS_SQL = """
SELECT 'shipment_features_rows' AS metric, count(*)::DOUBLE AS metric_value FROM shipment_features
UNION ALL SELECT 'shipment_alerts_rows', count(*) FROM shipment_alerts
"""


def snapshot_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rate and total event count from each key's single latest alert."""
    return metrics.compute_snapshot_gauges(load(spark, data_dir, "shipment_alerts"))


SNAPSHOT_GAUGES_SQL = f"""
WITH {SNAPSHOTS_SQL},
labelled AS (
    SELECT coalesce(s.route_hub_key, '') AS route_hub_key, coalesce(route_id, '') AS route_id,
           coalesce(hub_id, '') AS hub_id, coalesce(delay_rate, 0) AS delay_rate,
           coalesce(total_events, 0)::BIGINT AS total_events, s.route_hub_key IS NULL AS had_no_key
    FROM snapshots s
)
SELECT * EXCLUDE (had_no_key) FROM labelled
QUALIFY row_number() OVER (PARTITION BY route_hub_key, route_id, hub_id ORDER BY had_no_key DESC) = 1
"""


def table_metrics_exporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table gauges once and return the published values.

    Includes a row count per table, plus the delay rate and total event count for each key with alerts.
    """
    output_path = create_scratch_folder(spark, "gauges").path
    refresh_gauges(
        load(spark, data_dir, "shipment_features"),
        load(spark, data_dir, "shipment_alerts"),
        output_path,
    )
    return gauges_table(spark, output_path).read()


TABLE_METRICS_EXPORTER_SQL = f"""
WITH gauges AS ({SNAPSHOT_GAUGES_SQL})
SELECT metric, '' AS route_hub_key, '' AS route_id, '' AS hub_id, metric_value FROM ({TABLE_ROW_COUNTS_SQL})
UNION ALL SELECT 'route_hub_delay_rate', route_hub_key, route_id, hub_id, delay_rate FROM gauges
UNION ALL SELECT 'route_hub_total_events', route_hub_key, route_id, hub_id, total_events FROM gauges
"""


def metric_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the samples of all eight metric families in long format."""
    features = load(spark, data_dir, "shipment_features")
    alerts = load(spark, data_dir, "shipment_alerts")
    return metrics.build_metric_snapshot(features, alerts, as_of)


METRIC_SNAPSHOT_SQL = f"""
SELECT {AS_OF_SQL} AS sample_ts, * FROM (
    SELECT replace(metric, 'route_hub_delay_rate', 'snapshot_delay_rate') AS metric, route_hub_key, route_id, hub_id,
           '' AS detail, metric_value
    FROM ({TABLE_METRICS_EXPORTER_SQL})
    UNION ALL SELECT 'shipments_total', '', route_id, hub_id, status, n FROM ({SHIPMENT_COUNTERS_SQL})
    UNION ALL SELECT 'shipments_delayed_total', '', route_id, hub_id, '', n FROM ({DELAYED_COUNTERS_SQL})
    UNION ALL SELECT 'alerts_total', '', route_id, hub_id, alert_type, n FROM ({ALERT_COUNTERS_SQL})
    UNION ALL SELECT 'route_hub_delay_rate', '', route_id, hub_id, '', delay_rate FROM ({LATEST_RATE_GAUGE_SQL})
)
"""


def metric_exposition(
    spark: SparkSession, data_dir: str, prefix: str = metrics.METRIC_PREFIX
) -> DataFrame:
    """Render all eight metric families in the Prometheus text exposition format, with HELP and TYPE lines."""
    return metrics.format_prometheus_lines(metric_snapshot(spark, data_dir), prefix)


def platform_metric_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Backfill 15-second snapshots of all eight metric families over `lookback` and return the stored history.

    Returns one row per timestamp and series. Each snapshot covers rows whose event time is null or at or before
    the snapshot time. The backfill consists of two runs that overlap by one snapshot, which is stored only once.
    """
    tables = load(spark, data_dir, "shipment_features"), load(
        spark, data_dir, "shipment_alerts"
    )
    output_path = create_scratch_folder(spark, "metric-history").path
    start_ts = as_of - lookback
    midpoint_ts = start_ts + lookback // SCRAPE_INTERVAL // 2 * SCRAPE_INTERVAL
    for time_range in ((start_ts, midpoint_ts), (midpoint_ts, as_of)):
        extend_metric_history(*tables, output_path, *time_range)
    return filter_lookback(
        metric_history_table(spark, output_path).read(), as_of, lookback
    ).drop(DAY_COLUMN)


PLATFORM_METRIC_HISTORY_SQL = f"""
WITH scrapes AS (SELECT {AS_OF_SQL} - n * INTERVAL 15 SECOND AS sample_ts FROM range(61) AS numbers(n)),
features AS (FROM scrapes JOIN shipment_features ON coalesce(event_ts, '-infinity') <= sample_ts),
alerts AS (FROM scrapes JOIN shipment_alerts ON coalesce(last_event_ts, '-infinity') <= sample_ts),
newest AS (
    SELECT sample_ts, coalesce(a.route_hub_key, '') AS label, coalesce(route_id, '') AS route,
           coalesce(hub_id, '') AS hub, coalesce(delay_rate, 0) AS rate, coalesce(total_events, 0) AS total,
           a.route_hub_key IS NULL AS had_no_key
    FROM alerts a QUALIFY row_number() OVER (
        PARTITION BY sample_ts, a.route_hub_key ORDER BY last_event_ts DESC NULLS FIRST, seq DESC
    ) = 1
),
gauges AS (
    FROM newest QUALIFY row_number() OVER (PARTITION BY sample_ts, label, route, hub ORDER BY had_no_key DESC) = 1
)
SELECT sample_ts, 'snapshot_delay_rate' AS metric, label AS route_hub_key, route AS route_id, hub AS hub_id,
       '' AS detail, rate AS metric_value
FROM gauges
UNION ALL SELECT sample_ts, 'route_hub_total_events', label, route, hub, '', total FROM gauges
UNION ALL SELECT sample_ts, 'shipment_features_rows', '', '', '', '', count(seq)
          FROM scrapes LEFT JOIN features USING (sample_ts) GROUP BY 1
UNION ALL SELECT sample_ts, 'shipment_alerts_rows', '', '', '', '', count(seq)
          FROM scrapes LEFT JOIN alerts USING (sample_ts) GROUP BY 1
UNION ALL SELECT sample_ts, 'shipments_total', '', {_PLACE_SQL}, coalesce(nullif(status, ''), 'unknown'), count(*)
          FROM features GROUP BY 1, 4, 5, 6
UNION ALL SELECT sample_ts, 'shipments_delayed_total', '', {_PLACE_SQL}, '', count(*)
          FROM features WHERE is_delayed GROUP BY 1, 4, 5
UNION ALL SELECT sample_ts, 'alerts_total', '', {_PLACE_SQL}, coalesce(nullif(alert_type, ''), 'unknown'), count(*)
          FROM alerts GROUP BY 1, 4, 5, 6
UNION ALL SELECT sample_ts, 'route_hub_delay_rate', '', {_PLACE_SQL}, '', arg_max(delay_rate, seq)
          FROM alerts WHERE delay_rate IS NOT NULL GROUP BY 1, 4, 5
"""
