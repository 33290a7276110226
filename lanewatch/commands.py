"""Entry points for the deployed jobs. Each takes its input and output locations.

A `source` is `kafka://host:port` or a folder of messages. A table is a folder or a `jdbc:` URL. The
CLI exposes every function in this module as a subcommand, with its parameters as options.

A job that reads a single log consumes all messages in a folder unless a `topic` is given. `batch_limit` is the
maximum number of messages per commit and does not affect the results.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewatch.functions.times import resolve_as_of
from lanewatch.jobs import backfill, compaction, delay_state, refresh
from lanewatch.models.delivery_time import DeliveryTimeModel
from lanewatch.models.unusual_journeys import (
    JourneyAnomalyModel,
    compute_journey_signals,
)
from lanewatch.models.visit_delay import VisitDelayModel
from lanewatch.operators import metric_history, metrics
from lanewatch.operators.anomalies import WINDOW
from lanewatch.operators.broker import LOOKBACK, SCRAPE_INTERVAL
from lanewatch.operators.delays import KEY, AlertRule
from lanewatch.operators.gps import DROPOUT_THRESHOLD
from lanewatch.operators.journeys import build_shipment_journeys
from lanewatch.schemas import ALERT_TOPIC, FEATURE_TOPIC, GPS_TOPIC, SHIPMENT_TOPIC
from lanewatch.sources.stored import (
    filter_time_range,
    open_append_table,
    read_table,
    stream_table,
)
from lanewatch.sources.topics import (
    read_topics,
    stream_folder,
    stream_deduplicated_topics,
    stream_topics,
    resolve_topics,
)
from lanewatch.streaming import (
    landing,
    monitoring,
    positions,
    resends,
    running_rates,
    sessions,
    tracker,
    windows,
)
from lanewatch.streaming.partition_merge import (
    PARTITIONED_MESSAGE_SCHEMA,
    PartitionMerge,
    merged_table,
)
from lanewatch.streaming.processor import ProcessorOutputs, start_processor
from lanewatch.streaming.runner import COMMIT_INTERVAL, DRAIN
from lanewatch.streaming.takeover import COMMIT_ROWS, start_takeover

# Maps each command to the function that opens its `target` table.
_TARGET_TABLES = {
    "export-metrics": monitoring.event_metrics_table,
    "close-windows": windows.closed_windows_table,
    "drop-resends": resends.unique_events_table,
    "join-positions": positions.positions_table,
    "track-delay-rates": running_rates.delay_stats_table,
    "track-bursts": running_rates.bursts_table,
    "track-windows": windows.hub_windows_table,
    "track-shipments": tracker.tracking_table,
    "track-devices": sessions.sessions_table,
    "track-kpis": monitoring.live_kpis_table,
    "compact-features": compaction.compacted_table,
    "merge-delay-state": delay_state.delay_state_table,
    "refresh-gauges": refresh.gauges_table,
    "refresh-dashboard": refresh.tiles_table,
    "refresh-watch-list": refresh.watch_list_table,
    "store-metric-history": refresh.metric_history_table,
    "merge-partitions": merged_table,
}


def process_shipments(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    raw: str,
    rejects: str,
    feature_json: str,
    alert_json: str,
    min_events: int = AlertRule.min_events,
    threshold: float = AlertRule.threshold,
    topic: str | None = None,
    batch_limit: int | None = None,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Process shipment messages into raw copies, feature JSON and alert JSON."""
    messages = stream_topics(
        spark, source, resolve_topics(source, topic, SHIPMENT_TOPIC), batch_limit
    )
    outputs = ProcessorOutputs(
        raw, rejects, feature_json=feature_json, alert_json=alert_json
    )
    return start_processor(
        messages,
        outputs,
        checkpoint,
        AlertRule(min_events, threshold),
        every,
        batch_limit,
    )


def process_and_store(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    raw: str,
    rejects: str,
    features: str,
    alerts: str,
    min_events: int = AlertRule.min_events,
    threshold: float = AlertRule.threshold,
    topic: str | None = None,
    batch_limit: int | None = None,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Process shipment messages and write directly to the feature and alert tables in a single job."""
    messages = stream_topics(
        spark, source, resolve_topics(source, topic, SHIPMENT_TOPIC), batch_limit
    )
    outputs = ProcessorOutputs(raw, rejects, feature_table=features, alert_table=alerts)
    return start_processor(
        messages,
        outputs,
        checkpoint,
        AlertRule(min_events, threshold),
        every,
        batch_limit,
    )


def store_timeseries(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    features: str,
    alerts: str,
    rejects: str,
    batch_limit: int | None = None,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Write the feature and alert JSON topics to their time-series tables."""
    messages = stream_deduplicated_topics(
        spark, source, [FEATURE_TOPIC, ALERT_TOPIC], batch_limit
    )
    return landing.start_timeseries_sink(
        messages, features, alerts, rejects, checkpoint, every, batch_limit
    )


def append_to_existing(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    features: str,
    alerts: str,
    rejects: str,
    batch_limit: int | None = COMMIT_ROWS,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Append the feature and alert JSON topics to existing tables that have a serial id instead of seq."""
    messages = stream_deduplicated_topics(spark, source, [FEATURE_TOPIC, ALERT_TOPIC])
    return start_takeover(
        messages, features, alerts, rejects, checkpoint, every, batch_limit
    )


def store_gps(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    points: str,
    rejects: str,
    topic: str | None = None,
    batch_limit: int | None = None,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Ingest GPS messages as typed points."""
    messages = stream_topics(
        spark, source, resolve_topics(source, topic, GPS_TOPIC), batch_limit
    )
    return landing.start_gps_ingest(
        messages, points, rejects, checkpoint, every, batch_limit
    )


def export_metrics(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str,
    feature_topic: str = FEATURE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
    batch_limit: int | None = None,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Maintain the shipment, delay and alert counters and the rate gauge from the JSON topics.

    The counters are sums, so all new messages in a folder are processed in one commit regardless of `batch_limit`.
    """
    messages = stream_deduplicated_topics(
        spark, source, [feature_topic, alert_topic], batch_limit
    )
    return monitoring.start_metrics_exporter(
        messages, target, checkpoint, feature_topic, alert_topic, every
    )


def close_windows(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str,
    window: timedelta = WINDOW,
    wait: timedelta = windows.GRACE_PERIOD,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Emit each shipment delay window once, after a grace period for late events."""
    messages = stream_topics(
        spark, source, resolve_topics(source, None, SHIPMENT_TOPIC)
    )
    return windows.start_closed_windows(
        messages, target, checkpoint, window, wait, every
    )


def drop_resends(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    target: str,
    max_lateness: timedelta = resends.MAX_LATENESS,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Deduplicate the shipment event stream."""
    messages = stream_topics(
        spark, source, resolve_topics(source, None, SHIPMENT_TOPIC)
    )
    return resends.start_drop_resends(messages, target, checkpoint, max_lateness, every)


def join_positions(
    spark: SparkSession,
    shipment_source: str,
    gps_source: str,
    checkpoint: str,
    target: str,
    salts: int = positions.SALT_BUCKETS,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Join shipment events to the GPS positions reported in the preceding 30 minutes."""
    # Two logs that share a source can only be distinguished by topic.
    events, points = (
        stream_topics(
            spark,
            source,
            resolve_topics(
                source, topic if shipment_source == gps_source else None, topic
            ),
        )
        for source, topic in (
            (shipment_source, SHIPMENT_TOPIC),
            (gps_source, GPS_TOPIC),
        )
    )
    return positions.start_position_join(
        events, points, target, checkpoint, every, salts
    )


def merge_partitions(
    spark: SparkSession,
    source: str,
    partitions: int,
    checkpoint: str,
    target: str,
    rejects: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Assign per-key sequence numbers across log partitions, from a folder with partition_no, log_offset and log_ts."""
    messages = stream_folder(spark, source, PARTITIONED_MESSAGE_SCHEMA)
    return PartitionMerge(spark, partitions, target, rejects, checkpoint).start(
        messages, every
    )


def finish_merge(
    spark: SparkSession,
    source: str,
    partitions: int,
    checkpoint: str,
    target: str,
    rejects: str,
) -> None:
    """Run merge-partitions to the end of a complete log, then flush its buffered events."""
    merge_partitions(
        spark, source, partitions, checkpoint, target, rejects, DRAIN
    ).awaitTermination()
    PartitionMerge(spark, partitions, target, rejects, checkpoint).finish()


def track_delay_rates(
    spark: SparkSession,
    features: str,
    checkpoint: str,
    target: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Stream a features folder and emit the running per-key delay rate for every event."""
    events = stream_table(spark, "shipment_features", features)
    return running_rates.start_delay_stats(events, target, checkpoint, every)


def track_bursts(
    spark: SparkSession,
    features: str,
    checkpoint: str,
    target: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Stream a features folder and detect bursts of delays."""
    events = stream_table(spark, "shipment_features", features)
    return running_rates.start_burst_signals(events, target, checkpoint, every)


def track_windows(
    spark: SparkSession,
    features: str,
    checkpoint: str,
    target: str,
    window: timedelta = WINDOW,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Stream a features folder and maintain window statistics, updating them as late events arrive."""
    events = stream_table(spark, "shipment_features", features)
    return windows.start_hub_windows(events, target, checkpoint, window, every)


def track_shipments(
    spark: SparkSession,
    features: str,
    checkpoint: str,
    target: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Stream a features folder and maintain each shipment's current status."""
    return tracker.start_shipment_tracker(
        stream_table(spark, "shipment_features", features), target, checkpoint, every
    )


def track_devices(
    spark: SparkSession,
    points: str,
    checkpoint: str,
    target: str,
    gap: timedelta = DROPOUT_THRESHOLD,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Stream a folder of GPS points and maintain each device's reporting sessions."""
    return sessions.start_device_sessions(
        stream_table(spark, "gps_points", points), target, checkpoint, gap, every
    )


def track_kpis(
    spark: SparkSession,
    features: str,
    alerts: str,
    checkpoint: str,
    target: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Stream the features and alerts folders and maintain live KPIs."""
    streams = stream_table(spark, "shipment_features", features), stream_table(
        spark, "shipment_alerts", alerts
    )
    return monitoring.start_live_kpis(*streams, target, checkpoint, every)


def backfill_tables(
    spark: SparkSession,
    source: str,
    features: str,
    alerts: str,
    rejects: str,
    min_events: int = AlertRule.min_events,
    threshold: float = AlertRule.threshold,
    topic: str | None = None,
) -> None:
    """Rebuild the features and alerts folders from the full shipment log. A stopped stream can resume afterwards."""
    messages = read_topics(spark, source, resolve_topics(source, topic, SHIPMENT_TOPIC))
    backfill.backfill(
        messages, features, alerts, rejects, AlertRule(min_events, threshold)
    )


def compact_table(spark: SparkSession, name: str, table: str) -> None:
    """Compact a live table, such as shipment_features, into large files by day. Safe while its stream is running."""
    open_append_table(spark, name, table).compact()


def compact_features(spark: SparkSession, features: str, target: str) -> None:
    """Rewrite the features table with duplicate rows removed."""
    compaction.compact_features(
        read_table(spark, "shipment_features", features), target
    )


def merge_delay_state(spark: SparkSession, features: str, target: str) -> None:
    """Merge one batch of events into the table of per-key delay counters."""
    delay_state.merge_load(read_table(spark, "shipment_features", features), target)


def refresh_gauges(
    spark: SparkSession, features: str, alerts: str, target: str
) -> None:
    """Publish the row-count and snapshot gauges for the stored tables."""
    tables = read_table(spark, "shipment_features", features), read_table(
        spark, "shipment_alerts", alerts
    )
    refresh.refresh_gauges(*tables, target)


def write_metric_text(
    spark: SparkSession,
    features: str,
    alerts: str,
    target: str,
    prefix: str = metrics.METRIC_PREFIX,
) -> None:
    """Publish all metrics for the stored tables in Prometheus text format, overwriting the previous output."""
    tables = read_table(spark, "shipment_features", features), read_table(
        spark, "shipment_alerts", alerts
    )
    refresh.refresh_metric_text(metrics.build_metric_snapshot(*tables), target, prefix)


def write_counter_text(
    spark: SparkSession, counters: str, target: str, prefix: str = metrics.METRIC_PREFIX
) -> None:
    """Like write-metric-text, but for the live counters in the target table of export-metrics."""
    live_counters = monitoring.event_metrics_table(spark, counters).read()
    refresh.refresh_metric_text(
        live_counters.withColumn(KEY, F.lit("")), target, prefix
    )


def store_metric_history(
    spark: SparkSession,
    features: str,
    alerts: str,
    target: str,
    first: datetime | None = None,
    last: datetime | None = None,
    step: timedelta = SCRAPE_INTERVAL,
) -> None:
    """Snapshot all metrics into a history table at each `step` from `first` to `last` (default: once, as of now)."""
    tables = read_table(spark, "shipment_features", features), read_table(
        spark, "shipment_alerts", alerts
    )
    last = resolve_as_of(last)
    refresh.extend_metric_history(*tables, target, first or last, last, step)


def chart_metric(
    spark: SparkSession,
    history: str,
    metric: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    summed: bool = False,
) -> DataFrame:
    """Return one metric's data points from the target table of store-metric-history, per series or summed."""
    samples = refresh.metric_history_table(spark, history).read()
    return metric_history.get_metric_history(samples, metric, as_of, lookback, summed)


def refresh_watch_list(
    spark: SparkSession,
    features: str,
    alerts: str,
    routes: str,
    target: str,
    as_of: datetime | None = None,
) -> None:
    """Publish each open shipment's remaining hubs with their current risk, by default as of now."""
    tables = read_table(spark, "shipment_features", features), read_table(
        spark, "shipment_alerts", alerts
    )
    refresh.refresh_watch_list(
        *tables, read_table(spark, "route_catalog", routes), target, as_of
    )


def refresh_dashboard(
    spark: SparkSession,
    samples: str,
    target: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Publish the broker dashboard's tiles and charts, by default as of now."""
    refresh.refresh_dashboard(
        read_table(spark, "metric_samples", samples), target, as_of, lookback
    )


def read_target(spark: SparkSession, command: str, target: str) -> DataFrame:
    """Read the current rows that another command, such as track-shipments, keeps in its target."""
    if command not in _TARGET_TABLES:
        raise ValueError(f"command must be one of {', '.join(_TARGET_TABLES)}")
    return _TARGET_TABLES[command](spark, target).read()


def score_visits(
    spark: SparkSession, features: str, model: str, since: datetime
) -> DataFrame:
    """Predict the delay probability of hub visits using a model saved by the `next_hub_delay_model` query."""
    return VisitDelayModel.load(spark, model).score(
        read_table(spark, "shipment_features", features), since
    )


def score_deliveries(
    spark: SparkSession, features: str, model: str, since: datetime
) -> DataFrame:
    """Predict transit times for new shipments using a model saved by the `delivery_time_model` query."""
    journeys = build_shipment_journeys(read_table(spark, "shipment_features", features))
    return DeliveryTimeModel.load(spark, model).predict(
        filter_time_range(journeys, "created_at", start=resolve_as_of(since))
    )


def score_journeys(
    spark: SparkSession, features: str, points: str, model: str
) -> DataFrame:
    """Compute shipment anomaly scores using a model saved by the `learned_telemetry_anomalies` query."""
    tables = read_table(spark, "shipment_features", features), read_table(
        spark, "gps_points", points
    )
    return JourneyAnomalyModel.load(spark, model).score(
        compute_journey_signals(*tables)
    )
