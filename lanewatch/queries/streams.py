"""Queries that replay stored tables through the streaming jobs and return their output.

The input is delivered in several slices, and each job is stopped and resumed from its checkpoint during the replay.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.jobs.backfill import backfill
from lanewatch.operators.delays import KEY
from lanewatch.operators.insights import compute_kpi_overview, top_delays
from lanewatch.operators.messages import read_published
from lanewatch.plans.columns import with_summary
from lanewatch.plans.fanout import run_concurrently
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.queries.alerting import RUNNING_DELAY_STATS_SQL
from lanewatch.queries.outliers import TUMBLING_WINDOW_STATS_SQL
from lanewatch.queries.shipments import SCANS_SQL
from lanewatch.schemas import ALERT_SCHEMA, ALERT_TOPIC
from lanewatch.sources.stored import open_append_table, load, read_table
from lanewatch.sources.tables import DAY_COLUMN
from lanewatch.sources.topics import read_topics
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
from lanewatch.streaming.processor import ProcessorOutputs, start_processor
from lanewatch.streaming.replay import Replay, run_replay
from lanewatch.streaming.runner import DRAIN


def _create_job_folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return a job's output and checkpoint paths under a new scratch folder."""
    base_dir = create_scratch_folder(spark, purpose).path
    return f"{base_dir}/output", f"{base_dir}/checkpoint"


def shipment_stream_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main stream processor over the shipment log and return the alert messages it published.

    The job also forwards every raw payload, publishes each event's features and stores rejected messages.
    Returns one row per alert.
    """
    out_dir, checkpoint = _create_job_folders(spark, "processor")
    outputs = ProcessorOutputs(
        f"{out_dir}/raw",
        f"{out_dir}/rejects",
        f"{out_dir}/feature_json",
        f"{out_dir}/alert_json",
    )
    messages = Replay(load(spark, data_dir, "shipment_messages"))
    run_replay(partial(start_processor, messages.stream, outputs, checkpoint), messages)
    return read_published(
        read_topics(spark, outputs.alert_json, [ALERT_TOPIC]), ALERT_SCHEMA
    ).select("seq", *ALERT_SCHEMA.names)


def ingest_to_top_delays(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Ingest the shipment log, then query the stored tables for the top delays and KPIs.

    Returns the rows of `top_delays`, each with the counts of stored events, stored alerts and keys.
    """
    out_dir, checkpoint = _create_job_folders(spark, "platform")
    outputs = ProcessorOutputs(
        f"{out_dir}/raw",
        f"{out_dir}/rejects",
        feature_table=f"{out_dir}/features",
        alert_table=f"{out_dir}/alerts",
    )
    messages = Replay(load(spark, data_dir, "shipment_messages"))
    run_replay(partial(start_processor, messages.stream, outputs, checkpoint), messages)
    features = read_table(spark, "shipment_features", outputs.feature_table)
    alerts = read_table(spark, "shipment_alerts", outputs.alert_table)
    return with_summary(
        top_delays(alerts, limit),
        compute_kpi_overview(features, alerts).drop("last_event_ts"),
    )


def backfill_stream_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the first third of the shipment log into live tables, backfill the first two thirds, then resume.

    Both tables are compacted and read back once the stream finishes. Returns one row per stored event, with its
    alert counters if it triggered an alert.
    """
    out_dir, checkpoint = _create_job_folders(spark, "handover")
    outputs = ProcessorOutputs(
        f"{out_dir}/raw",
        f"{out_dir}/rejects",
        feature_table=f"{out_dir}/features",
        alert_table=f"{out_dir}/alerts",
    )
    messages = Replay(load(spark, data_dir, "shipment_messages"))
    start_job = partial(start_processor, messages.stream, outputs, checkpoint)
    for _ in range(messages.slices // 3):
        messages.deliver()
        start_job(every=DRAIN).awaitTermination()
    for _ in range(messages.slices // 3):
        messages.deliver()
    backfill(
        messages.delivered(),
        outputs.feature_table,
        outputs.alert_table,
        outputs.rejects,
    )
    run_replay(start_job, messages)

    features = open_append_table(spark, "shipment_features", outputs.feature_table)
    alerts = open_append_table(spark, "shipment_alerts", outputs.alert_table)
    run_concurrently(spark, [features.compact, alerts.compact])
    counters = alerts.read().select(
        "seq", "total_events", "delayed_events", "delay_rate"
    )
    return (
        features.read()
        .select("seq", KEY, "event_ts", "is_delayed")
        .join(counters, "seq", "left")
    )


def timeseries_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mixed JSON log to the feature and alert time-series tables and return their union, tagged by `kind`.

    Returns one row per accepted message. For alerts, `shipment_id`, `status` and `event_ts` describe the
    triggering event.
    """
    out_dir, checkpoint = _create_job_folders(spark, "sink")
    target_paths = f"{out_dir}/features", f"{out_dir}/alerts", f"{out_dir}/rejects"
    messages = Replay(load(spark, data_dir, "processed_messages"))
    run_replay(
        partial(
            landing.start_timeseries_sink, messages.stream, *target_paths, checkpoint
        ),
        messages,
    )

    event_columns = ["shipment_id", "status", "event_ts"]
    shared_columns = ["route_id", "hub_id", KEY, *event_columns]
    features = read_table(spark, "shipment_features", target_paths[0]).select(
        "seq",
        F.lit("feature").alias("kind"),
        *shared_columns,
        "eta_baseline_minutes",
        "is_delayed",
    )
    alerts = read_table(spark, "shipment_alerts", target_paths[1]).withColumnsRenamed(
        {f"last_{c}": c for c in event_columns}
    )
    return features.unionByName(
        alerts.drop(DAY_COLUMN).withColumn("kind", F.lit("alert")),
        allowMissingColumns=True,
    )


def gps_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the framed GPS log into a typed table.

    Returns one row per valid message, with its values unchanged. Invalid messages are stored as rejects.
    """
    out_dir, checkpoint = _create_job_folders(spark, "gps")
    points_path = f"{out_dir}/points"
    rejects_path = f"{out_dir}/rejects"
    messages = Replay(load(spark, data_dir, "gps_messages"))
    run_replay(
        partial(
            landing.start_gps_ingest,
            messages.stream,
            points_path,
            rejects_path,
            checkpoint,
        ),
        messages,
    )
    return read_table(spark, "gps_points", points_path).drop(DAY_COLUMN)


def stream_metrics_exporter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the shipment, delay and alert counters and the rate gauge from the mixed JSON log.

    Returns one row per series. `detail` holds the status or alert type where applicable, and missing labels
    default to `unknown`.
    """
    out_dir, checkpoint = _create_job_folders(spark, "metrics")
    messages = Replay(load(spark, data_dir, "processed_messages"))
    run_replay(
        partial(
            monitoring.start_metrics_exporter, messages.stream, out_dir, checkpoint
        ),
        messages,
    )
    return monitoring.event_metrics_table(spark, out_dir).read()


def stream_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each key's updated counters and delay rate for every event.

    The output matches `compute_running_delay_stats`.
    """
    out_dir, checkpoint = _create_job_folders(spark, "delay-stats")
    events = Replay(
        load(spark, data_dir, "shipment_features").select("seq", KEY, "is_delayed")
    )
    run_replay(
        partial(running_rates.start_delay_stats, events.stream, out_dir, checkpoint),
        events,
    )
    return running_rates.delay_stats_table(spark, out_dir).read()


STREAM_DELAY_STATS_SQL = RUNNING_DELAY_STATS_SQL


def stream_online_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of delays as events arrive, using each key's running delay rate as the baseline.

    Returns one row per event where `recent_rate`, a moving average over roughly the last ten events, is at least
    1.5 standard deviations above the key's `delay_rate`.
    """
    out_dir, checkpoint = _create_job_folders(spark, "bursts")
    events = Replay(
        load(spark, data_dir, "shipment_features").select("seq", KEY, "is_delayed")
    )
    run_replay(
        partial(running_rates.start_burst_signals, events.stream, out_dir, checkpoint),
        events,
    )
    return running_rates.bursts_table(spark, out_dir).read()


def stream_hub_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain five-minute tumbling window statistics per key, updating them as late events arrive.

    Returns one row per key and window. Allowed lateness is unbounded, so windows are never finalized.
    """
    out_dir, checkpoint = _create_job_folders(spark, "hub-windows")
    events = Replay(
        load(spark, data_dir, "shipment_features").select(
            "seq", KEY, "hub_id", "event_ts", "is_delayed"
        )
    )
    run_replay(
        partial(windows.start_hub_windows, events.stream, out_dir, checkpoint), events
    )
    return windows.hub_windows_table(spark, out_dir).read()


STREAM_HUB_WINDOWS_SQL = TUMBLING_WINDOW_STATS_SQL


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each five-minute window of the shipment log once, after a ten-minute watermark delay.

    Time advances with the broker timestamp. Events that arrive after their window closes are not counted, and
    windows that are still open are not emitted.
    """
    out_dir, checkpoint = _create_job_folders(spark, "closed-windows")
    messages = Replay(load(spark, data_dir, "shipment_messages"), order="broker_ts")
    run_replay(
        partial(windows.start_closed_windows, messages.stream, out_dir, checkpoint),
        messages,
    )
    return windows.closed_windows_table(spark, out_dir).read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate shipment events that producers have resent.

    Duplicates match on all decoded fields, and the first to arrive is kept. Events over a day late are dropped.
    """
    out_dir, checkpoint = _create_job_folders(spark, "unique-events")
    messages = Replay(load(spark, data_dir, "shipment_messages"), order="broker_ts")
    run_replay(
        partial(resends.start_drop_resends, messages.stream, out_dir, checkpoint),
        messages,
    )
    return resends.unique_events_table(spark, out_dir).read()


def stream_gps_shipment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shipment event to that shipment's GPS points from the preceding 30 minutes.

    Returns one row per event and matching point. Either side may arrive first, and each may be up to a day late.
    """
    out_dir, checkpoint = _create_job_folders(spark, "positions")
    events = Replay(load(spark, data_dir, "shipment_messages"), order="broker_ts")
    points = Replay(
        load(spark, data_dir, "gps_messages"), order="broker_ts", slices=events.slices
    )
    run_replay(
        partial(
            positions.start_position_join,
            events.stream,
            points.stream,
            out_dir,
            checkpoint,
        ),
        events,
        points,
    )
    return positions.positions_table(spark, out_dir).read()


def stream_shipment_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each shipment's current status and hub.

    Returns each shipment's latest scan by event time, with an `ever_delayed` flag.
    """
    out_dir, checkpoint = _create_job_folders(spark, "tracker")
    events = Replay(
        load(spark, data_dir, "shipment_features").drop(KEY, "eta_baseline_minutes")
    )
    run_replay(
        partial(tracker.start_shipment_tracker, events.stream, out_dir, checkpoint),
        events,
    )
    return tracker.tracking_table(spark, out_dir).read()


STREAM_SHIPMENT_TRACKER_SQL = f"""
SELECT shipment_id, route_id, hub_id, status, event_ts, seq,
       count(*) FILTER (is_delayed) OVER (PARTITION BY shipment_id) > 0 AS ever_delayed
FROM {SCANS_SQL} QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts DESC, seq DESC) = 1
"""


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's GPS points.

    Returns one row per session. A session ends after 30 minutes of inactivity. A late point can extend a session
    or merge two sessions.
    """
    out_dir, checkpoint = _create_job_folders(spark, "sessions")
    points = Replay(
        load(spark, data_dir, "gps_points").select("seq", "device_id", "event_ts")
    )
    run_replay(
        partial(sessions.start_device_sessions, points.stream, out_dir, checkpoint),
        points,
    )
    return sessions.sessions_table(spark, out_dir).read()


STREAM_DEVICE_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT seq, device_id, event_ts FROM gps_points WHERE device_id <> '')
),
numbered AS (SELECT *, sum((opens IS TRUE)::INT) OVER (PARTITION BY device_id ORDER BY event_ts) AS n FROM marked)
SELECT device_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS points
FROM numbered GROUP BY device_id, n
"""


def stream_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live KPIs over the event and alert streams, using approximate distinct counts."""
    out_dir, checkpoint = _create_job_folders(spark, "live-kpis")
    events = Replay(
        load(spark, data_dir, "shipment_features").select(
            "seq", KEY, "shipment_id", "event_ts"
        )
    )
    alerts = Replay(
        load(spark, data_dir, "shipment_alerts").select("seq"), slices=events.slices
    )
    run_replay(
        partial(
            monitoring.start_live_kpis,
            events.stream,
            alerts.stream,
            out_dir,
            checkpoint,
        ),
        events,
        alerts,
    )
    return monitoring.live_kpis_table(spark, out_dir).read()
