"""Refresh the monitoring outputs: gauges, Prometheus text, metric history, the watch list and the broker dashboard.

Each table is replaced atomically. A refresh drops series that no longer exist, and a failed
refresh leaves the previous rows in place.
"""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

from lanewatch.functions.times import resolve_as_of
from lanewatch.operators.broker import (
    LOOKBACK,
    SCRAPE_INTERVAL,
    SERIES_KEYS,
    build_dashboard_tiles,
    get_metric_series,
)
from lanewatch.operators.metric_history import SAMPLE_SCHEMA, build_metric_snapshots
from lanewatch.operators.metrics import (
    METRIC_PREFIX,
    TABLE_GAUGE_SCHEMA,
    format_prometheus_lines,
    compute_table_gauges,
)
from lanewatch.operators.risk import compute_open_shipment_risk
from lanewatch.plans.fanout import run_concurrently
from lanewatch.schemas import make_schema
from lanewatch.sources.folders import Folder, OwnedFolder
from lanewatch.sources.stored import filter_time_range
from lanewatch.sources.tables import VERSION, AppendTable, SnapshotTable

_TILE_SCHEMA = make_schema(
    panel=StringType(),
    instance_name=StringType(),
    legend=StringType(),
    sample_ts=TimestampType(),
    panel_value=DoubleType(),
    band=StringType(),
)
_CHART_POINT_SCHEMA = make_schema(
    **dict.fromkeys(SERIES_KEYS, StringType()),
    sample_ts=TimestampType(),
    legend=StringType(),
    sample_value=DoubleType(),
)
_WATCH_LIST_SCHEMA = make_schema(
    shipment_id=StringType(),
    stop_no=IntegerType(),
    **dict.fromkeys(("route_id", "last_hub_id", "hub_id"), StringType()),
    current_delay_rate=DoubleType(),
    risk_score=DoubleType(),
    severity=StringType(),
)


def gauges_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the snapshot table written by `refresh_gauges`."""
    return SnapshotTable(spark, target, TABLE_GAUGE_SCHEMA)


def refresh_gauges(features: DataFrame, alerts: DataFrame, target: str) -> None:
    """Publish the row counts of `features` and `alerts`, and the per-key snapshot gauges."""
    gauges_table(features.sparkSession, target).replace(
        compute_table_gauges(features, alerts)
    )


def refresh_metric_text(
    snapshot: DataFrame, target: str, prefix: str = METRIC_PREFIX
) -> None:
    """Publish samples as Prometheus text in the next `target/version=N` folder. Its part files form one document."""
    folder = Folder(snapshot.sparkSession, target)
    staging_folder = OwnedFolder(
        snapshot.sparkSession, f"{folder.path}/_staging/{uuid4().hex}"
    )
    format_prometheus_lines(snapshot, prefix).select("line").write.mode("append").text(
        staging_folder.path
    )
    staging_folder.publish(
        folder / f"{VERSION}={max(folder.numbers(VERSION), default=-1) + 1}"
    )


def metric_history_table(spark: SparkSession, target: str) -> AppendTable:
    """Return the table that `extend_metric_history` appends to."""
    return AppendTable(spark, target, SAMPLE_SCHEMA, day_of="sample_ts")


def extend_metric_history(
    features: DataFrame,
    alerts: DataFrame,
    target: str,
    start: datetime,
    end: datetime,
    every: timedelta = SCRAPE_INTERVAL,
) -> None:
    """Append the metric snapshots from `start` to `end`, skipping timestamps that are already stored."""
    history = metric_history_table(features.sparkSession, target)
    existing_timestamps = filter_time_range(
        history.read(), "sample_ts", resolve_as_of(start), resolve_as_of(end) + every
    ).select("sample_ts")
    snapshots = build_metric_snapshots(features, alerts, start, end, every)
    history.append(
        snapshots.join(existing_timestamps.distinct(), "sample_ts", "anti"),
        history.last_batch() + 1,
    )


def watch_list_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the snapshot table written by `refresh_watch_list`."""
    return SnapshotTable(spark, target, _WATCH_LIST_SCHEMA)


def refresh_watch_list(
    features: DataFrame,
    alerts: DataFrame,
    routes: DataFrame,
    target: str,
    as_of: datetime | None = None,
) -> None:
    """Publish the remaining hubs of every open shipment, each with its current risk."""
    watch_list_table(features.sparkSession, target).replace(
        compute_open_shipment_risk(features, alerts, routes, as_of)
    )


def tiles_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the table of current tile values written by `refresh_dashboard`."""
    return SnapshotTable(spark, f"{target}/tiles", _TILE_SCHEMA)


def charts_table(spark: SparkSession, target: str) -> SnapshotTable:
    """Return the table of chart points written by `refresh_dashboard`."""
    return SnapshotTable(spark, f"{target}/charts", _CHART_POINT_SCHEMA)


def refresh_dashboard(
    samples: DataFrame,
    target: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
) -> None:
    """Publish the broker dashboard's tiles and charts for the `lookback` window ending at `as_of`."""
    spark = samples.sparkSession
    window_end = resolve_as_of(as_of)
    writes = [
        partial(
            tiles_table(spark, target).replace,
            build_dashboard_tiles(samples, window_end, lookback),
        ),
        partial(
            charts_table(spark, target).replace,
            get_metric_series(samples, window_end, lookback),
        ),
    ]
    run_concurrently(spark, writes)
