"""Operational reports over the stored tables: KPIs, top delay rates and alert timelines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.times import resolve_as_of
from lanewatch.operators.delays import KEY
from lanewatch.plans.columns import with_summary
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.ordered import ordered_scan, running_count
from lanewatch.sources.stored import filter_time_range

_SNAPSHOT_COLUMNS = [
    KEY,
    "route_id",
    "hub_id",
    "delay_rate",
    "total_events",
    "delayed_events",
    "last_event_ts",
]
_POINT_COLUMNS = ["point_no", "ts", "delay_rate", "total_events", "delayed_events"]


def validate_range(name: str, value: int, min_value: int, max_value: int) -> None:
    """Raise `ValueError` if a report parameter is outside the inclusive range."""
    if not min_value <= value <= max_value:
        raise ValueError(f"{name} must be from {min_value} to {max_value}, not {value}")


def rank_top_n(
    df: DataFrame, limit: int, score_column: str, *tie_breakers: str
) -> DataFrame:
    """Return the top `limit` rows by `score_column`, with their rank in `place`.

    Nulls rank first, then NaN, then numbers in descending order. Each task keeps only its top rows, which
    avoids a full sort.
    """
    sort_key = F.struct(
        F.isnotnull(score_column),
        ~F.isnan(score_column),
        F.negative(score_column),
        *tie_breakers,
    ).alias("rank")
    top_rows = (
        df.select(sort_key, F.struct(*df.columns).alias("row"))
        .orderBy("rank")
        .limit(limit)
    )
    collected = top_rows.agg(
        F.sort_array(F.collect_list(F.struct("rank", "row"))).alias("best")
    )
    return collected.select(F.posexplode("best.row").alias("at", "row")).select(
        (F.col("at") + 1).alias("place"), "row.*"
    )


def compute_kpi_overview(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return one row with the event count (`total_shipments`), alert count, distinct key count and latest event time."""
    feature_stats = features.agg(
        F.count("*").alias("total_shipments"),
        F.count_distinct(KEY).alias("route_hubs"),
        F.max("event_ts").alias("last_event_ts"),
    )
    overview = with_summary(
        feature_stats, alerts.agg(F.count("*").alias("total_alerts"))
    )
    return overview.select(
        "total_shipments", "total_alerts", "route_hubs", "last_event_ts"
    )


def get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return each key's latest alerts by event time, including ties. Null keys and timestamps are excluded.

    Uses a semi join against the per-key maximum instead of ranking, which avoids sorting the alerts and
    keeps any number of ties distributed across tasks.
    """
    valid_alerts = alerts.dropna(subset=[KEY, "last_event_ts"])
    latest_timestamps = broadcast_if_small(
        valid_alerts.groupBy(KEY).agg(F.max("last_event_ts").alias("last_event_ts"))
    )
    return valid_alerts.join(
        latest_timestamps, [KEY, "last_event_ts"], "left_semi"
    ).select("seq", *_SNAPSHOT_COLUMNS)


def top_delays(alerts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest alerts with the highest delay rates. Unknown rates rank first so they are not overlooked."""
    validate_range("limit", limit, 1, 50)
    return rank_top_n(get_latest_alerts(alerts), limit, "delay_rate", KEY, "seq").drop(
        "seq"
    )


def hub_timelines(
    alerts: DataFrame,
    as_of: datetime | None = None,
    hours: int = 6,
    key: str | None = None,
) -> DataFrame:
    """Return alerts since `hours` before `as_of`, numbered chronologically per key and optionally filtered to `key`."""
    validate_range("hours", hours, 1, 72)
    recent_alerts = filter_time_range(
        alerts, "last_event_ts", start=resolve_as_of(as_of) - timedelta(hours=hours)
    )
    points = recent_alerts.filter(
        F.col(KEY).isNotNull() if key is None else F.col(KEY) == key
    )
    numbered_points = ordered_scan(
        points, [KEY], ["last_event_ts", "seq"], point_no=running_count()
    )
    return numbered_points.withColumnRenamed("last_event_ts", "ts").select(
        KEY, *_POINT_COLUMNS
    )


def nest_timelines(timelines: DataFrame, page_size: int | None = None) -> DataFrame:
    """Aggregate `hub_timelines` output into one row per key with an ordered `points` array.

    Each row must fit in a single task's memory. For keys with many millions of points, set `page_size` to
    return one row per key and `page`.
    """
    points = F.sort_array(F.collect_list(F.struct(*_POINT_COLUMNS))).alias("points")
    if page_size is None:
        return timelines.groupBy(KEY).agg(points)
    page = F.call_function("div", F.col("point_no") - 1, F.lit(page_size)) + 1
    return timelines.groupBy(KEY, page.alias("page")).agg(points)
