"""GPS track analysis: status enrichment, signal dropouts, trip distances and stop detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.geo import great_circle_km, is_valid_position
from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.times import HOUR, to_micros, micros_between
from lanewatch.operators.journeys import filter_valid_scans
from lanewatch.plans.gaps import find_time_gaps
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.ordered import (
    OrderedGroups,
    last_non_null,
    previous_row,
    running_count,
)

STANDSTILL_KMH = 5
MAX_SPEED_KMH = 200
DROPOUT_THRESHOLD = timedelta(minutes=30)


def enrich_with_status(points: DataFrame, features: DataFrame) -> DataFrame:
    """Enrich each point with the route, hub and status of its shipment's latest scan at or before it.

    This as-of join unions both sides into one timeline per shipment and forward-fills the latest scan,
    so each point matches at most one scan. Scans of shipments without GPS points are dropped first.
    """
    tracked_shipments = broadcast_if_small(
        points.filter(all_non_empty("shipment_id")).select("shipment_id").distinct()
    )
    scan_struct = F.struct(
        "route_id", "hub_id", "status", F.col("event_ts").alias("status_ts")
    ).alias("scan")
    scans = (
        filter_valid_scans(features)
        .join(tracked_shipments, "shipment_id", "left_semi")
        .select(
            "shipment_id", "event_ts", F.lit(0).alias("is_point"), "seq", scan_struct
        )
    )
    sort_keys = ["shipment_id", "event_ts", "is_point", "seq"]
    points = points.withColumn("is_point", F.lit(1))
    distinct_points = points.groupBy(*sort_keys).agg(
        F.first("lat").alias("lat"), F.first("lon").alias("lon")
    )

    timelines = OrderedGroups(
        points.select(*sort_keys).union(scans.select(*sort_keys)),
        sort_keys[:1],
        sort_keys[1:],
    )
    merged = distinct_points.unionByName(scans, allowMissingColumns=True)
    matched = timelines.scan(merged, latest=last_non_null(F.col("scan"))).filter(
        F.col("is_point") == 1
    )
    return matched.select("seq", "shipment_id", "event_ts", "lat", "lon", "latest.*")


def find_dropouts(
    points: DataFrame, gap_threshold: timedelta = DROPOUT_THRESHOLD
) -> DataFrame:
    """Find gaps longer than `gap_threshold` between consecutive points for each device and shipment."""
    trip_keys = ["device_id", "shipment_id"]
    return find_time_gaps(
        points.filter(all_non_empty(*trip_keys)), trip_keys, "event_ts", gap_threshold
    )


def _prepare_ordered_fixes(points: DataFrame) -> tuple[OrderedGroups, DataFrame]:
    """Return per-shipment `OrderedGroups` and valid fixes, deduplicated to the first arrival per timestamp."""
    valid_points = points.filter(
        all_non_empty("shipment_id") & is_valid_position(F.col("lat"), F.col("lon"))
    )
    tracks = OrderedGroups(valid_points, ["shipment_id"], ["event_ts"])
    first_arrival_aggs = [
        F.min_by(name, "seq").alias(name) for name in ("lat", "lon", "speed_kmh")
    ]
    return tracks, tracks.colocate(valid_points).groupBy("shipment_id", "event_ts").agg(
        *first_arrival_aggs
    )


def compute_track_legs(
    points: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Compute `km` and `hours` since the previous fix, with `is_jump` flagging speeds above `max_speed_kmh`."""
    tracks, fixes = _prepare_ordered_fixes(points)
    legs = tracks.scan(fixes, before=previous_row("event_ts", "lat", "lon")).select(
        *fixes.columns,
        great_circle_km(
            F.col("before.lat"), F.col("before.lon"), F.col("lat"), F.col("lon")
        ).alias("km"),
        (micros_between("before.event_ts", "event_ts") / to_micros(HOUR)).alias(
            "hours"
        ),
    )
    return legs.withColumn("is_jump", F.col("km") > max_speed_kmh * F.col("hours"))


def compute_trip_distances(
    points: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Compute the total distance per tracked shipment, excluding GPS jumps."""
    return (
        compute_track_legs(points, max_speed_kmh)
        .groupBy("shipment_id")
        .agg(
            F.count("*").alias("fixes"),
            F.count_if("is_jump").alias("jumps"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            F.sum(F.when(~F.col("is_jump"), F.col("km")).otherwise(0.0)).alias(
                "distance_km"
            ),
        )
    )


def detect_stops(
    points: DataFrame, min_duration: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find each shipment's runs of consecutive stationary fixes that last at least `min_duration`.

    Fixes without a valid speed are ignored, so they neither extend nor end a stop.
    """
    tracks, fixes = _prepare_ordered_fixes(points)
    speed = F.col("speed_kmh")
    is_moving = speed >= STANDSTILL_KMH
    return (
        tracks.scan(
            fixes.filter((speed >= 0) & ~F.isnan(speed)),
            moves_so_far=running_count(is_moving),
        )
        .filter(~is_moving)
        .groupBy("shipment_id", "moves_so_far")
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            F.count("*").alias("fixes"),
            F.min_by("lat", "event_ts").alias("lat"),
            F.min_by("lon", "event_ts").alias("lon"),
        )
        .filter(micros_between("started_at", "ended_at") >= to_micros(min_duration))
        .drop("moves_so_far")
    )
