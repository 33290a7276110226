"""Detect yards and congestion hotspots by clustering the positions of stationary vehicles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.geo import is_valid_position
from lanewatch.functions.labels import null_if_empty
from lanewatch.operators.gps import STANDSTILL_KMH
from lanewatch.plans.grids import label_connected_areas
from lanewatch.plans.scratch import materialize


def find_standstill_zones(points: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Return one row per connected area of grid cells with stationary vehicles, keyed by its minimum cell.

    Points are aggregated to one row per cell and device before the areas are labelled.
    """
    lat = F.col("lat")
    lon = F.col("lon")
    speed = F.col("speed_kmh")
    stationary_points = points.filter(
        (speed >= 0) & (speed < STANDSTILL_KMH) & is_valid_position(lat, lon)
    )
    cell_stats = materialize(
        stationary_points.select("seq", "device_id", "lat", "lon")
        .distinct()
        .groupBy(
            F.floor(lat * cells_per_degree).alias("y"),
            F.floor(lon * cells_per_degree).alias("x"),
            "device_id",
        )
        .agg(
            F.count("*").alias("in_cell"),
            F.sum(lat).alias("lat_sum"),
            F.sum(lon).alias("lon_sum"),
        )
    )
    areas = label_connected_areas(cell_stats.select("y", "x").distinct())
    zones = areas.groupBy("area").agg(
        F.min(F.struct(F.col("y").alias("zone_y"), F.col("x").alias("zone_x"))).alias(
            "name"
        ),
        F.count("*").alias("cells"),
    )
    zone_stats = (
        cell_stats.join(areas, ["y", "x"])
        .groupBy("area")
        .agg(
            F.sum("in_cell").alias("points"),
            F.count_distinct(null_if_empty("device_id")).alias("devices"),
            (F.sum("lat_sum") / F.sum("in_cell")).alias("center_lat"),
            (F.sum("lon_sum") / F.sum("in_cell")).alias("center_lon"),
        )
    )
    return zones.join(zone_stats, "area").select(
        "name.*", "cells", "points", "devices", "center_lat", "center_lon"
    )
