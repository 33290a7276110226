"""Estimate hub locations from GPS points and scans, and detect shipment visits to hub geofences."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.geo import EARTH_RADIUS_KM, great_circle_km, is_valid_position
from lanewatch.functions.labels import all_non_empty
from lanewatch.operators.gps import enrich_with_status
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.quantiles import compute_exact_percentiles

# Fixed-point scale for ranking coordinates as integers. Lossless for doubles beyond 1/8 degree in magnitude.
_UNITS_PER_DEGREE = 2.0**55


def locate_hubs(points: DataFrame, features: DataFrame, routes: DataFrame) -> DataFrame:
    """Estimate `hub_lat` and `hub_lon` for each hub in `routes` as the medians of its GPS fixes with AT_HUB status."""
    route_hubs = broadcast_if_small(
        routes.select(F.explode("hubs").alias("hub_id")).distinct()
    )
    hub_fixes = (
        enrich_with_status(_filter_valid_fixes(points), features)
        .filter("status = 'AT_HUB'")
        .join(route_hubs, "hub_id", "semi")
    )
    coords = hub_fixes.unpivot("hub_id", ["lat", "lon"], "axis", "degrees")
    scaled_coords = coords.withColumn(
        "units", (F.col("degrees") * _UNITS_PER_DEGREE).cast("long")
    )
    median_bounds = compute_exact_percentiles(
        scaled_coords,
        ["hub_id", "axis"],
        "units",
        lower=50,
        upper=lambda count: F.floor(count / 2) + 1,
    )
    median = (
        F.col("lower") / _UNITS_PER_DEGREE + F.col("upper") / _UNITS_PER_DEGREE
    ) / 2
    return median_bounds.groupBy("hub_id").agg(
        *(
            F.max(F.when(F.col("axis") == axis, median)).alias(f"hub_{axis}")
            for axis in ("lat", "lon")
        )
    )


def find_geofence_visits(
    points: DataFrame, features: DataFrame, routes: DataFrame, radius_km: float = 1.0
) -> DataFrame:
    """Return one row per shipment and hub it came within `radius_km` of; `scanned` flags an AT_HUB scan there.

    To avoid a cross join, latitudes are bucketed into bands as wide as the radius. Each fix is compared only
    with hubs in the same band or the two adjacent bands.
    """
    band_degrees = math.degrees(radius_km / EARTH_RADIUS_KM)
    hub_band = F.floor(F.col("hub_lat") / band_degrees)
    hubs = locate_hubs(points, features, routes).withColumn(
        "band", F.explode(F.sequence(hub_band - 1, hub_band + 1))
    )
    visits = (
        _filter_valid_fixes(points)
        .withColumn("band", F.floor(F.col("lat") / band_degrees))
        .join(broadcast_if_small(hubs), "band")
        .filter(
            great_circle_km(*map(F.col, ("lat", "lon", "hub_lat", "hub_lon")))
            <= radius_km
        )
        .groupBy("shipment_id", "hub_id", "hub_lat", "hub_lon")
        .agg(
            F.count_distinct("seq").alias("fixes"),
            F.min("event_ts").alias("first_seen"),
            F.max("event_ts").alias("last_seen"),
        )
    )
    hub_scans = features.filter("status = 'AT_HUB'").select(
        "shipment_id", "hub_id", F.lit(True).alias("scanned")
    )
    return visits.join(hub_scans.distinct(), ["shipment_id", "hub_id"], "left").fillna(
        False, "scanned"
    )


def _filter_valid_fixes(points: DataFrame) -> DataFrame:
    return points.filter(
        all_non_empty("shipment_id") & is_valid_position(F.col("lat"), F.col("lon"))
    )
