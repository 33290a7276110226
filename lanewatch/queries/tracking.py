"""Queries over the ingested GPS points."""

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import geofences, gps, zones
from lanewatch.queries.shipments import SCANS_SQL
from lanewatch.sources.stored import load

_FIXES_SQL = """
fixes AS (
    SELECT * FROM gps_points
    WHERE shipment_id <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
    QUALIFY row_number() OVER (PARTITION BY shipment_id, event_ts ORDER BY seq) = 1
)"""


def gps_status_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each GPS point with its shipment's route, hub and status using an as-of join.

    Returns one row per point. The status comes from the latest scan at or before the point, regardless of age,
    and is null if there is no such scan.
    """
    return gps.enrich_with_status(
        load(spark, data_dir, "gps_points"), load(spark, data_dir, "shipment_features")
    )


GPS_STATUS_ENRICHMENT_SQL = f"""
SELECT p.seq, p.shipment_id, p.event_ts, lat, lon, route_id, hub_id, status, s.event_ts AS status_ts
FROM gps_points p LEFT JOIN {SCANS_SQL} s ON s.shipment_id = p.shipment_id AND s.event_ts <= p.event_ts
QUALIFY row_number() OVER (PARTITION BY p.seq ORDER BY s.event_ts DESC, s.seq DESC) = 1
"""


def gps_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in a device's GPS reporting during a shipment.

    Returns one row per gap of more than 30 minutes between consecutive points for the same device and shipment.
    """
    return gps.find_dropouts(load(spark, data_dir, "gps_points"))


GPS_DROPOUTS_SQL = """
SELECT device_id, shipment_id,
       lag(event_ts) OVER (PARTITION BY device_id, shipment_id ORDER BY event_ts) AS silent_from,
       event_ts AS silent_until, (epoch_us(event_ts) - epoch_us(silent_from)) / 6e7 AS gap_minutes
FROM gps_points WHERE device_id <> '' AND shipment_id <> '' QUALIFY gap_minutes > 30
"""


def gps_trip_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance travelled by each tracked shipment, excluding implausible GPS jumps.

    Sums the great-circle distances between consecutive valid positions. Legs faster than 200 km/h are counted
    in `jumps` instead.
    """
    return gps.compute_trip_distances(load(spark, data_dir, "gps_points"))


GPS_TRIP_DISTANCE_SQL = f"""
WITH {_FIXES_SQL},
legs AS (
    SELECT shipment_id, event_ts, lag(lat) OVER track AS lat0, lag(lon) OVER track AS lon0,
           (epoch_us(event_ts) - epoch_us(lag(event_ts) OVER track)) / 3.6e9 AS hours,
           sin(radians(lat - lat0) / 2) ** 2
               + cos(radians(lat0)) * cos(radians(lat)) * sin(radians(lon - lon0) / 2) ** 2 AS haversine,
           2 * 6371 * asin(sqrt(if(haversine > 1, 1, haversine))) AS km
    FROM fixes WINDOW track AS (PARTITION BY shipment_id ORDER BY event_ts)
)
SELECT shipment_id, count(*) AS fixes, count(*) FILTER (km / hours > 200) AS jumps, min(event_ts) AS first_ts,
       max(event_ts) AS last_ts, coalesce(sum(km) FILTER (km / hours <= 200), 0) AS distance_km
FROM legs GROUP BY 1
"""


def gps_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the location and duration of each tracked shipment's stops.

    Returns one row per run of consecutive positions below 5 km/h that lasts at least 15 minutes.
    """
    return gps.detect_stops(load(spark, data_dir, "gps_points"))


GPS_STOPS_SQL = f"""
WITH {_FIXES_SQL},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY event_ts)
              - row_number() OVER (PARTITION BY shipment_id, speed_kmh < 5 ORDER BY event_ts) AS island
    -- DuckDB would answer isnan() here from Parquet statistics, which leave NaN out.
    FROM fixes WHERE speed_kmh >= 0 AND speed_kmh::VARCHAR NOT LIKE '%nan'
)
SELECT shipment_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(*) AS fixes,
       first(lat ORDER BY event_ts) AS lat, first(lon ORDER BY event_ts) AS lon
FROM numbered WHERE speed_kmh < 5 GROUP BY shipment_id, island HAVING ended_at >= started_at + INTERVAL 15 MINUTE
"""


def standstill_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify yards and congestion hotspots as connected areas where vehicles are stationary.

    Positions below 5 km/h are binned into grid cells of about 100 metres, and adjacent cells form a zone.
    Returns one row per zone, with its size, visitors and centre.
    """
    return zones.find_standstill_zones(load(spark, data_dir, "gps_points"))


def hub_geofence_visits(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Estimate hub locations from GPS points and scans, and list each tracked shipment's geofence visits.

    Returns one row per shipment and hub. A false `scanned` flag suggests a missed arrival scan or a detour.
    """
    tables = (
        load(spark, data_dir, name)
        for name in ("gps_points", "shipment_features", "route_catalog")
    )
    return geofences.find_geofence_visits(*tables, radius_km)


HUB_GEOFENCE_VISITS_SQL = f"""
WITH fixes AS (
    FROM ({GPS_STATUS_ENRICHMENT_SQL})
    WHERE shipment_id <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
),
hubs AS (
    SELECT hub_id AS hub, median(lat) AS hub_lat, median(lon) AS hub_lon
    FROM fixes WHERE status = 'AT_HUB' AND hub_id IN (SELECT unnest(hubs) FROM route_catalog) GROUP BY 1
),
visits AS (
    SELECT shipment_id, hub AS hub_id, hub_lat, hub_lon, count(*) AS fixes, min(event_ts) AS first_seen,
           max(event_ts) AS last_seen
    FROM fixes, hubs
    WHERE sin(radians(lat - hub_lat) / 2) ** 2
          + cos(radians(lat)) * cos(radians(hub_lat)) * sin(radians(lon - hub_lon) / 2) ** 2 <= sin(0.5 / 6371) ** 2
    GROUP BY 1, 2, 3, 4
)
SELECT *, EXISTS (
    FROM shipment_features f WHERE status = 'AT_HUB' AND f.shipment_id = visits.shipment_id AND f.hub_id = visits.hub_id
) AS scanned
FROM visits
"""
