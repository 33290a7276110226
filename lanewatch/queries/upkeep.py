"""Queries that validate, rebuild and maintain the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.jobs.backfill import backfill, daily_summary
from lanewatch.jobs.compaction import compact_features, compacted_table
from lanewatch.jobs.delay_state import delay_state_table, merge_load
from lanewatch.operators import quality
from lanewatch.plans.ranges import split_by_range
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.sources.stored import load, read_table
from lanewatch.sources.tables import DAY_COLUMN


def replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the feature and alert tables from the message log, and summarize them by day and key.

    The backfill writes the same rows as the stream processor, without micro-batching.
    """
    out_dir = create_scratch_folder(spark, "backfill").path
    features_path = f"{out_dir}/features"
    alerts_path = f"{out_dir}/alerts"
    backfill(
        load(spark, data_dir, "shipment_messages"),
        features_path,
        alerts_path,
        f"{out_dir}/rejects",
    )
    return daily_summary(
        read_table(spark, "shipment_features", features_path),
        read_table(spark, "shipment_alerts", alerts_path),
    )


def delay_state_upsert(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Upsert per-key counters from the stored events in several incremental loads.

    Returns one row per key, with its counters and current `alerting` flag. The result does not depend on the
    load boundaries.
    """
    target_path = create_scratch_folder(spark, "delay-state").path
    for batch in split_by_range(
        load(spark, data_dir, "shipment_features"), F.col("seq"), loads
    ):
        merge_load(batch, target_path)
    return delay_state_table(spark, target_path).read()


DELAY_STATE_UPSERT_SQL = """
SELECT route_hub_key, count(*) AS total_events, count(*) FILTER (is_delayed) AS delayed_events,
       delayed_events / total_events AS delay_rate, max(seq) AS last_seq,
       total_events >= 10 AND delay_rate >= 0.10 AS alerting
FROM shipment_features GROUP BY 1
"""


def compact_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the features table and return it.

    Rows that differ only in `seq` are duplicates. The first to arrive is kept, with the total count in `copies`.
    """
    target_path = create_scratch_folder(spark, "compacted").path
    compact_features(load(spark, data_dir, "shipment_features"), target_path)
    return compacted_table(spark, target_path).read().drop(DAY_COLUMN)


COMPACT_STORED_FEATURES_SQL = """
SELECT min(seq) AS seq, * EXCLUDE (seq), count(*) AS copies FROM shipment_features GROUP BY ALL
"""


def stored_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate the record schemas or the processor's invariants.

    Returns one row per table and data quality check. The checks cover missing fields; keys, flags or rates that
    are inconsistent with their source columns; unknown statuses; and alerts below the threshold.
    """
    return quality.audit_tables(
        load(spark, data_dir, "shipment_features"),
        load(spark, data_dir, "shipment_alerts"),
    )


STORED_TABLE_AUDIT_SQL = """
WITH of_features AS (
    SELECT 'shipment_features' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM shipment_features WHERE COLUMNS(*) IS NOT NULL) AS missing_field,
           count(*) FILTER (route_hub_key <> route_id || ':' || hub_id) AS key_mismatch,
           count(*) FILTER (status NOT IN ('CREATED', 'IN_TRANSIT', 'AT_HUB', 'OUT_FOR_DELIVERY', 'DELIVERED',
                                           'DELAYED', 'CANCELLED')) AS unknown_status,
           count(*) FILTER (is_delayed <> (status = 'DELAYED')) AS flag_mismatch
    FROM shipment_features
),
of_alerts AS (
    SELECT 'shipment_alerts' AS table_name, count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM shipment_alerts WHERE COLUMNS(*) IS NOT NULL) AS missing_field,
           count(*) FILTER (route_hub_key <> route_id || ':' || hub_id) AS key_mismatch,
           count(*) FILTER (delay_rate + total_events + delayed_events IS NOT NULL AND (total_events <= 0
               OR isnan(delay_rate) OR abs(delay_rate - delayed_events / total_events) > 1e-9)) AS rate_mismatch,
           count(*) FILTER (delay_rate + total_events IS NOT NULL
               AND (total_events < 10 OR delay_rate < 0.10)) AS below_threshold
    FROM shipment_alerts
)
SELECT table_name, check_name, failed_rows, total_rows
FROM (FROM of_features UNION ALL BY NAME FROM of_alerts)
UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (table_name, total_rows))))
"""


def route_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the events against the route catalog.

    Returns one row per observed or planned route. Reports unknown and unused routes, off-route scans, ETA
    baseline mismatches and hubs with no events.
    """
    return quality.check_route_conformance(
        load(spark, data_dir, "shipment_features"),
        load(spark, data_dir, "route_catalog"),
    )


ROUTE_CONFORMANCE_SQL = """
SELECT route_id, hubs IS NOT NULL AS in_catalog, count(seq) AS events,
       if(in_catalog, count(seq) FILTER (list_contains(hubs, hub_id) IS NOT TRUE), NULL) AS off_route_events,
       if(in_catalog, count(*) FILTER (eta_baseline_minutes <> total_eta_minutes), NULL) AS eta_mismatches,
       len(list_distinct(hubs)) - count(DISTINCT hub_id) FILTER (list_contains(hubs, hub_id)) AS unseen_hubs
FROM shipment_features FULL JOIN route_catalog USING (route_id) GROUP BY route_id, hubs
"""
