"""Validate the stored tables against the record schemas, the alert rule and the route catalog."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.numbers import FLOAT_TOLERANCE
from lanewatch.operators.delays import KEY, AlertRule
from lanewatch.schemas import ALERT_SCHEMA, FEATURE_SCHEMA, STATUSES


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `seq`, keeping the lowest `seq` and adding the row count as `copies`."""
    deduplicated = features.groupBy(*FEATURE_SCHEMA.names).agg(
        F.min("seq").alias("seq"), F.count("*").alias("copies")
    )
    return deduplicated.select("seq", *FEATURE_SCHEMA.names, "copies")


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (F.col(name).isNull() for name in columns))


def _count_check_failures(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    failure_counts = [F.count_if(failed).alias(name) for name, failed in checks.items()]
    return (
        df.agg(F.count("*").alias("total_rows"), *failure_counts)
        .unpivot("total_rows", list(checks), "check_name", "failed_rows")
        .select(
            F.lit(table_name).alias("table_name"),
            "check_name",
            "failed_rows",
            "total_rows",
        )
    )


def audit_tables(
    features: DataFrame, alerts: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Count the rows that fail each data quality check, scanning each table once.

    Nulls are reported only as `missing_field`; a row passes any other check that has a null input.
    """
    rate = F.col("delay_rate")
    total = F.col("total_events")
    key_mismatch = F.col(KEY) != F.concat("route_id", F.lit(":"), "hub_id")
    rate_mismatch = (
        (total <= 0)
        | F.isnan(rate)
        | (F.abs(rate - F.try_divide("delayed_events", total)) > FLOAT_TOLERANCE)
    )
    below_threshold = (total < rule.min_events) | (rate < rule.threshold)
    feature_checks = {
        "missing_field": _any_null(FEATURE_SCHEMA.names),
        "key_mismatch": key_mismatch,
        "unknown_status": ~F.col("status").isin(*STATUSES),
        "flag_mismatch": F.col("is_delayed") != (F.col("status") == "DELAYED"),
    }
    alert_checks = {
        "missing_field": _any_null(ALERT_SCHEMA.names),
        "key_mismatch": key_mismatch,
        "rate_mismatch": rate_mismatch
        & ~_any_null(["delay_rate", "total_events", "delayed_events"]),
        "below_threshold": below_threshold & ~_any_null(["delay_rate", "total_events"]),
    }
    return _count_check_failures(
        features, "shipment_features", feature_checks
    ).unionByName(_count_check_failures(alerts, "shipment_alerts", alert_checks))


def check_route_conformance(features: DataFrame, routes: DataFrame) -> DataFrame:
    """Count off-route scans, baseline ETA mismatches and unvisited hubs for each observed or cataloged route.

    Events are pre-aggregated by route, hub and baseline, so high-volume routes do not inflate the join.
    """
    scan_counts = features.groupBy("route_id", "hub_id", "eta_baseline_minutes").agg(
        F.count("*").alias("scans")
    )
    on_route = F.array_contains("hubs", F.col("hub_id")).eqNullSafe(True)
    in_catalog = F.bool_or(F.col("hubs").isNotNull())
    planned_hub_count = F.max(F.size(F.array_distinct(F.array_compact("hubs"))))

    def count_scans(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("scans"))))

    violation_counts = {
        "off_route_events": count_scans(~on_route),
        "eta_mismatches": count_scans(
            F.col("eta_baseline_minutes") != F.col("total_eta_minutes")
        ),
        "unseen_hubs": planned_hub_count
        - F.count_distinct(F.when(on_route, F.col("hub_id"))),
    }
    return (
        scan_counts.join(routes, "route_id", "full")
        .groupBy("route_id")
        .agg(
            in_catalog.alias("in_catalog"),
            count_scans(F.lit(True)).alias("events"),
            *(
                F.when(in_catalog, count).alias(name)
                for name, count in violation_counts.items()
            ),
        )
    )
