"""Reconstruct shipment journeys from scan events, ordered by event time."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.labels import all_non_empty, metric_label
from lanewatch.functions.times import (
    MINUTE,
    resolve_as_of,
    micros_to_minutes,
    to_micros,
    micros_between,
    minutes_between,
)
from lanewatch.plans.columns import with_summary
from lanewatch.plans.joins import null_safe_join, broadcast_if_small
from lanewatch.plans.ordered import OrderedGroups, previous_row
from lanewatch.plans.quantiles import compute_exact_percentiles
from lanewatch.plans.scratch import materialize

_DEPARTURE_STATUSES = ("IN_TRANSIT", "OUT_FOR_DELIVERY")


def filter_valid_scans(features: DataFrame) -> DataFrame:
    """Keep events that have a non-empty shipment ID and a non-null event timestamp."""
    return features.filter(all_non_empty("shipment_id") & F.col("event_ts").isNotNull())


def percentile_minutes() -> list[Column]:
    """Convert the `median` and `p90` columns from microseconds to `median_minutes` and `p90_minutes`."""
    return [
        micros_to_minutes(F.col(name)).alias(f"{name}_minutes")
        for name in ("median", "p90")
    ]


def _first_status_ts(status: str) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("event_ts")))


def build_shipment_journeys(features: DataFrame) -> DataFrame:
    """Build one row per shipment with its initial route and baseline ETA, latest state and transit time."""
    aggregated = (
        filter_valid_scans(features)
        .groupBy("shipment_id")
        .agg(
            F.min(
                F.struct("event_ts", "seq", "route_id", "eta_baseline_minutes")
            ).alias("first"),
            F.max(F.struct("event_ts", "seq", "status", "hub_id")).alias("last"),
            _first_status_ts("CREATED").alias("created_at"),
            _first_status_ts("DELIVERED").alias("delivered_at"),
            _first_status_ts("CANCELLED").isNotNull().alias("cancelled"),
            F.count("*").alias("events"),
            F.count_if("is_delayed").alias("delayed_events"),
        )
    )
    transit_minutes = minutes_between("created_at", "delivered_at")
    return aggregated.select(
        "shipment_id",
        "first.route_id",
        "first.eta_baseline_minutes",
        "created_at",
        "delivered_at",
        "cancelled",
        F.when(transit_minutes >= 0, transit_minutes).alias("transit_minutes"),
        F.col("last.status").alias("last_status"),
        F.col("last.hub_id").alias("last_hub_id"),
        F.col("last.event_ts").alias("last_event_ts"),
        "events",
        "delayed_events",
    )


def compute_route_eta_adherence(journeys: DataFrame) -> DataFrame:
    """Compute each route's share of deliveries within the baseline ETA, and its median and p90 transit time."""
    baseline = F.col("eta_baseline_minutes")
    deliveries = materialize(
        journeys.filter(F.col("transit_minutes").isNotNull() & (baseline > 0)).select(
            "route_id",
            micros_between("created_at", "delivered_at").alias("transit"),
            (F.col("transit_minutes") <= baseline).alias("on_time"),
        )
    )
    on_time_stats = deliveries.groupBy("route_id").agg(
        F.count("*").alias("deliveries"),
        (F.count_if("on_time") / F.count("*")).alias("on_time_share"),
    )
    percentiles = compute_exact_percentiles(
        deliveries, ["route_id"], "transit", median=50, p90=90
    )
    return null_safe_join(
        on_time_stats,
        percentiles.select("route_id", *percentile_minutes()),
        ["route_id"],
        "inner",
    )


def find_overdue_shipments(
    journeys: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return shipments that are past their baseline ETA and neither delivered nor cancelled."""
    now = F.lit(resolve_as_of(as_of))
    baseline_micros = F.col("eta_baseline_minutes").cast("long") * to_micros(MINUTE)
    return (
        journeys.filter(
            (baseline_micros > 0) & F.col("delivered_at").isNull() & ~F.col("cancelled")
        )
        .withColumn(
            "due_at", F.timestamp_micros(F.unix_micros("created_at") + baseline_micros)
        )
        .filter(F.col("due_at") < now)
        .withColumn("overdue_minutes", minutes_between("due_at", now))
        .select(
            "shipment_id",
            "route_id",
            "due_at",
            "overdue_minutes",
            "last_status",
            "last_hub_id",
            "last_event_ts",
        )
    )


def compute_hub_stays(features: DataFrame) -> DataFrame:
    """Compute each shipment's stay at each hub, from its first AT_HUB scan to the first departure at or after it.

    A single aggregation resolves nearly all stays. Departures are re-aggregated only for stays whose
    earliest departure precedes the arrival.
    """
    stay_keys = ["shipment_id", "hub_id"]
    event_ts = F.col("event_ts")
    is_arrival = F.col("status") == "AT_HUB"
    scans = filter_valid_scans(features).filter(
        all_non_empty("hub_id") & F.col("status").isin("AT_HUB", *_DEPARTURE_STATUSES)
    )
    stays = materialize(
        scans.groupBy(*stay_keys)
        .agg(
            _first_status_ts("AT_HUB").alias("arrived_at"),
            F.min(F.when(~is_arrival, event_ts)).alias("left_at"),
        )
        .dropna(subset="arrived_at")
    )
    left_before_arrival = (F.col("left_at") < F.col("arrived_at")).eqNullSafe(True)
    corrected = (
        scans.filter(~is_arrival)
        .join(
            broadcast_if_small(stays.filter(left_before_arrival).drop("left_at")),
            stay_keys,
        )
        .groupBy(*stay_keys, "arrived_at")
        .agg(F.min(F.when(event_ts >= F.col("arrived_at"), event_ts)).alias("left_at"))
    )
    return stays.filter(~left_before_arrival).unionByName(corrected)


def compute_hub_dwell_times(features: DataFrame) -> DataFrame:
    """Compute dwell time statistics per hub, including the ratio of its median to the network median."""
    # Emit each stay twice: under its hub, and under a null hub_id for the network-wide rollup.
    dwell_times = compute_hub_stays(features).select(
        F.explode(F.array("hub_id", F.lit(None))).alias("hub_id"),
        micros_between("arrived_at", "left_at").alias("dwell"),
    )
    percentiles = materialize(
        compute_exact_percentiles(dwell_times, ["hub_id"], "dwell", median=50, p90=90)
    )
    network_median = percentiles.filter(F.col("hub_id").isNull()).select(
        F.col("median").alias("network_median")
    )
    return with_summary(
        percentiles.filter(F.col("hub_id").isNotNull()), network_median
    ).select(
        "hub_id",
        F.col("measured").alias("closed_stays"),
        F.col("missing").alias("open_stays"),
        *percentile_minutes(),
        F.try_divide("median", "network_median").alias("vs_network"),
    )


def summarize_status_transitions(features: DataFrame) -> DataFrame:
    """Compute the frequency and median duration of each status transition."""
    scans = filter_valid_scans(features).select(
        "shipment_id", "event_ts", "seq", metric_label("status").alias("status")
    )
    shipment_groups = OrderedGroups(scans, ["shipment_id"], ["event_ts", "seq"])
    deduplicated = (
        shipment_groups.colocate(scans)
        .groupBy("shipment_id", "event_ts", "status")
        .agg(F.min("seq").alias("seq"))
    )
    transitions = (
        shipment_groups.scan(deduplicated, before=previous_row("status", "event_ts"))
        .filter(F.col("before").isNotNull())
        .select(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
            micros_between("before.event_ts", "event_ts").alias("took"),
        )
    )
    transition_count = F.col("measured")
    return compute_exact_percentiles(
        transitions, ["from_status", "to_status"], "took", median=50
    ).select(
        "from_status",
        "to_status",
        transition_count.alias("transitions"),
        (
            transition_count
            / F.sum(transition_count).over(Window.partitionBy("from_status"))
        ).alias("share"),
        micros_to_minutes(F.col("median")).alias("median_minutes"),
    )
