"""Derive delay features, running delay rates and alerts from shipment events.

Events are processed in arrival order (`seq`). Late events, duplicates and events without a timestamp are
all counted, and the counters never expire. Batch and streaming jobs share these functions, so they
produce the same rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from lanewatch.functions.labels import metric_label, null_if_empty, route_hub_key
from lanewatch.plans.ordered import ordered_scan, running_count, running_sum
from lanewatch.schemas import ALERT_SCHEMA, FEATURE_SCHEMA, make_schema

KEY = "route_hub_key"
ALERT_TYPE = "HIGH_DELAY_RATE"

COUNTERS_SCHEMA = make_schema(
    route_hub_key=StringType(),
    total_events=LongType(),
    delayed_events=LongType(),
    last_seq=LongType(),
)


@dataclass(frozen=True)
class AlertRule:
    """Rule that fires when a key has at least `min_events` events and a delay rate of at least `threshold`."""

    min_events: int = 10
    threshold: float = 0.10

    def __post_init__(self):
        if self.min_events < 1 or not 0 <= self.threshold <= 1:
            raise ValueError(
                "min_events must be positive and threshold between 0 and 1"
            )

    def holds(
        self, total: Column | None = None, delayed: Column | None = None
    ) -> Column:
        """Return the alert condition for the given counters, which default to `total_events` and `delayed_events`."""
        total = F.col("total_events") if total is None else total
        delayed = F.col("delayed_events") if delayed is None else delayed
        return (total >= self.min_events) & (
            F.try_divide(delayed, total) >= self.threshold
        )


def delay_flag() -> Column:
    """Return 1 where `is_delayed` is true, otherwise 0."""
    return F.when(F.col("is_delayed"), 1).otherwise(0)


def delay_rate_agg() -> Column:
    """Build an aggregate for the fraction of rows where `is_delayed` is true."""
    return F.count_if("is_delayed") / F.count("*")


def with_delay_rate(counts: DataFrame) -> DataFrame:
    """Add `delay_rate`, computed as `delayed_events / total_events`."""
    return counts.withColumn(
        "delay_rate", F.col("delayed_events") / F.col("total_events")
    )


def _envelope_columns(df: DataFrame) -> list[str]:
    return [name for name in ("seq", "broker_ts") if name in df.columns]


def shipment_features(events: DataFrame) -> DataFrame:
    """Extract the eight delay features from each event, preceded by `seq` and `broker_ts` if present.

    An empty `shipment_id` falls back to the `id` column if it exists, and a missing status becomes `unknown`.
    """
    fallback_id = [F.col("id").cast("string")] if "id" in events.columns else []
    derived_columns = {
        "shipment_id": F.coalesce(null_if_empty("shipment_id"), *fallback_id),
        "status": metric_label("status"),
        "is_delayed": F.col("status").eqNullSafe("DELAYED"),
        KEY: route_hub_key("route_id", "hub_id"),
    }
    return events.withColumns(derived_columns).select(
        *_envelope_columns(events), *FEATURE_SCHEMA.names
    )


def compute_running_delay_stats(
    features: DataFrame, counters: DataFrame | None = None
) -> DataFrame:
    """Add running `total_events`, `delayed_events` and `delay_rate` per key to every event.

    `counters` is the per-key state before these events, as returned by `compute_delay_counters`.
    """
    if counters is None:
        counts = {
            "total_events": running_count(),
            "delayed_events": running_count(F.col("is_delayed")),
        }
        return with_delay_rate(ordered_scan(features, [KEY], ["seq"], **counts))

    # Prepend each key's previous counters as a seed row to avoid a skewed join on hot keys.
    seed_rows = counters.select(
        KEY,
        "total_events",
        "delayed_events",
        F.lit(0).alias("_is_event"),
        F.lit(0).alias("seq"),
    )
    events = features.withColumns(
        {
            "total_events": F.lit(1),
            "delayed_events": delay_flag(),
            "_is_event": F.lit(1),
        }
    )
    running_counts = ordered_scan(
        events.unionByName(seed_rows, allowMissingColumns=True),
        [KEY],
        ["_is_event", "seq"],
        total_events=running_sum(F.col("total_events")),
        delayed_events=running_sum(F.col("delayed_events")),
    )
    return with_delay_rate(
        running_counts.filter(F.col("_is_event") == 1).drop("_is_event")
    )


def compute_delay_counters(
    features: DataFrame, counters: DataFrame | None = None
) -> DataFrame:
    """Aggregate `features` into event counts and the highest `seq` per key, merging in any previous `counters`."""
    counter_rows = features.select(
        KEY,
        F.lit(1).alias("total_events"),
        delay_flag().alias("delayed_events"),
        F.col("seq").alias("last_seq"),
    )
    if counters is not None:
        counter_rows = counter_rows.unionByName(counters.select(*COUNTERS_SCHEMA.names))
    return counter_rows.groupBy(KEY).agg(
        F.sum("total_events").alias("total_events"),
        F.sum("delayed_events").alias("delayed_events"),
        F.max("last_seq").alias("last_seq"),
    )


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains an event at or before the last `seq` already counted for its key."""


def validate_seq_order(features: DataFrame, counters: DataFrame) -> None:
    """Raise `OutOfOrderError` unless every event's `seq` is greater than its key's `last_seq` in `counters`."""
    combined = features.select(KEY, "seq").unionByName(
        counters.select(KEY, "last_seq"), allowMissingColumns=True
    )
    seq_bounds = combined.groupBy(KEY).agg(
        F.min("seq").alias("seq"), F.max("last_seq").alias("last_seq")
    )
    if late := seq_bounds.filter("seq <= last_seq").first():
        raise OutOfOrderError(
            f"seq {late.seq} of {late[KEY]!r} came after seq {late.last_seq}; backfill to take it in"
        )


def generate_delay_alerts(stats: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Generate one alert for every `compute_running_delay_stats` row that satisfies `rule`.

    Alerts are level-triggered: on-time events also alert while the rule holds, and there is no cooldown.
    """
    column_renames = {
        "shipment_id": "last_shipment_id",
        "status": "last_status",
        "event_ts": "last_event_ts",
    }
    alerts = (
        stats.filter(rule.holds())
        .withColumnsRenamed(column_renames)
        .withColumn("alert_type", F.lit(ALERT_TYPE))
    )
    return alerts.select(*_envelope_columns(stats), *ALERT_SCHEMA.names)
