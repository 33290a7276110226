"""Streaming jobs that keep the exported metrics and live KPIs up to date."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from lanewatch.functions.sketches import distinct_sketch
from lanewatch.operators.delays import KEY
from lanewatch.operators.messages import route_and_validate_messages
from lanewatch.operators.metrics import (
    EVENT_METRIC_SCHEMA,
    EVENT_SERIES_KEYS,
    alert_updates,
    feature_updates,
    aggregate_metric_updates,
)
from lanewatch.schemas import ALERT_TOPIC, FEATURE_TOPIC, make_schema
from lanewatch.sources.tables import SnapshotTable, UpsertTable
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream

# Only the fields that a metric uses are validated. An alert is counted even if its delay rate is invalid.
_ROUTE_HUB_FIELDS = {"route_id": StringType(), "hub_id": StringType()}
_FEATURE_METRIC_INPUT_SCHEMA = make_schema(
    **_ROUTE_HUB_FIELDS, status=StringType(), is_delayed=BooleanType()
)
_ALERT_METRIC_INPUT_SCHEMA = make_schema(
    **_ROUTE_HUB_FIELDS, alert_type=StringType(), delay_rate=DoubleType()
)

_LIVE_KPIS_SCHEMA = make_schema(
    total_shipments=LongType(),
    total_alerts=LongType(),
    last_event_ts=TimestampType(),
    route_hubs=LongType(),
    distinct_shipments=LongType(),
)


def event_metrics_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_metrics_exporter`."""
    return UpsertTable(spark, path, EVENT_METRIC_SCHEMA, EVENT_SERIES_KEYS)


def compute_message_metrics(
    messages: DataFrame,
    feature_topic: str = FEATURE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
) -> DataFrame:
    """Compute the four event metrics from a mixed JSON log in a single aggregation, skipping invalid messages."""
    routed_df = route_and_validate_messages(
        messages,
        feature_topic,
        alert_topic,
        _FEATURE_METRIC_INPUT_SCHEMA,
        _ALERT_METRIC_INPUT_SCHEMA,
        lenient_numbers=["delay_rate"],
    )
    outcome = F.col("outcome")
    updates = F.when(outcome == "feature", feature_updates(F.col("feature"))).when(
        outcome == "alert", alert_updates(F.col("alert"))
    )
    return aggregate_metric_updates(routed_df.withColumn("repeats", F.lit(1)), updates)


def start_metrics_exporter(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    feature_topic: str = FEATURE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Start a stream that upserts the current value of each event metric into `target`."""
    table = event_metrics_table(messages.sparkSession, target)
    metrics_df = compute_message_metrics(messages, feature_topic, alert_topic)
    return persist_stream(metrics_df, table.upsert, checkpoint, every, mode="update")


def live_kpis_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the single-row table that `start_live_kpis` replaces after each batch."""
    return SnapshotTable(spark, path, _LIVE_KPIS_SCHEMA)


def compute_live_kpis(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the live KPIs, using HyperLogLog sketches for distinct counts to keep the state size fixed."""
    events_df = features.select(
        KEY, "shipment_id", "event_ts", F.lit(False).alias("is_alert")
    )
    combined_df = events_df.unionByName(
        alerts.select(F.lit(True).alias("is_alert")), allowMissingColumns=True
    )
    return combined_df.agg(
        F.count_if(~F.col("is_alert")).alias("total_shipments"),
        F.count_if("is_alert").alias("total_alerts"),
        F.max("event_ts").alias("last_event_ts"),
        F.hll_sketch_estimate(distinct_sketch(KEY)).alias("route_hubs"),
        F.hll_sketch_estimate(distinct_sketch("shipment_id")).alias(
            "distinct_shipments"
        ),
    )


def start_live_kpis(
    features: DataFrame,
    alerts: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Publish the result of `compute_live_kpis` for the feature and alert streams after every batch."""
    table = live_kpis_table(features.sparkSession, target)
    return persist_stream(
        compute_live_kpis(features, alerts),
        table.replace,
        checkpoint,
        every,
        mode="complete",
    )
