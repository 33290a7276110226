"""Queries over the message logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lanewatch.operators import delays, frames, messages, traffic
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.schemas import (
    ALERT_MESSAGE_SCHEMA,
    FEATURE_SCHEMA,
    FEATURE_TOPIC,
    GPS_POINT_SCHEMA,
    SHIPMENT_EVENT_SCHEMA,
    make_schema,
)
from lanewatch.sources.stored import load
from lanewatch.sources.topics import message_target, read_topics


def _load_logs(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName, (load(spark, data_dir, name) for name in names)
    )


def split_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in both ingest logs by topic, schema ID and framing error.

    Only the five-byte header is parsed, which makes this a cheap way to detect a producer with a new schema or
    invalid framing.
    """
    return traffic.summarize_frames(
        _load_logs(spark, data_dir, "shipment_messages", "gps_messages")
    )


SPLIT_FRAMES_SQL = """
WITH checked AS (
    SELECT *, CASE WHEN payload IS NULL OR octet_length(payload) <= 5 THEN 'too_short'
                   WHEN NOT starts_with(hex(payload), '00') THEN 'bad_magic' END AS error
    FROM (FROM shipment_messages UNION ALL FROM gps_messages)
)
SELECT topic, CASE WHEN error IS NULL THEN ('0x' || substr(hex(payload), 3, 8))::BIGINT END AS schema_id, error,
       count(*) AS messages,
       sum(CASE WHEN error IS NULL THEN octet_length(payload) - 5 ELSE 0 END)::BIGINT AS body_bytes,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM checked GROUP BY 1, 2, 3
"""


def decode_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all shipment messages, flagging malformed ones with an error code.

    Returns one row per message. The decoded fields are null when `error` is `too_short`, `bad_magic` or `bad_body`.
    """
    decoded = frames.decode_shipments(load(spark, data_dir, "shipment_messages"))
    return decoded.select("seq", *SHIPMENT_EVENT_SCHEMA.names, "error")


def ingest_gps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all GPS messages in one batch, flagging malformed ones with an error code."""
    return frames.decode_gps(load(spark, data_dir, "gps_messages")).select(
        "seq", *GPS_POINT_SCHEMA.names, "error"
    )


def raw_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward all shipment messages to the raw topic and read them back with hex-encoded payloads."""
    output_path = create_scratch_folder(spark, "raw").path
    message_target(spark, output_path).append(
        frames.forward_raw_messages(load(spark, data_dir, "shipment_messages")), 0
    )
    return read_topics(spark, output_path).select(
        "seq", "topic", F.hex("payload").alias("payload_hex")
    )


RAW_PASSTHROUGH_SQL = """
SELECT seq, 'proc.shipment_features.v1' AS topic, hex(payload) AS payload_hex FROM shipment_messages
"""


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed delay features from valid shipment messages."""
    return delays.shipment_features(
        frames.decode_shipment_events(load(spark, data_dir, "shipment_messages"))
    )


def publish_feature_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each event's features as JSON and read the messages back with timestamps as strings."""
    output_path = create_scratch_folder(spark, "feature-json").path
    json_messages = messages.to_json_messages(
        derive_features(spark, data_dir), FEATURE_TOPIC, FEATURE_SCHEMA.names
    )
    message_target(spark, output_path).append(json_messages, 0)
    read_schema = make_schema(
        **{**{f.name: f.dataType for f in FEATURE_SCHEMA}, "event_ts": StringType()}
    )
    published = messages.read_published(
        read_topics(spark, output_path, [FEATURE_TOPIC]), read_schema
    )
    return published.select("seq", "topic", *FEATURE_SCHEMA.names)


def json_message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message in the mixed JSON log and extract the event time of valid messages.

    `outcome` is `feature` or `alert` for a valid message, otherwise `other_topic`, `bad_json`, `not_object` or
    `wrong_type`.
    """
    event_time = F.coalesce("feature.event_ts", "alert.last_event_ts").alias(
        "event_time"
    )
    return messages.route_and_validate_messages(
        load(spark, data_dir, "processed_messages")
    ).select("seq", "outcome", event_time)


def parse_alert_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the alert messages in the mixed JSON log, flagging malformed ones with an error code."""
    _, alerts = messages.route_by_topic(load(spark, data_dir, "processed_messages"))
    return messages.parse_json(alerts, ALERT_MESSAGE_SCHEMA).select(
        "seq", *ALERT_MESSAGE_SCHEMA.names, "error"
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages by topic, day and reason across all three logs."""
    validated_logs = (
        frames.decode_shipments(load(spark, data_dir, "shipment_messages")),
        frames.decode_gps(load(spark, data_dir, "gps_messages")),
        messages.route_and_validate_messages(
            load(spark, data_dir, "processed_messages")
        ),
    )
    validation_results = (
        df.select("seq", "topic", "broker_ts", "error") for df in validated_logs
    )
    return traffic.summarize_rejects(reduce(DataFrame.unionByName, validation_results))


def ingest_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the throughput and peak minute per topic and hour across all three logs."""
    return traffic.compute_hourly_throughput(
        _load_logs(
            spark, data_dir, "shipment_messages", "gps_messages", "processed_messages"
        )
    )


INGEST_THROUGHPUT_SQL = """
WITH minutes AS (
    SELECT topic, date_trunc('minute', broker_ts) AS minute, count(*) AS n,
           sum(coalesce(octet_length(payload), 0)) AS bytes
    FROM (FROM shipment_messages UNION ALL FROM gps_messages UNION ALL FROM processed_messages)
    GROUP BY 1, 2
)
SELECT topic, date_trunc('hour', minute) AS hour_start, sum(n)::BIGINT AS messages,
       sum(bytes)::BIGINT AS payload_bytes, sum(n) / 3600 AS messages_per_second,
       first(minute ORDER BY n DESC, minute) AS peak_minute, max(n) AS peak_messages
FROM minutes GROUP BY 1, 2
"""


def approx_ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate ingest latency percentiles per source system and day.

    Latency is broker time minus event time, so it can be negative if the source clock is ahead. `late_events`
    counts events with a latency above ten minutes.
    """
    return traffic.compute_ingest_latency(
        frames.decode_shipment_events(load(spark, data_dir, "shipment_messages"))
    )
