"""Health metrics for the message logs: errors, throughput and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    slot_start,
    utc_date,
)
from lanewatch.operators.frames import split_frames

# The relative rank error of an approximate percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 1000
_LATENCY_PERCENTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}


def summarize_frames(messages: DataFrame) -> DataFrame:
    """Count messages by topic, schema id and framing error, without decoding them."""
    return (
        split_frames(messages)
        .groupBy("topic", "schema_id", "error")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.zeroifnull(F.length("body"))).alias("body_bytes"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )


def summarize_rejects(validated: DataFrame) -> DataFrame:
    """Count rejected messages by topic, arrival date and `error`, with their share of the topic's daily total.

    `first_seq` identifies an example message. A spike in `share` shows when a producer started sending bad data.
    """
    counts = validated.groupBy(
        "topic", utc_date("broker_ts").alias("arrival_date"), "error"
    ).agg(F.count("*").alias("messages"), F.min("seq").alias("first_seq"))
    share = F.col("messages") / F.sum("messages").over(
        Window.partitionBy("topic", "arrival_date")
    )
    return counts.withColumn("share", share).filter(F.col("error").isNotNull())


def compute_hourly_throughput(messages: DataFrame) -> DataFrame:
    """Count messages and bytes per topic and hour, with each hour's peak minute (the earliest on ties)."""
    minute_counts = messages.groupBy(
        "topic", slot_start("broker_ts", MINUTE).alias("minute")
    ).agg(
        F.count("*").alias("in_minute"),
        F.sum(F.zeroifnull(F.length("payload"))).alias("bytes"),
    )
    return minute_counts.groupBy(
        "topic", slot_start("minute", HOUR).alias("hour_start")
    ).agg(
        F.sum("in_minute").alias("messages"),
        F.sum("bytes").alias("payload_bytes"),
        (F.sum("in_minute") / HOUR.total_seconds()).alias("messages_per_second"),
        F.min_by("minute", F.struct(-F.col("in_minute"), "minute")).alias(
            "peak_minute"
        ),
        F.max("in_minute").alias("peak_messages"),
    )


def compute_ingest_latency(
    events: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Compute event-to-broker latency per source system and arrival date.

    The counts are exact. The percentiles come from a sketch of bounded size that is merged across tasks.
    """
    latency = micros_between("event_ts", "broker_ts")
    daily_stats = events.groupBy(
        "source_system", utc_date("broker_ts").alias("arrival_date")
    ).agg(
        F.count("*").alias("events"),
        F.count_if(latency > to_micros(late_threshold)).alias("late_events"),
        F.percentile_approx(
            latency, list(_LATENCY_PERCENTILES.values()), _PERCENTILE_ACCURACY
        ).alias("percentiles"),
    )
    percentiles_ms = {
        name: F.col("percentiles")[i] / 1000
        for i, name in enumerate(_LATENCY_PERCENTILES)
    }
    return daily_stats.withColumns(percentiles_ms).drop("percentiles")
