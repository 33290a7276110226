"""Deduplicate shipment events that producers send more than once."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewatch.operators.frames import decode_shipment_events
from lanewatch.schemas import SHIPMENT_EVENT_SCHEMA, with_seq
from lanewatch.sources.tables import AppendTable
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream
from lanewatch.streaming.state import aggregate_first_occurrences, with_broker_watermark

MAX_LATENESS = timedelta(hours=24)


def unique_events_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of `start_drop_resends`."""
    return AppendTable(spark, path, with_seq(SHIPMENT_EVENT_SCHEMA))


def start_drop_resends(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    max_lateness: timedelta = MAX_LATENESS,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Deduplicate messages on all seven decoded fields and append the first occurrence of each.

    Events that reach the broker more than `max_lateness` after their event time are dropped. This allows
    deduplication state to be evicted after that time, so it does not grow with the history.
    """
    events = with_broker_watermark(
        decode_shipment_events(messages), "event_ts", max_lateness
    )
    first_seq = F.min(F.struct("broker_ts", "seq"))["seq"].alias("seq")
    unique_events = aggregate_first_occurrences(
        events, SHIPMENT_EVENT_SCHEMA.names, first_seq
    )
    output = unique_events_table(messages.sparkSession, target)
    return persist_stream(
        unique_events, output.append, checkpoint, every, mode="update"
    )
