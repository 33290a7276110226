"""Ingest message streams into typed tables. Invalid messages are dead-lettered without affecting valid ones."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewatch.operators.frames import (
    filter_accepted,
    decode_gps,
    filter_rejected,
    clear_accepted_payloads,
)
from lanewatch.operators.messages import route_and_validate_messages
from lanewatch.plans.fanout import cached, run_concurrently
from lanewatch.sources.stored import append_target
from lanewatch.sources.topics import rejects_table
from lanewatch.streaming.commits import make_chunked_writer
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream


def start_timeseries_sink(
    messages: DataFrame,
    feature_table: str,
    alert_table: str,
    rejects: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    commit_rows: int | None = None,
) -> StreamingQuery:
    """Write a mixed stream of feature and alert JSON to the two time-series tables, in chunks of `commit_rows`."""
    spark = messages.sparkSession
    feature_sink = append_target(spark, "shipment_features", feature_table)
    alert_sink = append_target(spark, "shipment_alerts", alert_table)
    reject_sink = rejects_table(spark, rejects)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as routed_df:
            features_df = routed_df.filter(F.col("outcome") == "feature").select(
                "seq", "feature.*"
            )
            alerts_df = routed_df.filter(F.col("outcome") == "alert").select(
                "seq", "alert.*"
            )
            writes = [
                partial(feature_sink.append, features_df, batch_id),
                partial(alert_sink.append, alerts_df, batch_id),
                partial(reject_sink.append, filter_rejected(routed_df), batch_id),
            ]
            run_concurrently(spark, writes)

    writer = make_chunked_writer(write_batch, checkpoint, commit_rows)
    return persist_stream(
        clear_accepted_payloads(route_and_validate_messages(messages)),
        writer,
        checkpoint,
        every,
    )


def start_gps_ingest(
    messages: DataFrame,
    point_table: str,
    rejects: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    commit_rows: int | None = None,
) -> StreamingQuery:
    """Write a stream of framed GPS messages as typed points with unmodified values, in chunks of `commit_rows`."""
    spark = messages.sparkSession
    point_sink = append_target(spark, "gps_points", point_table)
    reject_sink = rejects_table(spark, rejects)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as decoded_df:
            writes = [
                partial(point_sink.append, filter_accepted(decoded_df), batch_id),
                partial(reject_sink.append, filter_rejected(decoded_df), batch_id),
            ]
            run_concurrently(spark, writes)

    writer = make_chunked_writer(write_batch, checkpoint, commit_rows)
    return persist_stream(
        clear_accepted_payloads(decode_gps(messages)), writer, checkpoint, every
    )
