"""Delay statistics over five-minute tumbling windows, either updated indefinitely or emitted once on close."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from lanewatch.functions.times import shift_timestamp, slot_start
from lanewatch.operators.anomalies import WINDOW, tumbling_window_stats
from lanewatch.operators.delays import KEY, delay_rate_agg, shipment_features
from lanewatch.operators.frames import decode_shipment_events
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import AppendTable, UpsertTable
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream
from lanewatch.streaming.state import with_broker_watermark

GRACE_PERIOD = timedelta(minutes=10)

_WINDOW_KEY_FIELDS = {
    KEY: StringType(),
    "window_start": TimestampType(),
    "window_end": TimestampType(),
}
_STATS_FIELDS = {"event_count": LongType(), "delay_rate": DoubleType()}


def hub_windows_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_hub_windows`."""
    return UpsertTable(
        spark,
        path,
        make_schema(**_WINDOW_KEY_FIELDS, hub_id=StringType(), **_STATS_FIELDS),
        [KEY, "window_start"],
    )


def start_hub_windows(
    features: DataFrame,
    target: str,
    checkpoint: str,
    window: timedelta = WINDOW,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Upsert window statistics per key. Late events always update their window, regardless of lateness."""
    table = hub_windows_table(features.sparkSession, target)
    return persist_stream(
        tumbling_window_stats(features, window),
        table.upsert,
        checkpoint,
        every,
        mode="update",
    )


def closed_windows_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of `start_closed_windows`."""
    return AppendTable(spark, path, make_schema(**_WINDOW_KEY_FIELDS, **_STATS_FIELDS))


def aggregate_closed_windows(
    messages: DataFrame, window: timedelta = WINDOW, wait: timedelta = GRACE_PERIOD
) -> DataFrame:
    """Emit each key's window statistics once broker time passes the window end by `wait`. Later events are dropped."""
    features = shipment_features(decode_shipment_events(messages))
    windowed = features.withColumn(
        "window_end", shift_timestamp(slot_start("event_ts", window), window)
    )
    return (
        with_broker_watermark(windowed, "window_end", wait)
        .groupBy(KEY, "window_end")
        .agg(F.count("*").alias("event_count"), delay_rate_agg().alias("delay_rate"))
        .select(
            KEY,
            shift_timestamp("window_end", -window).alias("window_start"),
            "window_end",
            "event_count",
            "delay_rate",
        )
    )


def start_closed_windows(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    window: timedelta = WINDOW,
    wait: timedelta = GRACE_PERIOD,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Apply `aggregate_closed_windows` to a stream of shipment messages and append the results."""
    output = closed_windows_table(messages.sparkSession, target)
    closed_windows = aggregate_closed_windows(messages, window, wait)
    return persist_stream(
        closed_windows, output.append, checkpoint, every, emits_on_watermark=True
    )
