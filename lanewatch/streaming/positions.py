"""Join the shipment and GPS streams to find the positions that precede each shipment event."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.times import to_micros, slot_number
from lanewatch.operators.frames import decode_gps_points, decode_shipment_events
from lanewatch.plans.fanout import run_concurrently
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.scratch import materialize, temporary_scratch
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import AppendTable, StateTable
from lanewatch.streaming.resends import MAX_LATENESS
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream
from lanewatch.streaming.state import with_broker_watermark, partition_lag_micros

LOOKBACK = timedelta(minutes=30)
# Salt buckets for the events of one shipment and time slot. GPS points are replicated to every bucket.
SALT_BUCKETS = 4
# Shipments with at most this many events and points produce too few pairs to justify salting.
_SKEW_THRESHOLD_ROWS = 1000

_RECORD_SCHEMA = make_schema(
    is_event=BooleanType(),
    seq=LongType(),
    shipment_id=StringType(),
    event_ts=TimestampType(),
    broker_ts=TimestampType(),
    hub_id=StringType(),
    status=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
)
_PAIR_SCHEMA = make_schema(
    event_seq=LongType(),
    gps_seq=LongType(),
    shipment_id=StringType(),
    hub_id=StringType(),
    status=StringType(),
    event_ts=TimestampType(),
    gps_ts=TimestampType(),
    lat=DoubleType(),
    lon=DoubleType(),
)


def positions_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of `start_position_join`."""
    return AppendTable(spark, path, _PAIR_SCHEMA)


def join_preceding_positions(
    events: DataFrame,
    points: DataFrame,
    lookback: timedelta = LOOKBACK,
    max_lateness: timedelta = MAX_LATENESS,
    salts: int | Column = SALT_BUCKETS,
) -> DataFrame:
    """Join each event to its shipment's GPS points in the preceding `lookback`, regardless of arrival order.

    The join key includes a time slot as well as the shipment. This spreads a skewed shipment across tasks
    and compares each event with two slots of points instead of the whole track. Records more than
    `max_lateness` late are dropped so that state can expire on both sides. Within a slot, events are hashed
    into `salts` buckets and each point is replicated to every bucket, so each pair still matches exactly once.
    If `salts` is a column, it must have one value per shipment, identical on both sides.
    """
    salted_events = with_broker_watermark(
        events.filter(all_non_empty("shipment_id")), "event_ts", max_lateness
    ).select(
        F.col("seq").alias("event_seq"),
        "shipment_id",
        "hub_id",
        "status",
        "event_ts",
        slot_number("event_ts", lookback).alias("slot"),
        F.pmod(F.hash("seq"), F.lit(salts)).alias("salt"),
    )
    if not events.isStreaming:
        # AQE coalesces partitions by input size, which would merge the salt buckets back into one task.
        num_partitions = int(
            events.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        salted_events = salted_events.repartition(
            num_partitions, "shipment_id", "slot", "salt"
        )
    point_slot = slot_number("event_ts", lookback)
    replicated_points = with_broker_watermark(
        points.filter(all_non_empty("shipment_id")), "event_ts", max_lateness
    ).select(
        F.col("seq").alias("gps_seq"),
        F.col("shipment_id").alias("tracked_id"),
        F.col("event_ts").alias("gps_ts"),
        "lat",
        "lon",
        F.explode(F.array(point_slot, point_slot + 1)).alias("serves_slot"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("serves_salt"),
    )
    keys_match = F.expr(
        "shipment_id = tracked_id AND slot = serves_slot AND salt = serves_salt"
    )
    within_lookback = (F.col("gps_ts") <= F.col("event_ts")) & (
        F.col("event_ts") <= F.col("gps_ts") + F.lit(lookback)
    )
    return salted_events.join(replicated_points, keys_match & within_lookback).select(
        *_PAIR_SCHEMA.names
    )


def start_position_join(
    shipment_messages: DataFrame,
    gps_messages: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    salts: int = SALT_BUCKETS,
) -> StreamingQuery:
    """Apply `join_preceding_positions` to the two framed streams and append each pair exactly once.

    Each micro-batch is joined as a static DataFrame, with itself and with the buffered records that can still
    match: about a day of each log. Those records are stored once each in a `StateTable`, because Spark's state
    store would write, look up and evict every salted copy of every record individually.
    """
    spark = shipment_messages.sparkSession
    output = positions_table(spark, target)
    lag_micros = partition_lag_micros(spark)
    state = StateTable(spark, f"{checkpoint}/waiting", _RECORD_SCHEMA, versions_kept=2)

    @temporary_scratch()
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        buffered = state.before(batch_id)
        incoming = materialize(batch)
        writes = [
            partial(
                output.append, _join_new_records(incoming, buffered, salts), batch_id
            ),
            partial(
                state.replace,
                _filter_unexpired_records(incoming.union(buffered), lag_micros),
                batch_id,
            ),
        ]
        run_concurrently(spark, writes)

    events = decode_shipment_events(shipment_messages).withColumn(
        "is_event", F.lit(True)
    )
    points = decode_gps_points(gps_messages).withColumn("is_event", F.lit(False))
    records = events.unionByName(points, allowMissingColumns=True).filter(
        all_non_empty("shipment_id")
    )
    return persist_stream(
        records.select(*_RECORD_SCHEMA.names), write_batch, checkpoint, every
    )


def _join_new_records(
    incoming: DataFrame, buffered: DataFrame, salts: int
) -> DataFrame:
    """Return the event-point pairs with at least one side in `incoming`."""
    shipments = broadcast_if_small(_get_shipments_to_join(incoming, buffered, salts))

    def join_records(event_source: DataFrame, point_source: DataFrame) -> DataFrame:
        events = event_source.filter("is_event").join(shipments, "shipment_id")
        points = point_source.filter("NOT is_event").join(shipments, "shipment_id")
        # Force a sort-merge join: the planner sizes the points before replication and might broadcast them.
        return join_preceding_positions(
            events, points.hint("merge"), salts=F.col("salts")
        )

    return (
        join_records(incoming, incoming)
        .union(join_records(incoming, buffered))
        .union(join_records(buffered, incoming))
    )


def _get_shipments_to_join(
    incoming: DataFrame, buffered: DataFrame, salts: int
) -> DataFrame:
    """Return the shipments that have an event, a point and an incoming record, with the salt count each needs."""
    records = incoming.withColumn("is_fresh", F.lit(True)).union(
        buffered.withColumn("is_fresh", F.lit(False))
    )
    can_match = F.bool_or("is_fresh") & F.bool_or("is_event") & ~F.bool_and("is_event")
    salt_count = F.when(F.count("*") > _SKEW_THRESHOLD_ROWS, salts).otherwise(1)
    shipments = records.groupBy("shipment_id").agg(
        can_match.alias("may_pair"), salt_count.alias("salts")
    )
    return shipments.filter("may_pair").drop("may_pair")


def _filter_unexpired_records(records: DataFrame, lag_micros: Column) -> DataFrame:
    """Keep the records that can still match an on-time record from the other stream, given its latest broker time."""
    max_broker_micros = dict(
        records.groupBy("is_event").agg(F.max(F.unix_micros("broker_ts"))).collect()
    )
    other_side_micros = (
        F.when(F.col("is_event"), max_broker_micros.get(False))
        .otherwise(max_broker_micros.get(True))
        .cast("long")
    )
    max_match_micros = F.unix_micros("event_ts") + F.when(
        F.col("is_event"), 0
    ).otherwise(to_micros(LOOKBACK))
    return records.filter(
        other_side_micros.isNull()
        | (max_match_micros + to_micros(MAX_LATENESS) >= other_side_micros - lag_micros)
    )
