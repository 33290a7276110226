"""Sessionize GPS points into a table of continuous reporting periods per device.

Spark's `session_window` can update a session only by rewriting all sessions. This job merges each batch
with the nearby sessions of its devices and writes only the affected sessions. The table is partitioned
by session end date, so a batch reads only the partitions around its own points.
"""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.times import (
    DAY,
    to_micros,
    micros_between,
    shift_timestamp,
    slot_number,
    utc_date,
)
from lanewatch.operators.gps import DROPOUT_THRESHOLD
from lanewatch.plans.fanout import cached
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import DAY_COLUMN, DELETED, UpsertTable
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream
from lanewatch.streaming.state import aggregate_first_occurrences

_SESSION_SCHEMA = make_schema(
    device_id=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    points=LongType(),
)
_MAX_PERIODS = 16


def sessions_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_device_sessions`."""
    return UpsertTable(
        spark, path, _SESSION_SCHEMA, ["device_id", "started_at"], day_of="ended_at"
    )


def compute_reporting_spans(
    points: DataFrame, gap: timedelta = DROPOUT_THRESHOLD
) -> DataFrame:
    """Aggregate points into one span per device and `gap`-long slot. Points in a slot always share a session."""
    return (
        points.groupBy("device_id", slot_number("event_ts", gap))
        .agg(
            F.min("event_ts").alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            F.count("*").alias("points"),
        )
        .select(*_SESSION_SCHEMA.names)
    )


def _session_pruning_filter(spans: DataFrame, gap: timedelta) -> Column:
    """Build a predicate, simple enough for file skipping, that selects the sessions `spans` could affect.

    One time range is used per year so that an outlier timestamp does not widen the scan to the whole history.
    """
    bound_aggs = F.min(F.unix_micros("started_at")) - to_micros(gap), F.max(
        F.unix_micros("ended_at")
    ) + to_micros(gap)
    periods = (
        spans.groupBy(F.pmod(slot_number("started_at", 365 * DAY), F.lit(_MAX_PERIODS)))
        .agg(*bound_aggs)
        .collect()
    )

    def overlaps(start: Column, end: Column) -> Column:
        return (
            (F.col(DAY_COLUMN) >= utc_date(start))
            & (F.col("ended_at") >= start)
            & (F.col("started_at") <= end)
        )

    bounds = (
        (F.timestamp_micros(F.lit(start)), F.timestamp_micros(F.lit(end)))
        for _, start, end in periods
    )
    return reduce(or_, (overlaps(*period) for period in bounds), F.lit(False))


def _find_candidate_sessions(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions within `gap` of the time range covered by their device's `spans`."""
    device_bounds = spans.groupBy("device_id").agg(
        shift_timestamp(F.min("started_at"), -gap).alias("reach_from"),
        shift_timestamp(F.max("ended_at"), gap).alias("reach_until"),
    )
    overlaps_bounds = (F.col("ended_at") >= F.col("reach_from")) & (
        F.col("started_at") <= F.col("reach_until")
    )
    return (
        sessions.join(device_bounds, "device_id")
        .filter(overlaps_bounds)
        .select(*_SESSION_SCHEMA.names)
    )


def compute_session_changes(
    sessions: DataFrame, spans: DataFrame, gap: timedelta = DROPOUT_THRESHOLD
) -> DataFrame:
    """Return the upserts and deletes that merge new `spans` into `sessions`.

    A device has at most one span and one session per slot, regardless of how many points it sends.
    """
    candidates = _find_candidate_sessions(sessions, spans, gap)
    intervals = candidates.withColumn("is_new", F.lit(False)).unionByName(
        spans.withColumn("is_new", F.lit(True))
    )

    device_window = Window.partitionBy("device_id").orderBy("started_at", "is_new")
    previous_max_end = F.max("ended_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.coalesce(
        micros_between(previous_max_end, "started_at") > to_micros(gap), F.lit(True)
    )
    sessionized = intervals.withColumn("opens", is_session_start).withColumn(
        "session", F.count_if("opens").over(device_window)
    )

    session_window = Window.partitionBy("device_id", "session")
    merged = sessionized.withColumns(
        {
            "ended_at": F.max("ended_at").over(session_window),
            "points": F.sum("points").over(session_window),
            "is_touched": F.bool_or("is_new").over(session_window),
            DELETED: ~F.col("opens"),
        }
    )
    # Upsert the first interval as the merged session, and delete any later stored sessions merged into it.
    return merged.filter(
        F.col("is_touched") & (F.col("opens") | ~F.col("is_new"))
    ).select(*_SESSION_SCHEMA.names, DELETED)


def start_device_sessions(
    points: DataFrame,
    target: str,
    checkpoint: str,
    gap: timedelta = DROPOUT_THRESHOLD,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Maintain the sessions table. Each point counts once per `seq`, and late points extend or merge sessions."""
    table = sessions_table(points.sparkSession, target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(compute_reporting_spans(batch, gap)) as spans:
            existing_sessions = table.read(
                before=batch_id, where=_session_pruning_filter(spans, gap)
            )
            table.upsert(
                compute_session_changes(existing_sessions, spans, gap), batch_id
            )

    unique_points = aggregate_first_occurrences(
        points.filter(all_non_empty("device_id")), ["seq", "device_id", "event_ts"]
    )
    return persist_stream(unique_points, write_batch, checkpoint, every, mode="update")
