"""Maintain a table with the latest state of each shipment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from lanewatch.operators.journeys import filter_valid_scans
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import UpsertTable
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream

_SHIPMENT_STATE_SCHEMA = make_schema(
    shipment_id=StringType(),
    route_id=StringType(),
    hub_id=StringType(),
    status=StringType(),
    event_ts=TimestampType(),
    seq=LongType(),
    ever_delayed=BooleanType(),
)


def tracking_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table maintained by `start_shipment_tracker`."""
    return UpsertTable(spark, path, _SHIPMENT_STATE_SCHEMA, ["shipment_id"])


def get_latest_shipment_state(features: DataFrame) -> DataFrame:
    """Return each shipment's latest scan and whether the shipment was ever delayed.

    Scans are ordered by event time, so a late-arriving scan never overwrites a newer one.
    """
    return (
        filter_valid_scans(features)
        .groupBy("shipment_id")
        .agg(
            F.max(F.struct("event_ts", "seq", "route_id", "hub_id", "status")).alias(
                "newest"
            ),
            F.bool_or(F.col("is_delayed").eqNullSafe(True)).alias("ever_delayed"),
        )
        .select("shipment_id", "newest.*", "ever_delayed")
    )


def start_shipment_tracker(
    features: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Upsert the latest state of each shipment. A batch writes only the shipments it contains."""
    table = tracking_table(features.sparkSession, target)
    return persist_stream(
        get_latest_shipment_state(features),
        table.upsert,
        checkpoint,
        every,
        mode="update",
    )
