"""Incrementally maintain the table of per-key delay counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from lanewatch.operators.delays import (
    KEY,
    AlertRule,
    compute_delay_counters,
    with_delay_rate,
)
from lanewatch.plans.joins import null_safe_join, broadcast_if_small
from lanewatch.plans.scratch import temporary_scratch
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import SnapshotTable

_DELAY_STATE_SCHEMA = make_schema(
    route_hub_key=StringType(),
    total_events=LongType(),
    delayed_events=LongType(),
    delay_rate=DoubleType(),
    last_seq=LongType(),
    alerting=BooleanType(),
)


def delay_state_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the state table maintained by `merge_load`."""
    return SnapshotTable(spark, path, _DELAY_STATE_SCHEMA)


@temporary_scratch()
def merge_load(features: DataFrame, target: str, rule: AlertRule = AlertRule()) -> None:
    """Merge a batch of events into the counters at `target` without rereading earlier batches.

    Batches must arrive in ascending `seq` order. Events at or below their key's high-water mark (`last_seq`)
    have already been counted and are skipped, so replayed or overlapping batches are safe.
    """
    table = delay_state_table(features.sparkSession, target)
    state = table.read()
    if table.version() >= 0:
        with_last_seq = null_safe_join(
            features, broadcast_if_small(state.select(KEY, "last_seq")), [KEY]
        )
        features = with_last_seq.filter(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        )
    table.replace(
        with_delay_rate(compute_delay_counters(features, state)).withColumn(
            "alerting", rule.holds()
        )
    )
