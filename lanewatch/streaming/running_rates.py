"""Jobs that compute running delay rates per key. A batch with an out-of-order `seq` fails before writing."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType

from lanewatch.operators.bursts import (
    RATE_STATE_SCHEMA,
    detect_delay_bursts,
    compute_rate_state,
    with_recent_rate,
)
from lanewatch.operators.delays import (
    COUNTERS_SCHEMA,
    KEY,
    compute_delay_counters,
    validate_seq_order,
    compute_running_delay_stats,
)
from lanewatch.plans.fanout import cached, run_concurrently
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import AppendTable, StateTable
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream

_EVENT_FIELDS = {"seq": LongType(), KEY: StringType(), "total_events": LongType()}


def delay_stats_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of `start_delay_stats`."""
    return AppendTable(
        spark,
        path,
        make_schema(
            **_EVENT_FIELDS, delayed_events=LongType(), delay_rate=DoubleType()
        ),
    )


def start_delay_stats(
    features: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Append one row per event with its key's running counters and delay rate."""
    spark = features.sparkSession
    output = delay_stats_table(spark, target)
    state = StateTable(spark, f"{checkpoint}/counters", COUNTERS_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as events:
            counters = state.before(batch_id)
            validate_seq_order(events, counters)
            writes = [
                partial(
                    output.append,
                    compute_running_delay_stats(events, counters),
                    batch_id,
                ),
                partial(
                    state.replace, compute_delay_counters(events, counters), batch_id
                ),
            ]
            run_concurrently(spark, writes)

    return persist_stream(
        features.select("seq", KEY, "is_delayed"), write_batch, checkpoint, every
    )


def bursts_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the output table of `start_burst_signals`."""
    return AppendTable(
        spark,
        path,
        make_schema(
            **_EVENT_FIELDS,
            delay_rate=DoubleType(),
            recent_rate=DoubleType(),
            z=DoubleType(),
        ),
    )


def start_burst_signals(
    features: DataFrame,
    target: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
) -> StreamingQuery:
    """Append a burst signal for each event where the key's recent delay rate exceeds its baseline."""
    spark = features.sparkSession
    output = bursts_table(spark, target)
    state = StateTable(spark, f"{checkpoint}/rates", RATE_STATE_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        previous_rates = state.before(batch_id)
        with cached(batch) as events, cached(
            with_recent_rate(events, previous_rates)
        ) as events_with_rates:
            validate_seq_order(events, previous_rates)
            writes = [
                partial(
                    output.append, detect_delay_bursts(events_with_rates), batch_id
                ),
                partial(
                    state.replace,
                    compute_rate_state(events_with_rates, previous_rates),
                    batch_id,
                ),
            ]
            run_concurrently(spark, writes)

    return persist_stream(
        features.select("seq", KEY, "is_delayed"), write_batch, checkpoint, every
    )
