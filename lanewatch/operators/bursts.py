"""Detect delay bursts by comparing each key's moving average with its long-run delay rate."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lanewatch.functions.numbers import is_at_least
from lanewatch.operators.delays import (
    COUNTERS_SCHEMA,
    KEY,
    delay_flag,
    compute_running_delay_stats,
)

# The weight of each new event in the moving average.
SMOOTHING = 0.1

RATE_STATE_SCHEMA = StructType(
    [*COUNTERS_SCHEMA, StructField("recent_rate", DoubleType())]
)

# A weight this small no longer changes a double-precision rate.
_NEGLIGIBLE_WEIGHT = 1e-24
_DECAY_HORIZONS_PER_BLOCK = 8


def with_recent_rate(
    features: DataFrame, state: DataFrame | None = None, smoothing: float = SMOOTHING
) -> DataFrame:
    """Return `compute_running_delay_stats` plus `recent_rate`, the exponential moving average of the delay flags.

    `state` is the per-key state before these events, as returned by `compute_rate_state`.

    The average's recurrence is rewritten as a running sum of inputs scaled by the inverse decay. The sum
    is computed in blocks of a few thousand events, which prevents overflow and distributes a hot key
    across tasks. Each block overlaps the end of the previous one, far enough back to include every event
    whose weight can still affect the result.
    """
    if not 0 < smoothing < 1:
        raise ValueError("smoothing must lie strictly between 0 and 1")
    decay = 1 - smoothing
    decay_horizon = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    block_size = decay_horizon * _DECAY_HORIZONS_PER_BLOCK

    stats = compute_running_delay_stats(features, state)
    inputs = stats.withColumns(
        {"_input": smoothing * delay_flag(), "_is_event": F.lit(True)}
    )
    if state is not None:
        seed_rows = state.select(
            KEY, "total_events", F.col("recent_rate").alias("_input")
        )
        inputs = inputs.unionByName(
            seed_rows.withColumn("_is_event", F.lit(False)), allowMissingColumns=True
        )

    position = F.col("total_events")
    block = F.col("_stretch")
    event_block = F.call_function("div", position, F.lit(block_size))
    last_block = F.call_function(
        "div",
        position + F.when(F.col("_input") > 0, decay_horizon).otherwise(0),
        F.lit(block_size),
    )
    offset = position - block * block_size
    running_window = (
        Window.partitionBy(KEY, block)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        inputs.withColumn("_stretch", F.explode(F.sequence(event_block, last_block)))
        .withColumn(
            "recent_rate",
            F.sum(F.col("_input") * F.pow(decay, -offset)).over(running_window)
            * F.pow(decay, offset),
        )
        .filter(F.col("_is_event") & (block == event_block))
        .select(*stats.columns, "recent_rate")
    )


def compute_rate_state(
    rate_stats: DataFrame, state: DataFrame | None = None
) -> DataFrame:
    """Compute the latest state per key from `with_recent_rate` output and an optional previous `state`."""
    state_rows = rate_stats.withColumnRenamed("seq", "last_seq").select(
        *RATE_STATE_SCHEMA.names
    )
    if state is not None:
        state_rows = state_rows.unionByName(state)
    return state_rows.groupBy(KEY).agg(
        *(
            F.max_by(name, "total_events").alias(name)
            for name in RATE_STATE_SCHEMA.names[1:]
        )
    )


def detect_delay_bursts(
    rate_stats: DataFrame,
    min_events: int = 10,
    z_threshold: float = 1.5,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Return events whose `recent_rate` is at least `z_threshold` standard deviations above the key's `delay_rate`.

    The standard deviation is that of the moving average, assuming delays occur independently at the long-run rate.
    """
    rate = F.col("delay_rate")
    stddev = F.sqrt(rate * (1 - rate) * smoothing / (2 - smoothing))
    scored = rate_stats.withColumn(
        "z", F.try_divide(F.col("recent_rate") - rate, stddev)
    )
    bursts = scored.filter(
        (F.col("total_events") >= min_events) & is_at_least(F.col("z"), z_threshold)
    )
    return bursts.select("seq", KEY, "total_events", "delay_rate", "recent_rate", "z")
