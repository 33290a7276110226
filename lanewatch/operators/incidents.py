"""Detect periods in which a hub's delays were well above its hour-of-day baseline.

Periods are scored with the expectation-based Poisson scan statistic (Neill, 2009). A hub's incidents are the
periods that maximize the total score after a fixed penalty per period. Spark pre-aggregates events to one row per
hub and hour, so the search cost per hub is bounded by the time range regardless of event volume.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.times import HOUR, to_micros, slot_number

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COUNT_COLUMNS = "events", "delayed_events", "expected_delays"
_PERIOD_SCHEMA = "hub_id string, first long, last long, events long, delayed_events long, expected_delays double, score double"


def detect_hub_incidents(features: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Return one row per incident, spanning whole hours from `started_at` (inclusive) to `ended_at` (exclusive).

    Expected delays are based on the hub's overall delay rate for the same hour of day.
    """
    hourly_counts = (
        features.filter(all_non_empty("hub_id") & F.col("event_ts").isNotNull())
        .groupBy("hub_id", slot_number("event_ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_delayed").alias("delayed_events"),
        )
        .repartition("hub_id")
    )
    hour_of_day_window = Window.partitionBy("hub_id", F.pmod("hour", F.lit(24)))
    baseline_rate = F.sum("delayed_events").over(hour_of_day_window) / F.sum(
        "events"
    ).over(hour_of_day_window)
    by_hub = hourly_counts.withColumn(
        "expected_delays", F.col("events") * baseline_rate
    ).groupBy("hub_id")
    return by_hub.applyInArrow(
        lambda hub_hours: _find_incident_periods(hub_hours, penalty), _PERIOD_SCHEMA
    ).select(
        "hub_id",
        F.timestamp_micros(F.col("first") * to_micros(HOUR)).alias("started_at"),
        F.timestamp_micros((F.col("last") + 1) * to_micros(HOUR)).alias("ended_at"),
        *_COUNT_COLUMNS,
        "score",
    )


def _log_likelihood_ratio(delayed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.where(
        delayed > expected,
        delayed * np.log(delayed / expected) - (delayed - expected),
        0.0,
    )


def _find_incident_periods(hub_hours: pa.Table, penalty: float) -> pa.Table:
    """Select a hub's highest-scoring set of non-overlapping periods using dynamic programming.

    At each hour with delays, the optimal solution either ends a period there or keeps the previous best total.
    """
    hub_hours = hub_hours.sort_by("hour")
    prefix_sums = {
        name: np.cumsum(np.r_[0, np.asarray(hub_hours[name])])
        for name in _COUNT_COLUMNS
    }
    delay_indices = np.flatnonzero(np.asarray(hub_hours["delayed_events"]))
    best_scores = np.zeros(len(delay_indices) + 1)
    best_starts = np.zeros(len(delay_indices), int)
    for i, end in enumerate(delay_indices):
        candidate_counts = (
            prefix_sums[name][end + 1] - prefix_sums[name][delay_indices[: i + 1]]
            for name in _COUNT_COLUMNS[1:]
        )
        candidate_scores = (
            best_scores[: i + 1] + _log_likelihood_ratio(*candidate_counts) - penalty
        )
        best_starts[i], best_scores[i + 1] = np.argmax(candidate_scores), max(
            candidate_scores.max(), best_scores[i]
        )

    periods, i = [], len(delay_indices) - 1
    while i >= 0:
        if best_scores[i + 1] > best_scores[i]:
            periods.append((delay_indices[best_starts[i]], delay_indices[i]))
            i = best_starts[i]
        i -= 1
    first, last = np.array(periods, int).reshape(-1, 2).T
    counts = {
        name: prefix_sum[last + 1] - prefix_sum[first]
        for name, prefix_sum in prefix_sums.items()
    }
    bounds = {
        "hub_id": hub_hours["hub_id"].take(first),
        "first": hub_hours["hour"].take(first),
        "last": hub_hours["hour"].take(last),
    }
    return pa.table(
        bounds
        | counts
        | {
            "score": _log_likelihood_ratio(
                counts["delayed_events"], counts["expected_delays"]
            )
        }
    )
