"""Queries that replay the delay counters and the alert rule over the stored events."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession

from lanewatch.operators import alert_review, delays
from lanewatch.operators.delays import KEY, AlertRule
from lanewatch.sources.stored import load

_RUNNING_SQL = """
running AS (
    SELECT *, count(*) OVER so_far AS total_events,
           (sum((is_delayed IS TRUE)::INT) OVER so_far)::BIGINT AS delayed_events,
           delayed_events / total_events AS delay_rate
    FROM shipment_features WINDOW so_far AS (PARTITION BY route_hub_key ORDER BY seq)
)"""


def running_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running event count, delay count and delay rate per key.

    Returns one row per stored event, with counters that include that event. These are the inputs to the alert
    rule.
    """
    return delays.compute_running_delay_stats(
        load(spark, data_dir, "shipment_features")
    ).select("seq", KEY, "total_events", "delayed_events", "delay_rate")


RUNNING_DELAY_STATS_SQL = f"""
WITH {_RUNNING_SQL}
SELECT seq, route_hub_key, total_events, delayed_events, delay_rate FROM running
"""


def delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all delay alerts from the stored events.

    Returns one row per event at which the key has at least ten events and a delay rate of at least 10%.
    """
    return delays.generate_delay_alerts(
        delays.compute_running_delay_stats(load(spark, data_dir, "shipment_features"))
    )


DELAY_ALERTS_SQL = f"""
WITH {_RUNNING_SQL}
SELECT seq, route_id, hub_id, route_hub_key, 'HIGH_DELAY_RATE' AS alert_type, delay_rate, total_events,
       delayed_events, shipment_id AS last_shipment_id, status AS last_status, event_ts AS last_event_ts
FROM running WHERE total_events >= 10 AND delay_rate >= 0.10
"""


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each key's consecutive alerts into episodes.

    Returns one row per episode, with its alert count and peak delay rate. `recovered_seq` is the first
    non-alerting event after the episode, or null if the episode is still open.
    """
    return alert_review.alert_episodes(load(spark, data_dir, "shipment_features"))


ALERT_EPISODES_SQL = f"""
WITH {_RUNNING_SQL},
followed AS (
    SELECT *, lead(seq) OVER arrival AS next_seq, lead(event_ts) OVER arrival AS next_ts
    FROM running WINDOW arrival AS (PARTITION BY route_hub_key ORDER BY seq)
),
alerting AS (
    SELECT *, total_events - row_number() OVER (PARTITION BY route_hub_key ORDER BY seq) AS island
    FROM followed WHERE total_events >= 10 AND delay_rate >= 0.10
)
SELECT route_hub_key, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS alerts,
       max(delay_rate) AS peak_delay_rate, first(event_ts ORDER BY seq) AS started_at,
       last(next_seq ORDER BY seq) AS recovered_seq, last(next_ts ORDER BY seq) AS recovered_at
FROM alerting GROUP BY route_hub_key, island
"""


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine alert rule configurations against the full event history.

    Returns one row per configuration, with counts of alerts, episodes, affected keys and keys still alerting.
    Use it to estimate how much a stricter rule would reduce alert noise.
    """
    rules = [
        AlertRule(*params) for params in product((10, 30, 100), (0.10, 0.20, 0.30))
    ]
    return alert_review.backtest_rules(
        load(spark, data_dir, "shipment_features"), rules
    )


ALERT_THRESHOLD_BACKTEST_SQL = f"""
WITH {_RUNNING_SQL},
rules AS (SELECT *, unnest([0.10, 0.20, 0.30])::DOUBLE AS threshold FROM (SELECT unnest([10, 30, 100]) AS min_events)),
replayed AS (
    SELECT min_events, threshold, route_hub_key, total_events >= min_events AND delay_rate >= threshold AS alerting,
           lag(total_events >= min_events AND delay_rate >= threshold, 1, false) OVER arrival AS was_alerting,
           lead(seq) OVER arrival IS NULL AS is_last
    FROM rules LEFT JOIN running ON total_events >= min_events
    WINDOW arrival AS (PARTITION BY min_events, threshold, route_hub_key ORDER BY seq)
)
SELECT min_events, threshold, count(*) FILTER (alerting) AS alerts,
       count(DISTINCT [route_hub_key]) FILTER (alerting) AS alerting_keys,
       count(*) FILTER (alerting AND NOT was_alerting) AS episodes,
       count(*) FILTER (alerting AND is_last) AS open_keys
FROM replayed GROUP BY 1, 2
"""


def event_time_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving events affect each key's alerts.

    Each key is replayed in arrival order and in event-time order. `changed_events` counts the events that
    trigger an alert in only one of the two replays.
    """
    return alert_review.event_time_replay_diff(
        load(spark, data_dir, "shipment_features")
    )


EVENT_TIME_REPLAY_DIFF_SQL = """
WITH replayed AS (
    SELECT route_hub_key, event_ts < max(event_ts) OVER arrival AS is_late,
           count(*) OVER arrival >= 10
               AND sum((is_delayed IS TRUE)::INT) OVER arrival / count(*) OVER arrival >= 0.10 AS by_arrival,
           count(*) OVER happening >= 10
               AND sum((is_delayed IS TRUE)::INT) OVER happening / count(*) OVER happening >= 0.10 AS by_time
    FROM shipment_features
    WINDOW arrival AS (PARTITION BY route_hub_key ORDER BY seq),
           happening AS (PARTITION BY route_hub_key ORDER BY event_ts NULLS LAST, seq)
)
SELECT route_hub_key, count(*) AS events, count(*) FILTER (is_late) AS late_events,
       count(*) FILTER (by_arrival) AS arrival_alerts, count(*) FILTER (by_time) AS event_time_alerts,
       count(*) FILTER (by_arrival <> by_time) AS changed_events
FROM replayed GROUP BY 1
"""


def alert_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost alerts, duplicate alerts and state resets, based on the counters in the stored alerts.

    Returns one row per key. A restart is an alert whose `total_events` did not increase from the previous alert.
    """
    return alert_review.audit_alert_loss(load(spark, data_dir, "shipment_alerts"))


ALERT_LOSS_AUDIT_SQL = """
WITH kept AS (
    SELECT route_hub_key, total_events::BIGINT AS total, delayed_events::BIGINT AS delayed, last_shipment_id,
           last_event_ts, min(seq) AS seq, count(*) AS copies
    FROM shipment_alerts WHERE route_hub_key IS NOT NULL AND total_events IS NOT NULL AND delayed_events IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(total) OVER arrival AS total_before, lag(delayed) OVER arrival AS delayed_before
    FROM kept WINDOW arrival AS (PARTITION BY route_hub_key ORDER BY seq)
)
SELECT route_hub_key, sum(copies)::BIGINT AS stored_alerts, sum(copies - 1)::BIGINT AS repeated_alerts,
       count(*) FILTER (total <= total_before) AS restarts,
       sum(if(total > total_before, greatest(least(total - 1, 10 * delayed_before) - greatest(total_before, 9), 0), 0))
           ::BIGINT AS lost_alerts
FROM paired GROUP BY 1
"""
