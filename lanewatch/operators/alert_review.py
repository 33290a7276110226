"""Replay the alert rule over stored events to evaluate and tune it."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.operators.delays import (
    KEY,
    AlertRule,
    delay_flag,
    compute_running_delay_stats,
    with_delay_rate,
)
from lanewatch.plans.ordered import (
    Measure,
    OrderedGroups,
    previous_row,
    running_count,
    running_max,
)

_MAX_TIME_SENTINEL = 2**63 - 1


def _counters() -> dict[str, Measure]:
    return {
        "total_events": running_count(),
        "delayed_events": running_count(F.col("is_delayed")),
    }


def _previous_event_alerted(rule: AlertRule) -> Column:
    """Check whether the key's previous event alerted. Its counters are derived from this row, so no `lag` is needed."""
    return rule.holds(F.col("total_events") - 1, F.col("delayed_events") - delay_flag())


def alert_episodes(features: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Aggregate each run of consecutive alerts for a key into one row, with its recovery event, if any."""
    events = features.select("seq", KEY, "event_ts", "is_delayed")
    is_alerting = rule.holds()
    running_stats = OrderedGroups(events, [KEY], ["seq"]).scan_in_stages(
        events,
        _counters(),
        {"episode": running_count(is_alerting & ~_previous_event_alerted(rule))},
    )
    alert_seq = F.when(is_alerting, F.col("seq"))
    return (
        with_delay_rate(running_stats)
        .filter(is_alerting | _previous_event_alerted(rule))
        .groupBy(KEY, "episode")
        .agg(
            F.min(alert_seq).alias("first_seq"),
            F.max(alert_seq).alias("last_seq"),
            F.count(alert_seq).alias("alerts"),
            F.max(F.when(is_alerting, F.col("delay_rate"))).alias("peak_delay_rate"),
            F.min_by("event_ts", "seq").alias("started_at"),
            F.max(F.when(~is_alerting, F.col("seq"))).alias("recovered_seq"),
            F.max(F.when(~is_alerting, F.col("event_ts"))).alias("recovered_at"),
        )
        .drop("episode")
    )


def backtest_rules(features: DataFrame, rules: Sequence[AlertRule]) -> DataFrame:
    """Return one row per rule with counts of alerts, keys that alerted, episodes and keys still alerting.

    The running counters do not depend on the rule, so all rules are evaluated in a single replay.
    """
    key_aggs = [
        F.max("total_events").alias("total_events"),
        F.max("delayed_events").alias("delayed_events"),
    ]
    rule_summaries = []
    for index, rule in enumerate(rules):
        alerts_col = f"alerts_{index}"
        episodes_col = f"episodes_{index}"
        key_aggs.append(F.count_if(rule.holds()).alias(alerts_col))
        key_aggs.append(
            F.count_if(rule.holds() & ~_previous_event_alerted(rule)).alias(
                episodes_col
            )
        )
        rule_summaries.append(
            F.struct(
                F.lit(rule.min_events).alias("min_events"),
                F.lit(float(rule.threshold)).alias("threshold"),
                F.zeroifnull(F.sum(alerts_col)).alias("alerts"),
                F.count_if(F.col(alerts_col) > 0).alias("alerting_keys"),
                F.zeroifnull(F.sum(episodes_col)).alias("episodes"),
                F.count_if(rule.holds()).alias("open_keys"),
            )
        )
    stats = compute_running_delay_stats(features.select("seq", KEY, "is_delayed"))
    return (
        stats.groupBy(KEY)
        .agg(*key_aggs)
        .agg(F.array(*rule_summaries).alias("outcomes"))
        .select(F.inline("outcomes"))
    )


def event_time_replay_diff(
    features: DataFrame, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Compare each key's alerts when events are replayed in arrival order and in event-time order.

    Null timestamps sort last in event-time order. An event is late if one with a later timestamp arrived before it.
    """
    event_micros = F.coalesce(
        F.unix_micros("event_ts"), F.lit(_MAX_TIME_SENTINEL)
    ).alias("happened")
    events = features.select("seq", KEY, "event_ts", "is_delayed", event_micros)
    event_time_groups = OrderedGroups(events, [KEY], ["happened", "seq"])
    measures = {"newest": running_max(F.col("event_ts")), **_counters()}
    by_arrival = event_time_groups.ignoring_first_order().scan_in_stages(
        events, measures
    )
    by_arrival = by_arrival.select(
        "seq",
        KEY,
        "is_delayed",
        "happened",
        (F.col("event_ts") < F.col("newest")).alias("is_late"),
        rule.holds().alias("alerted"),
    )
    by_event_time = event_time_groups.scan_in_stages(by_arrival, _counters())
    return by_event_time.groupBy(KEY).agg(
        F.count("*").alias("events"),
        F.count_if("is_late").alias("late_events"),
        F.count_if("alerted").alias("arrival_alerts"),
        F.count_if(rule.holds()).alias("event_time_alerts"),
        F.count_if(rule.holds() != F.col("alerted")).alias("changed_events"),
    )


def audit_alert_loss(alerts: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Count duplicate alerts, lost alerts and producer counter resets for each key.

    The delay count never decreases between resets. When `total_events` has a gap, the rule must therefore have
    fired at every skipped total for which it holds with the delay count from before the gap.
    """
    dedup_keys = [
        KEY,
        "total_events",
        "delayed_events",
        "last_shipment_id",
        "last_event_ts",
    ]
    valid_alerts = alerts.dropna(subset=dedup_keys[:3])
    deduplicated = (
        valid_alerts.groupBy(*dedup_keys)
        .agg(F.min("seq").alias("seq"), F.count("*").alias("copies"))
        .drop(*dedup_keys[3:])
    )
    with_previous = OrderedGroups(valid_alerts, [KEY], ["seq"]).scan_in_stages(
        deduplicated, {"before": previous_row(*dedup_keys[1:3])}
    )

    total = F.col("total_events")
    previous = F.col("before")
    threshold = Fraction(str(rule.threshold))
    max_alerting_total = F.floor(
        F.try_divide(
            previous["delayed_events"] * threshold.denominator,
            F.lit(threshold.numerator),
        )
    )
    lost_count = (
        F.least(total - 1, max_alerting_total)
        - F.greatest(previous["total_events"] + 1, F.lit(rule.min_events))
        + 1
    )
    return with_previous.groupBy(KEY).agg(
        F.sum("copies").alias("stored_alerts"),
        F.sum(F.col("copies") - 1).alias("repeated_alerts"),
        F.count_if(total <= previous["total_events"]).alias("restarts"),
        F.sum(
            F.when(previous.isNotNull() & (lost_count > 0), lost_count).otherwise(0)
        ).alias("lost_alerts"),
    )
