"""Score risk by comparing the delay rate in each key's recent alerts with its own baseline.

Both rates are simple means over alert rows, not weighted by event count, and the baseline includes the recent rows.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.labels import route_hub_key
from lanewatch.functions.numbers import snap_to_zero, is_finite, risk_severity
from lanewatch.functions.times import (
    HOUR,
    MICROSECOND,
    resolve_as_of,
    to_micros,
    slot_number,
    slot_offset,
)
from lanewatch.operators.delays import KEY
from lanewatch.operators.insights import rank_top_n, validate_range
from lanewatch.operators.journeys import filter_valid_scans
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.sources.stored import filter_time_range

RECENT_WINDOW = timedelta(hours=1)
BASELINE_WINDOW = timedelta(days=7)


def compare_recent_to_baseline(
    alerts: DataFrame,
    as_of: datetime | None = None,
    recent: timedelta = RECENT_WINDOW,
    baseline: timedelta = BASELINE_WINDOW,
) -> DataFrame:
    """Compute the recent and baseline mean delay rates for each key with a recent alert, in a single scan.

    Neither window has an upper bound. For a point-in-time result, filter out alerts after `as_of` first.
    """
    if recent > baseline:
        raise ValueError(
            "the baseline must reach at least as far back as the recent period"
        )
    now = resolve_as_of(as_of)
    is_recent = F.col("last_event_ts") >= now - recent
    return (
        filter_time_range(alerts, "last_event_ts", start=now - baseline)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max(F.when(is_recent, F.col("hub_id"))).alias("hub_id"),
            F.max(F.when(is_recent, F.col("route_id"))).alias("route_id"),
            F.avg(F.when(is_recent, F.col("delay_rate"))).alias("current_delay_rate"),
            F.avg("delay_rate").alias("baseline_delay_rate"),
            F.bool_or(is_recent).alias("is_active"),
        )
        .filter("is_active")
        .drop("is_active")
    )


def with_risk(rates: DataFrame) -> DataFrame:
    """Add `risk_score`, the current rate's relative change from the baseline, and its `severity`."""
    current = F.col("current_delay_rate")
    baseline = F.col("baseline_delay_rate")
    score = F.when(baseline == 0, 0.0).otherwise(
        snap_to_zero(F.try_divide(current - baseline, baseline))
    )
    return rates.withColumn("risk_score", score).withColumn(
        "severity", risk_severity(F.col("risk_score"))
    )


def hub_risk(
    alerts: DataFrame, as_of: datetime | None = None, limit: int = 10
) -> DataFrame:
    """Return the top `limit` keys by risk score (last hour versus last seven days). Null scores rank first."""
    validate_range("limit", limit, 1, 100)
    scored = with_risk(compare_recent_to_baseline(alerts, as_of))
    ranked = rank_top_n(scored, limit, "risk_score", KEY)
    return ranked.select(KEY, "place", *scored.drop(KEY).columns)


def compute_hub_risk_history(alerts: DataFrame) -> DataFrame:
    """Compute each key's point-in-time risk at every hour boundary where it had recent alerts.

    Alerts are pre-aggregated to one row per key and hour before any window function runs. Both window bounds are
    inclusive, so alerts exactly on the hour are aggregated separately and added to the window that starts there.
    """
    valid_alerts = alerts.dropna(subset=[KEY, "last_event_ts"]).filter(
        is_finite("delay_rate")
    )
    on_boundary = slot_offset("last_event_ts", HOUR) == 0
    pre_aggregated = valid_alerts.groupBy(
        KEY,
        slot_number("last_event_ts", HOUR).alias("hour"),
        on_boundary.alias("on_edge"),
    ).agg(F.count("*").alias("alerts"), F.sum("delay_rate").alias("rates"))

    def make_bucket(hour_end: Column, at_start: Column) -> Column:
        return F.struct(hour_end.alias("hour_end"), at_start.alias("at_start"))

    current_bucket = make_bucket(F.col("hour") + 1, F.col("on_edge"))
    previous_bucket = make_bucket(F.col("hour"), F.lit(False))
    buckets = F.when(
        F.col("on_edge"), F.array(current_bucket, previous_bucket)
    ).otherwise(F.array(current_bucket))
    partial_sums = [
        F.sum(F.when(condition, F.col(measure)).otherwise(0)).alias(
            f"{measure}_{suffix}"
        )
        for measure in ("alerts", "rates")
        for suffix, condition in (
            ("at_start", F.col("at_start")),
            ("after_start", ~F.col("at_start")),
        )
    ]
    hourly_totals = (
        pre_aggregated.select(KEY, "alerts", "rates", F.inline(buckets))
        .groupBy(KEY, "hour_end")
        .agg(*partial_sums)
    )

    def rolling_sum(measure: str, period: timedelta) -> Column:
        window = Window.partitionBy(KEY).orderBy("hour_end")
        frame_start = 1 - period // HOUR
        boundary_sum = F.sum(f"{measure}_at_start").over(
            window.rangeBetween(frame_start, frame_start)
        )
        return F.sum(f"{measure}_after_start").over(
            window.rangeBetween(frame_start, 0)
        ) + F.zeroifnull(boundary_sum)

    return with_risk(
        hourly_totals.select(
            KEY,
            F.timestamp_micros(F.col("hour_end") * to_micros(HOUR)).alias("as_of"),
            rolling_sum("alerts", RECENT_WINDOW).alias("recent_alerts"),
            (
                rolling_sum("rates", RECENT_WINDOW)
                / rolling_sum("alerts", RECENT_WINDOW)
            ).alias("current_delay_rate"),
            (
                rolling_sum("rates", BASELINE_WINDOW)
                / rolling_sum("alerts", BASELINE_WINDOW)
            ).alias("baseline_delay_rate"),
        )
    )


def compute_open_shipment_risk(
    features: DataFrame,
    alerts: DataFrame,
    routes: DataFrame,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the remaining planned stops of each shipment open at `as_of`, with each stop's risk at that time.

    Risk is null for stops with no alert in the last hour. Shipments whose last hub is off-route produce no rows.
    """
    now = resolve_as_of(as_of)
    latest = F.max(
        F.struct("event_ts", "seq", "route_id", F.col("hub_id").alias("last_hub_id"))
    ).alias("latest")
    open_shipments = (
        filter_valid_scans(
            filter_time_range(features, "event_ts", end=now + MICROSECOND)
        )
        .groupBy("shipment_id")
        .agg(
            latest,
            F.count_if(F.col("status").isin("DELIVERED", "CANCELLED")).alias("endings"),
        )
        .filter("endings = 0")
        .select("shipment_id", "latest.route_id", "latest.last_hub_id")
    )
    last_hub_position = F.array_position("hubs", F.col("last_hub_id"))
    remaining_stops = (
        open_shipments.join(routes, "route_id")
        .select("*", F.posexplode("hubs").alias("at", "hub_id"))
        .filter(
            (last_hub_position > 0)
            & (F.col("at") >= last_hub_position)
            & F.col("hub_id").isNotNull()
        )
        .withColumns(
            {"stop_no": F.col("at") + 1, KEY: route_hub_key("route_id", "hub_id")}
        )
    )
    alerts_as_of = filter_time_range(
        alerts, "last_event_ts", end=now + MICROSECOND
    ).filter(is_finite("delay_rate"))
    risk_cols = "current_delay_rate", "risk_score", "severity"
    risks = broadcast_if_small(
        with_risk(compare_recent_to_baseline(alerts_as_of, now)).select(KEY, *risk_cols)
    )
    return remaining_stops.join(risks, KEY, "left").select(
        "shipment_id", "stop_no", "route_id", "last_hub_id", "hub_id", *risk_cols
    )
