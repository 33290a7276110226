"""Volumes and delay rates by day, hour, route and hub."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.labels import all_non_empty, null_if_empty
from lanewatch.functions.sketches import distinct_sketch
from lanewatch.functions.times import HOUR, resolve_as_of, slot_start, utc_date
from lanewatch.plans.scratch import materialize

_TRAILING_HOURS = 24
_WEEK_DAYS = 7


def _first_in_group_flags(dimensions: Sequence[str]) -> list[Column]:
    """Flag each shipment's first row per group, for every grouping id of a cube on three `dimensions`.

    Sorting by one rotation of the dimensions makes the groups of all its prefixes contiguous, and every subset
    of the dimensions is a prefix of one of the three rotations.
    """

    def grouping_id(group_cols: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in group_cols
        )

    flags_by_id = {}
    for offset in range(len(dimensions)):
        rotation = [*dimensions[offset:], *dimensions[:offset]]
        window = Window.partitionBy("shipment_id").orderBy(*rotation)
        is_first = F.row_number().over(window) == 1
        flags_by_id.setdefault(grouping_id([]), is_first)
        for prefix_len, name in enumerate(rotation, start=1):
            is_first |= ~F.lag(name).over(window).eqNullSafe(F.col(name))
            flags_by_id.setdefault(grouping_id(rotation[:prefix_len]), is_first)
    return [
        flags_by_id[gid] & F.col("shipment_id").isNotNull()
        for gid in sorted(flags_by_id)
    ]


def build_delay_rollup(features: DataFrame) -> DataFrame:
    """Compute event counts, delay rates and exact distinct shipments for every subset of day, route and hub.

    `by_day`, `by_route` and `by_hub` distinguish a subtotal from a group whose value is null.

    A cube with a distinct count would shuffle eight copies of every shipment. Instead, each shipment is flagged
    once per group, using a window over its own rows (at most one per day, route and hub). The flags are
    additive, so the cube runs on a small pre-aggregated table.
    """
    dimension_by_flag = {
        "by_day": "event_date",
        "by_route": "route_id",
        "by_hub": "hub_id",
    }
    dimensions = list(dimension_by_flag.values())
    day = utc_date("event_ts").alias("event_date")
    shipment = null_if_empty("shipment_id").alias("shipment_id")
    shipment_counts = features.groupBy(day, "route_id", "hub_id", shipment).agg(
        F.count("*").alias("events"), F.count_if("is_delayed").alias("delayed_events")
    )
    first_flags = {
        f"first_{gid}": flag.cast("int")
        for gid, flag in enumerate(_first_in_group_flags(dimensions))
    }
    sums = [
        F.sum(name).alias(name) for name in ("events", "delayed_events", *first_flags)
    ]
    totals = shipment_counts.withColumns(first_flags).groupBy(*dimensions).agg(*sums)
    grouping_flags = [
        (F.grouping(name) == 0).alias(flag) for flag, name in dimension_by_flag.items()
    ]
    return (
        totals.cube(*dimensions)
        .agg(*grouping_flags, *sums, F.grouping_id().cast("int").alias("grouping_id"))
        .withColumn("delay_rate", F.col("delayed_events") / F.col("events"))
        .withColumn("shipments", F.array(*first_flags)[F.col("grouping_id")])
        .select(
            *dimension_by_flag,
            *dimensions,
            "events",
            "delayed_events",
            "delay_rate",
            "shipments",
        )
    )


def explode_hours(start: datetime, end: datetime) -> Column:
    """Return a generator column with one row per hour from `start` (inclusive) to `end` (exclusive)."""
    start, end = resolve_as_of(start), resolve_as_of(end)
    if end <= start or any(
        bound.timestamp() % HOUR.total_seconds() for bound in (start, end)
    ):
        raise ValueError("start and end must be whole UTC hours, with start first")
    seconds = F.sequence(
        F.lit(int(start.timestamp())),
        F.lit(int((end - HOUR).timestamp())),
        F.lit(HOUR.seconds),
    )
    return F.explode(F.transform(seconds, lambda second: F.timestamp_seconds(second)))


def compute_rolling_delay_series(
    features: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count events and delays per hub and hour from `start` to `end`, with rolling 24-hour totals.

    The result includes hours with no events and hubs whose events all fall outside the period.
    """
    start = resolve_as_of(start)
    end = resolve_as_of(end)
    lookback_start = start - (_TRAILING_HOURS - 1) * HOUR
    hour = F.when(
        (F.col("event_ts") >= lookback_start) & (F.col("event_ts") < end),
        slot_start("event_ts", HOUR),
    )
    hourly_counts = materialize(
        features.filter(all_non_empty("hub_id"))
        .groupBy("hub_id", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("events"),
            F.count_if("is_delayed").alias("delayed_events"),
        )
    )
    time_spine = (
        hourly_counts.select("hub_id")
        .distinct()
        .withColumn("hour_start", explode_hours(lookback_start, end))
    )
    series = time_spine.join(hourly_counts, ["hub_id", "hour_start"], "left").fillna(0)
    rolling_window = (
        Window.partitionBy("hub_id")
        .orderBy("hour_start")
        .rowsBetween(1 - _TRAILING_HOURS, 0)
    )
    events_24h = F.sum("events").over(rolling_window)
    delayed_24h = F.sum("delayed_events").over(rolling_window)
    rolling = series.withColumns(
        {
            "events_24h": events_24h,
            "delay_rate_24h": F.try_divide(delayed_24h, events_24h),
        }
    )
    return rolling.filter(F.col("hour_start") >= start)


def distinct_shipments(features: DataFrame) -> DataFrame:
    """Estimate distinct shipments per hub for each day and for the week ending on that day.

    Events are read once into an HLL sketch per hub and day. A weekly estimate is the union of seven sketches.
    """
    daily_sketches = (
        features.filter(
            all_non_empty("shipment_id", "hub_id") & F.col("event_ts").isNotNull()
        )
        .groupBy("hub_id", utc_date("event_ts").alias("day"))
        .agg(
            F.count("*").alias("events"),
            distinct_sketch("shipment_id").alias("shipments"),
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(_WEEK_DAYS - 1)))
        )
        .groupBy("hub_id", F.date_add("day", F.col("days_later")).alias("event_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("shipments"))).alias(
                "shipments_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("shipments")).alias("shipments_week"),
        )
        .filter(F.col("events").isNotNull())
    )
