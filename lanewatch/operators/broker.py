"""Broker health from scraped metric samples: dashboard charts and tiles, throughput and lag episodes.

A series is identified by a metric, an instance and three labels, any of which may be null. It has one
value per scrape time, but the stored samples may contain duplicates.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.numbers import Bands, snap_to_zero, is_finite, is_number
from lanewatch.functions.times import (
    SECOND,
    resolve_as_of,
    to_micros,
    micros_between,
    minutes_between,
    slot_start,
)
from lanewatch.plans.gaps import find_time_gaps
from lanewatch.plans.ordered import OrderedGroups, previous_row, running_count

LABELS = ["instance_name", "consumer_group", "topic", "partition_no"]
SERIES_KEYS = ["metric", *LABELS]
LOOKBACK = timedelta(minutes=15)
SCRAPE_INTERVAL = timedelta(seconds=15)

# Names of the scraped broker metrics.
LAG = "kafka_consumergroup_lag"
BROKERS = "kafka_brokers"
MEMBERS = "kafka_consumergroup_members"
UNDER_REPLICATED = "kafka_topic_partition_under_replicated_partition"
WRITE_OFFSET = "kafka_topic_partition_current_offset"
READ_OFFSET = "kafka_consumergroup_current_offset"
PARTITIONS = "kafka_topic_partitions"
IN_SYNC_REPLICAS = "kafka_topic_partition_in_sync_replica"

LAG_BANDS = Bands("green", {"orange": 25, "red": 100})


@dataclass(frozen=True)
class Panel:
    """Dashboard panel configuration for one metric. Each `%s` in `legend` is filled with one of `labels`."""

    metric: str
    legend: str = ""
    labels: Sequence[str] = ()
    bands: Bands | None = None


# Dashboard panels: charts plot every series, and tiles show the current sum.
CHARTS = (
    Panel(LAG, "%s | %s", ("consumer_group", "topic")),
    Panel(WRITE_OFFSET, "%s | p%s", ("topic", "partition_no")),
    Panel(READ_OFFSET, "%s | %s", ("consumer_group", "topic")),
    Panel(PARTITIONS, "%s", ("topic",)),
    Panel(IN_SYNC_REPLICAS, "%s | p%s", ("topic", "partition_no")),
)
TILES = {
    "backlog": Panel(LAG, bands=LAG_BANDS),
    "brokers": Panel(BROKERS, bands=Bands("red", {"green": 1})),
    "members": Panel(MEMBERS, "%s", ("consumer_group",)),
    "under_replicated": Panel(UNDER_REPLICATED, bands=Bands("green", {"red": 1})),
    "partitions": Panel(PARTITIONS, "%s", ("topic",)),
}


def _case_by_metric(values_by_metric: Mapping[str, Column]) -> Column:
    cases = (
        F.when(F.col("metric") == metric, value)
        for metric, value in values_by_metric.items()
    )
    return F.coalesce(*cases, F.lit(None).cast("string"))


def _legend(panels: Iterable[Panel]) -> Column:
    def format_legend(panel: Panel) -> Column:
        return F.format_string(
            panel.legend, *(F.coalesce(label, F.lit("")) for label in panel.labels)
        )

    return _case_by_metric({panel.metric: format_legend(panel) for panel in panels})


def _filter_metrics(samples: DataFrame, metrics: Iterable[str]) -> DataFrame:
    return samples.filter(F.col("metric").isin(*metrics))


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    return samples.dropDuplicates([*SERIES_KEYS, "sample_ts"])


def filter_lookback(
    samples: DataFrame, as_of: datetime | None, lookback: timedelta
) -> DataFrame:
    """Filter samples to the `lookback` window ending at `as_of`, inclusive of both bounds."""
    end = resolve_as_of(as_of)
    return samples.filter(F.col("sample_ts").between(end - lookback, end))


def _get_latest_numeric_samples(
    samples: DataFrame, series_keys: Sequence[str], value_column: str
) -> DataFrame:
    return (
        samples.filter(is_number(value_column))
        .groupBy(*series_keys)
        .agg(
            F.max("sample_ts").alias("sample_ts"),
            F.max_by(value_column, "sample_ts").alias(value_column),
        )
    )


def get_metric_series(
    samples: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    charts: Sequence[Panel] = CHARTS,
) -> DataFrame:
    """Return the data points and legends for `charts` in the inclusive `lookback` window ending at `as_of`."""
    points = _deduplicate_samples(
        filter_lookback(
            _filter_metrics(samples, (chart.metric for chart in charts)),
            as_of,
            lookback,
        )
    )
    return points.select(
        *SERIES_KEYS, "sample_ts", _legend(charts).alias("legend"), "sample_value"
    )


def compute_metric_totals(
    samples: DataFrame, metrics: Sequence[str] = (LAG, UNDER_REPLICATED)
) -> DataFrame:
    """Sum each metric across its labels, per instance and scrape time."""
    return (
        _deduplicate_samples(_filter_metrics(samples, metrics))
        .groupBy("metric", "instance_name", "sample_ts")
        .agg(
            F.sum("sample_value").alias("total_value"),
            F.count("sample_value").alias("series_count"),
        )
    )


def get_metric_status(
    samples: DataFrame,
    as_of: datetime | None = None,
    metric: str = LAG,
    bands: Bands = LAG_BANDS,
) -> DataFrame:
    """Return the last known value and `band` of each `metric` series at `as_of`, with no staleness limit."""
    history = _filter_metrics(samples, [metric]).filter(
        F.col("sample_ts") <= resolve_as_of(as_of)
    )
    return _get_latest_numeric_samples(history, LABELS, "sample_value").withColumn(
        "band", bands.of(F.col("sample_value"))
    )


def build_dashboard_tiles(
    samples: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    tiles: Mapping[str, Panel] = TILES,
) -> DataFrame:
    """Return the latest numeric sum within `lookback` and its `band` for each tile, instance and legend."""
    sums = (
        _deduplicate_samples(
            filter_lookback(
                _filter_metrics(samples, (tile.metric for tile in tiles.values())),
                as_of,
                lookback,
            )
        )
        .groupBy(
            "metric",
            "instance_name",
            _legend(tiles.values()).alias("legend"),
            "sample_ts",
        )
        .agg(F.sum("sample_value").alias("panel_value"))
    )
    panel = _case_by_metric({tile.metric: F.lit(name) for name, tile in tiles.items()})
    band = _case_by_metric(
        {
            tile.metric: tile.bands.of(F.col("panel_value"))
            for tile in tiles.values()
            if tile.bands
        }
    )
    return _get_latest_numeric_samples(
        sums, ["metric", "instance_name", "legend"], "panel_value"
    ).select(
        panel.alias("panel"),
        "instance_name",
        "legend",
        "sample_ts",
        "panel_value",
        band.alias("band"),
    )


def compute_offset_rates(
    samples: DataFrame, window: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compute messages written and read per second from the deltas between consecutive offset samples.

    A decreasing offset is treated as a reset to 0. Each delta is assigned to the window of its later sample.
    """
    offset = F.col("sample_value")
    offsets = _filter_metrics(samples, [WRITE_OFFSET, READ_OFFSET]).filter(
        is_finite(offset) & (offset >= 0)
    )
    series = OrderedGroups(offsets, SERIES_KEYS, ["sample_ts"])
    sample_pairs = series.scan(
        _deduplicate_samples(series.colocate(offsets)),
        before=previous_row("sample_ts", "sample_value"),
    )
    is_reset = offset < F.col("before.sample_value")
    messages = F.sum(
        F.when(is_reset, offset).otherwise(offset - F.col("before.sample_value"))
    )
    seconds = F.sum(micros_between("before.sample_ts", "sample_ts")) / to_micros(SECOND)
    return (
        sample_pairs.filter(F.col("before").isNotNull())
        .groupBy(*SERIES_KEYS, slot_start("sample_ts", window).alias("window_start"))
        .agg(
            messages.alias("messages"),
            (messages / seconds).alias("per_second"),
            F.count_if(is_reset).alias("restarts"),
        )
    )


def find_lag_breach_episodes(samples: DataFrame, bands: Bands = LAG_BANDS) -> DataFrame:
    """Find each run of consecutive lag samples above the lowest band, with its recovery time."""
    lag_samples = _filter_metrics(samples, [LAG]).filter(is_number("sample_value"))
    is_healthy = F.col("sample_value") < min(bands.starts.values())
    series = OrderedGroups(lag_samples, LABELS, ["sample_ts"])
    running_counts = series.scan(
        _deduplicate_samples(series.colocate(lag_samples)),
        healthy_so_far=running_count(is_healthy),
    )
    # Gaps and islands: a breach and its recovery sample share the same count of preceding healthy samples.
    episode_id = F.col("healthy_so_far") - is_healthy.cast("int")
    return (
        running_counts.groupBy(*LABELS, episode_id.alias("episode"))
        .agg(
            F.min("sample_ts").alias("started_at"),
            F.max(F.when(is_healthy, F.col("sample_ts"))).alias("recovered_at"),
            F.count_if(~is_healthy).alias("samples"),
            F.max("sample_value").alias("peak_lag"),
        )
        .filter(F.col("samples") > 0)
        .withColumn("band", bands.of(F.col("peak_lag")))
        .drop("episode")
    )


def compute_lag_trends(
    samples: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute the lag trend per consumer group and topic over the `lookback` window ending at `as_of`.

    A linear regression is fitted per partition, so a missed scrape does not appear as a drop in lag.
    `current_lag` and `growth_per_minute` are summed across partitions, and `peak_partition_lag` is the maximum.
    `minutes_to_drain` is null unless the backlog is zero or shrinking. Negative lag means unknown and is ignored.
    """
    lag = F.col("sample_value")
    relative_minutes = minutes_between(F.lit(resolve_as_of(as_of)), "sample_ts")
    partition_trends = (
        _deduplicate_samples(
            filter_lookback(_filter_metrics(samples, [LAG]), as_of, lookback).filter(
                is_finite(lag) & (lag >= 0)
            )
        )
        .groupBy(*LABELS)
        .agg(
            F.max_by(lag, "sample_ts").alias("latest"),
            F.max(lag).alias("peak"),
            F.regr_slope(lag, relative_minutes).alias("slope"),
        )
    )
    group_trends = partition_trends.groupBy(
        "instance_name", "consumer_group", "topic"
    ).agg(
        F.count("*").alias("partitions"),
        F.sum("latest").alias("current_lag"),
        F.max("peak").alias("peak_partition_lag"),
        snap_to_zero(F.sum("slope")).alias("growth_per_minute"),
    )
    backlog = F.col("current_lag")
    growth = F.col("growth_per_minute")
    return group_trends.withColumn(
        "minutes_to_drain",
        F.when(backlog == 0, 0.0).when(growth < 0, backlog / -growth),
    )


def find_scrape_gaps(
    samples: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Find gaps longer than 1.5 times `interval` between consecutive scrapes of an instance."""
    gaps = find_time_gaps(samples, ["instance_name"], "sample_ts", 1.5 * interval)
    interval_count = F.round(
        micros_between("silent_from", "silent_until") / to_micros(interval)
    ).cast("long")
    return gaps.withColumn("missed_scrapes", interval_count - 1)
