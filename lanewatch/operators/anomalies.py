"""Detect route-hub keys whose delay rate in a short window is an outlier relative to other keys."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewatch.functions.numbers import snap_to_zero, is_at_least
from lanewatch.functions.times import resolve_as_of, shift_timestamp, slot_start
from lanewatch.operators.delays import KEY, delay_rate_agg
from lanewatch.operators.metrics import get_latest_snapshots
from lanewatch.plans.columns import with_summary
from lanewatch.plans.scratch import materialize
from lanewatch.sources.stored import filter_time_range

WINDOW = timedelta(minutes=5)
Z_THRESHOLD = 1.5

# Standard deviation reported when all values are equal.
MIN_STDDEV = 1e-6

_REPORT_COLUMNS = ["generated_at", "mean_delay_rate", "stdev_delay_rate", "sample_size"]
_STATS_COLUMNS = [
    KEY,
    "hub_id",
    "delay_rate",
    "event_count",
    "window_start",
    "window_end",
]
_ANOMALY_COLUMNS = [*_STATS_COLUMNS, "anomaly_score"]


def _window_aggregates() -> list[Column]:
    return [
        F.max("hub_id").alias("hub_id"),
        delay_rate_agg().alias("delay_rate"),
        F.count("*").alias("event_count"),
    ]


def hub_window_stats(
    features: DataFrame,
    as_of: datetime | None = None,
    window: timedelta = WINDOW,
    limit: int | None = None,
) -> DataFrame:
    """Compute each key's delay rate and event count in the `window` before `as_of`.

    If `limit` is set, return only the first `limit` keys in key order.
    """
    end = resolve_as_of(as_of)
    stats = (
        filter_time_range(features, "event_ts", end - window, end)
        .filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(*_window_aggregates())
        .withColumns({"window_start": F.lit(end - window), "window_end": F.lit(end)})
    )
    return stats if limit is None else stats.orderBy(KEY).limit(limit)


def tumbling_window_stats(features: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Compute `hub_window_stats` for every non-empty tumbling window of a batch or streaming DataFrame."""
    return (
        features.dropna(subset=[KEY, "event_ts"])
        .groupBy(KEY, slot_start("event_ts", window).alias("window_start"))
        .agg(*_window_aggregates())
        .withColumn("window_end", shift_timestamp("window_start", window))
    )


def _population_stats(
    column: str, window_spec: WindowSpec | None = None
) -> dict[str, Column]:
    """Build mean, standard deviation and count aggregates for `column`, optionally over `window_spec`."""

    def apply_agg(agg_func) -> Column:
        return (
            agg_func(column)
            if window_spec is None
            else agg_func(column).over(window_spec)
        )

    # Detect constant values with min == max, since rounding error can make their standard deviation nonzero.
    stddev = F.when(apply_agg(F.min) == apply_agg(F.max), MIN_STDDEV).otherwise(
        apply_agg(F.stddev_pop)
    )
    mean = F.when(apply_agg(F.min) == apply_agg(F.max), apply_agg(F.min)).otherwise(
        apply_agg(F.avg)
    )
    return {
        f"mean_{column}": mean,
        f"stdev_{column}": stddev,
        "sample_size": apply_agg(F.count),
    }


def _z_score(value: Column, column: str = "delay_rate") -> Column:
    return snap_to_zero((value - F.col(f"mean_{column}")) / F.col(f"stdev_{column}"))


def _summarize_population(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    return df.agg(
        *(value.alias(name) for name, value in _population_stats(column).items()),
        *extra_aggs,
    )


def add_z_scores(df: DataFrame, column: str = "delay_rate") -> DataFrame:
    """Add `z`, the z-score of `column` based on the population standard deviation.

    Also adds `mean_<column>`, `stdev_<column>` and `sample_size`. If all values are equal, every `z` is 0.
    """
    return with_summary(df, _summarize_population(df, column)).withColumn(
        "z", _z_score(F.col(column), column)
    )


def _filter_outliers(scored: DataFrame, z_threshold: float) -> DataFrame:
    return scored.withColumn("anomaly_score", F.abs("z")).filter(
        is_at_least(F.col("anomaly_score"), z_threshold)
    )


def detect_delay_anomalies(
    stats: DataFrame, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the `hub_window_stats` rows with an absolute z-score of at least `z_threshold`, highest first."""
    outliers = _filter_outliers(add_z_scores(materialize(stats)), z_threshold)
    return outliers.select(*_ANOMALY_COLUMNS).orderBy(F.desc("anomaly_score"), KEY)


def build_anomaly_report(
    stats: DataFrame, as_of: datetime | None = None, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return one row per outlier with population statistics, or a single summary row if there are no outliers."""
    stats = materialize(stats)
    summary = _summarize_population(
        stats,
        "delay_rate",
        F.min("delay_rate").alias("least"),
        F.max("delay_rate").alias("most"),
    )
    max_score = F.greatest(
        F.abs(_z_score(F.col("least"))), F.abs(_z_score(F.col("most")))
    )
    fallback_summary = summary.filter(
        max_score.isNull() | ~is_at_least(max_score, z_threshold)
    )
    report = _filter_outliers(add_z_scores(stats), z_threshold).unionByName(
        fallback_summary, allowMissingColumns=True
    )
    return report.withColumn("generated_at", F.lit(resolve_as_of(as_of))).select(
        *_REPORT_COLUMNS, *_ANOMALY_COLUMNS
    )


def _collect_anomalies() -> Column:
    """Build an aggregate that collects outliers by descending score. The array holds at most one per key."""
    ranked = F.struct(
        (-F.col("anomaly_score")).alias("rank"),
        F.struct(*_ANOMALY_COLUMNS).alias("anomaly"),
    )
    return F.sort_array(
        F.collect_list(F.when(F.col("anomaly_score").isNotNull(), ranked))
    )["anomaly"]


def nest_report(report: DataFrame) -> DataFrame:
    """Aggregate `build_anomaly_report` output into one row with an `anomalies` array, highest score first."""
    return report.agg(
        *(F.max(name).alias(name) for name in _REPORT_COLUMNS),
        _collect_anomalies().alias("anomalies"),
    )


def build_hub_insights(
    alerts: DataFrame,
    stats: DataFrame,
    as_of: datetime | None = None,
    hub_id: str | None = None,
    z_threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Return one row per hub with its pooled delay rate, alert count and `anomalies`.

    A hub can serve several routes, so the latest snapshots of its keys are pooled. Its keys are scored
    against all keys in `stats`, even when `hub_id` restricts the output to one hub.
    """
    hub_filter = (
        F.col("hub_id").isNotNull() if hub_id is None else F.col("hub_id") == hub_id
    )
    total = F.sum(F.zeroifnull("total_events"))
    delayed = F.sum(F.zeroifnull("delayed_events"))
    pooled_rates = (
        get_latest_snapshots(alerts, "hub_id", "total_events", "delayed_events")
        .filter(hub_filter)
        .groupBy("hub_id")
        .agg(
            F.zeroifnull(F.try_divide(delayed, total)).alias("delay_rate"),
            total.alias("total_events"),
        )
    )
    alert_counts = (
        alerts.filter(hub_filter).groupBy("hub_id").agg(F.count("*").alias("alerts"))
    )

    stats = materialize(stats)
    outliers = (
        _filter_outliers(add_z_scores(stats), z_threshold)
        .groupBy("hub_id")
        .agg(
            F.count("*").alias("anomaly_count"),
            F.max("anomaly_score").alias("top_anomaly_score"),
            _collect_anomalies().alias("anomalies"),
        )
    )
    hubs = pooled_rates.join(alert_counts, "hub_id").withColumn(
        "generated_at", F.lit(resolve_as_of(as_of))
    )
    return (
        with_summary(hubs, _summarize_population(stats, "delay_rate"))
        .join(outliers, "hub_id", "left")
        .withColumns(
            {
                "anomaly_count": F.zeroifnull("anomaly_count"),
                "anomalies": F.coalesce("anomalies", F.array()),
            }
        )
    )


def detect_historical_anomalies(
    features: DataFrame, window: timedelta = WINDOW, z_threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Detect outliers in every historical window, scoring each key only against keys in the same window.

    Events are pre-aggregated to one row per key and window, so high-volume windows do not cause skew.
    """
    stats = tumbling_window_stats(features, window).select(
        "window_start", KEY, "event_count", "delay_rate"
    )
    enriched_stats = stats.withColumns(
        _population_stats("delay_rate", Window.partitionBy("window_start"))
    )
    outliers = _filter_outliers(
        enriched_stats.withColumn("z", _z_score(F.col("delay_rate"))), z_threshold
    )
    return outliers.select(
        *stats.columns,
        "sample_size",
        "mean_delay_rate",
        "stdev_delay_rate",
        "anomaly_score",
    )
