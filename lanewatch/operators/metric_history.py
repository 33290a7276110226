"""Backfill platform metric snapshots over a range of scrape times, and query stored samples as time series."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, TimestampType

from lanewatch.functions.times import resolve_as_of, to_micros, micros_between
from lanewatch.operators import metrics
from lanewatch.operators.broker import LOOKBACK, SCRAPE_INTERVAL, filter_lookback
from lanewatch.operators.delays import KEY
from lanewatch.plans.scratch import materialize
from lanewatch.schemas import make_schema

LABELS = [*metrics.GAUGE_LABELS, "detail"]
SAMPLE_SCHEMA = make_schema(
    sample_ts=TimestampType(),
    metric=StringType(),
    **dict.fromkeys(LABELS, StringType()),
    metric_value=DoubleType()
)


def build_metric_snapshots(
    features: DataFrame,
    alerts: DataFrame,
    start: datetime,
    end: datetime,
    every: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Build a point-in-time metric snapshot for each scrape from `start` to `end`.

    Each snapshot matches `build_metric_snapshot` over the rows whose timestamp is null or at or before the scrape.
    Each table is scanned once and pre-aggregated into per-scrape deltas for each series. Only those aggregates
    are replicated to later scrapes.
    """
    start, num_scrapes = (
        resolve_as_of(start),
        (resolve_as_of(end) - resolve_as_of(start)) // every + 1,
    )
    if num_scrapes < 1:
        raise ValueError("the last time must not be before the first")

    def first_scrape_index(ts_col: str) -> Column:
        offset_micros = F.greatest(micros_between(F.lit(start), ts_col), F.lit(0))
        return F.call_function(
            "div", offset_micros + to_micros(every) - 1, F.lit(to_micros(every))
        ).alias("scrape")

    def replicate_to_later_scrapes(deltas: DataFrame) -> DataFrame:
        scrape_index = F.explode(F.sequence("scrape", F.lit(num_scrapes - 1)))
        return materialize(deltas.filter(F.col("scrape") < num_scrapes)).withColumn(
            "scrape", scrape_index
        )

    row_count = F.count("*").alias("repeats")
    rate_seq = F.when(F.col("delay_rate").isNotNull(), F.col("seq"))
    grouped_features = features.groupBy(
        "route_id", "hub_id", "status", "is_delayed", first_scrape_index("event_ts")
    )
    feature_deltas = replicate_to_later_scrapes(
        grouped_features.agg(row_count, F.lit(0).alias("seq"))
    )
    alert_deltas = replicate_to_later_scrapes(
        alerts.groupBy(
            KEY, "route_id", "hub_id", "alert_type", first_scrape_index("last_event_ts")
        ).agg(
            row_count,
            F.max(rate_seq).alias("seq"),
            F.max_by("delay_rate", rate_seq).alias("delay_rate"),
            F.max_by(
                F.struct("seq", "last_event_ts", "delay_rate", "total_events"),
                metrics.recency_sort_key(),
            ).alias("newest"),
        )
    )
    group_cols = ["scrape"]
    latest_alerts = alert_deltas.select("scrape", *metrics.GAUGE_LABELS, "newest.*")
    samples = metrics.build_snapshot_series(
        latest_alerts, metrics.SNAPSHOT_DELAY_RATE, group_cols
    ).withColumn("detail", F.lit(""))
    zero_counts = features.sparkSession.range(num_scrapes).select(
        F.col("id").alias("scrape"), F.lit(0).alias("repeats")
    )
    for df, build_updates, row_count_metric in (
        (feature_deltas, metrics.feature_updates, metrics.FEATURE_ROWS),
        (alert_deltas, metrics.alert_updates, metrics.ALERT_ROWS),
    ):
        event_metrics = metrics.aggregate_metric_updates(
            df, build_updates(F.struct(*df.columns)), group_cols
        )
        table_counts = (
            df.select(*zero_counts.columns)
            .union(zero_counts)
            .groupBy(*group_cols)
            .agg(F.sum("repeats").alias("metric_value"))
        )
        for series in (
            event_metrics,
            table_counts.withColumn("metric", F.lit(row_count_metric)),
        ):
            samples = samples.unionByName(series, allowMissingColumns=True)
    sample_ts = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("scrape") * to_micros(every)
    )
    return (
        samples.fillna("", LABELS)
        .withColumn("sample_ts", sample_ts)
        .select(*SAMPLE_SCHEMA.names)
    )


def get_metric_history(
    history: DataFrame,
    metric: str,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    sum_series: bool = False,
) -> DataFrame:
    """Return stored samples of `metric` in the `lookback` window ending at `as_of`, summed across labels if `sum_series`."""
    samples = filter_lookback(
        history.filter(F.col("metric") == metric), as_of, lookback
    ).select(*SAMPLE_SCHEMA.names)
    return (
        samples.groupBy("sample_ts", "metric").agg(
            F.sum("metric_value").alias("metric_value")
        )
        if sum_series
        else samples
    )
