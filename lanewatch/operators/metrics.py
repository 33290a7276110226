"""Compute the counters and gauges that the platform exports about its own data.

Event metrics are aggregated from features and alerts, in batch or streaming mode, and use `unknown`
for missing labels. Table gauges describe the stored tables and use the empty string instead.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from lanewatch.functions.exposition import format_label_set, sample_value
from lanewatch.functions.labels import metric_label
from lanewatch.functions.times import resolve_as_of
from lanewatch.operators.delays import KEY
from lanewatch.plans.scratch import materialize
from lanewatch.schemas import make_schema

# Metric names.
SHIPMENTS_TOTAL = "shipments_total"
SHIPMENTS_DELAYED_TOTAL = "shipments_delayed_total"
ALERTS_TOTAL = "alerts_total"
DELAY_RATE = "route_hub_delay_rate"
TOTAL_EVENTS = "route_hub_total_events"
FEATURE_ROWS = "shipment_features_rows"
ALERT_ROWS = "shipment_alerts_rows"
SNAPSHOT_DELAY_RATE = "snapshot_delay_rate"

_HELP = {
    SHIPMENTS_TOTAL: "Shipment events per route, hub and status.",
    SHIPMENTS_DELAYED_TOTAL: "Delayed shipment events per route and hub.",
    ALERTS_TOTAL: "Alerts per route, hub and alert type.",
    DELAY_RATE: "Delay rate in the last alert to arrive for a route and hub.",
    SNAPSHOT_DELAY_RATE: "Delay rate in the newest stored alert of a route-hub key.",
    TOTAL_EVENTS: "Events counted in the newest stored alert of a route-hub key.",
    FEATURE_ROWS: "Rows in the features table.",
    ALERT_ROWS: "Rows in the alerts table.",
}

# Prepended to every metric name in the Prometheus exposition output.
METRIC_PREFIX = "lanewatch_"

EVENT_SERIES_KEYS = ["metric", "route_id", "hub_id", "detail"]
EVENT_METRIC_SCHEMA = make_schema(
    **dict.fromkeys(EVENT_SERIES_KEYS, StringType()), metric_value=DoubleType()
)

GAUGE_LABELS = [KEY, "route_id", "hub_id"]
TABLE_GAUGE_SCHEMA = make_schema(
    metric=StringType(),
    **dict.fromkeys(GAUGE_LABELS, StringType()),
    metric_value=DoubleType(),
)


def _metric_update(
    metric: str, row: Column, detail: str | None = None, reading: Column | None = None
) -> Column:
    """Build a series update that sets a gauge to `reading`, or increments a counter if `reading` is omitted."""
    return F.struct(
        F.lit(metric).alias("metric"),
        metric_label(row["route_id"]).alias("route_id"),
        metric_label(row["hub_id"]).alias("hub_id"),
        (F.lit("") if detail is None else metric_label(row[detail])).alias("detail"),
        (F.lit(None) if reading is None else reading).cast("double").alias("reading"),
    )


def feature_updates(feature: Column) -> Column:
    """Return the array of metric updates for a feature struct."""
    delayed_update = F.when(
        feature["is_delayed"], _metric_update(SHIPMENTS_DELAYED_TOTAL, feature)
    )
    return F.array(_metric_update(SHIPMENTS_TOTAL, feature, "status"), delayed_update)


def alert_updates(alert: Column) -> Column:
    """Return the array of metric updates for an alert struct."""
    rate_update = F.when(
        alert["delay_rate"].isNotNull(),
        _metric_update(DELAY_RATE, alert, reading=alert["delay_rate"]),
    )
    return F.array(_metric_update(ALERTS_TOTAL, alert, "alert_type"), rate_update)


def aggregate_metric_updates(
    df: DataFrame, updates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `updates` into one value per series and `by` group, weighting each row by `repeats`.

    Gauges take their latest reading by `seq`.
    """
    exploded = df.select(*by, "seq", "repeats", F.inline(updates)).filter(
        F.col("metric").isNotNull()
    )
    last_reading = F.max_by(
        "reading", F.when(F.col("reading").isNotNull(), F.col("seq"))
    )
    return exploded.groupBy(*by, *EVENT_SERIES_KEYS).agg(
        F.coalesce(last_reading, F.sum("repeats")).alias("metric_value")
    )


def _compute_feature_metrics(features: DataFrame) -> DataFrame:
    labels = ["route_id", "hub_id", "status", "is_delayed"]
    pre_aggregated = features.groupBy(*labels).agg(
        F.count("*").alias("repeats"), F.lit(0).alias("seq")
    )
    return aggregate_metric_updates(pre_aggregated, feature_updates(F.struct(*labels)))


def _compute_alert_metrics(alerts: DataFrame) -> DataFrame:
    labels = ["route_id", "hub_id", "alert_type"]
    rate = F.col("delay_rate").try_cast("double")
    rate_seq = F.when(rate.isNotNull(), F.col("seq"))
    pre_aggregated = alerts.groupBy(*labels).agg(
        F.count("*").alias("repeats"),
        F.max(rate_seq).alias("seq"),
        F.max_by(rate, rate_seq).alias("delay_rate"),
    )
    return aggregate_metric_updates(
        pre_aggregated, alert_updates(F.struct(*labels, "delay_rate"))
    )


def _select_counter(
    metrics: DataFrame, name: str, detail: str | None = None
) -> DataFrame:
    labels = (
        ["route_id", "hub_id"]
        if detail is None
        else ["route_id", "hub_id", F.col("detail").alias(detail)]
    )
    return metrics.filter(F.col("metric") == name).select(
        *labels, F.col("metric_value").cast("long").alias("n")
    )


def compute_shipment_counters(features: DataFrame) -> DataFrame:
    """Return the event count `n` per route, hub and status."""
    return _select_counter(
        _compute_feature_metrics(features), SHIPMENTS_TOTAL, "status"
    )


def compute_delayed_counters(features: DataFrame) -> DataFrame:
    """Return the delayed event count `n` per route and hub, omitting pairs with no delayed events."""
    return _select_counter(
        _compute_feature_metrics(features.filter("is_delayed")), SHIPMENTS_DELAYED_TOTAL
    )


def compute_alert_counters(alerts: DataFrame) -> DataFrame:
    """Return the alert count `n` per route, hub and alert type."""
    return _select_counter(_compute_alert_metrics(alerts), ALERTS_TOTAL, "alert_type")


def compute_latest_rate_gauge(alerts: DataFrame) -> DataFrame:
    """Return the latest numeric `delay_rate` per route and hub, by arrival order rather than event time."""
    gauge = _compute_alert_metrics(alerts).filter(F.col("metric") == DELAY_RATE)
    return gauge.select("route_id", "hub_id", F.col("metric_value").alias("delay_rate"))


def count_table_rows(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return a row-count gauge for each stored table."""

    def build_gauge(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(name).alias("metric"),
            F.count("*").cast("double").alias("metric_value"),
        )

    return build_gauge(FEATURE_ROWS, features).unionByName(
        build_gauge(ALERT_ROWS, alerts)
    )


def recency_sort_key() -> Column:
    """Return a sort key that orders alerts by ascending event time, nulls last, breaking ties by arrival order."""
    return F.struct(F.col("last_event_ts").isNull(), "last_event_ts", "seq")


def get_latest_snapshots(
    alerts: DataFrame, *columns: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return `columns` from the single latest alert per key and `by` group, as ordered by `recency_sort_key`."""
    latest = F.max_by(F.struct(*columns), recency_sort_key()).alias("latest")
    return alerts.groupBy(*by, KEY).agg(latest).select(*by, KEY, "latest.*")


def compute_snapshot_gauges(alerts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `delay_rate` and `total_events` from each key's latest snapshot, replacing nulls with 0.

    A null key and an empty key can produce the same labels, in which case the null key takes precedence.
    """
    snapshots = get_latest_snapshots(
        alerts, "route_id", "hub_id", "delay_rate", "total_events", by=by
    )
    labels = [metric_label(name, "").alias(name) for name in GAUGE_LABELS]
    values = [
        F.max_by(F.zeroifnull(name), F.col(KEY).isNull()).alias(name)
        for name in ("delay_rate", "total_events")
    ]
    return snapshots.groupBy(*by, *labels).agg(*values)


def build_snapshot_series(
    alerts: DataFrame, rate_metric: str, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the output of `compute_snapshot_gauges` to one row per metric and label set."""
    wide = compute_snapshot_gauges(alerts, by).withColumnsRenamed(
        {"delay_rate": rate_metric, "total_events": TOTAL_EVENTS}
    )
    return wide.unpivot(
        [*by, *GAUGE_LABELS], [rate_metric, TOTAL_EVENTS], "metric", "metric_value"
    )


def compute_table_gauges(
    features: DataFrame, alerts: DataFrame, rate_metric: str = DELAY_RATE
) -> DataFrame:
    """Return the row counts and snapshot gauges as one row per metric and label set."""
    counts = count_table_rows(features, alerts).withColumns(
        dict.fromkeys(GAUGE_LABELS, F.lit(""))
    )
    return (
        build_snapshot_series(alerts, rate_metric)
        .unionByName(counts)
        .select(*TABLE_GAUGE_SCHEMA.names)
    )


def build_metric_snapshot(
    features: DataFrame, alerts: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Build samples for all eight metric families, timestamped `as_of`. Unused labels are empty strings.

    Event metrics and table gauges both define `route_hub_delay_rate`, so the table gauge is renamed `snapshot_delay_rate`.
    """
    event_metrics = (
        _compute_feature_metrics(features)
        .unionByName(_compute_alert_metrics(alerts))
        .withColumn(KEY, F.lit(""))
    )
    table_gauges = compute_table_gauges(
        features, alerts, SNAPSHOT_DELAY_RATE
    ).withColumn("detail", F.lit(""))
    return event_metrics.unionByName(table_gauges).select(
        F.lit(resolve_as_of(as_of)).alias("sample_ts"),
        "metric",
        *GAUGE_LABELS,
        "detail",
        "metric_value",
    )


def format_prometheus_lines(
    snapshot: DataFrame, prefix: str = METRIC_PREFIX
) -> DataFrame:
    """Render a `build_metric_snapshot` result as sorted (`metric`, `line`) rows in the Prometheus text format.

    Each metric with samples starts with its HELP and TYPE lines, because `#` sorts before any metric name.
    """
    metric = F.col("metric")
    common_labels = {"route_id": "route_id", "hub_id": "hub_id"}
    labels = (
        F.when(metric.isin(FEATURE_ROWS, ALERT_ROWS), "")
        .when(
            metric.isin(SNAPSHOT_DELAY_RATE, TOTAL_EVENTS),
            format_label_set(route_hub_key=KEY, **common_labels),
        )
        .when(
            metric == SHIPMENTS_TOTAL,
            format_label_set(**common_labels, status="detail"),
        )
        .when(
            metric == ALERTS_TOTAL,
            format_label_set(**common_labels, alert_type="detail"),
        )
        .otherwise(format_label_set(**common_labels))
    )
    line = F.concat(
        F.lit(prefix), metric, labels, F.lit(" "), sample_value(F.col("metric_value"))
    )
    samples = materialize(snapshot.select(metric, line.alias("line")))
    help_text = F.create_map(
        *(F.lit(text) for entry in _HELP.items() for text in entry)
    )[metric]
    metadata = {
        "HELP": help_text,
        "TYPE": F.when(metric.endswith("_total"), "counter").otherwise("gauge"),
    }
    header_lines = (
        F.concat(F.lit(f"# {keyword} {prefix}"), metric, F.lit(" "), text)
        for keyword, text in metadata.items()
    )
    headers = (
        samples.select(metric)
        .distinct()
        .withColumn("line", F.explode(F.array(*header_lines)))
    )
    return samples.unionByName(headers).orderBy("metric", "line")
