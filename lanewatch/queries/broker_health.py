"""Queries over the scraped broker metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lanewatch.jobs.refresh import refresh_dashboard, tiles_table
from lanewatch.operators import broker
from lanewatch.operators.broker import LOOKBACK
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.queries.period import AS_OF, AS_OF_SQL
from lanewatch.sources.stored import load

_ON_SCREEN_SQL = f"""
(SELECT DISTINCT * FROM metric_samples WHERE sample_ts BETWEEN {AS_OF_SQL} - INTERVAL 15 MINUTE AND {AS_OF_SQL})"""

_LAGS_SQL = """
(SELECT DISTINCT * FROM metric_samples WHERE metric = 'kafka_consumergroup_lag' AND NOT isnan(sample_value))"""

_LABELS_SQL = "instance_name, consumer_group, topic, partition_no"


def broker_dashboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Refresh the broker dashboard and return its tiles.

    Returns one row per tile, cluster and legend, with the latest backlog or count of brokers, under-replicated
    partitions, group members or topic partitions. Tiles with thresholds also have a colour `band`.
    """
    output_path = create_scratch_folder(spark, "dashboard").path
    refresh_dashboard(
        load(spark, data_dir, "metric_samples"), output_path, as_of, lookback
    )
    return tiles_table(spark, output_path).read()


BROKER_DASHBOARD_SQL = f"""
WITH sums AS (
    SELECT CASE metric WHEN 'kafka_consumergroup_lag' THEN 'backlog' WHEN 'kafka_brokers' THEN 'brokers'
                       WHEN 'kafka_topic_partition_under_replicated_partition' THEN 'under_replicated'
                       WHEN 'kafka_consumergroup_members' THEN 'members'
                       WHEN 'kafka_topic_partitions' THEN 'partitions' END AS panel,
           instance_name,
           coalesce(CASE metric WHEN 'kafka_consumergroup_members' THEN consumer_group
                                WHEN 'kafka_topic_partitions' THEN topic END, '') AS legend,
           sample_ts, sum(sample_value) AS panel_value
    FROM {_ON_SCREEN_SQL} GROUP BY 1, 2, 3, 4
)
SELECT *, CASE panel
              WHEN 'backlog' THEN if(panel_value >= 100, 'red', if(panel_value >= 25, 'orange', 'green'))
              WHEN 'brokers' THEN if(panel_value >= 1, 'green', 'red')
              WHEN 'under_replicated' THEN if(panel_value >= 1, 'red', 'green') END AS band
FROM sums WHERE panel IS NOT NULL AND NOT isnan(panel_value)
QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY panel, instance_name, legend)
"""


def metric_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the dashboard's time series over the lookback window.

    Returns one row per deduplicated sample, labelled with its chart `legend`.
    """
    return broker.get_metric_series(
        load(spark, data_dir, "metric_samples"), as_of, lookback
    )


METRIC_SERIES_SQL = f"""
SELECT metric, {_LABELS_SQL}, sample_ts,
       CASE WHEN metric IN ('kafka_consumergroup_lag', 'kafka_consumergroup_current_offset')
                THEN concat(consumer_group, ' | ', topic)
            WHEN metric IN ('kafka_topic_partition_current_offset', 'kafka_topic_partition_in_sync_replica')
                THEN concat(topic, ' | p', partition_no)
            WHEN metric = 'kafka_topic_partitions' THEN coalesce(topic, '') END AS legend,
       sample_value
FROM {_ON_SCREEN_SQL} WHERE legend IS NOT NULL
"""


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum consumer lag and under-replicated partitions per cluster and scrape."""
    return broker.compute_metric_totals(load(spark, data_dir, "metric_samples"))


METRIC_TOTALS_SQL = """
SELECT metric, instance_name, sample_ts, sum(sample_value) AS total_value, count(sample_value) AS series_count
FROM (SELECT DISTINCT * FROM metric_samples)
WHERE metric IN ('kafka_consumergroup_lag', 'kafka_topic_partition_under_replicated_partition') GROUP BY 1, 2, 3
"""


def metric_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest lag and its colour band per consumer group and partition."""
    return broker.get_metric_status(load(spark, data_dir, "metric_samples"), as_of)


METRIC_STATUS_SQL = f"""
SELECT {_LABELS_SQL}, sample_ts, sample_value,
       CASE WHEN sample_value >= 100 THEN 'red' WHEN sample_value >= 25 THEN 'orange' ELSE 'green' END AS band
FROM {_LAGS_SQL} WHERE sample_ts <= {AS_OF_SQL}
QUALIFY sample_ts = max(sample_ts) OVER (PARTITION BY {_LABELS_SQL})
"""


def offset_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute messages per second from producer and consumer offsets, handling counter resets.

    Returns one row per series and five-minute window. A decrease in the offset is treated as a reset to zero.
    """
    return broker.compute_offset_rates(load(spark, data_dir, "metric_samples"))


OFFSET_RATES_SQL = f"""
WITH steps AS (
    SELECT *, lag(sample_value) OVER series AS earlier, epoch_us(sample_ts) - epoch_us(lag(sample_ts) OVER series) AS us
    FROM (SELECT DISTINCT * FROM metric_samples)
    WHERE metric IN ('kafka_topic_partition_current_offset', 'kafka_consumergroup_current_offset')
      AND isfinite(sample_value) AND sample_value >= 0
    WINDOW series AS (PARTITION BY metric, {_LABELS_SQL} ORDER BY sample_ts)
)
SELECT metric, {_LABELS_SQL}, time_bucket(INTERVAL 5 MINUTE, sample_ts) AS window_start,
       sum(if(sample_value < earlier, sample_value, sample_value - earlier)) AS messages,
       messages / (sum(us) / 1e6) AS per_second, count(*) FILTER (sample_value < earlier) AS restarts
FROM steps WHERE earlier IS NOT NULL GROUP BY 1, 2, 3, 4, 5, 6
"""


def lag_breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which consumer lag breached the warning threshold.

    Returns one row per run of consecutive samples with a lag of at least 25. The band is red if the lag reaches
    100. `recovered_at` is null while the breach is ongoing.
    """
    return broker.find_lag_breach_episodes(load(spark, data_dir, "metric_samples"))


LAG_BREACH_EPISODES_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER series AS n, lead(sample_ts) OVER series AS next_ts
    FROM {_LAGS_SQL} WINDOW series AS (PARTITION BY {_LABELS_SQL} ORDER BY sample_ts)
),
breaching AS (
    SELECT *, n - row_number() OVER (PARTITION BY {_LABELS_SQL} ORDER BY sample_ts) AS island
    FROM numbered WHERE sample_value >= 25
)
SELECT {_LABELS_SQL}, min(sample_ts) AS started_at, last(next_ts ORDER BY sample_ts) AS recovered_at,
       count(*) AS samples, max(sample_value) AS peak_lag, if(peak_lag >= 100, 'red', 'orange') AS band
FROM breaching GROUP BY {_LABELS_SQL}, island
"""


def lag_trends(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Estimate each consumer group's lag growth rate and the time to drain its backlog."""
    return broker.compute_lag_trends(
        load(spark, data_dir, "metric_samples"), as_of, lookback
    )


LAG_TRENDS_SQL = f"""
WITH fitted AS (
    SELECT {_LABELS_SQL}, last(sample_value ORDER BY sample_ts) AS latest, max(sample_value) AS peak,
           if(count(*) > 1, regr_slope(sample_value, epoch(sample_ts - {AS_OF_SQL}) / 60), NULL) AS slope
    FROM {_ON_SCREEN_SQL} WHERE metric = 'kafka_consumergroup_lag' AND isfinite(sample_value) AND sample_value >= 0
    GROUP BY ALL
)
SELECT instance_name, consumer_group, topic, count(*) AS partitions, sum(latest) AS current_lag,
       max(peak) AS peak_partition_lag, if(abs(sum(slope)) <= 1e-9, 0, sum(slope)) AS growth_per_minute,
       CASE WHEN current_lag = 0 THEN 0 WHEN growth_per_minute < 0 THEN current_lag / -growth_per_minute END
           AS minutes_to_drain
FROM fitted GROUP BY 1, 2, 3
"""


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitoring gaps during which a cluster was not scraped."""
    return broker.find_scrape_gaps(load(spark, data_dir, "metric_samples"))


SCRAPE_GAPS_SQL = """
SELECT instance_name, lag(sample_ts) OVER (PARTITION BY instance_name ORDER BY sample_ts) AS silent_from,
       sample_ts AS silent_until, (epoch_us(sample_ts) - epoch_us(silent_from)) / 6e7 AS gap_minutes,
       round((epoch_us(sample_ts) - epoch_us(silent_from)) / 15e6)::BIGINT - 1 AS missed_scrapes
FROM metric_samples QUALIFY gap_minutes * 60 > 22.5
"""
