"""Helpers for jobs that keep their state in Spark's state store."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.functions.times import MICROSECOND, shift_timestamp

# Config key for how far, in broker time, reads of one log partition may lag behind the others.
PARTITION_LAG_SETTING = "spark.lanewatch.maxPartitionLag"


def partition_lag_micros(spark: SparkSession) -> Column:
    """Return the `PARTITION_LAG_SETTING` value in microseconds. A day counts as 24 hours in every time zone."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    lag = F.lit(spark.conf.get(PARTITION_LAG_SETTING, "0 seconds")).cast("interval")
    return F.timestamp_diff("MICROSECOND", epoch, epoch + lag)


def with_broker_watermark(
    stream: DataFrame, ts_col: str, grace_period: timedelta
) -> DataFrame:
    """Keep rows that reached the broker by `ts_col + grace_period`, and expire state on `ts_col` by the same rule.

    An event-time watermark would let one scanner with a fast clock close the windows of every key. The
    watermark is therefore derived from `broker_ts`, and its metadata is copied to `ts_col`, just as `window()`
    propagates it to its result. Stateful operators on `ts_col` evict state as soon as any message, even a
    late one, arrives after `ts_col + grace_period` plus the lag allowed by `PARTITION_LAG_SETTING`.
    """
    watermarked_df = stream.withColumn(
        "_horizon", shift_timestamp("broker_ts", -grace_period - MICROSECOND)
    )
    watermarked_df = watermarked_df.withWatermark(
        "_horizon", stream.sparkSession.conf.get(PARTITION_LAG_SETTING, "0 seconds")
    )
    on_time_df = watermarked_df.filter(F.col(ts_col) > F.col("_horizon"))
    return on_time_df.withMetadata(
        ts_col, watermarked_df.schema["_horizon"].metadata
    ).drop("_horizon")


def aggregate_first_occurrences(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate on `keys` in update mode, computing `aggregates` over the batch where each key first appears.

    Unlike `dropDuplicates`, this can choose among the duplicates in a batch, and it partially aggregates them
    before the shuffle, so a burst of duplicates does not overload one task.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_first_batch = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_first")
    return (
        timestamped_df.groupBy(*keys)
        .agg(is_first_batch, *aggregates)
        .filter("_is_first")
        .drop("_is_first")
    )
