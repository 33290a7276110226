"""Cluster route-hub keys by their time-of-day delay profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.times import utc_hour
from lanewatch.operators.delays import KEY, delay_flag
from lanewatch.plans.scratch import materialize_and_observe

# Six-hour periods of the UTC day, starting at midnight.
PERIODS = ("night", "morning", "afternoon", "evening")
PERIOD_HOURS = 24 // len(PERIODS)

_RATE_COLUMNS = [f"{period}_rate" for period in PERIODS]


def period_number(ts: Column | str) -> Column:
    """Return the index in `PERIODS` of the period containing `ts`."""
    return F.floor(utc_hour(ts) / PERIOD_HOURS)


def build_delay_profiles(features: DataFrame, min_events: int = 10) -> DataFrame:
    """Compute each key's delay rate per period of the day. Empty periods fall back to the key's overall rate."""
    rate_exprs = [
        F.coalesce(
            F.avg(F.when(period_number("event_ts") == index, delay_flag())),
            F.avg(delay_flag()),
        ).alias(name)
        for index, name in enumerate(_RATE_COLUMNS)
    ]
    profiles = (
        features.dropna(subset=[KEY, "event_ts"])
        .groupBy(KEY)
        .agg(F.count("*").alias("events"), *rate_exprs)
    )
    return profiles.filter(F.col("events") >= min_events)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add `cluster_id` by running k-means on the four unscaled delay rates."""
    profiles, metrics = materialize_and_observe(
        profiles.sortWithinPartitions(KEY), rows=F.count("*")
    )
    if not metrics["rows"]:
        return profiles.withColumn("cluster_id", F.lit(0))
    vectors = profiles.withColumn("profile", array_to_vector(F.array(*_RATE_COLUMNS)))
    k_means = KMeans(
        featuresCol="profile",
        predictionCol="cluster_id",
        k=num_clusters,
        maxIter=100,
        tol=1e-3,
        seed=seed,
    )
    return k_means.fit(vectors).transform(vectors).drop("profile")
