"""Detect anomalous journeys by scoring each shipment's scan and GPS data against its route's history.

Each shipment is described by signals for which higher values are more anomalous. The model is each signal's
empirical distribution per route, so it is unsupervised and nonparametric (compare Li et al., "ECOD:
Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022). A signal's
surprisal is the negative log of its tail probability, the fraction of journeys that are at least as extreme.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType

from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.numbers import shrink_to_prior
from lanewatch.functions.times import minutes_between
from lanewatch.operators.gps import STANDSTILL_KMH, compute_track_legs
from lanewatch.operators.journeys import filter_valid_scans
from lanewatch.plans.columns import with_summary
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.ordered import ordered_scan, previous_row
from lanewatch.plans.scratch import materialize_and_observe
from lanewatch.schemas import make_schema
from lanewatch.sources.tables import SnapshotTable

SCAN_SIGNALS = (
    "delayed_scans",
    "hub_changes",
    "longest_scan_gap_minutes",
    "elapsed_minutes",
)
GPS_SIGNALS = (
    "gps_jumps",
    "longest_gps_gap_minutes",
    "standstill_minutes",
    "distance_km",
)

# Values are counted in logarithmic bins: four per doubling.
_BINS_PER_DOUBLING = 4
_ROUTE_PRIOR_JOURNEYS = 50

_MODEL_SCHEMA = make_schema(
    is_network=BooleanType(),
    route_id=StringType(),
    signal=StringType(),
    bin=IntegerType(),
    journeys=LongType(),
    in_bin=LongType(),
    as_extreme=LongType(),
)


def compute_journey_signals(features: DataFrame, gps_points: DataFrame) -> DataFrame:
    """Return one row per scanned shipment with its `route_id`, `SCAN_SIGNALS` and `GPS_SIGNALS` (null without GPS)."""
    scans = filter_valid_scans(features).filter(all_non_empty("hub_id"))
    scan_signals = (
        ordered_scan(
            scans,
            ["shipment_id"],
            ["event_ts", "seq"],
            before=previous_row("event_ts", "hub_id"),
        )
        .groupBy("shipment_id")
        .agg(
            F.min_by(
                "route_id",
                F.when(all_non_empty("route_id"), F.struct("event_ts", "seq")),
            ).alias("route_id"),
            F.count_if("is_delayed").alias("delayed_scans"),
            F.count_if(F.col("hub_id") != F.col("before.hub_id")).alias("hub_changes"),
            F.zeroifnull(F.max(minutes_between("before.event_ts", "event_ts"))).alias(
                "longest_scan_gap_minutes"
            ),
            minutes_between(F.min("event_ts"), F.max("event_ts")).alias(
                "elapsed_minutes"
            ),
        )
    )
    minutes, km = F.col("hours") * 60, F.col("km")
    gps_signals = (
        compute_track_legs(gps_points)
        .groupBy("shipment_id")
        .agg(
            F.count_if("is_jump").alias("gps_jumps"),
            F.zeroifnull(F.max(minutes)).alias("longest_gps_gap_minutes"),
            F.sum(
                F.when(km < STANDSTILL_KMH * F.col("hours"), minutes).otherwise(0.0)
            ).alias("standstill_minutes"),
            F.sum(F.when(~F.col("is_jump"), km).otherwise(0.0)).alias("distance_km"),
        )
    )
    return scan_signals.join(gps_signals, "shipment_id", "left")


def _unpivot_and_bin_signals(signals: DataFrame) -> DataFrame:
    """Unpivot to one row per shipment and non-null signal, with the `value` and its `bin`."""
    signal_values = signals.unpivot(
        ["shipment_id", "route_id"], [*SCAN_SIGNALS, *GPS_SIGNALS], "signal", "value"
    )
    bin_index = F.floor(F.log2(F.col("value") + 1) * _BINS_PER_DOUBLING)
    return signal_values.dropna(subset="value").withColumn("bin", bin_index.cast("int"))


@dataclass(frozen=True)
class JourneyAnomalyModel:
    """Anomaly model that stores the number of journeys at or above each signal bin, per route and network-wide."""

    tails: DataFrame

    @classmethod
    def fit(cls, signals: DataFrame) -> Self:
        """Fit the model on the output of `compute_journey_signals`. A few anomalies in the input are tolerated."""
        group_keys = ["is_network", "route_id", "signal"]
        bin_counts = (
            _unpivot_and_bin_signals(signals)
            .groupingSets(
                [["route_id", "signal", "bin"], ["signal", "bin"]],
                "route_id",
                "signal",
                "bin",
            )
            .agg(
                (F.grouping("route_id") == 1).alias("is_network"),
                F.count("*").alias("in_bin"),
            )
        )
        bin_counts, metrics = materialize_and_observe(
            bin_counts, bin=F.zeroifnull(F.max("bin"))
        )
        # The last bin is an empty overflow bin for values above the observed range.
        dense_bins = (
            bin_counts.groupBy(*group_keys)
            .agg(
                F.map_from_entries(F.collect_list(F.struct("bin", "in_bin"))).alias(
                    "histogram"
                ),
                F.sum("in_bin").alias("journeys"),
            )
            .withColumn(
                "bin", F.explode(F.sequence(F.lit(0), F.lit(metrics["bin"] + 1)))
            )
            .withColumn("in_bin", F.zeroifnull(F.col("histogram")[F.col("bin")]))
        )
        tail_count = F.sum("in_bin").over(
            Window.partitionBy(*group_keys).orderBy(F.desc("bin"))
        )
        return cls(
            dense_bins.withColumn("as_extreme", tail_count).select(*_MODEL_SCHEMA.names)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(SnapshotTable(spark, path, _MODEL_SCHEMA).read_published())

    def save(self, path: str) -> None:
        SnapshotTable(self.tails.sparkSession, path, _MODEL_SCHEMA).replace(self.tails)

    def score(self, signals: DataFrame, threshold: float = 3.0) -> DataFrame:
        """Return each shipment's `anomaly_score`, `is_unusual` flag and the signal with the highest surprisal.

        The score is the z-score of the total surprisal over the shipment's available signals, so shipments
        with and without GPS data are comparable.
        """
        network_stats = broadcast_if_small(self._network_norms())
        route_tails = broadcast_if_small(self.tails.filter(~F.col("is_network")))
        tail_probability = F.col("as_extreme") / F.col("journeys")
        surprisal = -F.log(
            shrink_to_prior(
                tail_probability,
                F.col("journeys"),
                F.col("network_share"),
                _ROUTE_PRIOR_JOURNEYS,
            )
        )
        z_score = F.zeroifnull(
            F.try_divide(F.sum(surprisal - F.col("usual")), F.sqrt(F.sum("variance")))
        )
        return (
            with_summary(
                _unpivot_and_bin_signals(signals),
                network_stats.agg(F.max("bin").alias("top_bin")),
            )
            .withColumn("bin", F.least("bin", "top_bin"))
            .join(network_stats, ["signal", "bin"])
            .join(route_tails, ["route_id", "signal", "bin"], "left")
            .groupBy("shipment_id", "route_id")
            .agg(
                F.bool_or(F.col("signal").isin(*GPS_SIGNALS)).alias("has_gps"),
                z_score.alias("anomaly_score"),
                F.max(F.struct(surprisal, "signal", "value")).alias("main"),
            )
            .select(
                "shipment_id",
                "route_id",
                "has_gps",
                "anomaly_score",
                (F.col("anomaly_score") >= threshold).alias("is_unusual"),
                F.col("main.signal").alias("main_signal"),
                F.col("main.value").alias("main_value"),
            )
        )

    def _network_norms(self) -> DataFrame:
        """Compute network-wide tail probabilities (`network_share`) and surprisal statistics.

        `usual` and `variance` are the mean and variance of each signal's surprisal. Both are close to zero
        for a near-constant signal, so it does not dilute the others.
        """
        signal_window = Window.partitionBy("signal")
        weight = F.col("in_bin") / F.col("journeys")
        surprisal = -F.log("network_share")
        return (
            self.tails.filter("is_network")
            .withColumn(
                "network_share", (F.col("as_extreme") + 1) / (F.col("journeys") + 1)
            )
            .withColumn("usual", F.sum(weight * surprisal).over(signal_window))
            .withColumn(
                "variance",
                F.sum(weight * (surprisal - F.col("usual")) ** 2).over(signal_window),
            )
            .select("signal", "bin", "network_share", "usual", "variance")
        )
