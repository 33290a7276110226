"""Derive and analyze the graph of hubs and lanes from observed shipment movements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.labels import all_non_empty
from lanewatch.functions.times import micros_to_minutes, micros_between
from lanewatch.operators.journeys import percentile_minutes, filter_valid_scans
from lanewatch.plans.columns import with_summary
from lanewatch.plans.graphs import find_shortest_paths, propagate
from lanewatch.plans.joins import broadcast_if_small
from lanewatch.plans.quantiles import compute_exact_percentiles
from lanewatch.plans.scratch import materialize

LANE_KEYS = ["from_hub", "to_hub"]


def compute_hub_visits(features: DataFrame) -> DataFrame:
    """Return one row per shipment and hub with its arrival time, route, first delay time and `was_delayed` flag."""
    return (
        filter_valid_scans(features)
        .filter(all_non_empty("hub_id"))
        .groupBy("shipment_id", "hub_id")
        .agg(
            F.min("event_ts").alias("arrived_at"),
            F.min(F.when(F.col("is_delayed"), F.col("event_ts"))).alias("delayed_at"),
            F.min_by("route_id", F.struct("event_ts", "seq")).alias("route_id"),
        )
        .withColumn("was_delayed", F.col("delayed_at").isNotNull())
    )


def pair_with_next_visit(visits: DataFrame) -> DataFrame:
    """Pair each visit (`from_hub`) with the shipment's next visit (`to_hub`, null for the last visit)."""
    # Each window partition holds one row per hub, regardless of how many scans the shipment has.
    shipment_window = Window.partitionBy("shipment_id").orderBy("arrived_at", "hub_id")
    paired = visits.withColumn(
        "next",
        F.lead(F.struct("hub_id", "arrived_at", "was_delayed")).over(shipment_window),
    )
    return paired.select(
        "shipment_id",
        "arrived_at",
        F.col("hub_id").alias("from_hub"),
        F.col("next.hub_id").alias("to_hub"),
        F.col("was_delayed").alias("delayed_before"),
        F.col("next.was_delayed").alias("delayed_after"),
        micros_between("arrived_at", "next.arrived_at").alias("took"),
    )


def compute_shipment_hops(features: DataFrame) -> DataFrame:
    """Return one row per hub-to-hub shipment hop, where `took` is the time between arrivals in microseconds."""
    return pair_with_next_visit(compute_hub_visits(features)).filter(
        F.col("to_hub").isNotNull()
    )


def winsorize_hops(hops: DataFrame) -> DataFrame:
    """Winsorize hop durations for averaging by capping each lane's slowest hops at the next-longest duration.

    Clock errors can produce durations of decades. The cap comes from each lane's own distribution, so consistently
    slow lanes stay slow. It applies to the slowest 2%, plus a sampling margin of at least one hop.
    """

    def cutoff_rank(count: Column) -> Column:
        return count - F.ceil(0.02 * count + F.sqrt(count) / 2)

    hops = materialize(hops.filter(F.col("to_hub").isNotNull()))
    upper_bounds = broadcast_if_small(
        compute_exact_percentiles(hops, LANE_KEYS, "took", limit=cutoff_rank).select(
            *LANE_KEYS, "limit"
        )
    )
    return (
        hops.join(upper_bounds, LANE_KEYS)
        .withColumn("took", F.least("took", "limit"))
        .drop("limit")
    )


def get_planned_lanes(routes: DataFrame) -> DataFrame:
    """Return the distinct pairs of consecutive hubs in the route catalog."""
    stops = routes.select("hubs", F.posexplode("hubs").alias("at", "from_hub"))
    return (
        stops.select("from_hub", F.get("hubs", F.col("at") + 1).alias("to_hub"))
        .dropna()
        .distinct()
    )


def compute_lane_transit_times(features: DataFrame) -> DataFrame:
    """Compute the hop count and the median and p90 transit time for each observed lane."""
    percentiles = compute_exact_percentiles(
        compute_shipment_hops(features), LANE_KEYS, "took", median=50, p90=90
    )
    return percentiles.select(
        *LANE_KEYS, F.col("measured").alias("hops"), *percentile_minutes()
    )


def compute_delay_carryover(features: DataFrame) -> DataFrame:
    """Compute each lane's delay rate at the destination, conditional on whether the shipment was delayed at the origin."""
    delayed_before = F.col("delayed_before")
    delayed_after = F.col("delayed_after").cast("double")
    return (
        compute_shipment_hops(features)
        .groupBy(*LANE_KEYS)
        .agg(
            F.count("*").alias("hops"),
            F.count_if(delayed_before).alias("hops_after_delay"),
            F.avg(F.when(delayed_before, delayed_after)).alias("rate_after_delay"),
            F.avg(F.when(~delayed_before, delayed_after)).alias("rate_otherwise"),
        )
    )


def find_fastest_hub_paths(features: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the duration and next hub of all-pairs shortest paths over planned lanes, weighted by median transit time."""
    medians = compute_exact_percentiles(
        compute_shipment_hops(features), LANE_KEYS, "took", median=50
    )
    lanes = medians.join(get_planned_lanes(routes), LANE_KEYS, "left_semi").select(
        *LANE_KEYS, "median"
    )
    return find_shortest_paths(lanes.toDF("source", "target", "cost")).select(
        F.col("source").alias("from_hub"),
        F.col("target").alias("to_hub"),
        micros_to_minutes(F.col("cost")).alias("minutes"),
        F.col("first_step").alias("next_hub"),
    )


def compute_hub_pagerank(features: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each hub's PageRank in the lane graph, weighted by hop count.

    Teleportation and dangling nodes both distribute rank uniformly, which only scales the solution. Scores are
    therefore computed with one unit of inflow per hub and then normalized to sum to 1.
    """
    lanes = materialize(
        compute_shipment_hops(features)
        .groupBy(*LANE_KEYS)
        .agg(F.count("*").alias("hops"))
    )
    endpoints = lanes.unpivot("hops", LANE_KEYS, "end", "hub_id")
    hubs = endpoints.groupBy("hub_id").agg(
        F.sum(F.when(F.col("end") == "to_hub", F.col("hops")).otherwise(0)).alias(
            "inbound_hops"
        ),
        F.sum(F.when(F.col("end") == "from_hub", F.col("hops")).otherwise(0)).alias(
            "outbound_hops"
        ),
    )
    edge_weight = (
        damping * F.col("hops") / F.sum("hops").over(Window.partitionBy("from_hub"))
    )
    raw_scores = propagate(
        hubs.select("hub_id", F.lit(1.0)).toDF("node", "value"),
        lanes.select(*LANE_KEYS, edge_weight).toDF("source", "target", "weight"),
    )
    scores = with_summary(
        raw_scores, raw_scores.agg(F.sum("value").alias("total"))
    ).select(
        F.col("node").alias("hub_id"), (F.col("value") / F.col("total")).alias("score")
    )
    return hubs.join(scores, "hub_id")


def compute_downstream_delay_risk(features: DataFrame) -> DataFrame:
    """Estimate the probability of a delay at each hub (`local_risk`), and at or downstream of it (`onward_risk`).

    Shipment movement is modeled as a Markov chain with transition probabilities estimated from observed hops.
    """
    transitions = materialize(
        pair_with_next_visit(compute_hub_visits(features))
        .groupBy(*LANE_KEYS)
        .agg(F.count("*").alias("steps"), F.count_if("delayed_before").alias("delayed"))
        .withColumn("visits", F.sum("steps").over(Window.partitionBy("from_hub")))
    )
    hubs = transitions.groupBy(F.col("from_hub").alias("hub_id"), "visits").agg(
        (F.sum("delayed") / F.col("visits")).alias("local_risk")
    )
    # Propagate risk upstream along each lane, weighted by the share of origin visits that take it undelayed.
    edge_weight = (F.col("steps") - F.col("delayed")) / F.col("visits")
    risk = propagate(
        hubs.select("hub_id", "local_risk").toDF("node", "value"),
        transitions.dropna(subset="to_hub")
        .select("to_hub", "from_hub", edge_weight)
        .toDF("source", "target", "weight"),
    )
    onward_risk = F.least(F.greatest("value", "local_risk"), F.lit(1.0)).alias(
        "onward_risk"
    )
    return hubs.join(risk.withColumnRenamed("node", "hub_id"), "hub_id").select(
        *hubs.columns, onward_risk
    )
