"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.steps import in_few_files
from lanewatch.plans.scratch import IterationCheckpointer


def connected_components(edges: DataFrame, about: int = 0) -> DataFrame:
    """Label each `node` with the smallest id in its `component`. `about` is the estimated number of id pairs in `edges`.

    The smallest node of a component has no output row. Each iteration reconnects edges to smaller nodes without adding
    edges, converging to stars in a logarithmic number of iterations. Adjacency lists are never collected: edges are
    aggregated and joined as plain rows, so adaptive query execution can handle skew from high-degree nodes.
    """
    node = F.col("node")
    neighbor = F.col("other")
    min_id = F.col("least")
    edge_checkpointer = IterationCheckpointer()
    node_checkpointer = IterationCheckpointer()
    endpoints = F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias(
        "other"
    )
    edges_to_smaller = edges.select(*endpoints).filter(node != neighbor)
    for is_large_star in cycle([True, False]):
        edges_to_larger = edges_to_smaller.select(
            neighbor.alias("node"), node.alias("other")
        )
        min_max_aggs = F.least(F.min(neighbor), node).alias("least"), F.max(
            neighbor
        ).alias("greatest")
        # At convergence, every node except the center of a star has exactly one neighbor.
        unconverged_count = F.count_if((min_id < node) & (min_id < F.col("greatest")))
        neighbor_stats = (
            edges_to_smaller.union(edges_to_larger).groupBy("node").agg(*min_max_aggs)
        )
        neighbor_stats, counts = node_checkpointer.write(
            in_few_files(neighbor_stats, about), nodes=unconverged_count
        )
        if not counts["nodes"]:
            break
        if is_large_star:
            next_edges = edges_to_larger.join(neighbor_stats, "node").select(
                neighbor, min_id
            )
        else:
            next_edges = edges_to_smaller.join(neighbor_stats, "node").select(
                F.explode(F.array(node, neighbor)), min_id
            )
        next_edges = (
            next_edges.toDF("node", "other").filter(node != neighbor).distinct()
        )
        edges_to_smaller, _ = edge_checkpointer.write(in_few_files(next_edges, about))
    edge_checkpointer.discard()
    return neighbor_stats.filter(min_id < node).select(
        "node", min_id.alias("component")
    )
