"""Graph algorithms on sparse edge tables. Each iteration is checkpointed to shared storage to truncate lineage."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.plans.relaxation import TOLERANCE, relax_block
from lanewatch.plans.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_and_observe,
)

# The shortest-path stride grows only while there are at most this many paths of the new stride length per edge.
_STRIDES_PER_EDGE = 16


class ConvergenceError(RuntimeError):
    """Raised when an iterative algorithm stops converging."""


def propagate(
    seeds: DataFrame, edges: DataFrame, rows_per_block: int = 1_000_000
) -> DataFrame:
    """Compute the least fixed point of `value(target) = seed(target) + sum of weight * value(source)`.

    `seeds` is `node, value`, with a row for every node; `edges` is `source, target, weight`. All numbers
    must be non-negative, and the weight of long paths must decay to zero. Returns `node, value`.

    Uses block relaxation. Nodes are hash-partitioned into blocks of about `rows_per_block` nodes and outgoing
    edges. In each iteration, a block propagates its inflow along internal paths of any length and sends its
    outflow to other blocks. Iteration stops when the residual flow is within tolerance.
    """
    checkpointer = IterationCheckpointer()
    inflow = F.col("inflow")
    edges, edge_stats = materialize_and_observe(
        edges.withColumnRenamed("source", "node"), rows=F.count("*")
    )
    initial_nodes = seeds.select(
        "node", F.col("value").alias("inflow"), F.lit(0.0).alias("value")
    )
    nodes, node_stats = checkpointer.write(
        initial_nodes, rows=F.count("*"), inflow=F.zeroifnull(F.sum(inflow))
    )
    block = F.pmod(
        F.xxhash64("node"),
        F.lit(
            math.ceil((edge_stats["rows"] + node_stats["rows"] + 1) / rows_per_block)
        ),
    )
    best_residual = node_stats["inflow"]
    best_iteration = 0
    for iteration in count(1):
        blocks = (
            nodes.unionByName(edges, allowMissingColumns=True)
            .withColumn("block", block)
            .groupBy("block")
        )
        relaxed = blocks.applyInArrow(relax_block, nodes.schema).groupBy("node")
        nodes, stats = checkpointer.write(
            relaxed.agg(F.sum(inflow).alias("inflow"), F.sum("value").alias("value")),
            inflow=F.zeroifnull(F.sum(F.abs(inflow))),
            value=F.zeroifnull(F.sum("value")),
        )
        if (
            stats["inflow"] <= TOLERANCE * stats["value"]
            and 2 * stats["inflow"] <= node_stats["inflow"]
        ):
            return nodes.select("node", "value")
        best_residual, best_iteration = min(
            (best_residual, best_iteration), (stats["inflow"], iteration)
        )
        # A residual that has not decreased for more iterations than there are nodes indicates a non-decaying cycle.
        if iteration - best_iteration > node_stats["rows"]:
            raise ConvergenceError("the weight of long paths does not die away")


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths, returning `source, target, cost, edges, first_step` per connected pair.

    `edges` is `source, target, cost` with non-negative integer costs, so sums are exact. Ties go to
    the path with fewer edges, so zero-cost cycles are never traversed.

    Every subpath of a shortest path is itself a shortest path. Once paths of up to `max_hops` edges are known, the
    next ones are a known path of exactly `stride` edges followed by one of the longest known. When there are few
    paths per length, as in chains and rings, the stride tracks `max_hops`, which then doubles every iteration.
    """
    checkpointer = IterationCheckpointer()
    hops = F.col("edges")
    min_cost_edges = (
        edges.filter("source <> target")
        .groupBy("source", "target")
        .agg(F.min("cost").alias("cost"))
    )
    one_hop_paths = min_cost_edges.withColumns(
        {"edges": F.lit(1), "first_step": F.col("target")}
    )
    paths, stats = checkpointer.write(one_hop_paths, longest=F.count("*"))
    max_hops = 1
    stride = 1
    max_stride_paths = _STRIDES_PER_EDGE * stats["longest"]
    while stats["longest"]:
        stride = max_hops if stats["longest"] <= max_stride_paths else stride
        extended = _join_paths(
            paths.filter(hops == stride), paths.filter(hops > max_hops - stride)
        )
        max_hops += stride
        best = F.min(F.struct("cost", "edges", "first_step")).alias("best")
        shortest = (
            extended.unionByName(paths)
            .groupBy("source", "target")
            .agg(best)
            .select("source", "target", "best.*")
        )
        paths, stats = checkpointer.write(
            shortest, longest=F.count_if(hops == max_hops)
        )
    return paths


def _join_paths(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    def sum_sides(name: str) -> Column:
        return (F.col(f"a.{name}") + F.col(f"b.{name}")).alias(name)

    joined = prefixes.alias("a").join(
        suffixes.alias("b"), F.col("a.target") == F.col("b.source")
    )
    return joined.filter(F.col("a.source") != F.col("b.target")).select(
        "a.source", "b.target", sum_sides("cost"), sum_sides("edges"), "a.first_step"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for the undirected graph with edges `a, b`. Omitted nodes are their own component.

    Each iteration merges every node into the lowest-hashed node in its neighbourhood. This contracts the graph by a
    constant factor, so even a long chain takes only O(log n) iterations.
    """
    mappings = []
    checkpointer = IterationCheckpointer()
    for salt in count():
        both_directions = F.array(
            F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        )
        symmetric_edges = (
            edges.filter(F.col("a") != F.col("b"))
            .select(F.inline(both_directions))
            .distinct()
        )
        symmetric_edges, stats = checkpointer.write(symmetric_edges, rows=F.count("*"))
        if not stats["rows"]:
            break
        candidates = symmetric_edges.select(
            F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("into")
        )
        representative = F.min_by("into", F.xxhash64("into", F.lit(salt)))
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(representative.alias("component"))
            )
        )
        edges = relabel(relabel(symmetric_edges, "a", mappings[-1]), "b", mappings[-1])

    components = symmetric_edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    )
    for mapping in reversed(mappings):
        components = relabel(mapping, "component", components)
    return components


def relabel(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in `node_col` with its component."""
    lookup = components.select(
        F.col("node").alias(node_col), F.col("component").alias("_component")
    )
    return (
        rows.join(lookup, node_col, "left")
        .withColumn(node_col, F.coalesce("_component", node_col))
        .drop("_component")
    )
