"""Test graph and grid algorithms, and the queries built on them, against single-machine reference implementations."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewatch.plans import graphs
from lanewatch.plans.grids import label_connected_areas
from lanewatch.plans.scratch import IterationCheckpointer
from lanewatch.queries import lanes, tracking
from tests import by_hand
from tests.builders import read_rows
from tests.compare import assert_same_rows, collect_records, run_sql, values
from tests.conftest import parametrize_queries


def assert_shortest_paths(paths: list[tuple], edges: dict[tuple, float]) -> None:
    """Assert that `paths`, as `(source, target, cost, first_step)`, are the all-pairs shortest paths over `edges`."""
    expected_costs = by_hand.shortest_path_costs(edges)
    assert sorted(path[:2] for path in paths) == sorted(expected_costs)
    for source, target, cost, first_step in paths:
        remaining_cost = (
            0 if first_step == target else expected_costs[first_step, target]
        )
        assert (
            cost
            == pytest.approx(expected_costs[source, target])
            == edges[source, first_step] + remaining_cost
        )


@pytest.mark.parametrize("block_rows", [1_000_000, 1], ids=["one block", "many blocks"])
def test_propagation_converges_on_cyclic_graph(spark, block_rows):
    seeds_df = spark.createDataFrame(
        [("a", 1.0), ("b", 0.0), ("", 2.0), ("alone", 3.0)], "node string, value double"
    )
    edges = [("a", "b", 0.5), ("b", "a", 0.01), ("", "", 0.05)]
    propagated_df = graphs.propagate(
        seeds_df,
        spark.createDataFrame(edges, ["source", "target", "weight"]),
        block_rows,
    )
    expected = {"a": 1 / 0.995, "b": 0.5 / 0.995, "": 2 / 0.95, "alone": 3.0}
    assert dict(values(propagated_df, "node", "value")) == pytest.approx(
        expected, rel=1e-10
    )


def create_ring_graph(spark, num_nodes: int, **edge_attrs: float):
    edges_df = spark.range(num_nodes).selectExpr(
        "id AS source", f"(id + 1) % {num_nodes} AS target"
    )
    return edges_df.withColumns(
        {name: F.lit(value) for name, value in edge_attrs.items()}
    )


@pytest.fixture
def writes(monkeypatch) -> list:
    """Record the positional arguments of each `IterationCheckpointer.write` call during the test."""
    calls = []
    original_write = IterationCheckpointer.write
    monkeypatch.setattr(
        IterationCheckpointer,
        "write",
        lambda *args, **kwargs: calls.append(args) or original_write(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize(
    ("nodes", "kept"), [(256, 0.85), (257, 0.85), (257, 0.99999), (3000, 0.999)]
)
def test_propagation_converges_quickly_across_sizes_and_decay_rates(
    spark, writes, nodes, kept
):
    seeds_df = spark.range(nodes).selectExpr("id AS node", "double(id = 0) AS value")
    actual = dict(
        values(
            graphs.propagate(seeds_df, create_ring_graph(spark, nodes, weight=kept)),
            "node",
            "value",
        )
    )
    assert actual == pytest.approx(
        {node: kept**node / (1 - kept**nodes) for node in range(nodes)}, rel=1e-9
    )
    assert len(writes) <= 4


def test_shortest_paths_on_large_ring_take_few_iterations(spark, writes):
    paths_df = graphs.find_shortest_paths(create_ring_graph(spark, 300, cost=1))
    assert (
        paths_df.count()
        == paths_df.filter("cost = pmod(target - source, 300)").count()
        == 300 * 299
    )
    assert len(writes) <= 11


def test_non_decaying_weights_raise_convergence_error(spark):
    seeds_df = spark.createDataFrame([("a", 1.0)], ["node", "value"])
    with pytest.raises(graphs.ConvergenceError):
        graphs.propagate(
            seeds_df,
            spark.createDataFrame([("a", "a", 1.0)], ["source", "target", "weight"]),
        )


@pytest.mark.parametrize(
    "strides_per_edge", [16, 0], ids=["growing strides", "single edges"]
)
def test_shortest_paths_with_zero_cost_cycles_and_detours(
    spark, monkeypatch, strides_per_edge
):
    monkeypatch.setattr(graphs, "_STRIDES_PER_EDGE", strides_per_edge)
    edges = {
        **dict.fromkeys(pairwise("abcdef"), 1),
        ("a", "f"): 9,
        ("c", "z"): 0,
        ("z", "c"): 0,
        ("x", "y"): 4,
    }
    rows = [(*edge, cost) for edge, cost in edges.items()] + [
        ("a", "a", 0),
        ("x", "y", 5),
    ]
    paths_df = graphs.find_shortest_paths(
        spark.createDataFrame(rows, ["source", "target", "cost"])
    )
    assert_shortest_paths(
        values(paths_df, "source", "target", "cost", "first_step"), edges
    )


def test_labels_connected_components_across_tiles(spark):
    rng = random.Random(2)
    random_cells = {(rng.randint(-20, 20), rng.randint(-20, 20)) for _ in range(650)}
    cells = random_cells | {(100 + offset, -offset) for offset in range(120)}
    labelled_df = label_connected_areas(
        spark.createDataFrame(sorted(cells), "y long, x long"), tile_bits=3
    )
    cells_by_area = {}
    for area, y, x in values(labelled_df, "area", "y", "x"):
        cells_by_area.setdefault(area, []).append((y, x))
    assert sorted(cells_by_area.values()) == sorted(
        map(sorted, by_hand.find_connected_components(cells))
    )


@parametrize_queries(lanes.fastest_hub_paths)
def test_fastest_hub_paths(data_dir, result):
    planned_lanes = {
        edge
        for route in read_rows(data_dir, "route_catalog")
        for edge in pairwise(route["hubs"])
    }
    observed_lanes = collect_records(run_sql(data_dir, lanes.LANE_TRANSIT_TIMES_SQL))
    medians = {
        (lane["from_hub"], lane["to_hub"]): lane["median_minutes"]
        for lane in observed_lanes
    }
    paths = values(result, "from_hub", "to_hub", "minutes", "next_hub")
    assert paths
    assert_shortest_paths(
        paths, {edge: medians[edge] for edge in planned_lanes & medians.keys()}
    )


@parametrize_queries(lanes.hub_criticality)
def test_hub_criticality(data_dir, result):
    observed_lanes = collect_records(run_sql(data_dir, lanes.LANE_TRANSIT_TIMES_SQL))
    hubs = sorted(
        {
            lane[endpoint]
            for lane in observed_lanes
            for endpoint in ("from_hub", "to_hub")
        }
    )
    hops = np.zeros((len(hubs), len(hubs)), int)
    for lane in observed_lanes:
        hops[hubs.index(lane["from_hub"]), hubs.index(lane["to_hub"])] = lane["hops"]
    out_weights = np.where(hops.any(axis=1, keepdims=True), hops, 1)
    transition_matrix = 0.85 * out_weights / out_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(hubs)
    columns = (
        hubs,
        hops.sum(axis=0).tolist(),
        hops.sum(axis=1).tolist(),
        np.linalg.matrix_power(transition_matrix, 512)[0],
    )
    assert_same_rows(result, pa.table(list(columns), result.column_names))


@parametrize_queries(lanes.downstream_delay_risk)
def test_downstream_delay_risk(data_dir, result):
    steps = collect_records(
        run_sql(data_dir, f"WITH {lanes.VISITS_SQL} SELECT * FROM steps")
    )
    hubs = sorted({step["from_hub"] for step in steps})
    visits = np.zeros(len(hubs), int)
    delays = np.zeros(len(hubs))
    on_time_hops = np.zeros((len(hubs), len(hubs)))
    for step in steps:
        source_idx = hubs.index(step["from_hub"])
        visits[source_idx] += 1
        delays[source_idx] += step["delayed"]
        if step["to_hub"] and not step["delayed"]:
            on_time_hops[source_idx, hubs.index(step["to_hub"])] += 1
    columns = (
        hubs,
        visits.tolist(),
        delays / visits,
        np.linalg.solve(np.diag(visits) - on_time_hops, delays),
    )
    assert_same_rows(result, pa.table(list(columns), result.column_names))


@parametrize_queries(tracking.standstill_zones)
def test_standstill_zones(data_dir, result):
    points_by_cell = {}
    for point in {
        point["seq"]: point for point in read_rows(data_dir, "gps_points")
    }.values():
        lat, lon = point["lat"], point["lon"]
        if (
            0 <= point["speed_kmh"] < 5
            and abs(lat) <= 90
            and abs(lon) <= 180
            and (lat or lon)
        ):
            points_by_cell.setdefault(
                (math.floor(lat * 1000), math.floor(lon * 1000)), []
            ).append(point)
    expected = []
    for component in by_hand.find_connected_components(set(points_by_cell)):
        points = [point for cell in component for point in points_by_cell[cell]]
        expected.append(
            {
                "zone_y": min(component)[0],
                "zone_x": min(component)[1],
                "cells": len(component),
                "points": len(points),
                "devices": len({point["device_id"] for point in points} - {""}),
                "center_lat": np.mean([point["lat"] for point in points]),
                "center_lon": np.mean([point["lon"] for point in points]),
            }
        )
    assert expected
    assert_same_rows(result, expected)
