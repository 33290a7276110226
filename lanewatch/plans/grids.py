"""Connected-component labelling of occupied cells on a large grid.

The grid is partitioned into square tiles that overlap by one cell. Each tile is labelled independently, so
the tile size bounds the task's input. Cells shared between tiles link their labels, and only this much
smaller graph goes through the distributed connected components algorithm.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.plans.graphs import find_connected_components, relabel
from lanewatch.plans.scratch import materialize

# Pickle the labelling function by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell's id is y * _ROW_STRIDE + x, which is unique as long as |x| is less than half the stride.
_ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def _label_tile(tile: pa.Table) -> pa.Table:
    """Add `area`, the minimum cell id in each cell's connected component within the tile."""
    cell_ids, inverse = np.unique(
        tile["y"].to_numpy() * _ROW_STRIDE + tile["x"].to_numpy(), return_inverse=True
    )
    neighbour_ids = cell_ids[:, None] + np.array(_FORWARD_NEIGHBOUR_OFFSETS)
    neighbour_indices = np.minimum(
        np.searchsorted(cell_ids, neighbour_ids), len(cell_ids) - 1
    )
    has_neighbour = cell_ids[neighbour_indices] == neighbour_ids
    left = np.nonzero(has_neighbour)[0]
    right = neighbour_indices[has_neighbour]

    # Union-find: attach the larger root of each edge to the smaller one, then apply path compression.
    root = np.arange(len(cell_ids))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return tile.select(["y", "x", "is_home", "is_shared"]).append_column(
        "area", pa.array(cell_ids[root[inverse]])
    )


def label_connected_areas(cells: DataFrame, tile_bits: int = 10) -> DataFrame:
    """Add the component label `area` to distinct cells `y, x`, using 8-connectivity (shared sides or corners).

    Tiles are `2 ** tile_bits` cells wide.
    """

    def tile_id(dy: int, dx: int) -> Column:
        return F.shiftright(F.col("y") + dy, tile_bits) * _ROW_STRIDE + F.shiftright(
            F.col("x") + dx, tile_bits
        )

    tile_ids = F.array_distinct(
        F.array(tile_id(0, 0), tile_id(0, 1), tile_id(1, 0), tile_id(1, 1))
    )
    labelled = materialize(
        cells.select(
            "y",
            "x",
            (F.size(tile_ids) > 1).alias("is_shared"),
            F.explode(tile_ids).alias("tile"),
        )
        .withColumn("is_home", F.col("tile") == tile_id(0, 0))
        .groupBy("tile")
        .applyInArrow(
            _label_tile, "y long, x long, is_home boolean, is_shared boolean, area long"
        )
    )
    border_edges = labelled.filter("is_shared").select(
        F.col("area").alias("a"),
        F.min("area").over(Window.partitionBy("y", "x")).alias("b"),
    )
    return relabel(
        labelled.filter("is_home"), "area", find_connected_components(border_edges)
    ).select("y", "x", "area")
