"""Range partitioning on an ordered column."""

import json
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_range_boundaries(
    df: DataFrame, value: Column, num_ranges: int
) -> list[int]:
    """Return the values of an integer expression that split `df` into `num_ranges` ranges of roughly equal size."""
    if num_ranges < 2:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    return (
        df.agg(F.percentile_approx(value, quantiles, 20 * num_ranges)).first()[0] or []
    )


def split_by_range(df: DataFrame, value: Column, num_ranges: int) -> list[DataFrame]:
    """Split `df` into consecutive ranges of a non-null integer expression, using filters pushed down to the scan."""
    splits = []
    for start, end in pairwise(
        [None, *compute_range_boundaries(df, value, num_ranges), None]
    ):
        split = df if start is None else df.filter(value >= start)
        splits.append(split if end is None else split.filter(value < end))
    return splits


def range_index(
    value: Column, boundaries: Sequence, boundary_type: str = "bigint"
) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `value`, using binary search."""
    # Pass a single JSON string, since a literal per boundary would cost one JVM call each.
    boundary_array = F.from_json(
        F.lit(json.dumps(list(boundaries))), f"array<{boundary_type}>"
    )
    strides = [
        1 << bit for bit in reversed(range(max(len(boundaries), 1).bit_length()))
    ]

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + stride) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance_index)
