"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task's memory. This module ranks them with
a block-wise scan instead and selects the values at the target ranks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.plans.ordered import OrderedGroups, group_sum, running_sum
from lanewatch.plans.scratch import materialize_and_observe

_MAX_LONG = 2**63 - 1


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    **percentiles: int | Callable[[Column], Column]
) -> DataFrame:
    """Return one row per group: `keys`, the counts `measured` and `missing`, and a column per entry of `percentiles`.

    `value_col` is an integer column whose nulls count as `missing`. Percentile p is the smallest value
    with at least p% of the non-null values at or below it, or null if there are none. Instead of p, an entry
    may be a function that maps the non-null count to the 1-based target rank.
    """
    histogram, stats = materialize_and_observe(
        df.groupBy(*keys, value_col).count(), rows=F.count("*")
    )
    histogram = histogram.withColumn(
        "_rank_by", F.coalesce(value_col, F.lit(_MAX_LONG))
    )
    non_null_count = F.when(F.col(value_col).isNotNull(), F.col("count")).otherwise(0)
    ranked = OrderedGroups(histogram, keys, ["_rank_by"], stats["rows"]).scan(
        histogram,
        _at_or_below=running_sum(non_null_count),
        _measured=group_sum(non_null_count),
    )

    def percentile_expr(percent: int | Callable[[Column], Column]) -> Column:
        scaled_rank = (
            100 * percent(F.col("_measured"))
            if callable(percent)
            else percent * F.col("_measured")
        )
        return F.min(
            F.when(F.col("_at_or_below") * 100 >= scaled_rank, F.col(value_col))
        )

    agg_exprs = [
        percentile_expr(percent).alias(name) for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(
        F.sum(non_null_count).alias("measured"),
        F.sum(F.col("count") - non_null_count).alias("missing"),
        *agg_exprs
    )
