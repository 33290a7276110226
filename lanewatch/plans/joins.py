"""Helpers for joining a large table to a per-key table whose size is measured before it is broadcast."""

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.plans.scratch import materialize_and_observe

BROADCAST_BYTES_SETTING = "spark.lanewatch.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame with a flat schema and add a broadcast hint if its measured size is within the limit.

    A larger table is shuffled instead. Because it is a plain scan, adaptive query execution can split skewed
    partitions on the other side of the join, which it does not do when joining to an aggregate.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )
    lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    row_bytes = reduce(
        add, lengths, F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    )
    materialized, stats = materialize_and_observe(df, size=F.sum(row_bytes))
    return (
        F.broadcast(materialized) if (stats["size"] or 0) <= max_bytes else materialized
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching `groupBy` semantics. Key columns are taken from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
