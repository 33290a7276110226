"""Gap detection for time series of any density."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewatch.functions.times import (
    to_micros,
    micros_between,
    minutes_between,
    slot_number,
)

_SLOTS_PER_BLOCK = 4096


def find_time_gaps(
    df: DataFrame, keys: Sequence[str], ts_col: str, threshold: timedelta
) -> DataFrame:
    """Find gaps longer than `threshold` between consecutive timestamps in each group.

    Returns `keys, silent_from, silent_until, gap_minutes`.

    Such a gap cannot fit inside a slot of width `threshold`, so each slot is aggregated to its min and max timestamp.
    A gap falls between two slots of a block or between two blocks, which are aggregated the same way. This limits
    window partitions to a few thousand rows, however dense or long a group's time series is.
    """
    slot, block = F.col("slot"), F.col("stretch")
    widths = {"slot": threshold, "stretch": _SLOTS_PER_BLOCK * threshold}
    time_bounds = (
        df.withColumns(
            {name: slot_number(ts_col, width) for name, width in widths.items()}
        )
        .groupingSets(
            [[*keys, "stretch", "slot"], [*keys, "stretch"]], *keys, "stretch", "slot"
        )
        .agg(F.min(ts_col).alias("silent_until"), F.max(ts_col).alias("last_heard"))
    )
    window = Window.partitionBy(*keys, F.when(slot.isNotNull(), block)).orderBy(
        F.coalesce(slot, block)
    )
    return (
        time_bounds.withColumn("silent_from", F.lag("last_heard").over(window))
        .filter(micros_between("silent_from", "silent_until") > to_micros(threshold))
        .select(*keys, "silent_from", "silent_until")
        .withColumn("gap_minutes", minutes_between("silent_from", "silent_until"))
    )
