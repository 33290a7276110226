"""Skew-resistant window calculations over ordered groups.

`Window.partitionBy(key)` sorts all rows of a key in one task, and one route or hub can hold a third of the
traffic. Here a large group is split into blocks of consecutive rows and computed as a two-level prefix
scan: a window runs inside each block, each block is aggregated to one summary row, and a second window
over those few rows computes the value that each block inherits from the preceding blocks.

Small groups are not split, and if no group is large the plan is a single plain window. Block boundaries
affect only task balance, never the result.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanewatch.plans.fanout import cached
from lanewatch.plans.joins import null_safe_join
from lanewatch.plans.ranges import range_index

MIN_BLOCK_ROWS_SETTING = "spark.lanewatch.minBlockRows"
_DEFAULT_MIN_BLOCK_ROWS = 50_000
_BLOCKS_PER_PARTITION = 8
_MAX_BOUNDARIES = 32_768
_SAMPLES_PER_BLOCK = 16

_BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK_ID = -1


@dataclass(frozen=True)
class Measure:
    """A window calculation, decomposed into four steps so that it can run block by block."""

    within_block: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> Measure:
    """Compute the cumulative sum of a non-null `value` within the group, including the current row."""
    return Measure(
        within_block=lambda rows: F.sum(value).over(_cumulative_frame(rows)),
        summarize=lambda sort_key: F.sum(value),
        inherit=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, inherited: local + F.zeroifnull(inherited),
    )


def running_count(condition: Column | None = None) -> Measure:
    """Count rows up to and including the current row, optionally only those matching `condition`."""
    return running_sum(
        F.lit(1) if condition is None else F.when(condition, 1).otherwise(0)
    )


def running_max(value: Column) -> Measure:
    """Compute the maximum non-null `value` up to and including the current row."""
    return Measure(
        within_block=lambda rows: F.max(value).over(_cumulative_frame(rows)),
        summarize=lambda sort_key: F.max(value),
        inherit=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        combine=F.greatest,
    )


def last_non_null(value: Column) -> Measure:
    """Forward-fill `value` with the last non-null value up to and including the current row."""
    return Measure(
        within_block=lambda rows: F.last(value, ignorenulls=True).over(
            _cumulative_frame(rows)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        inherit=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=F.coalesce,
    )


def previous_row(*columns: str) -> Measure:
    """Get a struct of `columns` from the previous row, or null for the first row of a group."""
    row = F.struct(*columns)
    return Measure(
        within_block=lambda rows: F.lag(row).over(rows),
        summarize=lambda sort_key: F.max_by(row, sort_key),
        inherit=lambda summary, window: F.lag(summary).over(window),
        combine=F.coalesce,
    )


def group_sum(value: Column) -> Measure:
    """Compute the sum of `value` over the whole group."""
    return Measure(
        within_block=lambda rows: F.sum(value).over(_whole(rows)),
        summarize=lambda sort_key: F.sum(value),
        inherit=lambda summary, window: F.sum(summary).over(_whole(window)),
        combine=lambda local, inherited: F.coalesce(inherited, local),
    )


class OrderedGroups:
    """Block boundaries for `rows`, grouped by `keys` and sorted by non-null integer or timestamp `order` columns.

    The constructor samples those columns to choose the boundaries, as `repartitionByRange` does, unless a
    known `row_count` is too small to need splitting. The instance can then scan `rows` or any DataFrame derived
    from it. Null keys are treated like any other value.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ):
        self._keys, self._order = list(keys), list(order)
        dtypes = dict(rows.dtypes)
        sort_exprs = [
            (
                F.unix_micros(col)
                if dtypes[col] == "timestamp"
                else F.col(col).cast("long")
            )
            for col in order
        ]
        self._group = F.xxhash64(*keys)
        self._ranks = sort_exprs
        self._probes = self._sample(rows, row_count)
        self._cuts = _compute_block_boundaries(self._probes)

    def ignoring_first_order(self) -> Self:
        """Return a copy without the first `order` column, with boundaries recomputed from the same sample."""
        clone = copy(self)
        clone._order, clone._ranks = self._order[1:], self._ranks[1:]
        clone._probes = [[group_hash, *rest] for group_hash, _, *rest in self._probes]
        clone._cuts = _compute_block_boundaries(clone._probes)
        return clone

    def colocate(self, rows: DataFrame) -> DataFrame:
        """Prepare `rows` for an aggregation on the keys and additional columns that runs before `scan`.

        If no group is large, one shuffle by key serves both steps. Otherwise the aggregation keeps its
        own shuffle, which distributes the large groups and partially aggregates their duplicates first.
        """
        return rows if self._cuts else rows.repartition(*self._keys)

    def scan(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure. The `order` columns must be unique within each group of `rows`.

        The block summaries read `rows` a second time. For a table, that read is pruned to a few columns.
        """
        if self._cuts:
            return self._scan_blocks(self._with_block(rows), measures).drop(
                _BLOCK_COLUMN
            )
        return self.scan_in_stages(rows, measures)

    def scan_in_stages(
        self, rows: DataFrame, *stages: Mapping[str, Measure]
    ) -> DataFrame:
        """Like `scan`, but each stage may use columns added by earlier stages, and `rows` is read only once.

        All stages and summaries share one shuffle. It includes every column of `rows`, so drop unused ones first.
        """
        if self._cuts:
            shuffled = self._with_block(rows).repartition(*self._keys, _BLOCK_COLUMN)
            # Observed rows and columns are never pruned, so every consumer plans the same exchange and reuses it.
            observed = shuffled.observe(
                f"rows_in_blocks_{uuid4().hex}", *map(F.count, shuffled.columns)
            )
            return reduce(self._scan_blocks, stages, observed).drop(_BLOCK_COLUMN)
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        for measures in stages:
            rows = rows.withColumns(
                {
                    name: measure.within_block(window)
                    for name, measure in measures.items()
                }
            )
        return rows

    def _scan_blocks(self, df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
        window = Window.partitionBy(*self._keys, _BLOCK_COLUMN).orderBy(*self._order)
        local = df.withColumns(
            {
                f"_own_{name}": measure.within_block(window)
                for name, measure in measures.items()
            }
        )
        # Safe to broadcast: at most two rows per boundary, and _MAX_BOUNDARIES caps the boundaries at any data size.
        inherited = F.broadcast(self._inherited(df, measures))
        combined = {
            name: measure.combine(F.col(f"_own_{name}"), F.col(f"_inherited_{name}"))
            for name, measure in measures.items()
        }
        joined = null_safe_join(local, inherited, [*self._keys, _BLOCK_COLUMN])
        return joined.withColumns(combined).select(
            *dict.fromkeys([*df.columns, *measures])
        )

    def _inherited(self, df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
        sort_key = (
            F.struct(*self._order) if len(self._order) > 1 else F.col(self._order[0])
        )
        summaries = (
            df.filter(self._is_cut())
            .groupBy(*self._keys, _BLOCK_COLUMN)
            .agg(
                *(
                    measure.summarize(sort_key).alias(f"_summary_{name}")
                    for name, measure in measures.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy(_BLOCK_COLUMN)
        inherited = [
            measure.inherit(F.col(f"_summary_{name}"), window).alias(
                f"_inherited_{name}"
            )
            for name, measure in measures.items()
        ]
        return summaries.select(*self._keys, _BLOCK_COLUMN, *inherited)

    def _position(self) -> Column:
        return F.array(self._group, *self._ranks)

    def _sample(self, rows: DataFrame, row_count: int | None) -> list[list[int]]:
        """Sample the positions (group hash, order values) of about `_SAMPLES_PER_BLOCK` rows per block."""
        spark = rows.sparkSession
        min_rows = int(
            spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(_DEFAULT_MIN_BLOCK_ROWS))
        )
        if row_count is not None and row_count <= min_rows:
            return []
        num_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        target_size = _SAMPLES_PER_BLOCK * min(
            num_partitions * _BLOCKS_PER_PARTITION, _MAX_BOUNDARIES
        )
        # Sample at the rate needed for the minimum block size, then downsample to a size independent of the data.
        with cached(
            rows.sample(min(1.0, _SAMPLES_PER_BLOCK / min_rows), seed=0).select(
                self._position()
            )
        ) as sampled:
            size = sampled.count()
            samples = (
                sampled.sample(min(1.0, target_size / size), seed=1).collect()
                if size > _SAMPLES_PER_BLOCK
                else []
            )
        return [sample[0] for sample in samples]

    def _is_cut(self) -> Column:
        return self._group.isin(sorted({boundary[0] for boundary in self._cuts}))

    def _with_block(self, rows: DataFrame) -> DataFrame:
        position = F.col("_position")
        block_id = F.when(
            position.isNotNull(), range_index(position, self._cuts, "array<bigint>")
        )
        with_position = rows.withColumn(
            "_position", F.when(self._is_cut(), self._position())
        )
        return with_position.withColumn(
            _BLOCK_COLUMN, block_id.otherwise(_UNSPLIT_BLOCK_ID)
        ).drop("_position")


def _compute_block_boundaries(samples: list[list[int]]) -> list[list[int]]:
    """Return sampled positions about one block apart within each large group."""
    groups = (
        list(positions) for _, positions in groupby(sorted(samples), key=itemgetter(0))
    )
    return [
        boundary
        for positions in groups
        for boundary in positions[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]


def ordered_scan(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add one column per measure, computed over each group of `keys` sorted by `order`."""
    return OrderedGroups(rows, keys, order).scan(rows, **measures)
