"""Split an ordered table into contiguous shards of nearly equal size in bytes.

A row's byte offset is a global prefix sum. It is computed without a global window: each range partition sums its
own rows, and only the partition totals are accumulated on the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewatch.llm.arrays import lengths_to_offsets
from lanewatch.llm.steps import low_disk_usage
from lanewatch.plans.scratch import IterationCheckpointer

RECORD_OVERHEAD = 8


def record_size(column: str | Column = "text") -> Column:
    """Return a text's size in a shard, in bytes: its UTF-8 length (0 if null) plus a length field."""
    return F.zeroifnull(F.octet_length(column)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    df: DataFrame, size: Column, num_shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `shard`, from 0 to `num_shards - 1`, and `slot`, the consecutive zero-based row number within the shard.

    Shards are contiguous in `order_by` order, nulls first. A row is assigned by its midpoint byte offset, so no
    shard deviates from the mean size by more than the largest row; shards next to a very large row may be empty.

    A null or negative `size` counts as 0. Ties, including duplicate rows, get consecutive slots in input order
    and may span shards. Existing `shard` and `slot` columns are replaced and all others are passed through,
    so drop unneeded columns first. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    offsets_df, total_bytes = _compute_prefix_sums(
        df.drop("shard", "slot"), size, order_by
    )
    midpoint_x2 = (2 * F.col("bytes_before") + F.col("size")).cast("decimal(20, 0)")
    shard = F.least(
        F.call_function(
            "div", midpoint_x2 * num_shards, F.lit(max(2 * total_bytes, 1))
        ),
        F.lit(num_shards - 1),
    )
    sharded_df = offsets_df.withColumn("shard", shard.cast("int"))
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("rows_before").alias("first_row")
    )
    slot = F.col("rows_before") - F.col("first_row")
    return sharded_df.join(F.broadcast(shard_starts_df), "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def write_shards(docs_df: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to new `path/shard=N` partitions, each a single Parquet file sorted by `slot`."""
    sharded_df = assign_shards(docs_df, record_size(), num_shards).repartitionById(
        num_shards, "shard"
    )
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_prefix_sums(
    df: DataFrame, size: Column, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return a DataFrame of each `row` with its `size`, `rows_before` and `bytes_before`, and the total byte count."""
    spark = df.sparkSession
    checkpointer = IterationCheckpointer()
    sort_keys = [*(F.col("row")[name] for name in order_by), F.col("tie")]
    size = F.greatest(size.cast("long"), F.lit(0))
    tie_breaker = F.monotonically_increasing_id()
    # The tie-breaker and the sampled range boundaries could change on recomputation, so checkpoint both.
    with low_disk_usage(spark):
        indexed_df, _ = checkpointer.write(
            df.select(
                F.struct("*").alias("row"), size.alias("size"), tie_breaker.alias("tie")
            )
        )
        sorted_df = indexed_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sorted_df = sorted_df.select(
            "row", "size", F.spark_partition_id().alias("range")
        )
        schema = (
            StructType([*sorted_df.schema])
            .add("rows_before", "long")
            .add("bytes_before", "long")
        )
        local_sums_df, _ = checkpointer.write(
            sorted_df.mapInArrow(_prefix_sum_partition, schema)
        )

    totals = (
        local_sums_df.groupBy("range")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
        .toArrow()
    )
    totals = totals.sort_by("range")
    row_offsets = lengths_to_offsets(np.asarray(totals["rows"]))
    byte_offsets = lengths_to_offsets(np.asarray(totals["bytes"]))
    partition_offsets = pa.table(
        {
            "range": totals["range"],
            "earlier_rows": row_offsets[:-1],
            "earlier_bytes": byte_offsets[:-1],
        }
    )
    global_sums_df = local_sums_df.join(
        F.broadcast(spark.createDataFrame(partition_offsets)), "range"
    ).select(
        "row",
        "size",
        (F.col("rows_before") + F.col("earlier_rows")).alias("rows_before"),
        (F.col("bytes_before") + F.col("earlier_bytes")).alias("bytes_before"),
    )
    return global_sums_df, int(byte_offsets[-1])


def _prefix_sum_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows_seen = bytes_seen = 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_offsets(np.asarray(batch["size"]))
        batch = batch.append_column(
            "rows_before", pa.array(rows_seen + np.arange(len(batch)))
        )
        yield batch.append_column("bytes_before", pa.array(offsets[:-1]))
        rows_seen = rows_seen + len(batch)
        bytes_seen = offsets[-1]
