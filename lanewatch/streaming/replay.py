"""Replay a stored table, in order, through a streaming job to bootstrap its state from history."""

import math
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanewatch.plans.ranges import compute_range_boundaries, range_index
from lanewatch.plans.scratch import create_scratch_folder
from lanewatch.sources.topics import stream_folder
from lanewatch.streaming.runner import DRAIN

_MIN_SLICES = 3
_ROWS_PER_CORE_AND_SLICE = 2_000_000
_MIN_FILE_ROWS = 25_000


class Replay:
    """Expose `rows` as a `stream` of slices, range-partitioned on the integer or timestamp column `order`.

    A file source reads files by modification time, which is unrelated to row order. The rows are therefore
    staged once, without a shuffle, in one directory per slice, and each directory is published as a unit.
    Unless `slices` or the slice start boundaries `cuts` are given, the number of slices scales with the
    table to keep the micro-batch size bounded.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: str = "seq",
        slices: int | None = None,
        cuts: Sequence[int] = (),
    ):
        spark = rows.sparkSession
        rows_per_core = rows.count() // spark.sparkContext.defaultParallelism
        self.slices = slices or max(
            _MIN_SLICES, math.ceil(rows_per_core / _ROWS_PER_CORE_AND_SLICE)
        )
        sort_key = (
            F.unix_micros(order)
            if dict(rows.dtypes)[order] == "timestamp"
            else F.col(order)
        )
        sliced_df = rows.withColumn(
            "slice",
            range_index(
                sort_key, cuts or compute_range_boundaries(rows, sort_key, self.slices)
            ),
        )

        self._waiting = create_scratch_folder(spark, "slices")
        # One file per core lets each micro-batch be decoded in parallel, even if the source table has few files.
        max_rows_per_file = max(_MIN_FILE_ROWS, rows_per_core // self.slices)
        sliced_df.write.option("maxRecordsPerFile", max_rows_per_file).parquet(
            self._waiting.path, "append", partitionBy="slice"
        )
        if not self._waiting.numbers("slice"):
            # Replay an empty table as one empty batch so that the job still creates its outputs.
            rows.limit(0).write.parquet((self._waiting / "slice=0").path)
        self._pending = self._waiting.numbers("slice")
        self._inbox = create_scratch_folder(spark, "inbox")
        self.stream = stream_folder(spark, self._inbox.path, rows.schema)

    @property
    def slices_left(self) -> int:
        return len(self._pending)

    def deliver(self) -> None:
        """Publish the next pending slice, if any, to the stream's source directory."""
        if self._pending:
            partition_name = f"slice={self._pending.pop(0)}"
            self._waiting.publish_part(partition_name, self._inbox / partition_name)

    def delivered(self) -> DataFrame:
        """Return the rows published so far as a static DataFrame."""
        reader = self.stream.sparkSession.read.schema(self.stream.schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox.path)

    def discard(self) -> None:
        """Delete the temporary copy of the rows."""
        self._waiting.remove()
        self._inbox.remove()


def run_replay(start_job: Callable[..., StreamingQuery], *inputs: Replay) -> None:
    """Run `start_job(every=...)` over the inputs, one slice of each per micro-batch.

    The job is stopped before the last slice and resumed from its checkpoint to drain it. The inputs are
    discarded on success; after a failure they can be reused.
    """

    def publish_next_slices() -> None:
        for replay in inputs:
            replay.deliver()

    publish_next_slices()
    query = start_job(every=timedelta(0))
    try:
        query.processAllAvailable()
        while max(replay.slices_left for replay in inputs) > 1:
            publish_next_slices()
            # Wait twice: the first call can return based on a file listing taken just before publishing.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    publish_next_slices()
    start_job(every=DRAIN).awaitTermination()
    for replay in inputs:
        replay.discard()
