"""Start and stop streaming jobs.

Each job takes `every`, its trigger interval. With `every=DRAIN` it instead processes all available data
and stops, which suits scheduled runs and replays.
"""

from collections.abc import Callable
from datetime import timedelta
from threading import Event, Lock
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lanewatch.session import get_stream_settings, unless_set

COMMIT_INTERVAL = timedelta(seconds=5)
DRAIN = None

_START_LOCK = Lock()


class BatchSink(Protocol):
    """A sink that appends micro-batches by batch ID, such as a directory, a database table or Kafka."""

    def append(self, df: DataFrame, batch_id: int, /) -> None: ...


def persist_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    mode: str = "append",
    emits_on_watermark: bool = False,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to `write_batch`, e.g. a table's `append` or `upsert`.

    Source offsets are committed only after the write returns. After a crash the batch is retried with the
    same ID, which lets the tables write idempotently.

    No-data micro-batches run to advance the watermark only if `emits_on_watermark` is set. If the
    watermark is used only to evict state, eviction waits for the next batch with data.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", str(checkpoint)
    )
    if every is DRAIN:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    no_data_batch_conf = {
        "spark.sql.streaming.noDataMicroBatches.enabled": str(
            emits_on_watermark
        ).lower()
    }
    # A query copies the session config at startup. The lock stops it from picking up another query's settings.
    with _START_LOCK, unless_set(
        spark, get_stream_settings(spark, checkpoint) | no_data_batch_conf
    ):
        return writer.foreachBatch(write_batch).start()


def run_until(
    stop_event: Event,
    start_job: Callable[..., StreamingQuery],
    every: timedelta = COMMIT_INTERVAL,
) -> None:
    """Run a job until `stop_event` is set, then drain the available data and return."""
    query = start_job(every=every)
    while not stop_event.is_set() and not query.awaitTermination(1):
        pass
    query.stop()
    start_job(every=DRAIN).awaitTermination()
