"""Merge the partitions of a shipment log into a deterministic event order per route-hub key.

Events are ordered by `log_ts`, then partition, then offset. Each partition arrives in order with non-decreasing
`log_ts`, but partitions advance independently. An event is therefore buffered until every partition has passed it,
and only then assigned a position. State consists of one row per partition, one per key, and the buffered events.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from lanewatch.functions.labels import route_hub_key
from lanewatch.operators.delays import KEY, OutOfOrderError
from lanewatch.operators.frames import (
    filter_accepted,
    decode_shipments,
    filter_rejected,
    clear_accepted_payloads,
)
from lanewatch.plans.fanout import run_concurrently
from lanewatch.plans.ordered import ordered_scan, running_count
from lanewatch.plans.scratch import materialize, temporary_scratch
from lanewatch.schemas import MESSAGE_SCHEMA, make_schema
from lanewatch.sources.folders import Folder
from lanewatch.sources.tables import AppendTable, StateTable
from lanewatch.sources.topics import rejects_table
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream

_OFFSET_FIELDS = {"partition_no": IntegerType(), "log_offset": LongType()}
_PROGRESS_SCHEMA = make_schema(**_OFFSET_FIELDS, log_ts=TimestampType())
_EVENT_FIELDS = {
    **_OFFSET_FIELDS,
    "seq": LongType(),
    "log_ts": TimestampType(),
    KEY: StringType(),
}
_SORT_COLUMNS = ["log_ts", "partition_no", "log_offset"]

PARTITIONED_MESSAGE_SCHEMA = StructType([*MESSAGE_SCHEMA, *_PROGRESS_SCHEMA])


def merged_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the `PartitionMerge` output table, which stores each event with its 1-based `key_position`."""
    return AppendTable(
        spark, path, make_schema(**_EVENT_FIELDS, key_position=LongType())
    )


class PartitionMerge:
    """Streaming job that merges log partitions 0 to `partitions - 1`, each with contiguous offsets from 0."""

    def __init__(
        self,
        spark: SparkSession,
        partitions: int,
        target: str,
        rejects: str,
        checkpoint: str,
    ):
        self._spark = spark
        self._partitions = partitions
        self._checkpoint = checkpoint
        self._output = merged_table(spark, target)
        self._rejects = rejects_table(spark, rejects)
        self._progress = StateTable(spark, f"{checkpoint}/progress", _PROGRESS_SCHEMA)
        self._held = StateTable(
            spark, f"{checkpoint}/held", make_schema(**_EVENT_FIELDS)
        )
        self._counts = StateTable(
            spark,
            f"{checkpoint}/counts",
            make_schema(route_hub_key=StringType(), events=LongType()),
        )
        self._finished = Folder(spark, f"{checkpoint}/finished")

    def start(
        self, messages: DataFrame, every: timedelta | None = COMMIT_INTERVAL
    ) -> StreamingQuery:
        """Start merging a stream with `PARTITIONED_MESSAGE_SCHEMA`. Redelivered messages are deduplicated."""
        return persist_stream(messages, self._write_batch, self._checkpoint, every)

    def finish(self) -> None:
        """Mark the log as complete and flush the buffered events. Call only after the stream has been drained."""
        self._finished.create()
        self._output.append(
            _numbered(self._held.read(), self._counts.read()), self._held.version() + 1
        )

    @temporary_scratch()
    def _write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._finished.exists():
            raise OutOfOrderError(
                f"the log of {self._checkpoint} has been declared complete"
            )
        progress_df = self._progress.before(batch_id)
        counts_df = self._counts.before(batch_id)
        offsets_df = F.broadcast(
            progress_df.select("partition_no", F.col("log_offset").alias("reached"))
        )
        new_df = (
            batch_df.join(offsets_df, "partition_no", "left")
            .fillna(-1, "reached")
            .filter("log_offset > reached")
        )
        decoded_df = materialize(
            clear_accepted_payloads(
                decode_shipments(new_df.dropDuplicates(list(_OFFSET_FIELDS)))
            )
        )
        self._require_no_gaps(decoded_df)

        by_partition = (
            decoded_df.select(*_PROGRESS_SCHEMA.names)
            .union(progress_df)
            .groupBy("partition_no")
        )
        self._progress.replace(
            by_partition.agg(
                *(F.max(name).alias(name) for name in ("log_offset", "log_ts"))
            ),
            batch_id,
        )
        events_df = (
            filter_accepted(decoded_df)
            .withColumn(KEY, route_hub_key("route_id", "hub_id"))
            .select(*_EVENT_FIELDS)
        )
        pending_df = events_df.union(self._held.before(batch_id))
        is_ready = self._is_certain()
        ready_df = pending_df.filter(is_ready)
        by_key = (
            ready_df.select(KEY, F.lit(1).alias("events")).union(counts_df).groupBy(KEY)
        )
        writes = [
            partial(self._output.append, _numbered(ready_df, counts_df), batch_id),
            partial(self._rejects.append, filter_rejected(decoded_df), batch_id),
            partial(self._held.replace, pending_df.filter(~is_ready), batch_id),
            partial(
                self._counts.replace,
                by_key.agg(F.sum("events").alias("events")),
                batch_id,
            ),
        ]
        run_concurrently(self._spark, writes)

    def _require_no_gaps(self, new_df: DataFrame) -> None:
        missing_count = (
            F.max(F.col("log_offset") - F.col("reached")) - F.count("*")
        ).alias("missing")
        is_known = (
            F.col("partition_no").between(0, self._partitions - 1).eqNullSafe(True)
        )
        if (
            invalid_row := new_df.groupBy("partition_no")
            .agg(missing_count)
            .filter((F.col("missing") > 0) | ~is_known)
            .first()
        ):
            raise OutOfOrderError(
                f"partition {invalid_row.partition_no} is unknown or has skipped offsets"
            )

    def _is_certain(self) -> Column:
        """Return a predicate for events that are safe to emit because no partition can still deliver an earlier one."""
        min_progress = F.min(F.struct(F.unix_micros("log_ts"), "partition_no"))
        partitions_seen, low_watermark = (
            self._progress.read().agg(F.count("*"), min_progress).first()
        )
        if partitions_seen < self._partitions:
            return F.lit(False)
        return F.array(F.unix_micros("log_ts"), "partition_no") <= F.lit(
            list(low_watermark)
        ).cast("array<long>")


def _numbered(events_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    ranked_df = ordered_scan(
        events_df, [KEY], _SORT_COLUMNS, rank=running_count()
    ).join(counts_df, KEY, "left")
    return ranked_df.withColumn("key_position", F.col("rank") + F.zeroifnull("events"))
