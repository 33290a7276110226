"""Parquet tables with atomic, idempotent writes that are safe to retry after a crash.

Every write goes to a hidden staging folder and is then renamed to a numbered one. Readers therefore
never see a partial write, and a write whose number already exists is detected as a replay.
Like Spark's own streaming checkpoints, this requires a file system with atomic folder renames and
a single writer per table.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType

from lanewatch.functions.times import utc_date
from lanewatch.sources.folders import Folder, OwnedFolder

DAY_COLUMN = "event_date"
BATCH = "batch"
VERSION = "version"
DELETED = "is_deleted"

# Number of versions written by the current run to retain for slow readers.
_VERSIONS_KEPT = 100

# The local property that holds a micro-batch's streaming query ID. The ID is stored in the checkpoint.
_STREAM_ID = "sql.streaming.queryId"


class ForeignCheckpoint(RuntimeError):
    """Raised when a stream's batch IDs do not continue the sequence in its target table."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).limit(0).selectExpr(*null_exprs)


class _Table:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | None = None,
    ):
        """`day_of` names the timestamp column whose UTC date becomes the `event_date` partition column."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self._day_of = day_of

    def _stage(self, rows: DataFrame, rebalance: bool = False) -> OwnedFolder:
        rows = rows.select(*self.schema.names).to(self.schema)
        partition_cols = [DAY_COLUMN] if self._day_of else []
        if partition_cols:
            rows = rows.withColumn(DAY_COLUMN, utc_date(self._day_of))
        if rebalance:
            # AQE splits skewed date partitions and coalesces small ones, producing evenly sized files.
            rows = rows.hint("rebalance", *partition_cols)
        self._writer_mark().create()
        staging_dir = OwnedFolder(
            self.spark, f"{self.folder.path}/_staging/{uuid4().hex}"
        )
        try:
            rows.write.partitionBy(*partition_cols).mode("append").parquet(
                staging_dir.path
            )
        except Exception:
            staging_dir.remove()
            raise
        return staging_dir

    def _read(
        self, base_dir: Folder, partition_col: str, partition_values: Sequence[int]
    ) -> DataFrame:
        """Read the given `base_dir/partition_col=N` partitions, including the partition column."""
        date_fields = [StructField(DAY_COLUMN, DateType())] if self._day_of else []
        schema = StructType(
            [*self.schema.fields, StructField(partition_col, LongType()), *date_fields]
        )
        if not partition_values:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", base_dir.path)
        return reader.parquet(
            *(f"{base_dir.path}/{partition_col}={value}" for value in partition_values)
        )

    def _writer_mark(self) -> Folder:
        """Return the empty marker folder that records that the current stream has written to this table."""
        return (
            self.folder
            / f"_writers/{self.spark.sparkContext.getLocalProperty(_STREAM_ID) or 'batch-job'}"
        )

    def _skip_repeat(self, rows: DataFrame, number: int, latest: int) -> None:
        """Write a replayed batch to the noop sink, since a stateful stream only commits state if the batch runs."""
        if number < latest or not self._writer_mark().exists():
            raise ForeignCheckpoint(
                f"{self.folder.path} already has write {number}; use its own checkpoint"
            )
        rows.write.format("noop").mode("append").save()


class AppendTable(_Table):
    """A table that appends one `batch=N` folder per micro-batch.

    Batch IDs come from a stream's checkpoint and are contiguous, so a table is tied to its checkpoint.

    Compactions and backfills write `_history/version=V`, which supersedes all batches up to and including its
    `through` marker. The table consists of the versions from the latest `since` marker onwards, plus later batches.
    Until the first compaction or backfill, any Parquet reader can read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | None = None,
    ):
        super().__init__(spark, path, schema, day_of)
        self._history = self.folder / "_history"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append `rows`, unless this is a replay of the latest batch."""
        latest_batch_id = max([self._settled()[1], *self._batches_from(batch_id)])
        if batch_id <= latest_batch_id:
            self._skip_repeat(rows, batch_id, latest_batch_id)
        else:
            self._stage(rows).publish(self.folder / f"{BATCH}={batch_id}")

    def last_batch(self) -> int:
        """Return the ID of the last appended batch, or -1 if there is none."""
        compacted_through = self._settled()[1]
        return max(self._batches_after(compacted_through), default=compacted_through)

    def has_history(self) -> bool:
        return self._history.exists()

    def read(self) -> DataFrame:
        versions, compacted_through = self._settled()
        recent_df = self._read(
            self.folder, BATCH, self._batches_after(compacted_through)
        ).drop(BATCH)
        return (
            self._read(self._history, VERSION, versions)
            .drop(VERSION)
            .unionByName(recent_df)
            if versions
            else recent_df
        )

    def read_with_batch(self) -> DataFrame:
        """Read the uncompacted rows, with their batch ID in the `batch` column."""
        return self._read(self.folder, BATCH, self._batches_after(self._settled()[1]))

    def compact(self) -> None:
        """Compact batches into large files per date. A stream can keep appending, including late events."""
        versions, compacted_through = self._settled()
        if batch_ids := self._batches_after(compacted_through):
            self._stage_history(
                self._read(self.folder, BATCH, batch_ids),
                versions,
                versions.start,
                batch_ids[-1],
            )()

    def stage_rebuild(self, rows: DataFrame) -> Callable[[], None]:
        """Stage `rows` and return a commit callback that replaces everything the table held at staging time."""
        versions = self._settled()[0]
        return self._stage_history(rows, versions, versions.stop, self.last_batch())

    def _stage_history(
        self, rows: DataFrame, versions: range, since: int, compacted_through: int
    ) -> Callable[[], None]:
        staging_dir = self._stage(rows, rebalance=True)
        (staging_dir / f"_marks/since={since}").create()
        (staging_dir / f"_marks/through={compacted_through}").create()
        return partial(
            staging_dir.publish, self._history / f"{VERSION}={versions.stop}"
        )

    def _settled(self) -> tuple[range, int]:
        """Return the active history versions and the ID of the last batch they supersede."""
        if not (versions := self._history.numbers(VERSION)):
            return range(0), -1
        markers_dir = self._history / f"{VERSION}={versions[-1]}/_marks"
        return range(
            *markers_dir.numbers("since"), versions[-1] + 1
        ), *markers_dir.numbers("through")

    def _batches_after(self, compacted_through: int) -> list[int]:
        """Return the batch IDs after `compacted_through`, without listing already compacted folders."""
        return (
            self.folder.numbers(BATCH)
            if compacted_through < 0
            else list(self._batches_from(compacted_through + 1))
        )

    def _batches_from(self, first: int) -> Iterator[int]:
        return takewhile(
            lambda number: (self.folder / f"{BATCH}={number}").exists(), count(first)
        )


class SnapshotTable(_Table):
    """A table that is fully replaced on each write. The highest `version=N` folder is the current snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day_of: str | None = None,
        versions_kept: int | None = None,
    ):
        super().__init__(spark, path, schema, day_of)
        self._written: deque[OwnedFolder] = deque()
        self._versions_kept = versions_kept or _VERSIONS_KEPT

    def version(self, before: int | None = None) -> int:
        """Return the latest version (below `before`, if given), or -1 if there is none."""
        return max(
            (n for n in self.folder.numbers(VERSION) if before is None or n < before),
            default=-1,
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Publish `rows` as `version`, which defaults to the next one. A replay of the latest version is skipped."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            self._skip_repeat(rows, version, latest_version)
            return
        staging_dir = self._stage(rows, rebalance=self._day_of is not None)
        staging_dir.publish(self.folder / f"{VERSION}={version}")
        self._written.append(staging_dir)
        if len(self._written) > self._versions_kept:
            self._written.popleft().remove()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding version `before`."""
        version = self.version(before)
        return self._read(self.folder, VERSION, [version] if version >= 0 else []).drop(
            VERSION
        )

    def size(self) -> int:
        """Return the size of the current snapshot in bytes."""
        return (self.folder / f"{VERSION}={self.version()}").size()

    def read_published(self) -> DataFrame:
        """Read the current snapshot, raising `FileNotFoundError` if none has been published."""
        if self.version() < 0:
            raise FileNotFoundError(f"nothing has been published at {self.folder.path}")
        return self.read()


class StateTable(SnapshotTable):
    """Streaming state persisted between micro-batches. Version N is the state after batch N."""

    def before(self, batch_id: int) -> DataFrame:
        """Read the state as of the start of batch `batch_id`, even if that batch is being replayed."""
        if self.version(before=batch_id) != batch_id - 1:
            raise ForeignCheckpoint(
                f"{self.folder.path} lacks the state after batch {batch_id - 1}"
            )
        return self.read(before=batch_id)


class UpsertTable:
    """A merge-on-read table with one current row per non-null key. Each batch writes only the changed rows.

    Reads apply the change log to the latest snapshot. Every `check_every` batches, a new snapshot is written if
    the change log is at least as large as the current one. This keeps compaction cost proportional to the volume
    of changes, regardless of table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        check_every: int = 50,
        day_of: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._day_of = day_of
        self._keys = list(keys)
        self._check_every = check_every
        self._merged = SnapshotTable(spark, f"{path}/merged", schema, day_of)
        self._change_schema = StructType(
            [*schema.fields, StructField(DELETED, BooleanType())]
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or update one row per key. A row whose optional `is_deleted` flag is true deletes its key."""
        snapshot_version = self._merged.version(before=batch_id)
        change_log = self._changes_after(snapshot_version)
        change_log.append(
            rows if DELETED in rows.columns else rows.withColumn(DELETED, F.lit(False)),
            batch_id,
        )
        if (
            batch_id - snapshot_version
        ) % self._check_every == 0 and change_log.folder.size() >= self._merged.size():
            self._merged.replace(self.read(before=batch_id + 1), batch_id)

    def read(
        self, before: int | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current rows, or the rows as of the start of batch `before`.

        `where` is pushed down to the file scan. If it matches a row, it must match all later rows for that key.
        """
        snapshot_version = self._merged.version(before)
        changes_df = (
            self._changes_after(snapshot_version).read_with_batch().filter(where)
        )
        if before is not None:
            changes_df = changes_df.filter(F.col(BATCH) < before)
        # A key has at most one change per batch.
        is_current = F.col(BATCH) == F.max(BATCH).over(Window.partitionBy(*self._keys))
        upserted_df = changes_df.withColumn(
            "_keep", is_current & ~F.col(DELETED)
        ).filter("_keep")
        unchanged_df = (
            self._merged.read(before=snapshot_version + 1)
            .filter(where)
            .join(changes_df, self._keys, "left_anti")
        )
        return (
            upserted_df.select(*unchanged_df.columns)
            .union(unchanged_df)
            .select(*self._merged.schema.names)
        )

    def _changes_after(self, version: int) -> AppendTable:
        return AppendTable(
            self._spark,
            f"{self._path}/changes/from-{version + 1}",
            self._change_schema,
            self._day_of,
        )
