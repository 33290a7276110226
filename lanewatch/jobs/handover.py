"""Backfill checkpoint, stored alongside the features table so that the stream processor can resume from it."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lanewatch.operators.delays import COUNTERS_SCHEMA, KEY
from lanewatch.schemas import make_schema
from lanewatch.sources.folders import Folder
from lanewatch.sources.stored import HANDOVER
from lanewatch.sources.tables import SnapshotTable
from lanewatch.sources.topics import log_shard


class BackfillCheckpoint:
    """The per-key counters and per-shard log offsets at the end of the last backfill."""

    def __init__(self, spark: SparkSession, feature_table: str):
        self._folder = Folder(spark, feature_table) / HANDOVER
        self._counters = SnapshotTable(
            spark, f"{self._folder.path}/counters", COUNTERS_SCHEMA
        )
        self._places = SnapshotTable(
            spark,
            f"{self._folder.path}/places",
            make_schema(lane=LongType(), last_seq=LongType()),
        )

    def complete(
        self,
        table_commits: Iterable[Callable[[], None]],
        counters: DataFrame,
        messages: DataFrame,
    ) -> None:
        """Run the table commits and write the checkpoint. The stream cannot resume until every step has succeeded."""
        attempt = max(self._folder.numbers("attempt"), default=-1) + 1
        (self._folder / f"attempt={attempt}").create()
        for commit in table_commits:
            commit()
        self._counters.replace(counters, attempt)
        self._places.replace(
            messages.groupBy(_log_lane_column()).agg(F.max("seq").alias("last_seq")),
            attempt,
        )

    def resume(
        self, messages: DataFrame, counters: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the `messages` not yet backfilled, and each key's latest counters from the stream or the backfill."""
        if not (attempts := self._folder.numbers("attempt")):
            return messages, counters
        if attempts[-1] != self._places.version():
            raise RuntimeError(
                f"a backfill was cut short at {self._folder.path}; run it again before the stream"
            )
        # Safe to broadcast: the offsets table has one row per log shard (`lane`), and the shard count is fixed.
        with_last_seq = messages.withColumn("lane", _log_lane_column()).join(
            F.broadcast(self._places.read()), "lane", "left"
        )
        new_messages = with_last_seq.filter(
            F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq"))
        )
        latest_aggs = (
            F.max_by(name, F.struct("last_seq", "is_handed")).alias(name)
            for name in COUNTERS_SCHEMA.names[1:]
        )
        backfill_counters = self._counters.read().withColumn("is_handed", F.lit(True))
        all_counters = counters.unionByName(backfill_counters, allowMissingColumns=True)
        return new_messages.select(*messages.columns), all_counters.groupBy(KEY).agg(
            *latest_aggs
        )


def _log_lane_column() -> Column:
    return log_shard(F.col("seq")).alias("lane")
