"""Compact the features table: deduplicate it and rewrite it as large files partitioned by event day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from lanewatch.operators.quality import deduplicate_features
from lanewatch.schemas import FEATURE_SCHEMA, with_seq
from lanewatch.sources.tables import SnapshotTable


def compacted_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the snapshot table written by `compact_features`."""
    return SnapshotTable(
        spark,
        path,
        with_seq(FEATURE_SCHEMA).add("copies", LongType()),
        day_of="event_ts",
    )


def compact_features(features: DataFrame, target: str) -> None:
    """Overwrite `target` with the deduplicated features, keeping the first occurrence of each event."""
    compacted_table(features.sparkSession, target).replace(
        deduplicate_features(features)
    )
