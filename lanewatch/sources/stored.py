"""Read and write the platform's named tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewatch.schemas import TABLE_SCHEMAS
from lanewatch.sources.database import DatabaseTable, is_database
from lanewatch.sources.folders import Folder
from lanewatch.sources.tables import BATCH, DAY_COLUMN, VERSION, AppendTable
from lanewatch.sources.topics import stream_folder

# The timestamp column from which each time-series table derives its date partition.
EVENT_TIME_COLUMNS = {
    "shipment_features": "event_ts",
    "shipment_alerts": "last_event_ts",
    "gps_points": "event_ts",
}

# The table subfolder where a backfill saves the state that the stream needs to resume.
HANDOVER = "_handover"


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the table `name` with its declared schema from a `jdbc:` URL or a Parquet file or folder.

    Supports both append tables (shared by streams, backfills and compactions) and snapshots replaced by a batch job.
    """
    if is_database(location):
        return DatabaseTable(spark, location, name, TABLE_SCHEMAS[name]).read()
    if (
        table := AppendTable(
            spark, location, TABLE_SCHEMAS[name], EVENT_TIME_COLUMNS.get(name)
        )
    ).has_history():
        return table.read()
    versions = Folder(spark, location).numbers(VERSION)
    path = f"{location}/{VERSION}={versions[-1]}" if versions else str(location)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path).drop(BATCH)


def open_append_table(spark: SparkSession, name: str, folder: str) -> AppendTable:
    """Open the table `name` in `folder` for streaming appends, backfills and compactions."""
    if is_database(folder) or Folder(spark, folder).numbers(VERSION):
        raise ValueError(
            f"{folder} is a database or is replaced by a batch job, so it cannot hold a live table"
        )
    return AppendTable(spark, folder, TABLE_SCHEMAS[name], EVENT_TIME_COLUMNS.get(name))


def stream_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Stream the batches appended to the table `name`. Compaction does not affect the stream."""
    if (open_append_table(spark, name, folder).folder / HANDOVER).exists():
        raise ValueError(
            f"{folder} has been backfilled, so its batches are no longer all of its rows"
        )
    return stream_folder(spark, folder, TABLE_SCHEMAS[name])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table `name` from a folder that stores each table as `NAME.parquet`, or from a `jdbc:` URL."""
    return read_table(
        spark, name, data_dir if is_database(data_dir) else f"{data_dir}/{name}.parquet"
    )


def append_target(
    spark: SparkSession, name: str, location: str
) -> AppendTable | DatabaseTable:
    """Return the streaming sink for the table `name` at a `jdbc:` URL or folder. The table is created on first use.

    Replayed batches are skipped, but identical rows are not deduplicated.
    """
    if is_database(location):
        return DatabaseTable(spark, location, name, TABLE_SCHEMAS[name])
    return open_append_table(spark, name, location)


def filter_time_range(
    df: DataFrame,
    ts_col: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Filter to `start <= ts_col < end`, pruning partitions if the table is partitioned by date.

    Spark cannot derive the partition filter from the timestamp filter, so it is added explicitly.
    """
    is_partitioned = DAY_COLUMN in df.columns
    if start is not None:
        df = df.filter(F.col(ts_col) >= start)
        df = (
            df.filter(F.col(DAY_COLUMN) >= start.astimezone(UTC).date())
            if is_partitioned
            else df
        )
    if end is not None:
        df = df.filter(F.col(ts_col) < end)
        df = (
            df.filter(F.col(DAY_COLUMN) <= end.astimezone(UTC).date())
            if is_partitioned
            else df
        )
    return df
