"""Spark session builders and tuning settings for the jobs. The settings do not affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lanewatch.sources.folders import Folder

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Tasks hold sketches for thousands of groups; by default Spark falls back to sort-based aggregation at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Recording a Python call site for every column expression dominates the runtime of short micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}

# State that grows with the number of shipments or messages must be stored off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On local disk without Hadoop's native library, the default manager spawns subprocesses for every rename.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_stream_settings(spark: SparkSession, checkpoint_path: str) -> dict[str, str]:
    """Return the streaming defaults to use unless the session, which may be externally created, overrides them."""
    if not is_local(spark):
        return _STATE_SETTINGS
    # Adaptive execution never coalesces state partitions, and Spark's default of 200 overloads a single machine.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return (
        _STATE_SETTINGS
        | shuffle_settings
        | (
            _LOCAL_DISK_SETTINGS
            if Folder(spark, checkpoint_path).is_on_local_disk()
            else {}
        )
    )


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply any `settings` not already set on the session, and unset them on exit."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def create_cluster_session(app_name: str = "lanewatch") -> SparkSession:
    """Get or create a session whose master, resources and `spark.checkpoint.dir` come from `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def create_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session for development, with one shuffle partition per core."""
    config = {
        **SETTINGS,
        **LOCAL_SETTINGS,
        "spark.sql.shuffle.partitions": str(cores),
        **(settings or {}),
    }
    return (
        SparkSession.builder.appName("lanewatch")
        .master(f"local[{cores}]")
        .config(map=config)
        .getOrCreate()
    )
