"""Settings for jobs that pass a corpus through several materialized steps."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from lanewatch.session import unless_set

_LOW_DISK_CONF = {
    # A step's shuffle files are not read again once it is written. By default they remain until garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ROWS_PER_FILE = 1_000_000


def low_disk_usage(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits a job's disk usage to that of its largest step, not the sum of all steps."""
    return unless_set(spark, _LOW_DISK_CONF)


def in_few_files(rows: DataFrame, about: int) -> DataFrame:
    """Repartition narrow rows for writing, where `about` is the estimated row count.

    This avoids writing one tiny file per task after a shuffle with many partitions.
    """
    return rows.repartition(about // _ROWS_PER_FILE + 2)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
