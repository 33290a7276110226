"""Read and write time-series tables in a relational database using Spark's JDBC source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewatch.plans.scratch import materialize, temporary_scratch

# Config key for the number of rows per JDBC round trip.
JDBC_BATCH_ROWS_SETTING = "spark.lanewatch.jdbcBatchRows"


def is_database(location: str) -> bool:
    return str(location).startswith("jdbc:")


class DatabaseTable:
    """A JDBC table keyed by `seq`. The database's JDBC driver must be on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        max_connections: int = 16,
    ):
        self.spark = spark
        self.schema = schema
        self._url, self._name = url, name
        self._connections = max_connections
        self._batch_size = int(spark.conf.get(JDBC_BATCH_ROWS_SETTING, "1000"))

    def as_stored(self) -> DataFrame:
        """Read the table over a single connection, keeping the database's column names and types."""
        return self._scan(dbtable=self._name)

    def read(self) -> DataFrame:
        """Read the full table over parallel connections, range-partitioned by `seq`.

        Externally populated tables may have a serial `id` instead, which is then used as `seq`.
        """
        partition_col = "seq" if "seq" in self.as_stored().columns else "id"
        bounds_query = f'SELECT MIN("{partition_col}") AS first_seq, MAX("{partition_col}") AS last_seq FROM {self._name}'
        min_seq, max_seq = self._scan(query=bounds_query).first()
        partition_options = {
            "partitionColumn": partition_col,
            "lowerBound": min_seq or 0,
            "upperBound": max_seq or 0,
        }
        stored_df = self._scan(
            dbtable=self._name, numPartitions=self._connections, **partition_options
        )
        return self._conformed(stored_df.withColumnRenamed(partition_col, "seq"))

    @temporary_scratch()
    def append(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows whose `seq` is not yet stored, so that a retry completes a partially written batch.

        Each task inserts in one transaction. Duplicates only occur if a task is lost after committing but before
        reporting success; a unique index on `seq` turns that into a failure, and the batch is retried.
        """
        df = self._conformed(df)
        self.insert(df.limit(0), mode="ignore")
        if "seq" not in self.as_stored().columns:
            raise ValueError(
                f"{self._name} has no column seq; add one, or use the command append-to-existing"
            )
        min_seq, max_seq = df.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is not None:
            existing_keys_df = (
                self.as_stored()
                .select("seq")
                .filter(F.col("seq").between(min_seq, max_seq))
            )
            self.insert(df.join(materialize(existing_keys_df), "seq", "left_anti"))

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))

    def _scan(self, **options) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(url=self._url, fetchsize=self._batch_size, **options)
            .load()
        )

    def insert(self, df: DataFrame, mode: str = "append") -> None:
        """Append `df`, creating the table first if it does not exist."""
        options = {
            "dbtable": self._name,
            "batchsize": self._batch_size,
            "numPartitions": self._connections,
        }
        df.write.format("jdbc").options(url=self._url, **options).mode(mode).save()
