"""Append to externally populated feature and alert tables that have a serial `id` but no `seq`.

Without `seq`, a stored row cannot be traced to its source message. Instead, each commit's starting ID offset is
checkpointed before the write. A retried commit therefore assigns the same IDs and inserts only the missing rows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType, StructType

from lanewatch.operators.frames import filter_rejected, clear_accepted_payloads
from lanewatch.operators.messages import route_and_validate_messages
from lanewatch.plans.fanout import cached, run_concurrently
from lanewatch.plans.ordered import ordered_scan, running_count
from lanewatch.plans.scratch import materialize_and_observe, temporary_scratch
from lanewatch.schemas import TABLE_SCHEMAS
from lanewatch.sources.database import DatabaseTable, is_database
from lanewatch.sources.folders import Folder
from lanewatch.sources.topics import rejects_table
from lanewatch.streaming.commits import make_chunked_writer
from lanewatch.streaming.runner import COMMIT_INTERVAL, persist_stream

COMMIT_ROWS = 100


def _get_type_families(schema: StructType) -> dict[str, str]:
    return {
        field.name: (
            "integer"
            if isinstance(field.dataType, IntegralType)
            else field.dataType.typeName()
        )
        for field in schema
    }


class SerialTable:
    """An existing table at a `jdbc:` URL or in an unpartitioned Parquet directory. Assumes no other writers."""

    def __init__(self, spark: SparkSession, name: str, location: str, checkpoint: str):
        self._spark, self._location = spark, str(location)
        self._database = (
            DatabaseTable(spark, location, name, TABLE_SCHEMAS[name])
            if is_database(location)
            else None
        )
        self._commits = Folder(spark, f"{checkpoint}/ids/{name}")
        self._schema = self.read().schema
        expected_types = {
            "id" if column == "seq" else column: family
            for column, family in _get_type_families(TABLE_SCHEMAS[name]).items()
        }
        if mismatched_columns := sorted(
            {
                column
                for column, _ in expected_types.items()
                ^ _get_type_families(self._schema).items()
            }
        ):
            raise ValueError(
                f"these columns of {name} are missing, extra or of another type: {', '.join(mismatched_columns)}"
            )

    def read(self) -> DataFrame:
        return (
            self._database.as_stored()
            if self._database
            else self._spark.read.parquet(self._location)
        )

    @temporary_scratch()
    def append(self, df: DataFrame, commit_id: int) -> None:
        """Append `df` in `seq` order, assigning consecutive IDs after the current maximum. Fails on ID overflow."""
        (id_offset,) = (self._commits / f"commit={commit_id}").numbers("after") or [
            self._highest_id()
        ]
        (self._commits / f"commit={commit_id}/after={id_offset}").create()
        ranked_df = ordered_scan(
            df.withColumn("_log", F.lit(0)), ["_log"], ["seq"], _rank=running_count()
        )
        existing_ids = (
            self.read()
            .filter(F.col("id") > id_offset)
            .select("id", F.lit(True).alias("_is_stored"))
        )
        df_with_ids = ranked_df.withColumn("id", F.col("_rank") + id_offset).join(
            existing_ids, "id", "left"
        )
        df_with_ids, counts = materialize_and_observe(
            df_with_ids, rows=F.count("*"), stored=F.count("_is_stored")
        )
        missing_df = df_with_ids.filter("_is_stored IS NULL").select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._database:
            self._database.insert(missing_df)
        elif counts["stored"] < counts["rows"]:
            missing_df.write.mode("append").parquet(self._location)
        (
            self._commits / f"commit={commit_id + 1}/after={id_offset + counts['rows']}"
        ).create()

    def _highest_id(self) -> int:
        return self.read().agg(F.zeroifnull(F.max("id"))).first()[0]


def start_takeover(
    messages: DataFrame,
    feature_table: str,
    alert_table: str,
    rejects_path: str,
    checkpoint: str,
    every: timedelta | None = COMMIT_INTERVAL,
    commit_rows: int | None = COMMIT_ROWS,
) -> StreamingQuery:
    """Append feature and alert JSON to two `SerialTable`s at interval `every`, at most `commit_rows` per commit."""
    spark = messages.sparkSession
    tables = {
        "feature": SerialTable(spark, "shipment_features", feature_table, checkpoint),
        "alert": SerialTable(spark, "shipment_alerts", alert_table, checkpoint),
    }
    reject_table = rejects_table(spark, rejects_path)

    def write_commit(batch: DataFrame, commit_id: int) -> None:
        with cached(batch) as routed_df:
            writes = [
                partial(
                    table.append,
                    routed_df.filter(F.col("outcome") == outcome).select(
                        "seq", f"{outcome}.*"
                    ),
                    commit_id,
                )
                for outcome, table in tables.items()
            ]
            run_concurrently(
                spark,
                [
                    *writes,
                    partial(reject_table.append, filter_rejected(routed_df), commit_id),
                ],
            )

    writer = make_chunked_writer(write_commit, checkpoint, commit_rows)
    return persist_stream(
        clear_accepted_payloads(route_and_validate_messages(messages)),
        writer,
        checkpoint,
        every,
    )
