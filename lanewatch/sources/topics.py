"""Read and write message logs on a Kafka cluster (`kafka://host:port`) or in a Parquet folder.

Both use the message schema `seq, topic, payload, broker_ts`. Kafka requires Spark's `spark-sql-kafka` package.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewatch.schemas import MESSAGE_SCHEMA, REJECTED_MESSAGE_SCHEMA
from lanewatch.sources.tables import AppendTable

KAFKA_SCHEME = "kafka://"

# A Kafka message's seq packs its offset into the high bits, followed by topic and partition fields of these widths.
_TOPIC_BITS = 4
_PARTITION_BITS = 14
# Messages published by a job propagate their source message's seq in this header.
_SEQ_HEADER = "seq"


def is_kafka(location: str) -> bool:
    return str(location).startswith(KAFKA_SCHEME)


def kafka_options(
    location: str, topics: Sequence[str], starting_offsets: str = "earliest"
) -> dict[str, str]:
    """Build the Spark Kafka source options for subscribing to `topics`."""
    if not 0 < len(topics) <= 2**_TOPIC_BITS:
        raise ValueError(f"subscribe to between 1 and {2**_TOPIC_BITS} topics")
    return {
        "kafka.bootstrap.servers": location.removeprefix(KAFKA_SCHEME),
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
    }


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Convert Kafka source records to the message schema.

    Unless set by a header, `seq` is unique across topics and increases within each partition. Kafka does not order
    across partitions, so a stream and a replay agree on a key's running counts provided it stays in one partition.
    """
    topic_index = F.array_position(F.lit(sorted(topics)), F.col("topic")) - 1
    offset_seq = (
        F.col("offset") * 2**_TOPIC_BITS + topic_index
    ) * 2**_PARTITION_BITS + F.col("partition")
    header_seq = F.get(
        F.filter("headers", lambda header: header["key"] == _SEQ_HEADER), 0
    )["value"]
    seq = F.coalesce(header_seq.cast("string").try_cast("long"), offset_seq)
    return records.select(
        seq.alias("seq"),
        "topic",
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
    )


def log_shard(seq: Column) -> Column:
    """Map `seq` to one of a fixed set of shards in which it increases: a Kafka partition, or any subset of a folder."""
    return F.pmod(seq, F.lit(2 ** (_TOPIC_BITS + _PARTITION_BITS)))


def deduplicate_messages(
    messages: DataFrame, state_ttl: timedelta = timedelta(days=1)
) -> DataFrame:
    """Drop duplicate messages caused by a producer replaying a batch after a crash.

    Streams keep deduplication state for `state_ttl`. The watermark uses processing time, so no message is ever late.
    """
    hashed_df = messages.withColumn("_content", F.xxhash64("payload"))
    dedup_keys = ["topic", "seq", "_content"]
    if not messages.isStreaming:
        return hashed_df.dropDuplicates(dedup_keys).select(*messages.columns)
    timestamped_df = hashed_df.withColumn("_read_at", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark(
        "_read_at", f"{state_ttl.total_seconds():.0f} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(dedup_keys).select(
        *messages.columns
    )


def stream_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from `path`, starting with the existing files.

    Each micro-batch reads all new files, so an atomically published folder is never split across batches.
    """
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True)
        .parquet(str(path))
    )


def _get_min_partitions_option(spark: SparkSession) -> dict[str, int]:
    """Return the Kafka option that splits partitions into offset ranges, so even one partition uses all cores."""
    return {"minPartitions": spark.sparkContext.defaultParallelism}


def resolve_topics(source: str, topic: str | None, default_topic: str) -> list[str]:
    """Return the topics to read: `topic` if given, else `default_topic` for Kafka or `[]` (all) for a folder."""
    return [topic or default_topic] if topic or is_kafka(source) else []


def _filter_topics(messages: DataFrame, topics: Sequence[str]) -> DataFrame:
    return messages.filter(F.col("topic").isin(*topics)) if topics else messages


def read_topics(
    spark: SparkSession, source: str, topics: Sequence[str] = ()
) -> DataFrame:
    """Batch-read all available messages for `topics` from `source`. For a folder, empty `topics` reads all topics."""
    if is_kafka(source):
        reader = spark.read.format("kafka").options(
            **kafka_options(source, topics), **_get_min_partitions_option(spark)
        )
        return from_kafka_records(reader.load(), topics)
    return _filter_topics(
        spark.read.schema(MESSAGE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(str(source)),
        topics,
    )


def stream_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = (),
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Read `topics` as a single message stream. For a folder, empty `topics` reads all topics.

    On Kafka, `max_offsets_per_trigger` caps the micro-batch size and `starting_offsets` sets where a new query begins.
    A folder source always reads all new messages in one batch; `streaming.commits` can chunk it afterwards.
    """
    if not is_kafka(source):
        return _filter_topics(stream_folder(spark, source, MESSAGE_SCHEMA), topics)
    rate_limit = (
        {}
        if max_offsets_per_trigger is None
        else {"maxOffsetsPerTrigger": max_offsets_per_trigger}
    )
    reader = spark.readStream.format("kafka").options(
        **kafka_options(source, topics, starting_offsets),
        **_get_min_partitions_option(spark),
        **rate_limit,
    )
    return from_kafka_records(reader.load(), topics)


def stream_deduplicated_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str],
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topics published by another job, deduplicating Kafka input so each message appears exactly once."""
    messages = stream_topics(spark, source, topics, max_offsets_per_trigger)
    return deduplicate_messages(messages) if is_kafka(source) else messages


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records, with `seq` in a header so that consumers can deduplicate.

    Records are keyed by the JSON payload's `route_hub_key`, which keeps each route and hub in order on one partition.
    """
    key = F.get_json_object(F.col("payload").cast("string"), "$.route_hub_key")
    header = F.struct(
        F.lit(_SEQ_HEADER).alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        "topic",
        key.alias("key"),
        F.col("payload").alias("value"),
        F.array(header).alias("headers"),
    )


class KafkaSink:
    """A Kafka streaming sink with at-least-once delivery. Each message is routed by its `topic` column."""

    def __init__(self, location: str):
        self._servers = location.removeprefix(KAFKA_SCHEME)

    def append(self, messages: DataFrame, batch_id: int) -> None:
        to_kafka_records(messages).write.format("kafka").option(
            "kafka.bootstrap.servers", self._servers
        ).save()


def message_target(spark: SparkSession, location: str) -> KafkaSink | AppendTable:
    """Return the message sink for `location`. A folder sink is exactly-once and can be another job's source."""
    return (
        KafkaSink(location)
        if is_kafka(location)
        else AppendTable(spark, location, MESSAGE_SCHEMA)
    )


def rejects_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the dead-letter table, which stores each rejected message in full with its rejection reason."""
    return AppendTable(spark, path, REJECTED_MESSAGE_SCHEMA)
