"""Decode framed Avro messages into typed shipment events and GPS points.

A frame consists of a zero magic byte, a four-byte big-endian schema ID and an Avro record. Each topic
has a fixed schema, so the schema ID is reported but not used for decoding. Malformed messages never
fail a job: their rows are retained with the reason in `error`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewatch.functions.avro import decode_record
from lanewatch.plans.columns import with_column_evaluated_once
from lanewatch.schemas import (
    GPS_POINT_SCHEMA,
    MESSAGE_SCHEMA,
    RAW_TOPIC,
    REJECTED_MESSAGE_SCHEMA,
    SHIPMENT_EVENT_SCHEMA,
    STATUSES,
)

_HEADER_BYTES = 5
_MAGIC_BYTE = b"\x00"


def split_frames(messages: DataFrame) -> DataFrame:
    """Add `error` (`too_short`, `bad_magic` or null) and, for valid frames, `schema_id` and `body`."""
    payload = F.col("payload")
    error = F.when(
        payload.isNull() | (F.length(payload) <= _HEADER_BYTES), "too_short"
    ).when(F.substring(payload, 1, 1) != F.lit(_MAGIC_BYTE), "bad_magic")
    schema_id = F.conv(F.hex(F.substring(payload, 2, _HEADER_BYTES - 1)), 16, 10).cast(
        "long"
    )
    body = F.substr(payload, F.lit(_HEADER_BYTES + 1))
    return messages.withColumns(
        {
            "schema_id": F.when(error.isNull(), schema_id),
            "body": F.when(error.isNull(), body),
            "error": error,
        }
    )


def _decode(
    messages: DataFrame, schema: StructType, **enums: Sequence[str]
) -> DataFrame:
    decoded = with_column_evaluated_once(
        split_frames(messages), "_record", decode_record(F.col("body"), schema, enums)
    )
    error = F.when(F.col("_record").isNull(), F.coalesce("error", F.lit("bad_body")))
    return decoded.select(*messages.columns, "_record.*", error.alias("error"))


def decode_shipments(messages: DataFrame) -> DataFrame:
    """Add the seven decoded shipment fields, unmodified, and `error` (a framing error, `bad_body` or null)."""
    return _decode(messages, SHIPMENT_EVENT_SCHEMA, status=STATUSES)


def decode_gps(messages: DataFrame) -> DataFrame:
    """Add the seven decoded GPS fields, unmodified, and `error` (a framing error, `bad_body` or null)."""
    return _decode(messages, GPS_POINT_SCHEMA)


def filter_accepted(decoded: DataFrame) -> DataFrame:
    """Return successfully decoded rows, dropping the `error` column."""
    return decoded.filter(F.col("error").isNull()).drop("error")


def filter_rejected(decoded: DataFrame) -> DataFrame:
    """Return messages that failed to decode, with their full payloads for inspection and replay."""
    return decoded.filter(F.col("error").isNotNull()).select(
        *REJECTED_MESSAGE_SCHEMA.names
    )


def clear_accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Set `payload` to null on accepted rows before caching or writing, since only rejected rows need it."""
    return decoded.withColumn(
        "payload", F.when(F.col("error").isNotNull(), F.col("payload"))
    )


def decode_shipment_events(messages: DataFrame) -> DataFrame:
    """Decode shipment messages, dropping malformed ones."""
    return filter_accepted(decode_shipments(messages))


def decode_gps_points(messages: DataFrame) -> DataFrame:
    """Decode GPS messages, dropping malformed ones. Invalid coordinates pass through unchanged."""
    return filter_accepted(decode_gps(messages))


def forward_raw_messages(messages: DataFrame, topic: str = RAW_TOPIC) -> DataFrame:
    """Route every message to `topic` with its payload unchanged, including malformed messages."""
    return messages.withColumn("topic", F.lit(topic)).select(*MESSAGE_SCHEMA.names)
