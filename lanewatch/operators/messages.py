"""Serialize features and alerts as JSON messages, and deserialize them with per-message error handling."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from lanewatch.functions import strict_json
from lanewatch.functions.times import format_iso_timestamp
from lanewatch.plans.columns import with_column_evaluated_once
from lanewatch.schemas import (
    ALERT_MESSAGE_SCHEMA,
    ALERT_TOPIC,
    FEATURE_SCHEMA,
    FEATURE_TOPIC,
)

_TOKENS_COLUMN = "_tokens"


def to_json_messages(df: DataFrame, topic: str, fields: Sequence[str]) -> DataFrame:
    """Serialize each row's `fields` as a UTF-8 JSON object, keeping nulls and writing timestamps as ISO 8601.

    `seq` stays outside the payload. `broker_ts` is preserved if present and defaults to the current timestamp.
    """
    dtypes = dict(df.dtypes)
    values = [
        (
            format_iso_timestamp(name).alias(name)
            if dtypes[name] == "timestamp"
            else F.col(name)
        )
        for name in fields
    ]
    return df.select(
        "seq",
        F.lit(topic).alias("topic"),
        F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("payload"),
        (F.col("broker_ts") if "broker_ts" in dtypes else F.current_timestamp()).alias(
            "broker_ts"
        ),
    )


def read_published(messages: DataFrame, schema: StructType) -> DataFrame:
    """Add the payload fields of messages written by `to_json_messages`. Unlike `parse_json`, this skips validation."""
    parsed = messages.withColumn(
        "_record", F.from_json(F.col("payload").cast("string"), schema)
    )
    return parsed.select(*messages.columns, "_record.*")


def route_by_topic(
    messages: DataFrame,
    feature_topic: str = FEATURE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
) -> tuple[DataFrame, DataFrame]:
    """Split a multi-topic log into feature messages and alert messages, dropping other topics."""
    return messages.filter(F.col("topic") == feature_topic), messages.filter(
        F.col("topic") == alert_topic
    )


def _with_tokens(
    messages: DataFrame, condition: Column, *schemas: StructType
) -> DataFrame:
    """Parse the payload of each row matching `condition` once, extracting tokens for the fields of all `schemas`."""
    field_names = [name for schema in schemas for name in schema.names]
    return with_column_evaluated_once(
        messages,
        _TOKENS_COLUMN,
        F.when(condition, strict_json.parse_object(F.col("payload"), field_names)),
    )


def _matches_schema(
    schema: StructType, lenient_numbers: Collection[str] = ()
) -> Column:
    strict_fields = (f for f in schema if f.name not in lenient_numbers)
    return reduce(
        and_,
        (
            strict_json.matches_json_type(
                strict_json.get_token(F.col(_TOKENS_COLUMN), f.name), f.dataType
            )
            for f in strict_fields
        ),
    )


def _tokens_to_struct(
    schema: StructType, lenient_numbers: Collection[str] = ()
) -> Column:
    def parse_field(field: StructField) -> Column:
        parser = (
            strict_json.lenient_number
            if field.name in lenient_numbers
            else strict_json.typed
        )
        return parser(
            strict_json.get_token(F.col(_TOKENS_COLUMN), field.name), field.dataType
        ).alias(field.name)

    return F.struct(*map(parse_field, schema))


def _parse_error(matches_schema: Column) -> Column:
    return (
        F.when(F.col(_TOKENS_COLUMN).isNotNull(), F.when(~matches_schema, "wrong_type"))
        .when(strict_json.is_single_json_value(F.col("payload")), "not_object")
        .otherwise("bad_json")
    )


def parse_json(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse payloads, adding the fields of `schema` and an `error`: `bad_json`, `not_object`, `wrong_type` or null.

    Missing fields and unparseable timestamps become null and unknown fields are ignored, so `{}` is valid.
    """
    validated = with_column_evaluated_once(
        _with_tokens(messages, F.lit(True), schema),
        "error",
        _parse_error(_matches_schema(schema)),
    )
    parsed = validated.withColumn(
        "_record", F.when(F.col("error").isNull(), _tokens_to_struct(schema))
    )
    return parsed.select(*messages.columns, "_record.*", "error")


def route_and_validate_messages(
    messages: DataFrame,
    feature_topic: str = FEATURE_TOPIC,
    alert_topic: str = ALERT_TOPIC,
    feature_schema: StructType = FEATURE_SCHEMA,
    alert_schema: StructType = ALERT_MESSAGE_SCHEMA,
    lenient_numbers: Collection[str] = (),
) -> DataFrame:
    """Route and validate a multi-topic log in one pass.

    Adds the `feature` and `alert` structs, one of which is set for a valid message; `error` as in
    `parse_json`; and `outcome`, which is the error code, `feature`, `alert` or `other_topic`.
    Fields in `lenient_numbers` also accept strings; unparseable values become null instead of causing an error.
    """
    is_feature = F.col("topic") == feature_topic
    is_alert = F.col("topic") == alert_topic
    matches_schema = F.when(
        is_feature, _matches_schema(feature_schema, lenient_numbers)
    ).otherwise(_matches_schema(alert_schema, lenient_numbers))
    parsed = _with_tokens(messages, is_feature | is_alert, feature_schema, alert_schema)
    validated = with_column_evaluated_once(
        parsed, "error", F.when(is_feature | is_alert, _parse_error(matches_schema))
    )
    is_valid = F.col("error").isNull()
    message_type = (
        F.when(is_feature, "feature").when(is_alert, "alert").otherwise("other_topic")
    )
    return validated.select(
        *messages.columns,
        F.when(
            is_feature & is_valid, _tokens_to_struct(feature_schema, lenient_numbers)
        ).alias("feature"),
        F.when(
            is_alert & is_valid, _tokens_to_struct(alert_schema, lenient_numbers)
        ).alias("alert"),
        "error",
        F.coalesce("error", message_type).alias("outcome"),
    )
