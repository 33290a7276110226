"""Record schemas and wire-format constants. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Topic names.
SHIPMENT_TOPIC = "ingest.shipment_events.v1"
GPS_TOPIC = "ingest.gps_points.v1"
RAW_TOPIC = "proc.shipment_features.v1"
FEATURE_TOPIC = "proc.shipment_features_json.v1"
ALERT_TOPIC = "proc.shipment_alerts.v1"

# Shipment statuses, in the order of their Avro enum index.
STATUSES = (
    "CREATED",
    "IN_TRANSIT",
    "AT_HUB",
    "OUT_FOR_DELIVERY",
    "DELIVERED",
    "DELAYED",
    "CANCELLED",
)


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_seq(schema: StructType) -> StructType:
    """Prepend the `seq` field, which records the arrival order of every stored row, to `schema`."""
    return StructType([StructField("seq", LongType()), *schema.fields])


MESSAGE_SCHEMA = make_schema(
    seq=LongType(), topic=StringType(), payload=BinaryType(), broker_ts=TimestampType()
)

REJECTED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA.fields, StructField("error", StringType())]
)

SHIPMENT_EVENT_SCHEMA = make_schema(
    shipment_id=StringType(),
    route_id=StringType(),
    hub_id=StringType(),
    status=StringType(),
    event_ts=TimestampType(),
    eta_baseline_minutes=IntegerType(),
    source_system=StringType(),
)

GPS_POINT_SCHEMA = make_schema(
    device_id=StringType(),
    shipment_id=StringType(),
    lat=DoubleType(),
    lon=DoubleType(),
    speed_kmh=FloatType(),
    heading_deg=FloatType(),
    event_ts=TimestampType(),
)

FEATURE_SCHEMA = make_schema(
    shipment_id=StringType(),
    route_id=StringType(),
    hub_id=StringType(),
    status=StringType(),
    event_ts=TimestampType(),
    eta_baseline_minutes=IntegerType(),
    is_delayed=BooleanType(),
    route_hub_key=StringType(),
)


def _alert(counter_type: DataType) -> StructType:
    return make_schema(
        route_id=StringType(),
        hub_id=StringType(),
        route_hub_key=StringType(),
        alert_type=StringType(),
        delay_rate=DoubleType(),
        total_events=counter_type,
        delayed_events=counter_type,
        last_shipment_id=StringType(),
        last_status=StringType(),
        last_event_ts=TimestampType(),
    )


# Counters are computed and stored as 64-bit integers; 32-bit Parquet columns are widened on read.
ALERT_SCHEMA = _alert(LongType())

# Incoming alert messages are limited to 32-bit counters.
ALERT_MESSAGE_SCHEMA = _alert(IntegerType())

METRIC_SAMPLE_SCHEMA = make_schema(
    sample_ts=TimestampType(),
    metric=StringType(),
    instance_name=StringType(),
    consumer_group=StringType(),
    topic=StringType(),
    partition_no=StringType(),
    sample_value=DoubleType(),
)

ROUTE_SCHEMA = make_schema(
    route_id=StringType(), hubs=ArrayType(StringType()), total_eta_minutes=IntegerType()
)

TABLE_SCHEMAS = {
    "shipment_messages": MESSAGE_SCHEMA,
    "gps_messages": MESSAGE_SCHEMA,
    "processed_messages": MESSAGE_SCHEMA,
    "shipment_features": with_seq(FEATURE_SCHEMA),
    "shipment_alerts": with_seq(ALERT_SCHEMA),
    "gps_points": with_seq(GPS_POINT_SCHEMA),
    "metric_samples": METRIC_SAMPLE_SCHEMA,
    "route_catalog": ROUTE_SCHEMA,
}
