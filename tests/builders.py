"""Build small test tables and wire-format messages. All IDs, names and corrupt payloads are synthetic."""

import struct
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lanewatch.schemas import SHIPMENT_TOPIC, STATUSES, TABLE_SCHEMAS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
NOW = datetime(2025, 3, 15, tzinfo=UTC)
HEADER = b"\x00\x00\x00\x00\x01"


def at(**offset: float) -> datetime:
    """Return `NOW` offset by the given `timedelta` keyword arguments."""
    return NOW + timedelta(**offset)


def to_epoch_millis(timestamp: datetime | int) -> int:
    return (
        timestamp
        if isinstance(timestamp, int)
        else (timestamp - EPOCH) // timedelta(milliseconds=1)
    )


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table_name`. Omitted columns are null, but `seq` counts from 1."""
    rows_with_seq = [{"seq": seq, **row} for seq, row in enumerate(rows, start=1)]
    return pa.Table.from_pylist(
        rows_with_seq, to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to `folder` as Parquet and return its path. Tables that are not given are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def scan(
    shipment: str,
    hub: str,
    status: str,
    when: datetime,
    route: str = "R",
    eta: int = 600,
) -> dict:
    """Build a features table row with consistent derived columns."""
    return {
        "shipment_id": shipment,
        "route_id": route,
        "hub_id": hub,
        "status": status,
        "event_ts": when,
        "eta_baseline_minutes": eta,
        "is_delayed": status == "DELAYED",
        "route_hub_key": f"{route}:{hub}",
    }


def avro_long(value: int) -> bytes:
    zigzag = value * 2 if value >= 0 else -value * 2 - 1
    encoded = bytearray()
    while zigzag > 0x7F:
        encoded.append(zigzag & 0x7F | 0x80)
        zigzag >>= 7
    return bytes([*encoded, zigzag])


def avro_string(text: str | bytes) -> bytes:
    data = text.encode() if isinstance(text, str) else text
    return avro_long(len(data)) + data


def shipment_frame(
    shipment="s",
    route="R",
    hub="H",
    status="AT_HUB",
    when=NOW,
    eta=600,
    source="scanner",
) -> bytes:
    status_index = STATUSES.index(status) if isinstance(status, str) else status
    encoded_ids = b"".join(map(avro_string, (shipment, route, hub)))
    return (
        HEADER
        + encoded_ids
        + b"".join(map(avro_long, (status_index, to_epoch_millis(when), eta)))
        + avro_string(source)
    )


def gps_frame(
    device="d", shipment="s", lat=50.0, lon=8.0, speed=60.0, heading=90.0, when=NOW
) -> bytes:
    packed_floats = struct.pack("<ddff", lat, lon, speed, heading)
    return (
        HEADER
        + avro_string(device)
        + avro_string(shipment)
        + packed_floats
        + avro_long(to_epoch_millis(when))
    )


def message(
    payload: bytes | None, topic: str = SHIPMENT_TOPIC, arrived: datetime = NOW
) -> dict:
    return {"topic": topic, "payload": payload, "broker_ts": arrived}
