"""Tests for message framing and Avro decoding. The corrupt payloads are synthetic."""

from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lanewatch.functions.avro import decode_record
from lanewatch.operators import frames
from lanewatch.schemas import GPS_POINT_SCHEMA, SHIPMENT_EVENT_SCHEMA, make_schema
from tests import by_hand
from tests.builders import (
    HEADER,
    avro_long,
    gps_frame,
    message,
    shipment_frame,
    make_df,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_records, values
from tests.conftest import settings

NEW_YEAR = datetime(2024, 1, 1, 0, 0, 0, 123_000, UTC)


def create_shipment_messages_df(spark, payloads):
    return make_df(spark, "shipment_messages", map(message, payloads))


def test_decodes_records_built_from_avro_spec(spark):
    shipment_payload = bytes.fromhex(
        "00 00000001 047331 045230 06483030 0a f6d18fa59863 802d 06746d73"
    )
    assert values(
        frames.decode_shipment_events(
            create_shipment_messages_df(spark, [shipment_payload])
        ),
        *SHIPMENT_EVENT_SCHEMA.names,
    ) == [("s1", "R0", "H00", "DELAYED", NEW_YEAR, 2880, "tms")]
    gps_payload = bytes.fromhex(
        "00 00000002 046431 047331 0000000000c04540 0000000000d053c0 0000a042 0000b442 f6d18fa59863"
    )
    assert values(
        frames.decode_gps_points(create_shipment_messages_df(spark, [gps_payload])),
        *GPS_POINT_SCHEMA.names,
    ) == [("d1", "s1", 43.5, -79.25, 80.0, 90.0, NEW_YEAR)]


def test_corrupt_frames_get_error_codes_without_affecting_other_rows(spark):
    valid_frame = shipment_frame()
    cases = [
        (valid_frame, None),
        (b"\x00\xff\xff\xff\xff" + valid_frame[5:] + b"trailing", None),
        (shipment_frame("", "", "", source=""), None),
        (shipment_frame(when=-62_135_596_800_000, eta=-(2**31)), None),
        (shipment_frame(when=253_402_300_799_999, eta=2**31 - 1), None),
        (None, "too_short"),
        (b"", "too_short"),
        (HEADER, "too_short"),
        (b"\x01" + valid_frame[1:], "bad_magic"),
        (valid_frame[:-1], "bad_body"),
        (HEADER + avro_long(-1) + valid_frame[7:], "bad_body"),
        (HEADER + avro_long(2**63 - 1), "bad_body"),
        (HEADER + b"\x80" * 40, "bad_body"),
        (shipment_frame(status=7), "bad_body"),
        (shipment_frame(status=-1), "bad_body"),
        (shipment_frame(status=2**32), "bad_body"),
        (shipment_frame(eta=2**31), "bad_body"),
        (shipment_frame(when=2**64), "bad_body"),
        (shipment_frame(when=-62_135_596_800_001), "bad_body"),
        (shipment_frame(when=253_402_300_800_000), "bad_body"),
        (shipment_frame(hub=b"\xc0\xaf"), "bad_body"),
        (shipment_frame(source=b"\xed\xa0\x80"), "bad_body"),
    ]
    decoded_df = frames.decode_shipments(
        create_shipment_messages_df(spark, [payload for payload, _ in cases])
    )
    assert [error for _, error in values(decoded_df, "seq", "error")] == [
        error for _, error in cases
    ]
    assert all(
        row[name] is None
        for row in collect_records(decoded_df)
        if row["error"]
        for name in SHIPMENT_EVENT_SCHEMA.names
    )
    assert frames.filter_accepted(decoded_df).count() + frames.filter_rejected(
        decoded_df
    ).count() == len(cases)


def test_schema_id_is_unsigned(spark):
    split_df = frames.split_frames(
        create_shipment_messages_df(spark, [b"\x00\xff\xff\xff\xfebody"])
    )
    assert values(split_df, "schema_id", "body", "error") == [
        (2**32 - 2, b"body", None)
    ]


def test_handles_batch_with_only_null_payloads(spark):
    assert values(
        frames.decode_gps(create_shipment_messages_df(spark, [None, None])), "error"
    ) == ["too_short", "too_short"]


def test_downstream_filter_does_not_decode_twice(spark):
    plan = get_physical_plan(
        frames.decode_shipment_events(
            create_shipment_messages_df(spark, [shipment_frame()])
        ).filter("status = 'AT_HUB'")
    )
    assert plan.count("unpack_avro(") == 1


def test_rejects_unsupported_field_types(spark):
    with pytest.raises(ValueError, match="boolean"):
        decode_record(F.col("body"), make_schema(flag=BooleanType()))


def _corrupt_frame(frame: bytes, position: int, removed: int, inserted: bytes) -> bytes:
    return frame[:position] + inserted + frame[position + removed :]


TEXT = st.text(max_size=70)
LONG = st.integers(-(2**48), 2**48) | st.integers(-(2**65), 2**65)
FRAME_STRATEGY = st.builds(
    shipment_frame,
    TEXT,
    TEXT,
    TEXT,
    st.integers(0, 7),
    LONG,
    st.integers(-(2**31), 2**31),
    TEXT,
) | (
    st.builds(
        gps_frame,
        TEXT,
        TEXT,
        st.floats(),
        st.floats(),
        st.floats(width=32),
        st.floats(width=32),
        LONG,
    )
)
PAYLOAD_STRATEGY = FRAME_STRATEGY | st.builds(
    _corrupt_frame,
    FRAME_STRATEGY,
    st.integers(0, 50),
    st.integers(0, 3),
    st.binary(max_size=3),
)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(payloads=st.lists(PAYLOAD_STRATEGY, min_size=20, max_size=40))
def test_arbitrary_payloads_match_reference_decoder(spark, payloads):
    messages_df = create_shipment_messages_df(spark, payloads)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for decode, schema in (
            (frames.decode_shipments, SHIPMENT_EVENT_SCHEMA),
            (frames.decode_gps, GPS_POINT_SCHEMA),
        ):
            assert_same_rows(
                decode(messages_df),
                by_hand.decode_messages(collect_records(messages_df), schema),
                tolerance=0,
            )
