"""Tests for JSON messages and their timestamp strings. The malformed messages are synthetic."""

import json
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from lanewatch.functions.times import format_iso_timestamp, parse_timestamp
from lanewatch.operators.messages import (
    parse_json,
    to_json_messages,
    route_by_topic,
    route_and_validate_messages,
)
from lanewatch.schemas import (
    ALERT_SCHEMA,
    ALERT_TOPIC,
    FEATURE_SCHEMA,
    FEATURE_TOPIC,
    RAW_TOPIC,
)
from lanewatch.sources.stored import load
from lanewatch.streaming.monitoring import compute_message_metrics
from tests import by_hand
from tests.builders import message, make_df
from tests.compare import assert_same_rows, get_physical_plan, collect_records, values

OUTCOMES = [
    (b"{}", "alert"),
    (
        b' \n{"hub_id": null, "HUB_ID": 1, "extra": {"hub_id": 1, "hub_id": 2}}\t',
        "alert",
    ),
    (b'{"hub_id": 1, "hub_id": "last wins"}', "alert"),
    (b'{"hub_id": {"a": 1, "a": 2}, "hub_id": "last wins"}', "alert"),
    (b'{"delay_rate": 1, "total_events": -2147483648}', "alert"),
    (b'{"delay_rate": 1e-7, "is_delayed": "belongs to the other topic"}', "alert"),
    (b'{"end": 1, "values": [], "corrupt": "x"}', "alert"),
    (rb'{"hub_id": "ends in a backslash \\", "route_id": "\"quoted\" \\\""}', "alert"),
    (b'{"hub_id": "first", "hub_id": 1}', "wrong_type"),
    (b'{"hub_\\u0069d": true}', "wrong_type"),
    (b'{"hub_id": {"a": 1, "a": 2}}', "wrong_type"),
    (b'{"delay_rate": "0.5"}', "wrong_type"),
    (b'{"total_events": 10.0}', "wrong_type"),
    (b'{"total_events": 1e1}', "wrong_type"),
    (b'{"total_events": 2147483648}', "wrong_type"),
    (b'{"last_event_ts": 1740787200}', "wrong_type"),
    (b"null", "not_object"),
    (b'""', "not_object"),
    (b'"{}"', "not_object"),
    (b"17", "not_object"),
    (b"[]", "not_object"),
    (b"[{}]", "not_object"),
    (None, "bad_json"),
    (b"", "bad_json"),
    (b"{}{}", "bad_json"),
    (b"{},{}", "bad_json"),
    (b"{}]", "bad_json"),
    (b'{},{"end":1}]}', "bad_json"),
    (b'{"delay_rate": "0.\n}', "bad_json"),
    (b"{} x", "bad_json"),
    (b'{"hub_id": "A",}', "bad_json"),
    (b"{'hub_id': 'A'}", "bad_json"),
    (b'{"delay_rate": NaN}', "bad_json"),
    (b'{"total_events": 01}', "bad_json"),
    (b'{"hub_id": "raw\ttab"}', "bad_json"),
    (b'{"extra": "bad \\x escape"}', "bad_json"),
    (b'{"extra": "\xff"}', "bad_json"),
    (b"\xef\xbb\xbf{}", "bad_json"),
]


def create_alert_messages_df(spark, payloads):
    return make_df(
        spark,
        "processed_messages",
        (message(payload, ALERT_TOPIC) for payload in payloads),
    )


def test_assigns_expected_outcome_to_each_message(spark):
    validated_df = route_and_validate_messages(
        create_alert_messages_df(spark, [payload for payload, _ in OUTCOMES])
    )
    assert [
        row[1:] for row in values(validated_df, "seq", "payload", "outcome")
    ] == OUTCOMES


def test_fuzzed_message_outcomes_match_strict_parser(spark):
    rng = random.Random(3)
    tokens = [
        *(bytes([byte]) for byte in b'{}[]",:\\ \t\n\x00-+.0e19/'),
        b"",
        b"null",
        b"true",
        b'"hub_id":',
        b"\xc3",
    ]
    seed_payloads = [payload for payload, outcome in OUTCOMES if outcome != "bad_json"]
    payloads = set()
    for _ in range(6000):
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(payload))
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randint(0, 2) :]
            )
        payloads.add(payload)
    messages_df = create_alert_messages_df(spark, sorted(payloads))
    actual = collect_records(route_and_validate_messages(messages_df))
    assert [
        (row["payload"], row["outcome"])
        for row in actual
        if row["outcome"] != by_hand.classify_message(row)[0]
    ] == []
    assert_same_rows(
        compute_message_metrics(messages_df), by_hand.expected_message_metrics(actual)
    )


def test_counts_alerts_regardless_of_delay_rate_validity(spark):
    rates = [
        "0.5",
        '"0.25"',
        '"n/a"',
        '"NaN"',
        '"1d"',
        "true",
        "[1]",
        '{"a": 1, "a": 2}',
        "null",
    ]
    rates += ['"+0.5"', '".5"', '"5."', '"007"']
    messages_df = create_alert_messages_df(
        spark, [f'{{"delay_rate": {rate}, "hub_id": "H"}}'.encode() for rate in rates]
    )
    assert values(
        compute_message_metrics(messages_df),
        "metric",
        "route_id",
        "hub_id",
        "metric_value",
    ) == [
        ("alerts_total", "unknown", "H", len(rates)),
        ("route_hub_delay_rate", "unknown", "H", 0.25),
    ]


def test_parser_limits_nesting_depth_and_number_length(spark):
    fields = ["[" * 900 + "]" * 900, "9" * 1000, "[" * 1200 + "]" * 1200, "9" * 1500]
    messages_df = create_alert_messages_df(
        spark, [f'{{"unknown": {field}}}'.encode() for field in fields]
    )
    assert values(route_and_validate_messages(messages_df), "seq", "outcome") == [
        (1, "alert"),
        (2, "alert"),
        (3, "bad_json"),
        (4, "bad_json"),
    ]


def test_downstream_filter_does_not_parse_twice(spark):
    parsed_df = parse_json(
        create_alert_messages_df(spark, [b"{}"]), ALERT_SCHEMA
    ).filter("error IS NULL AND total_events > 1")
    assert get_physical_plan(parsed_df).count("StructField( route_id,StringType") == 1


def test_features_round_trip_through_json(spark, odd_dir, as_if_large):
    features_df = load(spark, odd_dir, "shipment_features")
    messages_df = to_json_messages(features_df, FEATURE_TOPIC, FEATURE_SCHEMA.names)
    assert {
        tuple(json.loads(payload)) for payload in values(messages_df, "payload")
    } == {tuple(FEATURE_SCHEMA.names)}
    assert_same_rows(
        parse_json(messages_df, FEATURE_SCHEMA).select(*features_df.columns),
        features_df,
    )


def test_route_by_topic_excludes_other_topics(spark):
    messages_df = make_df(
        spark,
        "processed_messages",
        [message(b"", topic) for topic in (RAW_TOPIC, ALERT_TOPIC, FEATURE_TOPIC)],
    )
    assert [values(topic_df, "seq") for topic_df in route_by_topic(messages_df)] == [
        [3],
        [2],
    ]


def test_format_iso_timestamp_ignores_session_time_zone(spark, as_if_large):
    timestamps = [
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(2025, 3, 9, 2, 30, 0, 120_000, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, 59, 999_000, UTC),
    ]
    df = make_df(
        spark, "shipment_features", [{"event_ts": ts} for ts in (*timestamps, None)]
    )
    formatted = [
        text
        for _, text in values(
            df.withColumn("text", format_iso_timestamp("event_ts")), "seq", "text"
        )
    ]
    assert formatted == [*(ts.isoformat() for ts in timestamps), "None"]


def test_parse_timestamp_ignores_session_time_zone(spark, as_if_large):
    valid_strings = [
        "2025-03-09",
        "2025-03-09T02:30",
        "2025-03-09 02:30Z",
        "2025-03-09T02:30-00:45",
        "2025-03-09T02:30:05+23:59",
        "2024-02-29T02:30:05.1",
        "2025-03-09T02:30:05.1234569999999999999999-07:00",
    ]
    invalid_strings = [
        *(
            None,
            "",
            "None",
            "2025",
            "2025-3-1",
            "12:30:00",
            "20250301T000000",
            "2025-W01-1",
            "2025-02-29",
        ),
        *(
            "0000-01-01",
            "2025-03-01T24:00",
            "2025-03-01T23:59:60",
            "2025-03-01T08",
            "2025-03-01Z",
            " 2025-03-01",
        ),
        *(
            "2025-03-01\n",
            "2025-03-01T08:00+0100",
            "2025-03-01T08:00+24:00",
            "2025-03-01T08:00:00.",
            "now",
        ),
    ]
    df = make_df(
        spark,
        "shipment_features",
        [{"status": text} for text in valid_strings + invalid_strings],
    )
    parsed = [
        ts
        for _, ts in values(
            df.withColumn("ts", parse_timestamp(F.col("status"))), "seq", "ts"
        )
    ]
    assert None not in parsed[: len(valid_strings)]
    assert parsed == [
        *map(by_hand.instant, valid_strings),
        *[None] * len(invalid_strings),
    ]
