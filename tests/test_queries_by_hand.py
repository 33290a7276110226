"""Test binary and JSON message queries against a row-by-row Python reference implementation."""

from collections import Counter, defaultdict
from itertools import groupby

from lanewatch.queries import exported, ingest, streams, upkeep
from lanewatch.schemas import (
    ALERT_MESSAGE_SCHEMA,
    ALERT_TOPIC,
    FEATURE_SCHEMA,
    FEATURE_TOPIC,
    GPS_POINT_SCHEMA,
    SHIPMENT_EVENT_SCHEMA,
)
from tests import by_hand
from tests.builders import read_rows
from tests.by_hand import KEY, select_columns
from tests.compare import assert_same_rows, collect_records, run_sql, values
from tests.conftest import parametrize_queries


@parametrize_queries(ingest.decode_shipments)
def test_decode_shipments(data_dir, result):
    expected = select_columns(
        by_hand.decode_messages(read_rows(data_dir, "shipment_messages")),
        "seq",
        *SHIPMENT_EVENT_SCHEMA.names,
        "error",
    )
    assert_same_rows(result, expected)


@parametrize_queries(ingest.ingest_gps)
def test_ingest_gps(data_dir, result):
    points = by_hand.decode_messages(
        read_rows(data_dir, "gps_messages"), GPS_POINT_SCHEMA
    )
    assert_same_rows(
        result,
        select_columns(points, "seq", *GPS_POINT_SCHEMA.names, "error"),
        tolerance=0,
    )


@parametrize_queries(streams.gps_stream_ingest)
def test_gps_stream_ingest(data_dir, result):
    points = by_hand.events(read_rows(data_dir, "gps_messages"), GPS_POINT_SCHEMA)
    assert_same_rows(
        result, select_columns(points, "seq", *GPS_POINT_SCHEMA.names), tolerance=0
    )


@parametrize_queries(ingest.derive_features)
def test_derive_features(data_dir, result):
    features = by_hand.expected_features(read_rows(data_dir, "shipment_messages"))
    assert_same_rows(
        result, select_columns(features, "seq", "broker_ts", *FEATURE_SCHEMA.names)
    )


@parametrize_queries(ingest.publish_feature_json)
def test_publish_feature_json(data_dir, result):
    features = by_hand.expected_features(read_rows(data_dir, "shipment_messages"))
    published = [
        {**row, "topic": FEATURE_TOPIC, "event_ts": row["event_ts"].isoformat()}
        for row in features
    ]
    assert_same_rows(
        result, select_columns(published, "seq", "topic", *FEATURE_SCHEMA.names)
    )


@parametrize_queries(ingest.json_message_triage)
def test_json_message_triage(data_dir, result):
    expected = []
    for message in read_rows(data_dir, "processed_messages"):
        outcome, fields = by_hand.classify_message(message)
        event_time = fields.get("event_ts", fields.get("last_event_ts"))
        expected.append(
            {"seq": message["seq"], "outcome": outcome, "event_time": event_time}
        )
    assert_same_rows(result, expected)


@parametrize_queries(ingest.parse_alert_json)
def test_parse_alert_json(data_dir, result):
    expected = []
    null_fields = dict.fromkeys(ALERT_MESSAGE_SCHEMA.names)
    for message in read_rows(data_dir, "processed_messages"):
        if message["topic"] == ALERT_TOPIC:
            outcome, fields = by_hand.classify_message(message)
            expected.append(
                {
                    "seq": message["seq"],
                    **null_fields,
                    **fields,
                    "error": None if fields else outcome,
                }
            )
    assert_same_rows(result, expected, tolerance=0)


@parametrize_queries(streams.timeseries_sink)
def test_timeseries_sink(data_dir, result):
    expected = []
    for message in read_rows(data_dir, "processed_messages"):
        outcome, fields = by_hand.classify_message(message)
        renamed = {name.removeprefix("last_"): value for name, value in fields.items()}
        if fields:
            expected.append(
                {
                    **dict.fromkeys(result.column_names),
                    "seq": message["seq"],
                    "kind": outcome,
                    **renamed,
                }
            )
    assert_same_rows(result, expected, tolerance=0)


@parametrize_queries(streams.stream_metrics_exporter)
def test_stream_metrics_exporter(data_dir, result):
    expected = by_hand.expected_message_metrics(
        read_rows(data_dir, "processed_messages")
    )
    assert_same_rows(result, expected, tolerance=0)


@parametrize_queries(streams.shipment_stream_processor)
def test_shipment_stream_processor(data_dir, result):
    expected = by_hand.expected_alerts(
        by_hand.expected_features(read_rows(data_dir, "shipment_messages"))
    )
    assert expected
    assert_same_rows(result, expected, tolerance=0)


@parametrize_queries(streams.backfill_stream_handover)
def test_backfill_stream_handover(data_dir, result):
    features = by_hand.expected_features(read_rows(data_dir, "shipment_messages"))
    alerts = {alert["seq"]: alert for alert in by_hand.expected_alerts(features)}
    expected = [
        {**dict.fromkeys(result.column_names), **row, **alerts.get(row["seq"], {})}
        for row in features
    ]
    assert_same_rows(
        result, select_columns(expected, *result.column_names), tolerance=0
    )


@parametrize_queries(streams.ingest_to_top_delays)
def test_ingest_to_top_delays(data_dir, result):
    features = by_hand.expected_features(read_rows(data_dir, "shipment_messages"))
    alerts = by_hand.expected_alerts(features)
    latest_ts = {
        alert[KEY]: alert["last_event_ts"]
        for alert in sorted(alerts, key=lambda alert: alert["last_event_ts"])
    }
    latest_alerts = [
        alert for alert in alerts if alert["last_event_ts"] == latest_ts[alert[KEY]]
    ]
    top_alerts = sorted(
        latest_alerts,
        key=lambda alert: (-alert["delay_rate"], alert[KEY], alert["seq"]),
    )[:5]
    keys = {feature[KEY] for feature in features}
    kpis = {
        "total_shipments": len(features),
        "total_alerts": len(alerts),
        "route_hubs": len(keys),
    }

    expected = [
        {**alert, **kpis, "place": rank}
        for rank, alert in enumerate(top_alerts, start=1)
    ]
    assert_same_rows(result, select_columns(expected, *result.column_names))


@parametrize_queries(upkeep.replay_backfill)
def test_replay_backfill(data_dir, result):
    features = by_hand.expected_features(read_rows(data_dir, "shipment_messages"))
    rates = {
        alert["seq"]: alert["delay_rate"] for alert in by_hand.expected_alerts(features)
    }
    rows_by_date_and_key = defaultdict(list)
    for row in features:
        rows_by_date_and_key[row["event_ts"].date(), row[KEY]].append(row)
    expected = [
        {
            "event_date": day,
            KEY: key,
            "feature_rows": len(rows),
            "delayed_rows": sum(row["is_delayed"] for row in rows),
            "last_seq": rows[-1]["seq"],
            "alert_rows": sum(row["seq"] in rates for row in rows),
            "peak_delay_rate": max(
                (rates[row["seq"]] for row in rows if row["seq"] in rates), default=None
            ),
        }
        for (day, key), rows in rows_by_date_and_key.items()
    ]
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_closed_windows)
def test_stream_closed_windows(data_dir, result):
    expected = by_hand.expected_closed_windows(read_rows(data_dir, "shipment_messages"))
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_drop_resends)
def test_stream_drop_resends(data_dir, result):
    expected = by_hand.expected_deduplicated_events(
        read_rows(data_dir, "shipment_messages")
    )
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_gps_shipment_join)
def test_stream_gps_shipment_join(data_dir, result):
    expected = by_hand.expected_positions(
        read_rows(data_dir, "shipment_messages"), read_rows(data_dir, "gps_messages")
    )
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(streams.stream_online_anomalies)
def test_stream_online_anomalies(data_dir, result):
    expected = by_hand.expected_bursts(read_rows(data_dir, "shipment_features"))
    assert expected
    assert_same_rows(result, expected)


@parametrize_queries(ingest.reject_summary)
def test_reject_summary(data_dir, result):
    classified = by_hand.decode_messages(read_rows(data_dir, "shipment_messages"))
    classified += by_hand.decode_messages(
        read_rows(data_dir, "gps_messages"), GPS_POINT_SCHEMA
    )
    for message in read_rows(data_dir, "processed_messages"):
        outcome, fields = by_hand.classify_message(message)
        classified.append(
            {
                **message,
                "error": None if fields or outcome == "other_topic" else outcome,
            }
        )
    daily_counts = Counter()
    seqs_by_group = defaultdict(list)
    for row in classified:
        daily_counts[row["topic"], row["broker_ts"].date()] += 1
        seqs_by_group[row["topic"], row["broker_ts"].date(), row["error"]].append(
            row["seq"]
        )
    assert values(
        result, "topic", "arrival_date", "error", "messages", "first_seq", "share"
    ) == sorted(
        (topic, day, error, len(seqs), min(seqs), len(seqs) / daily_counts[topic, day])
        for (topic, day, error), seqs in seqs_by_group.items()
        if error
    )


@parametrize_queries(exported.metric_exposition)
def test_metric_exposition_round_trips_samples(data_dir, result):
    parsed_samples, lines = [], []
    for metric, rows in groupby(collect_records(result), key=lambda row: row["metric"]):
        help_line, type_line, *sample_lines = (row["line"] for row in rows)
        assert help_line.startswith(f"# HELP lanewatch_{metric} ") and sample_lines
        assert (
            type_line
            == f"# TYPE lanewatch_{metric} {'counter' if metric.endswith('_total') else 'gauge'}"
        )
        lines += sample_lines
    for line in lines:
        metric, labels, value = by_hand.parse_prometheus_sample(
            line.removeprefix("lanewatch_")
        )
        detail = labels.pop(
            {"shipments_total": "status", "alerts_total": "alert_type"}.get(metric), ""
        )
        default_labels = dict.fromkeys([KEY, "route_id", "hub_id"], "")
        parsed_samples.append(
            {
                "metric": metric,
                **default_labels,
                **labels,
                "detail": detail,
                "metric_value": value,
            }
        )
    assert_same_rows(
        parsed_samples,
        run_sql(data_dir, exported.METRIC_SNAPSHOT_SQL).drop("sample_ts"),
        tolerance=0,
    )
