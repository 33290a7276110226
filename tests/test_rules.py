"""Example-based tests for the alert rule, latest-record semantics, risk scores, outliers and dashboard bands."""

import math
from datetime import timedelta

import pytest

from lanewatch.operators import anomalies, broker, insights, metrics, risk
from lanewatch.operators.delays import (
    KEY,
    AlertRule,
    generate_delay_alerts,
    compute_running_delay_stats,
    shipment_features,
)
from lanewatch.queries import hubs, outliers
from lanewatch.sources.stored import load
from tests.builders import NOW, at, scan, make_df
from tests.compare import assert_same_rows, get_physical_plan, collect_records, values


def events(spark, **flags_by_hub: str):
    """Build a DataFrame of recent events from per-hub flags in arrival order (`D` = delayed, `.` = on time).

    All event timestamps fall within the last five minutes.
    """
    statuses = {"D": "DELAYED", ".": "AT_HUB"}
    rows = [
        scan("s", hub, statuses[flag], at(minutes=-1))
        for hub, flags in flags_by_hub.items()
        for flag in flags
    ]
    return make_df(spark, "shipment_features", rows)


def create_alerts_df(spark, *rows: tuple):
    return make_df(
        spark,
        "shipment_alerts",
        ({KEY: key, "last_event_ts": ts, "delay_rate": r} for key, ts, r in rows),
    )


def test_alerts_fire_on_every_event_meeting_count_and_rate_thresholds(spark):
    features = events(
        spark, few="D" * 9, edge="D.........", back="D..........D", always="D" * 11
    )
    alerts = generate_delay_alerts(compute_running_delay_stats(features))
    assert values(
        alerts, "hub_id", "total_events", "delayed_events", "last_status"
    ) == [
        ("always", 10, 10, "DELAYED"),
        ("always", 11, 11, "DELAYED"),
        ("back", 10, 1, "AT_HUB"),
        ("back", 12, 2, "DELAYED"),
        ("edge", 10, 1, "AT_HUB"),
    ]
    strict_alerts = generate_delay_alerts(
        compute_running_delay_stats(features), AlertRule(min_events=11, threshold=0.5)
    )
    assert values(strict_alerts, "hub_id", "total_events") == [("always", 11)]


def test_feature_extraction_handles_missing_fields(spark):
    schema = "id int, shipment_id string, route_id string, hub_id string, status string, event_ts timestamp"
    event = spark.createDataFrame(
        [(7, "", None, "H", None, None, 1)], f"{schema}, eta_baseline_minutes int"
    )
    assert values(
        shipment_features(event), "shipment_id", "status", "is_delayed", KEY
    ) == [("7", "unknown", False, "None:H")]
    assert values(shipment_features(event.drop("id")), "shipment_id") == [None]


def test_latest_record_semantics_differ_by_operator(spark):
    timestamps = [NOW, NOW, None, at(hours=-1), at(hours=-2)]
    rates = [0.2, 0.3, 0.4, 0.5, None]
    alerts = create_alerts_df(
        spark, *(("k", ts, rate) for ts, rate in zip(timestamps, rates, strict=True))
    )
    assert values(insights.get_latest_alerts(alerts), "delay_rate") == [0.2, 0.3]
    assert values(metrics.compute_snapshot_gauges(alerts), "delay_rate") == [0.4]
    assert values(metrics.compute_latest_rate_gauge(alerts), "delay_rate") == [0.5]


def test_top_delays_ranks_null_and_nan_first_and_keeps_ties(spark):
    rates = [
        ("d", 0.5),
        ("c", 0.5),
        ("c", 0.5),
        ("b", math.inf),
        ("y", math.nan),
        ("z", None),
        ("a", 0.0),
    ]
    top_alerts = insights.top_delays(
        create_alerts_df(spark, *((key, NOW, rate) for key, rate in rates)), limit=6
    )
    assert values(top_alerts, "place", KEY) == list(enumerate("zybccd", start=1))
    assert "TakeOrderedAndProject" in get_physical_plan(top_alerts)


def test_risk_scores_and_severities(spark):
    rates_by_key = {
        "a": (0.125, 0.375),
        "b": (0.375, 0.625),
        "c": (0.4375, 0.5625),
        "d": (0.0, 0.0),
    }
    rows = [
        (key, at(days=-7), older_rate) for key, (older_rate, _) in rates_by_key.items()
    ]
    rows += [
        (key, at(hours=-1), recent_rate)
        for key, (_, recent_rate) in rates_by_key.items()
    ]
    rows += [
        ("e", at(days=-1), 0.75),
        ("e", at(days=1), 0.25),
        ("quiet", at(hours=-2), 0.5),
        ("a", at(days=-8), 9.0),
    ]
    assert values(
        risk.hub_risk(create_alerts_df(spark, *rows), NOW),
        "place",
        KEY,
        "risk_score",
        "severity",
    ) == [
        (1, "a", 0.5, "critical"),
        (2, "b", 0.25, "high"),
        (3, "c", 0.125, "medium"),
        (4, "d", 0.0, "low"),
        (5, "e", -0.5, "low"),
    ]


@pytest.mark.parametrize(
    ("report", "name", "refused"),
    [
        (insights.top_delays, "limit", 51),
        (insights.hub_timelines, "hours", 73),
        (risk.hub_risk, "limit", 101),
    ],
)
def test_rejects_out_of_range_parameters(spark, report, name, refused):
    for value in (0, refused):
        with pytest.raises(ValueError, match=name):
            report(create_alerts_df(spark), **{name: value})
    assert report(create_alerts_df(spark), **{name: refused - 1}).isEmpty()


def test_nested_report_orders_high_and_low_outliers_by_score(spark):
    features = events(
        spark,
        low="....",
        high="DDDDDDDDD.",
        **{f"usual{index}": "D." for index in range(7)},
    )
    (report,) = collect_records(
        anomalies.nest_report(
            anomalies.build_anomaly_report(
                anomalies.hub_window_stats(features, NOW), NOW
            )
        )
    )
    assert (report["generated_at"], report["sample_size"]) == (NOW, 9)
    assert report["mean_delay_rate"] == pytest.approx(4.4 / 9)
    assert report["stdev_delay_rate"] == pytest.approx(
        math.sqrt(2.56 / 9 - (4.4 / 9) ** 2)
    )
    assert [anomaly["hub_id"] for anomaly in report["anomalies"]] == ["low", "high"]


def test_equal_rates_have_no_outliers(spark):
    features = events(
        spark, a="D.........", b="D.........", c="D.........", past_the_limit="D"
    )
    stats = anomalies.hub_window_stats(features, NOW, limit=3)
    assert values(anomalies.add_z_scores(stats), "z") == [0, 0, 0]
    report = anomalies.build_anomaly_report(stats, NOW)
    assert values(report, "sample_size", "stdev_delay_rate", KEY) == [(3, 1e-6, None)]
    assert values(anomalies.nest_report(report), "anomalies") == [[]]


def test_nested_timeline_preserves_point_order_across_pages(spark, odd_dir):
    timeline = hubs.hub_timelines(spark, odd_dir, hours=72, key="R1:A")
    points = sorted(
        collect_records(timeline.drop(KEY)), key=lambda point: point["point_no"]
    )
    (unpaginated,) = collect_records(
        hubs.nested_hub_timelines(spark, odd_dir, hours=72, key="R1:A")
    )
    pages = sorted(
        collect_records(insights.nest_timelines(timeline, page_size=50)),
        key=lambda page: page["page"],
    )
    assert len(pages) > 1
    assert (
        unpaginated["points"]
        == points
        == [point for page in pages for point in page["points"]]
    )


def test_long_timeline_is_not_paginated_by_default(spark):
    columns = (
        "id + 1 AS point_no",
        *(
            f"id AS {name}"
            for name in ("ts", "delay_rate", "total_events", "delayed_events")
        ),
    )
    nested = insights.nest_timelines(
        spark.range(100_001).selectExpr(f"'k' AS {KEY}", *columns)
    )
    assert values(nested.selectExpr("size(points) AS points"), "points") == [100_001]


def test_filtered_hub_is_scored_against_all_keys(spark, sample_dir):
    all_hubs = collect_records(outliers.nested_hub_insights(spark, sample_dir))
    assert all(
        {anomaly["hub_id"] for anomaly in hub["anomalies"]} <= {hub["hub_id"]}
        for hub in all_hubs
    )
    assert all(len(hub.pop("anomalies")) == hub["anomaly_count"] for hub in all_hubs)
    most_anomalous = max(all_hubs, key=lambda hub: hub["anomaly_count"])
    assert most_anomalous["anomaly_count"] > 0
    assert_same_rows(
        outliers.hub_insights(spark, sample_dir, hub_id=most_anomalous["hub_id"]),
        [most_anomalous],
    )


def test_naive_datetime_is_treated_as_utc(spark, odd_dir, as_if_large):
    features = load(spark, odd_dir, "shipment_features")
    naive, aware = (
        anomalies.hub_window_stats(features, as_of)
        for as_of in (NOW.replace(tzinfo=None), NOW)
    )
    assert_same_rows(naive, aware)


def create_lag_samples_df(spark, **lags_by_partition: list):
    """Build one consumer's per-partition lag samples at one-minute intervals ending at `NOW`."""
    series = {"metric": broker.LAG, "instance_name": "east"}
    rows = [
        {
            **series,
            "partition_no": partition,
            "sample_ts": at(minutes=minute),
            "sample_value": lag,
        }
        for partition, lags in lags_by_partition.items()
        for minute, lag in enumerate(lags, start=1 - len(lags))
    ]
    return make_df(spark, "metric_samples", rows)


def test_backlog_tile_shows_latest_valid_total_lag(spark):
    samples = create_lag_samples_df(
        spark, first=[10, 20, None, math.nan], second=[5, 5, None, 1]
    )
    assert values(
        broker.build_dashboard_tiles(samples, NOW), "sample_ts", "panel_value", "band"
    ) == [(at(minutes=-2), 25, "orange")]
    assert broker.build_dashboard_tiles(
        samples, NOW, lookback=timedelta(minutes=1)
    ).isEmpty()


def test_missed_scrape_does_not_distort_lag_trend(spark):
    trends = broker.compute_lag_trends(
        create_lag_samples_df(spark, first=[90, 80, 70, 60], second=[40, 40, -1, None]),
        NOW,
    )
    assert values(trends, "current_lag", "growth_per_minute", "minutes_to_drain") == [
        (100, -10, 10)
    ]
