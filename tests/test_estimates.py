"""Approximate queries stay within their error bounds, and their exact columns match the reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lanewatch.operators.rollups import distinct_shipments
from lanewatch.queries import ingest, streams, volumes
from tests import by_hand
from tests.builders import NOW, read_rows
from tests.compare import collect_records
from tests.conftest import parametrize_queries


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@parametrize_queries(volumes.approx_distinct_shipments)
def test_distinct_shipments_per_day_and_week(data_dir, result):
    shipment_ids = defaultdict(set)
    event_counts = Counter()
    for row in read_rows(data_dir, "shipment_features"):
        if row["shipment_id"] and row["hub_id"] and row["event_ts"]:
            shipment_ids[row["hub_id"], row["event_ts"].date()].add(row["shipment_id"])
            event_counts[row["hub_id"], row["event_ts"].date()] += 1

    actual = collect_records(result)
    assert sorted(
        ((row["hub_id"], row["event_date"]), row["events"]) for row in actual
    ) == sorted(event_counts.items())
    for row in actual:
        daily_ids = [
            shipment_ids[row["hub_id"], row["event_date"] - timedelta(days_ago)]
            for days_ago in range(7)
        ]
        assert (row["shipments_day"], row["shipments_week"]) == (
            approx_count(len(daily_ids[0])),
            approx_count(len(set().union(*daily_ids))),
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    features_df = spark.range(300_000).select(
        F.lit("H").alias("hub_id"),
        F.concat(F.lit("s"), F.floor(F.col("id") / 3)).alias("shipment_id"),
        F.lit(NOW).alias("event_ts"),
    )
    (row,) = collect_records(distinct_shipments(features_df))
    assert (row["events"], row["shipments_day"], row["shipments_week"]) == (
        300_000,
        approx_count(100_000),
        approx_count(100_000),
    )


@parametrize_queries(ingest.approx_ingest_latency)
def test_ingest_latency(data_dir, result):
    latencies = defaultdict(list)
    for event in by_hand.events(read_rows(data_dir, "shipment_messages")):
        latency_us = (event["broker_ts"] - event["event_ts"]) // timedelta(
            microseconds=1
        )
        latencies[event["source_system"], event["broker_ts"].date()].append(
            float(latency_us) / 1000
        )

    actual = collect_records(result)
    assert sorted(
        (row["source_system"], row["arrival_date"]) for row in actual
    ) == sorted(latencies)
    for row in actual:
        group = sorted(latencies[row["source_system"], row["arrival_date"]])
        assert (row["events"], row["late_events"]) == (
            len(group),
            sum(latency_ms > 600_000 for latency_ms in group),
        )
        for column, quantile in (("p50_ms", 0.50), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert row[column] in group
            assert bisect_right(group, row[column]) >= (quantile - 0.005) * len(group)
            assert bisect_left(group, row[column]) <= (quantile + 0.005) * len(group)


@parametrize_queries(streams.stream_kpi_overview)
def test_stream_kpi_overview(data_dir, result):
    features = read_rows(data_dir, "shipment_features")
    assert collect_records(result) == [
        {
            "total_shipments": len(features),
            "total_alerts": len(read_rows(data_dir, "shipment_alerts")),
            "last_event_ts": max(
                row["event_ts"] for row in features if row["event_ts"]
            ),
            "route_hubs": approx_count(
                len({row["route_hub_key"] for row in features} - {None})
            ),
            "distinct_shipments": approx_count(
                len({row["shipment_id"] for row in features} - {None})
            ),
        }
    ]
