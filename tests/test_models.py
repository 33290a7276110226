"""Tests for the models: holdout accuracy, absence of data leakage, and recovery of synthetic patterns."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanewatch.models.delivery_time import DeliveryTimeModel
from lanewatch.models.hub_forecast import forecast_hub_delays
from lanewatch.models.propagation import forecast_propagation
from lanewatch.models.routing import learn_routing_policy
from lanewatch.models.unusual_journeys import (
    JourneyAnomalyModel,
    compute_journey_signals,
)
from lanewatch.models.visit_delay import VisitDelayModel
from lanewatch.queries import predictions
from lanewatch.queries.lanes import VISITS_SQL
from lanewatch.queries.period import FORECAST_CUTOFF, TRAINING_CUTOFF
from lanewatch.queries.shipments import SHIPMENT_JOURNEYS_SQL
from lanewatch.sources.stored import load
from tests.builders import EPOCH, NOW, at, read_rows, scan, make_df
from tests.compare import assert_same_rows, collect_records, run_sql, values
from tests.conftest import parametrize_queries

EDGE_CASE_SCANS = [
    {},
    scan("", "", "DELAYED", NOW),
    scan("undated", "A", "DELAYED", None),
]

WITH_HISTORY_TABLES = pytest.mark.parametrize("tables", ["history"])
WITH_EDGE_CASE_TABLES = pytest.mark.parametrize("tables", ["odd"])


def to_pandas(table) -> pd.DataFrame:
    return pd.DataFrame(collect_records(table))


def with_flags_inverted(features_df, cutoff):
    flag = F.when(F.col("event_ts") >= cutoff, ~F.col("is_delayed")).otherwise(
        F.col("is_delayed")
    )
    return features_df.withColumn("is_delayed", flag)


def create_route_catalog_df(spark, **hubs_by_route: str):
    rows = [
        {"route_id": route_id, "hubs": list(hubs), "total_eta_minutes": 600}
        for route_id, hubs in hubs_by_route.items()
    ]
    return make_df(spark, "route_catalog", rows)


@parametrize_queries(predictions.next_hub_delay_model)
@WITH_HISTORY_TABLES
def test_visit_model_meets_minimum_auc(result):
    scored_pdf = to_pandas(result)
    num_delayed = scored_pdf.was_delayed.sum()
    u_statistic = (
        scored_pdf.probability.rank()[scored_pdf.was_delayed].sum()
        - num_delayed * (num_delayed + 1) / 2
    )
    assert u_statistic / (num_delayed * (len(scored_pdf) - num_delayed)) >= 0.65


@parametrize_queries(predictions.next_hub_delay_model)
@WITH_EDGE_CASE_TABLES
def test_visit_model_scores_every_holdout_visit(data_dir, result):
    visits = run_sql(
        data_dir,
        f"WITH {VISITS_SQL} SELECT * RENAME (delayed AS was_delayed) FROM visits",
    )
    assert_same_rows(
        result.drop("probability"),
        [v for v in collect_records(visits) if v["arrived_at"] >= TRAINING_CUTOFF],
    )
    assert all(0 < probability < 1 for probability in values(result, "probability"))


def test_visit_model_does_not_leak_future_scans(spark, sample_dir, tmp_path):
    history_df = load(spark, sample_dir, "shipment_features")
    model = VisitDelayModel.fit(history_df, TRAINING_CUTOFF)
    perturbed_model = VisitDelayModel.fit(
        with_flags_inverted(history_df, TRAINING_CUTOFF), TRAINING_CUTOFF
    )
    assert_same_rows(model.coefficients, perturbed_model.coefficients)

    scans = [
        scan(shipment_id, hub, "AT_HUB", at(hours=hour))
        for shipment_id in "pqrs"
        for hub, hour in (("A", 0), ("B", 2))
    ]
    scans.append(scan("q", "B", "DELAYED", at(hours=2)))
    scans.append(scan("r", "A", "DELAYED", at(hours=2)))
    scans.append(scan("s", "A", "DELAYED", at(hours=1)))
    model.save(tmp_path)
    scored_df = VisitDelayModel.load(spark, tmp_path).score(
        make_df(spark, "shipment_features", scans + EDGE_CASE_SCANS), NOW
    )
    probabilities = dict(
        values(scored_df.where("hub_id = 'B'"), "shipment_id", "probability")
    )
    assert (
        probabilities["p"]
        == probabilities["q"]
        == probabilities["r"]
        < probabilities["s"]
    )


@parametrize_queries(predictions.delivery_time_model)
@WITH_HISTORY_TABLES
def test_delivery_model_beats_baseline(result):
    eval_pdf = to_pandas(result)
    eval_pdf = eval_pdf.dropna(subset=["transit_minutes", "eta_baseline_minutes"])
    errors = (
        eval_pdf[["predicted_minutes", "eta_baseline_minutes"]]
        .sub(eval_pdf.transit_minutes, axis=0)
        .abs()
        .median()
    )
    assert errors.predicted_minutes <= 0.75 * errors.eta_baseline_minutes


@parametrize_queries(predictions.delivery_time_model)
@WITH_EDGE_CASE_TABLES
def test_delivery_model_predicts_for_every_new_shipment(data_dir, result):
    actual = result.drop("predicted_minutes")
    expected = run_sql(
        data_dir,
        f"SELECT * FROM ({SHIPMENT_JOURNEYS_SQL}) WHERE created_at >= '{TRAINING_CUTOFF}'",
    )
    assert_same_rows(actual, expected.select(actual.column_names))
    assert all(
        0 < minutes < math.inf for minutes in values(result, "predicted_minutes")
    )


def test_delivery_model_ignores_bad_timestamps_and_deliveries_after_cutoff(spark):
    def make_journey(shipment_id: str, created_at, delivered_at) -> list[dict]:
        return [
            scan(shipment_id, "A", "CREATED", created_at),
            scan(shipment_id, "B", "DELIVERED", delivered_at),
        ]

    scans = [
        row
        for n in range(9)
        for row in make_journey(f"usual{n}", at(days=-9), at(days=-9, minutes=900))
    ]
    scans += [
        row
        for n in range(30)
        for row in make_journey(f"after{n}", at(days=-9), at(days=1))
    ]
    scans += make_journey("wrong clock", at(days=-20_000), at(days=-2))
    model = DeliveryTimeModel.fit(
        make_df(spark, "shipment_features", scans + EDGE_CASE_SCANS), NOW
    )
    input_rows = [("R", 600), ("R", -1), ("new", 100), (None, None), ("new", 2**31 - 1)]
    predicted_df = model.predict(
        spark.createDataFrame(input_rows, "route_id string, eta_baseline_minutes int")
    )
    assert values(predicted_df, "predicted_minutes") == [150, 900, 900, 900, 900]


def test_delivery_model_handles_censored_journeys_and_does_not_cap_predictions(spark):
    """Most completed journeys took 600 minutes, but those right-censored at 800 imply a higher median."""
    scans = []
    for i, (status, minutes) in enumerate(
        [("DELIVERED", 600)] * 3 + [("AT_HUB", 800)] * 4 + [("DELIVERED", 1200)] * 2
    ):
        scans += [
            scan(f"s{i}", "A", "CREATED", at(minutes=-1 - minutes)),
            scan(f"s{i}", "B", status, at(minutes=-1)),
        ]
    model = DeliveryTimeModel.fit(make_df(spark, "shipment_features", scans), NOW)
    input_df = spark.createDataFrame(
        [("R", 600), ("R", 200_000)], "route_id string, eta_baseline_minutes int"
    )
    assert values(model.predict(input_df), "predicted_minutes") == [1200, 400_000]


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        DeliveryTimeModel.load(spark, tmp_path)


@parametrize_queries(predictions.hub_delay_forecast)
@WITH_HISTORY_TABLES
def test_forecast_beats_global_rate_baseline(data_dir, result):
    hourly_pdf = to_pandas(result).dropna()
    training_clause = (
        f"FROM shipment_features WHERE hub_id <> '' AND event_ts < '{FORECAST_CUTOFF}'"
    )
    (baseline,) = collect_records(
        run_sql(
            data_dir,
            f"SELECT count(*) FILTER (is_delayed) / count(*) AS rate {training_clause}",
        )
    )

    def weighted_squared_error(forecast) -> float:
        return (hourly_pdf.events * (hourly_pdf.actual_rate - forecast) ** 2).sum()

    assert weighted_squared_error(
        hourly_pdf.forecast_rate
    ) <= 0.95 * weighted_squared_error(baseline["rate"])


def test_forecast_covers_every_known_hub_without_leakage(spark, odd_dir, as_if_large):
    features_df = load(spark, odd_dir, "shipment_features")
    forecast_df = forecast_hub_delays(features_df, FORECAST_CUTOFF).drop("actual_rate")
    perturbed_forecast_df = forecast_hub_delays(
        with_flags_inverted(features_df, FORECAST_CUTOFF), FORECAST_CUTOFF
    )
    assert_same_rows(forecast_df, perturbed_forecast_df.drop("actual_rate"))

    valid_rows = [
        row
        for row in read_rows(odd_dir, "shipment_features")
        if row["hub_id"] and row["event_ts"]
    ]
    hubs = sorted(
        {row["hub_id"] for row in valid_rows if row["event_ts"] < FORECAST_CUTOFF}
    )
    hours = [FORECAST_CUTOFF + timedelta(hours=hour) for hour in range(24)]
    event_keys = [
        (row["hub_id"], row["event_ts"].replace(minute=0, second=0, microsecond=0))
        for row in valid_rows
    ]
    expected = [
        (hub, hour, event_keys.count((hub, hour))) for hub in hubs for hour in hours
    ]
    assert values(forecast_df, "hub_id", "hour_start", "events") == expected
    assert all(0 <= rate <= 1 for rate in values(forecast_df, "forecast_rate"))


@parametrize_queries(predictions.hub_profile_clusters)
@WITH_HISTORY_TABLES
def test_clusters_are_compact_and_converged(result):
    clustered_pdf = to_pandas(result)
    profiles = clustered_pdf.filter(like="_rate")
    centroids = profiles.groupby(clustered_pdf.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (
        distances[clustered_pdf.index, clustered_pdf.cluster_id].sum()
        <= 0.6 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    assert np.mean(distances.argmin(axis=1) == clustered_pdf.cluster_id) >= 0.95


@parametrize_queries(predictions.hub_profile_clusters)
@WITH_EDGE_CASE_TABLES
def test_profiles_match_sql_for_edge_case_keys(data_dir, result):
    assert_same_rows(
        result.drop("cluster_id"), run_sql(data_dir, predictions.DELAY_PROFILES_SQL)
    )
    assert set(values(result, "cluster_id")) <= {0, 1, 2, 3}


def test_flags_anomalous_journeys_with_main_signal(spark):
    rng, scans, points = random.Random(4), [], []
    for shipment_id in [*(f"s{i}" for i in range(400)), "astray", "stranded"]:
        hubs, hours_apart = (
            ("ABXYXYC", 20) if shipment_id == "astray" else ("ABC", rng.uniform(2, 3))
        )
        scans += [
            scan(shipment_id, hub, "AT_HUB", at(hours=step * hours_apart))
            for step, hub in enumerate(hubs)
        ]
        minutes = [0, 10, 20, 900 if shipment_id == "stranded" else 30]
        lats = [
            50.0,
            50.1,
            50.2,
            50.2 if shipment_id == "stranded" else rng.uniform(50.25, 50.35),
        ]
        points += [
            {
                "shipment_id": shipment_id,
                "lat": lat,
                "lon": 8.0,
                "speed_kmh": 60.0,
                "event_ts": at(minutes=minute),
            }
            for lat, minute in zip(lats, minutes, strict=True)
        ]
    points.append({"shipment_id": "s1", "lat": math.nan, "lon": 0.0, "event_ts": NOW})
    signals_df = compute_journey_signals(
        make_df(spark, "shipment_features", scans + EDGE_CASE_SCANS),
        make_df(spark, "gps_points", points),
    )

    scored_df = JourneyAnomalyModel.fit(signals_df).score(signals_df)
    assert scored_df.count() == 402
    main_signals = dict(
        values(scored_df.where("is_unusual"), "shipment_id", "main_signal")
    )
    assert main_signals.keys() == {"astray", "stranded"}
    assert main_signals["astray"] in (
        "hub_changes",
        "longest_scan_gap_minutes",
        "elapsed_minutes",
    )
    assert main_signals["stranded"] in ("standstill_minutes", "longest_gps_gap_minutes")


def test_anomaly_model_distinguishes_extreme_signal_values(spark):
    durations_years = [3] * 150 + [6] * 50 + [55]
    scans = [
        scan(f"s{n}", "A", "AT_HUB", at(days=-365 * years_ago))
        for n, duration in enumerate(durations_years)
        for years_ago in (duration, 0)
    ]
    signals_df = compute_journey_signals(
        make_df(spark, "shipment_features", scans), make_df(spark, "gps_points", [])
    )
    scored_df = JourneyAnomalyModel.fit(
        signals_df.where("shipment_id <> 's200'")
    ).score(signals_df)
    assert values(scored_df.where("is_unusual"), "shipment_id") == ["s200"]


def test_forecast_propagates_incident_to_downstream_hubs(spark):
    """Hub B's delay rate rises from 15% to 70% for 12 hours; a delay adds 0.5 to the next hub's delay probability."""
    rng = random.Random(6)
    scans = []
    upcoming_visits = Counter()
    for i in range(3000):
        start, delayed = at(minutes=-2 * i - 1), False
        for step, hub in enumerate("ABCD", start=-1):
            event_ts = start + timedelta(hours=3 * step)
            delayed = rng.random() < (
                0.7
                if hub == "B" and event_ts >= at(hours=-12)
                else 0.6 if delayed else 0.1
            )
            scans.append(
                scan(f"s{i}", hub, "DELAYED" if delayed else "AT_HUB", event_ts)
            )
            if NOW <= event_ts < at(hours=3):
                upcoming_visits[hub] += 1
    features_df = make_df(spark, "shipment_features", scans + EDGE_CASE_SCANS)

    forecast_pdf = to_pandas(
        forecast_propagation(
            features_df,
            create_route_catalog_df(spark, R="ABCD", idle="BX"),
            NOW,
            hours=3,
        )
    )
    downstream_of_b = forecast_pdf[forecast_pdf.incident_hub == "B"].groupby("hub_id")
    assert "A" not in set(forecast_pdf.incident_hub)
    assert downstream_of_b.hops_away.min().to_dict() == {"C": 1, "D": 2}
    assert downstream_of_b.exposed_shipments.sum().to_dict() == upcoming_visits
    extra_delays = downstream_of_b.extra_delays.sum()
    assert (
        0
        < extra_delays["D"]
        < extra_delays["C"]
        == pytest.approx(upcoming_visits["C"] * (0.70 - 0.15) * 0.5, rel=0.15)
    )


def test_routing_selects_fastest_path_by_time_of_day(spark):
    """The path via B takes 2 hours, or 9 for night departures. The path via C always takes 5."""
    scans = []
    for i in range(480):
        start = at(hours=-i - 24)
        for via, first_leg, second_leg in (
            ("B", 8 if start.hour < 6 else 1, 1),
            ("C", 2, 3),
            ("unplanned", 0.1, 0.1),
        ):
            stops = (("A", 0), (via, first_leg), ("Z", first_leg + second_leg))
            scans += [
                scan(f"{via}{i}", hub, "AT_HUB", start + timedelta(hours=hours))
                for hub, hours in stops
            ]
    features_df = make_df(spark, "shipment_features", scans + EDGE_CASE_SCANS)

    policy_df = learn_routing_policy(
        features_df,
        create_route_catalog_df(spark, fast="ABZ", steady="ACZ", idle="AQZ", empty=""),
    )
    hub_a_policy = {
        row["period"]: row for row in collect_records(policy_df.where("hub_id = 'A'"))
    }
    assert {period: row["next_hub"] for period, row in hub_a_policy.items()} == {
        "night": "C",
        "morning": "B",
        "afternoon": "B",
        "evening": "B",
    }
    assert hub_a_policy["night"]["expected_minutes"] == pytest.approx(300, rel=0.02)
    assert values(policy_df.where("hub_id = 'C'"), "advantage_minutes") == [None] * 4


def test_routing_accounts_for_slow_trips_but_ignores_bad_timestamps(spark):
    """90% of trips via B take 8 days; all trips via C take 20 hours. Two via C have bad start timestamps in 1970."""
    scans = []
    for i in range(50):
        for hubs, hours in (("ABZ", 192 if i % 10 else 1), ("ACZ", 19), ("SZ", 192)):
            start = EPOCH if hubs == "ACZ" and i < 2 else NOW
            timestamps = start, at(hours=hours), at(hours=hours + 1)
            scans += [
                scan(f"{hubs}{i}", hub, "AT_HUB", ts)
                for hub, ts in zip(hubs, timestamps, strict=False)
            ]
    policy_df = learn_routing_policy(
        make_df(spark, "shipment_features", scans),
        create_route_catalog_df(spark, b="ABZ", c="ACZ", slow="SZ"),
    )
    choices = values(
        policy_df.where("hub_id IN ('A', 'S')"),
        "hub_id",
        "next_hub",
        "trips",
        "expected_minutes",
    )
    approx_20_hours, approx_8_days = (
        pytest.approx(minutes, rel=0.05) for minutes in (1200, 11_520)
    )
    assert (
        choices
        == [("A", "C", 50, approx_20_hours)] * 4 + [("S", "Z", 50, approx_8_days)] * 4
    )


OUTPUT_AND_KEY_COLUMNS = {
    predictions.learned_telemetry_anomalies: ["anomaly_score", "shipment_id"],
    predictions.delay_propagation_forecast: [
        "added_delay_rate",
        "incident_hub",
        "hub_id",
        "hour_start",
    ],
    predictions.routing_policy_learning: [
        "expected_minutes",
        "hub_id",
        "destination",
        "period",
    ],
}


@parametrize_queries(*OUTPUT_AND_KEY_COLUMNS)
def test_outputs_are_finite_and_keys_are_unique(query, result):
    rows = values(result, *OUTPUT_AND_KEY_COLUMNS[query])
    assert all(math.isfinite(row[0]) for row in rows)
    assert len({row[1:] for row in rows}) == len(rows)


@parametrize_queries(*OUTPUT_AND_KEY_COLUMNS)
@WITH_HISTORY_TABLES
def test_outputs_on_historical_data_are_varied_and_finite(query, result):
    outputs = values(result, OUTPUT_AND_KEY_COLUMNS[query][0])
    assert len(set(outputs)) > 10 and all(map(math.isfinite, outputs))
