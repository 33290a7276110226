"""Small cases whose rows were worked out by hand, at the ties, nulls and inclusive ends of each query's rules."""

import math
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pyarrow as pa
import pytest

from lanewatch.operators.broker import LAG, READ_OFFSET, UNDER_REPLICATED, WRITE_OFFSET
from lanewatch.operators.delays import KEY
from lanewatch.plans.scratch import temporary_scratch
from lanewatch.queries import (
    alerting,
    broker_health,
    exported,
    hubs,
    ingest,
    lanes,
    outliers,
    shipments,
    tracking,
    upkeep,
    volumes,
)
from tests.builders import NOW, at, message, scan, write_tables
from tests.compare import assert_same_rows


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    rows: list[tuple]
    where: str = "true"


def at_minute(number: float):
    return at(minutes=number)


def events(key: str | None, flags: str, when=NOW) -> list[dict]:
    """An event for each flag: D is delayed, a dot is on time and ? is unknown."""
    return [
        {
            KEY: key,
            "hub_id": key,
            "event_ts": when,
            "is_delayed": {"D": True, ".": False}.get(it),
        }
        for it in flags
    ]


def make_scans(shipment: str, *steps: tuple[str, str, float], **plan) -> list[dict]:
    return [
        scan(shipment, hub, status, at_minute(number), **plan)
        for hub, status, number in steps
    ]


def make_alert(key: str | None, rate: float | None, when=NOW, **columns) -> dict:
    return {KEY: key, "delay_rate": rate, "last_event_ts": when, **columns}


def make_gps_point(
    number: float, lat: float = 50.0, speed: float = 60.0, **columns
) -> dict:
    usual = {
        "device_id": "d",
        "shipment_id": "s",
        "lat": lat,
        "lon": 0.0,
        "speed_kmh": speed,
        "heading_deg": 0.0,
    }
    return usual | {"event_ts": at_minute(number)} | columns


def sample(metric: str, seconds: float, value: float | None, **labels) -> dict:
    return {
        "metric": metric,
        "instance_name": "i",
        "sample_ts": at(seconds=seconds),
        "sample_value": value,
        **labels,
    }


def make_route(name: str, hubs: list[str | None]) -> dict:
    return {"route_id": name, "hubs": hubs, "total_eta_minutes": 600}


def make_feature_tables(*parts: list[dict]) -> dict[str, list[dict]]:
    return {"shipment_features": [row for part in parts for row in part]}


MICROSECOND_IN_MINUTES = 1 / 60_000_000
KM_PER_DEGREE = math.radians(6371)
# Alerts at the 10th event (1 in 10), recovers at the 11th (1 in 11) and alerts again from the 12th.
INTERMITTENT_DELAY_PATTERN = "D.........?D."
HOP_TABLES = make_feature_tables(
    make_scans("p", ("A", "DELAYED", 0), ("B", "DELAYED", 10), ("A", "AT_HUB", 99)),
    make_scans("q", ("A", "AT_HUB", 0), ("A", "DELAYED", 5), ("B", "AT_HUB", 30)),
    make_scans("r", ("C", "DELAYED", 0), ("B", "AT_HUB", 0), ("", "AT_HUB", 1)),
)

CASES: dict[Callable, Case] = {
    hubs.hub_risk_history: Case(
        {
            "shipment_alerts": [
                make_alert("k", 0.1, at(days=-7)),
                make_alert("k", 0.3),
                make_alert("k", math.nan),
                make_alert(None, 0.9),
            ]
        },
        [
            ("k", at(days=-7), 1, 0.1, 0.1, 0.0, "low"),
            ("k", at(days=-7, hours=1), 1, 0.1, 0.1, 0.0, "low"),
            ("k", NOW, 1, 0.3, 0.2, 0.5, "critical"),
            ("k", at(hours=1), 1, 0.3, 0.3, 0.0, "low"),
        ],
    ),
    outliers.anomaly_history: Case(
        make_feature_tables(
            *(events(key, "?") for key in "abcd"),
            events("e", "DD", at_minute(5 - MICROSECOND_IN_MINUTES)),
            events("a", "D", at_minute(5)),
        ),
        [(NOW, "e", 2, 1.0, 5, 0.2, 0.4, 2.0)],
    ),
    outliers.hub_incidents: Case(
        make_feature_tables(
            *(events("A", "." * 30, at(hours=hour)) for hour in (24, 26)),
            *(events("A", "D" * 10, at(hours=hour)) for hour in (0, 2)),
            events("A", "?", at(hours=1)),
            events("always delayed", "D" * 99),
        ),
        [("A", NOW, at(hours=3), 21, 20, 5.0, 20 * math.log(4) - 15)],
    ),
    alerting.alert_episodes: Case(
        make_feature_tables(
            events(None, INTERMITTENT_DELAY_PATTERN), events("short", "D" * 9)
        ),
        [
            (None, 10, 10, 1, 0.1, NOW, 11, NOW),
            (None, 12, 13, 2, 2 / 12, NOW, None, None),
        ],
    ),
    alerting.alert_threshold_backtest: Case(
        make_feature_tables(
            events(None, INTERMITTENT_DELAY_PATTERN), events("k", "DD.........")
        ),
        [(10, 0.1, 5, 2, 3, 2), (10, 0.2, 1, 1, 1, 0), (10, 0.3, 0, 0, 0, 0)]
        + [
            (least, threshold, 0, 0, 0, 0)
            for least in (30, 100)
            for threshold in (0.1, 0.2, 0.3)
        ],
    ),
    alerting.event_time_replay_diff: Case(
        make_feature_tables(
            events("k", "D", None),
            events("k", "." * 9),
            events("k", ".", at_minute(-MICROSECOND_IN_MINUTES)),
        ),
        [("k", 11, 1, 1, 0, 1)],
    ),
    alerting.alert_loss_audit: Case(
        {
            "shipment_alerts": [
                make_alert("k", 0.5, total_events=total, delayed_events=delayed)
                for total, delayed in [
                    (5, 2),
                    (12, 2),
                    (5, 2),
                    (30, 3),
                    (30, 4),
                    (None, 1),
                ]
            ]
        },
        [("k", 5, 1, 1, len([10, 11, *range(13, 21)]))],
    ),
    volumes.delay_rollup: Case(
        make_feature_tables(
            make_scans(
                "s", ("A", "DELAYED", -MICROSECOND_IN_MINUTES), ("A", "AT_HUB", -1)
            ),
            [{"shipment_id": "", "route_id": "R"}],
        ),
        [
            (False, True, False, None, "R", None, 3, 1, 1 / 3, 1),
            (True, True, False, date(2025, 3, 14), "R", None, 2, 1, 0.5, 1),
            (True, True, False, None, "R", None, 1, 0, 0.0, 0),
        ],
        where="by_route AND NOT by_hub",
    ),
    volumes.rolling_delay_series: Case(
        make_feature_tables(
            events("A", "D?", at(days=-14, hours=-23)),
            events("A", ".", at_minute(-MICROSECOND_IN_MINUTES)),
            events("A", "D"),
            events("", "D"),
        ),
        [("A", at(days=-14), 0, 0, 2, 0.5), ("A", at(hours=-1), 1, 0, 1, 0.0)],
        where="events_24h > 0 OR delay_rate_24h IS NOT NULL",
    ),
    shipments.shipment_journeys: Case(
        make_feature_tables(
            make_scans("tied", ("A", "CREATED", 0), eta=1),
            make_scans(
                "tied", ("B", "DELAYED", 0), ("C", "DELIVERED", 0), route="other"
            ),
            make_scans(
                "reversed",
                ("A", "CREATED", 1),
                ("B", "DELIVERED", 0),
                (None, "CANCELLED", 2),
            ),
            [scan("tied", "D", "CANCELLED", None), scan("", "A", "CREATED", NOW)],
        ),
        [
            ("tied", "R", 1, NOW, NOW, False, 0.0, "DELIVERED", "C", NOW, 3, 1),
            (
                "reversed",
                "R",
                600,
                at_minute(1),
                NOW,
                True,
                None,
                "CANCELLED",
                None,
                at_minute(2),
                3,
                0,
            ),
        ],
    ),
    shipments.route_eta_adherence: Case(
        make_feature_tables(
            *(
                make_scans(
                    f"s{took}",
                    ("A", "CREATED", 0),
                    ("B", "DELIVERED", took),
                    route=None,
                )
                for took in (-1, 0, 600, 600.5, 700)
            ),
            make_scans(
                "no baseline", ("A", "CREATED", 0), ("B", "DELIVERED", 5), eta=0
            ),
        ),
        [(None, 4, 0.5, 600.0, 700.0)],
    ),
    shipments.overdue_shipments: Case(
        make_feature_tables(
            make_scans("due now", ("A", "CREATED", -600)),
            make_scans(
                "overdue", ("A", "CREATED", -600.5), ("B", "AT_HUB", 9), ("C", None, 9)
            ),
            make_scans(
                "cancelled later", ("A", "CREATED", -700), ("A", "CANCELLED", 5)
            ),
        ),
        [("overdue", "R", at_minute(-0.5), 0.5, None, "C", at_minute(9))],
    ),
    shipments.hub_dwell_times: Case(
        make_feature_tables(
            make_scans(
                "p",
                ("A", "IN_TRANSIT", 0),
                ("A", "AT_HUB", 0),
                ("B", "AT_HUB", 10),
                ("B", "OUT_FOR_DELIVERY", 40),
            ),
            make_scans(
                "q",
                ("A", "AT_HUB", 0),
                ("A", "AT_HUB", 5),
                ("A", "IN_TRANSIT", 10),
                ("C", "IN_TRANSIT", 19),
                ("C", "AT_HUB", 20),
            ),
        ),
        [
            ("A", 2, 0, 0.0, 10.0, 0.0),
            ("B", 1, 0, 30.0, 30.0, 3.0),
            ("C", 0, 1, None, None, None),
        ],
    ),
    shipments.status_transitions: Case(
        make_feature_tables(
            make_scans(
                "s",
                ("A", None, 0),
                ("A", "AT_HUB", 0),
                ("A", "", 0),
                ("A", "AT_HUB", 4),
                ("A", "AT_HUB", 6),
                ("A", "", 7),
            )
        ),
        [
            ("unknown", "AT_HUB", 1, 1.0, 0.0),
            ("AT_HUB", "AT_HUB", 2, 2 / 3, 2.0),
            ("AT_HUB", "unknown", 1, 1 / 3, 1.0),
        ],
    ),
    shipments.open_shipment_risk: Case(
        make_feature_tables(
            make_scans(
                "s",
                ("A", "AT_HUB", 0),
                ("B", "AT_HUB", 0),
                ("C", "DELIVERED", MICROSECOND_IN_MINUTES),
            ),
            make_scans("astray", ("X", "AT_HUB", 0)),
        )
        | {
            "shipment_alerts": [
                make_alert("R:C", 0.3, at_minute(-60)),
                make_alert("R:C", 0.1, at(days=-7)),
                make_alert("R:B", 0.9, at_minute(MICROSECOND_IN_MINUTES)),
            ]
        }
        | {"route_catalog": [make_route("R", ["A", "B", None, "C", "B"])]},
        [
            ("s", 4, "R", "B", "C", 0.3, 0.5, "critical"),
            ("s", 5, "R", "B", "B", None, None, None),
        ],
    ),
    lanes.lane_transit_times: Case(
        HOP_TABLES, [("A", "B", 2, 10.0, 30.0), ("B", "C", 1, 0.0, 0.0)]
    ),
    lanes.delay_carryover: Case(
        HOP_TABLES, [("A", "B", 2, 2, 0.5, None), ("B", "C", 1, 0, None, 1.0)]
    ),
    tracking.gps_status_enrichment: Case(
        make_feature_tables(
            make_scans(
                "s",
                ("A", "AT_HUB", 0),
                ("B", None, 0),
                ("C", "AT_HUB", MICROSECOND_IN_MINUTES),
            ),
            make_scans("", ("A", "AT_HUB", -1)),
        )
        | {
            "gps_points": [
                make_gps_point(-MICROSECOND_IN_MINUTES),
                make_gps_point(0),
                make_gps_point(0, shipment_id=""),
                make_gps_point(0, seq=2),
            ]
        },
        [
            (
                1,
                "s",
                at_minute(-MICROSECOND_IN_MINUTES),
                50.0,
                0.0,
                None,
                None,
                None,
                None,
            ),
            (2, "s", NOW, 50.0, 0.0, "R", "B", None, NOW),
            (3, "", NOW, 50.0, 0.0, None, None, None, None),
        ],
    ),
    tracking.gps_dropouts: Case(
        {
            "gps_points": [
                make_gps_point(0),
                make_gps_point(60.5),
                make_gps_point(30, lat=math.nan),
                make_gps_point(45, shipment_id="t"),
                make_gps_point(999, device_id=""),
            ]
        },
        [("d", "s", at_minute(30), at_minute(60.5), 30.5)],
    ),
    tracking.gps_trip_distance: Case(
        {
            "gps_points": [
                make_gps_point(0, 50),
                make_gps_point(30, 0),
                make_gps_point(60, 51),
                make_gps_point(60, 80),
                make_gps_point(61, 90),
                make_gps_point(62, 90.1),
            ]
        },
        [("s", 3, 1, NOW, at_minute(61), KM_PER_DEGREE)],
    ),
    tracking.gps_stops: Case(
        {
            "gps_points": [
                make_gps_point(0, 51, 0),
                make_gps_point(0),
                make_gps_point(5, speed=-1),
                make_gps_point(15, 52, 4.9),
                make_gps_point(20, speed=5),
                make_gps_point(21, speed=0),
            ]
        },
        [("s", NOW, at_minute(15), 2, 51.0, 0.0)],
    ),
    tracking.hub_geofence_visits: Case(
        make_feature_tables(make_scans("s", ("A", "AT_HUB", 0), ("A", "IN_TRANSIT", 2)))
        | {"route_catalog": [make_route("R", ["A", "B"])]}
        | {
            "gps_points": [
                make_gps_point(0, 50),
                make_gps_point(1, 50.002),
                *(
                    make_gps_point(5, 50.001 + km / KM_PER_DEGREE, shipment_id="t")
                    for km in (-0.999, 1.001)
                ),
            ]
        },
        [
            ("s", "A", 50.001, 0.0, 2, NOW, at_minute(1), True),
            ("t", "A", 50.001, 0.0, 1, at_minute(5), at_minute(5), False),
        ],
    ),
    ingest.ingest_throughput: Case(
        {
            "shipment_messages": [
                message(b"abc", "t", at_minute(60 - MICROSECOND_IN_MINUTES)),
                message(None, "t", at_minute(60)),
            ],
            "gps_messages": [message(b"de", "t", at_minute(7.5))],
        },
        [
            ("t", NOW, 2, 5, 2 / 3600, at_minute(7), 1),
            ("t", at_minute(60), 1, 0, 1 / 3600, at_minute(60), 1),
        ],
    ),
    exported.platform_metric_history: Case(
        make_feature_tables(
            events("k", "D", at(seconds=-15)),
            events("k", "D", at_minute(-0.25 + MICROSECOND_IN_MINUTES)),
            events("k", "D", at_minute(MICROSECOND_IN_MINUTES)),
        ),
        [
            (when, "shipments_delayed_total", "", "unknown", "k", "", total)
            for when, total in ((at(seconds=-15), 1.0), (NOW, 2.0))
        ],
        where="metric = 'shipments_delayed_total'",
    ),
    broker_health.metric_series: Case(
        {
            "metric_samples": [
                *[sample(LAG, -900, None, topic="t")] * 2,
                sample(WRITE_OFFSET, 0, math.nan, topic="t", partition_no="3"),
                *(
                    sample(metric, seconds, 1.0)
                    for metric, seconds in (
                        (LAG, -901),
                        (LAG, 1),
                        (UNDER_REPLICATED, 0),
                    )
                ),
            ]
        },
        [
            (LAG, "i", None, "t", None, at_minute(-15), " | t", None),
            (WRITE_OFFSET, "i", None, "t", "3", NOW, "t | p3", math.nan),
        ],
    ),
    broker_health.metric_totals: Case(
        {
            "metric_samples": [
                sample(LAG, seconds, value, topic=str(value))
                for seconds, value in [
                    (0, 5.0),
                    (0, 5.0),
                    (0, -1.0),
                    (0, None),
                    (60, None),
                    (120, math.nan),
                    (120, 1.0),
                ]
            ]
        },
        [
            (LAG, "i", NOW, 4.0, 2),
            (LAG, "i", at_minute(1), None, 0),
            (LAG, "i", at_minute(2), math.nan, 2),
        ],
    ),
    broker_health.metric_status: Case(
        {
            "metric_samples": [
                *(
                    sample(LAG, seconds, value)
                    for seconds, value in [(0, 100.0), (-15, 1.0), (1, 1.0)]
                ),
                *(
                    sample(LAG, seconds, value, topic="")
                    for seconds, value in [(-6000, 25.0), (-15, None), (0, math.nan)]
                ),
                sample(LAG, 0, -1.0, topic="t"),
            ]
        },
        [
            ("i", None, None, None, NOW, 100.0, "red"),
            ("i", None, "", None, at_minute(-100), 25.0, "orange"),
            ("i", None, "t", None, NOW, -1.0, "green"),
        ],
    ),
    broker_health.offset_rates: Case(
        {
            "metric_samples": [
                sample(READ_OFFSET, seconds, value)
                for seconds, value in [
                    (-100, 10.0),
                    (0, 60.0),
                    (0, 60.0),
                    (50, -1.0),
                    (100, 30.0),
                    (200, math.inf),
                    (300, 30.0),
                ]
            ]
        },
        [
            (READ_OFFSET, "i", None, None, None, NOW, 80.0, 0.4, 1),
            (READ_OFFSET, "i", None, None, None, at_minute(5), 0.0, 0.0, 0),
        ],
    ),
    broker_health.lag_breach_episodes: Case(
        {
            "metric_samples": [
                sample(LAG, 60 * number, lag)
                for number, lag in enumerate([25.0, math.nan, 100.0, 24.9, 99.9])
            ]
            * 2
        },
        [
            ("i", None, None, None, NOW, at_minute(3), 2, 100.0, "red"),
            ("i", None, None, None, at_minute(4), None, 1, 99.9, "orange"),
        ],
    ),
    broker_health.scrape_gaps: Case(
        {
            "metric_samples": [
                sample(LAG, -22.5, 1.0),
                sample(WRITE_OFFSET, 0, None),
                sample(LAG, 60, 1.0),
                sample(LAG, 60, 1.0),
            ]
        },
        [("i", NOW, at_minute(1), 1.0, 3)],
    ),
    upkeep.stored_table_audit: Case(
        make_feature_tables(
            make_scans("s", ("A", "DELAYED", 0)),
            [scan("s", "A", "delayed", NOW) | {"is_delayed": True, KEY: "R:a"}, {}],
        )
        | {
            "shipment_alerts": [
                make_alert("k", rate, total_events=total, delayed_events=1)
                for rate, total in [(0.1, 10), (math.nan, 10), (0.5, 0)]
            ]
        },
        [
            ("shipment_features", check, 1, 3)
            for check in (
                "missing_field",
                "key_mismatch",
                "unknown_status",
                "flag_mismatch",
            )
        ]
        + [
            ("shipment_alerts", check, failed, 3)
            for check, failed in {
                "missing_field": 3,
                "key_mismatch": 0,
                "rate_mismatch": 2,
                "below_threshold": 1,
            }.items()
        ],
    ),
    upkeep.route_conformance: Case(
        make_feature_tables(
            [
                scan("s", hub, "AT_HUB", NOW, eta=eta)
                for hub, eta in [("A", 600), ("b", None), (None, 1)]
            ],
            [{}],
        )
        | {
            "route_catalog": [
                make_route("R", ["A", "B", "B", None]),
                make_route("idle", ["A"]),
            ]
        },
        [
            ("R", True, 3, 2, 1, 1),
            ("idle", True, 0, 0, 0, 1),
            (None, False, 1, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[Callable, Future]:
    folder = tmp_path_factory.mktemp("cases")

    @temporary_scratch()
    def run(query: Callable, case: Case) -> pa.Table:
        return (
            query(spark, write_tables(folder / query.__name__, **case.tables))
            .filter(case.where)
            .toArrow()
        )

    with ThreadPoolExecutor(5) as pool:
        return {query: pool.submit(run, query, case) for query, case in CASES.items()}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_worked_case(results, query):
    result = results[query].result()
    assert_same_rows(
        result,
        [dict(zip(result.column_names, row, strict=True)) for row in CASES[query].rows],
    )


def test_anomalies_come_with_the_highest_score_first_and_ties_by_key(spark, tmp_path):
    """The mean rate is a half, and the squared deviations of the 40 keys add up to 10 / 16."""
    flags = {"mildly high": "DDD.", "z low": "..", "mildly low": "D...", "y high": "DD"}
    flags |= {f"usual {number}": "D." for number in range(36)}
    tables = make_feature_tables(
        *(events(key, pattern, at_minute(-5)) for key, pattern in flags.items()),
        events("too new", "D"),
    )
    ranked = (
        outliers.delay_anomalies(spark, write_tables(tmp_path, **tables))
        .select(KEY, "anomaly_score")
        .collect()
    )
    assert [key for key, _ in ranked] == [
        "y high",
        "z low",
        "mildly high",
        "mildly low",
    ]
    assert [score for _, score in ranked] == pytest.approx([4, 4, 2, 2])
