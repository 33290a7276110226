"""Small edge-case tables with nulls, ties, duplicates, outlier timestamps, NaN, and a hot key in about a third of rows.

All data is synthetic, including the intentionally corrupted messages.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta

from lanewatch.operators import broker
from lanewatch.schemas import ALERT_TOPIC, FEATURE_TOPIC, GPS_TOPIC, RAW_TOPIC, STATUSES
from tests.builders import EPOCH, at, gps_frame, message, shipment_frame

HUBS = ["A", "B", "C", "D", "E", "a", "A ", "É", "É", "～", "\U0001f69a", "B:C", ""]
ROUTES = ["R1", "R2", "R3", "R1:B", "unknown", 'two\n"lines"\\n', ""]
SHIPMENTS = ["hot", *(f"s{i}" for i in range(60)), "S1", "x" * 3000, ""]
OUTLIER_TIMESTAMPS = [
    EPOCH,
    EPOCH - timedelta(milliseconds=500),
    datetime(1500, 1, 1, tzinfo=UTC),
    at(days=9000),
]
METRICS = sorted({panel.metric for panel in (*broker.CHARTS, *broker.TILES.values())})


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def build(self) -> dict[str, list[dict]]:
        return {
            "shipment_features": self._numbered(
                self._with_copies([self._feature() for _ in range(1200)])
            ),
            "shipment_alerts": self._numbered(
                self._with_copies([self._alert() for _ in range(600)])
            ),
            "gps_points": self._with_copies(
                self._numbered(self._with_copies([self._point() for _ in range(900)]))
            ),
            "metric_samples": self._with_copies(self._samples()),
            "shipment_messages": self._numbered(
                self._resent([self._shipment_message() for _ in range(700)])
            ),
            "gps_messages": self._numbered(
                self._resent([self._gps_message() for _ in range(400)])
            ),
            "processed_messages": self._numbered(
                self._resent([self._json_message() for _ in range(600)])
            ),
            "route_catalog": [
                {
                    "route_id": "R1",
                    "hubs": ["A", "B", "C", "D"],
                    "total_eta_minutes": 600,
                },
                {
                    "route_id": "R2",
                    "hubs": ["D", None, "A", "E", "A", "A", "É"],
                    "total_eta_minutes": 90,
                },
                {
                    "route_id": "idle",
                    "hubs": ["C", "B", "never seen"],
                    "total_eta_minutes": -1,
                },
                {"route_id": "", "hubs": [], "total_eta_minutes": 0},
            ],
        }

    def _one_in(self, n: int) -> bool:
        return self._random.randrange(n) == 0

    def _skewed(self, choices: list):
        return choices[0] if self._one_in(3) else self._random.choice(choices)

    def _with_nulls(self, row: dict) -> dict:
        return {
            name: None if self._one_in(25) else value for name, value in row.items()
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self._random.sample(rows, len(rows) // 10) + rows[:1] * 40

    def _resent(self, messages: list[dict]) -> list[dict]:
        delays = [timedelta(0), timedelta(0), timedelta(minutes=3), timedelta(hours=7)]
        duplicates = self._with_copies(messages)[len(messages) :]
        return messages + [
            {**m, "broker_ts": m["broker_ts"] + self._random.choice(delays)}
            for m in duplicates
        ]

    def _numbered(self, rows: list[dict]) -> list[dict]:
        """Assign shuffled sequence numbers with large gaps, both int64 limits and values that collide as doubles."""
        adjacent_seqs = [2**62 + offset for offset in range(len(rows) // 2)]
        seqs = [
            -(2**63),
            2**63 - 1,
            *adjacent_seqs,
            *self._random.sample(range(-(10**6), 10**12), len(rows)),
        ][: len(rows)]
        self._random.shuffle(seqs)
        return [{**row, "seq": seq} for row, seq in zip(rows, seqs, strict=True)]

    def _time(self) -> datetime:
        if self._one_in(40):
            return self._random.choice(OUTLIER_TIMESTAMPS)
        step = self._random.choice(
            [timedelta(seconds=10), timedelta(minutes=15), timedelta(hours=8)]
        )
        jitter = timedelta(milliseconds=self._random.choice([0, 0, 0, 1, -1]))
        return at() - step * self._random.randint(-2, 42) + jitter

    def _place(self) -> dict:
        route, hub = (
            ("R1", "A")
            if self._one_in(3)
            else (self._skewed(ROUTES), self._random.choice(HUBS))
        )
        return {
            "route_id": route,
            "hub_id": hub,
            "route_hub_key": "" if self._one_in(40) else f"{route}:{hub}",
        }

    def _feature(self) -> dict:
        common_statuses = [
            "AT_HUB",
            "IN_TRANSIT",
            "AT_HUB",
            "CREATED",
            "DELAYED",
            "OUT_FOR_DELIVERY",
            "AT_HUB",
        ]
        status = self._random.choice(
            [*STATUSES, "DELIVERED", "unknown", "delayed", ""]
            if self._one_in(4)
            else common_statuses
        )
        row = {
            **self._place(),
            "shipment_id": self._skewed(SHIPMENTS),
            "status": status,
            "event_ts": self._time(),
            "eta_baseline_minutes": self._skewed([600, 90, 20_000, 0, -1, 2**31 - 1]),
            "is_delayed": status == "DELAYED" and not self._one_in(8),
        }
        return self._with_nulls(row)

    def _alert(self) -> dict:
        total_events = self._random.choice([-1, 0, 9, 10, 40, 2**31 - 1])
        delayed_events = self._random.randrange(10)
        route_hub = self._place()
        delay_rate = self._random.choice(
            [delayed_events / (total_events or 1), self._random.random(), 0.0]
        )
        if route_hub["hub_id"] == "B" and self._one_in(4):
            delay_rate = self._random.choice([math.nan, math.inf])
        row = {
            **route_hub,
            "alert_type": self._skewed(["HIGH_DELAY_RATE", ""]),
            "delay_rate": delay_rate,
            "total_events": total_events,
            "delayed_events": delayed_events,
            "last_shipment_id": self._skewed(SHIPMENTS),
            "last_status": self._random.choice(STATUSES),
            "last_event_ts": self._time(),
        }
        return self._with_nulls(row)

    def _point(self) -> dict:
        centre = self._random.choice(
            [(0.0, 0.0), (51.2, 1.024), (51.2, 1.024), (-33.9, 179.99)]
        )
        lat, lon = (coord + self._random.randint(-12, 12) * 0.0011 for coord in centre)
        if self._one_in(15):
            lat, lon = self._random.choice(
                [
                    (0.0, 0.0),
                    (math.nan, 1.0),
                    (91.0, 0.0),
                    (90.0, -180.0),
                    (1.0, math.inf),
                ]
            )
        return {
            "device_id": self._skewed(["hot", "d1", "d2", "D1", ""]),
            "shipment_id": self._skewed([*SHIPMENTS[:8], "never scanned", ""]),
            "lat": lat,
            "lon": lon,
            "speed_kmh": self._skewed(
                [0.0, 1.5, 4.99, 5.0, 80.0, -1.0, math.nan, math.inf]
            ),
            "heading_deg": 511.0,
            "event_ts": self._time(),
        }

    def _samples(self) -> list[dict]:
        samples = {}
        for _ in range(1500):
            labels = {
                "metric": self._skewed([broker.LAG, *METRICS, "other"]),
                "instance_name": self._skewed(["east", "East"]),
                "consumer_group": self._skewed(["sink", "", None]),
                "topic": self._skewed([None, "100%s", "sink"]),
                "partition_no": self._skewed(["0", None]),
                "sample_ts": at(seconds=-150 * self._random.randint(-1, 20)),
            }
            value = self._random.choice(
                [0.0, 1.0, 24.5, 25.0, 99.0, 100.0, 4e9, -1.0, None, math.nan, math.inf]
            )
            samples[tuple(labels.values())] = {**labels, "sample_value": value}
        return list(samples.values())

    def _arrival(self, event_ts: datetime) -> datetime:
        if event_ts in OUTLIER_TIMESTAMPS:
            return at(hours=-self._random.randrange(48))
        lag_minutes = self._random.choice([0, 0, 1, 10, 15, -90, 24 * 60, 25 * 60])
        return event_ts + timedelta(
            minutes=lag_minutes, microseconds=self._random.choice([0, 0, 1])
        )

    def _sometimes_damaged(self, payload: bytes) -> bytes | None:
        if not self._one_in(6):
            return payload
        truncate_at = self._random.randrange(len(payload))
        return self._random.choice(
            [
                None,
                b"",
                payload[:5],
                payload[:truncate_at],
                b"\x01" + payload[1:],
                payload * 2,
                payload[:7] + b"\xff" * 12,
            ]
        )

    def _shipment_message(self) -> dict:
        route_hub, event_ts = self._place(), self._time()
        frame = shipment_frame(
            self._skewed(SHIPMENTS),
            route_hub["route_id"],
            route_hub["hub_id"],
            self._random.choice([*STATUSES, "AT_HUB", "AT_HUB", 7]),
            event_ts,
            self._skewed([600, -(2**31)]),
            self._skewed(["scanner", "tms", ""]),
        )
        return message(self._sometimes_damaged(frame), arrived=self._arrival(event_ts))

    def _gps_message(self) -> dict:
        point = self._point()
        return message(
            self._sometimes_damaged(gps_frame(*point.values())),
            GPS_TOPIC,
            self._arrival(point["event_ts"]),
        )

    def _json_message(self) -> dict:
        topic, fields = (
            (ALERT_TOPIC, self._alert())
            if self._one_in(2)
            else (FEATURE_TOPIC, self._feature())
        )
        if self._one_in(3):
            edge_case_values = [
                "0.25",
                "false",
                "n/a",
                "",
                7,
                7.0,
                2**31,
                True,
                [],
                {"a": 1},
                "2025-03-01 08:05Z",
                "2025-02-30",
            ]
            fields[self._random.choice([*fields, "delay_rate", "extra"])] = (
                self._random.choice(edge_case_values)
            )
        payload = json.dumps(
            fields, default=datetime.isoformat, ensure_ascii=self._one_in(2)
        ).encode()
        return message(
            self._sometimes_damaged(payload),
            RAW_TOPIC if self._one_in(20) else topic,
            self._time(),
        )
