"""Slow, row-by-row reference implementations of the jobs, for results that cannot be expressed in SQL."""

import io
import json
import math
import re
import struct
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from operator import itemgetter

from lanewatch.schemas import (
    ALERT_MESSAGE_SCHEMA,
    ALERT_TOPIC,
    FEATURE_SCHEMA,
    FEATURE_TOPIC,
    GPS_POINT_SCHEMA,
    SHIPMENT_EVENT_SCHEMA,
    STATUSES,
)
from tests.builders import EPOCH

KEY = "route_hub_key"
DAY = timedelta(hours=24)


def _read_bytes(body: io.BytesIO, size: int) -> bytes:
    data = body.read(size) if size >= 0 else b""
    if len(data) != size:
        raise ValueError("cut short")
    return data


def _read_varint(body: io.BytesIO, bits: int = 64) -> int:
    unsigned = 0
    for position in range(10):
        (byte,) = _read_bytes(body, 1)
        unsigned += (byte & 0x7F) << 7 * position
        if byte < 0x80 and unsigned < 2**bits:
            return -(unsigned + 1) // 2 if unsigned & 1 else unsigned // 2
        if byte < 0x80:
            break
    raise ValueError("too large")


def _read_field(body: io.BytesIO, name: str, type_name: str):
    if name == "status":
        return dict(enumerate(STATUSES))[_read_varint(body, 32)]
    readers = {
        "string": lambda: _read_bytes(body, _read_varint(body)).decode(),
        "timestamp": lambda: EPOCH + timedelta(milliseconds=_read_varint(body)),
        "integer": lambda: _read_varint(body, 32),
        "double": lambda: struct.unpack("<d", _read_bytes(body, 8))[0],
        "float": lambda: struct.unpack("<f", _read_bytes(body, 4))[0],
    }
    return readers[type_name]()


def decode(payload: bytes | None, schema=SHIPMENT_EVENT_SCHEMA) -> dict:
    null_fields = dict.fromkeys(schema.names)
    if payload is None or len(payload) < 6:
        return {**null_fields, "error": "too_short"}
    if payload[0]:
        return {**null_fields, "error": "bad_magic"}
    body = io.BytesIO(payload[5:])
    try:
        return {
            **{
                f.name: _read_field(body, f.name, f.dataType.typeName()) for f in schema
            },
            "error": None,
        }
    except (ValueError, KeyError, OverflowError):
        return {**null_fields, "error": "bad_body"}


def select_columns(rows, *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def decode_messages(messages: list[dict], schema=SHIPMENT_EVENT_SCHEMA) -> list[dict]:
    return [
        {**m, **decode(m["payload"], schema)}
        for m in sorted(messages, key=itemgetter("seq"))
    ]


def events(messages: list[dict], schema=SHIPMENT_EVENT_SCHEMA) -> list[dict]:
    return [row for row in decode_messages(messages, schema) if not row["error"]]


def expected_features(messages: list[dict]) -> list[dict]:
    return [
        {
            **event,
            "shipment_id": event["shipment_id"] or None,
            "is_delayed": event["status"] == "DELAYED",
            KEY: event["route_id"] + ":" + event["hub_id"],
        }
        for event in events(messages)
    ]


def _with_delay_history(rows: list[dict]):
    """Yield each row in arrival order, with its key's delay flags up to and including that row."""
    flags_by_key = defaultdict(list)
    for row in sorted(rows, key=itemgetter("seq")):
        flags_by_key[row[KEY]].append(bool(row["is_delayed"]))
        yield row, flags_by_key[row[KEY]]


def expected_alerts(
    rows: list[dict], min_events: int = 10, threshold: float = 0.10
) -> list[dict]:
    return [
        {
            **{name: row[name] for name in ("seq", "route_id", "hub_id", KEY)},
            **{
                f"last_{name}": row[name]
                for name in ("shipment_id", "status", "event_ts")
            },
            "alert_type": "HIGH_DELAY_RATE",
            "delay_rate": sum(flags) / len(flags),
            "total_events": len(flags),
            "delayed_events": sum(flags),
        }
        for row, flags in _with_delay_history(rows)
        if len(flags) >= min_events and sum(flags) / len(flags) >= threshold
    ]


def expected_bursts(rows: list[dict]) -> list[dict]:
    bursts, ewma = [], defaultdict(float)
    for row, flags in _with_delay_history(rows):
        key, rate = row[KEY], sum(flags) / len(flags)
        ewma[key] = 0.9 * ewma[key] + 0.1 * flags[-1]
        if len(flags) >= 10 and 0 < rate < 1:
            z = (ewma[key] - rate) / math.sqrt(rate * (1 - rate) / 19)
            stats = {
                "total_events": len(flags),
                "delay_rate": rate,
                "recent_rate": ewma[key],
                "z": z,
            }
            bursts += [{"seq": row["seq"], KEY: key, **stats}] * (z > 1.5 - 1e-9)
    return bursts


def expected_closed_windows(messages: list[dict]) -> list[dict]:
    rows = expected_features(messages)
    window_size = timedelta(minutes=5)
    allowed_lateness = timedelta(minutes=10)
    last_arrival = max((row["broker_ts"] for row in rows), default=None)
    windows = defaultdict(list)
    for row in rows:
        end = EPOCH + ((row["event_ts"] - EPOCH) // window_size + 1) * window_size
        if row["broker_ts"] <= end + allowed_lateness < last_arrival:
            windows[row[KEY], end].append(row["is_delayed"])
    return [
        {
            KEY: key,
            "window_start": end - window_size,
            "window_end": end,
            "event_count": len(flags),
            "delay_rate": sum(flags) / len(flags),
        }
        for (key, end), flags in windows.items()
    ]


def _drop_late_events(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["broker_ts"] - row["event_ts"] <= DAY]


def expected_deduplicated_events(messages: list[dict]) -> list[dict]:
    first_seen = {}
    for row in sorted(
        _drop_late_events(events(messages)), key=itemgetter("broker_ts", "seq")
    ):
        first_seen.setdefault(itemgetter(*SHIPMENT_EVENT_SCHEMA.names)(row), row)
    return select_columns(first_seen.values(), "seq", *SHIPMENT_EVENT_SCHEMA.names)


def expected_positions(
    shipment_messages: list[dict], gps_messages: list[dict]
) -> list[dict]:
    points = _drop_late_events(events(gps_messages, GPS_POINT_SCHEMA))
    return [
        {
            **{
                name: event[name]
                for name in ("shipment_id", "hub_id", "status", "event_ts")
            },
            "event_seq": event["seq"],
            "gps_seq": point["seq"],
            "gps_ts": point["event_ts"],
            "lat": point["lat"],
            "lon": point["lon"],
        }
        for event in _drop_late_events(events(shipment_messages))
        for point in points
        if event["shipment_id"] == point["shipment_id"] != ""
        and timedelta(0)
        <= event["event_ts"] - point["event_ts"]
        <= timedelta(minutes=30)
    ]


def _reject_json_constant(constant: str):
    raise ValueError(constant)


def parse_json_object(payload: bytes | None) -> dict | str:
    """Parse `payload` as a JSON object, or return an error code if it is not one."""
    try:
        value = json.loads(
            (payload or b"").decode(), parse_constant=_reject_json_constant
        )
    except ValueError:
        return "bad_json"
    return value if isinstance(value, dict) else "not_object"


def instant(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    try:
        timestamp = datetime.fromisoformat(
            text if text and re.fullmatch(pattern, text, re.ASCII) else ""
        )
    except ValueError:
        return None
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _matches_type(value, type_name: str) -> bool:
    if type_name == "integer" and type(value) is int:
        return -(2**31) <= value < 2**31
    allowed_types = {
        "string": [str],
        "timestamp": [str],
        "boolean": [bool],
        "double": [int, float],
        "integer": [],
    }
    return value is None or type(value) in allowed_types[type_name]


def classify_message(message: dict) -> tuple[str, dict]:
    """Return a message's outcome and, if it is accepted, its typed fields."""
    schemas_by_topic = {
        FEATURE_TOPIC: ("feature", FEATURE_SCHEMA),
        ALERT_TOPIC: ("alert", ALERT_MESSAGE_SCHEMA),
    }
    if message["topic"] not in schemas_by_topic:
        return "other_topic", {}
    outcome, schema = schemas_by_topic[message["topic"]]
    parsed = parse_json_object(message["payload"])
    field_types = {f.name: f.dataType.typeName() for f in schema}
    if isinstance(parsed, str):
        return parsed, {}
    if not all(
        _matches_type(parsed.get(name), type_name)
        for name, type_name in field_types.items()
    ):
        return "wrong_type", {}
    converters = {
        "timestamp": instant,
        "double": lambda value: None if value is None else float(value),
    }
    return outcome, {
        name: converters.get(type_name, lambda value: value)(parsed.get(name))
        for name, type_name in field_types.items()
    }


def _rate(value) -> float | None:
    is_number = type(value) in (int, float) or (
        type(value) is str and re.fullmatch(r"-?\d+(\.\d+)?(e-?\d+)?", value)
    )
    return float(value) if is_number else None


def expected_message_metrics(messages: list[dict]) -> list[dict]:
    series = Counter()
    for message in sorted(messages, key=itemgetter("seq")):
        parsed, is_feature = (
            parse_json_object(message["payload"]),
            message["topic"] == FEATURE_TOPIC,
        )
        if isinstance(parsed, str) or message["topic"] not in (
            FEATURE_TOPIC,
            ALERT_TOPIC,
        ):
            continue
        labels = [
            parsed.get(name)
            for name in ("route_id", "hub_id", "status" if is_feature else "alert_type")
        ]
        is_delayed = parsed.get("is_delayed") if is_feature else None
        if not all(
            _matches_type(label, "string") for label in labels
        ) or not _matches_type(is_delayed, "boolean"):
            continue
        *route_hub, detail = (label or "unknown" for label in labels)
        series[
            "shipments_total" if is_feature else "alerts_total", *route_hub, detail
        ] += 1.0
        if is_delayed:
            series["shipments_delayed_total", *route_hub, ""] += 1.0
        if not is_feature and _rate(parsed.get("delay_rate")) is not None:
            series["route_hub_delay_rate", *route_hub, ""] = _rate(parsed["delay_rate"])
    columns = ("metric", "route_id", "hub_id", "detail", "metric_value")
    return [
        dict(zip(columns, (*labels, value), strict=True))
        for labels, value in series.items()
    ]


def parse_prometheus_sample(line: str) -> tuple[str, dict, float]:
    """Parse a line in the Prometheus text format into its metric name, labels and value."""
    label_pattern = r'(\w+)=("(?:[^"\\\n]|\\["\\n])*"),?'
    match = re.fullmatch(
        rf"(?P<metric>\w+)(?P<labels>\{{(?:{label_pattern})+\}})? (?P<value>\S+)", line
    )
    labels = {
        name: json.loads(text, strict=False)
        for name, text in re.findall(label_pattern, match["labels"] or "")
    }
    return match["metric"], labels, float(match["value"])


def shortest_path_costs(edges: dict[tuple, float]) -> dict[tuple, float]:
    """Compute all-pairs shortest path costs from `{(source, target): cost}` using Floyd-Warshall."""
    costs = dict(edges)
    nodes = {node for pair in edges for node in pair}
    for via in nodes:
        for source in (node for node in nodes if (node, via) in costs):
            for target in (node for node in nodes if (via, node) in costs):
                candidate_cost = costs[source, via] + costs[via, target]
                costs[source, target] = min(
                    costs.get((source, target), math.inf), candidate_cost
                )
    return {
        (source, target): cost
        for (source, target), cost in costs.items()
        if source != target
    }


def find_connected_components(cells: set[tuple[int, int]]) -> list[set]:
    """Group cells into 8-connected components (sharing a side or corner) using flood fill."""
    unvisited, components = set(cells), []
    while unvisited:
        component = [unvisited.pop()]
        for y, x in component:
            neighbors = unvisited & {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            }
            unvisited -= neighbors
            component.extend(neighbors)
        components.append(set(component))
    return components
