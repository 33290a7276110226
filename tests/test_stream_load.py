"""Test that micro-batch work is distributed across tasks and does not grow with the volume of historical data."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lanewatch.sources.stored import stream_table
from lanewatch.streaming import sessions, windows
from lanewatch.streaming.positions import (
    join_preceding_positions,
    positions_table,
    start_position_join,
)
from lanewatch.streaming.runner import DRAIN, persist_stream
from lanewatch.streaming.state import PARTITION_LAG_SETTING
from tests.builders import (
    EPOCH,
    NOW,
    at,
    gps_frame,
    message,
    scan,
    shipment_frame,
    make_df,
)
from tests.compare import values
from tests.conftest import settings


def append_and_read_stream(spark, folder, table_name: str, rows):
    """Append `rows` to a Parquet table under `folder` and return a streaming DataFrame over it."""
    make_df(spark, table_name, rows).write.mode("append").parquet(
        str(folder / table_name)
    )
    return stream_table(spark, table_name, folder / table_name)


def test_join_distributes_hot_key_across_tasks(spark, tmp_path):
    events = append_and_read_stream(
        spark,
        tmp_path,
        "shipment_features",
        [scan("hot", "A", "AT_HUB", at(minutes=9))] * 400,
    )
    points = append_and_read_stream(
        spark, tmp_path, "gps_points", [{"shipment_id": "hot", "event_ts": NOW}] * 3
    )
    joined_df = join_preceding_positions(
        *(df.withColumn("broker_ts", F.col("event_ts")) for df in (events, points))
    )
    joined_rows = []

    def collect_with_partition_ids(batch_df, _):
        joined_rows.extend(
            batch_df.select("event_seq", "gps_seq", F.spark_partition_id()).collect()
        )

    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        persist_stream(
            joined_df, collect_with_partition_ids, tmp_path / "checkpoint", DRAIN
        ).awaitTermination()
    assert len(joined_rows) == len({row[:2] for row in joined_rows}) == 1200
    assert len(Counter(partition_id for _, _, partition_id in joined_rows)) >= 3


def run_join_batch(spark, folder, events, points) -> int:
    """Resume the join with new input and return the number of rows retained in its state.

    `events` and `points` contain `(seq, shipment_id, event_ts, broker_ts)` tuples.
    """

    def append_messages(table_name: str, build_frame, records):
        rows = [
            {
                "seq": seq,
                **message(
                    build_frame(shipment=shipment_id, when=event_ts), arrived=broker_ts
                ),
            }
            for seq, shipment_id, event_ts, broker_ts in records
        ]
        return append_and_read_stream(spark, folder, table_name, rows)

    streams = append_messages(
        "shipment_messages", shipment_frame, events
    ), append_messages("gps_messages", gps_frame, points)
    query = start_position_join(
        *streams, folder / "pairs", folder / "checkpoint", every=DRAIN
    )
    query.awaitTermination()
    buffer_files = folder.glob(
        f"checkpoint/waiting/version={query.lastProgress.batchId}/*.parquet"
    )
    state_row_count = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    return state_row_count + sum(
        pq.read_metadata(file).num_rows for file in buffer_files
    )


def read_joined_pairs(spark, folder) -> list[tuple[int, int]]:
    return values(
        positions_table(spark, folder / "pairs").read(), "event_seq", "gps_seq"
    )


def test_join_state_holds_one_copy_of_each_record_until_expiry(spark, tmp_path):
    window_end = at(minutes=30)
    last_point_ts = at(days=1)
    last_event_ts = at(days=1, minutes=30)
    assert (
        run_join_batch(spark, tmp_path, [(1, "a", NOW, NOW)], [(1, "a", NOW, NOW)]) == 2
    )
    run_join_batch(
        spark,
        tmp_path,
        [(2, "b", last_event_ts, last_event_ts)],
        [(2, "c", last_point_ts, last_point_ts)],
    )
    events = [
        (3, "a", window_end, last_event_ts),
        (4, "a", NOW, last_event_ts),
        (5, "b", at(days=3), at(days=3)),
    ]
    assert (
        run_join_batch(
            spark,
            tmp_path,
            events,
            [(3, "a", NOW, last_point_ts), (4, "c", at(days=3), at(days=3))],
        )
        == 2
    )
    assert read_joined_pairs(spark, tmp_path) == [(1, 1), (1, 3), (3, 1), (3, 3)]


def test_join_buffers_events_while_gps_stream_is_idle_or_lagging(spark, tmp_path):
    with settings(spark, {PARTITION_LAG_SETTING: "2 days"}):
        run_join_batch(
            spark, tmp_path, [(1, "a", NOW, NOW), (2, "b", at(days=9), at(days=9))], []
        )
        run_join_batch(spark, tmp_path, [], [(1, "c", at(days=3), at(days=3))])
        run_join_batch(spark, tmp_path, [], [(2, "a", NOW, at(days=1))])
    assert read_joined_pairs(spark, tmp_path) == [(1, 2)]


def test_join_emits_each_pair_once_when_shipment_becomes_hot_key(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        run_join_batch(
            spark,
            tmp_path,
            [(seq, "hot", NOW, NOW) for seq in range(10)],
            [(0, "hot", at(minutes=-1), NOW)],
        )
        run_join_batch(
            spark,
            tmp_path,
            [(seq, "hot", NOW, NOW) for seq in range(10, 1200)],
            [(1, "hot", NOW, NOW)],
        )
    assert read_joined_pairs(spark, tmp_path) == [
        (event, point) for event in range(1200) for point in (0, 1)
    ]
    same_batch_pairs = (
        positions_table(spark, tmp_path / "pairs")
        .read()
        .filter("event_seq >= 10 AND gps_seq = 1")
    )
    assert same_batch_pairs.select(F.input_file_name()).distinct().count() >= 3


def test_small_batch_does_not_read_sessions_from_other_dates(spark, tmp_path):
    def run_batch(first_seq: int, *timestamps) -> None:
        rows = [
            {"seq": seq, "device_id": "d", "event_ts": ts}
            for seq, ts in enumerate(timestamps, first_seq)
        ]
        points = append_and_read_stream(spark, tmp_path, "gps_points", rows)
        sessions.start_device_sessions(
            points, tmp_path / "table", tmp_path / "checkpoint", every=DRAIN
        ).awaitTermination()

    run_batch(0, EPOCH, at(days=-5), at(minutes=-20))
    # Temporarily corrupt the files for earlier dates so the next batch fails if it reads them.
    file_backups = {
        file: file.read_bytes()
        for file in (tmp_path / "table").rglob("*.parquet")
        if "2025-03-14" not in str(file)
    }
    for file in file_backups:
        file.write_bytes(b"unreadable")
    run_batch(10, at(minutes=10))
    for file, content in file_backups.items():
        file.write_bytes(content)
    sessions_df = sessions.sessions_table(spark, tmp_path / "table").read()
    assert len(file_backups) == 2
    assert values(sessions_df, "ended_at", "points") == [
        (EPOCH, 1),
        (at(days=-5), 1),
        (at(minutes=10), 2),
    ]


def test_windows_include_late_events_within_allowed_partition_lag(spark, tmp_path):
    with settings(spark, {PARTITION_LAG_SETTING: "1 hour"}):
        for minutes in (50, 1, 200):
            row = message(
                shipment_frame(when=at(minutes=minutes)), arrived=at(minutes=minutes)
            )
            stream_df = append_and_read_stream(
                spark, tmp_path, "shipment_messages", [row]
            )
            windows.start_closed_windows(
                stream_df, tmp_path / "table", tmp_path / "checkpoint", every=DRAIN
            ).awaitTermination()
    assert values(
        windows.closed_windows_table(spark, tmp_path / "table").read(), "window_start"
    ) == [NOW, at(minutes=50)]
