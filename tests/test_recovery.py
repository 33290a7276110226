"""Test that streaming jobs produce exactly-once output regardless of crashes and micro-batch boundaries."""

from datetime import timedelta
from functools import partial
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lanewatch import commands
from lanewatch.jobs.backfill import backfill
from lanewatch.operators.messages import parse_json
from lanewatch.queries import streams
from lanewatch.schemas import (
    ALERT_SCHEMA,
    ALERT_TOPIC,
    FEATURE_SCHEMA,
    FEATURE_TOPIC,
    GPS_POINT_SCHEMA,
    RAW_TOPIC,
    REJECTED_MESSAGE_SCHEMA,
)
from lanewatch.sources.folders import OwnedFolder
from lanewatch.sources.stored import load, read_table, stream_table
from lanewatch.sources.tables import AppendTable
from lanewatch.sources.topics import read_topics, rejects_table, stream_topics
from lanewatch.streaming import replay
from lanewatch.streaming.landing import start_gps_ingest
from lanewatch.streaming.partition_merge import PARTITIONED_MESSAGE_SCHEMA, merged_table
from lanewatch.streaming.processor import ProcessorOutputs, start_processor
from lanewatch.streaming.replay import Replay
from lanewatch.streaming.runner import DRAIN, run_until
from lanewatch.streaming.running_rates import start_burst_signals, start_delay_stats
from tests import by_hand
from tests.builders import NOW, at, message, read_rows, scan, shipment_frame, make_df
from tests.by_hand import select_columns
from tests.compare import assert_same_rows, collect_records, values
from tests.conftest import parametrize_queries


class SimulatedCrash(Exception):
    pass


def replay_through_a_crash(start_job, *inputs: Replay) -> None:
    """Replay the inputs until the job crashes, then resume it. More input arrives in between, as in production."""
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        replay.run_replay(start_job, *inputs)
    replay.run_replay(start_job, *inputs)


@parametrize_queries(
    streams.timeseries_sink,
    streams.stream_metrics_exporter,
    streams.stream_delay_stats,
    streams.stream_online_anomalies,
    streams.stream_hub_windows,
    streams.stream_closed_windows,
    streams.stream_drop_resends,
    streams.stream_gps_shipment_join,
    streams.stream_shipment_tracker,
    streams.stream_device_sessions,
    streams.stream_kpi_overview,
)
@pytest.mark.parametrize("tables", ["odd"])
def test_crash_between_write_and_commit_does_not_change_output(
    spark, data_dir, monkeypatch, query, result
):
    """The recovered run must match `result` even though it also uses different micro-batch boundaries."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    pending_crashes = {1}

    def foreach_batch_with_crash(writer, write_batch):
        def write_then_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id in pending_crashes:
                pending_crashes.remove(batch_id)
                raise SimulatedCrash

        return original_foreach_batch(writer, write_then_crash)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    monkeypatch.setattr(streams, "run_replay", replay_through_a_crash)
    monkeypatch.setattr(replay, "_MIN_SLICES", 4)
    assert_same_rows(query(spark, data_dir), result)


def test_processor_recovers_all_outputs_after_one_sink_fails(
    spark, odd_dir, tmp_path, monkeypatch
):
    outputs = ProcessorOutputs(
        *(str(tmp_path / f"output{index}") for index in range(6))
    )
    original_append = AppendTable.append
    pending_crashes = {(outputs.alert_table, 1)}

    def append_or_crash(table, rows, batch_id):
        if (table.folder.path, batch_id) in pending_crashes:
            pending_crashes.clear()
            raise SimulatedCrash
        original_append(table, rows, batch_id)

    monkeypatch.setattr(AppendTable, "append", append_or_crash)
    source = Replay(load(spark, odd_dir, "shipment_messages"))
    replay_through_a_crash(
        partial(start_processor, source.stream, outputs, tmp_path / "checkpoint"),
        source,
    )

    messages = read_rows(odd_dir, "shipment_messages")
    features = select_columns(
        by_hand.expected_features(messages), "seq", *FEATURE_SCHEMA.names
    )
    rejected = select_columns(
        (row for row in by_hand.decode_messages(messages) if row["error"]),
        *REJECTED_MESSAGE_SCHEMA.names,
    )
    assert_same_rows(
        read_topics(spark, outputs.raw, [RAW_TOPIC]),
        [{**row, "topic": RAW_TOPIC} for row in messages],
    )
    assert_same_rows(rejects_table(spark, outputs.rejects).read(), rejected)
    for name, table_path, json_path, topic, schema, expected in (
        (
            "shipment_features",
            outputs.feature_table,
            outputs.feature_json,
            FEATURE_TOPIC,
            FEATURE_SCHEMA,
            features,
        ),
        (
            "shipment_alerts",
            outputs.alert_table,
            outputs.alert_json,
            ALERT_TOPIC,
            ALERT_SCHEMA,
            by_hand.expected_alerts(features),
        ),
    ):
        for df in (
            read_table(spark, name, table_path),
            parse_json(read_topics(spark, json_path, [topic]), schema),
        ):
            assert_same_rows(df.select("seq", *schema.names), expected, tolerance=0)


def test_outputs_cannot_share_a_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of its own"):
        ProcessorOutputs(raw=str(tmp_path), rejects=str(tmp_path)).open(spark)


def test_graceful_shutdown_flushes_pending_input(spark, odd_dir, tmp_path):
    source = Replay(load(spark, odd_dir, "gps_messages"), slices=2)
    stop_event = Event()

    def start_job(every):
        query = start_gps_ingest(
            source.stream,
            tmp_path / "points",
            tmp_path / "rejects",
            tmp_path / "checkpoint",
            every,
        )
        query.processAllAvailable()
        source.deliver()
        stop_event.set()
        return query

    source.deliver()
    run_until(stop_event, start_job, timedelta(seconds=2))
    decoded = by_hand.decode_messages(
        read_rows(odd_dir, "gps_messages"), GPS_POINT_SCHEMA
    )
    ingested = [
        (seq, None)
        for seq in values(read_table(spark, "gps_points", tmp_path / "points"), "seq")
    ]
    rejected = values(rejects_table(spark, tmp_path / "rejects").read(), "seq", "error")
    assert sorted(ingested + rejected) == [
        (row["seq"], row["error"]) for row in decoded
    ]


def test_new_checkpoint_is_not_treated_as_first_batch_retry(spark, odd_dir, tmp_path):
    source = Replay(load(spark, odd_dir, "gps_messages"), slices=2)
    start_job = partial(
        start_gps_ingest,
        source.stream,
        tmp_path / "points",
        tmp_path / "rejects",
        every=DRAIN,
    )
    source.deliver()
    start_job(tmp_path / "checkpoint").awaitTermination()
    source.deliver()
    with pytest.raises(StreamingQueryException, match="ForeignCheckpoint"):
        start_job(tmp_path / "another").awaitTermination()


def fail_next_publish(monkeypatch, path_suffix: str) -> None:
    """Inject a `SimulatedCrash` into the next publish whose target path ends with `path_suffix`."""
    original_publish = OwnedFolder.publish
    pending_crashes = [path_suffix]

    def publish_or_crash(staged, target):
        if pending_crashes and target.path.endswith(path_suffix):
            raise SimulatedCrash(pending_crashes.pop())
        original_publish(staged, target)

    monkeypatch.setattr(OwnedFolder, "publish", publish_or_crash)


@pytest.fixture
def live(tmp_path) -> ProcessorOutputs:
    raw, rejects, features, alerts = (
        str(tmp_path / name) for name in ("raw", "rejects", "features", "alerts")
    )
    return ProcessorOutputs(raw, rejects, feature_table=features, alert_table=alerts)


def assert_processed_exactly_once(
    spark, outputs: ProcessorOutputs, messages: list[dict]
) -> None:
    expected = select_columns(
        by_hand.expected_features(messages), "seq", *FEATURE_SCHEMA.names
    )
    assert_same_rows(
        read_table(spark, "shipment_features", outputs.feature_table).drop(
            "event_date"
        ),
        expected,
    )
    assert_same_rows(
        read_table(spark, "shipment_alerts", outputs.alert_table).drop("event_date"),
        by_hand.expected_alerts(expected),
    )
    assert rejects_table(spark, outputs.rejects).read().count() == len(messages) - len(
        expected
    )


def test_backfill_retry_overwrites_partial_output(spark, odd_dir, live, monkeypatch):
    messages = load(spark, odd_dir, "shipment_messages")
    fail_next_publish(monkeypatch, "alerts/_history/version=0")
    with pytest.raises(SimulatedCrash):
        backfill(messages, live.feature_table, live.alert_table, live.rejects)
    backfill(messages, live.feature_table, live.alert_table, live.rejects)
    assert_processed_exactly_once(spark, live, collect_records(messages))


def test_crashed_stream_resumes_after_backfill(
    spark, odd_dir, live, tmp_path, monkeypatch
):
    source = Replay(load(spark, odd_dir, "shipment_messages"))
    targets = (live.feature_table, live.alert_table, live.rejects)
    start_job = partial(
        start_processor, source.stream, live, tmp_path / "checkpoint", every=DRAIN
    )
    source.deliver()
    fail_next_publish(monkeypatch, "alerts/batch=0")
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        start_job().awaitTermination()
    with pytest.raises(ValueError, match="the log ends before"):
        backfill(source.delivered().orderBy("seq").limit(1), *targets)

    source.deliver()
    fail_next_publish(monkeypatch, "alerts/_history/version=0")
    with pytest.raises(SimulatedCrash):
        backfill(source.delivered(), *targets)
    with pytest.raises(StreamingQueryException, match="a backfill was cut short"):
        start_job().awaitTermination()
    backfill(source.delivered(), *targets)

    source.deliver()
    start_job().awaitTermination()
    messages = read_rows(odd_dir, "shipment_messages")
    assert_processed_exactly_once(spark, live, messages)
    assert read_topics(spark, live.raw).count() == len(messages)
    with pytest.raises(ValueError, match="has been backfilled"):
        stream_table(spark, "shipment_alerts", live.alert_table)


def test_unsorted_batch_recovers_from_crash_with_changed_commit_limit(
    spark, odd_dir, live, tmp_path, monkeypatch
):
    messages = load(spark, odd_dir, "shipment_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "inbox"))
    start_job = partial(
        start_processor,
        stream_topics(spark, tmp_path / "inbox"),
        live,
        tmp_path / "checkpoint",
        every=DRAIN,
    )
    fail_next_publish(monkeypatch, "alerts/batch=1")
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        start_job(commit_rows=messages.count() // 3 + 1).awaitTermination()
    start_job(commit_rows=None).awaitTermination()
    assert_processed_exactly_once(spark, live, collect_records(messages))
    assert sorted(path.name for path in (tmp_path / "alerts").glob("batch=*")) == [
        "batch=0",
        "batch=1",
        "batch=2",
    ]


@pytest.mark.parametrize(
    "start",
    [start_processor, start_delay_stats, start_burst_signals],
    ids=lambda job: job.__name__,
)
def test_out_of_order_batch_fails_before_any_write(spark, live, tmp_path, start):
    name, target = (
        ("shipment_messages", live)
        if start is start_processor
        else ("shipment_features", live.raw)
    )

    def run_batch(seq: int) -> None:
        row = {"seq": seq, **message(shipment_frame()), **scan("s", "H", "AT_HUB", NOW)}
        make_df(spark, name, [row]).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        start(
            stream_table(spark, name, tmp_path / "inbox"),
            target,
            tmp_path / "checkpoint",
            every=DRAIN,
        ).awaitTermination()

    run_batch(5)
    with pytest.raises(
        StreamingQueryException, match="seq 4 of 'R:H' came after seq 5"
    ):
        run_batch(4)
    assert not [*tmp_path.rglob("batch=1"), *tmp_path.rglob("version=1")]


def test_merge_waits_for_slowest_partition_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    merge_args = (
        spark,
        str(tmp_path / "log"),
        2,
        *(str(tmp_path / name) for name in ("checkpoint", "events", "rejects")),
    )

    def run_batch(*message_specs: tuple[int, int, int]) -> None:
        rows = [
            (
                minute,
                "topic",
                shipment_frame() if minute != 4 else None,
                NOW,
                partition,
                offset,
                at(minutes=minute),
            )
            for partition, offset, minute in message_specs
        ]
        spark.createDataFrame(rows, PARTITIONED_MESSAGE_SCHEMA).write.mode(
            "append"
        ).parquet(str(tmp_path / "log"))
        commands.merge_partitions(*merge_args, every=DRAIN).awaitTermination()

    def read_merged_rows() -> list[tuple]:
        return values(
            merged_table(spark, tmp_path / "events").read(),
            "key_position",
            "partition_no",
            "seq",
        )

    run_batch((1, 0, 1), (1, 1, 3), (1, 2, 4), (1, 3, 9), (0, 0, 3))
    assert read_merged_rows() == [(1, 1, 1), (2, 0, 3)]
    fail_next_publish(monkeypatch, "counts/version=1")
    with pytest.raises(StreamingQueryException, match="SimulatedCrash"):
        run_batch((1, 2, 4), (0, 0, 3), (0, 1, 3), (0, 2, 5), (0, 2, 5))
    commands.finish_merge(*merge_args)
    assert read_merged_rows() == [
        (1, 1, 1),
        (2, 0, 3),
        (3, 0, 3),
        (4, 1, 3),
        (5, 0, 5),
        (6, 1, 9),
    ]
    assert values(
        rejects_table(spark, tmp_path / "rejects").read(), "seq", "error"
    ) == [(4, "too_short")]
    with pytest.raises(StreamingQueryException, match="declared complete"):
        run_batch((0, 3, 6))
