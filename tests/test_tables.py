"""Tests for stored tables: retried and failed writes, partition pruning, JDBC and Kafka record conversion."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lanewatch.functions.times import parse_timestamp
from lanewatch.jobs.delay_state import delay_state_table, merge_load
from lanewatch.jobs.refresh import gauges_table, refresh_gauges
from lanewatch.operators.anomalies import hub_window_stats
from lanewatch.operators.delays import KEY
from lanewatch.operators.messages import to_json_messages
from lanewatch.queries import upkeep
from lanewatch.schemas import ALERT_TOPIC, FEATURE_SCHEMA, MESSAGE_SCHEMA, make_schema
from lanewatch.sources import tables, topics
from lanewatch.sources.folders import Folder
from lanewatch.sources.stored import append_target, open_append_table, load, read_table
from lanewatch.sources.tables import (
    AppendTable,
    ForeignCheckpoint,
    SnapshotTable,
    StateTable,
    UpsertTable,
)
from lanewatch.streaming.runner import DRAIN, persist_stream
from lanewatch.streaming.takeover import SerialTable
from tests.builders import NOW, at, message, scan, make_df
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    run_sql,
    values,
)

ID_SCHEMA = make_schema(id=LongType())


def with_read_failure(df):
    """Return `df` with a filter that raises when any row is evaluated."""
    return df.filter(F.assert_true(F.rand() < 0).isNull())


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path / "numbers", ID_SCHEMA)
    assert table.read().isEmpty()
    table.append(spark.range(2), 0)
    with pytest.raises(SparkRuntimeException):
        table.append(spark.range(50, 60).union(with_read_failure(spark.range(1))), 1)
    table.append(spark.range(1, 3), 1)
    table.append(spark.range(1, 3), 1)
    assert (
        values(table.read(), "id")
        == values(spark.read.parquet(table.folder.path), "id")
        == [0, 1, 1, 2]
    )


def test_tables_reject_foreign_checkpoint(spark, tmp_path):
    append_table = AppendTable(spark, tmp_path / "a", ID_SCHEMA)
    state_table = StateTable(spark, tmp_path / "b", ID_SCHEMA)
    for batch_id in (0, 1):
        append_table.append(spark.range(1), batch_id)
    with pytest.raises(ForeignCheckpoint):
        append_table.append(spark.range(5), 0)
    with pytest.raises(ForeignCheckpoint):
        state_table.before(3)


def test_snapshot_expires_only_versions_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_VERSIONS_KEPT", 2)
    SnapshotTable(spark, tmp_path, ID_SCHEMA).replace(spark.range(9))
    snapshot = SnapshotTable(spark, tmp_path, ID_SCHEMA)
    for row_count in (3, 2, 1):
        snapshot.replace(spark.range(row_count))
    assert snapshot.folder.numbers(tables.VERSION) == [0, 2, 3]
    assert values(snapshot.read(), "id") == [0]


def test_retaining_two_state_versions_allows_last_batch_replay(spark, tmp_path):
    state_table = StateTable(spark, tmp_path, ID_SCHEMA, versions_kept=2)
    for batch_id in range(3):
        state_table.replace(spark.range(batch_id + 1), batch_id)
    assert state_table.folder.numbers(tables.VERSION) == [1, 2]
    assert values(state_table.before(2), "id") == [0, 1]


def test_upserts_and_deletes_apply_across_compactions(spark, tmp_path):
    table = UpsertTable(
        spark,
        tmp_path,
        make_schema(id=LongType(), value=LongType()),
        ["id"],
        check_every=2,
    )
    batches, expected = [
        {1: 1, 2: 1},
        {2: 2, 3: 2},
        {1: None},
        {1: 4, 3: None},
        {2: 5},
    ], {}
    for batch_id, batch in enumerate(batches):
        batch_df = spark.createDataFrame(list(batch.items()), "id long, value long")
        for _ in ("first try", "repeat"):
            table.upsert(
                batch_df.withColumn(tables.DELETED, F.col("value").isNull()), batch_id
            )
        assert values(table.read(before=batch_id), "id", "value") == sorted(
            expected.items()
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
    assert values(table.read(), "id", "value") == sorted(expected.items())
    assert (tmp_path / "merged" / "version=3").exists()


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ID_SCHEMA, ["id"], check_every=1)
    for batch_id, row_count in enumerate([50_000, 1, 1]):
        table.upsert(spark.range(row_count), batch_id)
    assert [path.name for path in (tmp_path / "merged").glob("version=*")] == [
        "version=0"
    ]
    assert table.read().count() == 50_000


def test_time_filter_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path):
    timestamps = [at(days=-3), at(minutes=-1), None]
    features = make_df(
        spark,
        "shipment_features",
        [scan("s", "H", "DELAYED", event_ts) for event_ts in timestamps],
    )
    append_target(spark, "shipment_features", tmp_path).append(features, 0)
    stored_df = read_table(spark, "shipment_features", tmp_path)
    assert values(stored_df, "event_date") == [
        None,
        date(2025, 3, 12),
        date(2025, 3, 14),
    ]

    stats = hub_window_stats(stored_df, NOW)
    assert values(stats, "event_count") == [1]
    plan_fields = dict(
        line.split(": ", 1)
        for line in get_physical_plan(stats).splitlines()
        if ": " in line
    )
    assert ">= 2025-03-14" in plan_fields["PartitionFilters"]
    assert "GreaterThanOrEqual(event_ts" in plan_fields["PushedFilters"]
    assert "shipment_id" not in plan_fields["ReadSchema"]


def test_compaction_supersedes_old_batches_and_includes_late_events(
    spark, tmp_path, monkeypatch
):
    table = open_append_table(spark, "shipment_features", tmp_path)
    day_offsets = [-2, -2, -1, -2, 0]
    rows = [
        {"seq": seq, **scan("s", "H", "AT_HUB", at(days=day))}
        for seq, day in enumerate(day_offsets)
    ]
    for batch_id, row in enumerate(rows):
        for _ in ("first try", "repeat"):
            table.append(make_df(spark, "shipment_features", [row]), batch_id)
            if batch_id in (2, 3):
                table.compact()
    with pytest.raises(ForeignCheckpoint):
        table.append(make_df(spark, "shipment_features", rows), 3)

    listed_labels = []
    original_numbers = Folder.numbers
    monkeypatch.setattr(
        Folder,
        "numbers",
        lambda folder, label: listed_labels.append(label)
        or original_numbers(folder, label),
    )
    stored_df = read_table(spark, "shipment_features", tmp_path)
    assert_same_rows(stored_df.drop("event_date"), rows)
    assert tables.BATCH not in listed_labels
    assert sorted(file.split("/")[-3] for file in stored_df.inputFiles()) == [
        "batch=4",
        "version=0",
        "version=0",
        "version=1",
    ]


def test_out_of_range_timestamps_round_trip(spark, tmp_path):
    timestamp_strings = ["0001-01-01T00:00+01:00", "9999-12-31T23:59:59.999999-01:00"]
    features = make_df(
        spark, "shipment_features", [{"status": text} for text in timestamp_strings]
    )
    parsed_df = features.withColumn("event_ts", parse_timestamp(F.col("status")))
    append_target(spark, "shipment_features", tmp_path).append(parsed_df, 0)
    stored_df = read_table(spark, "shipment_features", tmp_path).select(
        "seq", F.col("event_ts").cast("string")
    )
    assert values(stored_df, "seq", "event_ts") == [
        (1, "0000-12-31 23:00:00"),
        (2, "+10000-01-01 00:59:59.999999"),
    ]


def test_append_target_rejects_snapshot_table(spark, tmp_path):
    SnapshotTable(spark, tmp_path, ID_SCHEMA).replace(spark.range(1))
    with pytest.raises(ValueError, match="replaced by a batch job"):
        append_target(spark, "shipment_features", tmp_path)


def test_gauge_refresh_drops_stale_keys_and_preserves_data_on_failure(spark, tmp_path):
    features = make_df(spark, "shipment_features", [{}])
    alerts = make_df(spark, "shipment_alerts", [{KEY: "stays"}, {KEY: "goes"}])
    refresh_gauges(features, alerts, tmp_path)
    refresh_gauges(features, alerts.filter("seq = 1"), tmp_path)
    with pytest.raises(SparkRuntimeException):
        refresh_gauges(features, with_read_failure(alerts), tmp_path)
    assert set(values(gauges_table(spark, tmp_path).read(), KEY)) == {"", "stays"}


def test_merge_load_handles_duplicate_overlapping_and_failed_loads(
    spark, odd_dir, tmp_path
):
    features = load(spark, odd_dir, "shipment_features")
    state_table = delay_state_table(spark, tmp_path)
    first_load = features.filter(F.col("seq") < 2**62 + 100)
    merge_load(first_load, tmp_path)
    state_after_first_load = collect_records(state_table.read())
    merge_load(first_load, tmp_path)
    with pytest.raises(SparkRuntimeException):
        merge_load(with_read_failure(features), tmp_path)
    assert_same_rows(state_table.read(), state_after_first_load)
    merge_load(features.filter(F.col("seq") >= 2**62), tmp_path)
    assert_same_rows(
        state_table.read(), run_sql(odd_dir, upkeep.DELAY_STATE_UPSERT_SQL)
    )


@pytest.fixture
def database_url(spark, tmp_path) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in Spark's JVM (no server or open port)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def test_jdbc_retry_completes_partially_written_batch(spark, database_url):
    rows = [
        {KEY: "k", "delay_rate": rate, "last_event_ts": at(microseconds=1)}
        for rate in (0.5, 0.5, 0.25)
    ]
    alerts = make_df(spark, "shipment_alerts", [*rows, {}, {KEY: "", "hub_id": "É'"}])
    table = append_target(spark, "shipment_alerts", database_url)
    table.append(alerts.limit(0), 0)
    assert table.read().isEmpty()
    table.append(alerts.filter("seq = 2"), 1)
    table.append(alerts, 1)
    assert_same_rows(table.read(), alerts)


def test_jdbc_table_with_serial_id_loads_but_rejects_default_append(
    spark, database_url
):
    features = make_df(spark, "shipment_features", [scan("s", "H", "AT_HUB", NOW), {}])
    features.withColumnRenamed("seq", "id").write.jdbc(
        database_url, "shipment_features"
    )
    assert_same_rows(load(spark, database_url, "shipment_features"), features)
    with pytest.raises(ValueError, match="append-to-existing"):
        append_target(spark, "shipment_features", database_url).append(features, 0)


@pytest.mark.parametrize("in_database", [False, True], ids=["folder", "database"])
def test_serial_table_continues_existing_id_sequence(
    spark, database_url, tmp_path, in_database
):
    def make_features(*rows):
        return make_df(
            spark,
            "shipment_features",
            [{"seq": seq, "hub_id": hub} for seq, hub in rows],
        )

    location = database_url if in_database else str(tmp_path / "table")
    existing_df = make_features((7, "old")).toDF("id", *FEATURE_SCHEMA.names)
    if in_database:
        existing_df.write.jdbc(location, "shipment_features")
    else:
        existing_df.write.parquet(location)
    table = SerialTable(spark, "shipment_features", location, tmp_path / "checkpoint")
    for batch_id, batch_df in (
        (0, make_features((90, "b"), (-5, "a"))),
        (0, make_features((90, "b"), (-5, "a"))),
        (1, make_features((91, "b"))),
    ):
        table.append(batch_df, batch_id)
    assert table.read().columns == existing_df.columns
    assert values(table.read(), "id", "hub_id") == [
        (7, "old"),
        (8, "a"),
        (9, "b"),
        (10, "b"),
    ]


def test_serial_table_rejects_incompatible_schema(spark, tmp_path):
    make_df(spark, "shipment_features", [{}]).withColumn(
        "status", F.lit(1)
    ).write.parquet(str(tmp_path / "table"))
    with pytest.raises(ValueError, match="id, seq, status"):
        SerialTable(
            spark, "shipment_features", tmp_path / "table", tmp_path / "checkpoint"
        )


def test_kafka_positions_map_to_unique_increasing_sequence_numbers(spark):
    positions = [
        (topic, partition, offset)
        for offset in (0, 1, 2**44)
        for topic in "ab"
        for partition in (0, 2**14 - 1)
    ]
    records = spark.createDataFrame(
        positions, "topic string, partition int, offset long"
    )
    records = records.withColumns(
        {
            "value": F.concat_ws(" ", *records.columns).cast("binary"),
            "timestamp": F.lit(NOW),
        }
    )
    null_headers = F.lit(None).cast("array<struct<key string, value binary>>")
    messages = topics.from_kafka_records(
        records.withColumn("headers", null_headers), ["b", "a"]
    )
    seq_payload_pairs = values(messages, "seq", "payload")
    assert [payload.decode() for _, payload in seq_payload_pairs] == [
        " ".join(map(str, position)) for position in positions
    ]


def test_kafka_round_trip_preserves_seq_and_deduplicates_replayed_batch(spark):
    alerts = make_df(
        spark, "shipment_alerts", [{KEY: "R:A"}, {KEY: "R:B"}, {KEY: "R:A"}]
    ).withColumn("broker_ts", F.lit(NOW))
    published_df = to_json_messages(alerts, ALERT_TOPIC, [KEY])
    records = topics.to_kafka_records(published_df)
    assert values(records, "key") == ["R:A", "R:A", "R:B"]
    kafka_metadata = {
        "partition": F.lit(0),
        "offset": F.monotonically_increasing_id(),
        "timestamp": F.lit(NOW),
    }
    received_df = topics.from_kafka_records(
        records.union(records).withColumns(kafka_metadata), [ALERT_TOPIC]
    )
    assert_same_rows(topics.deduplicate_messages(received_df), published_df)


def test_stream_deduplicates_across_batches_regardless_of_message_age(spark, tmp_path):
    source, sink = (
        AppendTable(spark, tmp_path / name, MESSAGE_SCHEMA)
        for name in ("log", "unique")
    )
    messages = [message(b"a"), message(b"a"), message(b"late", arrived=at(days=-900))]
    for batch_id, batch in enumerate([messages[:2], messages]):
        source.append(make_df(spark, "shipment_messages", batch), batch_id)
        stream = topics.deduplicate_messages(
            topics.stream_topics(spark, source.folder.path)
        )
        persist_stream(
            stream, sink.append, tmp_path / "checkpoint", DRAIN
        ).awaitTermination()
    assert values(sink.read(), "seq") == [1, 2, 3]


def test_kafka_subscriptions_start_from_the_earliest_offset():
    assert topics.kafka_options("kafka://one:9092,two:9092", ["a", "b"]) == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
