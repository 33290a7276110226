"""End-to-end CLI tests that chain commands through input and output directories, as in deployment."""

import shlex
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewatch import cli
from lanewatch.jobs import refresh
from lanewatch.queries import broker_health, predictions
from lanewatch.schemas import ALERT_SCHEMA, FEATURE_SCHEMA
from lanewatch.sources.stored import read_table
from lanewatch.streaming import monitoring
from tests import by_hand
from tests.builders import read_rows
from tests.by_hand import select_columns
from tests.compare import assert_same_rows, run_sql, values


@pytest.fixture(scope="module")
def inbox(odd_dir, tmp_path_factory):
    """Create an input directory per table, with rows interleaved across three files to simulate out-of-order arrival."""
    input_dir = tmp_path_factory.mktemp("inbox")
    for name in (
        "shipment_messages",
        "gps_messages",
        "shipment_features",
        "shipment_alerts",
        "gps_points",
    ):
        table = pq.read_table(f"{odd_dir}/{name}.parquet").sort_by("seq")
        (input_dir / name).mkdir()
        for part in range(3):
            pq.write_table(
                table.take(list(range(part, len(table), 3))),
                input_dir / name / f"{part}.parquet",
            )
    return input_dir


@pytest.fixture
def run(spark, odd_dir, inbox, tmp_path):
    def run_command(command_line: str) -> None:
        argv = [
            arg.format(tables=odd_dir, inbox=inbox, out=tmp_path)
            for arg in shlex.split(command_line)
        ]
        cli.run(spark, cli.build_parser().parse_args(argv))

    return run_command


def test_separate_jobs_match_combined_job_output(spark, run, odd_dir, tmp_path):
    common_args = (
        "--source {inbox}/shipment_messages --min-events 5 --threshold 0.12 --once"
    )
    run(
        "process-and-store --checkpoint {out}/c0 --raw {out}/raw0 --rejects {out}/r0 --batch-limit 300"
        " --features {out}/shipment_features.parquet --alerts {out}/shipment_alerts.parquet "
        + common_args
    )
    run(
        "process-shipments --checkpoint {out}/c1 --raw {out}/topics/raw --rejects {out}/r1"
        " --feature-json {out}/topics/features --alert-json {out}/topics/alerts "
        + common_args
    )
    run(
        "store-timeseries --source {out}/topics --checkpoint {out}/c2 --rejects {out}/r2"
        " --features {out}/shipment_features --alerts {out}/shipment_alerts --once"
    )
    run(
        "export-metrics --source {out}/topics --checkpoint {out}/c3 --target {out}/metrics --once"
    )
    run("write-counter-text --counters {out}/metrics --target {out}/text")
    run("query kpi_overview --data-dir {out} --output {out}/kpis")

    features = select_columns(
        by_hand.expected_features(read_rows(odd_dir, "shipment_messages")),
        "seq",
        *FEATURE_SCHEMA.names,
    )
    alerts = by_hand.expected_alerts(features, min_events=5, threshold=0.12)
    for name, schema, expected in (
        ("shipment_features", FEATURE_SCHEMA, features),
        ("shipment_alerts", ALERT_SCHEMA, alerts),
    ):
        for table_dir in (tmp_path / name, tmp_path / f"{name}.parquet"):
            assert_same_rows(
                read_table(spark, name, table_dir).select("seq", *schema.names),
                expected,
                tolerance=0,
            )
    assert (tmp_path / "raw0" / "batch=1").exists()
    kpis_df = spark.read.parquet(str(tmp_path / "kpis"))
    assert values(kpis_df, "total_shipments", "total_alerts") == [
        (len(features), len(alerts))
    ]
    metrics_df = monitoring.event_metrics_table(spark, tmp_path / "metrics").read()
    assert sum(
        values(metrics_df.filter("metric = 'alerts_total'"), "metric_value")
    ) == len(alerts)
    counter_lines = [
        line
        for line in read_exposition_lines(tmp_path / "text/version=0")
        if line.startswith("lanewatch_alerts_total")
    ]
    assert sum(float(line.rpartition(" ")[2]) for line in counter_lines) == len(alerts)


STREAM_ARGS = " --checkpoint {out}/checkpoint --once"
FEATURES = " --features {inbox}/shipment_features"
ALERTS = " --alerts {inbox}/shipment_alerts"


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("close-windows", "--source {inbox}/shipment_messages --wait 1h" + STREAM_ARGS),
        ("drop-resends", "--source {inbox}/shipment_messages" + STREAM_ARGS),
        (
            "join-positions",
            "--shipment-source {inbox}/shipment_messages --gps-source {inbox}/gps_messages"
            + STREAM_ARGS,
        ),
        ("track-delay-rates", FEATURES + STREAM_ARGS),
        ("track-bursts", FEATURES + STREAM_ARGS),
        ("track-windows", "--window 1h" + FEATURES + STREAM_ARGS),
        ("track-shipments", FEATURES + STREAM_ARGS),
        ("track-devices", "--points {inbox}/gps_points" + STREAM_ARGS),
        ("track-kpis", FEATURES + ALERTS + STREAM_ARGS),
        ("compact-features", FEATURES),
        ("merge-delay-state", FEATURES),
        ("refresh-gauges", FEATURES + ALERTS),
        (
            "refresh-watch-list",
            FEATURES
            + ALERTS
            + " --routes {tables}/route_catalog.parquet --as-of 2025-03-15",
        ),
    ],
    ids=lambda param: "" if " " in param else param,
)
def test_command_writes_rows_to_target(spark, run, tmp_path, command, options):
    run(f"{command} {options} --target {{out}}/target")
    run(
        f"read-target --command {command} --target {{out}}/target --output {{out}}/rows"
    )
    assert not spark.read.parquet(str(tmp_path / "rows")).isEmpty()


def test_file_source_reads_all_messages_unless_topic_is_specified(
    spark, run, odd_dir, tmp_path
):
    messages = pq.read_table(f"{odd_dir}/gps_messages.parquet")
    (tmp_path / "log").mkdir()
    multi_topic_messages = messages.set_column(
        1, "topic", pa.array(f"topic{i % 2}" for i in range(len(messages)))
    )
    pq.write_table(multi_topic_messages, tmp_path / "log" / "0.parquet")
    for name, topic_arg, expected_count in (
        ("all", "", len(messages)),
        ("one", "--topic topic1", len(messages) // 2),
    ):
        output_args = " ".join(
            f"--{output} {{out}}/{name}/{output}"
            for output in ("points", "rejects", "checkpoint")
        )
        run(f"store-gps --source {{out}}/log {output_args} --once {topic_arg}")
        counts = [
            spark.read.parquet(str(tmp_path / name / output)).count()
            for output in ("points", "rejects")
        ]
        assert sum(counts) == expected_count and all(counts)


def read_exposition_lines(folder) -> list[str]:
    return "".join(file.read_text() for file in sorted(folder.glob("part-*"))).split(
        "\n"
    )


def test_backfill_compaction_and_metric_commands(spark, run, tmp_path):
    table_args = " --features {out}/f --alerts {out}/a"
    run(
        "backfill-tables --source {inbox}/shipment_messages --rejects {out}/r1"
        + table_args
    )
    run("compact-table --name shipment_alerts --table {out}/a")
    run("write-metric-text --target {out}/text" + table_args)
    run("write-metric-text --target {out}/text --prefix depot_" + table_args)
    alert_count = read_table(spark, "shipment_alerts", tmp_path / "a").count()
    lines = read_exposition_lines(tmp_path / "text/version=1")
    assert (
        lines[lines.index("# TYPE depot_shipment_alerts_rows gauge") + 1]
        == f"depot_shipment_alerts_rows {alert_count}.0"
    )

    run(
        "store-metric-history --target {out}/history --first 9000-01-01 --last 9000-01-01T00:20 --step 10m"
        + table_args
    )
    run(
        "chart-metric --history {out}/history --metric alerts_total --as-of 9000-01-01T00:20"
        " --summed --output {out}/chart"
    )
    assert values(spark.read.parquet(str(tmp_path / "chart")), "metric_value") == [
        alert_count,
        alert_count,
    ]


def test_dashboard_refresh_replaces_previous_output(spark, run, odd_dir, tmp_path):
    command = (
        "refresh-dashboard --samples {tables}/metric_samples.parquet --target {out}"
    )
    run(command + " --as-of 2025-03-14T23:30 --lookback 1h")
    run(command + " --as-of 2025-03-15T01:00+01:00")
    assert_same_rows(
        refresh.tiles_table(spark, tmp_path).read(),
        run_sql(odd_dir, broker_health.BROKER_DASHBOARD_SQL),
    )
    assert_same_rows(
        refresh.charts_table(spark, tmp_path).read(),
        run_sql(odd_dir, broker_health.METRIC_SERIES_SQL),
    )


@pytest.mark.parametrize(
    ("train", "line"),
    [
        (predictions.next_hub_delay_model, "score-visits --since 2025-03-11"),
        (predictions.delivery_time_model, "score-deliveries --since 2025-03-11"),
        (
            predictions.learned_telemetry_anomalies,
            "score-journeys --points {inbox}/gps_points",
        ),
    ],
    ids=["visits", "deliveries", "journeys"],
)
def test_saved_model_reproduces_scores(spark, run, odd_dir, tmp_path, train, line):
    expected_df = train(spark, odd_dir, model=str(tmp_path / "model"))
    run(line + FEATURES + " --model {out}/model --output {out}/scores")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "scores")).select(*expected_df.columns),
        expected_df,
    )


def test_query_prints_rows_to_stdout(run, capsys):
    run("query top_delays --data-dir {tables} --limit 2")
    stdout_lines = capsys.readouterr().out.splitlines()
    assert [line.split("|")[1].strip() for line in stdout_lines if "|" in line] == [
        "place",
        "1",
        "2",
    ]


def test_commit_interval_defaults_to_five_seconds():
    argv = "store-gps --source a --checkpoint b --points c --rejects d".split()
    assert cli.build_parser().parse_args(argv).every == timedelta(seconds=5)
    assert cli.build_parser().parse_args([*argv, "--every", "1.5m"]).every == timedelta(
        seconds=90
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*argv, "--every", "soon"])
