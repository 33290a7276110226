"""Main streaming job: read framed shipment events and write raw copies, features and delay alerts.

Each micro-batch is decoded once and passed through the same operators as a batch replay. The per-key
counters are kept in a table with one version per batch. Compared with a keyed state function, this
lets the hottest key be split across tasks and keeps the counting in the JVM.
"""

from dataclasses import asdict, dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lanewatch.jobs.handover import BackfillCheckpoint
from lanewatch.operators.delays import (
    COUNTERS_SCHEMA,
    AlertRule,
    generate_delay_alerts,
    compute_delay_counters,
    validate_seq_order,
    compute_running_delay_stats,
    shipment_features,
)
from lanewatch.operators.frames import (
    filter_accepted,
    decode_shipments,
    forward_raw_messages,
    filter_rejected,
)
from lanewatch.operators.messages import to_json_messages
from lanewatch.plans.fanout import cached, run_concurrently
from lanewatch.schemas import ALERT_SCHEMA, ALERT_TOPIC, FEATURE_SCHEMA, FEATURE_TOPIC
from lanewatch.sources.database import is_database
from lanewatch.sources.stored import append_target
from lanewatch.sources.tables import StateTable
from lanewatch.sources.topics import is_kafka, message_target, rejects_table
from lanewatch.streaming.commits import make_chunked_writer
from lanewatch.streaming.runner import COMMIT_INTERVAL, BatchSink, persist_stream


@dataclass(frozen=True)
class ProcessorOutputs:
    """Output locations for the processor. Outputs left as None are not produced.

    `rejects` is a directory. `raw` and the JSON outputs are directories or `kafka://` addresses. The tables are
    directories or `jdbc:` URLs; setting them writes the rows directly, without a separate sink job.
    """

    raw: str
    rejects: str
    feature_json: str | None = None
    alert_json: str | None = None
    feature_table: str | None = None
    alert_table: str | None = None

    def open(self, spark: SparkSession) -> dict[str, BatchSink]:
        """Return a sink for each configured output, keyed by field name."""
        locations = {
            name: location for name, location in asdict(self).items() if location
        }
        directories = [
            location
            for location in locations.values()
            if not (is_kafka(location) or is_database(location))
        ]
        if len(set(directories)) < len(directories):
            raise ValueError("each output needs a folder of its own")
        sink_factories = {
            "raw": partial(message_target, spark),
            "rejects": partial(rejects_table, spark),
            "feature_json": partial(message_target, spark),
            "alert_json": partial(message_target, spark),
            "feature_table": partial(append_target, spark, "shipment_features"),
            "alert_table": partial(append_target, spark, "shipment_alerts"),
        }
        return {
            name: sink_factories[name](location) for name, location in locations.items()
        }


def start_processor(
    messages: DataFrame,
    outputs: ProcessorOutputs,
    checkpoint: str,
    rule: AlertRule = AlertRule(),
    every: timedelta | None = COMMIT_INTERVAL,
    commit_rows: int | None = None,
) -> StreamingQuery:
    """Process a stream of shipment messages, with at most `commit_rows` messages per commit.

    A batch with an out-of-order `seq` for any key fails before any of it is written. Messages already
    backfilled into `feature_table` are only copied to `raw`.
    """
    spark = messages.sparkSession
    state = StateTable(spark, f"{checkpoint}/counters", COUNTERS_SCHEMA)
    sinks = outputs.open(spark)
    supports_backfill = outputs.feature_table and not is_database(outputs.feature_table)
    backfill_checkpoint = (
        BackfillCheckpoint(spark, outputs.feature_table) if supports_backfill else None
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as decoded:
            unprocessed, counters = decoded, state.before(batch_id)
            if backfill_checkpoint:
                unprocessed, counters = backfill_checkpoint.resume(
                    unprocessed, counters
                )
            features = shipment_features(filter_accepted(unprocessed))
            validate_seq_order(features, counters)
            alerts = generate_delay_alerts(
                compute_running_delay_stats(features, counters), rule
            )
            output_dfs = {
                "raw": forward_raw_messages(decoded),
                "rejects": filter_rejected(unprocessed),
                "feature_table": features,
                "alert_table": alerts,
            }
            if outputs.feature_json:
                output_dfs["feature_json"] = to_json_messages(
                    features, FEATURE_TOPIC, FEATURE_SCHEMA.names
                )
            if outputs.alert_json:
                output_dfs["alert_json"] = to_json_messages(
                    alerts, ALERT_TOPIC, ALERT_SCHEMA.names
                )
            writes = [
                partial(sink.append, output_dfs[name], batch_id)
                for name, sink in sinks.items()
            ]
            run_concurrently(
                spark,
                [
                    *writes,
                    partial(
                        state.replace,
                        compute_delay_counters(features, counters),
                        batch_id,
                    ),
                ],
            )

    return persist_stream(
        decode_shipments(messages),
        make_chunked_writer(write_batch, checkpoint, commit_rows),
        checkpoint,
        every,
    )
