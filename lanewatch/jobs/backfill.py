"""Rebuild the feature and alert tables from the full message log in one batch."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.functions.times import utc_date
from lanewatch.jobs.handover import BackfillCheckpoint
from lanewatch.operators.delays import (
    KEY,
    AlertRule,
    generate_delay_alerts,
    compute_delay_counters,
    compute_running_delay_stats,
    shipment_features,
)
from lanewatch.operators.frames import (
    filter_accepted,
    decode_shipments,
    filter_rejected,
    clear_accepted_payloads,
)
from lanewatch.plans.fanout import run_concurrently
from lanewatch.plans.scratch import materialize, temporary_scratch
from lanewatch.sources.stored import HANDOVER, open_append_table
from lanewatch.sources.topics import rejects_table


@temporary_scratch()
def backfill(
    messages: DataFrame,
    feature_table: str,
    alert_table: str,
    rejects: str,
    rule: AlertRule = AlertRule(),
) -> None:
    """Overwrite the feature, alert and rejects tables with the rows the stream processor would produce for `messages`.

    The log is decoded once, and all three tables keep their existing data until all new data is staged. They may
    belong to a stopped processor. When resumed from its checkpoint, that processor skips the backfilled rows and
    continues from the rebuilt counters.
    """
    spark = messages.sparkSession
    tables = [
        open_append_table(spark, "shipment_features", feature_table),
        open_append_table(spark, "shipment_alerts", alert_table),
        rejects_table(spark, rejects),
    ]
    last_batch_ids = [table.last_batch() for table in tables]
    if last_batch_ids[0] >= 0 and _get_max_seq(tables[0].read()) > _get_max_seq(
        messages
    ):
        raise ValueError(
            f"the log ends before rows that a stream has stored in {feature_table} and will not repeat"
        )

    decoded = materialize(clear_accepted_payloads(decode_shipments(messages)))
    features = shipment_features(filter_accepted(decoded))
    outputs = (
        features,
        generate_delay_alerts(compute_running_delay_stats(features), rule),
        filter_rejected(decoded),
    )
    staged_rebuilds = run_concurrently(
        spark,
        [
            partial(table.stage_rebuild, df)
            for table, df in zip(tables, outputs, strict=True)
        ],
    )
    if last_batch_ids != [table.last_batch() for table in tables]:
        raise RuntimeError(
            f"a stream is writing to {feature_table}; stop it for the backfill"
        )
    (tables[1].folder / HANDOVER).create()
    BackfillCheckpoint(spark, feature_table).complete(
        staged_rebuilds, compute_delay_counters(features), decoded
    )


def _get_max_seq(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("seq"), F.lit(-(2**63)))).first()[0]


def daily_summary(features: DataFrame, alerts: DataFrame) -> DataFrame:
    """Summarize both tables by event date and key. Compare the results before and after a backfill to validate it."""
    feature_stats = features.groupBy(utc_date("event_ts").alias("event_date"), KEY).agg(
        F.count("*").alias("feature_rows"),
        F.count_if("is_delayed").alias("delayed_rows"),
        F.max("seq").alias("last_seq"),
    )
    alert_stats = alerts.groupBy(
        utc_date("last_event_ts").alias("event_date"), KEY
    ).agg(
        F.count("*").alias("alert_rows"), F.max("delay_rate").alias("peak_delay_rate")
    )
    return feature_stats.join(alert_stats, ["event_date", KEY], "left").fillna(
        0, "alert_rows"
    )
