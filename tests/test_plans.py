"""Tests for the query plan utilities that mitigate data skew from hot keys."""

import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lanewatch.operators import alert_review
from lanewatch.plans import scratch
from lanewatch.plans.fanout import run_concurrently
from lanewatch.plans.joins import BROADCAST_BYTES_SETTING, broadcast_if_small
from lanewatch.plans.ordered import (
    group_sum,
    last_non_null,
    ordered_scan,
    previous_row,
    running_count,
    running_max,
)
from lanewatch.plans.quantiles import compute_exact_percentiles
from lanewatch.plans.ranges import split_by_range, range_index
from lanewatch.sources.stored import load
from tests.compare import assert_same_rows, get_physical_plan, values
from tests.conftest import settings


@pytest.fixture(scope="module")
def readings(spark):
    """Return a skewed DataFrame where about half the rows share a key, and half of those also share a time."""
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot", rng.choice([None, "", "rare", f"single{seq}"])]),
            rng.choice([0, rng.randint(-50, 50)]),
            seq,
            rng.choice([None, None, None, rng.randint(-9, 9)]),
        )
        for seq in range(2000)
    ]
    return spark.createDataFrame(rows, "key string, time long, seq long, value long")


def test_blockwise_scan_matches_window_functions(readings, as_if_large):
    value = F.col("value")
    window_spec = Window.partitionBy("key").orderBy("time", "seq")
    scanned_df = ordered_scan(
        readings,
        ["key"],
        ["time", "seq"],
        number=running_count(),
        positives=running_count(value > 0),
        greatest=running_max(value),
        known=last_non_null(value),
        before=previous_row("seq"),
        total=group_sum(value),
    )
    window_exprs = {
        "number": F.row_number().over(window_spec),
        "positives": F.count_if(value > 0).over(window_spec),
        "greatest": F.max(value).over(window_spec),
        "known": F.last(value, ignorenulls=True).over(window_spec),
        "before": F.lag("seq").over(window_spec),
        "total": F.sum(value).over(Window.partitionBy("key")),
    }
    assert "_block" in get_physical_plan(scanned_df)
    assert_same_rows(
        scanned_df.withColumn("before", F.col("before.seq")),
        readings.withColumns(window_exprs),
    )


def test_hot_key_is_distributed_across_partitions(spark, readings, as_if_large):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.enabled": "false"},
    ):
        scanned_df = ordered_scan(
            readings, ["key"], ["time", "seq"], number=running_count()
        )
        partition_counts_df = scanned_df.groupBy(F.spark_partition_id()).agg(
            F.count("number").alias("rows"), F.max("number")
        )
        assert (
            max(row["rows"] for row in partition_counts_df.collect())
            < readings.count() / 5
        )


@pytest.mark.parametrize(
    ("review", "orders"),
    [(alert_review.alert_episodes, 1), (alert_review.event_time_replay_diff, 2)],
)
def test_blockwise_scan_reads_source_once_per_sort_order(
    spark, odd_dir, as_if_large, review, orders
):
    result_df = review(load(spark, odd_dir, "shipment_features"))
    result_df.collect()
    plan = get_physical_plan(result_df)
    assert (
        "_block" in plan
        and len(re.findall("Scan parquet", plan.partition("== Initial Plan ==")[0]))
        <= orders
    )


def test_small_groups_use_window_without_join(readings):
    plan = get_physical_plan(
        ordered_scan(readings, ["key"], ["seq"], number=running_count())
    )
    assert "Window" in plan and "Join" not in plan


def test_exact_percentiles(readings, as_if_large):
    groups = defaultdict(list)
    for key, value in values(readings, "key", "value"):
        groups[key].append(value)
    expected = []
    for key, group in groups.items():
        non_null = sorted(value for value in group if value is not None)
        percentiles = {
            f"p{p}": (
                non_null[math.ceil(len(non_null) * p / 100) - 1] if non_null else None
            )
            for p in (1, 50, 100)
        }
        expected.append(
            {
                "key": key,
                "measured": len(non_null),
                "missing": len(group) - len(non_null),
                **percentiles,
            }
        )
    assert_same_rows(
        compute_exact_percentiles(readings, ["key"], "value", p1=1, p50=50, p100=100),
        expected,
    )


@pytest.mark.parametrize("cuts", [[], [3], [0, 0, 4], [-1, 1, 2, 3, 5, 8, 9, 9]])
def test_range_index_counts_boundaries_at_or_below_value(spark, cuts):
    indexed_df = spark.range(-2, 11).withColumn("range", range_index(F.col("id"), cuts))
    assert values(indexed_df, "id", "range") == [
        (n, sum(cut <= n for cut in cuts)) for n in range(-2, 11)
    ]


def test_range_splits_are_balanced_ordered_and_contain_each_row_once(readings):
    splits = [
        values(split_df, "seq")
        for split_df in split_by_range(readings, F.col("seq"), 3)
    ]
    assert [seq for split in splits for seq in split] == list(range(2000))
    assert all(550 < len(split) < 800 for split in splits)


@pytest.mark.parametrize(
    ("limit", "is_broadcast"), [("10000000", True), ("1000", False)]
)
def test_broadcasts_lookup_table_only_below_size_threshold(
    spark, readings, limit, is_broadcast
):
    with settings(
        spark,
        {BROADCAST_BYTES_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        joined_df = readings.join(
            broadcast_if_small(readings.select("key").distinct()), "key"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_scratch_uses_checkpoint_dir_and_removes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        scratch, "CHECKPOINT_SETTING", "spark.lanewatch.test.sharedFolder"
    )
    (tmp_path / "not-ours").touch()
    with settings(
        spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}
    ), scratch.temporary_scratch():
        materialized_df = scratch.materialize(spark.range(3))
        assert all(
            file.startswith(tmp_path.as_uri()) for file in materialized_df.inputFiles()
        )
        assert values(materialized_df, "id") == [0, 1, 2]
    assert [path.name for path in tmp_path.iterdir()] == ["not-ours"]


def test_retains_only_latest_iteration_checkpoint(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch, "CHECKPOINT_SETTING", "spark.lanewatch.test.sharedFolder"
    )
    df = spark.range(2)
    checkpointer = scratch.IterationCheckpointer()
    with settings(spark, {scratch.CHECKPOINT_SETTING: str(tmp_path)}):
        for _ in range(3):
            df, _ = checkpointer.write(df.selectExpr("id + 1 AS id"))
    assert values(df, "id") == [3, 4] and len(list(tmp_path.iterdir())) == 1


def test_materialize_on_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(
        scratch, "CHECKPOINT_SETTING", "spark.lanewatch.test.sharedFolder"
    )
    monkeypatch.setattr(scratch, "is_local", lambda session: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.materialize(spark.range(3))


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]
