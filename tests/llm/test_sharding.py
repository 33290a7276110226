import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lanewatch.llm import queries
from lanewatch.llm.sharding import assign_shards, record_size, write_shards
from tests.compare import assert_same_rows, get_physical_plan, collect_records, values
from tests.conftest import settings
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    run_sql,
    read_sample_rows,
    create_corpus_df,
)

MANY_PARTITIONS_CONFIG = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_assigns_shard_by_midpoint_byte_offset(spark):
    docs_df = create_corpus_df(
        spark, enumerate(["x" * 32, "x" * 2, "é" * 11, None, "x" * 4])
    ).withColumn("slot", F.lit("old"))
    sharded_df = assign_shards(docs_df, record_size(), 2)
    assert values(sharded_df, "doc_id", "shard", "slot") == [
        (0, 0, 0),
        (1, 0, 1),
        (2, 1, 0),
        (3, 1, 1),
        (4, 1, 2),
    ]
    assert sharded_df.columns == [*docs_df.columns[:-1], "shard", "slot"]


@pytest.mark.parametrize(
    "extra",
    [[(None, "tied")] * 200 + [(7, "tied")] * 200, edge_case_rows()],
    ids=["ties", "odd"],
)
def test_shards_are_contiguous_balanced_and_gapless(spark, extra):
    docs_df = create_corpus_df(
        spark,
        [
            *((doc_id, generate_prose(doc_id, doc_id % 50)) for doc_id in range(400)),
            *extra,
        ],
    )
    with settings(spark, MANY_PARTITIONS_CONFIG):
        sharded_df = assign_shards(docs_df, record_size(), 5)
        result = sharded_df.toArrow()
    assert "SinglePartition" not in get_physical_plan(sharded_df)
    assert values(result, *docs_df.columns) == values(docs_df, *docs_df.columns)
    rows = collect_records(
        result.sort_by([("shard", "ascending"), ("slot", "ascending")])
    )
    sizes_by_shard = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(sizes_by_shard[row["shard"]])
        sizes_by_shard[row["shard"]].append(len((row["text"] or "").encode()) + 8)
    assert [row["doc_id"] for row in rows] == values(result, "doc_id")
    target_shard_size = sum(map(sum, sizes_by_shard.values())) / 5
    max_record_size = max(map(max, sizes_by_shard.values()))
    assert (
        all(
            abs(sum(sizes_by_shard[shard]) - target_shard_size) <= max_record_size
            for shard in range(5)
        )
        and len(sizes_by_shard) == 5
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(create_corpus_df(spark, []), record_size(), 3).count() == 0


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    write_shards(
        create_corpus_df(spark, [(doc_id, "same size") for doc_id in range(30)]),
        str(tmp_path / "out"),
        3,
    )
    files = sorted((tmp_path / "out").glob("shard=*/*.parquet"))
    assert [pq.read_table(file)["doc_id"].to_pylist() for file in files] == [
        [*range(start, start + 10)] for start in (0, 10, 20)
    ]


def test_sample_data_matches_sql(spark, sample_dir):
    result = queries.balanced_shards(spark, sample_dir).toArrow()
    expected = run_sql(sample_dir, queries.BALANCED_SHARDS_SQL)
    assert_same_rows(result.select(expected.column_names), expected)
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    checksums = sorted(
        (doc_id, zlib.crc32((text or "").encode()), "bytes", None)
        for doc_id, text in documents
    )
    assert values(result, "doc_id", "text_crc32", "law", "grown_shard") == checksums
