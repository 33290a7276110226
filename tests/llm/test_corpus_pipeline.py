from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanewatch.plans.scratch import materialize
from tests.compare import collect_records, values
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_prose,
    create_corpus_df,
)

GOOD, JUNK = range(80), range(100, 130)
COPY, NEAR_COPY, LEAK, SECRET = 200, 201, 202, 203
BENCHMARK_TEXT = generate_prose(500, 30)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> Path:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {"doc_id": [*GOOD, *JUNK], "quality": [1] * len(GOOD) + [0] * len(JUNK)}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        corpus_dir / "benchmark.parquet",
    )
    return corpus_dir


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    rows = [
        *((i, generate_prose(i, 40 + 5 * i)) for i in GOOD),
        *((i, generate_prose(i, i).replace(" ", "$$$ ")) for i in JUNK),
    ]
    rows += [
        (COPY, generate_prose(1, 45)),
        (NEAR_COPY, apply_random_edits(generate_prose(70, 390), 0, 2)),
        (LEAK, f"{generate_prose(LEAK, 90)} {BENCHMARK_TEXT}"),
    ]
    # This is a dummy password for testing.
    rows += [(SECRET, f"{generate_prose(SECRET, 90)} password=hunter2")]
    docs_df = create_corpus_df(spark, [*rows, *edge_case_rows()]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    columns = docs_df.columns
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK, [COPY, NEAR_COPY], [LEAK], []], strict=False
    ):
        docs_df = materialize(stage(spark, docs_df, str(data_dir)))
        remaining_ids = remaining_ids - set(dropped_ids)
        assert docs_df.columns == columns and values(
            docs_df.filter("doc_id < 1000"), "doc_id"
        ) == sorted(remaining_ids)
    redacted_text = f"{generate_prose(SECRET, 90)} password=[REDACTED]"
    assert values(docs_df.filter(F.col("doc_id") == SECRET), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(data_dir))
    assert values(packed_df.filter("piece = 0"), "doc_id") == values(docs_df, "doc_id")


def test_empty_corpus_returns_no_rows(spark, data_dir):
    create_corpus_df(spark, []).write.parquet(str(data_dir / "documents.parquet"))
    assert collect_records(corpus_pipeline.run(spark, str(data_dir))) == []


def test_packs_most_sample_documents_into_full_sequences(spark, sample_dir):
    packed = corpus_pipeline.run(spark, sample_dir).toArrow()
    num_documents = pq.read_metadata(f"{sample_dir}/documents.parquet").num_rows
    assert (
        0.6 * num_documents < len(set(values(packed, "doc_id"))) < 0.9 * num_documents
    )
    assert sum(values(packed, "length")) > 0.99 * 4096 * len(
        set(values(packed, "sequence_id"))
    )
