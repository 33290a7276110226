import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewatch.llm import queries
from lanewatch.llm.network import fit_network, fit_temperature
from lanewatch.llm.quality_classifier import score_quality
from lanewatch.llm.word_vectors import DIMENSIONS, learn_word_vectors, pool_word_vectors
from tests.compare import collect_records, values
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def create_labels_df(spark, pairs):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(LABEL_SCHEMA.names, it, strict=True)) for it in pairs],
            LABEL_SCHEMA,
        )
    )


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_words_in_the_same_company_get_the_same_direction(spark):
    sentences = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "sell shares now",
        "buy shares today",
    ]
    vectors = learn_word_vectors(create_corpus_df(spark, enumerate(sentences)))
    cat, dog, shares, unseen = pool_word_vectors(
        pa.array(["cat", "dog", "shares", "unseen"]), vectors
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ shares < 0.6 and not unseen.any()


def test_the_network_learns_what_no_line_separates():
    points = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.93


def test_the_temperature_undoes_overconfidence():
    random = np.random.default_rng(0)
    logits = random.normal(0, 2, 20_000)
    labels = (random.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_scores_depend_on_the_text_and_on_no_held_out_label(spark):
    texts = [
        (
            generate_prose(seed, 60)
            if seed % 3
            else generate_prose(seed, 60).upper().replace(" ", "!! ")
        )
        for seed in range(150)
    ]
    docs = create_corpus_df(
        spark, [*enumerate(texts), (500, texts[1]), *edge_case_rows()]
    ).withColumn("score", F.lit("old"))
    odd_labels = [(None, 1), (2, None), (4, 1), (777, 0)]
    truth = [(number, int(number % 3 > 0)) for number in range(150)]
    lies = [
        (number, 1 - label if held_out(number) else label) for number, label in truth
    ]
    scored = score_quality(docs, create_labels_df(spark, truth + odd_labels)).toArrow()
    misled = score_quality(
        docs.repartition(2), create_labels_df(spark, lies + odd_labels)
    )
    assert values(scored, "doc_id", "score") == values(misled, "doc_id", "score")
    assert scored.column_names == docs.columns and len(scored) == docs.count()
    by_text = dict(values(scored, "text", "score"))
    assert all(
        0 <= score == by_text[text] <= 1
        for text, score in values(scored, "text", "score")
    )
    assert by_text[None] == by_text[""]
    assert [int(by_text[text] >= 0.3) for text in texts] == [
        label for _, label in truth
    ]


@pytest.mark.parametrize(
    "labels, bound, score",
    [
        ([], 10, 1 / 2),
        ([(1, 1), (2, 1)], 10, 3 / 4),
        ([(1, 0), (2, 0), (3, 0)], 1, 1 / 3),
    ],
)
def test_labels_of_one_kind_give_their_smoothed_share_within_the_bound(
    spark, labels, bound, score
):
    docs = create_corpus_df(
        spark, [(number, generate_prose(number, 20)) for number in (1, 2, 3)]
    )
    assert values(
        score_quality(docs, create_labels_df(spark, labels), bound), "score"
    ) == pytest.approx([score] * 3)


def test_an_empty_table(spark):
    assert (
        collect_records(
            score_quality(
                create_corpus_df(spark, []), create_labels_df(spark, [(1, 1)])
            )
        )
        == []
    )


def test_held_out_documents_of_the_sample(spark, sample_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_records(queries.quality_classifier(spark, sample_dir))
    }
    assert all(
        row["held_out"] == held_out(it) and row["predicted"] == (row["score"] >= 0.3)
        for it, row in rows.items()
    )
    unseen = [
        (rows[it], label)
        for it, label in read_sample_rows(sample_dir, "labels", "doc_id", "quality")
        if held_out(it)
    ]
    for quality, least in ((0, 0.9), (1, 0.98)):
        assert (
            np.mean(
                [row["predicted"] == label for row, label in unseen if label == quality]
            )
            >= least
        )
    assert np.mean([(row["score"] - label) ** 2 for row, label in unseen]) < 0.02
