import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lanewatch.llm import queries
from lanewatch.llm.quality_rules import (
    BAD,
    default_rules,
    fit_label_model,
    vote,
    apply_quality_rules,
)
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def expected_base_metrics(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return dict(zip(BASE_COLUMNS, (doc_id, *counts, failed), strict=True))


def test_base_metrics_for_edge_cases_and_threshold_boundaries(spark):
    phrase = "a b c d e f g h i"
    filler = [f"w{i}" for i in range(42)]
    texts = [
        " ".join(filler[:19]),
        " ".join(filler[:20]),
        " ".join([phrase, *filler, phrase]),
        " ".join([phrase, *filler[1:], phrase]),
        "x " * 8,
        "x " * 9,
        "<a> & b\r\n<a> & b\n \n \n<a> & b",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    result = apply_quality_rules(create_corpus_df(spark, rows)).toArrow()
    assert_same_rows(
        result.select(BASE_COLUMNS), [expected_base_metrics(*row) for row in rows]
    )
    assert [
        failed
        for doc_id, failed in values(result, "doc_id", "base_failed")
        if doc_id in range(4)
    ] == [1, 0, 0, 1]
    assert (True, True) not in values(result, "base_failed", "kept")


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(create_corpus_df(spark, [])).count() == 0


def test_label_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    true_accuracies = {
        "a": (0.95, 0.9),
        "b": (0.9, 0.6),
        "c": (0.99, 0.5),
        "d": (0.8, 0.8),
        "coin": (0.5, 0.5),
    }
    is_good = rng.random(40_000) < 0.7

    def simulate_votes(accuracy_on_good: float, accuracy_on_bad: float) -> np.ndarray:
        is_correct = rng.random(len(is_good)) < np.where(
            is_good, accuracy_on_good, accuracy_on_bad
        )
        return np.where(is_correct == is_good, 1, -1) * (rng.random(len(is_good)) < 0.8)

    model = fit_label_model(
        spark.createDataFrame(
            pa.table(
                {
                    name: simulate_votes(*accuracies)
                    for name, accuracies in true_accuracies.items()
                }
            )
        )
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for name, accuracies in true_accuracies.items():
        assert model.accuracies[name] == pytest.approx(accuracies, abs=0.03)


def test_uninformative_rule_does_not_reject_documents(spark):
    low_quality_rows = [
        (100 + seed, generate_prose(seed, 80).replace(" ", "### "))
        for seed in range(15)
    ]
    docs_df = create_corpus_df(
        spark,
        [
            *((seed, generate_prose(seed, 100 + seed)) for seed in range(100)),
            *low_quality_rows,
        ],
    )
    is_odd = F.col("n_words") % 2 == 1
    result = collect_records(
        apply_quality_rules(docs_df, default_rules() | {"whim": vote(~is_odd, is_odd)})
    )
    assert {row["doc_id"] for row in result if row["kept"]} == set(range(100))
    assert sum(row["kept"] and row["votes"]["whim"] == BAD for row in result) == 50


def test_sample_data_matches_labels(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir).toArrow()
    documents = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result.select(BASE_COLUMNS), [expected_base_metrics(*row) for row in documents]
    )
    predictions = {
        row["doc_id"]: row["kept"]
        for row in collect_records(result)
        if not row["base_failed"]
    }
    for quality in (0, 1):
        labelled_ids = [
            doc_id
            for doc_id, label in read_sample_rows(
                sample_dir, "labels", "doc_id", "quality"
            )
            if label == quality
        ]
        assert (
            np.mean(
                [
                    predictions[doc_id] == quality
                    for doc_id in labelled_ids
                    if doc_id in predictions
                ]
            )
            >= 0.97
        )
