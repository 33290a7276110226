import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanewatch.llm import queries
from lanewatch.llm.decontamination import drop_leaks, find_leaks
from lanewatch.llm.edit_search import substring_edit_distance
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.corpus import (
    apply_random_edits,
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)

ITEM_COLUMNS = "item_id", "text"


def expected_edit_distance(item, text) -> int:
    row = [0] * (len(text) + 1)
    for item_token in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_token != text_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.casefold())


def leaks_by_document(result_df) -> dict[int, list[tuple]]:
    return {
        row["doc_id"]: [(leak["edits"], leak["item_id"]) for leak in row["leaks"]]
        for row in collect_records(result_df)
    }


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=100),
)
@settings(deadline=None)
def test_bit_parallel_distance_matches_dynamic_programming(item, text):
    assert substring_edit_distance(item, text) == expected_edit_distance(item, text)


@pytest.mark.parametrize(
    "max_block_bytes", [2**23, 900], ids=["one block", "several blocks"]
)
def test_finds_exactly_the_items_within_max_edit_distance(spark, max_block_bytes):
    items = [
        generate_prose(seed, num_words)
        for seed, num_words in enumerate([5, 7, 8, 10, 14, 15, 24, 40, 70, 130])
    ]
    texts = [
        f"{generate_prose(100 + seed, seed % 4 * 9)} "
        f"{apply_random_edits(items[seed % 10], seed, seed // 10 if seed % 10 > 2 else seed % 2)} "
        f"{generate_prose(300 + seed, seed % 3 * 9)} {items[seed % 7] if seed % 11 == 0 else ''}"
        for seed in range(160)
    ]
    max_edits = [
        len(tokenize(item)) // 5 if len(tokenize(item)) >= 8 else 0 for item in items
    ]
    distances = [
        [expected_edit_distance(tokenize(item), tokenize(text)) for item in items]
        for text in texts
    ]
    expected = [
        sorted(
            (edits, item_id)
            for item_id, edits in enumerate(row)
            if edits <= max_edits[item_id]
        )
        for row in distances
    ]
    assert {0, 1} <= {
        edits - max_edits[item_id]
        for row in distances
        for item_id, edits in enumerate(row)
        if max_edits[item_id]
    }
    docs_df = create_corpus_df(spark, enumerate(texts))
    benchmark_df = create_corpus_df(spark, enumerate(items), ITEM_COLUMNS)
    assert leaks_by_document(
        find_leaks(docs_df, benchmark_df, max_block_bytes=max_block_bytes)
    ) == dict(enumerate(expected))


def test_matching_normalizes_text_and_does_not_span_documents(spark):
    items = [
        (1, "Die Straße ist heute wegen des Cafés für alle gesperrt."),
        (None, "今日は天気がとても良いですね"),
    ]
    texts = [
        "«DIE STRASSE»!! ist—heute\nwegen des Cafés FÜR ａｌｌｅ gesperrt",
        "彼は今日は天気がとても悪いですねと言った",
        "Die Straße ist heute wegen",
        "des Cafés für alle gesperrt.",
    ]
    result_df = find_leaks(
        create_corpus_df(spark, enumerate(texts)).orderBy("doc_id").coalesce(1),
        create_corpus_df(spark, items, ITEM_COLUMNS),
    )
    assert leaks_by_document(result_df) == {0: [(0, 1)], 1: [(1, None)], 2: [], 3: []}


def test_handles_edge_case_rows_and_empty_tables(spark):
    item = generate_prose(1, 20)
    docs_df = create_corpus_df(
        spark, [*edge_case_rows(), (1, f"{item} " * 3000), (None, item)]
    ).withColumn("leaks", F.lit("own"))
    benchmark_df = create_corpus_df(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "?!")], ITEM_COLUMNS
    )
    assert values(
        find_leaks(docs_df, benchmark_df).select(F.size("leaks").alias("n")), "n"
    ) == [0] * len(edge_case_rows()) + [1, 1]
    expected_df = create_corpus_df(spark, edge_case_rows()).withColumn(
        "leaks", F.lit("own")
    )
    assert values(drop_leaks(docs_df, benchmark_df), *docs_df.columns) == values(
        expected_df, *docs_df.columns
    )
    assert (
        drop_leaks(docs_df, create_corpus_df(spark, [], ITEM_COLUMNS)).count()
        == docs_df.count()
    )
    assert collect_records(find_leaks(create_corpus_df(spark, []), benchmark_df)) == []


def test_detects_sample_contamination_without_shuffle(spark, sample_dir):
    result_df = queries.decontamination(spark, sample_dir)
    item_tokens = {
        item_id: tokenize(text)
        for item_id, text in read_sample_rows(sample_dir, "benchmark", *ITEM_COLUMNS)
    }
    doc_tokens = {
        doc_id: tokenize(text)
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = collect_records(result_df)
    assert (
        len(rows) == len(doc_tokens)
        and any(row["contaminated"] for row in rows)
        and "Exchange" not in get_physical_plan(result_df)
    )
    for row in rows:
        tokens = doc_tokens[row["doc_id"]]
        if row["contaminated"]:
            assert (
                row["edits"]
                == expected_edit_distance(item_tokens[row["item_id"]], tokens)
                <= len(item_tokens[row["item_id"]]) // 5
            )
        else:
            text = f" {' '.join(tokens)} "
            assert not any(
                f" {' '.join(item)} " in text for item in item_tokens.values()
            )
