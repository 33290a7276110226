import hashlib
import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanewatch.llm import queries
from lanewatch.llm.suffix_dedup import remove_repeats
from lanewatch.llm.suffix_sort import cut_runs, find_repeated_suffixes
from tests.compare import assert_same_rows, collect_records
from tests.llm.corpus import (
    Row,
    apply_random_edits,
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)


def expected_dedup_results(rows: list[Row], window: int) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained_bytes = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        removed_spans = [run.span() for run in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id, text] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "removed": removed_spans,
            "kept": retained_bytes,
        }
    return [results[row] for row in rows]


def run_suffix_dedup(spark, rows: list[Row], **options) -> list[dict]:
    result = collect_records(remove_repeats(create_corpus_df(spark, rows), **options))
    return [
        row | {"removed": [(span["start"], span["end"]) for span in row["removed"]]}
        for row in result
    ]


@given(st.text("ab\0", max_size=80), st.integers(1, 20))
@settings(deadline=None)
def test_radix_sort_finds_duplicate_suffixes_excluding_first_occurrence(text, depth):
    data = text.encode()
    starts = np.arange(max(len(text) - depth + 1, 0))
    duplicate_starts = find_repeated_suffixes(
        np.frombuffer(data, np.uint8), starts, np.zeros_like(starts), depth
    )
    assert sorted(duplicate_starts) == [
        start for start in starts if data.find(data[start : start + depth]) < start
    ]


def test_consecutive_suffixes_are_batched_into_runs():
    text = generate_prose(0, 5000).encode()
    (runs,) = cut_runs(
        [pa.record_batch({"id": [0], "digest": [0], "start": [0], "bytes": [text]})],
        100,
        with_bytes=True,
    )
    assert runs["start"].to_pylist() + [len(text) - 99] == [0] + runs["end"].to_pylist()
    assert len(runs) < len(text) / 30


@pytest.mark.parametrize(
    "max_bucket", [2**20, 150], ids=["whole buckets", "crowded buckets split"]
)
def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, max_bucket
):
    original = generate_prose(1, 300)
    passage = generate_prose(2, 60)
    digits = "".join(Random(3).choices("0123456789", k=300))
    texts = [
        original,
        original,
        *(apply_random_edits(original, seed, 6) for seed in range(8)),
    ]
    texts += [
        f"{generate_prose(seed, 30)} {passage} {generate_prose(-seed, seed % 7)}"
        for seed in range(10, 50)
    ]
    texts += [
        digits,
        f"<{digits[:99]}>",
        f"<{digits[100:200]}>",
        digits[200:250],
        digits[250:],
    ]
    texts += [
        "y" * 100,
        "z" * 101,
        "é" * 500,
        *(
            (generate_prose(seed, 50)[:seed] * 200)[: 95 + 2 * seed]
            for seed in range(1, 140)
        ),
    ]
    rows = [
        *zip(Random(4).sample(range(-100, 1000), len(texts)), texts, strict=True),
        *edge_case_rows(),
        (None, original),
    ]
    assert_same_rows(
        run_suffix_dedup(spark, rows, max_bucket=max_bucket),
        expected_dedup_results(rows, 100),
    )


def test_short_window_with_small_alphabet_matches_brute_force(spark):
    rng = Random(5)
    rows = [
        (doc_id, "".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert_same_rows(
        run_suffix_dedup(spark, rows, window=7), expected_dedup_results(rows, 7)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_suffix_dedup(spark, []) == []


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in expected_dedup_results(
            read_sample_rows(sample_dir, "documents", "doc_id", "text"), 100
        )
    ]
    assert_same_rows(queries.suffix_dedup(spark, sample_dir), expected)
