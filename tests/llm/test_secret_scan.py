"""All credentials in this file are synthetic test data."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanewatch.llm import queries
from lanewatch.llm.randomness import ENCODINGS, run_battery
from lanewatch.llm.secret_scan import (
    compute_evidence_thresholds,
    redact_secrets,
    scan_secrets,
)
from tests.compare import get_physical_plan, collect_records, values
from tests.llm.corpus import (
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
NOT_SECRETS = [
    "internationalization",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "get_user_account_balance_history",
    "MAX_CONCURRENT_CONNECTIONS_PER_HOST",
    "/usr/local/share/applications/editor",
    "how-to-bake-bread-at-home-in-2024",
    "ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ",
    "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
    "Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9Zz9",
    "--------------------------------",
]


def expected_known_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(encoding: str, length: int, count: int) -> list[str]:
    rng = Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def get_secret_spans(row: dict) -> list[tuple[str, int, int]]:
    return [tuple(secret.values()) for secret in row["secrets"]]


def test_detects_known_patterns_with_code_point_offsets(spark):
    rng, hex_key = Random(0), keys("hex", 24, 1)[0]
    parts = [
        "token",
        "API_KEY",
        "Paſſword",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
        "AKIA",
        "QW3RT7YU",
        "abc123",
    ]
    texts = ["".join(rng.choices([*parts, hex_key[:12]], k=60)) for _ in range(300)]
    texts += [
        f"😀 token = '{hex_key}'",
        "secret: token : abcdefgh",
        hex_key[1:],
        "passwd=hunter2 " * 5000,
    ]
    result = collect_records(
        scan_secrets(
            create_corpus_df(spark, [*enumerate(texts), *edge_case_rows()]).withColumn(
                "secrets", F.lit(1)
            )
        )
    )
    assert len(result) == len(texts) + len(edge_case_rows())
    for row in result:
        assert [
            span for span in get_secret_spans(row) if span[0] != "random"
        ] == expected_known_secrets(row["text"])
    assert {span[0] for row in result for span in get_secret_spans(row)} >= set(
        PATTERNS
    )
    assert next(get_secret_spans(row) for row in result if row["doc_id"] == 300)[
        :2
    ] == [("assign", 11, 35), ("hex", 11, 35)]


def test_reported_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        f"😀 token = '{'a' * 24}'": "assign:2:35,hex:11:35",
        f"Api_Key:AKIA{'Z' * 16}": "assign:0:28,access:8:28",
        "password=short passwd=hunter2": "assign:15:29",
        None: "",
    }
    create_corpus_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert values(
        queries.secret_scan(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "spans",
        "base_sha256",
    ) == [
        (
            doc_id,
            spans.count("assign"),
            spans,
            hashlib.sha256(spans.encode()).hexdigest(),
        )
        for doc_id, spans in enumerate(cases.values())
    ]


def test_randomness_statistics_are_calibrated_on_random_strings(spark):
    tokens_df = create_corpus_df(
        spark, enumerate(keys("hex", 40, 1500) + keys("base62", 32, 1500))
    )
    stats = tokens_df.select(F.inline(F.array(run_battery(F.col("text"))))).toArrow()
    for name in ("uniformity", "runs", "serial"):
        assert (np.mean(stats[name]), np.std(stats[name])) == pytest.approx(
            (0, 1), abs=0.08
        )
    assert np.mean(stats["combined"]) == pytest.approx(
        np.mean(stats["freedom"]), rel=0.05
    )
    assert set(values(stats, "encoding")) == {"hex", "base62"}


def test_flags_random_keys_but_not_ordinary_strings(spark):
    secrets = [
        key
        for encoding in ("base32", "base62", "base64", "upper_hex")
        for key in keys(encoding, 32, 50)
    ]
    concatenated_words = [
        re.sub("[^a-z]", "", generate_prose(seed, 12))[: 20 + seed % 30]
        for seed in range(600)
    ]
    docs_df = create_corpus_df(
        spark,
        enumerate(
            f"use {token} here"
            for token in [*secrets, *NOT_SECRETS, *concatenated_words]
        ),
    )
    flagged = {
        row["text"][start:end]
        for row in collect_records(scan_secrets(docs_df))
        for _, start, end in get_secret_spans(row)
    }
    assert len(flagged & set(secrets)) >= 0.96 * len(secrets)
    assert not flagged & set(NOT_SECRETS)
    assert len(flagged - set(secrets)) <= 0.05 * len(flagged)


def test_ordinary_text_raises_threshold_only_for_its_length_stratum(spark):
    secrets = keys("base62", 20, 40) + keys("base62", 64, 40)
    baseline_thresholds = compute_evidence_thresholds(
        create_corpus_df(spark, enumerate(secrets))
    )
    mixed_thresholds = compute_evidence_thresholds(
        create_corpus_df(spark, enumerate(secrets + ["Internationalization " * 2000]))
    )
    assert mixed_thresholds.get("base62:0", 999) > baseline_thresholds["base62:0"]
    assert mixed_thresholds["base62:3"] == baseline_thresholds["base62:3"]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = keys("hex", 40, 1)[0]
    cases = {
        f'é😀 token = "{key}.x"﻿ and {key}': 'é😀 token = "[REDACTED]"﻿ and [REDACTED]',
        f"{key}﻿!": "[REDACTED]﻿!",
        "passwd=hunter2 " * 3000: "passwd=[REDACTED] " * 3000,
    }
    docs_df = create_corpus_df(spark, [*enumerate(cases), *edge_case_rows()])
    redacted_df = redact_secrets(docs_df)
    expected_df = create_corpus_df(
        spark, [*enumerate(cases.values()), *edge_case_rows()]
    )
    assert values(redacted_df, *docs_df.columns) == values(
        expected_df, *docs_df.columns
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_corpus_df(spark, [])).count() == 0


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.secret_scan(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    text_by_id = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = collect_records(result_df)
    assert len(rows) == len(text_by_id) and any(row["spans"] for row in rows)
    for row in rows:
        expected_spans = expected_known_secrets(
            text_by_id[row["doc_id"]], whole_matches=True
        )
        formatted_spans = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(span[0] == kind for span in expected_spans) for kind in PATTERNS
        ]
        assert set(formatted_spans) <= set(row["spans"].split(",")) and bool(
            expected_spans
        ) == bool(row["spans"])
