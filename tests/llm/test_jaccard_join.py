from fractions import Fraction
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from lanewatch.llm import queries
from lanewatch.llm.components import connected_components
from lanewatch.llm.jaccard_join import drop_near_duplicates, link_documents
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    Row,
    apply_random_edits,
    edge_case_rows,
    generate_prose,
    run_sql,
    create_corpus_df,
)


def expected_components(
    rows: list[Row], width: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[dict]:
    doc_tokens = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in doc_tokens
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts[i], link_counts[j], merged = (
                link_counts[i] + 1,
                link_counts[j] + 1,
                components[i] | components[j],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return [
        {
            "doc_id": row[0],
            "n_shingles": len(shingles),
            "component_id": component_id,
            "n_links": link_count,
        }
        for row, shingles, component_id, link_count in zip(
            rows, shingle_sets, component_ids, link_counts, strict=True
        )
    ]


def number_sequence_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


def varied_rows() -> list[Row]:
    original = generate_prose(1, 120)
    shared_prefix = generate_prose(2, 60)
    texts = [original] * 30 + [
        apply_random_edits(original, seed, seed % 4) for seed in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(seed, 1 + seed % 12)}"
        for seed in range(100, 140)
    ]
    # A chain with dissimilar endpoints; pairs at and just below the threshold; similar pairs that can only link transitively.
    texts += [number_sequence_text(start, start + 104) for start in range(0, 200, 10)]
    texts += [
        number_sequence_text(1000, 1024),
        number_sequence_text(1000, 1020),
        number_sequence_text(2000, 2028),
        number_sequence_text(2000, 2023),
    ]
    texts += [
        number_sequence_text(3000, 3020),
        *(
            f"{number_sequence_text(3000, 3020)} {number_sequence_text(start, start + 4)}"
            for start in (4000, 5000)
        ),
    ]
    texts += [
        f"{number_sequence_text(6000, 6020)} {number_sequence_text(start, start + 4)}"
        for start in (7000, 8000)
    ]
    texts += [
        "Two Words",
        "two\twords",
        "two words more",
        "É b c d e",
        "é b c d e",
        "x " * 5,
        "x " * 50,
    ]
    return [
        *zip(Random(3).sample(range(-50, 500), len(texts)), texts, strict=True),
        *edge_case_rows(),
        (None, original),
    ]


@pytest.mark.parametrize(
    "tile_tokens", [1_000_000, 20_000], ids=["whole homes", "homes in tiles"]
)
def test_links_and_components_match_brute_force(spark, tile_tokens):
    rows = varied_rows()
    assert_same_rows(
        link_documents(create_corpus_df(spark, rows), tile_tokens=tile_tokens),
        expected_components(rows),
    )


def test_dense_random_sets_match_brute_force_at_custom_threshold(spark):
    rng = Random(0)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnopqr", rng.randint(1, 12))))
        for doc_id in range(300)
    ]
    result_df = link_documents(
        create_corpus_df(spark, rows), width=1, threshold=0.65, tile_tokens=100_000
    )
    assert_same_rows(result_df, expected_components(rows, 1, Fraction(65, 100)))


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_prose(1, 200)
    other_text = generate_prose(2, 200)
    duplicates = [
        (5, text),
        (3, apply_random_edits(text, 0, 1)),
        (None, text),
        (None, other_text),
        (None, other_text.upper().replace("É", "é")),
    ]
    docs_df = create_corpus_df(spark, [*duplicates, *edge_case_rows()])
    deduplicated = drop_near_duplicates(docs_df).toArrow()
    expected_df = create_corpus_df(
        spark, [(3, ""), (None, ""), *dict.fromkeys(edge_case_rows())]
    )
    assert deduplicated.column_names == docs_df.columns and values(
        deduplicated, "doc_id"
    ) == values(expected_df, "doc_id")


def test_empty_table_returns_no_rows(spark):
    assert collect_records(link_documents(create_corpus_df(spark, []))) == []


def test_connected_components_of_long_path_and_star_graph(spark):
    path = Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
        (100, 999),
    ]
    components_df = connected_components(
        spark.createDataFrame(
            pa.table(list(zip(*edges, strict=True)), names=["a", "b"])
        )
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]
    assert values(components_df, "node", "component") == expected


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir),
        run_sql(sample_dir, queries.JACCARD_JOIN_SQL),
    )
