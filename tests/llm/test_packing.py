import math
import os
import zlib
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewatch.llm import queries
from lanewatch.llm.bin_completion import (
    pack_best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from lanewatch.llm.packing import assemble_sequences, pack_pieces
from lanewatch.llm.tokens import DEFAULT_TOKENIZER, tokenize_into_pieces
from tests.compare import assert_same_rows, collect_records, values
from tests.llm.corpus import (
    Row,
    edge_case_rows,
    generate_prose,
    read_sample_rows,
    create_corpus_df,
)


def tokenizer_path(tokenizer_name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)


def expected_pieces(
    rows: list[Row], max_tokens: int, tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[dict]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            piece_tokens = token_ids[start : start + max_tokens]
            pieces.append(
                {
                    "doc_id": doc_id,
                    "piece": piece_index,
                    "start": start,
                    "length": len(piece_tokens),
                    "ids": piece_tokens.tobytes(),
                }
            )
    return pieces


def brute_force_min_bins(sizes: list[int], capacity: int) -> int:
    @cache
    def find_min_bins(num_placed: int, loads: tuple[int, ...]) -> int:
        if num_placed == len(sizes):
            return len(loads)
        size = sizes[num_placed]
        candidates = [
            (*loads[:i], load + size, *loads[i + 1 :])
            for i, load in enumerate(loads)
            if load + size <= capacity
        ]
        return min(
            find_min_bins(num_placed + 1, tuple(sorted(candidate)))
            for candidate in [*candidates, (*loads, size)]
        )

    return find_min_bins(0, ())


def validate_and_count_sequences(packed: pa.Table, capacity: int) -> int:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in values(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id] <= capacity - length
        end_offsets[sequence_id] += length
    return len(end_offsets)


@given(
    st.lists(st.integers(1, 30) | st.integers(7, 15), max_size=10),
    st.sampled_from([0, 7, 40, 10**6]),
)
@settings(deadline=None, max_examples=300)
def test_bin_completion_is_always_valid_and_is_optimal_given_enough_steps(
    sizes, max_steps
):
    bins = pack_by_bin_completion(sizes, 30, max_steps)
    min_bins = brute_force_min_bins(sizes, 30)
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(
        sizes
    ) and all(sum(bin_items) <= 30 for bin_items in bins)
    assert (
        bin_count_lower_bound(sizes, 30)
        <= min_bins
        <= len(bins)
        <= (min_bins if max_steps > 40 else len(pack_best_fit_decreasing(sizes, 30)))
    )


def test_bin_completion_is_optimal_when_best_fit_is_not():
    rng, num_improved = Random(0), 0
    for sizes in ([rng.randint(18, 50) for _ in range(9)] for _ in range(1500)):
        if len(pack_best_fit_decreasing(sizes, 100)) > bin_count_lower_bound(
            sizes, 100
        ):
            min_bins = brute_force_min_bins(sizes, 100)
            assert len(pack_by_bin_completion(sizes, 100, 10**6)) == min_bins
            num_improved += min_bins < len(pack_best_fit_decreasing(sizes, 100))
    assert num_improved > 50


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    texts = [
        "a " * 63,
        "a " * 64,
        "ΟΔΟΣ 's it 'll ́x İ\u0085y <|endoftext|> 12\r\n\r\n",
        "\x01",
        "   ",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    assert_same_rows(
        tokenize_into_pieces(create_corpus_df(spark, rows), 64, tokenizer_path(name)),
        expected_pieces(rows, 64, name),
    )


def test_pack_pieces_uses_fewer_sequences_than_best_fit(spark):
    lengths = [44, 32, 24] * 100 + [100] * 5
    pieces_df = spark.createDataFrame(pa.table({"length": lengths})).withColumns(
        dict.fromkeys(["offset", "row"], F.lit("own"))
    )
    packed = pack_pieces(pieces_df, 100).toArrow()
    assert (
        validate_and_count_sequences(packed, 100)
        == 105
        < len(pack_best_fit_decreasing(lengths, 100))
    )
    assert values(packed, "length", "row") == sorted(
        (length, "own") for length in lengths
    )
    with pytest.raises(ValueError, match="length from 1 to 99"):
        pack_pieces(pieces_df, 99)


def test_multi_batch_sequences_contain_each_piece_exactly_once(spark):
    rows = [
        *((doc_id, generate_prose(doc_id, doc_id)) for doc_id in range(200)),
        *edge_case_rows(),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_corpus_df(spark, rows), 256), 256, batch_pieces=300
    )
    assert validate_and_count_sequences(packed_df.toArrow(), 256) == len(
        sequences := collect_records(assemble_sequences(packed_df))
    )
    actual = [
        {"doc_id": doc_id, "ids": row["ids"][4 * start : 4 * end]}
        for row in sequences
        for doc_id, start, end in zip(
            row["doc_ids"], row["offsets"], [*row["offsets"][1:], 256], strict=True
        )
    ]
    assert_same_rows(
        actual,
        [
            {"doc_id": piece["doc_id"], "ids": piece["ids"]}
            for piece in expected_pieces(rows, 256)
        ],
    )


def test_empty_table_returns_no_rows(spark):
    assert (
        collect_records(pack_pieces(tokenize_into_pieces(create_corpus_df(spark, []))))
        == []
    )


def test_sample_packs_into_minimum_number_of_sequences(spark, sample_dir):
    packed = queries.sequence_packing(spark, sample_dir).toArrow()
    expected = expected_pieces(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4096
    )
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)
    assert validate_and_count_sequences(packed, 4096) == math.ceil(
        sum(piece["length"] for piece in expected) / 4096
    )
