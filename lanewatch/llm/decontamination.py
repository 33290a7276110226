"""Detect benchmark contamination: documents that contain exact or approximate matches of test items.

The items are broadcast in size-limited blocks and documents are searched map-side (see `edit_search`), so the
corpus is never shuffled and even an item that matches a large part of it causes no skew.
"""

import math
import unicodedata
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrays import build_binary_array, get_binary_buffers
from lanewatch.llm.edit_search import PieceIndex
from lanewatch.llm.sharding import assign_shards, record_size
from lanewatch.llm.texts import Words, slices, sanitize_text
from lanewatch.plans.scratch import IterationCheckpointer

_LEAKS_TYPE = "array<struct<edits int, item_id long>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"edits": pa.int32(), "item_id": pa.int64()}))
_ASCII_SYMBOLS_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]+"
_SCRIPTS_WITHOUT_SPACES = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def find_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` items (`item_id`, `text`) found anywhere in each row's `text`.

    `leaks` is an array of (`edits`, `item_id`) structs, closest match first. Texts are compared as word sequences,
    ignoring case, punctuation and Unicode normalization form. The options are:

    - `error_rate` (0.2): the fraction of an item's words that may be inserted, deleted or substituted;
    - `min_words` (8): shorter items must match exactly, to avoid false positives;
    - `max_block_bytes` (8 MiB): the amount of item text searched per pass over the corpus. It does not affect results.

    Null or empty texts and items without words never match. Duplicate items count once, and ids may be null. All
    rows of `docs` are preserved, but an existing `leaks` column is overwritten. An empty benchmark produces no
    matches and an empty corpus produces no rows.
    """
    return _search_benchmark(docs.drop("leaks"), benchmark, **options).select(
        "row.*", "leaks"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows of `docs` in which `find_leaks` finds no match, preserving all columns."""
    return (
        _search_benchmark(docs, benchmark, **options)
        .filter(F.size("leaks") == 0)
        .select("row.*")
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 8,
    max_block_bytes: int = 2**23,
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    result = docs.select(
        F.struct("*").alias("row"), F.array().cast(_LEAKS_TYPE).alias("leaks")
    )
    checkpointer = IterationCheckpointer()
    for block_idx, items in enumerate(_split_benchmark(benchmark, max_block_bytes)):
        if block_idx:
            # Checkpoint between blocks, or the same tasks would search every block and hold them all in memory.
            result, _ = checkpointer.write(result)
        matches = _match_benchmark_items(
            F.col("row.text"), items, Fraction(str(error_rate)), min_words
        )
        result = result.withColumn("leaks", F.sort_array(F.concat("leaks", matches)))
    return result


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and split them into blocks that exceed `max_bytes` by at most one item."""
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    )
    num_blocks = math.ceil(
        (items.agg(F.sum(record_size())).first()[0] or 0) / max_bytes
    )
    if num_blocks <= 1:
        return [items.distinct()]
    sharded = assign_shards(items.distinct(), record_size(), num_blocks, ["item_id"])
    return [sharded.filter(F.col("shard") == shard) for shard in range(num_blocks)]


def _normalize_words(texts: pa.Array) -> Words:
    normalized = [
        unicodedata.normalize("NFKC", text).casefold() for text in np.asarray(texts)
    ]
    data, offsets = get_binary_buffers(pa.array(normalized, pa.string()))
    cleaned = build_binary_array(_ASCII_SYMBOLS_TO_SPACES[data], offsets).view(
        pa.string()
    )
    cleaned = pc.replace_substring_regex(cleaned, _NON_ASCII_SYMBOL_PATTERN, " ")
    return Words(pc.replace_substring_regex(cleaned, _SCRIPTS_WITHOUT_SPACES, r" \0 "))


def _match_benchmark_items(
    column: Column, items: DataFrame, error_rate: Fraction, min_words: int
) -> Column:
    table = items.toArrow()
    item_words = _normalize_words(table["text"].combine_chunks())
    ids = table["item_id"].filter(item_words.counts > 0).to_pylist()
    lengths = item_words.counts[item_words.counts > 0]
    max_edits = np.array(
        [
            int(length * error_rate) * (length >= min_words)
            for length in lengths.tolist()
        ],
        np.int64,
    )
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        (ids, item_words.hashes(), lengths, max_edits)
    )

    @F.arrow_udf(_LEAKS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, *index_args = broadcast_items.value
        index = PieceIndex(*index_args)
        for texts in batches:
            leaks = [[] for _ in range(len(texts))]
            for chunk in slices(texts):
                doc_words = _normalize_words(texts[chunk])
                for text_idx, item_idx, edits in index.search(
                    doc_words.hashes(), doc_words.bounds
                ):
                    leaks[chunk.start + text_idx].append((edits, item_ids[item_idx]))
            yield pa.array(leaks, _LEAKS_ARROW_TYPE)

    return search(sanitize_text(column))
