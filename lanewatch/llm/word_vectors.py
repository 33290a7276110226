"""Learn word vectors by random indexing (Kanerva et al., 2000) and pool them into one vector per text.

Every term has a fixed sparse random index vector. Its word vector is the sum of the index vectors of its
neighbors across the corpus, so terms that occur in similar contexts get similar vectors. Each word maps to two
terms: its spelling and its shape (case, length and surrounding punctuation). The shape is informative even for a
word seen only once. Terms are hashed into a fixed-size table, which bounds memory use for any vocabulary.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewatch.llm.arrays import get_binary_buffers, run_start_mask, mix_hash64
from lanewatch.llm.texts import Words, slices, sanitize_text

DIMENSIONS = 48
_SPELLING_ROWS, _SHAPE_ROWS = 2**15, 2**13
NUM_TERMS = _SPELLING_ROWS + _SHAPE_ROWS
# The nonzero entries of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)
# Features per term type: the mean vector, its norm and two repetition metrics. Text length comes last.
# Each mean vector is weighted like a single feature, to avoid overfitting its noise when there are few labels.
POOLED_WEIGHTS = np.array(([DIMENSIONS**-0.5] * DIMENSIONS + [1.0] * 3) * 2 + [1.0])
POOLED_SIZE = len(POOLED_WEIGHTS)

_VECTOR_COLUMNS = [f"x{dim}" for dim in range(DIMENSIONS)]
_BYTE_CLASSES = np.array(
    [
        (
            ord("a")
            if byte > 127 or chr(byte).isalpha()
            else ord("0") if chr(byte).isdigit() else byte
        )
        for byte in range(256)
    ]
)


def _index_dimensions() -> np.ndarray:
    """Return the dimension that each entry of `_INDEX_SIGNS` occupies in each term's index vector."""
    hashes = mix_hash64(np.arange(len(_INDEX_SIGNS) * NUM_TERMS))
    return (
        (hashes % np.uint64(DIMENSIONS))
        .astype(np.int8)
        .reshape(len(_INDEX_SIGNS), NUM_TERMS)
    )


def _get_term_ids(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the spelling and shape term ids (rows of the vector table) for each word."""
    data, offsets = get_binary_buffers(words.vocabulary)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1
    shape = np.minimum((last_pos - first_pos) // 3, 4)
    for case_predicate in (pc.utf8_is_upper, pc.utf8_is_lower):
        shape = shape << 1 | np.asarray(case_predicate(words.vocabulary))
    for position in (first_pos, np.maximum(last_pos - 1, first_pos), last_pos):
        shape = shape << 8 | _BYTE_CLASSES[data[position]]
    shape_ids = _SPELLING_ROWS + (mix_hash64(shape) % np.uint64(_SHAPE_ROWS)).astype(
        np.int64
    )
    return (words.hashes() % np.uint64(_SPELLING_ROWS)).astype(np.int64), shape_ids[
        words.codes
    ]


def learn_word_vectors(docs: DataFrame) -> np.ndarray:
    """Learn a unit vector for each of the `NUM_TERMS` terms from every `text` in full. Unseen terms get zero vectors."""
    schema = ", ".join(f"{name} long" for name in ("term", *_VECTOR_COLUMNS))
    partial_sums = docs.select(sanitize_text().alias("text")).mapInArrow(
        _sum_context_vectors, schema
    )
    sums = partial_sums.groupBy("term").agg(
        *(F.sum(name).cast("float").alias(name) for name in _VECTOR_COLUMNS)
    )
    term_ids, *coordinates = map(np.asarray, sums.toArrow().columns)
    vectors = np.zeros((NUM_TERMS, DIMENSIONS), np.float32)
    vectors[term_ids] = np.column_stack(coordinates)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(NUM_TERMS * DIMENSIONS, np.int64)
    index_dimensions = _index_dimensions()
    for words in (
        Words(batch["text"][text_slice])
        for batch in batches
        for text_slice in slices(batch["text"])
    ):
        bigram_starts = words.window_starts(2)
        for term_ids in _get_term_ids(words):
            left = term_ids[bigram_starts]
            right = term_ids[bigram_starts + 1]
            for target_offsets, context_ids in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for dimensions, sign in zip(
                    index_dimensions, _INDEX_SIGNS, strict=True
                ):
                    np.add.at(sums, target_offsets + dimensions[context_ids], sign)
    table = sums.reshape(NUM_TERMS, DIMENSIONS)
    seen_ids = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        [seen_ids, *table[seen_ids].T], names=["term", *_VECTOR_COLUMNS]
    )


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return a row of `POOLED_SIZE` features per text. Texts without words get all zeros."""
    words = Words(texts)
    pooled = [
        _pool_terms(words, term_ids, vectors) for term_ids in _get_term_ids(words)
    ]
    return np.column_stack([*pooled, np.log1p(words.counts)]).astype(np.float32)


def _pool_terms(words: Words, term_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    text_term_keys = words.owners * NUM_TERMS + term_ids
    lengths = np.maximum(words.counts, 1)
    sorted_keys = np.sort(text_term_keys)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys))
    rows = sorted_keys[run_starts] % NUM_TERMS
    counts = np.diff(run_starts, append=len(sorted_keys)).astype(np.float32)
    offsets = np.searchsorted(run_starts, words.bounds)
    means = (
        np.stack(
            [
                counts[start:end] @ vectors[rows[start:end]]
                for start, end in pairwise(offsets)
            ]
        )
        / lengths[:, None]
    )
    lexical_diversity = np.log1p(np.diff(offsets)) / np.log1p(lengths)
    adjacent_repeat_rate = words.totals(~run_start_mask(text_term_keys)) / lengths
    return np.column_stack(
        [means, np.linalg.norm(means, axis=1), lexical_diversity, adjacent_repeat_rate]
    )
