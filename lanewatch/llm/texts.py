"""Task-side helpers for Arrow text batches: size-bounded slicing and dictionary encoding of words."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewatch.llm.arrays import lengths_to_offsets, chain, run_start_mask

_SLICE_BYTES = 2**20


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on text boundaries into slices of about 1 MiB to keep working arrays small."""
    byte_offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts)))[:-1]
    split_points = np.flatnonzero(run_start_mask(byte_offsets // _SLICE_BYTES))
    return (
        slice(start, stop)
        for start, stop in pairwise([*split_points.tolist(), len(texts)])
    )


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str | Column = "text",
) -> Column:
    """Apply `func` to slices of `sanitize_text(column)` in an Arrow UDF. It must return one value per text."""

    @F.arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in slices(texts)]
        )

    return apply_to_slices(sanitize_text(column))


class Words:
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    Words repeat heavily, so anything that depends only on a word's spelling is computed once per
    `vocabulary` entry and mapped back to each occurrence through `codes`.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        dict_array = tokens.values.filter(is_word).dictionary_encode()
        self.vocabulary: pa.Array = dict_array.dictionary
        self.codes: np.ndarray = np.asarray(dict_array.indices).astype(np.int64)
        self.bounds: np.ndarray = lengths_to_offsets(np.asarray(is_word))[
            np.asarray(tokens.offsets)
        ]
        self.counts: np.ndarray = np.diff(self.bounds)
        self.owners: np.ndarray = np.repeat(np.arange(len(texts)), self.counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(lengths_to_offsets(word_values)[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = np.asarray(self.vocabulary.cast(pa.large_binary()))
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every `width`-word window that lies within a single text."""
        end_text_indices = self.owners[width - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of `width` words."""
    ngram_hashes = word_hashes[: max(len(word_hashes) - width + 1, 0)]
    for shift in range(1, width):
        ngram_hashes = chain(
            ngram_hashes, word_hashes[shift : shift + len(ngram_hashes)]
        )
    return ngram_hashes
