"""Compute the set of word n-grams (shingles) of a text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from lanewatch.llm.arrays import lengths_to_offsets, distinct
from lanewatch.llm.texts import Words, map_texts, window_hashes


def shingle_set(
    width: int, sample_fraction: float = 1.0, column: str | Column = "text"
) -> Column:
    """Return a struct with the `size` of the text's full shingle set and the 64-bit shingle hashes as `tokens`.

    A shingle is `width` consecutive words, with ASCII letters lowercased. A shorter text is one shingle, and a null
    text or one without words has none. `tokens` keeps only hashes in the lowest `sample_fraction` of the hash space,
    so sampling is consistent across texts.
    """
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

    def compute_shingles(texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = window_hashes(word_hashes, width)
        sets = []
        for start, count in zip(
            words.bounds[:-1].tolist(), words.counts.tolist(), strict=True
        ):
            if count >= width:
                sets.append(distinct(shingle_hashes[start : start + count - width + 1]))
            else:
                sets.append(window_hashes(word_hashes[start : start + count], count))
        sampled = [tokens[: tokens.searchsorted(max_hash, "right")] for tokens in sets]
        token_lists = pa.ListArray.from_arrays(
            lengths_to_offsets([*map(len, sampled)]),
            np.concatenate(sampled).view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, sets), pa.int64()), token_lists], ["size", "tokens"]
        )

    return map_texts(compute_shingles, "size long, tokens array<long>", column)
