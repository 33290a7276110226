"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lanewatch.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
)
from lanewatch.llm.texts import slices, sanitize_text

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Most words consist of Latin letters with optional trailing punctuation.
_LETTERS = ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_PUNCTUATION = ".,;:!?#$%&*)"
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
_PROBE_TEXT = (
    f"Probe  it's 42,\n{_LETTERS}{_PUNCTUATION}\t(x)\x0b\x0c\r\n\u0301a "
    + " ".join(f"woRD{char}" for char in _PUNCTUATION)
)
_WORDS_PER_CALL = 256


def tokenize_into_pieces(
    docs: DataFrame,
    max_length: int = 4096,
    tokenizer_file: str | None = None,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize each `text` in full, append `eos_token_id`, and split the ids into pieces of `max_length`.

    A document's last piece may be shorter. The output columns are `doc_id`, `piece` (zero-based), `start` (token
    offset in the document), `length` and the binary `ids`. `tokenizer_file` is a `tokenizers` JSON file and defaults
    to `DEFAULT_TOKENIZER` in the directory given by the TOKENIZER_DIR environment variable. It is read on the
    driver and broadcast to the executors.

    A null or empty text produces only `eos_token_id`. Rows are not deduplicated by id, so duplicate rows produce
    duplicate pieces. Other columns are ignored. Empty input returns no rows.
    """
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_TOKENIZER}"
        )
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        path.read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or _Encoder(tokenizer_broadcast.value)
            for text_slice, ids, offsets in encoder.encode(batch["text"]):
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
                yield _pieces(
                    batch["doc_id"][text_slice],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    starts = piece_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    packed_ids = build_binary_array(
        ids.view(np.uint8), lengths_to_offsets(lengths) * ID_TYPE.itemsize
    )
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        starts,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


class _Encoder:
    """Encodes each distinct word in a batch once, which is several times faster than encoding the full texts.

    This requires a tokenizer that has an end-of-word suffix and ignores whitespace and case. Other tokenizers
    fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(suffix)
        if self._by_word:
            self._word_ends = [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
            _, probe_ids, _ = next(self.encode(pa.array([_PROBE_TEXT])))
            self._by_word = probe_ids.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each slice of `texts` with its flattened token ids and the per-text offsets into them."""
        text_slices = list(slices(texts))
        offsets_by_slice, chunks = zip(
            *(self._units(texts[text_slice]) for text_slice in text_slices), strict=True
        )
        chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
        encoded = (self._words if self._by_word else self._one_by_one)(
            chunks[0].dictionary
        )
        for text_slice, text_offsets, units in zip(
            text_slices, offsets_by_slice, chunks, strict=True
        ):
            data, byte_offsets = get_binary_buffers(encoded.take(units.indices))
            yield text_slice, data.view(ID_TYPE), byte_offsets[
                text_offsets
            ] // ID_TYPE.itemsize

    def _units(self, texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Return per-text offsets and the dictionary-encoded units to tokenize (words or full texts)."""
        if not self._by_word:
            return np.arange(len(texts) + 1), texts.dictionary_encode()
        words = pc.ascii_split_whitespace(texts)
        return np.asarray(words.offsets), words.values.dictionary_encode()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _one_by_one(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.array(self._ids(text), ID_TYPE).tobytes()
                for text in np.asarray(texts)
            ],
            pa.binary(),
        )

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, tokenizing a plain word's letters once for all its case and punctuation variants."""
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        plain = pc.utf8_lower(words.filter(is_plain))
        letter_ids = self._together(pc.ascii_rtrim(plain, _PUNCTUATION))
        punct_ids = self._together(pc.utf8_ltrim(plain, _LETTERS))
        encoded_groups = [
            self._one_by_one(words.filter(~is_plain)),
            pc.binary_join_element_wise(letter_ids, punct_ids, b""),
        ]
        return pa.concat_arrays(encoded_groups).take(
            np.argsort(np.argsort(is_plain, kind="stable"))
        )

    def _together(self, segments: pa.Array) -> pa.Array:
        """Batch-encode letter or punctuation segments, then split the ids at end-of-word tokens."""
        dict_array = segments.dictionary_encode()
        distinct = np.asarray(dict_array.dictionary)
        is_nonempty = np.asarray(pc.binary_length(dict_array.dictionary)) > 0
        batch_texts = (
            " ".join(distinct[start : start + _WORDS_PER_CALL])
            for start in range(0, len(distinct), _WORDS_PER_CALL)
        )
        # The segments are already normalized, and normalizing them again would take 40% of the runtime.
        normalizer, self._tokenizer.normalizer = self._tokenizer.normalizer, None
        ids = np.fromiter(chain.from_iterable(map(self._ids, batch_texts)), ID_TYPE)
        self._tokenizer.normalizer = normalizer
        offsets = np.flatnonzero(np.r_[True, np.isin(ids, self._word_ends)])
        if len(offsets) != is_nonempty.sum() + 1:
            return self._one_by_one(segments)
        return build_binary_array(
            ids.view(np.uint8),
            offsets[lengths_to_offsets(is_nonempty)] * ID_TYPE.itemsize,
        ).take(dict_array.indices)
