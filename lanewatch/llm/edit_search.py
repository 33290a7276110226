"""Approximate matching of word sequences within a bounded edit distance.

By the pigeonhole principle, if an item that allows k edits is split into k + 1 pieces, every match contains at least
one piece unchanged. Exact piece hits therefore give all candidate positions, and only those are verified with Myers'
bit-parallel algorithm (1999). Words are represented as 64-bit hashes.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from lanewatch.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges
from lanewatch.llm.texts import window_hashes


def substring_edit_distance(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the minimum Levenshtein distance between a non-empty `pattern` and any substring of `text`."""
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    # Each column of the distance matrix is encoded as bit vectors of its positive and negative vertical deltas.
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    min_distance = len(pattern)
    for word in text:
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = diag_zero & horiz_pos << 1 & full_mask
        if (min_distance := min(min_distance, distance)) == 0:
            break
    return min_distance


class PieceIndex:
    """An index of piece hashes for the items concatenated in `words`. An item's `max_edits` must be below its length."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray, max_edits: np.ndarray):
        self._words = words
        self._bounds = lengths_to_offsets(lengths)
        self._lengths = lengths
        self._budgets = max_edits
        item_indices = np.repeat(np.arange(len(lengths)), max_edits + 1)
        piece_numbers = concat_ranges(np.zeros_like(max_edits), max_edits + 1)
        piece_starts, piece_ends = (
            boundary * lengths[item_indices] // (max_edits[item_indices] + 1)
            for boundary in (piece_numbers, piece_numbers + 1)
        )
        self._pieces = {}
        for width in np.unique(piece_ends - piece_starts).tolist():
            piece_indices = np.flatnonzero(piece_ends - piece_starts == width)
            hashes = window_hashes(words, width)[
                self._bounds[item_indices[piece_indices]] + piece_starts[piece_indices]
            ].view(np.int64)
            # A sparse lookup table on the low hash bits filters out nearly all windows before the binary search.
            prefilter = np.zeros(1 << (64 * len(piece_indices)).bit_length(), bool)
            prefilter[hashes & (len(prefilter) - 1)] = True
            order = np.argsort(hashes)
            self._pieces[width] = (
                prefilter,
                hashes[order],
                item_indices[piece_indices[order]],
                piece_starts[piece_indices[order]],
            )

    def search(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(text_idx, item_idx, edits)` for matches within the edit limit. `text_offsets` delimits texts in `words`."""
        for text_idx, item_idx, starts in self._candidates(words, text_offsets):
            length = self._lengths[item_idx]
            max_edits = self._budgets[item_idx]
            span_starts = np.maximum(starts - max_edits, text_offsets[text_idx])
            span_ends = np.minimum(
                starts + length + max_edits, text_offsets[text_idx + 1]
            )
            gaps = np.flatnonzero(span_starts[1:] > span_ends[:-1])
            merged_spans = zip(
                span_starts[[0, *(gaps + 1)]], span_ends[[*gaps, -1]], strict=True
            )
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            edits = min(
                substring_edit_distance(pattern, words[start:end].tolist())
                for start, end in merged_spans
            )
            if edits <= max_edits:
                yield text_idx, item_idx, edits

    def _candidates(
        self, words: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield each text and item index pair with piece hits, and its candidate start positions in ascending order."""
        hit_arrays = [np.empty((3, 0), np.int64)]
        for width, (
            prefilter,
            hashes,
            item_indices,
            piece_starts,
        ) in self._pieces.items():
            windows = window_hashes(words, width).view(np.int64)
            positions = np.flatnonzero(prefilter[windows & (len(prefilter) - 1)])
            left, right = (
                np.searchsorted(hashes, windows[positions], side)
                for side in ("left", "right")
            )
            positions, piece_indices = np.repeat(
                positions, right - left
            ), concat_ranges(left, right - left)
            hit_arrays.append(
                np.stack(
                    [
                        positions - piece_starts[piece_indices],
                        item_indices[piece_indices],
                        np.searchsorted(text_offsets, positions, "right") - 1,
                    ]
                )
            )
        hits = np.concatenate(hit_arrays, axis=1)
        starts, item_indices, text_indices = hits[:, np.lexsort(hits)]
        for run_start, run_end in pairwise(
            [
                *np.flatnonzero(
                    run_start_mask(text_indices) | run_start_mask(item_indices)
                ),
                len(starts),
            ]
        ):
            yield int(text_indices[run_start]), int(item_indices[run_start]), starts[
                run_start:run_end
            ]
