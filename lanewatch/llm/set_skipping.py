"""Set similarity join within one bounded tile, using both skipping techniques of Wang et al. (2017).

Index-level skipping: a token's posting list is split into blocks of equal-sized sets, each sorted by the token's
position in the set. All sets in a block require the same overlap with the probe set, so once the token occurs too
late in one set to reach that overlap, the rest of the block is skipped.

Answer-level skipping: once a set's overlaps are computed, those of a similar set are derived incrementally by
adjusting for the few tokens in which the two differ.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import lengths_to_offsets, run_start_mask, concat_ranges


def join_tile(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each matched member's `id`, connected component `root`, and total weight of its matches as `links`.

    A member has a `size`, a `weight`, and the `tokens` it shares with any other set, in global order; its remaining
    tokens are treated as sorting before those. `homes` has one entry per prefix token. A pair belongs to this tile
    if its first common token has the tile's `home` and, for members with a nonzero `side`, their sides differ.
    This assigns every pair to exactly one tile.
    """
    members = members.sort_by([("size", "descending"), ("id", "ascending")])
    ids = np.asarray(members["id"])
    weights = np.asarray(members["weight"])
    link_weights = np.zeros(len(ids), np.int64)
    components = np.arange(len(ids))
    for probe, matches in _Tile(members, threshold).answers():
        link_weights[matches] += weights[probe]
        link_weights[probe] += weights[matches].sum()
        merge_mask = np.zeros(len(ids), bool)
        merge_mask[components[matches]] = True
        components[merge_mask[components]] = components[probe]
    roots = np.full(len(ids), ids.max())
    np.minimum.at(roots, components, ids)
    return pa.table(
        {"id": ids, "root": roots[components], "links": link_weights}
    ).filter(link_weights > 0)


class _Tile:
    def __init__(self, members: pa.Table, threshold: Fraction):
        self._least = threshold.numerator
        self._whole = threshold.denominator
        self._sizes = np.asarray(members["size"])
        self._sides = np.asarray(members["side"])
        token_lists = members["tokens"].combine_chunks()
        homes = members["homes"].combine_chunks()
        self._bounds = lengths_to_offsets(np.asarray(token_lists.value_lengths()))
        self._tokens = np.asarray(
            token_lists.flatten().dictionary_encode().indices
        ).astype(np.int64)
        set_indices = np.asarray(token_lists.value_parent_indices())
        # Suffix length at each token: an upper bound on the overlap if that token is the first match.
        self._remaining = self._bounds[set_indices + 1] - np.arange(len(set_indices))
        self._in_prefix = (
            self._remaining * self._whole >= self._sizes[set_indices] * self._least
        )
        self._owned = np.zeros(len(set_indices), bool)
        self._owned[self._in_prefix] = (
            np.asarray(homes.flatten()) == members["home"][0].as_py()
        )

        self._holders = set_indices[np.argsort(self._tokens)]
        self._holder_bounds = lengths_to_offsets(np.bincount(self._tokens))

        entries = np.flatnonzero(self._in_prefix)
        self._span = int(self._sizes.max()) + 1
        block_keys = (
            self._tokens[entries] * self._span + self._sizes[set_indices[entries]]
        )
        order = np.lexsort((-self._remaining[entries], block_keys))
        entries = entries[order]
        is_block_start = run_start_mask(block_keys[order])
        self._block_keys = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entry_sets = set_indices[entries]
        self._entry_keys = (
            np.cumsum(is_block_start) * self._span - self._remaining[entries]
        )

    def answers(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield pairs of a set's index and the indices of the later sets that match it."""
        processed = np.zeros(len(self._sizes), bool)
        for pivot in range(len(processed)):
            if processed[pivot] or not len(candidates := self._candidates(pivot)):
                continue
            pivot_tokens = self._tokens_of(pivot)
            overlaps = self._overlaps(pivot_tokens)
            matches = self._verified(pivot, candidates, overlaps)
            yield pivot, matches
            for probe in matches[~processed[matches]]:
                if len(candidates := self._candidates(probe)):
                    tokens = self._tokens_of(probe)
                    added = tokens[~np.isin(tokens, pivot_tokens, kind="table")]
                    removed = pivot_tokens[~np.isin(pivot_tokens, tokens, kind="table")]
                    yield probe, self._verified(
                        probe,
                        candidates,
                        overlaps + self._overlaps(added) - self._overlaps(removed),
                    )
            processed[matches] = True

    def _tokens_of(self, set_index: int) -> np.ndarray:
        return self._tokens[self._bounds[set_index] : self._bounds[set_index + 1]]

    def _needed_overlap(self, probe: int, sizes: np.ndarray) -> np.ndarray:
        return -(
            -self._least * (self._sizes[probe] + sizes) // (self._least + self._whole)
        )

    def _candidates(self, probe: int) -> np.ndarray:
        """Return later sets whose first token shared with `probe` belongs to this tile and passes the position filter."""
        size = self._sizes[probe]
        start = self._bounds[probe]
        prefix = start + np.flatnonzero(
            self._in_prefix[start : self._bounds[probe + 1]]
        )
        min_size = -(-size * self._least // self._whole)
        max_sizes = np.minimum(
            self._remaining[prefix] * (self._least + self._whole) // self._least - size,
            size,
        )
        base_keys = self._tokens[prefix] * self._span
        first_blocks = np.searchsorted(self._block_keys, base_keys + min_size)
        block_counts = (
            np.searchsorted(self._block_keys, base_keys + max_sizes, "right")
            - first_blocks
        )
        blocks = concat_ranges(first_blocks, block_counts)

        min_overlaps = self._needed_overlap(
            probe, self._block_keys[blocks] % self._span
        )
        scan_ends = np.searchsorted(
            self._entry_keys, (blocks + 1) * self._span - min_overlaps, "right"
        )
        entry_counts = scan_ends - self._block_starts[blocks]
        scanned_sets = self._entry_sets[
            concat_ranges(self._block_starts[blocks], entry_counts)
        ]
        first_common = np.full(len(self._sizes), len(self._tokens))
        np.minimum.at(
            first_common,
            scanned_sets,
            np.repeat(np.repeat(prefix, block_counts), entry_counts),
        )
        candidates = (
            probe + 1 + np.flatnonzero(first_common[probe + 1 :] < len(self._tokens))
        )
        return candidates[
            self._owned[first_common[candidates]]
            & (self._sides[candidates] + self._sides[probe] == 0)
        ]

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains."""
        starts = self._holder_bounds[tokens]
        set_indices = self._holders[
            concat_ranges(starts, self._holder_bounds[tokens + 1] - starts)
        ]
        return np.bincount(set_indices, minlength=len(self._sizes))

    def _verified(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlaps[candidates] >= self._needed_overlap(probe, self._sizes[candidates])
        ]
