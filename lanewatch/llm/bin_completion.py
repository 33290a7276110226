"""Bin packing by bin completion (Korf, 2002): a branch-and-bound search that fills one whole bin at a time."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[list[int]]


def pack_best_fit_decreasing(sizes: Iterable[int], capacity: int) -> Bins:
    """Assign each item, largest first, to the fullest bin that can hold it."""
    bins: Bins = []
    free_space_index: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(free_space_index, (size, 0))
        free_space, bin_idx = (
            free_space_index.pop(position)
            if position < len(free_space_index)
            else (capacity, len(bins))
        )
        if bin_idx == len(bins):
            bins.append([])
        bins[bin_idx].append(size)
        insort(free_space_index, (free_space - size, bin_idx))
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count (Martello and Toth, 1990), counting space that no item can use as waste."""
    counts = np.bincount(np.asarray(sizes, np.int64), minlength=capacity + 1)
    all_sizes = np.arange(capacity + 1)
    is_small = 2 * all_sizes < capacity
    cumulative_free_space = np.cumsum((counts[::-1] * all_sizes)[is_small])
    cumulative_small_size = np.cumsum((counts * all_sizes)[is_small])
    return -(
        -(sum(sizes) + int((cumulative_free_space - cumulative_small_size).max()))
        // capacity
    )


def pack_by_bin_completion(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items of sizes 1 to `capacity`. The bin count is optimal unless the search exhausts `max_steps`.

    Best-fit decreasing provides the initial incumbent. Each search level takes the largest remaining item and tries
    its undominated completions, least waste first. A branch is pruned once its waste rules out using fewer bins than
    the incumbent. If the step budget runs out, best-fit decreasing completes the deepest branch.
    """
    best = pack_best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    unpacked, path, deepest_path, waste = _UnpackedItems(sizes, max_steps), [], [], 0
    stack = [unpacked.fillings(capacity, (len(best) - 1) * capacity - total_size)]
    while stack and len(best) > lower_bound and unpacked.steps > 0:
        completion = next(stack[-1], None)
        if completion is None:
            deepest_path = (
                path.copy() if len(path) > len(deepest_path) else deepest_path
            )
            stack.pop()
            waste -= capacity - sum(path.pop()) if path else 0
        elif (
            waste_budget := (len(best) - 1) * capacity
            - total_size
            - waste
            - (capacity - sum(completion))
        ) >= 0:
            if unpacked.is_empty():
                best = [*path, completion]
            else:
                path.append(completion)
                waste += capacity - sum(completion)
                stack.append(unpacked.fillings(capacity, waste_budget))
    if unpacked.steps > 0:
        return best
    deepest_path = max(deepest_path, path, key=len)
    remaining = Counter(sizes) - Counter(
        size for completion in deepest_path for size in completion
    )
    return min(
        best,
        deepest_path + pack_best_fit_decreasing(remaining.elements(), capacity),
        key=len,
    )


class _UnpackedItems:
    """A multiset of unpacked items. Its generators remove the items they yield and restore them when resumed."""

    def __init__(self, sizes: Iterable[int], max_steps: int):
        self.steps = max_steps
        self._counts = Counter(sizes)
        self._present = sum(1 << size for size in self._counts)

    def is_empty(self) -> bool:
        return not self._present

    def fillings(self, capacity: int, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated bin completions that contain the largest item, in order of increasing waste."""
        largest = self._largest_within(capacity)
        self._add(largest, -1)
        for subset_sum in self._reachable_sums(capacity - largest):
            waste = capacity - largest - subset_sum
            if waste > max_waste:
                break
            yield from (
                [largest, *subset]
                for subset in self._subsets(subset_sum, subset_sum)
                if not self._dominated(subset, waste)
            )
        self._add(largest, 1)

    def _add(self, size: int, count: int) -> None:
        was_present = self._counts[size] > 0
        self._counts[size] += count
        self._present ^= (was_present != (self._counts[size] > 0)) << size

    def _largest_within(self, max_size: int) -> int:
        """Return the largest unpacked size up to `max_size`, or -1 if there is none."""
        self.steps -= 1
        return (self._present & ((2 << max_size) - 1)).bit_length() - 1

    def _reachable_sums(self, free_space: int) -> Iterator[int]:
        """Yield subset sums up to `free_space`, descending. Most bins have an exact fit, which is yielded early."""
        sum_bits = 1
        mask = (2 << free_space) - 1
        size = free_space + 1
        has_exact_fit = False
        while (size := self._largest_within(size - 1)) > 0:
            for _ in range(min(self._counts[size], free_space // size)):
                sum_bits |= sum_bits << size & mask
            if sum_bits >> free_space and not has_exact_fit:
                has_exact_fit = True
                yield free_space
        sum_bits ^= has_exact_fit << free_space
        while sum_bits:
            yield sum_bits.bit_length() - 1
            sum_bits ^= 1 << sum_bits.bit_length() - 1

    def _subsets(self, target_sum: int, max_size: int) -> Iterator[list[int]]:
        """Yield the subsets of items no larger than `max_size` that sum to `target_sum`, largest items first."""
        if target_sum == 0:
            yield []
        size = min(target_sum, max_size) + 1
        while self.steps > 0 and (size := self._largest_within(size - 1)) > 0:
            for count in range(min(self._counts[size], target_sum // size), 0, -1):
                self._add(size, -count)
                yield from (
                    [size] * count + rest
                    for rest in self._subsets(target_sum - size * count, size - 1)
                )
                self._add(size, count)

    def _dominated(self, items: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace a subset of `items` that is no larger in total."""
        single_item_sums = multi_item_sums = 0
        for size in items:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        replaceable_sums = 1 | single_item_sums | multi_item_sums
        self.steps -= waste
        return bool(multi_item_sums & self._present) or any(
            replaceable_sums << extra_size & self._present
            for extra_size in range(1, waste + 1)
        )
