"""Task-side steps of the depth-limited suffix sort: split texts into runs, then radix-sort each bucket of runs.

Suffixes are compared on their first `window` bytes only. A suffix's anchor is the minimum hash over the substrings
of about a third of that length within its window (a minimizer; Roberts et al., 2004). Equal windows have equal
anchors, so the anchor can serve as the most significant radix digit. Unlike a leading byte, an anchor is shared by
dozens of adjacent suffixes, so they can be shuffled as a single run with one copy of their bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from lanewatch.llm.arrays import (
    build_binary_array,
    lengths_to_offsets,
    get_binary_buffers,
    chain,
    run_start_mask,
    concat_ranges,
)

_DIGIT_BYTES = 8
# Suffixes processed per chunk, sized to keep the working arrays in the CPU cache.
_CHUNK_SUFFIXES = 2**17


def _radix_digits(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def _truncate_digits(digits: np.ndarray, length: int) -> np.ndarray:
    """Keep only the first `length` bytes of each digit."""
    return (
        digits
        if length >= _DIGIT_BYTES
        else digits >> np.uint64(8 * (_DIGIT_BYTES - length))
    )


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window values of size `width` into values of size `target_width` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _compute_anchors(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and a mask of the windows that start with their anchor."""
    ngram_size = max(
        window // 3 // _DIGIT_BYTES * _DIGIT_BYTES, min(window, _DIGIT_BYTES)
    )
    hashes = _widen_windows(
        _truncate_digits(_radix_digits(data), ngram_size),
        _DIGIT_BYTES,
        ngram_size,
        chain,
    ).view(np.int64)
    anchors = _widen_windows(
        hashes[: len(data) - ngram_size + 1], 1, window - ngram_size + 1, np.minimum
    )
    return anchors, anchors == hashes[: len(anchors)]


def cut_runs(
    batches: Iterator[pa.RecordBatch], window: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Split text segments `(id, digest, start, bytes)` into runs `(id, digest, start, end, anchor)`.

    An extra column holds the run's `bytes` if `with_bytes` is set, and otherwise flags runs that may be `periodic`.
    Two windows in the same run can only be equal if the run continues after its anchor has left the window.
    """
    for batch in batches:
        data, offsets = get_binary_buffers(batch["bytes"])
        doc_keys = batch.select(["id", "digest"])
        position_shifts = np.asarray(batch["start"]) - offsets[:-1]
        boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
        for chunk_start in range(0, len(data) - window + 1, _CHUNK_SUFFIXES):
            anchors, starts_with_anchor = _compute_anchors(
                data[chunk_start : chunk_start + _CHUNK_SUFFIXES + window - 1], window
            )
            is_run_start = run_start_mask(anchors)
            is_run_start[
                boundaries[
                    slice(
                        *np.searchsorted(
                            boundaries, [chunk_start, chunk_start + len(anchors)]
                        )
                    )
                ]
                - chunk_start
            ] = True
            split_points = np.flatnonzero(is_run_start)
            text_indices = (
                np.searchsorted(offsets, chunk_start + split_points, "right") - 1
            )
            in_bounds = chunk_start + split_points + window <= offsets[text_indices + 1]
            starts = chunk_start + split_points[in_bounds]
            text_indices = text_indices[in_bounds]
            counts = np.diff(split_points, append=len(anchors))[in_bounds]
            runs = _build_span_batch(
                doc_keys.take(text_indices),
                position_shifts[text_indices] + starts,
                counts,
            )
            runs = runs.append_column("anchor", pa.array(anchors[starts - chunk_start]))
            if with_bytes:
                lengths = counts + window - 1
                yield runs.append_column(
                    "bytes",
                    build_binary_array(
                        data[concat_ranges(starts, lengths)],
                        lengths_to_offsets(lengths),
                    ),
                )
            else:
                periodic = np.logical_or.reduceat(
                    starts_with_anchor & ~np.roll(is_run_start, -1), split_points
                )
                yield runs.append_column("periodic", pa.array(periodic[in_bounds]))


def _build_span_batch(
    doc_keys: pa.RecordBatch, starts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    with_start = doc_keys.append_column("start", pa.array(starts, pa.int32()))
    return with_start.append_column("end", pa.array(starts + counts, pa.int32()))


def first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans of suffixes whose window is a first occurrence, given runs sorted by anchor, then corpus position."""
    for runs in _rebatch_by_bucket(batches):
        # Deduplicate runs: dictionary codes follow order of appearance, so only a first occurrence raises the running max.
        runs = runs.filter(
            run_start_mask(
                np.maximum.accumulate(
                    np.asarray(runs["bytes"].dictionary_encode().indices)
                )
            )
        )
        data, offsets = get_binary_buffers(runs["bytes"])
        counts = np.diff(offsets) - window + 1
        suffixes = concat_ranges(offsets[:-1], counts)
        buckets = np.repeat(
            np.cumsum(run_start_mask(np.asarray(runs["anchor"]))), counts
        )
        is_first = np.zeros(len(data) + 1, bool)
        is_first[suffixes] = True
        is_first[find_repeated_suffixes(data, suffixes, buckets, window)] = False
        starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        run_indices = np.searchsorted(offsets, starts, "right") - 1
        doc_positions = (
            np.asarray(runs["start"])[run_indices] + starts - offsets[run_indices]
        )
        yield _build_span_batch(
            runs.select(["id", "digest"]).take(run_indices),
            doc_positions,
            ends - starts,
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch runs into chunks of about `_CHUNK_SUFFIXES` suffixes without splitting an anchor's bucket."""
    remainder = None
    for batch in batches:
        runs = batch if remainder is None else pa.concat_batches([remainder, batch])
        suffix_offsets = lengths_to_offsets(
            np.asarray(runs["end"]) - np.asarray(runs["start"])
        )
        bucket_starts = np.flatnonzero(run_start_mask(np.asarray(runs["anchor"])))
        start = 0
        for end in bucket_starts[
            run_start_mask(suffix_offsets[bucket_starts] // _CHUNK_SUFFIXES)
        ][1:]:
            yield runs[start:end]
            start = end
        remainder = runs[start:]
    if remainder:
        yield remainder


def find_repeated_suffixes(
    data: np.ndarray, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first `depth` bytes match an earlier suffix in the same bucket.

    Each radix pass sorts the groups that are still tied by their next digit and drops singleton groups. The sort
    is stable, so every group that remains at full depth starts with its first occurrence.
    """
    digits = _radix_digits(data)
    suffixes = suffixes.copy()
    groups = buckets
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        digit = _truncate_digits(digits[suffixes + byte_offset], depth - byte_offset)
        is_group_start = run_start_mask(groups)
        groups_to_split = groups[run_start_mask(digit) & ~is_group_start]
        if len(groups_to_split):
            unsorted = np.flatnonzero(np.isin(groups, groups_to_split, kind="table"))
            order = unsorted[np.lexsort((digit[unsorted], groups[unsorted]))]
            suffixes[unsorted], digit[unsorted] = suffixes[order], digit[order]
            is_group_start |= run_start_mask(digit)
            is_tied = ~(is_group_start & np.roll(is_group_start, -1))
            suffixes = suffixes[is_tied]
            groups = np.cumsum(is_group_start[is_tied])
    return suffixes[~run_start_mask(groups)]
