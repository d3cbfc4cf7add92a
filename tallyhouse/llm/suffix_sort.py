"""Executor-side passes of a depth-limited suffix sort.

A text is a sequence of `width`-byte symbols: either its raw bytes or its word hashes.
Positions, depths and anchor lengths are measured in symbols.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    ODD_CONSTANT,
    HashIndex,
    run_start_mask,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    concat_ranges,
    iter_text_blocks,
)
from tallyhouse.llm.shingles import NOT_SPACE, split_words

WORD_CODE_BYTES = 8

_CHUNK_SUFFIXES = 64 * 1024
# The minimizer never changes in periodic text; splitting its run yields few distinct segments.
_MAX_RUN_SUFFIXES = 1024
# Radix digits are faster to read from an aligned copy, but the copy costs eight bytes per symbol.
_MAX_COPIED_SYMBOLS_PER_SUFFIX = 16


def word_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each `text` as `bytes` containing the 64-bit hash of every word, in order."""
    for block in iter_text_blocks(batches):
        words = split_words(block["text"], NOT_SPACE)
        offsets = (words.offsets * WORD_CODE_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.hashes())]
        codes = pa.Array.from_buffers(pa.binary(), len(block), buffers)
        yield pa.record_batch({"key": block["key"], "bytes": codes})


def digit_runs(
    batches: Iterable[pa.RecordBatch], depth: int, anchor: int, width: int = 1
) -> Iterator[pa.RecordBatch]:
    """Compute a `digit` for each suffix of at least `depth` symbols and yield runs of equal digits.

    The digit is the suffix's minimizer: the minimum hash of any `anchor` consecutive symbols within
    its first `depth`. A run's `weight` is its text's `copies`, doubled if the anchor recurs nearby,
    since only then can two suffixes in the same run be equal.
    """
    chunk_size = _CHUNK_SUFFIXES + depth
    powers = np.cumprod(np.full(chunk_size, ODD_CONSTANT))
    inverse_powers = np.cumprod(
        np.full(chunk_size, pow(int(ODD_CONSTANT), -1, 2**64), np.uint64)
    )

    def find_chunk_runs(
        data: np.ndarray, offsets: np.ndarray, chunk_start: int
    ) -> list[np.ndarray]:
        chunk = data[chunk_start : chunk_start + chunk_size - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = mix64(
            (prefix_sums[anchor:] - prefix_sums[:-anchor])
            * inverse_powers[: len(prefix_sums) - anchor]
        )
        minimizers = _sliding_minima(hashes, depth - anchor + 1)

        is_run_start = run_start_mask(minimizers)
        boundaries = np.concatenate([offsets, offsets - depth + 1]) - chunk_start
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        run_starts = np.flatnonzero(is_run_start)
        split_counts = -(
            -np.diff(run_starts, append=len(minimizers)) // _MAX_RUN_SUFFIXES
        )
        run_starts = np.repeat(
            run_starts, split_counts
        ) + _MAX_RUN_SUFFIXES * concat_ranges(0, split_counts)
        run_lengths = np.diff(run_starts, append=len(minimizers))

        index = HashIndex(minimizers[run_starts])
        anchor_recurs = (
            np.bincount(index.find(hashes)[1])[index.find(minimizers[run_starts])[1]]
            > 1
        )
        text_ids = np.searchsorted(offsets, chunk_start + run_starts, "right") - 1
        in_bounds = chunk_start + run_starts + depth <= offsets[text_ids + 1]
        columns = (
            text_ids,
            minimizers[run_starts],
            chunk_start + run_starts - offsets[text_ids],
            run_lengths,
            anchor_recurs,
        )
        return [column[in_bounds] for column in columns]

    for batch in batches:
        data, offsets = flatten_bytes(batch["bytes"])
        data, offsets = data.view(f"u{width}"), offsets // width
        chunk_starts = range(0, len(data) - depth + 1, _CHUNK_SUFFIXES)
        chunk_runs = [
            find_chunk_runs(data, offsets, chunk_start) for chunk_start in chunk_starts
        ]
        text_ids, minimizers, run_starts, run_lengths, anchor_recurs = map(
            np.concatenate, zip(*chunk_runs, strict=True)
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(text_ids),
                "digit": minimizers.view(np.int64),
                "first": run_starts.astype(np.int32),
                "suffixes": run_lengths.astype(np.int32),
                "weight": batch["copies"].to_numpy()[text_ids] * (1 + anchor_recurs),
            }
        )


def find_repeats_in_buckets(segments: pa.Table, depth: int, width: int = 1) -> pa.Table:
    """Sort complete buckets of distinct text segments and return the runs of duplicated suffixes.

    If `segments` has a `holder` column, only duplicates from a different holder count.
    """
    data, offsets = flatten_bytes(segments["bytes"].combine_chunks())
    offsets = offsets // width
    suffix_counts = np.diff(offsets) - depth + 1
    has_duplicates = segments["copies"].to_numpy() > 1
    bucket_ids = np.unique(segments["digit"].to_numpy(), return_inverse=True)[1]
    needs_sort = np.isin(bucket_ids, bucket_ids[~has_duplicates])
    order = np.flatnonzero(needs_sort)[np.argsort(bucket_ids[needs_sort])]

    holder_ids = None
    if "holder" in segments.column_names:
        segment_holder_ids = np.unique(
            segments["holder"].to_numpy(), return_inverse=True
        )[1]
        # A duplicated segment has several holders, so use a sentinel that matches no single holder.
        holder_ids = np.repeat(
            np.where(has_duplicates, -1, segment_holder_ids), np.diff(offsets)
        )

    is_repeated = np.zeros(offsets[-1], bool)
    is_repeated[
        concat_ranges(offsets[:-1][has_duplicates], suffix_counts[has_duplicates])
    ] = True
    starts = concat_ranges(offsets[order], suffix_counts[order])
    group_ids = np.repeat(bucket_ids[order], suffix_counts[order])
    is_repeated[
        find_equal_suffixes(
            data, starts, run_start_mask(group_ids), depth, width, holder_ids
        )
    ] = True

    is_run_start = run_start_mask(is_repeated)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(is_repeated))[is_repeated[run_starts]]
    run_starts = run_starts[is_repeated[run_starts]]
    segment_ids = np.searchsorted(offsets, run_starts, "right") - 1
    return pa.table(
        {
            "key": segments["key"].take(segment_ids),
            "first": (run_starts - offsets[segment_ids]).astype(np.int32),
            "suffixes": run_lengths.astype(np.int32),
        }
    )


def find_equal_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    is_group_start: np.ndarray,
    depth: int,
    width: int = 1,
    holder_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return the suffixes whose first `depth` symbols match another in their group, in sort order.

    `is_group_start` marks the first suffix of each group. Each radix pass sorts the groups by their
    next eight bytes, splits them where those differ, and drops singleton groups. If per-symbol
    `holder_ids` are given, groups whose suffixes all share one holder are dropped as well.
    """
    byte_windows = sliding_uint64_view(data)[::width]
    if len(byte_windows) <= _MAX_COPIED_SYMBOLS_PER_SUFFIX * len(starts):
        byte_windows = byte_windows.astype(np.uint64)
    starts = starts.copy()
    is_group_start = is_group_start.copy()
    for offset in range(0, depth, 8 // width):
        digits = byte_windows[offset:][starts] >> np.uint64(
            8 * max(8 - (depth - offset) * width, 0)
        )
        mixed_indices, group_ids = _in_mixed_groups(digits, is_group_start)
        order = mixed_indices[np.lexsort((digits[mixed_indices], group_ids))]
        starts[mixed_indices], digits[mixed_indices] = starts[order], digits[order]
        is_group_start |= run_start_mask(digits)
        has_match = ~(is_group_start & np.roll(is_group_start, -1))
        starts = starts[has_match]
        is_group_start = is_group_start[has_match]
    return (
        starts
        if holder_ids is None
        else starts[_in_mixed_groups(holder_ids[starts], is_group_start)[0]]
    )


def _in_mixed_groups(
    values: np.ndarray, is_group_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and group id of each element in a group with multiple distinct values."""
    bounds = np.flatnonzero(np.append(is_group_start, True))
    group_ids = (
        np.searchsorted(
            bounds, np.flatnonzero(run_start_mask(values) & ~is_group_start)
        )
        - 1
    )
    group_ids = group_ids[run_start_mask(group_ids)]
    group_sizes = bounds[group_ids + 1] - bounds[group_ids]
    return concat_ranges(bounds[group_ids], group_sizes), np.repeat(
        group_ids, group_sizes
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
