"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Process text in blocks of about this size so that temporary arrays fit in the CPU cache.
BLOCK_BYTES = 256 * 1024

# The increment and multipliers of the SplitMix64 generator.
ODD_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an Arrow string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), counts_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from flat values and `offsets`, or from the rows of a matrix."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose element `i` is the big-endian uint64 starting at byte `i`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1)


def block_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return (start, end) row ranges that group whole texts into blocks of about `BLOCK_BYTES`."""
    starts = flatten_bytes(texts)[1][:-1]
    return pairwise(
        [*np.flatnonzero(run_start_mask(starts // BLOCK_BYTES)), len(texts)]
    )


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about `BLOCK_BYTES` of `text` each."""
    for batch in batches:
        for start, end in block_bounds(batch["text"]):
            yield batch.slice(start, end - start)


class HashIndex:
    """Sorted index of well-mixed 64-bit hashes, with a prefilter to reject most misses cheaply."""

    def __init__(self, hashes: np.ndarray):
        self.keys = np.unique(hashes)
        self._flags = np.zeros(2 ** min(len(self.keys).bit_length() + 5, 24), bool)
        self._flags[self._slots(self.keys)] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up `probes` and return the indices of the matches in `probes` and in `keys`."""
        candidates = np.flatnonzero(self._flags[self._slots(probes)])
        key_indices = np.minimum(
            np.searchsorted(self.keys, probes[candidates]), len(self.keys) - 1
        )
        is_match = self.keys[key_indices] == probes[candidates]
        return candidates[is_match], key_indices[is_match]

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._flags) - 1)
