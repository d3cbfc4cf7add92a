"""Tokenize batches of texts and compute 64-bit hashes of their words and word shingles."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    ODD_CONSTANT,
    run_start_mask,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

# Lookup tables that flag which bytes are part of a word. NOT_SPACE accepts everything except ASCII
# whitespace; ALPHANUMERIC accepts only letters, digits and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))


class Words(NamedTuple):
    """A batch of tokenized texts. The words of text `i` span `offsets[i]` to `offsets[i + 1]`."""

    eights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a hash of each full word."""
        word_hashes = self._leading(self.starts, self.lengths)
        long_word_ids = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = self._leading(
            self.starts[word_ids] + byte_offsets, self.lengths[word_ids] - byte_offsets
        )
        word_hashes[long_word_ids] += np.add.reduceat(
            tail_hashes, counts_to_offsets(tail_counts)[:-1]
        )
        return word_hashes

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first `size` bytes (at most 8) of each word.

        A truncated word hashes differently from a complete word with the same bytes.
        """
        hashes = self._leading(self.starts, np.minimum(self.lengths, size))
        return np.where(self.lengths > size, ~hashes, hashes)

    def _leading(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash each span's length together with up to eight of its leading bytes."""
        lengths = lengths.view(np.uint64)
        prefixes = self.eights[starts] >> (64 - 8 * np.minimum(lengths, 8))
        return mix64(mix64(prefixes) + lengths * ODD_CONSTANT)


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Split each text into maximal runs of `word_bytes`, lowercasing ASCII letters."""
    data, offsets = flatten_bytes(texts)
    delimited = np.insert(data, offsets, ord(" ")).tobytes().lower()
    is_word_byte = np.frombuffer(delimited.translate(word_bytes), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    word_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    byte_windows = sliding_uint64_view(np.frombuffer(delimited, np.uint8))
    return Words(byte_windows, starts, ends - starts, word_offsets)


def split_normalised_words(texts: pa.Array) -> Words:
    """Split valid UTF-8 texts into lowercase words, dropping ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles, and their offsets.

    A text with fewer than `size` words yields a single shingle; a text with no words yields none.
    """
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that shingles never cross into the next one.
    padded_offsets = counts_to_offsets(word_counts + size)
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = padded[:-size].copy()
    for shift in range(1, size):
        rolling_hashes *= ODD_CONSTANT
        rolling_hashes += padded[shift : shift - size]
    shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
    return sorted_distinct(
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        counts_to_offsets(shingle_counts),
    )


def sorted_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each segment in place and return the deduplicated segments with their new offsets."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = run_start_mask(values)
    is_new[offsets[offsets < len(values)]] = True
    distinct_indices = np.flatnonzero(is_new)
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)
