"""Vectorized word splitting and word n-gram hashing for batches of texts.

A word is a maximal sequence of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.
"""

import numpy as np
import pyarrow as pa

from forecourt.llm.arrays import flatten_bytes, mix64, counts_to_offsets, concat_ranges

WHITE_SPACE = r"[\x20\x09-\x0D]+"

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """Word offsets for a batch of texts.

    Word ``w`` is ``data[starts[w]:ends[w]]``; text ``t`` has words ``first[t]:first[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = flatten_bytes(texts)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 0x20) & (
            (self.data < 0x09) | (self.data > 0x0D)
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        within_word = prev_in_word & next_in_word
        within_word[self.text_offsets] = False
        self.starts = np.flatnonzero(next_in_word ^ within_word)
        self.ends = np.flatnonzero(prev_in_word ^ within_word)
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Hash each word to 64 bits in 8-byte chunks. Different seeds give unrelated hashes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        salt = np.uint64((seed + 1) * _GOLDEN_RATIO % 2**64)

        def read_chunks(offsets: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return (
                uint64_view[offsets] & _BYTE_PREFIX_MASKS[np.minimum(ends - offsets, 8)]
            )

        lengths = self.ends - self.starts
        hashes = mix64(read_chunks(self.starts, self.ends) ^ salt) + lengths.view(
            np.uint64
        )
        long_word_indices = np.flatnonzero(lengths > 8)
        tail_chunk_counts = (lengths[long_word_indices] - 1) // 8
        chunk_indices = concat_ranges(
            np.ones_like(tail_chunk_counts), tail_chunk_counts
        )
        word_indices = np.repeat(long_word_indices, tail_chunk_counts)
        tail_chunks = read_chunks(
            self.starts[word_indices] + 8 * chunk_indices, self.ends[word_indices]
        )
        tail_chunks = mix64(tail_chunks ^ mix64(chunk_indices.view(np.uint64) + salt))
        hashes[long_word_indices] += np.add.reduceat(
            tail_chunks, counts_to_offsets(tail_chunk_counts)[:-1]
        )
        return mix64(hashes)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values, building up the window by doubling."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * np.uint64(_GOLDEN_RATIO) + hashes[step:])
        current_width += step
    return hashes
