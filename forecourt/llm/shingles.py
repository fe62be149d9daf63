"""Compute word shingle sets and MinHash signatures for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import mix64, counts_to_offsets, concat_ranges, run_starts
from forecourt.llm.words import Words, rolling_hashes

COLUMNS_PER_PRODUCT = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words produces one shingle;
    a text with no words produces none.
    """
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short one still produces a full-width shingle.
    padded_offsets = words.first + (width - 1) * np.arange(len(words.first))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingles = rolling_hashes(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = counts_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    distinct_mask = run_starts(shingles)
    distinct_mask[offsets[:-1][counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]


def minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_hashes: int
) -> np.ndarray:
    """Return one row of ``n_hashes`` 16-bit MinHash values per set, or zeros for an empty set.

    The fraction of matching values in two signatures estimates the sets' Jaccard similarity.
    """
    nonempty_idx = np.flatnonzero(np.diff(offsets))
    starts = offsets[nonempty_idx]
    hash_halves = shingles.astype(np.uint32), (shingles >> 32).astype(np.uint32)
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.empty((n_hashes, len(nonempty_idx)), np.uint32)
    permuted = np.empty_like(hash_halves[0])
    for position, multiplier in enumerate(multipliers):
        np.multiply(hash_halves[position % 2], multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=min_hashes[position])
    signatures = np.zeros((len(offsets) - 1, n_hashes), np.uint16)
    signatures[nonempty_idx] = mix64(min_hashes.T.astype(np.uint64)) >> 48
    return signatures


def shingle_sets_per_text(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return one shingle set per text, hashing duplicate texts only once."""
    texts = texts.dictionary_encode()
    shingles, offsets = shingle_sets(texts.dictionary, width)
    sets = np.split(shingles, offsets[1:-1])
    return [sets[index] for index in texts.indices.to_pylist()]


def overlap_sizes(
    left: pa.Array, right: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the full shingle sets for each pair of texts."""
    pairs = list(
        zip(shingle_sets_per_text(left, width), shingle_sets_per_text(right, width))
    )
    n_shared = np.array(
        [len(np.intersect1d(a, b, assume_unique=True)) for a, b in pairs]
    )
    return n_shared, np.array([len(a) + len(b) for a, b in pairs]) - n_shared


def intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray] | None = None
) -> np.ndarray:
    """Return pairwise intersection sizes between ``left`` and ``right``, or within ``left``.

    The matrix products run in column chunks and only include shingles found in at least two sets.
    """
    sets = left + (right or [])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    is_run_start = run_starts(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    n_shared = np.zeros((len(left), len(right or left)), np.int64)
    chunk_starts = np.flatnonzero(run_starts(columns // COLUMNS_PER_PRODUCT))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[stop - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] - columns[start]] = 1
        n_shared += (incidence[: len(left)] @ incidence[-n_shared.shape[1] :].T).astype(
            np.int64
        )
    return n_shared
