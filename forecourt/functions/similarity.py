"""Text similarity that ignores word order.

The score is ``200 * LCS / (len a + len b)`` after sorting the words of each string, where LCS is
the length of their longest common subsequence of characters. Spark has no LCS function, so it is
computed with NumPy on Arrow batches; everything else uses built-in expressions.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from forecourt.functions.text import split_words

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WORD_BITS = 32


def sort_words(text: Column | str) -> Column:
    """Sort words in code-point order, keeping duplicates, and join them with single spaces."""
    return F.array_join(F.sort_array(split_words(text)), " ")


def lcs_ratio(a: Column | str, b: Column | str) -> Column:
    """Return the LCS similarity (0 to 100) without sorting words; null if either input is null."""
    # Mark as nondeterministic so Catalyst cannot evaluate it before candidate pairs are pruned.
    lcs_length = F.arrow_udf(_lcs_lengths, LongType()).asNondeterministic()(a, b)
    total_length = F.length(a) + F.length(b)
    return F.when(total_length == 0, 100.0).otherwise(200.0 * lcs_length / total_length)


def token_sort_ratio(a: Column | str, b: Column | str) -> Column:
    """Return the LCS similarity of two strings after sorting the words of each."""
    return lcs_ratio(sort_words(a), sort_words(b))


def min_lcs_length(total_length: Column, cutoff: float) -> Column:
    """Return the minimum LCS length needed to reach ``cutoff`` for the given combined length."""
    return F.ceil(total_length * cutoff / 200).cast("int")


def character_signature(sorted_characters: Column) -> Column:
    """Build a 64-bit signature, flipping one hashed bit per (character, occurrence index) pair."""
    zero = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    occurrence_hashes = F.transform(
        sorted_characters,
        lambda char, i: F.hash(char, i - F.array_position(sorted_characters, char)),
    )
    return F.aggregate(
        occurrence_hashes,
        zero,
        lambda acc, x: acc.bitwiseXOR(F.call_function("shiftleft", one, F.pmod(x, 64))),
    )


def ratio_upper_bound(
    signature_a: Column, signature_b: Column, total_length: Column
) -> Column:
    """Return an upper bound on similarity: each differing bit implies an unmatched character."""
    return (
        100.0
        * (total_length - F.bit_count(signature_a.bitwiseXOR(signature_b)))
        / total_length
    )


def _lcs_lengths(a: pa.Array, b: pa.Array) -> pa.Array:
    """Compute each pair's LCS length, bucketing by size so long strings do not slow the rest."""
    a, b = a.fill_null(""), b.fill_null("")
    max_lengths = pc.max_element_wise(pc.utf8_length(a), pc.utf8_length(b)).to_numpy()
    bucket_sizes = max_lengths // _WORD_BITS + 1
    lengths = np.zeros(len(a), np.int64)
    for size in np.unique(bucket_sizes):
        rows = np.flatnonzero(bucket_sizes == size)
        width = size * _WORD_BITS
        left = _code_points(a.take(rows), width, -1)
        right = _code_points(b.take(rows), width, -2)
        lengths[rows] = _bit_parallel_lcs(left, right)
    return pa.array(lengths)


def _code_points(texts: pa.Array, width: int, padding: int) -> np.ndarray:
    fixed_width = texts.to_numpy(zero_copy_only=False).astype(f"U{width}")
    codes = fixed_width.view(np.int32).reshape(-1, width)
    codes[np.arange(width) >= pc.utf8_length(texts).to_numpy()[:, None]] = padding
    return codes


def _bit_parallel_lcs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run bit-parallel LCS (Hyyrö, 2004) on all row pairs; the zero-bit count is the LCS length."""
    word_mask = np.uint64((1 << _WORD_BITS) - 1)
    state = np.full((b.shape[1] // _WORD_BITS, len(b)), word_mask)
    for characters in a.T:
        match_masks = np.packbits(b == characters[:, None], bitorder="little").view(
            "<u4"
        )
        carry = np.uint64(0)
        for word, match_mask in zip(state, match_masks.reshape(len(b), -1).T):
            matched = word & match_mask
            total = word + matched + carry
            carry = total >> np.uint64(_WORD_BITS)
            word[:] = (total | (word - matched)) & word_mask
    return np.bitwise_count(state ^ word_mask).sum(axis=0)
