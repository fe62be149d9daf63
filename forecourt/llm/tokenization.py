"""Distributed BPE encoding using a tree merge, and decoding.

Long texts are recursively split at their midpoint, regardless of token boundaries, and the leaves
are encoded in separate tasks. The results are merged bottom-up. Each boundary is retokenized in a
window that doubles until the tokens at its edges match the original tokens of both halves.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    SLICE_BYTES,
    bounded_slices,
    list_column,
    counts_to_offsets,
    split_batches,
)
from forecourt.llm.byte_bpe import encode, broadcast_vocabulary
from forecourt.llm.frames import select_id_and_text, repartition_if_small

LEAF_BYTES = 32 << 10
# The outer half of each side of the window must match, which exceeds the split pattern's lookahead.
FIRST_WINDOW_TOKENS = 64

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_LEAF_SCHEMA = "doc_id long, text_hash long, copies long, leaf int"


def encode_documents(
    docs: DataFrame, vocabulary_path: str | None = None, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to encoding the unsplit text.

    Null text is treated as empty and produces no tokens. Duplicate rows and rows with a null
    ``doc_id`` are preserved. Texts of up to ``leaf_bytes`` skip the split and its shuffle.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    texts = repartition_if_small(select_id_and_text(docs))
    is_long = F.octet_length("text") > leaf_bytes
    encode_leaves = partial(_encode_leaves, vocabulary=vocabulary)
    leaves = (
        texts.filter(is_long)
        .withColumn("text_hash", F.xxhash64("text"))
        .mapInArrow(
            partial(_split_leaves, leaf_bytes=leaf_bytes),
            "doc_id long, text_hash long, leaf int, text string",
        )
        .groupBy("doc_id", "text_hash", "leaf", "text")
        .agg(F.count("*").alias("copies"))
        .select("doc_id", "text_hash", "copies", "leaf", "text")
    )
    merged_df = (
        leaves.mapInArrow(encode_leaves, f"{_LEAF_SCHEMA}, ids array<int>")
        .repartition("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash", "leaf")
        .mapInArrow(partial(_merge_leaves, vocabulary=vocabulary), _ENCODED_SCHEMA)
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_leaves, _ENCODED_SCHEMA)
        .union(merged_df)
    )


def decode_documents(
    encoded_df: DataFrame, vocabulary_path: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Invalid UTF-8 bytes are replaced with U+FFFD. Null and unknown token IDs are skipped.
    """
    vocabulary = broadcast_vocabulary(encoded_df.sparkSession, vocabulary_path)
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(
        partial(_decode_batches, vocabulary=vocabulary),
        f"{_ENCODED_SCHEMA}, text string",
    )


def bisect_text(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve the text until each leaf fits in ``leaf_bytes`` or is one character."""
    if len(text) <= 1 or len(text.encode()) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    return bisect_text(text[:middle], leaf_bytes) + bisect_text(
        text[middle:], leaf_bytes
    )


def merge_token_ids(
    vocabulary: tiktoken.Encoding, parts: Sequence[np.ndarray]
) -> np.ndarray:
    """Merge the token IDs of consecutive parts into the token IDs of the full text."""
    if len(parts) == 1:
        return parts[0]
    middle = len(parts) // 2
    left = merge_token_ids(vocabulary, parts[:middle])
    right = merge_token_ids(vocabulary, parts[middle:])
    return _retokenize_boundary(vocabulary, np.concatenate([left, right]), len(left))


def _retokenize_boundary(
    vocabulary: tiktoken.Encoding, ids: np.ndarray, boundary: int
) -> np.ndarray:
    def splits_character(index: int) -> bool:
        return (
            0 < index < len(ids)
            and vocabulary.decode_single_token_bytes(ids[index])[0] >> 6 == 0b10
        )

    radius = max(
        [
            FIRST_WINDOW_TOKENS,
            *(4 * len(token) for token in vocabulary.special_tokens_set),
        ]
    )
    while True:
        start = max(boundary - radius, 0)
        stop = min(boundary + radius, len(ids))
        while splits_character(start):
            start -= 1
        while splits_character(stop):
            stop += 1
        old_ids = ids[start:stop]
        new_ids = encode(vocabulary, vocabulary.decode(old_ids.tolist()))
        margin = radius // 2
        left_matches = start == 0 or np.array_equal(new_ids[:margin], old_ids[:margin])
        right_matches = stop == len(ids) or np.array_equal(
            new_ids[-margin:], old_ids[-margin:]
        )
        if left_matches and right_matches:
            return np.concatenate([ids[:start], new_ids, ids[stop:]])
        radius *= 2


def _split_leaves(
    batches: Iterator[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        trees = [bisect_text(text, leaf_bytes) for text in batch["text"].to_pylist()]
        row_indices = np.repeat(np.arange(len(trees)), [len(tree) for tree in trees])
        leaf_indices = pa.array(
            [index for tree in trees for index in range(len(tree))], pa.int32()
        )
        leaves = (
            batch.drop_columns("text")
            .take(row_indices)
            .append_column("leaf", leaf_indices)
        )
        yield leaves.append_column(
            "text", pa.array([leaf for tree in trees for leaf in tree])
        )


def _encode_leaves(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids = [encode(vocabulary.value, text) for text in batch["text"].to_pylist()]
        ids_column = list_column(
            np.concatenate(ids), counts_to_offsets([len(leaf_ids) for leaf_ids in ids])
        )
        yield batch.drop_columns("text").append_column("ids", ids_column)


def _merge_leaves(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    leaves = (
        (document, ids.values.to_numpy())
        for batch in batches
        for document, ids in zip(
            batch.drop_columns(["leaf", "ids"]).to_pylist(), batch["ids"]
        )
    )
    for document, parts in groupby(leaves, itemgetter(0)):
        ids = merge_token_ids(vocabulary.value, [ids for _, ids in parts])
        row = {
            "doc_id": pa.array([document["doc_id"]], pa.int64()),
            "ids": list_column(ids, counts_to_offsets([len(ids)])),
        }
        for _ in range(document["copies"]):
            yield pa.record_batch(row)


def _decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    token_bytes = None
    for input_batch in batches:
        if token_bytes is None:
            token_bytes = _build_token_bytes(vocabulary.value)
        lengths = pc.list_value_length(input_batch["ids"]).fill_null(0).to_numpy()
        for row_slice in bounded_slices(lengths, SLICE_BYTES // 4):
            batch = input_batch[row_slice]
            ids = batch["ids"].flatten().fill_null(-1).to_numpy().view(np.uint32)
            tokens = token_bytes.take(np.minimum(ids, len(token_bytes) - 1))
            texts = pc.binary_join(
                list_column(tokens, counts_to_offsets(lengths[row_slice])), b""
            )
            decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
            yield batch.append_column("text", pa.array(decoded, pa.string()))


def _build_token_bytes(vocabulary: tiktoken.Encoding) -> pa.Array:
    """Return token bytes indexed by token ID, with a trailing empty entry for unknown IDs."""
    return pa.array(
        [*vocabulary.decode_tokens_bytes(range(vocabulary.n_vocab)), b""], pa.binary()
    )
