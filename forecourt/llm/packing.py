"""Pack tokenised documents into fixed-length training sequences without unnecessary splits."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    binary_column,
    counts_to_offsets,
    concat_ranges,
    split_batches,
)
from forecourt.llm.byte_bpe import encode, broadcast_vocabulary
from forecourt.llm.frames import select_id_and_text, repartition_if_small
from forecourt.llm.packing_plan import plan_sequences
from forecourt.operators.ordered import add_row_numbers
from forecourt.scratch import checkpoint, materialize_parquet

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_SLOT_COLUMNS = [
    "length",
    "first_place",
    "places",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary_path: str | None = None
) -> DataFrame:
    """Tokenise and pack documents, returning :func:`place_pieces` rows with their token ``ids``."""
    # Materialise to keep the surrogate keys stable. They are unique even for duplicate rows and
    # null ids.
    pieces = split_into_pieces(docs, capacity, vocabulary_path)
    pieces = materialize_parquet(
        pieces.withColumn("key", F.monotonically_increasing_id())
    )
    placements = place_pieces(pieces, capacity, keep=["key"])
    return placements.join(pieces.select("key", "ids"), "key").drop("key")


def split_into_pieces(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, the
    ``piece`` index, its ``start`` in the document, its ``length``, its ``ids`` as little-endian
    uint32 values and their checksum ``ids_crc32``. Null text is treated as empty and yields only
    ``end_id``. Duplicate rows and rows with a null id are processed like any other document.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    pieces = repartition_if_small(select_id_and_text(docs)).mapInArrow(
        partial(
            _tokenize_and_split, vocabulary=vocabulary, capacity=capacity, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def place_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, keep: Sequence[str] = ()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, retaining ``PIECE_COLUMNS`` and ``keep``.

    Only the length histogram is collected to the driver. The packing plan built from it numbers
    the slots for each length, and the n-th piece of a length takes the n-th slot. Row numbering
    is spread across tasks even for the most common length, usually ``capacity``. Sequences are
    numbered from 0 and have no gaps.
    """
    pieces = checkpoint(pieces.select(*PIECE_COLUMNS, *keep))
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        if length is None or not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {capacity}"
            )
        demand[length] = count
    # Safe to broadcast: the plan's size is bounded by its configuration pool, and so by capacity.
    slots = F.broadcast(pieces.sparkSession.createDataFrame(_build_slot_table(demand)))
    slot_index = F.col("place") - F.col("first_place")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_index, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    return (
        add_row_numbers(pieces, ["length", "ids_crc32", "doc_id", "piece"])
        .join(slots, "length")
        .filter(slot_index.between(0, F.col("places") - 1))
        .select(
            *PIECE_COLUMNS,
            *keep,
            sequence_id.alias("sequence_id"),
            offset.alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per sequence.

    Each row holds the concatenated token ``ids`` and the positions of its ``pieces``.
    """
    piece = F.struct("offset", "length", "doc_id", "start")
    parts = F.sort_array(F.collect_list(F.struct(piece.alias("piece"), "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.piece").alias("pieces"),
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        encoded = [encode(vocabulary.value, text) for text in batch["text"].to_pylist()]
        token_counts = np.array([len(ids) for ids in encoded])
        ids = np.insert(
            np.concatenate(encoded), np.cumsum(token_counts), end_id
        ).astype("<u4")
        n_pieces = token_counts // capacity + 1
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = concat_ranges(np.zeros_like(token_counts), n_pieces)
        lengths = np.where(
            piece_index == 0, token_counts[doc_index] % capacity + 1, capacity
        )
        offsets = counts_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece_index.astype(np.int32),
                "start": offsets[:-1] - counts_to_offsets(token_counts + 1)[doc_index],
                "length": lengths,
                "ids": binary_column(ids, offsets),
            }
        )


def _build_slot_table(demand: np.ndarray) -> pa.Table:
    """Map each length in each configuration to a row-number range of the length-sorted pieces."""
    rows = []
    row_offsets = counts_to_offsets(demand)
    sequence_id = 0
    for configuration, n_sequences in plan_sequences(demand).items():
        offset = 0
        for length, count in Counter(configuration).items():
            rows.append(
                (
                    length,
                    row_offsets[length] + 1,
                    n_sequences * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            row_offsets[length] += n_sequences * count
            offset += length * count
        sequence_id += n_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
