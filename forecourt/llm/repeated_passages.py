"""Remove passages that occur more than once in a corpus, using a count-min sketch as a prefilter.

1. Hash-partition the documents into blocks and build a sketch of each block's word windows.
2. Merge the sketches per shard. The merged sketch grows with the corpus, so it is never collected
   or broadcast. Instead, each shard sends each block a mask of its entries counted at least twice.
   Count-min never underestimates, so these candidates include every repeated window.
3. Group only the candidates by a 128-bit fingerprint. Those that occur once are false positives.
   Even a passage shared by half the corpus produces just one row per block and is never joined.
4. Remove the candidates from each block, excluding the false positives.

The text is shuffled once; all three passes over it reuse that shuffle.
"""

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.arrays import (
    binary_column,
    flatten_bytes,
    list_column,
    mix64,
    counts_to_offsets,
    concat_ranges,
    run_starts,
)
from forecourt.llm.frames import hash_bucket
from forecourt.llm.words import Words, rolling_hashes
from forecourt.operators.columns import quoted

WINDOW_WORDS = 35
BLOCK_BYTES = 2 << 20
BLOCKS_PER_SHARD = 8
# These settings give a false positive rate of about 1% for unique windows.
SKETCH_ROWS = 3
COUNTERS_PER_ENTRY = 4.0

_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long, "
    "removed_spans array<struct<first_word: long, n_words: long>>"
)
_REPEATED_IN_BLOCK = -1


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    counters_per_entry: float = COUNTERS_PER_ENTRY,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including the first, and repeats are detected on the original
    input. Returns one row per input row: the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, ``removed_spans`` in word positions, and a ``document`` struct holding all other
    input columns, regardless of name. Whitespace following a removed span is also dropped; all
    other text is unchanged.

    Null text stays null and has zero words. Text shorter than the window is unchanged. Duplicate
    rows count as repeats. Rows are partitioned by both ``doc_id`` and text to avoid skew from many
    copies of one text or many texts with the same id, including null.
    """
    total_bytes = docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(total_bytes / block_bytes), 8 * parallelism)
    make_block = partial(
        _Block, window=window, shards=max(n_blocks // BLOCKS_PER_SHARD, 8 * parallelism)
    )
    bucketed_df = docs_df.select(
        hash_bucket(n_blocks, "doc_id", "text").alias("block"),
        F.col("text").cast("string"),
        F.struct(*(quoted(name) for name in docs_df.columns if name != "text")).alias(
            "document"
        ),
    )
    blocks = bucketed_df.groupBy("block")

    sketches_df = blocks.applyInArrow(
        lambda block: _build_sketch(make_block(block)),
        "shard long, block long, keys binary, twice binary",
    )
    candidates_df = sketches_df.groupBy("shard").applyInArrow(
        lambda shard: _merge_sketches(shard, counters_per_entry),
        "shard long, block long, suspects binary",
    )
    fingerprints_df = blocks.cogroup(candidates_df.groupBy("block")).applyInArrow(
        lambda block, masks: _fingerprint_candidates(make_block(block), masks),
        "high long, low long, origin long",
    )
    false_positives_df = (
        fingerprints_df.groupBy("high", "low")
        .agg(F.min("origin").alias("origin"), F.count("*").alias("blocks"))
        .where((F.col("blocks") == 1) & (F.col("origin") != _REPEATED_IN_BLOCK))
        .groupBy(F.shiftright("origin", 32).alias("block"))
        .agg(F.collect_list(F.col("origin").bitwiseAND(0xFFFFFFFF)).alias("cleared"))
    )
    detections_df = candidates_df.unionByName(
        false_positives_df, allowMissingColumns=True
    )
    schema = StructType(
        [bucketed_df.schema["document"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    return blocks.cogroup(detections_df.groupBy("block")).applyInArrow(
        lambda block, detections: _remove_repeated_windows(
            make_block(block), detections
        ).cast(arrow_schema),
        schema,
    )


class _Block:
    """A block's documents in deterministic order, with the starting word index of each window.

    A window's sketch entry packs its shard into the upper 32 bits and its key into the lower 32.
    """

    def __init__(self, docs: pa.Table, window: int, shards: int):
        self.number = docs["block"][0].as_py()
        self.window = window
        self.docs = docs.take(pc.sort_indices(docs["text"]))
        self.words = Words(self.docs["text"])
        self.starts = concat_ranges(
            self.words.first[:-1], np.maximum(self.words.counts - window + 1, 0)
        )
        self.hashes = rolling_hashes(self.words.hashes(), window)[self.starts]
        shard = (self.hashes >> 32) * np.uint64(shards) >> 32
        self.entries = (shard << 32 | self.hashes & 0xFFFFFFFF).view(np.int64)

    def suspected(self, detections: pa.Table) -> np.ndarray:
        """Return a mask of candidate windows from the per-shard bitmasks (one bit per entry)."""
        entries = np.sort(self.entries)
        entries = entries[run_starts(entries)]
        shard_sizes = np.diff(
            np.flatnonzero(run_starts(entries >> 32)), append=len(entries)
        )
        shard_masks = (
            detections.select(["shard", "suspects"]).drop_null().sort_by("shard")
        )
        candidates = entries[_unpack_masks(shard_masks["suspects"], shard_sizes)]
        return pc.is_in(self.entries, pa.array(candidates)).to_numpy(
            zero_copy_only=False
        )


def _build_sketch(block: _Block) -> pa.Table:
    """Build a block's sparse sketch: the distinct keys per shard and a mask of repeated keys."""
    entries, counts = np.unique(block.entries, return_counts=True)
    shard_starts = np.flatnonzero(run_starts(entries >> 32))
    shard_slices = list(map(slice, shard_starts, [*shard_starts[1:], len(entries)]))
    return pa.table(
        {
            "shard": entries[shard_starts] >> 32,
            "block": np.full(len(shard_slices), block.number),
            "keys": pa.array(
                [_to_byte_planes(entries[s]) for s in shard_slices], pa.binary()
            ),
            "twice": _pack_masks(counts[s] > 1 for s in shard_slices),
        }
    )


def _merge_sketches(sketches: pa.Table, counters_per_entry: float) -> pa.Table:
    """Merge one shard's sketches and flag each block's entries with an estimated count above 1."""
    block_keys = [_from_byte_planes(keys) for keys in sketches["keys"].to_pylist()]
    keys = np.concatenate(block_keys)
    sizes = [len(part) for part in block_keys]
    counts = _unpack_masks(sketches["twice"], sizes).astype(np.uint32) + 1
    width = math.ceil(len(keys) * counters_per_entry)
    is_candidate = np.ones(len(keys), bool)
    for row in range(SKETCH_ROWS):
        counter_idx = (mix64(keys + np.uint64(row << 32)) % np.uint64(width)).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, counter_idx, counts)
        is_candidate &= counters[counter_idx] > 1
    candidate_masks = _pack_masks(np.split(is_candidate, np.cumsum(sizes)[:-1]))
    return sketches.select(["shard", "block"]).append_column(
        "suspects", candidate_masks
    )


def _fingerprint_candidates(block: _Block, candidate_masks: pa.Table) -> pa.Table:
    """Fingerprint a block's distinct candidate windows.

    ``origin`` packs the block number and word index for a window that occurs once in the block,
    and is ``_REPEATED_IN_BLOCK`` otherwise.
    """
    is_candidate = block.suspected(candidate_masks)
    starts = block.starts[is_candidate]
    high = block.hashes[is_candidate].view(np.int64)
    low = rolling_hashes(block.words.hashes(seed=1), block.window)[starts].view(
        np.int64
    )
    order = np.lexsort((low, high))
    group_starts = np.flatnonzero(run_starts(high[order]) | run_starts(low[order]))
    is_unique = np.diff(group_starts, append=len(order)) == 1
    distinct_idx = order[group_starts]
    origin = np.where(
        is_unique, block.number << 32 | starts[distinct_idx], _REPEATED_IN_BLOCK
    )
    return pa.table(
        {"high": high[distinct_idx], "low": low[distinct_idx], "origin": origin}
    )


def _remove_repeated_windows(block: _Block, detections: pa.Table) -> pa.Table:
    """Remove all words covered by repeated windows from a block's documents."""
    words = block.words
    false_positives = pc.list_flatten(detections["cleared"]).to_numpy()
    repeats = np.setdiff1d(
        block.starts[block.suspected(detections)], false_positives, assume_unique=True
    )

    doc_idx = np.searchsorted(words.first, repeats, "right") - 1
    is_start = run_starts(doc_idx) | (np.diff(repeats, prepend=0) > block.window)
    starts = repeats[is_start]
    stops = repeats[np.roll(is_start, -1)] + block.window
    doc_idx = doc_idx[is_start]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(block.docs) + 1))
    spans = pa.StructArray.from_arrays(
        [starts - words.first[doc_idx], stops - starts], ["first_word", "n_words"]
    )
    text = _remove_spans(words, starts, stops, doc_idx, span_offsets).cast(pa.string())
    return pa.table(
        {
            "document": block.docs["document"],
            "text": pc.if_else(block.docs["text"].is_valid(), text, None),
            "n_words": words.counts,
            "n_removed": np.diff(counts_to_offsets(stops - starts)[span_offsets]),
            "removed_spans": list_column(spans, span_offsets),
        }
    )


def _remove_spans(
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    doc_idx: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove the word spans ``starts[i]:stops[i]`` and their trailing whitespace from the texts."""
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.text_offsets[doc_idx + 1]
    )
    retained_bytes = np.concatenate(
        [words.data[a:b] for a, b in zip([0, *byte_stops], [*byte_starts, None])]
    )
    return binary_column(
        retained_bytes,
        words.text_offsets - counts_to_offsets(byte_stops - byte_starts)[span_offsets],
    )


def _pack_masks(masks: Iterable[np.ndarray]) -> pa.Array:
    return pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())


def _unpack_masks(masks: pa.ChunkedArray, sizes: Iterable[int]) -> np.ndarray:
    data, offsets = flatten_bytes(masks)
    return np.unpackbits(data).view(bool)[
        concat_ranges(8 * offsets[:-1], np.array(sizes, np.int64))
    ]


def _to_byte_planes(entries: np.ndarray) -> bytes:
    """Serialize sorted keys grouped by byte position to improve shuffle compression."""
    return entries.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.flatten().view("<u4")
