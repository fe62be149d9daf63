"""Exact candidate generation for a Jaccard threshold.

Uses prefix and positional filtering (Xiao et al., 2008). Shingles are sorted in a global order,
rarest first. If two sets meet the threshold, their first shared shingle lies in the prefix of both,
and the later it appears in one set, the smaller the other must be. Documents that only share a
template have their unique shingles in the prefix, so they never become a candidate pair.

Any global order gives full recall, so frequencies are estimated with a fixed-size table of hashed
counts.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import split_batches
from forecourt.llm.shingles import shingle_sets
from forecourt.operators.lookup import LookupTable
from forecourt.scratch import materialize_parquet

COUNTERS = 1 << 18

_ENTRY_SCHEMA = (
    "doc_id long, component_id long, region long, n_shingles long, largest_partner long"
)


def rare_shingle_regions(texts_df: DataFrame, width: int, percent: int) -> DataFrame:
    """Group documents so that every matching pair from different components shares a region.

    ``texts_df`` has columns ``doc_id``, ``component_id`` and ``text``. Returns one row per
    document and ``region``, with both ids and ``n_shingles``.
    """
    counts = texts_df.sparkSession.sparkContext.broadcast(
        _shingle_counts(texts_df, width)
    )
    emit_prefixes = partial(_emit_prefixes, counts=counts, width=width, percent=percent)
    prefixes_df = materialize_parquet(texts_df.mapInArrow(emit_prefixes, _ENTRY_SCHEMA))
    mixed_regions_df = (
        prefixes_df.groupBy("region")
        .agg(
            (F.min("component_id") < F.max("component_id")).alias("is_mixed"),
            F.min("n_shingles").alias("smallest"),
            F.max("largest_partner").alias("largest_sought"),
        )
        .filter("is_mixed")
        .drop("is_mixed")
    )
    return (
        LookupTable(mixed_regions_df, ["region"])
        .attach(prefixes_df, "inner")
        .filter("largest_partner >= smallest AND n_shingles <= largest_sought")
        .select("doc_id", "component_id", "n_shingles", "region")
    )


def _shingle_counts(texts_df: DataFrame, width: int) -> np.ndarray:
    """Count the shingles that hash to each counter across all texts."""
    totals = (
        texts_df.select("text")
        .mapInArrow(
            partial(_count_shingle_batches, width=width), "counter long, shingles long"
        )
        .groupBy("counter")
        .agg(F.sum("shingles").alias("shingles"))
        .toArrow()
    )
    counts = np.zeros(COUNTERS, np.int64)
    counts[totals["counter"].to_numpy()] = totals["shingles"].to_numpy()
    return counts


def _counter_index(shingles: np.ndarray) -> np.ndarray:
    return (shingles % COUNTERS).view(np.int64)


def _count_shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in split_batches(batches):
        shingles, _ = shingle_sets(batch["text"], width)
        counts += np.bincount(_counter_index(shingles), minlength=COUNTERS)
    nonzero_idx = np.flatnonzero(counts)
    yield pa.record_batch({"counter": nonzero_idx, "shingles": counts[nonzero_idx]})


def _emit_prefixes(
    batches: Iterator[pa.RecordBatch], counts: Broadcast, width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per prefix shingle, with the largest set size it can match at that position."""
    for batch in split_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], width)
        doc_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        # The sort is stable, so shingles with equal counts stay in hash order.
        shingles = shingles[
            np.lexsort((counts.value[_counter_index(shingles)], doc_idx))
        ]
        set_size = np.diff(offsets)[doc_idx]
        suffix_size = offsets[doc_idx + 1] - np.arange(len(doc_idx))
        in_prefix = 100 * suffix_size >= percent * set_size
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx[in_prefix]),
                "component_id": batch["component_id"].take(doc_idx[in_prefix]),
                "region": shingles[in_prefix].view(np.int64),
                "n_shingles": set_size[in_prefix],
                "largest_partner": (
                    (100 + percent) * suffix_size // percent - set_size
                )[in_prefix],
            }
        )
