"""Near-duplicate embedding detection: block by spill forest leaf, verify pairs, then cluster.

Matching pairs are never shuffled. For each vector, a leaf emits its match count and one edge to its
local component. A pair that shares several leaves is counted only in the first, which each leaf
determines by routing its matched vectors through the forest again.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.llm.arrays import list_column, to_padded_matrix
from forecourt.llm.components import (
    connected_components,
    find_min_reachable,
    with_components,
)
from forecourt.llm.frames import finite_vectors, explode_tile_pairs
from forecourt.llm.spill_trees import SpillForest, rescale_rows, normalize_rows
from forecourt.operators.lookup import LookupTable
from forecourt.scratch import checkpoint, checkpoint_with_metrics

COSINE_THRESHOLD = 0.9
# False negative rate for a pair exactly at the threshold. Closer pairs are missed far less often.
MISS_RATE = 1e-4
# Sample size for fitting the tree splits; every vector is still routed through the trees.
SAMPLE_VECTORS = 4096
LEAF_VECTORS = 512
# Larger leaves are split into tiles of this size, which are compared pairwise.
TILE_VECTORS = 1536

_MATCH_SCHEMA = "first_id long, links long, linked_to long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = MISS_RATE,
    leaf_vectors: int = LEAF_VECTORS,
    tile_vectors: int = TILE_VECTORS,
    sample_vectors: int = SAMPLE_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns one row per ``vec_id`` with ``n_links`` (its match count), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (true for that id). A vector that is null
    or zero, has a null or non-finite element, or has a null id matches nothing, and vectors of
    different dimensions never match. For duplicate ids see
    :func:`~forecourt.llm.frames.finite_vectors`.
    """
    vectors = finite_vectors(embeddings)
    is_valid = F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    vectors = checkpoint(
        vectors.withColumn("vector", F.when(is_valid, F.col("vector")))
    )
    distinct_vectors, metrics = checkpoint_with_metrics(
        vectors.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")),
        vectors=F.count("*"),
        width=F.max(F.size("vector")),
    )
    matches = embeddings.sparkSession.createDataFrame([], _MATCH_SCHEMA)
    if metrics["vectors"]:
        sample = (
            distinct_vectors.orderBy(F.xxhash64("first_id"))
            .limit(sample_vectors)
            .toArrow()
        )
        sample = to_padded_matrix(sample["vector"], metrics["width"])
        forest = SpillForest.fit(
            sample, metrics["vectors"], threshold, leaf_vectors, miss_rate, seed
        )
        matches = checkpoint(_search(distinct_vectors, forest, tile_vectors))

    components = connected_components(
        matches.select("first_id", "linked_to")
        .toDF("a", "b")
        .filter("a != b")
        .distinct()
    )
    match_counts = matches.groupBy("first_id").agg(F.sum("links").alias("links"))
    clustered = with_components(
        distinct_vectors.join(match_counts, "first_id", "left"), "first_id", components
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return _expand_to_all_ids(vectors, clustered.withColumn("n_links", n_links))


def _expand_to_all_ids(vectors: DataFrame, clustered: DataFrame) -> DataFrame:
    """Propagate each distinct vector's result to all its ids. Only exact duplicates need a join."""
    result_cols = ["n_links", "component_id"]
    singletons = clustered.filter("copies = 1").select(
        F.col("first_id").alias("vec_id"), *result_cols
    )
    duplicate_lookup = LookupTable(
        clustered.filter("copies > 1").select("vector", *result_cols), ["vector"]
    )
    duplicates = duplicate_lookup.attach(vectors.dropna(), "inner").select(
        "vec_id", *result_cols
    )
    invalid = vectors.filter(F.col("vector").isNull()).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = singletons.union(duplicates).union(invalid)
    return result.withColumn("kept", F.col("component_id").eqNullSafe(F.col("vec_id")))


def _search(
    distinct_vectors: DataFrame, forest: SpillForest, tile_vectors: int
) -> DataFrame:
    """Return rows of a distinct vector's id, a partial match count and an id in its component."""
    schema = StructType(
        [
            *distinct_vectors.schema,
            *StructType.fromDDL("clique long, leaves array<long>"),
        ]
    )
    routed = distinct_vectors.mapInArrow(
        partial(_route_to_leaves, forest=forest), schema.toNullable()
    )
    routed = checkpoint(routed.withColumn("width", F.size("vector")))
    cliques = (
        routed.filter("clique >= 0")
        .groupBy("width", "clique")
        .agg(F.sum("copies").alias("members"), F.min("first_id").alias("linked_to"))
    )
    clique_matches = (
        LookupTable(cliques, ["width", "clique"])
        .attach(routed, "inner")
        .select("first_id", F.col("members") - F.col("copies"), "linked_to")
    )
    tile_pairs = _assign_tile_pairs(routed, tile_vectors).groupBy(
        "width", "leaf", "low_tile", "high_tile"
    )
    return tile_pairs.applyInArrow(
        lambda group: _compare_tiles(group, forest), _MATCH_SCHEMA
    ).union(clique_matches)


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], forest: SpillForest
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unit_vectors = normalize_rows(to_padded_matrix(batch["vector"], forest.width))
        batch = batch.append_column("clique", pa.array(forest.cliques(unit_vectors)))
        yield batch.append_column("leaves", list_column(*forest.leaves(unit_vectors)))


def _assign_tile_pairs(routed: DataFrame, tile_vectors: int) -> DataFrame:
    """Replicate each vector once per tile pair it belongs to, in each of its leaves.

    Most leaves fit in one tile. In an oversized leaf, members of the largest clique get separate
    tiles, which are compared with the other tiles but not with each other.
    """
    leaf_rows = routed.withColumn("leaf", F.explode("leaves")).drop("leaves")
    clique_stats = F.when(F.col("clique") >= 0, F.struct("count", "clique"))
    max_clique_size = F.coalesce("largest.count", F.lit(0))
    oversized_leaves = (
        leaf_rows.groupBy("leaf", "clique")
        .count()
        .groupBy("leaf")
        .agg(F.sum("count").alias("size"), F.max(clique_stats).alias("largest"))
        .filter(F.col("size") > tile_vectors)
        .select(
            "leaf",
            F.col("largest.clique").alias("largest"),
            F.ceil((F.col("size") - max_clique_size) / tile_vectors).alias(
                "open_tiles"
            ),
            F.ceil(max_clique_size / tile_vectors).alias("settled_tiles"),
        )
    )
    leaf_rows = (
        LookupTable(oversized_leaves, ["leaf"])
        .attach(leaf_rows)
        .fillna({"open_tiles": 1, "settled_tiles": 0})
    )
    return explode_tile_pairs(
        leaf_rows, "first_id", F.col("clique") == F.col("largest")
    )


def _compare_tiles(group: pa.Table, forest: SpillForest) -> pa.Table:
    """Find matches between two tiles of a leaf, or within one, that no earlier leaf has found."""
    leaf, low, high = (
        group[name][0].as_py() for name in ("leaf", "low_tile", "high_tile")
    )
    ids, copies, clique, tile = (
        group[name].to_numpy() for name in ("first_id", "copies", "clique", "tile")
    )
    vectors = rescale_rows(to_padded_matrix(group["vector"], forest.width))
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    cosines = vectors[left] @ vectors[right].T
    cosines /= np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
    i, j = np.nonzero(cosines >= forest.threshold)
    a, b = left[i], right[j]
    should_count = ((low != high) | (a < b)) & (
        (clique[a] != clique[b]) | (clique[a] < 0)
    )
    a, b = a[should_count], b[should_count]
    if len(a):
        is_new = ~forest.meet_before(leaf, vectors, a, b)
        a, b = a[is_new], b[is_new]

    match_counts = np.bincount(a, copies[b], len(ids)) + np.bincount(
        b, copies[a], len(ids)
    )
    id_order = np.argsort(ids)
    rank = np.argsort(id_order)
    linked_to = ids[id_order][find_min_reachable(rank[a], rank[b], len(ids))][rank]
    matches = pa.table(
        {
            "first_id": ids,
            "links": match_counts.astype(np.int64),
            "linked_to": linked_to,
        }
    )
    return matches.filter(match_counts > 0)
