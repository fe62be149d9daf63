"""Near-duplicate detection with an LSH Forest of sorted MinHash signatures (Bawa et al., 2005).

Each tree rotates the signature by a different offset and sorts documents by the resulting path. A
*region* is the set of documents that share a path prefix. Identical shingle sets are indexed once.

1. Compare every document with its neighbour with the longest common prefix in any tree, and with
   the best-connected document (hub) of its regions. This connects a near-duplicate cluster of any
   size with two comparisons per member.
2. Search the regions that still span multiple components. Each is split to the shallowest depth
   at which at most ``BREADTH`` documents lie outside its largest component. Those are compared
   with all its other members, tile by tile, and a task emits only edges that merge components.
   This bounds the work per document and avoids shuffling candidate pairs.
3. Splitting can separate a matching pair, so the members of split root regions also go through
   an exact search, using prefix filtering on their rarest shingles.

Every edge is verified on the full shingle sets. A match is missed only if its documents share no
root region, which depends on that pair alone and not on the size or composition of the corpus.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    SLICE_BYTES,
    binary_column,
    bounded_slices,
    run_starts,
    split_batches,
)
from forecourt.llm.components import (
    connected_components,
    find_min_reachable,
    with_components,
)
from forecourt.llm.frames import (
    hash_bucket,
    select_id_and_text,
    explode_tile_pairs,
    repartition_if_small,
)
from forecourt.llm.prefix_filter import rare_shingle_regions
from forecourt.llm.shingles import (
    intersection_sizes,
    minhash_signatures,
    overlap_sizes,
    shingle_sets_per_text,
    shingle_sets,
)
from forecourt.operators.lookup import LookupTable, skew_join
from forecourt.scratch import checkpoint, checkpoint_with_metrics, materialize_parquet

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# A pair at 75% similarity has a five-in-a-million chance of sharing no root region in any tree.
TREES = 32
ROOT_DEPTH = 4
SIGNATURE_LENGTH = TREES * ROOT_DEPTH
DEPTHS = [ROOT_DEPTH, 5, 6, 8, 12, 16, 24, 32, 64, SIGNATURE_LENGTH]
# A region with more documents than this outside its largest component is split at the next depth.
BREADTH = 1024
# Root regions larger than this are salted so that several tasks share the sort.
SORTED_TOGETHER = 20_000
# Target number of shingles per tile, including a fixed overhead for each document.
TILE_SHINGLES = 1 << 18
SHINGLES_PER_DOCUMENT = 256

_PAIR_SCHEMA = "a long, b long"
_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    breadth: int = BREADTH,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    the connected component) and ``kept`` (true for that id). Rows with null text, no words or a
    null id never match. Rows with the same id belong to the same component.
    """
    matcher = _Matcher(shingle_words, percent)
    texts = repartition_if_small(select_id_and_text(docs))
    signatures = checkpoint(texts.mapInArrow(matcher.sign, _SIGNATURE_SCHEMA))
    unique_docs, duplicate_edges = _deduplicate_shingle_sets(signatures)
    members = _find_root_collisions(unique_docs)
    candidate_ids = LookupTable(members.select("doc_id"), ["doc_id"])
    texts = checkpoint(candidate_ids.attach(texts, "left_semi").distinct())
    edges = _join_pair_texts(_select_candidate_pairs(members), texts).mapInArrow(
        matcher.confirm, _PAIR_SCHEMA
    )
    components = connected_components(edges.union(duplicate_edges))

    def merge_components(regions: DataFrame, components: DataFrame) -> DataFrame:
        edges = _search_regions(regions, texts, matcher, tile_shingles)
        edges, metrics = checkpoint_with_metrics(edges, links=F.count("*"))
        return (
            connected_components(edges.union(components))
            if metrics["links"]
            else components
        )

    regions, oversized_region_doc_ids = _find_candidate_regions(
        with_components(members, "doc_id", components), breadth
    )
    components = merge_components(regions, components)
    if oversized_region_doc_ids is not None:
        recheck_docs = LookupTable(oversized_region_doc_ids, ["doc_id"]).attach(
            texts, "left_semi"
        )
        recheck_docs = with_components(recheck_docs, "doc_id", components)
        entries = rare_shingle_regions(recheck_docs, shingle_words, percent).withColumn(
            "load", _load()
        )
        components = merge_components(
            _find_multi_component_regions(entries).attach(entries, "inner"), components
        )
    return with_components(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )


@dataclass(frozen=True)
class _Matcher:
    """Arrow batch functions for computing MinHash signatures and verifying Jaccard similarity."""

    width: int
    percent: int

    def are_linked(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (100 * intersection >= self.percent * union) & (intersection > 0)

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, SLICE_BYTES // 2, per_row=2 * SIGNATURE_LENGTH
        ):
            shingles, offsets = shingle_sets(batch["text"], self.width)
            digests = [
                xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
            ]
            signatures = minhash_signatures(shingles, offsets, SIGNATURE_LENGTH)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "signature": binary_column(
                        signatures, np.arange(len(offsets)) * SIGNATURE_LENGTH
                    ),
                }
            )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            sizes = sum(
                pc.binary_length(input_batch[side]).to_numpy()
                for side in ("of_a", "of_b")
            )
            for row_slice in bounded_slices(sizes, SLICE_BYTES):
                batch = input_batch[row_slice]
                intersection, union = overlap_sizes(
                    batch["of_a"], batch["of_b"], self.width
                )
                yield batch.select(["a", "b"]).filter(
                    self.are_linked(intersection, union)
                )

    def search(self, rows: pa.Table) -> pa.Table:
        """Compare the two sides of each cell and return the edges that merge components.

        A cell with only one side is compared with itself.
        """
        rows = rows.sort_by([("cell", "ascending"), ("side", "ascending")])
        cells, sides, components = (
            rows[c].to_numpy() for c in ("cell", "side", "component_id")
        )
        sets = shingle_sets_per_text(rows["text"].combine_chunks(), self.width)
        merged_ids = components.copy()
        for start, stop in pairwise([*np.flatnonzero(run_starts(cells)), len(rows)]):
            middle = stop - sides[start:stop].sum()
            intersection = intersection_sizes(sets[start:middle], sets[middle:stop])
            sizes = np.array([len(shingle_set) for shingle_set in sets[start:stop]])
            union = (
                sizes[: len(intersection), None]
                + sizes[-intersection.shape[1] :]
                - intersection
            )
            i, j = np.nonzero(self.are_linked(intersection, union))
            component_ids, first_index, node_index = np.unique(
                components[start:stop], return_index=True, return_inverse=True
            )
            min_reachable = find_min_reachable(
                node_index[i], node_index[j - intersection.shape[1]], len(component_ids)
            )
            merged_ids[start + first_index] = component_ids[min_reachable]
        return pa.table({"a": components, "b": merged_ids}).filter(
            components != merged_ids
        )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one signature row per distinct shingle set, and edges to it from its duplicates."""
    rows = signatures.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    groups = rows.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    rows = LookupTable(groups.filter("n > 1").drop("n"), ["digest"]).attach(rows)
    is_duplicate = F.coalesce(F.col("first") != F.col("doc_id"), F.lit(False))
    duplicate_edges = rows.filter(is_duplicate).select(
        F.col("doc_id").alias("a"), F.col("first").alias("b")
    )
    return (
        rows.filter(~is_duplicate).select("doc_id", "n_shingles", "signature"),
        duplicate_edges,
    )


def _path(depth: Column | int) -> Column:
    """Return the first ``depth`` symbols of a row's ``signature``, rotated for its ``tree``."""
    doubled_signature = F.concat("signature", "signature")
    return F.substr(
        doubled_signature, 2 * ROOT_DEPTH * F.col("tree") + 1, 2 * F.lit(depth)
    )


def _region_key(depth: Column | int) -> Column:
    return F.xxhash64("tree", _path(depth))


def _load() -> Column:
    return F.col("n_shingles") + SHINGLES_PER_DOCUMENT


def _find_root_collisions(unique_docs: DataFrame) -> DataFrame:
    """Return the documents that share a root region with another in at least one tree.

    ``roots`` lists the shared regions, and ``company`` is the sum of their sizes.
    """
    entries = unique_docs.withColumn("tree", F.explode(F.lit(list(range(TREES)))))
    entries = entries.select("doc_id", "tree", _region_key(ROOT_DEPTH).alias("root"))
    shared_roots = (
        entries.groupBy("root").agg(F.count("*").alias("size")).filter("size > 1")
    )
    collisions = (
        LookupTable(shared_roots, ["root"])
        .attach(entries, "inner")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("tree", "root", "size")).alias("roots"),
            F.sum("size").alias("company"),
        )
    )
    return checkpoint(
        collisions.join(unique_docs, "doc_id").dropDuplicates(["doc_id", "signature"])
    )


def _select_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each document ``a`` with its closest predecessor in any tree and with its best hub."""
    entries = members.select("doc_id", "signature", "company", F.inline("roots"))
    salt = hash_bucket(F.ceil(F.col("size") / SORTED_TOGETHER), "doc_id")
    paths = entries.select(
        "doc_id", "root", salt.alias("share"), _path(32).alias("path")
    )
    window = Window.partitionBy("root", "share").orderBy("path", "doc_id")
    with_previous = paths.withColumn(
        "before", F.lag(F.struct("path", "doc_id")).over(window)
    )
    common_prefix = sum(
        (
            F.substring("path", 1, 2 * depth)
            == F.substring("before.path", 1, 2 * depth)
        ).cast("int")
        for depth in DEPTHS
    )
    neighbour_pairs = (
        with_previous.filter(F.col("before").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.struct(common_prefix, "before.doc_id"))["doc_id"].alias("partner"))
    )
    hubs = entries.groupBy("root").agg(
        F.max(F.struct("company", "doc_id")).alias("hub")
    )
    hub_pairs = (
        LookupTable(hubs, ["root"])
        .attach(entries, "inner")
        .groupBy("doc_id")
        .agg(F.max("hub")["doc_id"].alias("partner"))
    )
    return (
        neighbour_pairs.union(hub_pairs)
        .toDF("a", "b")
        .filter("a != b")
        .groupBy(F.least("a", "b"), F.greatest("a", "b"))
        .agg(F.min("a").alias("a"), F.max("b").alias("b"))
        .select("a", "b")
    )


def _find_candidate_regions(
    members: DataFrame, breadth: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the members of each region to search, and the document ids in split roots, if any.

    Only the members of oversized regions move on to the next depth.
    """
    entries = members.select(
        "doc_id", "component_id", "signature", _load().alias("load"), F.inline("roots")
    )
    entries = entries.withColumn("region", F.col("root"))
    searchable = []
    split_entries = []
    for next_depth in [*DEPTHS[1:], None]:
        regions = _find_multi_component_regions(entries)
        region_members = regions.attach(entries, "inner")
        # A region that is still oversized at maximum depth is searched as is, using more tiles.
        if next_depth is None or (regions.figures["most"] or 0) <= breadth:
            break
        searchable.append(region_members.filter(F.col("outsiders") <= breadth))
        oversized = region_members.filter(F.col("outsiders") > breadth).select(
            *entries.columns
        )
        # Unlike a checkpoint, Parquet resets the size estimate, which these joins would compound.
        entries = materialize_parquet(
            oversized.withColumn("region", _region_key(next_depth))
        )
        split_entries.append(entries)
    doc_ids = split_entries[0].select("doc_id").distinct() if split_entries else None
    return reduce(DataFrame.union, searchable, region_members), doc_ids


def _find_multi_component_regions(entries: DataFrame) -> LookupTable:
    """Return a lookup table of the regions that span more than one component.

    ``outsiders`` counts the members outside the ``largest`` component, and the ``most`` metric is
    its maximum across regions.
    """
    regions = (
        entries.groupBy("region", "component_id")
        .agg(F.count("*").alias("count"), F.sum("load").alias("load"))
        .groupBy("region")
        .agg(
            F.max(F.struct("count", "component_id", "load")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.sum("load").alias("region_load"),
        )
        .filter("outsiders > 0")
    )
    return LookupTable(regions, ["region"], most=F.max("outsiders"))


def _search_regions(
    regions: DataFrame, texts: DataFrame, matcher: _Matcher, tile_shingles: int
) -> DataFrame:
    """Return the edges between different components within each region."""
    largest_component_load = F.when(
        F.col("region_load") > tile_shingles, F.col("largest.load")
    ).otherwise(0)
    tile_counts = {
        "open_tiles": F.ceil(
            (F.col("region_load") - largest_component_load) / tile_shingles
        ),
        "settled_tiles": F.ceil(largest_component_load / tile_shingles),
    }
    in_largest_component = F.col("component_id") == F.col("largest.component_id")
    cells, metrics = checkpoint_with_metrics(
        explode_tile_pairs(
            regions.withColumns(tile_counts), "doc_id", in_largest_component
        ).select(
            "doc_id",
            "component_id",
            "load",
            F.xxhash64("region", "low_tile", "high_tile").alias("cell"),
            (F.col("tile") != F.col("low_tile")).cast("int").alias("side"),
        ),
        load=F.sum("load"),
    )
    # Most regions hold two or three documents, so batch many cells into each Python UDF call.
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    bucket = hash_bucket(
        max(math.ceil((metrics["load"] or 0) / tile_shingles), 8 * parallelism), "cell"
    )
    return (
        cells.join(texts, "doc_id")
        .withColumn("bundle", bucket)
        .groupBy("bundle")
        .applyInArrow(lambda rows: matcher.search(rows), _PAIR_SCHEMA)
    )


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each pair to its texts, ``of_a`` and ``of_b``.

    Only ``b`` can be a hub, so only that join is salted to handle skew.
    """
    pairs = skew_join(
        checkpoint(pairs),
        texts.toDF("b", "of_b"),
        ["b"],
        "inner",
        identities=("a", "b"),
    )
    return pairs.join(texts.toDF("a", "of_a"), "a")
