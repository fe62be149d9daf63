"""Connected components of an edge list, using recursive graph contraction on the executors."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64
from forecourt.operators.lookup import LookupTable
from forecourt.scratch import checkpoint, checkpoint_with_metrics, materialize_parquet

EDGES_PER_TASK = 500_000
_COMPONENT_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` of the edges ``(a, b)`` with its minimum reachable id as ``component``.

    Each task contracts its edges into star graphs, in chunks of ``edges_per_task``. Stars that
    share a node form a smaller graph, which is contracted recursively until it fits in one chunk.
    A high-degree node therefore produces only one row per chunk.
    """
    edges, metrics = checkpoint_with_metrics(edges.select("a", "b"), links=F.count("*"))
    if metrics["links"] <= edges_per_task:
        contract = partial(_contract_edges, share=edges_per_task + 1, by_hash=False)
        return checkpoint(edges.coalesce(1).mapInArrow(contract, _COMPONENT_SCHEMA))
    # Choose centres by hash; otherwise a chain of increasing ids shrinks by one node per level.
    contract = partial(_contract_edges, share=edges_per_task, by_hash=True)
    # Unlike a checkpoint, Parquet resets the size estimates that each level's joins would compound.
    stars = materialize_parquet(edges.mapInArrow(contract, _COMPONENT_SCHEMA))
    parents = checkpoint(stars.groupBy("node").agg(F.min("component").alias("home")))
    contracted_edges = (
        stars.join(parents, "node")
        .filter(F.col("component") != F.col("home"))
        .select(F.col("component").alias("a"), F.col("home").alias("b"))
    )
    roots = connected_components(contracted_edges.distinct(), edges_per_task).toDF(
        "home", "top"
    )
    node_roots = LookupTable(roots, ["home"]).attach(parents)
    node_roots = materialize_parquet(
        node_roots.select("node", F.coalesce("top", "home").alias("top"))
    )
    component_ids = node_roots.groupBy("top").agg(F.min("node").alias("component"))
    return (
        LookupTable(component_ids, ["top"])
        .attach(node_roots)
        .select("node", "component")
    )


def with_components(df: DataFrame, key: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``. A row outside the graph, or with a null key, is kept."""
    joined = df.join(components.withColumnRenamed("node", key), key, "left")
    component = F.coalesce("component", key)
    return joined.select(
        *df.columns,
        component.alias("component_id"),
        component.eqNullSafe(F.col(key)).alias("kept"),
    )


def find_min_reachable(a: np.ndarray, b: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node in ``range(n_nodes)`` with the smallest node reachable via edges a-b."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _contract_edges(
    batches: Iterator[pa.RecordBatch], share: int, by_hash: bool
) -> Iterator[pa.RecordBatch]:
    for edges in _chunk_batches(batches, share):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priority = mix64(endpoints.view(np.uint64)) if by_hash else endpoints
        _, first_idx, dense_ids = np.unique(
            priority, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        centres = nodes[find_min_reachable(*dense_ids.reshape(2, -1), len(nodes))]
        yield pa.record_batch({"node": nodes, "component": centres})


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
