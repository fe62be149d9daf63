"""Tests for embedding deduplication against the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest

from forecourt.llm.embedding_dedup import find_near_duplicate_vectors
from forecourt.llm.queries import embedding_duplicates
from forecourt.llm.spill_trees import SpillForest, normalize_rows
from tests.llm.corpus import (
    make_embeddings_df,
    find_connected_components,
    stored_rows,
    tally,
)


def brute_force_dedup(vectors: np.ndarray) -> Counter:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    roots = find_connected_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return Counter((n, adjacency[n].sum(), roots[n], roots[n] == n) for n in roots)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    normalized = normalize_rows(vectors)
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * normalized).sum(axis=1, keepdims=True) * normalized
    )
    return cosine * normalized + np.sqrt(1 - cosine**2) * orthogonal


def test_finds_pairs_at_threshold_and_counts_neighbors_in_large_clusters(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(1_200, 32))
    groups = [
        base,
        make_vectors_at_cosine(rng, base[:200], 0.9001) * 7,
        make_vectors_at_cosine(rng, base[200:400], 0.8999),
        np.repeat(base[400:402], 60, axis=0),
        make_vectors_at_cosine(rng, np.repeat(base[400:401], 400, axis=0), 0.995),
        make_vectors_at_cosine(rng, np.repeat(base[400:401], 60, axis=0), 0.91),
        make_vectors_at_cosine(rng, np.repeat(base[403:404], 200, axis=0), 0.95),
    ]
    vectors = rng.permutation(np.vstack(groups))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_vectors(
        df, leaf_vectors=100, tile_vectors=128, sample_vectors=500
    )
    assert tally(result_df) == brute_force_dedup(vectors)


def test_dominant_cluster_does_not_spill_into_every_leaf():
    rng = np.random.default_rng(9)
    cluster = make_vectors_at_cosine(rng, np.ones((2_000, 64)), 0.999)
    sample = np.vstack([cluster, rng.normal(size=(2_000, 64))])
    forest = SpillForest.fit(
        sample, 10**7, threshold=0.9, leaf_vectors=512, miss_rate=0.01, seed=0
    )
    leaves, _ = forest.leaves(cluster[:100])
    assert (
        len(forest.trees[0].bands) >= 15 and len(leaves) / 100 / len(forest.trees) < 20
    )
    assert (forest.cliques(cluster) == 0).all()


def test_salted_hot_vector_matches_brute_force(spark, as_if_large):
    other_vectors = np.random.default_rng(10).normal(size=(40, 3))
    vectors = np.vstack(
        [[[1.0, 0.0, 2.0], [1.0, -0.0, 2.0]] * 50, other_vectors, other_vectors[:3]]
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    assert tally(find_near_duplicate_vectors(df)) == brute_force_dedup(vectors)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [np.nan, 1.0, 0.0],
        [np.inf, 1.0, 0.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [3.0, 1.0, 0.0]), (23, [3.0, 1.0])]
    rows += [(20, [3.0, 1.0, 0.0]), (20, [3.0, 1.0, 0.0]), (21, [3.0, 0.0, 1.0])]
    rows += [(22, [3e300, 2e300, 0.0])]
    expected = [(n, 0, n, True) for n in (*range(12), 23, None)]
    expected += [(20, 2, 20, True), (21, 1, 20, False), (22, 1, 20, False)]
    assert tally(
        find_near_duplicate_vectors(make_embeddings_df(spark, rows))
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_handles_no_candidate_pairs(spark, rows):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, rows)).filter(
        "kept"
    ).count() == len(rows)


def test_query_matches_brute_force(spark, folders):
    rows = sorted(
        stored_rows(folders["medium"], "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    assert tally(embedding_duplicates(spark, folders["medium"])) == expected
