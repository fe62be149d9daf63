"""Compare dual-tree search with brute-force scoring of every pair using Python integers."""

import math
from collections import Counter

import numpy as np
import pytest

from forecourt.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from forecourt.llm.queries import nearest_embeddings
from forecourt.llm.top_k import top_inner_products
from tests.llm.corpus import make_embeddings_df, stored_rows, tally


def brute_force_top_k(rows: list[tuple], query_stride: int) -> Counter:
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = Counter()
    for query_id in (vec_id for vec_id in quantized if vec_id % query_stride == 0):
        scores = [
            (-sum(x * y for x, y in zip(quantized[query_id], vector)), vec_id)
            for vec_id, vector in quantized.items()
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:10], 1):
            results[query_id, rank, vec_id, -score] += 1
    return results


def test_nodes_cover_their_points_and_children_are_separated():
    tree = CoverTree(
        np.random.default_rng(10).integers(-999, 999, (3_000, 5)), leaf_points=8
    )
    for node in np.arange(len(tree.radius))[:, None]:
        radius = tree.radius[node[0]]
        offsets = tree.points[tree.members(node)] - tree.points[tree.centre[node]]
        assert np.linalg.norm(offsets, axis=1).max() <= radius + 1e-9
        centres = tree.points[tree.centre[tree.children(node)]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (
            distances[np.triu_indices(len(centres), 1)] > 0.999 * radius / BASE
        ).all()


def test_most_pairs_are_pruned_on_clustered_data():
    rng = np.random.default_rng(11)
    centres = 1_000 * np.linalg.qr(rng.normal(size=(64, 64)))[0]
    noise = rng.normal(0, 8, (30_000, 64))
    data = (centres[rng.integers(64, size=30_000)] + noise).astype(int)
    ids = np.arange(len(data))
    search = DualTreeSearch(ids[::20], data[::20], ids, data, 10)
    query_ids, neighbour_ids, _ = search.run()
    scores = data[::20].astype(float) @ data.T.astype(float)
    scores[np.arange(len(scores)), ids[::20]] = -np.inf
    expected = np.argsort(-scores[:200], axis=1, kind="stable")[:, :10]
    assert np.array_equal(
        neighbour_ids[np.argsort(query_ids, kind="stable")][:2_000], expected.ravel()
    )
    assert 0 < search.pairs_scored < 0.2 * scores.size


@pytest.mark.parametrize("block_values", [600, 1 << 19])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, block_values):
    rng = np.random.default_rng(12)
    vectors = [
        *rng.integers(-2, 3, (900, 4)).astype(float).tolist(),
        *[[2.0] * 4] * 300,
    ]
    vectors += (rng.normal(size=(300, 4)) * rng.lognormal(size=(300, 1))).tolist()
    edge_cases = [
        None,
        [],
        [0.0] * 4,
        [1.0, None],
        [np.nan] * 4,
        [-np.inf] * 4,
        [9.0],
        [1e11, 3.0, 0.1],
    ]
    rows = [
        *enumerate(vectors, -50),
        *zip(range(2_100, 3_000, 7), edge_cases),
        (None, [50.0] * 4),
    ]
    df = make_embeddings_df(spark, rows + rows[:30])
    result_df = top_inner_products(
        df.filter("vec_id % 7 = 0"), df, block_values=block_values
    )
    assert tally(result_df) == brute_force_top_k(rows, 7)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(n, [n - 1.5, -0.0001]) for n in range(count)]
    df = make_embeddings_df(spark, rows)
    assert tally(top_inner_products(df, df)) == brute_force_top_k(rows, 1)


def test_nearest_embeddings_matches_brute_force(spark, folders):
    rows = [
        (r["vec_id"], r["embedding"])
        for r in stored_rows(folders["medium"], "embeddings")
    ]
    assert tally(nearest_embeddings(spark, folders["medium"])) == brute_force_top_k(
        rows, 100
    )
