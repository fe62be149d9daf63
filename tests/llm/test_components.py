"""Tests for connected components against a reference union-find implementation."""

import random

import pytest

from forecourt.llm.components import connected_components
from tests.llm.corpus import find_connected_components


@pytest.mark.parametrize("links_per_task", [150, 100_000])
def test_matches_union_find_on_chains_stars_and_self_loops(spark, links_per_task):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(-200, 300)] + [
        (9_999, n) for n in range(1_000, 1_400)
    ]
    edges += [
        (rng.randrange(2_000, 2_400), rng.randrange(2_000, 2_400)) for _ in range(200)
    ]
    edges += [(5_000, 5_000), (2**62, -(2**62)), (2**62, -(2**62))]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.items())


def test_handles_empty_input(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    )
