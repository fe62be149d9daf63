"""Tests for near-duplicate clustering against all-pairs Jaccard similarity of shingle sets."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forecourt.llm.lsh_forest import cluster_near_duplicates
from forecourt.llm.prefix_filter import rare_shingle_regions
from forecourt.llm.queries import document_duplicates
from tests.llm.corpus import (
    documents,
    generate_random_words,
    find_connected_components,
    stored_rows,
    tally,
    split_words,
)


def shingles(text: str | None) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - 4, 1) if words else 0)
    return frozenset(" ".join(words[start : start + 5]) for start in starts)


def brute_force_dedup(rows: list[tuple]) -> Counter:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, ngrams)
        for doc_id, ngrams in doc_shingles
        if ngrams and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(valid_docs, 2)
        if 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
        and 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]
    roots = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, len(ngrams), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, ngrams in doc_shingles
    )


def mutate_words(rng: random.Random, words: list[str], n_changes: int) -> str:
    words = list(words)
    for idx in rng.sample(range(len(words)), n_changes):
        words[idx] = generate_random_words(rng, 1)[0]
    return " ".join(words)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rng = random.Random(3)
    texts = [None, None, "", " \n", "One two", "one\tTWO ", "two one", "Émile", "émile"]
    texts += ["x " * 99, "x " * 5]
    for size in range(4, 400, 8):
        # One pair shares exactly 75% of its shingles; the other is one shingle short.
        at_threshold = generate_random_words(rng, size + 4)
        below_threshold = generate_random_words(rng, size + 4)
        word_lists = (
            at_threshold,
            at_threshold[: size * 3 // 4 + 4],
            below_threshold,
            below_threshold[: size * 3 // 4 + 3],
        )
        texts += map(" ".join, word_lists)
    chain_words = generate_random_words(rng, 700)
    long_doc_words = generate_random_words(rng, 40_000)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [" ".join(long_doc_words), mutate_words(rng, long_doc_words, 500)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (900, "said twice"),
        (900, "said twice"),
        (None, "one two"),
    ]
    assert tally(cluster_near_duplicates(documents(spark, rows))) == brute_force_dedup(
        rows
    )


@pytest.mark.parametrize("settings", [{}, {"breadth": 48, "tile_shingles": 20_000}])
def test_large_clusters_include_borderline_but_not_template_only_matches(
    spark, as_if_large, settings
):
    rng = random.Random(4)
    dense_base, star_center, template = (
        generate_random_words(rng, count) for count in (150, 150, 100)
    )
    texts = [" ".join(dense_base)] * 200 + [
        mutate_words(rng, dense_base, 1) for _ in range(300)
    ]
    texts += [mutate_words(rng, dense_base, 5) for _ in range(25)]
    texts += [" ".join(star_center)] + [
        mutate_words(rng, star_center, 4) for _ in range(200)
    ]
    texts += [" ".join(template + generate_random_words(rng, 30)) for _ in range(150)]
    texts += [mutate_words(rng, text.split(), 2) for text in texts[-20:]]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert tally(
        cluster_near_duplicates(documents(spark, rows), **settings)
    ) == brute_force_dedup(rows)


def test_finds_pairs_separated_by_bucket_splitting(spark):
    rng = random.Random(5)
    template = generate_random_words(rng, 124)
    # Only the template is shared, so two documents match if their suffixes total at most 40 words.
    suffix_lengths = [19, 20, 20, 21, 21, 22, *rng.choices(range(22, 40), k=150)]
    texts = [
        " ".join(template + generate_random_words(rng, length))
        for length in suffix_lengths
    ]
    for _ in range(30):
        # Each pair shares the template plus three words, giving exactly 75% Jaccard similarity.
        prefix = template + generate_random_words(rng, 3)
        texts += [
            " ".join(prefix + generate_random_words(rng, length)) for length in (20, 21)
        ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert tally(
        cluster_near_duplicates(documents(spark, rows), breadth=1)
    ) == brute_force_dedup(rows)


def test_prefix_filter_covers_all_matches_and_excludes_template_only_overlap(spark):
    rng = random.Random(6)
    source_words = generate_random_words(rng, 120)
    template = generate_random_words(rng, 100)
    texts = [
        " ".join(source_words[rng.randrange(40) : rng.randrange(45, 120)])
        for _ in range(150)
    ]
    texts += [" ".join(template + generate_random_words(rng, 20)) for _ in range(150)]
    docs_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "doc_id component_id", "text"
    )
    regions = defaultdict(set)
    for row in rare_shingle_regions(docs_df, width=5, percent=75).collect():
        regions[row.doc_id].add(row.region)
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    edges = [(i, j) for (i, a), (j, b) in pairs if 4 * len(a & b) >= 3 * len(a | b)]
    assert len(edges) > 500 and all(regions[i] & regions[j] for i, j in edges)
    assert max(regions) < 150


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "alone")]])
def test_handles_no_candidate_pairs(spark, rows):
    assert tally(cluster_near_duplicates(documents(spark, rows))) == brute_force_dedup(
        rows
    )


def test_query_matches_brute_force(spark, folders):
    rows = [
        (row["doc_id"], row["text"])
        for row in stored_rows(folders["medium"], "documents")
    ]
    assert tally(document_duplicates(spark, folders["medium"])) == brute_force_dedup(
        rows
    )
