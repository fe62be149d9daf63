"""Tests for the held-out accuracy and sampling distribution of importance resampling."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm.importance import resample_by_importance
from forecourt.llm.queries import quality_labels, quality_sample, read_corpus_table
from tests.llm.corpus import documents, generate_random_words, stored_rows


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, good boolean")


def test_generalizes_to_held_out_documents(spark, folders):
    labels_df = quality_labels(spark, folders["medium"])
    docs_df = read_corpus_table(spark, folders["medium"], "documents")
    resampled_df = resample_by_importance(docs_df, labels_df.filter("doc_id % 3 != 0"))
    held_out_df = resampled_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[True] >= 0.98 and retention_rates[False] <= 0.1


def test_samples_in_proportion_to_weights(spark):
    rows = [(n, "red" if n % 2 else "blue") for n in range(60_000)]
    resampled_df = resample_by_importance(
        documents(spark, rows),
        make_labels_df(spark, [(n, True) for n in range(1, 20_000, 2)]),
        k=1_500,
    )
    blue, red = sorted(
        resampled_df.groupBy("log_weight").agg(F.count_if("kept")).collect()
    )
    assert blue[1] + red[1] == 1_500 and red[0] > blue[0] + 1
    assert np.log(red[1] / blue[1]) == pytest.approx(red[0] - blue[0], abs=0.2)


def test_handles_edge_case_rows(spark):
    rng = random.Random(14)
    vocabulary = generate_random_words(rng, 500)
    rows = [(n, " ".join(rng.choices(vocabulary, k=300))) for n in range(100)]
    # Synthetic low-quality documents.
    rows += [
        (n, text.upper().replace(" ", "!! "))
        for n, (_, text) in enumerate(rows[:20], 100)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " ".join(rng.choices(vocabulary, k=200_000))),
    ]
    rows += [rows[0], (None, rows[1][1]), (203, vocabulary[0])]
    labels = [(n, n < 100) for n in range(30, 110)]
    labels += [(None, True), (5, None), (40, True), (999, False)]
    results = resample_by_importance(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if not row.kept} == {
        *range(100, 120),
        200,
        201,
    }
    ranked = sorted(
        (row for row in results if row.n_words), key=lambda row: row["rank"]
    )
    assert [row["rank"] for row in ranked] == list(range(1, len(rows) - 1))
    assert (np.diff([row.sampling_key for row in ranked]) <= 0).all()


def test_uses_labels_to_reject_low_quality_documents_with_moderate_weights(spark):
    rng = random.Random(15)
    vocabulary = generate_random_words(rng, 500)
    rows = [(n, " ".join(rng.choices(vocabulary, k=300))) for n in range(800)]
    # Synthetic low-quality documents: all caps with exclamation marks, and single-word texts.
    rows += [
        (n, text.upper().replace(" ", "!! "))
        for n, (_, text) in enumerate(rows[:200], 800)
    ]
    rows += enumerate(vocabulary[:200], 1_000)
    labels = [(n, n < 800) for n, _ in rows if n % 2]
    results = resample_by_importance(
        documents(spark, rows), make_labels_df(spark, labels)
    ).collect()
    assert all(row.log_weight > -10 for row in results if row.n_words == 1)
    assert sum(row.kept for row in results if row.n_words == 1) == 0
    assert {row.doc_id for row in results if row.kept} == set(range(800))


@pytest.mark.parametrize("rows", [[], [(1, "no labels"), (2, "NO!! LABELS!!")]])
def test_retains_all_documents_when_labels_are_empty(spark, rows):
    resampled_df = resample_by_importance(
        documents(spark, rows), make_labels_df(spark, [])
    )
    assert resampled_df.filter("kept").count() == len(rows)


def test_query_agrees_with_quality_labels(spark, folders):
    kept_by_id = dict(
        quality_sample(spark, folders["small"]).select("doc_id", "kept").collect()
    )
    assert len(kept_by_id) == len(stored_rows(folders["small"], "documents"))
    labels = stored_rows(folders["small"], "labels")
    assert (
        np.mean([kept_by_id[row["doc_id"]] == row["quality"] for row in labels]) >= 0.97
    )
