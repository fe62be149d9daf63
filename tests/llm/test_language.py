"""Tests for held-out language identification accuracy and the n-gram spectrum kernel."""

import random
import zlib

import numpy as np
import pyarrow as pa

from forecourt.llm.language import (
    MAX_NGRAM_LENGTH,
    fit_language_model,
    identify_languages,
    ngram_spectrum,
)
from forecourt.llm.queries import document_languages, train_language_model
from tests.llm.corpus import (
    documents,
    generate_random_words,
    stored_rows,
    tally,
    with_conflicting_columns,
)

# Alphabets for three synthetic languages.
ALPHABETS = {"aa": "aeiklmnt", "bb": "aeoprstv", "cc": "абвгдеик"}


def make_labelled_df(spark, rows):
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return with_conflicting_columns(docs_df)


def test_spectrum_contains_each_distinct_ngram_once():
    texts = ["Banana band", "", "BANDANA\nÉé", "a"]
    expected = []
    for text in texts:
        padded = f" {text.lower()} ".replace("\n", " ")
        sizes = range(1, MAX_NGRAM_LENGTH + 1)
        expected.append(
            {padded[start : start + n] for n in sizes for start in range(len(padded))}
        )
    doc_idx, ngrams = ngram_spectrum(pa.array(texts))
    assert np.bincount(doc_idx).tolist() == list(map(len, expected))
    assert len(np.intersect1d(ngrams[doc_idx == 0], ngrams[doc_idx == 2])) == len(
        expected[0] & expected[2]
    )


def test_long_text_spectrum_is_independent_of_batching():
    text = " ".join(
        generate_random_words(
            random.Random(20), 40_000, "abcdefghijklmnopqrstuvwxyzäöü"
        )
    )
    doc_idx, batch_ngrams = ngram_spectrum(pa.array([text, "other"]))
    assert np.array_equal(
        ngram_spectrum(pa.array([text]))[1], batch_ngrams[doc_idx == 0]
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(13)

    def make_text(lang: str, n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words, ALPHABETS[lang]))

    train_rows = [
        (n, make_text(lang, 30), lang)
        for n, lang in enumerate([*ALPHABETS] * 30 + ["aa"] * 200)
    ]
    train_rows += [
        train_rows[0],
        (None, None, "zz"),
        (900, "123", "zz"),
        (901, make_text("bb", 9), None),
    ]
    model = fit_language_model(
        make_labelled_df(spark, train_rows), training_rows=75, landmarks=30
    )
    assert model.languages == list(ALPHABETS)
    rows = [(1, None), (2, ""), (3, "12 + 3 = 🙂")]
    rows += [(4, make_text("cc", 4).upper()), (None, make_text("bb", 6))]
    rows += [
        (5, "1 " * 50_000 + make_text("bb", 30_000)),
        *[(6, make_text("aa", 6))] * 2,
    ]
    predictions_df = identify_languages(documents(spark, rows), model)
    expected = {
        (1, "und"): 1,
        (2, "und"): 1,
        (3, "und"): 1,
        (4, "cc"): 1,
        (None, "bb"): 1,
    }
    assert tally(predictions_df, "doc_id", "lang_pred") == expected | {
        (5, "bb"): 1,
        (6, "aa"): 2,
    }
    for row in predictions_df.collect():
        assert 0 <= row.score <= 1 and (row.score == 0) == (row.lang_pred == "und")


def test_excludes_held_out_rows_from_training(spark):
    rows = [
        (n, "some words", "aa")
        for n in range(40)
        if zlib.crc32(str(n).encode()) % 4 == 2
    ]
    docs_df = make_labelled_df(spark, rows)
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert tally(predictions_df, "lang_pred", "score") == {("und", 0): len(rows)}


def test_handles_empty_input(spark):
    docs_df = make_labelled_df(spark, [])
    assert identify_languages(docs_df, fit_language_model(docs_df)).count() == 0


def test_query_is_accurate_on_held_out_documents(spark, folders):
    labels = {
        row["doc_id"]: row["lang"]
        for row in stored_rows(folders["medium"], "documents")
    }
    rows = document_languages(spark, folders["medium"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
