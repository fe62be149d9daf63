"""Tests for repeated passage removal against a brute-force count of all sliding windows."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm.queries import passage_removal
from forecourt.llm.repeated_passages import WINDOW_WORDS, remove_repeated_passages
from tests.llm.corpus import (
    documents,
    generate_random_words,
    stored_rows,
    tally,
    split_words,
)


def expected_retained_words(
    texts: list[str | None], window: int = WINDOW_WORDS
) -> list[list[str]]:
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    retained = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        retained.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return retained


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(2)

    def make_text(n_words: int) -> str:
        return " ".join(generate_random_words(rng, n_words))

    passage = make_text(60)
    full_window = make_text(35)
    too_short = make_text(34)
    repeated = make_text(50)
    texts = [f"{make_text(n % 50)}\n{passage}\t{make_text(n % 7)}" for n in range(60)]
    texts += [
        full_window,
        f"{make_text(3)} {full_window.replace(' ', chr(11))} \r\n",
        too_short,
        f"{too_short} {make_text(9)}",
    ]
    texts += [
        f"{repeated} {make_text(5)} {repeated}",
        full_window.upper(),
        full_window.replace(" ", "\xa0"),
    ]
    texts += ["ha " * 35, "ho " * 36, make_text(60_000), None, "", " \n ", "\0 x\0"]
    duplicate_row = (500, make_text(40))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, passage),
        (None, None),
    ]


@pytest.mark.parametrize(
    "settings", [{}, {"block_bytes": 20_000, "counters_per_entry": 0.05}]
)
def test_matches_brute_force_despite_sketch_collisions(spark, settings):
    rows = make_edge_case_rows()
    results = remove_repeated_passages(documents(spark, rows), **settings).collect()
    expected = Counter(
        (
            doc_id,
            len(split_words(text)),
            len(split_words(text)) - len(retained),
            tuple(retained),
        )
        for (doc_id, text), retained in zip(
            rows, expected_retained_words([text for _, text in rows])
        )
    )
    actual = [
        (r.document.doc_id, r.n_words, r.n_removed, tuple(split_words(r.text)))
        for r in results
    ]
    assert Counter(actual) == expected
    for row in results:
        assert row.n_removed == sum(span.n_words for span in row.removed_spans)
        assert row.n_removed or (row.document.doc_id, row.text) in rows
        assert row.document["odd.name"] == row.document["block"] == "clash"


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " One,\ttwo\n\na b c\nthree  four "), (2, "a b c")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3).filter(
        "document.doc_id = 1"
    )
    assert result_df.select("text", "removed_spans").first() == (
        " One,\ttwo\n\nthree  four ",
        [(2, 3)],
    )


@pytest.mark.parametrize("shared", ["id", "text"])
def test_duplicate_ids_or_texts_do_not_skew_partitions(spark, as_if_large, shared):
    rows = [
        (None, f"text {n}") if shared == "id" else (n, "one text") for n in range(2_000)
    ]
    result_df = remove_repeated_passages(documents(spark, rows))
    partition_sizes = tally(result_df.select(F.spark_partition_id().alias("task")))
    assert (
        partition_sizes.total() == len(rows)
        and max(partition_sizes.values()) < len(rows) / 3
    )


def test_other_columns_of_any_type_pass_through(spark, configure):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    extra_columns = (
        "doc_id",
        "timestamp_seconds(doc_id) AS seen",
        "map('k', array(1.5, NULL)) AS tags",
    )
    docs_df = documents(spark, [(1, "a b")]).selectExpr("text", *extra_columns)
    assert (
        remove_repeated_passages(docs_df).first().document
        == docs_df.drop("text").first()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    assert remove_repeated_passages(documents(spark, rows)).count() == len(rows)


def test_query_matches_brute_force(spark, folders):
    rows = stored_rows(folders["medium"], "documents")
    expected = Counter()
    for row, retained in zip(
        rows, expected_retained_words([row["text"] for row in rows])
    ):
        n_words = len(split_words(row["text"]))
        digest = hashlib.sha256(" ".join(retained).encode())
        expected[
            row["doc_id"], n_words, n_words - len(retained), digest.hexdigest()
        ] += 1
    assert tally(passage_removal(spark, folders["medium"])) == expected
