"""Tests for the corpus pipeline: each stage on edge cases, and end to end on generated tables."""

import random

import pytest

import corpus_pipeline
from forecourt.scratch import materialize_parquet
from tests.llm.corpus import (
    generate_random_words,
    stored_rows,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_labelled_dataset(spark, path, rows) -> str:
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(19)
    vocabulary = generate_random_words(rng, 400) + ["12", "345"]

    def make_text(n_words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n_words))

    passage, texts = make_text(60), {n: make_text(200) for n in range(80)}
    # Synthetic low-quality documents.
    texts |= {n: make_text(100).upper().replace(" ", "!! ") for n in range(100, 112)}
    texts |= {
        200: None,
        201: "",
        202: "12 345",
        203: texts[1],
        204: f"{texts[2]} {make_text(3)}",
    }
    texts |= {
        205: f"{make_text(90)}\n{passage}",
        206: f"{passage} {make_text(90)}",
        207: passage,
    }
    texts |= {208: make_text(50_000), None: make_text(100)}
    rows = [
        (n, text, "aa" if n else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + rows[3:4], DOCUMENT_SCHEMA)
    )
    labels = [(n, int(n < 100), None) for n in range(20, 108)] + [
        (None, 1, 0),
        (4, None, None),
    ]
    data_dir = write_labelled_dataset(spark, tmp_path, labels)
    schema = docs_df.dtypes

    remaining_ids = set(texts)
    dropped_ids_by_stage = [{*range(100, 112), 200, 201}, {202}, {203, 204}, {207}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs_df, remaining_ids = (
            materialize_parquet(stage(spark, docs_df, data_dir)),
            remaining_ids - dropped_ids,
        )
        assert (
            docs_df.dtypes == schema
            and {row.doc_id for row in docs_df.collect()} == remaining_ids
        )
    assert docs_df.count() == len(remaining_ids)
    for row in docs_df.collect():
        assert row.text == texts[row.doc_id].replace(f"{passage} ", "").replace(
            passage, ""
        )
        assert row.n_chars == len(row.text)
    pieces = corpus_pipeline.pack_sequences(spark, docs_df, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == remaining_ids


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
@pytest.mark.parametrize("rows", [[], [(None,) * 5]], ids=["empty", "nulls"])
def test_handles_empty_and_all_null_tables(spark, tmp_path, name, stage, rows):
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    result_df = stage(spark, docs_df, write_labelled_dataset(spark, tmp_path, []))
    assert result_df.count() == (0 if name in ("quality", "language") else len(rows))


@pytest.mark.parametrize("n_rows", [0, 4])
def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, n_rows
):
    rows = [(n, "text", None, None, 4) for n in range(n_rows)]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    paths = str(tmp_path), str(tmp_path / "out")

    def make_filter_stage(condition: str):
        return lambda spark, df, data_dir: df.filter(condition)

    def interrupt(spark, df, data_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_filter_stage("doc_id > 0")), ("b", interrupt)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, *paths)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", interrupt), ("b", make_filter_stage("doc_id < 3"))],
    )
    result_df = corpus_pipeline.run(spark, *paths)
    assert (
        result_df.dtypes == docs_df.dtypes
        and sorted(result_df.collect()) == docs_df.collect()[1:3]
    )


def test_run_removes_duplicates_and_low_quality_documents(spark, folders):
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, folders["small"]).collect()
    }
    texts = {
        row["doc_id"]: row["text"] for row in stored_rows(folders["small"], "documents")
    }
    low_quality_ids = {
        row["doc_id"]
        for row in stored_rows(folders["small"], "labels")
        if not row["quality"]
    }
    assert (
        len({texts[doc_id] for doc_id in packed_ids})
        == len(packed_ids)
        > 0.7 * len(texts)
    )
    assert len(packed_ids & low_quality_ids) <= 0.1 * len(low_quality_ids)
