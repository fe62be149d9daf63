"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous one. All stages except the last preserve the input
columns, including extra ones. Empty input produces empty output.
"""

import argparse
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.frames import repartition_if_small
from forecourt.llm.importance import resample_by_importance
from forecourt.llm.lsh_forest import cluster_near_duplicates
from forecourt.llm.packing import pack_documents
from forecourt.llm.queries import (
    train_language_model,
    quality_labels,
    read_corpus_table,
)
from forecourt.llm.repeated_passages import remove_repeated_passages
from forecourt.operators.columns import quoted
from forecourt.operators.lookup import LookupTable
from forecourt.reporting import log_metrics
from forecourt.scratch import new_scratch_path
from forecourt.session import build_session
from forecourt.sources.tables import Table

# Minimum score of the top predicted language for a document to be kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents selected by importance resampling, which excludes those with no words.

    Rows that share an id (including null) are all kept if any of them is selected.
    """
    resampled_df = resample_by_importance(docs, quality_labels(spark, sf_dir))
    rejected_df = (
        resampled_df.groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
        .filter("NOT kept")
    )
    return _filter_by_ids(
        docs, LookupTable(rejected_df.select("doc_id"), ["doc_id"]), "left_anti"
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages learned from their labels.

    Texts that are null or contain no letters are dropped. If there are no language labels, all
    other documents are kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return repartition_if_small(docs).filter(
        model.predict("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Exact duplicate rows are also deduplicated. Rows with a null id match no other document.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    duplicate_ids = LookupTable(
        duplicate_ids.drop("rows"), ["doc_id"], repeated=F.count_if("kept")
    )
    unique_df = _filter_by_ids(docs, duplicate_ids, "left_anti")
    if not duplicate_ids.figures["repeated"]:
        return unique_df
    repeated_df = _filter_by_ids(
        docs, LookupTable(duplicate_ids.table.filter("kept"), ["doc_id"]), "left_semi"
    )
    return unique_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop documents that become empty.

    Documents with no repeated passages, including null and empty ones, are returned unchanged.
    """
    has_removals = F.col("n_removed") > 0
    columns = {name: F.col("document")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_removals, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return (
        remove_repeated_passages(docs)
        .filter(~has_removals | (F.col("n_removed") < F.col("n_words")))
        .select(*(column.alias(name) for name, column in columns.items()))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, committing each result as Parquet and reading it back.

    Results are written to ``out_dir/<stage>``; ``out_dir`` defaults to a new shared scratch path.
    Rerunning with the directory of an interrupted run resumes after its last committed stage.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{out_dir}/{name}", docs.schema)
        if not table.is_written():
            result_df = stage(spark, docs, sf_dir)
            replace(table, schema=result_df.schema).replace(result_df)
        docs = replace(table, schema=table.snapshot_schema()).read()
        log_metrics("corpus_stage", stage=name, rows=table.stored_rows())
    return docs


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "out_dir", help="a new folder, or that of a stopped run to continue it"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.out_dir)


def _filter_by_ids(docs: DataFrame, ids: LookupTable, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, wrapping rows in a struct to avoid column name clashes."""
    wrapped_df = docs.select(
        "doc_id", F.struct(*map(quoted, docs.columns)).alias("document")
    )
    return ids.attach(wrapped_df, how).select("document.*")


if __name__ == "__main__":
    main()
