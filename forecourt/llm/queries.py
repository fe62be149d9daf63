"""Queries that run each operator on a full table with default parameters.

The data directory holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. For operators with large outputs, the query returns counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.embedding_dedup import find_near_duplicate_vectors
from forecourt.llm.importance import resample_by_importance
from forecourt.llm.language import LanguageModel, fit_language_model, identify_languages
from forecourt.llm.lsh_forest import cluster_near_duplicates
from forecourt.llm.packing import split_into_pieces, place_pieces
from forecourt.llm.page_differencing import extract_main_text
from forecourt.llm.repeated_passages import remove_repeated_passages
from forecourt.llm.tokenization import decode_documents, encode_documents
from forecourt.llm.top_k import top_inner_products
from forecourt.llm.words import WHITE_SPACE

QUERY_ID_MODULUS = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled document ids, with ``good`` set where quality is 1."""
    labels_df = read_corpus_table(spark, data_dir, "labels")
    return labels_df.select("doc_id", (F.col("quality") == 1).alias("good"))


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % 4 == 2, F.lit(False))


def train_language_model(docs_df: DataFrame) -> LanguageModel:
    return fit_language_model(docs_df.filter(~is_held_out()))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing the site template and boilerplate."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster at cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    return place_pieces(
        split_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingles at Jaccard similarity >= 75%."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for each vector whose id is a multiple of 100."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), embeddings_df
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was ``held_out`` from training."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return decode_documents(encode_documents(docs_df)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages; return per-document word counts and a digest of retained words."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ")
    )
    return remove_repeated_passages(docs_df).select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sampling decision, targeting ``good`` labels."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return resample_by_importance(docs_df, quality_labels(spark, data_dir))
