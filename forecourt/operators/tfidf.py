"""Term statistics and TF-IDF vectors. Only the corpus-wide term counts need a shuffle."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def extract_terms(text: Column | str) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores; null gives ``[]``."""
    lowercase_text = F.lower(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercase_text, F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def count_terms(
    documents: DataFrame, terms_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's total count (``n_occurrences``) and document frequency (``n_docs``).

    Each document emits its terms followed by its distinct terms, so both counts are plain sums
    that can be partially aggregated before the shuffle.
    """
    exploded_terms = F.posexplode(
        F.concat(terms_col, F.array_distinct(terms_col))
    ).alias("_at", "term")
    terms_df = documents.withColumn("_size", F.size(terms_col)).select(
        *by, "_size", exploded_terms
    )
    is_occurrence = F.col("_at") < F.col("_size")
    return terms_df.groupBy(*by, "term").agg(
        F.count_if(is_occurrence).alias("n_occurrences"),
        F.count_if(~is_occurrence).alias("n_docs"),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A small vocabulary with document frequencies from a corpus of ``corpus_size`` documents."""

    n_docs: dict[str, int]
    corpus_size: int

    @property
    def terms(self) -> list[str]:
        return list(self.n_docs)

    def vectorize(self, documents: DataFrame, terms_col: str) -> DataFrame:
        """Add the sparse vectors ``counts`` and ``features`` (smoothed, L2-normalized TF-IDF)."""
        # Vectors need at least one dimension, so pad an empty vocabulary with an unmatchable term.
        n_docs = self.n_docs or {"": 0}
        idf = [math.log((1 + self.corpus_size) / (1 + n)) + 1 for n in n_docs.values()]
        for stage in (
            CountVectorizerModel.from_vocabulary(list(n_docs), terms_col, "counts"),
            ElementwiseProduct(
                scalingVec=Vectors.dense(idf), inputCol="counts", outputCol="_raw"
            ),
            Normalizer(p=2.0, inputCol="_raw", outputCol="features"),
        ):
            documents = stage.transform(documents)
        return documents.drop("_raw")

    def weights(
        self, documents: DataFrame, terms_col: str, keep: Sequence[str]
    ) -> DataFrame:
        """Return one row per vocabulary term in each document, with its ``tf`` and ``weight``."""
        # Both vectors are sparse and share the same indices.
        counts = F.unwrap_udt("counts")
        features = F.unwrap_udt("features")
        entries = F.arrays_zip(counts["indices"], counts["values"], features["values"])
        vectors_df = self.vectorize(documents, terms_col)
        entries_df = vectors_df.select(
            *keep, F.inline(entries).alias("index", "tf", "weight")
        )
        term = F.get(F.split(F.lit(" ".join(self.terms)), " "), "index").alias("term")
        return entries_df.select(*keep, term, F.col("tf").cast("bigint"), "weight")
