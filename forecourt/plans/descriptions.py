"""Extract text features from ad descriptions and measure how well they predict seller type.

If text alone separates dealers from private sellers, adjusting for it would leave no comparable
ads. The analysis runs twice: with the ``base`` stop words, and with marketing terms also removed
(``commercial``), to show how much of the separation is due to marketing language.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sellers import DealerRule, dealer_flag, description_signals
from forecourt.operators.distributions import density_curve, histogram, roc_auc
from forecourt.operators.forests import Forest
from forecourt.operators.ordered import get_top_k_rows
from forecourt.operators.sampling import assign_train_test
from forecourt.operators.tfidf import Vocabulary, count_terms, extract_terms
from forecourt.reporting import log_metrics
from forecourt.scratch import checkpoint, checkpoint_with_metrics, materialize_parquet
from forecourt.session import run_concurrently, map_concurrently
from forecourt.sources.lake import read_spread, read_table

# Stop word categories included in each stop list.
STOP_LISTS = {"base": ["base"], "commercial": ["base", "commercial"]}

# Placeholder token for missing descriptions, used only with the base stop list.
MISSING_DESCRIPTION_TOKEN = "sin_descripcion"

VOCABULARY_SIZE = 300
NUM_DISCRIMINATIVE_TERMS = 20
SCORE_BINS = 30
TEXT_FOREST_PARAMS = {
    "trees": 100,
    "maxDepth": 10,
    "featureSubsetStrategy": "sqrt",
    "maxBins": 8,
    "cacheNodeIds": True,
}
ALERT_ABOVE, OVERLAP_BELOW = 0.90, 0.85


def build_documents(ads: DataFrame) -> DataFrame:
    """Return each ad's dealer ``label``, train/test ``subset``, ``terms`` and ``blank`` flag."""
    return ads.select(
        "id",
        dealer_flag(DealerRule.PROFESSIONAL).alias("label"),
        assign_train_test("id").alias("subset"),
        extract_terms("descripcion").alias("terms"),
        (F.coalesce("descripcion", F.lit("")) == "").alias("blank"),
    )


def get_top_terms(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return the most frequent terms per stop list, counting the corpus only once."""
    counts = count_terms(
        _prepare_for_stop_list("base", documents), "terms", by=["blank"]
    )
    applicable_lists = F.when(F.col("blank"), F.lit(["base"])).otherwise(
        F.lit(list(STOP_LISTS))
    )
    excluded_terms = _union_by_stop_list(
        {
            name: stop_words.filter(F.col("kind").isin(kinds)).select(
                F.col("word").alias("term")
            )
            for name, kinds in STOP_LISTS.items()
        }
    )
    totals = (
        counts.withColumn("stop_list", F.explode(applicable_lists))
        .join(excluded_terms, ["stop_list", "term"], "left_anti")
        .groupBy("stop_list", "term")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_docs").alias("n_docs"),
        )
    )
    top_terms = get_top_k_rows(
        totals, VOCABULARY_SIZE, [-F.col("n_occurrences"), "term"], ["stop_list"]
    )
    return top_terms.select("stop_list", "term", "place", "n_occurrences", "n_docs")


def fit_vocabularies(
    documents: DataFrame, stop_words: DataFrame
) -> dict[str, Vocabulary]:
    """Fit one vocabulary per stop list, with terms ordered by descending frequency."""
    terms, corpus_size = run_concurrently(
        documents.sparkSession,
        get_top_terms(documents, stop_words).collect,
        documents.count,
    )
    terms.sort(key=lambda row: row.place)
    return {
        name: Vocabulary(
            {t.term: t.n_docs for t in terms if t.stop_list == name}, corpus_size
        )
        for name in STOP_LISTS
    }


@dataclass(frozen=True)
class TextModels:
    """Random forests, one per stop list, that predict the dealer label from ad descriptions."""

    documents: DataFrame
    vocabularies: dict[str, Vocabulary]
    forests: dict[str, Forest]

    @classmethod
    def train(cls, ads: DataFrame, stop_words: DataFrame) -> "TextModels":
        """Fit the vocabularies on all ads and train the forests on the training set only."""
        documents = materialize_parquet(build_documents(ads))
        vocabularies = fit_vocabularies(documents, stop_words)

        def train_forest(stop_list: str) -> Forest:
            train_docs = _prepare_for_stop_list(
                stop_list, documents.filter(F.col("subset") == "train")
            )
            vectors = vocabularies[stop_list].vectorize(train_docs, "terms")
            return Forest.train(vectors, "id", "label", **TEXT_FOREST_PARAMS)

        forests = map_concurrently(ads.sparkSession, train_forest, STOP_LISTS)
        return cls(documents, vocabularies, dict(zip(STOP_LISTS, forests)))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "TextModels":
        """Read the warehouse ads and stop words from ``data_dir`` and train the models."""
        ads = read_spread(spark, data_dir, "warehouse_ads")
        return cls.train(ads, read_table(spark, data_dir, "stop_words"))

    def test_scores(self) -> DataFrame:
        """Predict the dealer probability of each test ad, per stop list."""
        test_docs = self.documents.filter(F.col("subset") == "test")
        scores = {}
        for name, forest in self.forests.items():
            vectors = self.vocabularies[name].vectorize(
                _prepare_for_stop_list(name, test_docs), "terms"
            )
            scores[name] = forest.predict(vectors, "score").select(
                "id", "label", "subset", "score"
            )
        return checkpoint(_union_by_stop_list(scores))

    def telltale_terms(self) -> DataFrame:
        """Return the terms with the highest feature importance, per stop list."""
        importances = [
            (name, term, importance)
            for name, vocabulary in self.vocabularies.items()
            for term, importance in zip(
                vocabulary.terms, self.forests[name].importances(len(vocabulary.terms))
            )
        ]
        terms = self.documents.sparkSession.createDataFrame(
            importances, "stop_list string, term string, importance double"
        )
        top_terms = get_top_k_rows(
            terms,
            NUM_DISCRIMINATIVE_TERMS,
            [-F.col("importance"), "term"],
            ["stop_list"],
        )
        return top_terms.select("stop_list", "place", "term", "importance")

    def verdicts(self, test_scores: DataFrame) -> DataFrame:
        """Return the test AUC and the resulting positivity (overlap) verdict, per stop list."""
        sample_sizes = self.documents.agg(
            F.count("*").alias("n_ads"),
            F.count_if(F.col("label") == 1).alias("n_dealers"),
            F.count_if(F.col("subset") == "test").alias("n_test"),
        ).select(F.explode(F.lit(list(STOP_LISTS))).alias("stop_list"), "*")
        auc_scores = roc_auc(test_scores, "score", "label", ["stop_list"])
        auc = F.col("auc")
        verdict = F.when(auc > ALERT_ABOVE, "alert").when(
            auc < OVERLAP_BELOW, "overlap"
        )
        report = sample_sizes.join(
            auc_scores.select("stop_list", "auc"), "stop_list", "left"
        )
        return report.withColumn("verdict", verdict.otherwise("undecided"))


def compute_score_distributions(test_scores: DataFrame) -> DataFrame:
    """Compute a score histogram and smoothed density per stop list and true label."""
    group_keys = ["stop_list", "label"]
    bins, curves = run_concurrently(
        test_scores.sparkSession,
        lambda: histogram(test_scores, "score", group_keys, SCORE_BINS),
        lambda: density_curve(
            test_scores, "score", group_keys, SCORE_BINS, overhang=0, midpoints=True
        ),
    )
    densities = curves.select(
        *group_keys,
        F.col("point_no").alias("bin_no"),
        F.col("density").alias("smooth_density")
    )
    return bins.join(densities, [*group_keys, "bin_no"], "left")


def description_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag descriptions that mention a warranty, single owner, valid papers or top condition."""
    signals = description_signals()
    ads = read_spread(spark, data_dir, "warehouse_ads")
    flags = ads.withColumns(signals).select("id", *signals)
    flags, shares = checkpoint_with_metrics(
        flags, **{name: F.avg(name) for name in signals}
    )
    log_metrics("description_flags", **shares)
    return flags


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's label and deterministic train/test assignment."""
    documents = build_documents(read_table(spark, data_dir, "warehouse_ads"))
    return documents.select("id", "label", "subset")


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent description terms, with and without marketing terms."""
    documents = build_documents(read_spread(spark, data_dir, "warehouse_ads"))
    return get_top_terms(documents, read_table(spark, data_dir, "stop_words"))


def description_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized TF-IDF weight of each vocabulary term in each description."""
    documents = materialize_parquet(
        build_documents(read_spread(spark, data_dir, "warehouse_ads"))
    )
    vocabularies = fit_vocabularies(
        documents, read_table(spark, data_dir, "stop_words")
    )
    return _union_by_stop_list(
        {
            name: vocabulary.weights(
                _prepare_for_stop_list(name, documents), "terms", keep=["id"]
            )
            for name, vocabulary in vocabularies.items()
        }
    )


def dealer_text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text-based dealer probability per stop list and ad; null for training ads."""
    models = TextModels.read(spark, data_dir)
    train_docs = models.documents.filter(F.col("subset") == "train").select(
        F.explode(F.lit(list(STOP_LISTS))).alias("stop_list"), "id", "label", "subset"
    )
    return models.test_scores().unionByName(train_docs, allowMissingColumns=True)


def dealer_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms most predictive of the dealer label, with and without marketing terms."""
    return TextModels.read(spark, data_dir).telltale_terms()


def propensity_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text-based propensity score distributions for dealers and non-dealers."""
    return compute_score_distributions(TextModels.read(spark, data_dir).test_scores())


def _prepare_for_stop_list(stop_list: str, documents: DataFrame) -> DataFrame:
    if stop_list != "base":
        return documents
    terms = F.when(F.col("blank"), F.lit([MISSING_DESCRIPTION_TOKEN])).otherwise(
        F.col("terms")
    )
    return documents.withColumn("terms", terms)


def _union_by_stop_list(dfs: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("stop_list"), "*") for name, df in dfs.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
