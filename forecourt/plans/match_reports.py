"""Reports on catalog match failures and selection bias in the matched sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_text
from forecourt.functions.vehicle_keys import bare_brand, split_vehicle_key
from forecourt.operators.ordered import get_top_k_rows
from forecourt.plans.matching import Matching, has_match

NUM_WORST_BRANDS = 12


def match_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare dealer share, price and scores of matched and unmatched ads after each pass."""
    matching = Matching.read(spark, data_dir)
    ads = matching.per_ad(
        matching.after_rescue,
        ["match_pass", "score_match"],
        keep=["es_automotora", "log_precio"],
    )
    score = F.col("score_match")
    score_by_stage = {
        "strict": F.when(F.col("match_pass") == 1, score),
        "lenient": F.when(F.isnotnull("match_pass"), score),
        "rescue": score,
    }
    unpivoted = ads.withColumns(score_by_stage).unpivot(
        ["es_automotora", "log_precio"], list(score_by_stage), "stage", "score"
    )
    n = F.count("*")
    return unpivoted.groupBy(
        "stage", F.isnotnull("score").cast("int").alias("has_match")
    ).agg(
        n.alias("n"),
        (n / F.sum(n).over(Window.partitionBy("stage"))).alias("share"),
        F.avg("es_automotora").alias("dealer_share"),
        F.avg("log_precio").alias("mean_log_precio"),
        F.min("score").alias("score_min"),
        F.avg("score").alias("score_mean"),
        # Scores are ratios of short lengths, so cardinality is low and an exact median is cheap.
        F.median("score").alias("score_median"),
    )


def unmatched_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brands with the most initially unmatched ads, and how many match via aliases."""
    n_ads, outcome = F.col("n_ads"), F.col("outcome")
    brand_counts = (
        Matching.read(spark, data_dir)
        .after_rescue.groupBy("marca")
        .agg(
            F.sum(n_ads).alias("n_ads"),
            F.sum(F.when(outcome != "first", n_ads).otherwise(0)).alias("n_unmatched"),
            F.sum(F.when(outcome == "rescued", n_ads).otherwise(0)).alias("n_rescued"),
        )
        .filter(F.col("n_unmatched") > 0)
    )
    top_unmatched = get_top_k_rows(
        brand_counts, NUM_WORST_BRANDS, [-F.col("n_unmatched"), "marca"]
    )
    return top_unmatched.select("marca", "place", "n_ads", "n_unmatched", "n_rescued")


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unmatched keys with their components and ad counts, as candidates for new aliases."""
    unmatched = Matching.read(spark, data_dir).first_attempt.filter(~has_match())
    key_counts = unmatched.groupBy("llave_aviso").agg(F.sum("n_ads").alias("n_ads"))
    key_parts = split_vehicle_key("llave_aviso")
    return key_counts.withColumns(key_parts).select("llave_aviso", *key_parts, "n_ads")


def unmatched_model_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare normalized model names in unmatched ads with the catalog's for the same brand."""
    matching = Matching.read(spark, data_dir)
    normalized_model = normalize_text("modelo").alias("modelo_norm")
    unmatched_models = (
        matching.first_attempt.filter(~has_match())
        .groupBy("marca_norm", normalized_model)
        .agg(F.sum("n_ads").alias("n_unmatched_ads"))
    )
    catalog_models = (
        matching.catalog.groupBy("marca", "modelo")
        .count()
        .groupBy(bare_brand("marca").alias("marca_norm"), normalized_model)
        .agg(F.sum("count").alias("n_catalog_rows"))
        .join(unmatched_models.select("marca_norm").distinct(), "marca_norm")
    )
    return unmatched_models.join(
        catalog_models, ["marca_norm", "modelo_norm"], "full"
    ).fillna(0)
