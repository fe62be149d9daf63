"""Overlap diagnostics that check whether dealers and private sellers offer comparable cars.

A dealer premium can only be estimated where both seller types are observed (*positivity*).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sellers import DealerRule, dealer_flag
from forecourt.functions.text import lower_trim
from forecourt.operators.columns import MEASURE, VALUE, stack_measures
from forecourt.operators.distributions import histogram, roc_auc
from forecourt.operators.frequencies import unpivot_categories
from forecourt.sources.lake import read_table

# Dealers rarely sell cars from before this model year.
COMMON_SUPPORT_MIN_YEAR = 2005
BALANCED_SHARE_RANGE = (0.05, 0.95)
CATEGORICAL_CONFOUNDERS = (
    "marca",
    "modelo",
    "anio",
    "combustible",
    "transmision",
    "region",
)
OVERLAP_BINS, PRICE_BINS = 40, 50


def with_dealer_flag(
    ads: DataFrame, rule: DealerRule = DealerRule.NOT_PRIVATE
) -> DataFrame:
    """Add or overwrite the dealer flag ``es_automotora``."""
    return ads.withColumn("es_automotora", dealer_flag(rule))


def select_study_population(ads: DataFrame) -> DataFrame:
    """Filter ads to the common support and add the outcome ``log_precio`` and treatment flag."""
    eligible_ads = ads.filter(F.col("anio") >= COMMON_SUPPORT_MIN_YEAR)
    flagged_ads = with_dealer_flag(eligible_ads, DealerRule.KNOWN_NOT_PRIVATE)
    return flagged_ads.withColumn("log_precio", F.ln("precio_clp"))


def percent_change(log_difference: Column) -> Column:
    """Convert a difference of log prices to a percentage change."""
    return 100 * F.expm1(log_difference)


def dealer_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and unadjusted price gap between dealers and private sellers."""
    is_dealer = F.col("es_automotora") == 1
    dealer_share = F.avg("es_automotora")
    dealer_mean = F.avg(F.when(is_dealer, F.ln("precio_clp")))
    private_mean = F.avg(F.when(~is_dealer, F.ln("precio_clp")))
    return _read_flagged_ads(spark, data_dir).agg(
        F.count_if(is_dealer).alias("n_dealer"),
        F.count_if(~is_dealer).alias("n_private"),
        dealer_share.alias("dealer_share"),
        dealer_share.between(*BALANCED_SHARE_RANGE).alias("balanced"),
        dealer_mean.alias("mean_log_dealer"),
        private_mean.alias("mean_log_private"),
        (dealer_mean - private_mean).alias("log_gap"),
        percent_change(dealer_mean - private_mean).alias("gap_pct"),
    )


def year_cut_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether cars before the cutoff year have too low a dealer share to be included."""
    is_before_cutoff = F.col("anio") < COMMON_SUPPORT_MIN_YEAR
    treatment = F.col("es_automotora")
    dealer_share_pre = F.avg(F.when(is_before_cutoff, treatment))
    return _read_flagged_ads(spark, data_dir).agg(
        F.count_if(is_before_cutoff).alias("n_pre"),
        F.count_if(~is_before_cutoff).alias("n_post"),
        F.avg(is_before_cutoff.cast("int")).alias("pre_share"),
        dealer_share_pre.alias("dealer_share_pre"),
        F.avg(F.when(~is_before_cutoff, treatment)).alias("dealer_share_post"),
        F.when(dealer_share_pre < BALANCED_SHARE_RANGE[0], "exclude")
        .otherwise("keep")
        .alias("decision"),
    )


def dealer_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller type's ad count and its classification under each dealer rule."""
    ads = read_table(spark, data_dir, "warehouse_ads")
    seller_type = lower_trim("tipo_vendedor").alias("seller_type")
    type_counts = ads.groupBy(seller_type).agg(F.count("*").alias("n"))
    flags = {rule.value: dealer_flag(rule, "seller_type") for rule in DealerRule}
    return type_counts.withColumns(flags).withColumn(
        "rules_agree", F.least(*flags) == F.greatest(*flags)
    )


def stratum_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dealer share per categorical confounder value and flag positivity violations."""
    unpivoted = unpivot_categories(
        _read_flagged_ads(spark, data_dir), CATEGORICAL_CONFOUNDERS, ["es_automotora"]
    )
    strata = unpivoted.groupBy(
        F.col("column_name").alias("confounder"), F.col("category").alias("stratum")
    )
    dealer_share = F.avg("es_automotora")
    return strata.agg(
        F.count("*").alias("n"),
        F.sum("es_automotora").alias("n_dealer"),
        dealer_share.alias("dealer_share"),
        (~dealer_share.between(*BALANCED_SHARE_RANGE)).alias("violated"),
    )


def confounder_overlap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year, mileage and log price histograms by dealer flag, plus a finer one for price."""
    ads = _read_flagged_ads(spark, data_dir).withColumn(
        "log_precio", F.ln("precio_clp")
    )
    unpivoted = stack_measures(
        ads, ["anio", "kilometraje", "log_precio"], ["es_automotora"]
    )
    is_price = F.col(MEASURE) == "log_precio"
    num_bins = F.when(is_price, F.lit([OVERLAP_BINS, PRICE_BINS])).otherwise(
        F.lit([OVERLAP_BINS])
    )
    exploded = unpivoted.withColumn("n_bins", F.explode(num_bins))
    return histogram(
        exploded, VALUE, [MEASURE, "n_bins", "es_automotora"], F.col("n_bins")
    )


def confounder_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of year, mileage and price for predicting professional sellers."""
    measures = ["anio", "kilometraje", "precio_clp"]
    ads = with_dealer_flag(
        read_table(spark, data_dir, "warehouse_ads"), DealerRule.PROFESSIONAL
    )
    unpivoted = stack_measures(ads, measures, ["es_automotora"])
    measure_names = spark.range(1).select(F.explode(F.lit(measures)).alias(MEASURE))
    return (
        measure_names.join(
            roc_auc(unpivoted, VALUE, "es_automotora", [MEASURE]), MEASURE, "left"
        )
        .fillna(0, ["n_positive", "n_negative"])
        .withColumn("separation", F.greatest("auc", 1 - F.col("auc")))
    )


def _read_flagged_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_dealer_flag(read_table(spark, data_dir, "warehouse_ads"))
