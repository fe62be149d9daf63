"""Descriptive reports on the ads in the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sellers import DealerRule, dealer_flag
from forecourt.functions.text import percent_label
from forecourt.operators.columns import MEASURE, VALUE, stack_measures
from forecourt.operators.distributions import box_statistics, describe
from forecourt.operators.filters import conditional_counts
from forecourt.operators.frequencies import (
    build_frequency_tables,
    filter_top_k_values,
    pivot_counts,
    value_counts,
)
from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import rank_within_groups, get_top_k_rows
from forecourt.operators.profiling import profile_exact, profile_nulls, profile_approx
from forecourt.operators.quantiles import QUARTILES, exact_quantiles, approx_quantiles
from forecourt.plans.cleaning import DEFAULT_COMPANY, OTHER_BRAND
from forecourt.sources.lake import read_spread, read_table

CATEGORICAL_COLUMNS = (
    "combustible",
    "transmision",
    "region",
    "comuna",
    "marca",
    "tipo_vendedor",
)
VEHICLE_KEYS = ["marca", "modelo", "anio"]
LUXURY_PRICE_THRESHOLD = 50_000_000
LOW_MILEAGE_THRESHOLD_KM = 500
OLD_VEHICLE_YEAR_CUTOFF = 2000
NUM_PIVOT_BRANDS = 15
BOX_PLOT_BRANDS, BOX_PLOT_FROM_YEAR = 5, 2010


def compute_brand_boxplot_stats(ads: DataFrame) -> DataFrame:
    """Compute price box plot statistics for the brands with the most ads."""
    top_brand_ads = filter_top_k_values(ads, "marca", BOX_PLOT_BRANDS)
    return box_statistics(top_brand_ads, "precio_clp", ["marca"]).drop("maximum")


def brand_region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad count, dealer share and exact median price per brand and region."""
    ads = _read_ads(spark, data_dir)
    group_keys = ["marca", "region"]
    ad_stats = ads.groupBy(*group_keys).agg(
        F.count("*").alias("n_ads"),
        F.avg(dealer_flag(DealerRule.KNOWN_NOT_PRIVATE)).alias("dealer_share"),
    )
    price_counts = value_counts(ads, "precio_clp", group_keys)
    medians = exact_quantiles(
        price_counts, "precio_clp", group_keys, {"median_price": 0.5}
    )
    return ad_stats.join(medians, group_keys)


def warehouse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and exact distinct count of each column."""
    return profile_exact(read_spread(spark, data_dir, "warehouse_ads"))


def residual_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns that still have nulls after cleaning, most nulls first, formatted for display."""
    ads = _read_ads(spark, data_dir)
    null_stats = profile_nulls(ads).filter(F.col("n_null") > 0)
    ranked = get_top_k_rows(
        null_stats, len(ads.columns), [-F.col("n_null"), "column_name"]
    )
    label = percent_label(F.col("n_null") / F.col("n_rows"))
    return ranked.select("place", "column_name", "n_null", label.alias("share_label"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's exact null count and approximate distinct count in a single scan."""
    return profile_approx(_read_ads(spark, data_dir)).select(
        "column_name", "n_null", "n_distinct"
    )


def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, log price, mileage and year, both overall and by seller type."""
    seller_type = F.when(dealer_flag(DealerRule.NOT_PRIVATE) == 1, "dealer").otherwise(
        "private"
    )
    ads = _read_ads(spark, data_dir).withColumns(
        {
            "log_precio": F.ln("precio_clp"),
            "seller_group": F.explode(F.array(F.lit("all"), seller_type)),
        }
    )
    measures = stack_measures(
        ads, ["precio_clp", "log_precio", "kilometraje", "anio"], ["seller_group"]
    )
    return describe(measures, VALUE, [MEASURE, "seller_group"])


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles and the exact count, min and max per brand and region."""
    return (
        _read_ads(spark, data_dir)
        .groupBy("marca", "region")
        .agg(
            F.count("*").alias("n"),
            F.min("precio_clp").alias("minimum"),
            *approx_quantiles("precio_clp", QUARTILES),
            F.max("precio_clp").alias("maximum"),
        )
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete, ranked frequency tables for the categorical columns."""
    return build_frequency_tables(_read_ads(spark, data_dir), CATEGORICAL_COLUMNS)


def ads_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ads per model year, excluding years before ``OLD_VEHICLE_YEAR_CUTOFF``."""
    return value_counts(
        _read_ads(spark, data_dir).filter(F.col("anio") >= OLD_VEHICLE_YEAR_CUTOFF),
        "anio",
    )


def plausibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspicious values remaining after cleaning, and ads with and without a company."""
    km = F.col("kilometraje")
    return conditional_counts(
        _read_ads(spark, data_dir),
        {
            "n_ads": F.lit(True),
            "price_over_50m": F.col("precio_clp") > LUXURY_PRICE_THRESHOLD,
            "km_zero": km == 0,
            "km_under_500": km < LOW_MILEAGE_THRESHOLD_KM,
            "km_over_300k": km > 300_000,
            "km_over_400k": km > 400_000,
            "before_2000": F.col("anio") < OLD_VEHICLE_YEAR_CUTOFF,
            "without_company": F.col("empresa") == DEFAULT_COMPANY,
            "with_company": F.col("empresa") != DEFAULT_COMPANY,
        },
    )


def extreme_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outliers for manual review: highest price, highest mileage, oldest and low mileage."""
    output_columns = ["id", *VEHICLE_KEYS, "precio_clp", "kilometraje", "url"]
    ads = _read_ads(spark, data_dir).select(*output_columns)
    price = F.col("precio_clp")
    km = F.col("kilometraje")
    year = F.col("anio")
    outliers = {
        "dearest": get_top_k_rows(
            ads.filter(price > LUXURY_PRICE_THRESHOLD), 20, [-price, "id"]
        ),
        "most_driven": get_top_k_rows(ads, 10, [-km, "id"]),
        "oldest": get_top_k_rows(
            ads.filter(year < OLD_VEHICLE_YEAR_CUTOFF), 10, [year, "id"]
        ),
        "barely_driven": get_top_k_rows(
            ads.filter((km > 0) & (km < LOW_MILEAGE_THRESHOLD_KM)), 10, ["id"]
        ),
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("list_name"), "place", *output_columns)
        for name, df in outliers.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def brand_seller_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot ad counts by seller type (dealer or private) for the brands with the most ads."""
    ads = _read_ads(spark, data_dir).withColumn(
        "dealer", dealer_flag(DealerRule.NOT_PRIVATE)
    )
    counts = pivot_counts(ads, "marca", "dealer", {1: "n_dealer", 0: "n_private"})
    top_brands = get_top_k_rows(counts, NUM_PIVOT_BRANDS, [-F.col("n_total"), "marca"])
    return top_brands.select("marca", "place", "n_dealer", "n_private", "n_total")


def undervalued_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ads priced below the median for the same brand, model and year."""
    ads = _read_ads(spark, data_dir).select("id", *VEHICLE_KEYS, "precio_clp")
    ads = ads.filter(F.isnotnull("modelo") & (F.col("marca") != OTHER_BRAND))
    price_counts = value_counts(ads, "precio_clp", VEHICLE_KEYS)
    peer_stats = exact_quantiles(
        price_counts, "precio_clp", VEHICLE_KEYS, {"peer_median": 0.5}, size="n_peers"
    )
    price = F.col("precio_clp")
    median = F.col("peer_median")
    below_median = (
        LookupTable(peer_stats, VEHICLE_KEYS).attach(ads).filter(price < median)
    )
    # Every cheaper peer is also below the median, so filtering first does not change the ranks.
    ranked = rank_within_groups(below_median, VEHICLE_KEYS, ["precio_clp", "id"])
    return ranked.select(
        *below_median.columns, ((median - price) / median).alias("discount"), "place"
    )


def _read_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_ads")
