"""Profiling of raw price strings, used to justify the price parser's rules and bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.parsing import PRICE_PARSERS, null_if_missing, parse_price
from forecourt.functions.text import trim
from forecourt.operators.columns import MEASURE, VALUE, stack_measures
from forecourt.operators.distributions import describe, histogram
from forecourt.operators.ordered import get_top_k_rows
from forecourt.operators.quantiles import exact_median
from forecourt.plans.cleaning import VALID_RANGES
from forecourt.scratch import checkpoint
from forecourt.sources.lake import read_table

PRICE_ON_REQUEST = "Consultar"
LENIENT_PRICE_RANGE = (1_000_000, 550_000_000)
HISTOGRAM_RANGE = (1_000_000, 100_000_000)
HISTOGRAM_BINS = 50
REPORT_ROW_LIMITS = {
    "common": 30,
    "odd": 30,
    "discount": 50,
    "too_high": 20,
    "too_low": 20,
}


def raw_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and on-request prices and summarize the output of the ``digits`` parser."""
    price_texts = _read_price_texts(spark, data_dir)
    text = F.col("price_text")
    naive_prices = stack_measures(
        price_texts, {"naive_price": parse_price(text, "digits")}, ["price_text"]
    )
    n_missing = F.count_if(text.isNull())
    n_on_request = F.count_if(text.contains(PRICE_ON_REQUEST))
    count_exprs = {
        "n_rows": F.count("*"),
        "n_missing": n_missing,
        "n_consultar": n_on_request,
        "n_other": F.count("*") - n_missing - n_on_request,
        "n_parsed": F.count(VALUE),
        "n_plausible": F.count_if(F.col(VALUE).between(*LENIENT_PRICE_RANGE)),
    }
    summary = describe(
        naive_prices,
        VALUE,
        [MEASURE],
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    # Re-aggregate the single summary row so that empty input still yields a row of zero counts.
    *leading_counts, n_plausible = (
        F.coalesce(F.max(name), F.lit(0)).alias(name) for name in count_exprs
    )
    stat_names = ("mean", "std", "minimum", "q1", "median", "q3", "maximum")
    return summary.agg(
        *leading_counts, *(F.max(name).alias(name) for name in stat_names), n_plausible
    )


def raw_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the prices within ``HISTOGRAM_RANGE``, using the ``digits`` parser."""
    price, (low, high) = parse_price("price_text", "digits"), HISTOGRAM_RANGE
    prices = checkpoint(
        _count_price_texts(spark, data_dir).select(price.alias("price"), "n")
    )
    in_range_prices = prices.filter((F.col("price") > low) & (F.col("price") < high))
    return histogram(in_range_prices, "price", [], HISTOGRAM_BINS, weight="n").drop(
        "density"
    )


def price_text_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent price strings: overall, nonstandard, discounted, too high and too low."""
    text, (low, high) = F.col("price_text"), VALID_RANGES["precio_clp"]
    amount = parse_price(text, "first_dash")
    conditions = {
        "common": text.isNotNull(),
        "odd": text.isNull() | ~text.rlike(r"\A\$[0-9.]+\z"),
        "discount": text.rlike("-[0-9]+%"),
        "too_high": amount > high,
        "too_low": amount < low,
    }
    list_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    display_text = F.when(F.col("list_name") == "common", trim(text)).otherwise(text)
    counts = checkpoint(
        _count_price_texts(spark, data_dir)
        .withColumn("list_name", F.explode(list_names))
        .groupBy("list_name", display_text.alias("price_text"))
        .agg(F.sum("n").alias("n"))
    )
    list_totals = counts.groupBy("list_name").agg(F.sum("n").alias("list_rows"))
    max_row_limit = max(REPORT_ROW_LIMITS.values())
    top_texts = get_top_k_rows(
        counts.filter(text.isNotNull()),
        max_row_limit,
        [-F.col("n"), text],
        ["list_name"],
    )
    row_limits = F.create_map(
        *(F.lit(part) for entry in REPORT_ROW_LIMITS.items() for part in entry)
    )
    return (
        top_texts.filter(F.col("place") <= row_limits[F.col("list_name")])
        .join(list_totals, "list_name")
        .select("list_name", "place", "price_text", "n", "list_rows")
    )


def price_parser_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each version of the price parser with the current one on the listing history."""
    prices_by_parser = {
        parser: parse_price("price_text", parser) for parser in PRICE_PARSERS
    }
    price_texts = _count_price_texts(spark, data_dir).withColumn(
        "today", prices_by_parser["current"]
    )
    results = checkpoint(
        stack_measures(price_texts, prices_by_parser, ["n", "today"]).withColumnRenamed(
            MEASURE, "parser"
        )
    )

    price, (low, high) = F.col(VALUE), VALID_RANGES["precio_clp"]
    conditions = {
        "n_parsed": price.isNotNull(),
        "n_null": price.isNull(),
        "n_low": price < low,
        "n_high": price > high,
        "n_differs": ~price.eqNullSafe(F.col("today")),
    }
    counts = results.groupBy("parser").agg(
        *(
            F.sum(F.when(condition, F.col("n"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    medians = exact_median(
        results.withColumnRenamed(VALUE, "median"), "median", ["parser"], "n"
    )
    parsers = spark.range(1).select(
        F.explode(F.lit(list(PRICE_PARSERS))).alias("parser")
    )
    return (
        parsers.join(counts, "parser", "left")
        .join(medians, "parser", "left")
        .fillna(0, list(conditions))
        .select(
            "parser", "n_parsed", "n_null", "n_low", "n_high", "median", "n_differs"
        )
    )


def _read_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = read_table(spark, data_dir, "listing_raw")
    return listings.select(null_if_missing(F.col("precio_clp")).alias("price_text"))


def _count_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct price strings with their count ``n``, so each is parsed only once."""
    return (
        _read_price_texts(spark, data_dir)
        .groupBy("price_text")
        .agg(F.count("*").alias("n"))
    )
