"""Completeness and join coverage reports for the listing and detail histories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import url_tail
from forecourt.operators.columns import nullify_missing_markers
from forecourt.operators.frequencies import build_frequency_tables
from forecourt.operators.keyed import keep_first, anti_join_on_keys
from forecourt.operators.lookup import LookupTable
from forecourt.sources import schemas
from forecourt.sources.lake import read_table

RAW_LISTING_CATEGORIES = ("region", "anio", "combustible", "transmision")
RAW_DETAIL_CATEGORIES = ("marca", "comuna", "tipo_vendedor", "error")


def count_records_per_ad(listings: DataFrame, details: DataFrame) -> DataFrame:
    """Count listing (``listed``) and detail (``detailed``) records per id in either history."""
    is_listing = F.col("is_listing")
    return (
        listings.select("id", F.lit(True).alias("is_listing"))
        .union(details.select("id", F.lit(False)))
        .groupBy("id")
        .agg(
            F.count_if(is_listing).alias("listed"),
            F.count_if(~is_listing).alias("detailed"),
        )
    )


def pending_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog for the detail pass: listed ads that have no detail record."""
    listings, details = _read_histories(spark, data_dir)
    ads = keep_first(listings.select("id", "line_no", "url"), ["id"], ["line_no"])
    return anti_join_on_keys(ads, details, ["id"])


def id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histories' id overlap and joined row count without running the join."""
    n_listings = F.col("listed")
    n_details = F.col("detailed")
    joined_rows = _sum_or_zero(n_listings * F.greatest(n_details, F.lit(1)))
    return count_records_per_ad(*_read_histories(spark, data_dir)).agg(
        _sum_or_zero(n_listings).alias("listing_rows"),
        _sum_or_zero(n_details).alias("detail_rows"),
        F.count_if(n_listings > 0).alias("listing_ids"),
        F.count_if(n_details > 0).alias("detail_ids"),
        F.count_if((n_listings > 0) & (n_details > 0)).alias("common_ids"),
        _sum_or_zero(F.when(n_details > 0, n_listings)).alias(
            "listing_rows_with_detail"
        ),
        _sum_or_zero(F.when(n_details == 0, n_listings)).alias(
            "listing_rows_without_detail"
        ),
        _sum_or_zero(F.when(n_listings == 0, n_details)).alias("orphan_detail_rows"),
        joined_rows.alias("joined_rows"),
        (joined_rows == _sum_or_zero(n_listings)).alias("row_preserving"),
    )


def url_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the id at the end of each fetched URL appears in each history."""
    parsed_id = F.col("url_tail").try_cast("bigint")
    urls = (
        read_table(spark, data_dir, "ad_pages")
        .select("url")
        .distinct()
        .withColumn("url_tail", url_tail("url"))
        .withColumn(
            "id", F.when(parsed_id.cast("string") == F.col("url_tail"), parsed_id)
        )
    )
    urls_with_counts = LookupTable(
        count_records_per_ad(*_read_histories(spark, data_dir)), ["id"]
    ).attach(urls)
    return urls_with_counts.fillna(0, ["listed", "detailed"]).select(
        "url",
        "url_tail",
        (F.col("listed") > 0).alias("in_listing"),
        (F.col("detailed") > 0).alias("in_detail"),
    )


def raw_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column in the listing history, the detail history and their join.

    The join's counts are derived from per-ad counts on each side, avoiding a row-level join.
    """
    listing_columns = schemas.LISTING.names[1:]
    detail_columns = schemas.DETAIL_FIELDS.names

    def count_non_null_per_ad(
        history: DataFrame, columns: list[str], count_alias: str
    ) -> DataFrame:
        aggregations = [F.count(name).alias(name) for name in columns]
        return (
            nullify_missing_markers(history)
            .groupBy("id")
            .agg(F.count("*").alias(count_alias), *aggregations)
        )

    listings, details = _read_histories(spark, data_dir)
    counts_per_ad = count_non_null_per_ad(listings, listing_columns, "listed").join(
        count_non_null_per_ad(details, detail_columns, "detailed"), "id", "full"
    )
    n_listings = F.col("listed")
    n_details = F.col("detailed")
    fan_out = F.coalesce(n_details, F.lit(1))
    non_null_counts = {
        "listing": {
            "id": n_listings,
            **{name: F.col(name) for name in listing_columns},
        },
        "detail": {"id": n_details, **{name: F.col(name) for name in detail_columns}},
        "joined": {
            "id": n_listings * fan_out,
            **{name: F.col(name) * fan_out for name in listing_columns},
            **{name: F.col(name) * n_listings for name in detail_columns},
        },
    }
    report_rows = [
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(name).alias("column_name"),
            _sum_or_zero(column_counts["id"]).alias("n_rows"),
            (_sum_or_zero(column_counts["id"]) - _sum_or_zero(n_non_null)).alias(
                "n_missing"
            ),
        )
        for dataset, column_counts in non_null_counts.items()
        for name, n_non_null in column_counts.items()
    ]
    report = counts_per_ad.agg(F.array(*report_rows).alias("lines")).select(
        F.inline("lines")
    )
    return report.withColumn(
        "pct_missing", F.try_divide(100.0 * F.col("n_missing"), "n_rows")
    )


def raw_category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build frequency tables of the raw categorical columns to show what cleaning must handle."""
    listings, details = _read_histories(spark, data_dir)
    categories = listings.select(*RAW_LISTING_CATEGORIES).unionByName(
        details.select(*RAW_DETAIL_CATEGORIES), allowMissingColumns=True
    )
    return build_frequency_tables(
        nullify_missing_markers(categories), categories.columns
    )


def _read_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "listing_raw"), read_table(
        spark, data_dir, "detail_raw"
    )


def _sum_or_zero(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
