"""Clean the raw listing and detail histories into typed, imputed and validated ads.

Two steps depend on the full history: the mileage medians and the brand counts. Both are computed
from one narrow aggregate, so they cost one extra scan of the wide records and never shuffle them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions import parsing
from forecourt.functions.text import title_case, trim
from forecourt.operators.columns import (
    MEASURE,
    VALUE,
    nullify_missing_markers,
    prevent_inlining,
    stack_measures,
)
from forecourt.operators.distributions import describe
from forecourt.operators.filters import Rules, audit_filters, apply_filters
from forecourt.operators.frequencies import (
    all_not_null,
    collapse_rare_categories,
    value_counts,
)
from forecourt.operators.impute import Imputer, FittedFill, apply_imputers, fit_fills
from forecourt.operators.lookup import skew_join
from forecourt.operators.quantiles import Statistic, exact_median, sketched_median
from forecourt.scratch import checkpoint, materialize_parquet
from forecourt.sources import schemas
from forecourt.sources.lake import read_spread, read_table

CURRENT_YEAR = 2026

# Inclusive bounds; values outside them are treated as data entry errors.
VALID_RANGES = {
    "precio_clp": (1_000_000, 250_000_000),
    "kilometraje": (0, 500_000),
    "anio": (1990, CURRENT_YEAR),
}
MIN_BRAND_ADS = 30
OTHER_BRAND = "Otra"
DEFAULT_COMPANY = "Particular"
TRANSMISSION_MAPPING = {"5+": "Otros"}
INTEGER_COLUMNS = ("precio_clp", "kilometraje", "anio", "edad_auto")
MILEAGE_GROUP_COLUMNS = ("marca", "anio")


def join_histories(
    listings: DataFrame, details: DataFrame, unique_ids: bool = False
) -> DataFrame:
    """Left join listings to details on ad id and replace missing-value markers with null.

    Set ``unique_ids`` to skip skew detection when the histories have one record per ad.
    """
    details = details.withColumnRenamed("line_no", "detail_line_no")
    if unique_ids:
        joined = listings.join(details, "id", "left")
    else:
        joined = skew_join(
            listings, details, ["id"], "left", ("line_no", "detail_line_no")
        )
    return nullify_missing_markers(joined).select(*schemas.INTERIM.names)


def parse_listing_columns(records: DataFrame) -> DataFrame:
    """Parse the search page fields into typed columns and derive the vehicle age."""
    parsed_columns = {
        "precio_clp": parsing.parse_price("precio_clp"),
        "anio": parsing.to_number("anio"),
        "kilometraje": parsing.parse_mileage("kilometraje"),
        "fecha_scraping": parsing.parse_iso_date("fecha_scraping"),
    }
    parsed = records.withColumns(parsed_columns).replace(
        TRANSMISSION_MAPPING, subset=["transmision"]
    )
    return parsed.withColumn("edad_auto", CURRENT_YEAR - F.col("anio"))


def parse_detail_columns(records: DataFrame) -> DataFrame:
    """Parse the posting date, trim and title-case names, and fill null text with defaults."""
    trimmed_columns = {name: trim(name) for name in ("marca", "modelo", "comuna")}
    parsed_columns = {name: title_case(name) for name in trimmed_columns}
    parsed_columns["fecha_publicacion"] = parsing.parse_day_first_date(
        "fecha_publicacion"
    )
    parsed = records.withColumns(trimmed_columns).withColumns(parsed_columns)
    return parsed.fillna({"empresa": DEFAULT_COMPANY, "descripcion": ""})


def parse_records(joined: DataFrame) -> DataFrame:
    """Parse the listing and detail columns of the joined records without dropping rows."""
    return parse_detail_columns(parse_listing_columns(joined))


def map_region_names(records: DataFrame, regions: DataFrame) -> DataFrame:
    """Replace each region slug with its display name, leaving unknown slugs unchanged."""
    region_names = regions.select(F.col("slug").alias("region"), "nombre")
    joined = records.join(region_names, "region", "left")
    return joined.withColumn("region", F.coalesce("nombre", "region")).select(
        *records.columns
    )


def is_in_valid_range(column: str) -> Column:
    """Return whether a parsed column is within its valid range, or null for null input."""
    return F.col(column).between(*VALID_RANGES[column])


def build_cleaning_rules() -> Rules:
    """Return the validation rules for parsed records, in the order the audit applies them."""
    return {
        "price_and_brand": all_not_null(["precio_clp", "marca"]),
        "price_range": is_in_valid_range("precio_clp"),
        "mileage_range": is_in_valid_range("kilometraje"),
        "year_range": is_in_valid_range("anio"),
    }


def build_mileage_imputers(median: Statistic = exact_median) -> list[Imputer]:
    """Return mileage imputers: the median by brand and year, then the global median as fallback."""
    return [
        Imputer("kilometraje", median, by=MILEAGE_GROUP_COLUMNS, erase_ungrouped=True),
        Imputer("kilometraje", median),
    ]


def clean_parsed_ads(parsed: DataFrame, regions: DataFrame) -> DataFrame:
    """Apply row-level cleaning: drop invalid rows, map region names and cast integer columns."""
    valid_ads = map_region_names(apply_filters(parsed, build_cleaning_rules()), regions)
    integer_columns = {name: parsing.to_whole_number(name) for name in INTEGER_COLUMNS}
    return valid_ads.withColumns(integer_columns).select(*schemas.CLEAN.names)


def to_warehouse_format(ads: DataFrame) -> DataFrame:
    """Convert empty descriptions to null, as the warehouse stores all missing descriptions."""
    return ads.withColumn("descripcion", F.nullif("descripcion", F.lit("")))


@dataclass(frozen=True)
class Cleaning:
    """Cleaning statistics fitted on a full history.

    ``tally`` has one representative row and a count ``n`` for each group of records that are
    equivalent under the cleaning rules.
    """

    mileage: list[FittedFill]
    tally: DataFrame

    @classmethod
    def fit(cls, joined: DataFrame) -> "Cleaning":
        """Fit on all records, including those that fail validation."""
        group_keys = [
            *MILEAGE_GROUP_COLUMNS,
            "kilometraje",
            is_in_valid_range("precio_clp").alias("priced"),
        ]
        aggregations = F.min("precio_clp").alias("precio_clp"), F.count("*").alias("n")
        counts = checkpoint(
            parse_records(joined).groupBy(*group_keys).agg(*aggregations)
        )
        mileage_imputers = fit_fills(counts, build_mileage_imputers(), weight="n")
        return cls(mileage_imputers, apply_imputers(counts, mileage_imputers))

    def audit(self) -> DataFrame:
        """Count the records removed by each cleaning rule."""
        return audit_filters(self.tally, build_cleaning_rules(), weight="n")

    def brand_counts(self) -> DataFrame:
        """Count the valid records per brand."""
        return value_counts(
            apply_filters(self.tally, build_cleaning_rules()), "marca", weight="n"
        )

    def apply(self, joined: DataFrame, regions: DataFrame) -> DataFrame:
        """Return cleaned ads from the same records that this instance was fitted on."""
        parsed = prevent_inlining(parse_records(joined), [*VALID_RANGES, "marca"])
        ads = clean_parsed_ads(apply_imputers(parsed, self.mileage), regions)
        return collapse_rare_categories(
            ads, "marca", MIN_BRAND_ADS, OTHER_BRAND, self.brand_counts()
        )


def read_joined_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and join the listing and detail histories in ``data_dir``."""
    listings = read_spread(spark, data_dir, "listing_raw")
    return join_histories(listings, read_table(spark, data_dir, "detail_raw"))


def parse_listing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's parsed price, year, age, mileage, date, transmission and region."""
    parsed = parse_listing_columns(
        nullify_missing_markers(read_spread(spark, data_dir, "listing_raw"))
    )
    return map_region_names(
        parsed, read_table(spark, data_dir, "crawl_regions")
    ).select(
        *("line_no", "id", "precio_clp", "anio", "edad_auto", "kilometraje"),
        *("fecha_scraping", "transmision", "region"),
    )


def parse_detail_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail record with its date parsed, names normalized and text defaults filled."""
    parsed = parse_detail_columns(
        nullify_missing_markers(read_spread(spark, data_dir, "detail_raw"))
    )
    return parsed.select(
        "line_no",
        "id",
        "fecha_publicacion",
        "marca",
        "modelo",
        "comuna",
        "empresa",
        "descripcion",
    )


def raw_numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize parsed price, mileage and year before filtering, to help choose valid ranges."""
    parsed = parse_listing_columns(
        nullify_missing_markers(read_spread(spark, data_dir, "listing_raw"))
    )
    measures = materialize_parquet(parsed.select(*VALID_RANGES))
    return describe(stack_measures(measures, measures.columns), VALUE, [MEASURE])


def impute_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each joined record's mileage after imputation, along with the value's source."""
    parsed = _read_mileages(spark, data_dir)
    counts = checkpoint(parsed.groupBy(*MILEAGE_GROUP_COLUMNS, "kilometraje").count())
    return _impute_mileage_with_source(
        parsed, *fit_fills(counts, build_mileage_imputers(), weight="count")
    )


def approx_mileage_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`impute_mileage`, but with approximate medians to avoid shuffling the values."""
    parsed = materialize_parquet(_read_mileages(spark, data_dir))
    return _impute_mileage_with_source(
        parsed, *fit_fills(parsed, build_mileage_imputers(sketched_median))
    )


def cleaning_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each cleaning rule removes from those that passed the preceding rules."""
    return Cleaning.fit(read_joined_histories(spark, data_dir)).audit()


def rare_brand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records per brand and flag the rare brands collapsed into ``OTHER_BRAND``."""
    is_rare = F.col("n") < MIN_BRAND_ADS
    return (
        Cleaning.fit(read_joined_histories(spark, data_dir))
        .brand_counts()
        .withColumn("rare", is_rare)
        .withColumn(
            "marca_final", F.when(is_rare, OTHER_BRAND).otherwise(F.col("marca"))
        )
    )


def _read_mileages(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_records(read_joined_histories(spark, data_dir))
    return parsed.select(
        *schemas.SOURCE_LINES.names, "id", *MILEAGE_GROUP_COLUMNS, "kilometraje"
    )


def _impute_mileage_with_source(
    records: DataFrame, group_fill: FittedFill, global_fill: FittedFill
) -> DataFrame:
    group_imputed = group_fill.apply(
        records.withColumn("had_own", F.isnotnull("kilometraje"))
    )
    source = F.when(F.isnull("kilometraje"), "overall").when(F.col("had_own"), "own")
    with_source = group_imputed.withColumn("filled_from", source.otherwise("group"))
    return global_fill.apply(with_source).drop("had_own", *MILEAGE_GROUP_COLUMNS)
