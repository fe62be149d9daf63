"""Aggregate the official vehicle catalog to one row per join key and report on its data quality."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_text
from forecourt.functions.vehicle_keys import bare_brand, vehicle_key
from forecourt.operators.columns import nullify_nans, find_columns_containing
from forecourt.operators.frequencies import add_value_counts, value_counts
from forecourt.operators.ordered import get_top_k_rows
from forecourt.operators.profiling import profile_exact, profile_candidate_key
from forecourt.sources.lake import read_table

# Column name substrings that identify technical specifications and monetary amounts. Monetary
# columns would cause target leakage in a price model.
TECHNICAL_KEYWORDS = (
    "marca",
    "modelo",
    "version",
    "ano",
    "año",
    "anio",
    "cilindrada",
    "potencia",
    "traccion",
    "puertas",
    "combustible",
    "transmision",
    "carroceria",
    "tipo",
)
MONETARY_KEYWORDS = ("precio", "tasacion", "permiso")
TOP_VERSION_GROUPS = 20

BrandNormalizer = Callable[[str], Column]


def with_catalog_key(
    catalog: DataFrame, spell_brand: BrandNormalizer = normalize_text
) -> DataFrame:
    """Add the join key ``llave_catalogo``, built from the normalized brand, model and year."""
    key = vehicle_key(spell_brand("marca"), normalize_text("modelo"), F.col("anio"))
    return catalog.withColumn("llave_catalogo", key)


def collapse_versions(
    catalog: DataFrame, spell_brand: BrandNormalizer = normalize_text
) -> DataFrame:
    """Aggregate versions to one row of typical specs per key, so joins cannot duplicate ads.

    The built-in median and mode keep one counter per distinct value; cardinality per key is low.
    """

    def get_mode(column: str) -> Column:
        return F.mode(column, deterministic=True)

    versions_by_key = with_catalog_key(nullify_nans(catalog), spell_brand).groupBy(
        "llave_catalogo"
    )
    return versions_by_key.agg(
        get_mode("tipo").alias("tipo_carroceria"),
        F.median("cilindrada_cc").alias("cilindrada_cc"),
        F.median("potencia_hp").alias("potencia_hp"),
        get_mode("traccion").alias("traccion"),
        F.median("puertas").alias("puertas"),
        get_mode("combustible").alias("combustible_catalogo"),
        get_mode("transmision").alias("transmision_catalogo"),
        # A distinct count would keep the median and mode buffers per code and add a second shuffle.
        F.size(F.collect_set("codigo")).cast("long").alias("n_versiones"),
    )


def catalog_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of typical specifications per normalized brand, model and year."""
    return collapse_versions(read_table(spark, data_dir, "spec_catalog"))


def catalog_collapse_bare_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`catalog_collapse`, but strip corporate terms such as "motors" from brands."""
    return collapse_versions(read_table(spark, data_dir, "spec_catalog"), bare_brand)


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile catalog columns by descending null count and flag those that could enrich ads."""
    catalog = nullify_nans(read_table(spark, data_dir, "spec_catalog"))
    order = [-F.col("n_null"), -F.col("n_distinct"), "column_name"]
    column_name = F.col("column_name")
    return get_top_k_rows(profile_exact(catalog), len(catalog.columns), order).select(
        *("column_name", "data_type", "n_null", "pct_null", "n_distinct", "place"),
        column_name.isin(find_columns_containing(catalog, TECHNICAL_KEYWORDS)).alias(
            "technical"
        ),
        (~column_name.isin(find_columns_containing(catalog, MONETARY_KEYWORDS))).alias(
            "usable"
        ),
    )


def catalog_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate catalog rows and check whether the version code is a candidate key."""
    return profile_candidate_key(
        nullify_nans(read_table(spark, data_dir, "spec_catalog")), "codigo"
    )


def catalog_top_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles with the most catalog rows, i.e. the highest fan-out in a direct join."""
    counts = value_counts(
        read_table(spark, data_dir, "spec_catalog"), "anio", ["marca", "modelo"]
    )
    top_vehicles = get_top_k_rows(
        counts, TOP_VERSION_GROUPS, [-F.col("n"), "marca", "modelo", "anio"]
    )
    return top_vehicles.select(
        "place", "marca", "modelo", "anio", F.col("n").alias("n_rows")
    )


def catalog_brand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalog rows per advertised brand, with and without stripping corporate terms."""

    def count_by_brand(table_name: str, spell_brand: BrandNormalizer) -> DataFrame:
        counts = read_table(spark, data_dir, table_name).groupBy("marca").count()
        return counts.withColumn("marca_norm", spell_brand("marca"))

    coverage = value_counts(
        count_by_brand("warehouse_ads", normalize_text), "marca_norm", weight="count"
    )
    coverage = coverage.withColumnRenamed("n", "n_ads")
    for name, normalizer in {
        "n_catalog_rows": normalize_text,
        "n_bare_rows": bare_brand,
    }.items():
        catalog_counts = count_by_brand("spec_catalog", normalizer)
        coverage = add_value_counts(
            coverage, catalog_counts, "marca_norm", name, weight="count"
        )
    return coverage
