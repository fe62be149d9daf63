"""The input table for the dealer premium model, and its summary reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.sellers import description_signals
from forecourt.functions.vehicle_keys import bare_brand
from forecourt.operators.columns import (
    MEASURE,
    VALUE,
    add_suffix,
    coalesce_from_suffixed,
    select_existing_columns,
    stack_measures,
)
from forecourt.operators.distributions import box_statistics, density_curve
from forecourt.operators.fuzzy_join import FuzzyIndex
from forecourt.operators.lookup import LookupTable
from forecourt.plans.market import VEHICLE_KEYS
from forecourt.plans.matching import (
    MATCH_COLUMNS,
    Matching,
    build_catalog_index,
    has_match,
    with_best_match,
    with_match_keys,
    with_vehicle_columns,
)
from forecourt.plans.specifications import (
    SPEC_COLUMNS,
    impute_vehicle_specs,
    matched_specs,
    build_spec_lookup,
)
from forecourt.scratch import checkpoint
from forecourt.session import run_concurrently
from forecourt.sources import schemas

DENSITY_POINTS = 200
MIN_DENSITY = 1e-12
NULL_COUNT_NAMES = {
    "tipo_carroceria": "null_carroceria",
    "cilindrada_cc": "null_cilindrada",
    "potencia_hp": "null_potencia",
    "traccion": "null_traccion",
    "puertas": "null_puertas",
}


def build_model_table(matching: Matching) -> DataFrame:
    """Build one row per study ad with its outcome, treatment, match, specifications and signals."""
    vehicles = impute_vehicle_specs(
        matched_specs(matching, [*SPEC_COLUMNS, "n_versiones"])
    )
    # Extract the signals first to avoid carrying the description text through the join.
    ads = select_existing_columns(
        matching.ads.withColumns(description_signals()), schemas.MODEL_TABLE.names
    )
    enriched = with_vehicle_columns(
        ads, vehicles, [*SPEC_COLUMNS, "n_versiones", "llave_aviso", *MATCH_COLUMNS]
    )
    flagged = enriched.withColumn("match_confirmado", has_match().cast("int"))
    return flagged.select(*schemas.MODEL_TABLE.names)


class FallbackMatcher:
    """Retry unmatched ads using model aliases and brand names stripped of corporate terms."""

    index: FuzzyIndex
    specs: LookupTable

    def __init__(self, catalog: DataFrame, rules: DataFrame):
        self.rules = rules
        self.index, self.specs = run_concurrently(
            catalog.sparkSession,
            lambda: build_catalog_index(catalog, bare_brand),
            lambda: build_spec_lookup(
                catalog, SPEC_COLUMNS, bare_brand, suffix="_catalog"
            ),
        )

    def search(self, df: DataFrame) -> LookupTable:
        """Return a lookup table of fallback matches for the unmatched vehicles in ``df``."""
        unmatched = df.filter(~has_match()).select(*VEHICLE_KEYS).distinct()
        vehicles = checkpoint(with_match_keys(unmatched, self.rules))
        matches = with_best_match(vehicles, "retry_key", self.index).filter(has_match())
        return LookupTable(
            add_suffix(
                matches.select(*VEHICLE_KEYS, *MATCH_COLUMNS),
                "_retry",
                keep=VEHICLE_KEYS,
            ),
            VEHICLE_KEYS,
        )

    def apply(self, model_table: DataFrame, fallback_matches: LookupTable) -> DataFrame:
        """Apply fallback matches to a model table, preserving non-null specifications."""
        rematched = coalesce_from_suffixed(
            fallback_matches.attach(model_table), "_retry"
        )
        filled = coalesce_from_suffixed(self.specs.attach(rematched), "_catalog")
        return filled.withColumn("match_confirmado", has_match().cast("int"))


def build_base_and_rematched_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the model table before and after fallback matching, without writing either."""
    matching = Matching.read(spark, data_dir)
    vehicles, fallback_matcher = run_concurrently(
        spark,
        lambda: matching.first_attempt,
        lambda: FallbackMatcher(matching.catalog, matching.rules),
    )
    base_table, fallback_matches = run_concurrently(
        spark,
        lambda: build_model_table(matching),
        lambda: fallback_matcher.search(vehicles),
    )
    return base_table, fallback_matcher.apply(base_table, fallback_matches)


def summary_aggregates() -> dict[str, Column]:
    """Return aggregates for match rate, dealer share, mean log price, year range and null counts."""
    return {
        "pct_matched": 100 * F.avg("match_confirmado"),
        "pct_dealers": 100 * F.avg("es_automotora"),
        "mean_log_precio": F.avg("log_precio"),
        "anio_min": F.min("anio"),
        "anio_max": F.max("anio"),
        **{name: F.count_if(F.isnull(spec)) for spec, name in NULL_COUNT_NAMES.items()},
    }


def summarize(model_table: DataFrame) -> DataFrame:
    """Return one row with a model table's row and column counts and :func:`summary_aggregates`."""
    return model_table.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(model_table.columns)).alias("n_columns"),
        *(expr.alias(name) for name, expr in summary_aggregates().items()),
    )


def model_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the model table before and after fallback matching."""
    base_summary, rematched_summary = (
        summarize(model_table).select(F.lit(stage).alias("stage"), "*")
        for stage, model_table in zip(
            ("built", "rescued"), build_base_and_rematched_tables(spark, data_dir)
        )
    )
    return base_summary.union(rematched_summary)


def spec_outlier_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of engine size and power to expose catalog data entry errors."""
    _, model_table = build_base_and_rematched_tables(spark, data_dir)
    return box_statistics(
        stack_measures(model_table, ["cilindrada_cc", "potencia_hp"]), VALUE, [MEASURE]
    )


def power_density_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed density curves of engine power for dealers and private sellers."""
    _, model_table = build_base_and_rematched_tables(spark, data_dir)
    curves = density_curve(
        model_table, "potencia_hp", ["es_automotora"], DENSITY_POINTS
    )
    density = F.col("density")
    return curves.withColumn(
        "density", F.when(density < MIN_DENSITY, 0.0).otherwise(density)
    )
