"""Fuzzy matching of ads to the catalog on their brand, model and year keys.

Ads with the same brand, model and year (a *vehicle*) get the same match, so all matching runs
on the distinct vehicles, each weighted by its ``n_ads``, and is joined back to the ads once.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_text
from forecourt.functions.vehicle_keys import (
    alias_model,
    bare_brand,
    glue_numbers,
    normalize_model,
    vehicle_key,
)
from forecourt.operators.columns import add_suffix, overwrite_from_suffixed
from forecourt.operators.frequencies import value_counts
from forecourt.operators.fuzzy_join import FuzzyIndex
from forecourt.operators.lookup import LookupTable, join_by_key_frequency
from forecourt.plans.catalog import BrandNormalizer, with_catalog_key
from forecourt.plans.market import VEHICLE_KEYS
from forecourt.plans.positivity import select_study_population
from forecourt.scratch import checkpoint_with_metrics
from forecourt.session import run_concurrently
from forecourt.sources.lake import Lake

STRICT_CUTOFF, LENIENT_CUTOFF = 85, 82
QUICK_MATCH_CONFIDENCE_THRESHOLD = 94
MATCH_COLUMNS = ["llave_catalogo", "score_match"]


def with_match_keys(vehicles: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``marca_norm``, ``modelo_norm``, ``llave_aviso`` and the alias-based ``retry_key``."""
    rule = F.struct("rule_no", "kind", "patron", "destino")
    # The rules are maintained manually, so the list collected for each brand is small.
    rules_by_brand = rules.groupBy("marca_norm").agg(
        F.sort_array(F.collect_list(rule)).alias("rules")
    )
    input_model = F.col("typed_model")
    brand_rules = F.col("rules")
    year = F.col("anio")
    return (
        vehicles.withColumn("marca_norm", normalize_text("marca"))
        .withColumn("typed_model", glue_numbers(normalize_text("modelo")))
        .join(rules_by_brand, "marca_norm", "left")
        .withColumn("modelo_norm", normalize_model(input_model, brand_rules))
        .withColumn("llave_aviso", vehicle_key("marca_norm", "modelo_norm", year))
        .withColumn(
            "retry_key",
            vehicle_key("marca_norm", alias_model(input_model, brand_rules), year),
        )
        .drop("typed_model", "rules")
    )


def build_catalog_index(
    catalog: DataFrame, brand_normalizer: BrandNormalizer = normalize_text
) -> FuzzyIndex:
    """Build a fuzzy index of the catalog keys that supports optional blocking by model year."""
    keys = with_catalog_key(catalog.select(*VEHICLE_KEYS).distinct(), brand_normalizer)
    return FuzzyIndex(keys, "llave_catalogo", LENIENT_CUTOFF, blocks=["anio"])


def with_best_match(
    vehicles: DataFrame, key_col: str, index: FuzzyIndex, **search_options
) -> DataFrame:
    """Add ``llave_catalogo`` and ``score_match``; both are null for unmatched rows."""
    matches = index.best_match(vehicles, key_col, **search_options).withColumnRenamed(
        "score", "score_match"
    )
    return LookupTable(matches, [key_col, *search_options.get("within", ())]).attach(
        vehicles
    )


def with_vehicle_columns(
    ads: DataFrame, vehicles: DataFrame, columns: list[str]
) -> DataFrame:
    """Join the given vehicle columns onto each ad."""
    return join_by_key_frequency(
        ads, vehicles.select(*VEHICLE_KEYS, "n_ads", *columns), VEHICLE_KEYS, "n_ads"
    )


@dataclass
class Matching:
    """Catalog matching for the study population. Each stage is computed once, on first access."""

    ads: DataFrame
    catalog: DataFrame
    rules: DataFrame

    @classmethod
    def of(cls, ads: DataFrame, lake: Lake) -> "Matching":
        """Create an instance for ``ads`` using the lake's catalog and normalization rules."""
        return cls(
            select_study_population(ads),
            lake.read("spec_catalog"),
            lake.read("model_rules"),
        )

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Matching":
        """Create an instance from the warehouse ads and catalog in ``data_dir``."""
        lake = Lake.for_reports(spark, data_dir)
        return cls.of(lake.read("warehouse_ads"), lake)

    @property
    def vehicles(self) -> DataFrame:
        """The distinct vehicles with their ``n_ads`` and match keys."""
        return self._counted_vehicles[0]

    @property
    def n_ads(self) -> int:
        """The number of ads, counted before any join with the catalog."""
        return self._counted_vehicles[1]["ads"] or 0

    @cached_property
    def _counted_vehicles(self) -> tuple[DataFrame, dict]:
        counts = self.ads.groupBy(*VEHICLE_KEYS).agg(F.count("*").alias("n_ads"))
        num_partitions = self.ads.sparkSession.sparkContext.defaultParallelism
        keyed_vehicles = with_match_keys(counts.repartition(num_partitions), self.rules)
        return checkpoint_with_metrics(keyed_vehicles, ads=F.sum("n_ads"))

    @cached_property
    def index(self) -> FuzzyIndex:
        return build_catalog_index(self.catalog)

    @cached_property
    def bare_index(self) -> FuzzyIndex:
        return build_catalog_index(self.catalog, bare_brand)

    @cached_property
    def first_attempt(self) -> DataFrame:
        """The vehicles with their initial match and its ``match_pass``.

        A strict pass followed by a lenient pass selects the same candidate as the lenient pass
        alone, so a single search is run and ``match_pass`` is derived from the score.
        """
        vehicles, index = run_concurrently(
            self.ads.sparkSession, lambda: self.vehicles, lambda: self.index
        )
        score = F.col("score_match")
        match_pass = F.when(score >= STRICT_CUTOFF, 1).when(score.isNotNull(), 2)
        return with_best_match(vehicles, "llave_aviso", index).withColumn(
            "match_pass", match_pass
        )

    @cached_property
    def after_rescue(self) -> DataFrame:
        """All vehicles with their ``outcome`` after fallback matching of the unmatched ones."""
        initial_matches, bare_index = run_concurrently(
            self.ads.sparkSession, lambda: self.first_attempt, lambda: self.bare_index
        )
        is_unmatched = F.isnull("match_pass")
        fallback_matches = bare_index.best_match(
            initial_matches.filter(is_unmatched), "retry_key"
        )
        fallback_matches = add_suffix(
            fallback_matches.withColumnRenamed("score", "score_match"),
            "_retry",
            ["retry_key"],
        )
        joined = LookupTable(fallback_matches, ["retry_key"]).attach(initial_matches)
        outcome = (
            F.when(~is_unmatched, "first")
            .when(has_match(), "rescued")
            .otherwise("unmatched")
        )
        return overwrite_from_suffixed(
            joined, "_retry", where=is_unmatched
        ).withColumns(
            {"outcome": outcome, "retry_key": F.when(is_unmatched, F.col("retry_key"))}
        )

    def per_ad(
        self, vehicles: DataFrame, columns: list[str], keep: list[str] | None = None
    ) -> DataFrame:
        """Return each ad's ``keep`` columns (``id`` by default) and the given vehicle columns."""
        keep = keep or ["id"]
        ads = self.ads.select(*keep, *VEHICLE_KEYS)
        return with_vehicle_columns(ads, vehicles, columns).select(*keep, *columns)


def has_match() -> Column:
    """Return a predicate that is true for rows matched to a catalog key."""
    return F.isnotnull("llave_catalogo")


def ad_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's brand, model and match key, normalized with its brand's rules."""
    matching = Matching.read(spark, data_dir)
    return matching.per_ad(
        matching.vehicles, ["marca_norm", "modelo_norm", "llave_aviso"]
    )


def fuzzy_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's most similar catalog key, its score and the pass that accepted it."""
    matching = Matching.read(spark, data_dir)
    return matching.per_ad(
        matching.first_attempt, ["llave_aviso", *MATCH_COLUMNS, "match_pass"]
    )


def alias_rescue_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's match, falling back to model aliases and bare brand names if unmatched."""
    matching = Matching.read(spark, data_dir)
    return matching.per_ad(
        matching.after_rescue, ["retry_key", *MATCH_COLUMNS, "outcome"]
    )


def same_year_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's best match within its model year and whether this restriction changed it."""
    matching = Matching.read(spark, data_dir)
    unrestricted_matches = matching.first_attempt.select(
        *VEHICLE_KEYS, "n_ads", "llave_aviso", F.col("llave_catalogo").alias("free")
    )
    same_year_matches = with_best_match(
        unrestricted_matches, "llave_aviso", matching.index, within=["anio"]
    )
    has_changed = ~F.col("llave_catalogo").eqNullSafe(F.col("free"))
    return matching.per_ad(
        same_year_matches.withColumn("changed", has_changed),
        ["llave_aviso", *MATCH_COLUMNS, "changed"],
    )


def approx_catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each distinct key with an approximate search that may miss a few low-score matches."""
    matching = Matching.read(spark, data_dir)
    vehicles, index = run_concurrently(
        spark, lambda: matching.vehicles, lambda: matching.index
    )
    key_counts = value_counts(
        vehicles, "llave_aviso", weight="n_ads"
    ).withColumnRenamed("n", "n_ads")
    return with_best_match(
        key_counts, "llave_aviso", index, sure_from=QUICK_MATCH_CONFIDENCE_THRESHOLD
    )
