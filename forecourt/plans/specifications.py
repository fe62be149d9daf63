"""Join catalog specifications to ads and impute missing values.

All values come from the catalog, so their cardinality stays low regardless of the number of ads.
"""

from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_text
from forecourt.functions.vehicle_keys import bare_brand
from forecourt.operators.checks import require_same_row_count
from forecourt.operators.columns import add_suffix
from forecourt.operators.impute import Imputer, apply_imputers, fit_fills
from forecourt.operators.lookup import LookupTable
from forecourt.operators.quantiles import few_values_median as median
from forecourt.operators.quantiles import mode
from forecourt.plans.catalog import BrandNormalizer, collapse_versions
from forecourt.plans.matching import Matching
from forecourt.reporting import log_metrics, safe_ratio
from forecourt.scratch import checkpoint, checkpoint_with_metrics
from forecourt.session import run_concurrently, map_concurrently
from forecourt.sources import schemas

SPEC_COLUMNS = schemas.SPECIFICATIONS.names
CATALOG_COLUMNS = [
    *SPEC_COLUMNS,
    "combustible_catalogo",
    "transmision_catalogo",
    "n_versiones",
]

# Fall back to the most common car on the market when no similar ad provides a value.
DEFAULT_DRIVE = "4x2 (2WD)"
DEFAULT_BODY = "Sedan"
DEFAULT_DOORS = 4.0


def build_spec_imputers(erase_power: bool) -> list[list[Imputer]]:
    """Build imputer chains in application order. No chain reads what an earlier one writes."""
    brand_col = "marca_norm"
    body_col = "tipo_carroceria"
    engine_col = "cilindrada_cc"
    model_keys = (brand_col, "modelo_norm")
    return [
        [
            Imputer(
                "potencia_hp",
                median,
                (brand_col, body_col, engine_col),
                erase_ungrouped=erase_power,
            ),
            Imputer("potencia_hp", median, (brand_col, body_col)),
            Imputer("potencia_hp", median),
        ],
        [Imputer("traccion", mode, model_keys, DEFAULT_DRIVE)],
        [
            Imputer(body_col, mode, (brand_col,), DEFAULT_BODY),
            Imputer("puertas", median, (body_col,), DEFAULT_DOORS),
        ],
        [Imputer(engine_col, median, model_keys), Imputer(engine_col, median)],
    ]


def build_spec_lookup(
    catalog: DataFrame,
    columns: list[str],
    normalize_brand: BrandNormalizer = normalize_text,
    suffix: str = "",
) -> LookupTable:
    """Build a lookup of the collapsed catalog's ``columns``, keyed by ``llave_catalogo``."""
    join_keys = ["llave_catalogo"]
    collapsed = collapse_versions(catalog, normalize_brand).select(*join_keys, *columns)
    return LookupTable(add_suffix(collapsed, suffix, keep=join_keys), join_keys)


def matched_specs(matching: Matching, columns: list[str]) -> DataFrame:
    """Join the given catalog columns to the vehicles. Fail if the join changes the ad count."""
    vehicles, specs = run_concurrently(
        matching.ads.sparkSession,
        lambda: matching.first_attempt,
        lambda: build_spec_lookup(matching.catalog, columns),
    )
    n_ads = matching.n_ads
    pass_counts = {
        f"pass_{n}": F.sum(F.when(F.col("match_pass") == n, F.col("n_ads")))
        for n in (1, 2)
    }
    joined, counts = checkpoint_with_metrics(
        specs.attach(vehicles), **_spec_coverage_aggregates(), **pass_counts
    )
    require_same_row_count("the catalog join", n_ads, counts["all"] or 0)
    log_metrics(
        "catalog_match",
        ads=n_ads,
        **{name: safe_ratio(counts[name], n_ads) for name in pass_counts},
    )
    log_metrics(
        "specs_before_imputation",
        coverage={name: safe_ratio(counts[name], n_ads) for name in SPEC_COLUMNS},
    )
    return joined


def impute_vehicle_specs(vehicles: DataFrame, erase_power: bool = True) -> DataFrame:
    """Impute missing specifications from progressively coarser groups, weighted by ad count.

    With ``erase_power``, existing power values are re-imputed if body type or engine size is null.
    """
    fit = partial(fit_fills, vehicles, weight="n_ads", gaps_only=False)
    fitted = map_concurrently(
        vehicles.sparkSession, fit, build_spec_imputers(erase_power)
    )
    imputed, counts = checkpoint_with_metrics(
        apply_imputers(vehicles, chain(*fitted)), **_spec_coverage_aggregates()
    )
    log_metrics(
        "specs_after_imputation",
        coverage={
            name: safe_ratio(counts[name], counts["all"]) for name in SPEC_COLUMNS
        },
        nulls={
            name: (counts["all"] or 0) - (counts[name] or 0) for name in SPEC_COLUMNS
        },
    )
    return imputed


def join_catalog_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ad with the specifications of its catalog match, without imputation."""
    matching = Matching.read(spark, data_dir)
    vehicles = matched_specs(matching, CATALOG_COLUMNS)
    return matching.per_ad(vehicles, ["llave_catalogo", *CATALOG_COLUMNS])


def impute_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ad's specifications, with missing values imputed from similar ads."""
    matching = Matching.read(spark, data_dir)
    return matching.per_ad(
        impute_vehicle_specs(matched_specs(matching, SPEC_COLUMNS)), SPEC_COLUMNS
    )


def impute_specs_after_rescue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`impute_specs`, but retry unmatched ads first and never overwrite catalog values."""
    matching = Matching.read(spark, data_dir)
    vehicles, specs, bare_brand_specs = run_concurrently(
        spark,
        lambda: matching.after_rescue,
        lambda: build_spec_lookup(matching.catalog, SPEC_COLUMNS),
        lambda: build_spec_lookup(matching.catalog, SPEC_COLUMNS, bare_brand),
    )
    is_rescued = F.col("outcome") == "rescued"
    joined = specs.attach(vehicles.filter(~is_rescued)).union(
        bare_brand_specs.attach(vehicles.filter(is_rescued))
    )
    joined = checkpoint(
        joined.withColumn(
            "n_imputed", sum(F.isnull(name).cast("int") for name in SPEC_COLUMNS)
        )
    )
    return matching.per_ad(
        impute_vehicle_specs(joined, erase_power=False), [*SPEC_COLUMNS, "n_imputed"]
    )


def _spec_coverage_aggregates() -> dict[str, Column]:
    non_null_counts = {
        name: F.sum(F.when(F.isnotnull(name), F.col("n_ads"))) for name in SPEC_COLUMNS
    }
    return {"all": F.sum("n_ads"), **non_null_counts}
