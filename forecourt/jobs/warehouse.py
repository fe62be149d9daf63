"""Jobs that load the clean table into the warehouse and publish derived tables."""

import dataclasses
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.cleaning import write_clean
from forecourt.jobs.raw_zone import DEDUPLICATED_MARKER
from forecourt.operators.checks import require_domain
from forecourt.operators.columns import conform_to_schema, mapped_schema
from forecourt.operators.keyed import upsert
from forecourt.plans.cleaning import to_warehouse_format
from forecourt.plans.market import BOX_PLOT_FROM_YEAR, compute_brand_boxplot_stats
from forecourt.plans.positivity import with_dealer_flag
from forecourt.reporting import log_metrics, safe_ratio
from forecourt.sources import schemas
from forecourt.sources.folders import Folder
from forecourt.sources.lake import Lake, latest_per_ad
from forecourt.sources.tables import write_staging_parquet

# Columns that can change while an ad is online.
VOLATILE_COLUMNS = ("precio_clp", "kilometraje", "destacado")

# Full-reload column types, limited to those any SQL or BI tool supports; other columns are strings.
RELOAD_TYPES = dict.fromkeys(
    [
        "id",
        "precio_clp",
        "kilometraje",
        "anio",
        "edad_auto",
        "destacado",
        *schemas.SOURCE_LINES.names,
    ],
    schemas.BIGINT,
)


class LoadMode(StrEnum):
    """How a load handles ads that already exist in the warehouse."""

    MERGE = "merge"
    UPSERT = "upsert"
    FULL_RELOAD = "full-reload"


def load_warehouse(lake: Lake, load: LoadMode = LoadMode.MERGE) -> None:
    """Idempotently load the clean table into the warehouse, building that table first if missing.

    For existing ads, a merge updates only the volatile columns and an upsert updates all columns.
    Both insert new ads, never delete, and create the warehouse if needed. A full reload rebuilds it.
    """
    if not lake.clean.is_written():
        write_clean(lake)
    clean = lake.clean.read()
    warehouse = lake.warehouse
    batch = to_warehouse_format(
        clean
        if lake.clean.last_label() == DEDUPLICATED_MARKER
        else latest_per_ad(clean)
    )
    if load == LoadMode.FULL_RELOAD:
        reload_table = dataclasses.replace(
            warehouse, schema=mapped_schema(batch.columns, RELOAD_TYPES)
        )
        write_metrics = reload_table.replace(batch)
    else:
        # Use a unique staging directory per run so that files left by a killed run are never read.
        with Folder(lake.spark, warehouse.path).temporary("_staged") as staging_dir:
            write_staging_parquet(
                conform_to_schema(batch, warehouse.schema), f"{staging_dir}/batch"
            )
            staged = lake.spark.read.schema(warehouse.schema).parquet(
                f"{staging_dir}/batch"
            )
            update_columns = VOLATILE_COLUMNS if load == LoadMode.MERGE else None
            write_metrics = warehouse.replace(
                upsert(warehouse.read(), staged, ["id"], update_columns)
            )
    log_metrics("warehouse_loaded", load=load, rows=write_metrics["rows"])


def warehouse_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert new clean ads and update only the price, mileage and featured flag of existing ads."""
    return _load_and_read_ads(Lake.open(spark, data_dir, lake_dir), LoadMode.MERGE)


def warehouse_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Insert new clean ads and update all columns of existing ads."""
    return _load_and_read_ads(Lake.open(spark, data_dir, lake_dir), LoadMode.UPSERT)


def warehouse_full_reload(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the warehouse from the clean table alone, using only integer and string columns."""
    return _load_and_read_ads(
        Lake.open(spark, data_dir, lake_dir), LoadMode.FULL_RELOAD
    )


def dealer_flag_table(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a copy of the warehouse with the validated dealer flag."""
    lake = Lake.open(spark, data_dir, lake_dir)
    flagged = with_dealer_flag(lake.read_spread("warehouse_ads"))
    require_domain(flagged, "es_automotora", (0, 1))
    table = lake.table("processed/flagged_ads", schemas.FLAGGED_AD)
    write_metrics = table.replace(
        flagged, dealers=F.count_if(F.col("es_automotora") == 1)
    )
    counts = {
        0: write_metrics["rows"] - write_metrics["dealers"],
        1: write_metrics["dealers"],
    }
    shares = {flag: safe_ratio(n, write_metrics["rows"]) for flag, n in counts.items()}
    log_metrics("dealer_flag", counts=counts, shares=shares)
    return table.read()


def top_brand_price_boxes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish price box-plot statistics for the five most advertised brands in recent model years."""
    lake = Lake.open(spark, data_dir, lake_dir)
    recent = lake.sql(
        "SELECT marca, precio_clp FROM {warehouse_ads} WHERE anio >= :year",
        year=BOX_PLOT_FROM_YEAR,
    )
    return lake.publish_report(
        "top_brand_price_boxes", compute_brand_boxplot_stats(recent)
    )


def read_stored_ads(lake: Lake) -> DataFrame:
    """Read the warehouse with its stored types, excluding metadata columns."""
    return lake.warehouse.read().select(*schemas.AD.names)


def _load_and_read_ads(lake: Lake, load: LoadMode) -> DataFrame:
    load_warehouse(lake, load)
    return read_stored_ads(lake)
