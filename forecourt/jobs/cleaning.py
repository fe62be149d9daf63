"""Jobs that join raw data into the interim zone and clean it into the processed zone."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.raw_zone import DEDUPLICATED_MARKER
from forecourt.operators.profiling import null_counts
from forecourt.plans.cleaning import Cleaning, join_histories
from forecourt.reporting import log_metrics
from forecourt.session import run_concurrently
from forecourt.sources.lake import Lake


def write_interim(lake: Lake) -> None:
    """Overwrite the interim table with the join of the current listing and detail histories."""
    is_deduplicated = (
        lake.listings.last_label() == lake.details.last_label() == DEDUPLICATED_MARKER
    )
    joined_df = join_histories(
        lake.read_spread("listing_raw"), lake.read("detail_raw"), is_deduplicated
    )
    label = DEDUPLICATED_MARKER if is_deduplicated else None
    write_metrics, n_listings, n_details = run_concurrently(
        lake.spark,
        lambda: lake.interim.replace(joined_df, label, **null_counts(joined_df)),
        lake.listings.stored_rows,
        lake.details.stored_rows,
    )
    log_metrics(
        "joined",
        listings=n_listings,
        details=n_details,
        rows=write_metrics.pop("rows"),
        nulls=write_metrics,
    )


def write_clean(lake: Lake) -> None:
    """Rebuild the clean table from the interim table, creating the interim table if missing."""
    if not lake.interim.is_written():
        write_interim(lake)
    joined_df = lake.interim.read()
    label = lake.interim.last_label()
    cleaning = Cleaning.fit(joined_df)
    write_metrics, audit_rows = run_concurrently(
        lake.spark,
        lambda: lake.clean.replace(
            cleaning.apply(joined_df, lake.read("crawl_regions")), label
        ),
        cleaning.audit().collect,
    )
    removed_by_rule = {row.rule_name: row.rows_removed for row in audit_rows}
    log_metrics(
        "cleaned",
        initial_rows=audit_rows[0].rows_in,
        removed=removed_by_rule,
        rows=write_metrics["rows"],
    )


def join_listing_detail(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Left join listing records to their detail records and write the interim table."""
    lake = Lake.open(spark, data_dir, lake_dir)
    write_interim(lake)
    return lake.interim.read()


def clean_listings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write valid interim records with typed columns, imputed mileage and rare brands grouped."""
    lake = Lake.open(spark, data_dir, lake_dir)
    write_clean(lake)
    return lake.clean.read()
