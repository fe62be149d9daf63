"""Jobs that build, repair and export the raw listing and detail history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.parsing import null_if_missing
from forecourt.operators.keyed import keep_first, upsert
from forecourt.operators.ordered import add_row_numbers
from forecourt.plans.details import (
    EXPIRED_ERROR,
    parse_selected_fetches,
    get_earliest_fetches,
)
from forecourt.plans.histories import count_records_per_ad
from forecourt.plans.tiles import HTTP_OK, OBSERVATION_ORDER, first_sightings
from forecourt.reporting import log_metrics
from forecourt.scratch import checkpoint_with_metrics
from forecourt.sources import schemas
from forecourt.sources.lake import Lake
from forecourt.sources.tables import Table

# Commit label indicating that the table holds exactly one record per ad.
DEDUPLICATED_MARKER = "one record per ad"

# Sized so that each batch of the detail pass gives every core a few tasks' worth of pages.
BATCH_ADS_PER_CORE = 25_000


def get_max_line_number(history: Table) -> int:
    """Return the highest line number, or 0 if there is none. New records are numbered after it."""
    return history.read().agg(F.max("line_no")).first()[0] or 0


def write_all_listings(lake: Lake) -> None:
    """Overwrite the listing history with each ad's first observation, numbered in that order."""
    ads = first_sightings(lake.read_spread("search_pages"), schemas.LISTING.names)
    numbered = add_row_numbers(ads, OBSERVATION_ORDER).withColumnRenamed(
        "place", "line_no"
    )
    log_metrics(
        "listing_full_pass",
        ads=lake.listings.replace(numbered, DEDUPLICATED_MARKER)["rows"],
    )


def write_pending_details(lake: Lake, ads_per_instalment: int | None = None) -> Table:
    """Append missing detail records for listed ads and return the history with ``origin``."""
    history = lake.details.with_columns(origin=schemas.TEXT)
    pages = lake.read_spread("ad_pages")
    is_pending = F.col("detailed") == 0
    listed_ads, counts = checkpoint_with_metrics(
        count_records_per_ad(lake.read("listing_raw"), history.read())
        .filter(F.col("listed") > 0)
        .join(get_earliest_fetches(pages), "id", "left"),
        done=F.count_if(~is_pending),
        pending=F.count_if(is_pending),
        landed=F.count_if(is_pending & F.isnotnull("fetch_id")),
    )
    log_metrics("detail_pass_started", **counts)

    # Batch by fetch id range so that the page scan can be pruned.
    fetches = add_row_numbers(
        listed_ads.filter(is_pending).select("fetch_id").dropna(), ["fetch_id"]
    )
    fetches = fetches.withColumn(
        "line_no", F.col("place") + get_max_line_number(history)
    )
    cores = lake.spark.sparkContext.defaultParallelism
    batch_size = ads_per_instalment or BATCH_ADS_PER_CORE * cores
    for offset in range(0, counts["landed"], batch_size):
        batch = fetches.filter(F.col("place").between(offset + 1, offset + batch_size))
        details = parse_selected_fetches(pages, batch).withColumn(
            "origin", F.lit("fetched")
        )
        log_metrics("detail_pass_saved", ads=history.append(details)["rows"])
    write_metrics = history.replace(history.read().fillna({"origin": "checkpoint"}))
    log_metrics(
        "detail_pass_finished",
        records=write_metrics["rows"],
        pending=counts["pending"] - counts["landed"],
    )
    return history


def listing_full_pass(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the listing history from each ad's first observation in all landed search pages."""
    lake = Lake.open(spark, data_dir, lake_dir)
    write_all_listings(lake)
    return lake.listings.read().drop("line_no")


def detail_pass_resume(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    ads_per_instalment: int | None = None,
) -> DataFrame:
    """Append the earliest fetch of each listed ad that has no detail record, successful or failed.

    Records are committed in batches, so an interrupted pass resumes after the last committed batch.
    ``origin`` is ``fetched`` for new records and ``checkpoint`` for pre-existing ones. The returned
    ``line_no`` is the original line number for checkpoint records and 0 for fetched records.
    """
    history = write_pending_details(
        Lake.open(spark, data_dir, lake_dir), ads_per_instalment
    )
    line_no = (
        F.when(F.col("origin") == "checkpoint", F.col("line_no"))
        .otherwise(0)
        .alias("line_no")
    )
    return history.read().select("id", line_no, "origin", *schemas.DETAIL_FIELDS.names)


def detail_retry_errors(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Keep each ad's first detail record, replacing failures with the earliest successful fetch."""
    lake = Lake.open(spark, data_dir, lake_dir)
    history = lake.details.with_columns(retried=schemas.BOOLEAN)
    records = history.read().fillna({"retried": False})
    ok_pages = lake.read_spread("ad_pages").filter(F.col("http_status") == HTTP_OK)

    outcomes = keep_first(records.select("id", "line_no", "error"), ["id"], ["line_no"])
    failed = outcomes.filter(null_if_missing(F.col("error")) != EXPIRED_ERROR)
    updates = parse_selected_fetches(
        ok_pages, get_earliest_fetches(ok_pages).join(failed, "id")
    )
    updates = updates.withColumn("retried", F.lit(True))
    merged = upsert(keep_first(records, ["id"], ["line_no"]), updates, ["id"])
    log_metrics(
        "detail_retry",
        **history.replace(merged, DEDUPLICATED_MARKER, retried=F.count_if("retried")),
    )
    return history.read().drop("line_no")


def raw_zone_csv_roundtrip(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export the detail history to CSV and return the data read back from those files."""
    return export_csv(spark, data_dir, lake_dir, table="detail_raw")


def export_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None, *, table: str
) -> DataFrame:
    """Overwrite a table's CSV export, used by spreadsheets and dashboards, and read it back."""
    lake = Lake.open(spark, data_dir, lake_dir)
    csv_table = lake.csv_table(f"raw/csv/{table}", schemas.INPUT_SCHEMAS[table])
    log_metrics("csv_export", table=table, **csv_table.replace(lake.read(table)))
    return csv_table.read()
