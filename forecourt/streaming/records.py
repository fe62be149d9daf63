"""Incrementally update the interim view and the warehouse as history records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.clustered import ClusteredTable
from forecourt.operators.columns import nullify_missing_markers
from forecourt.operators.filters import apply_filters
from forecourt.operators.keyed import keep_last
from forecourt.operators.lookup import LookupTable
from forecourt.plans.cleaning import (
    VALID_RANGES,
    to_warehouse_format,
    is_in_valid_range,
    parse_detail_columns,
    parse_listing_columns,
    clean_parsed_ads,
)
from forecourt.reporting import log_metrics
from forecourt.sources import schemas
from forecourt.sources.lake import Lake
from forecourt.streaming.landing import upsert_stream

LISTING_STRUCT = schemas.select_fields(
    schemas.INTERIM, "line_no", "precio_clp", "anio", "region"
)
DETAIL_STRUCT = schemas.select_fields(
    schemas.INTERIM, "detail_line_no", "marca", "modelo", "tipo_vendedor", "error"
)
PAIRED_RECORDS = schemas.schema(
    id=schemas.BIGINT, listing=LISTING_STRUCT, detail=DETAIL_STRUCT
)


def pair_listings_with_details(
    listings: DataFrame, details: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Pair each listed ad's earliest listing record with its earliest detail record.

    A stream-stream outer join would delay an unmatched listing until the watermark passes. Instead,
    each side is upserted on arrival, and a detail is left out of the result until it has a listing.
    """
    table = lake.keyed_table(
        "interim/paired_records", PAIRED_RECORDS, ["id"], _merge_earliest_records
    )
    details = details.withColumnRenamed("line_no", "detail_line_no")
    partial_records = _nest_records(listings, "listing").unionByName(
        _nest_records(details, "detail"), allowMissingColumns=True
    )
    stored = upsert_stream(table, partial_records, every=every)
    return stored.filter(F.isnotnull("listing")).select("id", "listing.*", "detail.*")


def upsert_clean_listings(
    listings: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Clean incoming listing records and upsert them into the warehouse.

    Steps that need the full history are skipped: missing mileage is not imputed and fails
    validation, and rare brands keep their name. Each ad keeps the record with the highest history
    line numbers, regardless of arrival order.
    """
    details = nullify_missing_markers(lake.read("detail_raw")).withColumnRenamed(
        "line_no", "detail_line_no"
    )
    # A detail only needs a brand to pass validation, so keep just the latest such detail per ad.
    details_with_brand = details.filter(F.isnotnull("marca"))
    latest_details = ClusteredTable(
        keep_last(details_with_brand, ["id"], ["detail_line_no"]), "id"
    )
    regions = lake.read("crawl_regions")
    range_filters = {name: is_in_valid_range(name) for name in VALID_RANGES}

    def clean_batch(batch: DataFrame) -> DataFrame:
        valid_listings = apply_filters(
            parse_listing_columns(nullify_missing_markers(batch)), range_filters
        )
        latest_listings = LookupTable(
            keep_last(valid_listings, ["id"], ["line_no"]), ["id"]
        )
        # An inner join is safe: an ad without a detail has no brand and would fail validation.
        joined = latest_details.matching(latest_listings.table).join(
            latest_listings.join_side, "id"
        )
        return to_warehouse_format(
            clean_parsed_ads(parse_detail_columns(joined), regions)
        )

    stored = upsert_stream(lake.warehouse, listings, clean_batch, every).select(
        *schemas.AD.names
    )
    log_metrics("warehouse_loaded", load="stream", rows=stored.count())
    return stored


def _nest_records(records: DataFrame, struct_name: str) -> DataFrame:
    fields = PAIRED_RECORDS[struct_name].dataType.names
    return nullify_missing_markers(records).select(
        "id", F.struct(*fields).alias(struct_name)
    )


def _merge_earliest_records(records: DataFrame) -> DataFrame:
    """Return the earliest listing and detail for each ad.

    Each struct's first field is its line number, so ``min`` selects the earliest record.
    """
    return records.groupBy("id").agg(
        *(F.min(side).alias(side) for side in ("listing", "detail"))
    )
