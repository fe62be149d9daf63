"""Streaming ingestion of crawled pages.

Pages can arrive arbitrarily late and must still be processed, so no watermark is set. Every stored
value is a minimum or a maximum, so results are independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.markup import (
    limit_arrow_batch_size,
    null_if_lacking_class,
    select_elements,
)
from forecourt.operators.clustered import ClusteredTable
from forecourt.operators.keyed import keep_first, keep_last
from forecourt.plans.details import (
    EXPIRY_NOTICE,
    parse_selected_fetches,
    get_earliest_fetches,
    format_http_error,
)
from forecourt.plans.tiles import (
    FETCH_ORDER,
    HTTP_OK,
    OBSERVATION_ORDER,
    parse_search_pages,
    explode_tiles,
)
from forecourt.session import DEFAULT_SPARK_CONF, STATE_STORE_PROVIDER_CONF
from forecourt.sources import schemas
from forecourt.sources.lake import Lake
from forecourt.streaming.landing import upsert_stream

_FETCH_FIELDS = schemas.select_fields(schemas.AD_PAGES, *FETCH_ORDER)
FIRST_OBSERVATIONS = schemas.schema(
    schemas.select_fields(schemas.LISTING, "id"),
    _FETCH_FIELDS,
    schemas.select_fields(schemas.LISTING, "region", "url", "titulo", "precio_clp"),
    tile_no=schemas.INT,
)
FETCHED_DETAILS = schemas.schema(
    schemas.select_fields(schemas.DETAIL, "id"), _FETCH_FIELDS, schemas.DETAIL_FIELDS
)
HOURLY_OUTCOMES = schemas.schema(
    hour_start=schemas.TIMESTAMP, outcome=schemas.TEXT, n_fetches=schemas.BIGINT
)


def track_first_sightings(
    search_pages: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Upsert each ad's earliest observation by fetch time, even if its page arrives late."""
    table = lake.keyed_table(
        "raw/first_sightings",
        FIRST_OBSERVATIONS,
        key=["id"],
        combine=lambda df: keep_first(df, ["id"], OBSERVATION_ORDER),
    )
    observations = explode_tiles(parse_search_pages(search_pages)).select(
        *table.schema.names
    )
    stored = upsert_stream(table, observations, every=every)
    return stored.withColumnRenamed("fetched_at", "first_seen").drop("tile_no")


def track_details(
    ad_pages: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Upsert details from the earliest fetch of each ad missing from the detail history."""
    table = lake.keyed_table(
        "raw/streamed_details",
        FETCHED_DETAILS,
        key=["id"],
        combine=lambda df: keep_first(df, ["id"], FETCH_ORDER),
    )
    existing_ids = ClusteredTable(lake.read("detail_raw").select("id").distinct(), "id")

    def extract_new_details(batch: DataFrame) -> DataFrame:
        pending = get_earliest_fetches(batch).join(
            existing_ids.matching(batch), "id", "left_anti"
        )
        return parse_selected_fetches(batch, pending)

    return upsert_stream(table, ad_pages, extract_new_details, every).drop("fetched_at")


def track_fetch_outcomes(
    ad_pages: DataFrame, lake: Lake, every: str | None = None
) -> DataFrame:
    """Maintain hourly counts of successful, expired and failed fetches, deduplicated by fetch ID.

    The state store holds the running counts and every fetch ID, so a disk-backed provider is set
    regardless of the session's config. Counts only increase, so upserts keep the highest value.
    """
    lake.spark.conf.set(
        STATE_STORE_PROVIDER_CONF, DEFAULT_SPARK_CONF[STATE_STORE_PROVIDER_CONF]
    )
    key = ["hour_start", "outcome"]
    table = lake.keyed_table(
        "reports/fetch_outcomes",
        HOURLY_OUTCOMES,
        key=key,
        combine=lambda df: keep_last(df, key, ["n_fetches"]),
    )
    status = F.col("http_status")
    html = null_if_lacking_class(
        F.when(status == HTTP_OK, F.col("html")), EXPIRY_NOTICE.css_class
    )
    page = select_elements(html, notices=EXPIRY_NOTICE)
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, format_http_error(status))
        .when(F.size("page.notices") > 0, "expired")
        .otherwise("ok")
    )
    # date_trunc would convert through the session time zone and shift hours in a DST gap.
    midnight = F.col("fetched_at").cast("date").cast("timestamp_ntz")
    hour_start = F.timestamp_add("HOUR", F.hour("fetched_at"), midnight)
    counts = (
        limit_arrow_batch_size(ad_pages)
        .withColumn("page", page)
        .select("fetch_id", hour_start.alias("hour_start"), outcome.alias("outcome"))
        .dropDuplicates(["fetch_id"])
        .groupBy(*key)
        .agg(F.count("*").alias("n_fetches"))
    )
    return upsert_stream(table, counts, every=every)
