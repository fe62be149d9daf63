"""Parse fetched ad pages into detail records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.markup import (
    Select,
    limit_arrow_batch_size,
    select_elements,
    text_at,
)
from forecourt.functions.sellers import PRIVATE, PROFESSIONAL
from forecourt.functions.text import preview, split_nonblank, trim
from forecourt.operators.columns import select_existing_columns
from forecourt.operators.keyed import keep_first
from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import get_top_k_rows
from forecourt.operators.profiling import null_counts
from forecourt.operators.sampling import sample_rows
from forecourt.plans.tiles import FETCH_ORDER, HTTP_OK
from forecourt.reporting import log_metrics
from forecourt.scratch import checkpoint_with_metrics
from forecourt.sources import schemas
from forecourt.sources.lake import read_spread, read_table

# HTML selectors for the site's ad pages.
HEADER = Select(css_class="d3-property-info__header-data", text=True)
DESCRIPTION = Select(css_class="d3-property-about__text", text=True)
EXPIRY_NOTICE = Select(css_class="exp", attributes=("class",))
ATTRIBUTE = Select(
    css_class="d3-property-insight__attribute",
    inside={
        "labels": Select(css_class="d3-property-insight__attribute-title", text=True),
        "values": Select(css_class="d3-property-insight__attribute-value", text=True),
    },
)
SELLER_BLOCK = Select(
    css_class="d3-property-contact__address-details",
    text=True,
    inside={
        "names": Select(css_class="contact_name", text=True),
        "lines": Select(css_class="contact_address", text=True),
        "seals": Select("img", attributes=("title",)),
    },
)
SEAL_TITLES = ("Profesional", "Particular")

UNKNOWN_SELLER = "sin_info"
EXPIRED_SELLER = "expirado"
EXPIRED_ERROR = "anuncio_expirado"
SPOT_CHECK_SIZE = 30


def parse_detail_pages(pages: DataFrame, honour_expiry: bool = True) -> DataFrame:
    """Parse each page into a detail record with fetch metadata, setting ``error`` if failed or expired.

    If ``honour_expiry`` is false, pages with an expiry notice are parsed like any other.
    """
    status, page = F.col("http_status"), F.col("page")
    elements = select_elements(
        F.when(status == HTTP_OK, F.col("html")),
        notices=EXPIRY_NOTICE,
        headers=HEADER,
        attributes=ATTRIBUTE,
        sellers=SELLER_BLOCK,
        descriptions=DESCRIPTION,
    )
    is_expired = F.lit(honour_expiry) & (F.size(page.notices) > 0)
    parsed = (
        limit_arrow_batch_size(pages)
        .withColumn("page", elements)
        .withColumns(
            {
                "header": F.split(text_at(page.headers, separator="|"), r"\|"),
                "pairs": _get_label_value_pairs(page.attributes),
            }
        )
    )
    content = {
        "fecha_publicacion": trim(F.get("header", 1)),
        "comuna": trim(F.get("header", 0)),
        "marca": _get_last_matching_value("pairs", mentioning="marca"),
        "modelo": _get_last_matching_value(
            "pairs", mentioning="modelo", but_not="marca"
        ),
        **parse_seller_fields(F.get(page.sellers, 0)),
        "descripcion": text_at(page.descriptions),
    }
    fields = {
        name: F.when((status == HTTP_OK) & ~is_expired, value)
        for name, value in content.items()
    }
    fields["tipo_vendedor"] = fields["tipo_vendedor"].when(is_expired, EXPIRED_SELLER)
    fields["error"] = (
        F.when(status.isNull(), F.col("failure"))
        .when(status != HTTP_OK, format_http_error(status))
        .when(is_expired, EXPIRED_ERROR)
    )
    return select_existing_columns(
        parsed.withColumns(fields), [*FETCH_ORDER, *schemas.DETAIL_HISTORY.names]
    )


def format_http_error(status: Column) -> Column:
    """Format a status code as an error message, such as ``HTTP 503``."""
    return F.concat(F.lit("HTTP "), status.cast("string"))


def parse_seller_fields(block: Column) -> dict[str, Column]:
    """Extract the company, address and seller type from a nullable seller block.

    Dealers show their company on a line above the address, so the seller type is inferred from
    the line count unless a seller badge states it.
    """
    is_company = F.size(block.lines) >= 2
    single_line_address = trim(F.regexp_replace(text_at(block.lines), r"\A[- ]+", ""))
    badge_title = F.get(
        F.filter(block.seals.title, lambda title: title.isin(*SEAL_TITLES)), 0
    )
    inferred_type = (
        F.when(block.isNull(), UNKNOWN_SELLER)
        .when(is_company, PROFESSIONAL)
        .otherwise(PRIVATE)
    )
    return {
        "empresa": F.when(is_company, text_at(block.lines)).otherwise(
            text_at(block.names)
        ),
        "direccion": F.when(is_company, text_at(block.lines, 1)).otherwise(
            single_line_address
        ),
        "tipo_vendedor": F.coalesce(F.lower(badge_title), inferred_type),
    }


def get_earliest_fetches(pages: DataFrame) -> DataFrame:
    """Return the earliest fetch for each ad without reading the HTML column."""
    return keep_first(pages.select("id", *FETCH_ORDER), ["id"], FETCH_ORDER)


def parse_selected_fetches(
    pages: DataFrame, fetches: DataFrame, honour_expiry: bool = True
) -> DataFrame:
    """Parse one detail record per selected fetch, keeping its ``line_no`` if present.

    Other pages are not parsed, and files outside the selected fetch id range are skipped.
    """
    fetch_keys = select_existing_columns(fetches, ["fetch_id", "line_no"])
    lookup = LookupTable(
        fetch_keys, ["fetch_id"], low=F.min("fetch_id"), high=F.max("fetch_id")
    )
    pages_in_range = pages.filter(
        F.col("fetch_id").between(lookup.figures["low"], lookup.figures["high"])
    )
    selected_pages = lookup.attach_to_few(pages_in_range, "inner")
    return parse_detail_pages(selected_pages, honour_expiry).dropDuplicates(
        ["fetch_id"]
    )


def parse_successful_pages(pages: DataFrame, **selectors: Select) -> DataFrame:
    """Return one row per successful fetch, with the selected elements in place of its HTML."""
    successful_pages = limit_arrow_batch_size(pages).filter(
        F.col("http_status") == HTTP_OK
    )
    parsed = successful_pages.withColumn(
        "page", select_elements(F.col("html"), **selectors)
    )
    return parsed.select("fetch_id", "id", "page.*").dropDuplicates(["fetch_id"])


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one detail record per fetch. Failed and expired pages become error records."""
    details = parse_detail_pages(read_spread(spark, data_dir, "ad_pages"))
    return details.drop("fetched_at").dropDuplicates(["fetch_id"])


def extract_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract seller fields per successful fetch, with raw text segments to verify the parsing."""
    pages = parse_successful_pages(
        read_spread(spark, data_dir, "ad_pages"), sellers=SELLER_BLOCK
    )
    text = F.coalesce(text_at(F.col("sellers"), separator="|"), F.lit(""))
    fields = {
        **parse_seller_fields(F.get("sellers", 0)),
        "pieces": split_nonblank(text, "|"),
    }
    return pages.withColumns(fields).drop("sellers")


def ad_attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all label-value pairs from successful fetches, to find other extractable fields."""
    pages = parse_successful_pages(
        read_spread(spark, data_dir, "ad_pages"), attributes=ATTRIBUTE
    )
    pairs = pages.select(
        "fetch_id", "id", F.inline(_get_label_value_pairs(F.col("attributes")))
    )
    return pairs.select("fetch_id", "attribute_no", "id", "label_text", "value_text")


def extraction_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract details from a reproducible random sample of listed ads for manual review."""
    pages = read_table(spark, data_dir, "ad_pages")
    listed_ids = read_table(spark, data_dir, "listing_raw").select("id").distinct()
    listed_fetches = get_earliest_fetches(pages).join(listed_ids, "id")
    details = parse_selected_fetches(
        pages, sample_rows(listed_fetches, "id", SPOT_CHECK_SIZE)
    )
    details = details.drop(*FETCH_ORDER).withColumn(
        "descripcion", preview("descripcion")
    )

    seller_types = (PROFESSIONAL, PRIVATE, UNKNOWN_SELLER, EXPIRED_SELLER)
    seller_counts = {
        kind: F.count_if(F.col("tipo_vendedor") == kind) for kind in seller_types
    }
    sample, metrics = checkpoint_with_metrics(
        details, **null_counts(details), **seller_counts
    )
    log_metrics(
        "spot_check",
        nulls={name: metrics[name] for name in details.columns},
        seller_types={kind: metrics[kind] for kind in seller_types},
    )
    return get_top_k_rows(sample, SPOT_CHECK_SIZE, ["id"]).select(
        "place", *details.columns
    )


def _get_label_value_pairs(attributes: Column) -> Column:
    """Return attributes that have both a label and a value, with their original 1-based position."""
    pairs = F.transform(
        attributes,
        lambda attribute, i: F.struct(
            (i + 1).alias("attribute_no"),
            text_at(attribute["labels"]).alias("label_text"),
            text_at(attribute["values"]).alias("value_text"),
        ),
    )
    return F.filter(
        pairs, lambda pair: pair.label_text.isNotNull() & pair.value_text.isNotNull()
    )


def _get_last_matching_value(
    pairs_column: str, mentioning: str, but_not: str | None = None
) -> Column:
    def matches_label(pair: Column) -> Column:
        label = F.lower(pair.label_text)
        return label.contains(mentioning) & (
            ~label.contains(but_not) if but_not else F.lit(True)
        )

    return F.try_element_at(F.filter(pairs_column, matches_label), F.lit(-1)).value_text
