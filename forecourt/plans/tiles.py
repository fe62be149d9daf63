"""Parse landed search endpoint responses into one record per ad tile."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.markup import (
    Select,
    limit_arrow_batch_size,
    select_in_json,
    text_at,
)
from forecourt.functions.text import has_word, title_case, url_tail
from forecourt.operators.keyed import keep_first
from forecourt.sources.lake import read_spread

BASE_URL = "https://avisos.example"
HTTP_OK = 200

# HTML selectors for the site's ad tiles.
TILE = Select(
    "div",
    "d3-ad-tile",
    attributes=("class",),
    inside={
        "link": Select("a", "d3-ad-tile__description", attributes=("href",)),
        "photo": Select("img", "d3-ad-tile__photo", attributes=("alt",)),
        "heading": Select("h2", "d3-ad-tile__title", text=True),
        "seller": Select(
            "div", "d3-ad-tile__seller", inside={"spans": Select("span", text=True)}
        ),
        "price": Select(css_class="d3-ad-tile__price", text=True),
        "facts": Select("li", "d3-ad-tile__details-item", text=True),
    },
)
FEATURED_CLASS = "d3-ad-tile--feat-plat"
VEHICLE_ATTRIBUTES = ("anio", "combustible", "transmision", "kilometraje")

FETCH_ORDER = ["fetched_at", "fetch_id"]
OBSERVATION_ORDER = [*FETCH_ORDER, "tile_no"]


def parse_search_pages(pages: DataFrame) -> DataFrame:
    """Parse each ``body`` and replace it with ``readable``, ``n_tiles`` and the ``accepted`` tiles.

    A tile is accepted if its link ends in an ad id.
    """
    body = F.when(F.col("http_status") == HTTP_OK, F.col("body"))
    response = select_in_json(body, "listing", tiles=TILE)
    parsed = limit_arrow_batch_size(pages).withColumn("answer", response)

    def add_tile_number(tile: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("no"), tile.alias("tile"))

    def has_ad_id(entry: Column) -> Column:
        return url_tail(_get_href(entry.tile)).rlike(r"\A[0-9]{1,18}\z")

    summary = {
        "readable": F.col("answer.readable"),
        "n_tiles": F.size("answer.page.tiles"),
        "accepted": F.filter(
            F.transform("answer.page.tiles", add_tile_number), has_ad_id
        ),
    }
    return parsed.withColumns(summary).drop("body", "answer")


def explode_tiles(parsed_pages: DataFrame, keep_empty_pages: bool = False) -> DataFrame:
    """Return one row per accepted tile, with its page's columns and its raw field values.

    ``tile_no`` is the 1-based index among all tiles on the page; ``slot`` is the 0-based index
    among the accepted ones.
    """
    explode = F.posexplode_outer if keep_empty_pages else F.posexplode
    tile = F.col("entry.tile")
    href = _get_href(tile)
    alt = F.nullif(F.get(tile.photo, 0).alt, F.lit(""))
    heading = text_at(tile.heading)
    slug = title_case(
        F.translate(F.try_element_at(F.split(href, "/"), F.lit(-2)), "-", " ")
    )
    fields = {
        "tile_no": F.col("entry.no"),
        "id": url_tail(href).try_cast("bigint"),
        "url": F.concat(F.lit(BASE_URL), href),
        "titulo": F.coalesce(alt, heading, slug),
        "title_source": F.when(alt.isNotNull(), "alt")
        .when(heading.isNotNull(), "heading")
        .otherwise("slug"),
        "precio_clp": text_at(tile.price),
        **{
            name: text_at(tile.facts, position)
            for position, name in enumerate(VEHICLE_ATTRIBUTES)
        },
        "vendedor": text_at(F.get(tile.seller, 0).spans),
        "destacado": has_word(tile["class"], FEATURED_CLASS),
        "fecha_scraping": F.col("fetched_at").cast("date").cast("string"),
    }
    entries = parsed_pages.select("*", explode("accepted").alias("slot", "entry"))
    return entries.withColumns(fields).drop("accepted", "entry")


def first_sightings(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Return each ad's earliest observation: its id, the ordering columns, then ``columns``."""
    output_columns = dict.fromkeys(["id", *OBSERVATION_ORDER, *columns])
    observations = explode_tiles(parse_search_pages(pages)).select(*output_columns)
    return keep_first(observations, ["id"], OBSERVATION_ORDER)


def extract_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tiles from all landed search pages, skipping invalid bodies and tiles."""
    pages = parse_search_pages(read_spread(spark, data_dir, "search_pages"))
    return explode_tiles(pages.dropDuplicates(["fetch_id"])).select(
        *(
            "fetch_id",
            "tile_no",
            "run_id",
            "region",
            "page_no",
            "fetched_at",
            "id",
            "url",
        ),
        *(
            "titulo",
            "title_source",
            "precio_clp",
            *VEHICLE_ATTRIBUTES,
            "vendedor",
            "destacado",
        ),
    )


def search_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed requests, unparseable bodies and rejected tiles per run and region."""
    pages = parse_search_pages(read_spread(spark, data_dir, "search_pages"))
    ids = F.transform(
        "accepted", lambda entry: url_tail(_get_href(entry.tile)).cast("bigint")
    )
    fetches = pages.withColumn("accepted", ids).dropDuplicates(["fetch_id"])
    exploded = fetches.select("*", F.posexplode_outer("accepted").alias("slot", "id"))

    is_first_row = F.coalesce("slot", F.lit(0)) == 0
    status = F.col("http_status")
    outcomes = {
        "n_fetches": F.lit(True),
        "n_no_answer": status.isNull(),
        "n_http_error": status != HTTP_OK,
        "n_bad_body": (status == HTTP_OK) & ~F.col("readable"),
        "n_ok": F.col("readable"),
    }
    n_tiles = F.sum(F.when(is_first_row, F.col("n_tiles")))
    return exploded.groupBy("run_id", "region").agg(
        *(
            F.count_if(is_first_row & condition).alias(name)
            for name, condition in outcomes.items()
        ),
        n_tiles.alias("n_tiles"),
        (n_tiles - F.count("id")).alias("n_rejected"),
        F.count_distinct("id").alias("n_ads"),
    )


def _get_href(tile: Column) -> Column:
    return F.get(tile.link, 0).href
