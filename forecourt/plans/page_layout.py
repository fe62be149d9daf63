"""Profiling of ad page markup, used to discover new fields and detect layout changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.markup import (
    TAG_NAME,
    Select,
    limit_arrow_batch_size,
    select_elements,
)
from forecourt.functions.text import contains_any, preview, split_words
from forecourt.plans.tiles import HTTP_OK
from forecourt.sources.lake import read_spread

# CSS class name substrings that suggest an element contains data.
DATA_CLASS_HINTS = (
    "detail",
    "info",
    "data",
    "date",
    "time",
    "price",
    "feature",
    "spec",
    "attr",
    "param",
    "prop",
    "field",
    "region",
    "location",
    "seller",
)
PRICE_CLASS_HINTS = ("price", "precio")

# Keywords that indicate an ad's publication date or status.
STATUS_KEYWORDS = (
    "publicad",
    "hace",
    "expirado",
    "disponible",
    "desactivado",
    "eliminado",
    "pausado",
)
DATE_PATTERN = "[0-9][/-][0-9]{1,2}[/-][0-9]{2}"


def class_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the elements and pages that use each CSS class matching ``DATA_CLASS_HINTS``."""
    pages = _extract_all_elements(spark, data_dir, Select(attributes=("class",)))
    class_lists = F.array_compact(F.col("elements")["class"])
    tokens = F.flatten(
        F.transform(class_lists, lambda names: F.array_distinct(split_words(names)))
    )
    page_tokens = pages.select("fetch_id", tokens.alias("tokens")).dropDuplicates(
        ["fetch_id"]
    )
    return (
        page_tokens.select("fetch_id", F.explode("tokens").alias("class_token"))
        .groupBy("fetch_id", "class_token")
        .count()
        .groupBy("class_token")
        .agg(F.sum("count").alias("n_elements"), F.count("*").alias("n_pages"))
        .filter(contains_any(F.lower("class_token"), DATA_CLASS_HINTS))
    )


def element_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements with a date or publication status in their text, or with a price CSS class."""
    pages = _extract_all_elements(
        spark, data_dir, Select(attributes=(TAG_NAME, "class"), text=True)
    )

    def normalize_element(element: Column) -> Column:
        text = F.array_join(element.nodes, "")
        return F.struct(
            element[TAG_NAME].alias("tag"),
            F.lower(element["class"]).alias("classes"),
            text.alias("text"),
            F.lower(text).alias("lowered"),
        )

    def flag_element(element: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("element_no"),
            element.tag.alias("tag_name"),
            element.text.rlike(DATE_PATTERN).alias("has_date"),
            contains_any(element.lowered, STATUS_KEYWORDS).alias("has_status"),
            contains_any(element.classes, PRICE_CLASS_HINTS).alias("price_class"),
            preview(element.text).alias("snippet"),
        )

    flagged_elements = F.transform(
        F.transform("elements", normalize_element), flag_element
    )
    matches = F.filter(
        flagged_elements,
        lambda element: element.has_date | element.has_status | element.price_class,
    )
    page_matches = pages.select("fetch_id", matches.alias("hits")).dropDuplicates(
        ["fetch_id"]
    )
    return page_matches.select("fetch_id", F.inline("hits"))


def _extract_all_elements(
    spark: SparkSession, data_dir: str, selector: Select
) -> DataFrame:
    pages = read_spread(spark, data_dir, "ad_pages").filter(
        F.col("http_status") == HTTP_OK
    )
    elements = select_elements(F.col("html"), found=selector).found
    return limit_arrow_batch_size(pages).withColumn("elements", elements)
