"""Test that pages are sent to Python in small Arrow batches, regardless of partition size."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forecourt.functions.markup import (
    ARROW_BATCH_BYTES_CONF,
    PAGE_BATCH_BYTES,
    limit_arrow_batch_size,
)
from forecourt.plans.details import parse_detail_pages
from forecourt.plans.tiles import parse_search_pages
from tests import made_up
from tests.support import write_table

NUM_PAGES = 100

# Synthetic padding that brings a page to about 100 kB.
HTML_PADDING = f"<!--{'x' * 100_000}-->"


@pytest.fixture
def stored(spark, tmp_path):
    """Restore Spark's default Arrow batch limit and return a single-partition DataFrame factory."""
    spark.conf.unset(ARROW_BATCH_BYTES_CONF)

    def make_df(table: str, rows: list[dict]):
        write_table(tmp_path / "pages.parquet", table, rows)
        return spark.read.parquet(str(tmp_path / "pages.parquet")).coalesce(1)

    return make_df


def bytes_in_batch(column: str):
    def get_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch), pa.int64())

    return F.arrow_udf(get_batch_bytes, "long")(column)


def test_search_page_batch_size_is_bounded(stored):
    rows = [
        made_up.make_search_page(n, made_up.tile(n) + HTML_PADDING)
        for n in range(NUM_PAGES)
    ]
    pages_df = stored("search_pages", rows).withColumn("batch", bytes_in_batch("body"))
    max_batch_bytes, n_tiles = (
        parse_search_pages(pages_df).agg(F.max("batch"), F.sum("n_tiles")).first()
    )
    assert max_batch_bytes < 2_500_000 and n_tiles == NUM_PAGES


def test_page_exceeding_batch_limit_is_not_truncated(stored):
    html = (HTML_PADDING + made_up.tile(1)) * 30
    assert len(html) > PAGE_BATCH_BYTES
    pages_df = stored("search_pages", [made_up.make_search_page(1, html)])
    assert parse_search_pages(pages_df).first().n_tiles == 30


def test_preserves_user_configured_batch_limit(spark, configure):
    configure({ARROW_BATCH_BYTES_CONF: "16m"})
    limit_arrow_batch_size(spark.range(1))
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF) == "16m"


def test_ad_page_batch_size_is_bounded(stored):
    html = made_up.make_attribute_html("Marca", "Kyvo") + HTML_PADDING
    pages_df = stored(
        "ad_pages", [made_up.make_ad_page(n, n, html) for n in range(NUM_PAGES)]
    )
    details_df = parse_detail_pages(
        pages_df.withColumn("line_no", bytes_in_batch("html"))
    )
    max_batch_bytes, n_with_brand = details_df.agg(
        F.max("line_no"), F.count("marca")
    ).first()
    assert max_batch_bytes < 2_500_000 and n_with_brand == NUM_PAGES
