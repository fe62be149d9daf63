"""Check that the daily run does expensive work once per row and shuffles only the rows it must."""

import re
import uuid
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import title_case
from forecourt.jobs.cleaning import clean_listings
from forecourt.operators.keyed import deduplicate_table, keep_first, upsert
from forecourt.operators.lookup import BROADCAST_BYTES_CONF, LookupTable
from forecourt.plans.cleaning import Cleaning, read_joined_histories
from forecourt.plans.details import parse_selected_fetches
from forecourt.scratch import materialize_parquet
from forecourt.sources.lake import read_table
from tests import made_up
from tests.support import assert_same_rows, write_inputs


@pytest.fixture
def small_broadcasts(configure):
    """Make a lookup table with a few hundred keys exceed the broadcast threshold."""
    configure(
        {BROADCAST_BYTES_CONF: 16_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle write records across its stages."""
    sc = df.sparkSession.sparkContext
    sc.setJobGroup(job_group := f"shuffles-{uuid.uuid4()}", "")
    try:
        df.write.format("noop").mode("overwrite").save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def test_cleaning_parses_price_once(spark, tmp_path, capsys):
    histories = {
        "listing_raw": [made_up.listing(1, 1)],
        "detail_raw": [made_up.detail(1, 1)],
    }
    data_dir = write_inputs(tmp_path, crawl_regions=made_up.REGIONS, **histories)
    joined_df = materialize_parquet(read_joined_histories(spark, data_dir))
    Cleaning.fit(joined_df).apply(
        joined_df, read_table(spark, data_dir, "crawl_regions")
    ).explain()
    assert capsys.readouterr().out.count("regexp_replace(precio_clp") == 1


def test_title_case_fast_path_matches_slow_path(spark):
    characters = [chr(code) for code in range(0x20, 0x100)]
    names = [
        *map("".join, product(characters, repeat=2)),
        *map("".join, product("Añ 7'-.", repeat=4)),
    ]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    # Names containing a slash never take the fast path.
    slow_path_col = title_case(F.concat("name", F.lit("/")))
    assert (
        df.filter(F.concat(title_case("name"), F.lit("/")) != slow_path_col).collect()
        == []
    )


def test_deduplication_shuffles_only_duplicate_keys(spark, configure, capsys):
    df = spark.range(120).selectExpr("id AS line_no", "nullif(id % 100, 7) AS key")
    deduped_df = deduplicate_table(df, ["key"], ["line_no"])
    expected_df = df.filter("line_no < 100")
    deduped_df.explain()
    _, plan_below_exchange = re.split(r"\bExchange", capsys.readouterr().out)
    assert "LeftSemi" in plan_below_exchange
    assert_same_rows(deduped_df, expected_df)
    assert_same_rows(keep_first(df, ["key"], ["line_no"]), expected_df)
    configure({BROADCAST_BYTES_CONF: 0})
    assert_same_rows(deduplicate_table(df, ["key"], ["line_no"]), expected_df)


def test_unique_rows_are_not_shuffled_when_many_keys_are_duplicated(
    spark, small_broadcasts
):
    df = spark.range(20_500).selectExpr("id AS line_no", "nullif(id % 20000, 7) AS key")
    deduped_df = deduplicate_table(df, ["key"], ["line_no"])
    assert 0 < count_shuffled_rows(deduped_df) < 2_000
    assert_same_rows(deduped_df, df.filter("line_no < 20000"))


def test_large_upsert_does_not_shuffle_unchanged_rows(spark, small_broadcasts):
    price_expr = "if(id % 40 = 0, null, id) AS price"
    text_expr = "if(id < 20000, 'old', 'new') AS text"
    target_df = spark.range(20_000).selectExpr("id", "id AS price", "'old' AS text")
    batch_df = spark.range(20_500).selectExpr("id", price_expr, "'new' AS text")
    merged_df = upsert(target_df, batch_df, ["id"], ["price"])
    assert 0 < count_shuffled_rows(merged_df) < 4_000
    assert_same_rows(
        merged_df, spark.range(20_500).selectExpr("id", price_expr, text_expr)
    )


def test_unselected_ad_pages_are_not_shuffled(spark, small_broadcasts):
    pages_df = spark.range(20_000).selectExpr(
        "id",
        "id AS fetch_id",
        "200 AS http_status",
        "string(null) AS failure",
        "'' AS html",
    )
    selected_df = pages_df.filter("id % 40 = 0")
    details_df = parse_selected_fetches(pages_df, selected_df)
    assert 0 < count_shuffled_rows(details_df) < 3_000
    assert_same_rows(details_df.select("id"), selected_df.select("id"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_prefiltering_preserves_join_results(spark, small_broadcasts, how):
    lookup = LookupTable(
        spark.range(600).selectExpr("nullif(id % 500 * 3, 9) AS key", "id"), ["key"]
    )
    assert not lookup.is_small
    for key_type in ("bigint", "int"):
        df = spark.range(3_000).selectExpr(
            "id AS no", f"{key_type}(nullif(id % 2000, 1)) AS key"
        )
        assert_same_rows(lookup.attach_to_few(df, how), lookup.attach(df, how))


def test_overwritten_zones_disable_dictionary_encoding(spark, tmp_path):
    ad_ids = range(1, 200)
    data_dir = write_inputs(
        tmp_path / "data",
        crawl_regions=made_up.REGIONS,
        listing_raw=[made_up.listing(ad_id, ad_id) for ad_id in ad_ids],
        detail_raw=[made_up.detail(ad_id, ad_id) for ad_id in ad_ids],
    )
    assert clean_listings(spark, data_dir, str(tmp_path / "lake")).count() == len(
        ad_ids
    )
    for zone in ("interim", "processed"):
        footers = [
            pq.read_metadata(path)
            for path in (tmp_path / "lake" / zone).rglob("*.parquet")
        ]
        row_groups = [
            group for footer in footers for group in footer.to_dict()["row_groups"]
        ]
        assert {
            c["has_dictionary_page"] for group in row_groups for c in group["columns"]
        } == {False}
