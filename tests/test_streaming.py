"""Test that streaming results match batch results despite reordering, restarts and replays."""

import random
from itertools import product

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forecourt.cli import STREAMS
from forecourt.functions.markup import null_if_lacking_class, select_elements
from forecourt.plans.details import EXPIRY_NOTICE
from forecourt.sources.lake import Lake
from forecourt.sources.tables import KeyedTable
from forecourt.streaming import crawl
from forecourt.streaming.landing import read_landing_stream
from tests import made_up
from tests.made_up import detail, listing, stored_ad
from tests.support import assert_same_rows, read_input, write_inputs, write_table


@pytest.fixture
def land_and_run(spark, tmp_path):
    """Return a helper that writes one landing file per given table and restarts the stream."""
    file_numbers = iter(range(100))

    def run(name: str, data_dir: str, **rows_by_table: list[dict]):
        job, tables = STREAMS[name]
        for table in tables:
            (tmp_path / table).mkdir(exist_ok=True)
        for table, rows in rows_by_table.items():
            write_table(tmp_path / table / f"{next(file_numbers)}.parquet", table, rows)
        streams = [
            read_landing_stream(spark, str(tmp_path / table), table, 1)
            for table in tables
        ]
        return job(*streams, Lake.open(spark, data_dir, str(tmp_path / "lake")))

    return run


@pytest.mark.parametrize("name", ["first_seen_ads", "detail_history", "fetch_outcomes"])
def test_page_streams_recover_from_failure(
    folders, crawler, land_and_run, monkeypatch, reported, name
):
    data_dir, (table,) = folders["awkward"], STREAMS[name][1]
    pages = read_input(data_dir, table)
    random.Random(8).shuffle(pages)
    land_and_run(name, data_dir, **{table: pages[0::3]})

    def upsert_then_fail(self, batch_df, upsert=KeyedTable.upsert):
        upsert(self, batch_df)
        raise OSError("stopped before the batch was acknowledged")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        land_and_run(name, data_dir, **{table: pages[1::3]})

    result_df = land_and_run(name, data_dir, **{table: pages[2::3] + pages[:30]})
    assert_same_rows(result_df, getattr(crawler(data_dir), f"stream_{name}")())
    assert [metrics["batch"] for metrics in reported("batch_stored")] == [0, 1, 2]


def test_fetches_in_dst_gap_are_preserved(folders, land_and_run, configure):
    configure({"spark.sql.session.timeZone": "America/Santiago"})
    dst_gap_start = made_up.START_TIME.replace(month=9, day=6, hour=0)
    page = made_up.make_ad_page(1, 1, fetched_at=dst_gap_start.replace(minute=30))
    assert land_and_run(
        "fetch_outcomes", folders["empty"], ad_pages=[page]
    ).collect() == [(dst_gap_start, "ok", 1)]


def test_only_potentially_expired_pages_are_parsed(folders, land_and_run, monkeypatch):
    def fail_on_live_pages(html, **selectors):
        live_page_error = F.when(
            html.contains("vigente"), F.raise_error("a live page was parsed")
        )
        return select_elements(live_page_error.otherwise(html), **selectors)

    # Synthetic test pages.
    expired = ['<p class="a exp">', "<P CLASS=&#101;xp>"]
    live = [
        '<p class="exp-banner">vigente &amp; experto</p>',
        '<!-- <p class="exp"> -->',
        "",
        None,
    ]
    pages = [made_up.make_ad_page(n, n, html) for n, html in enumerate(expired + live)]
    pages += [
        made_up.make_ad_page(10, 10, expired[0], http_status=404),
        made_up.make_ad_page(11, 11, expired[0], http_status=None),
    ]
    monkeypatch.setattr(crawl, "select_elements", fail_on_live_pages)
    result_df = land_and_run("fetch_outcomes", folders["empty"], ad_pages=pages * 2)
    assert sorted(result_df.select("outcome", "n_fetches").collect()) == [
        ("HTTP 404", 1),
        ("expired", 2),
        ("no_answer", 1),
        ("ok", 4),
    ]


def test_expiry_notice_prefilter_has_no_false_negatives(spark):
    # Synthetic markup, much of it intentionally malformed.
    tag_prefixes = [
        "<p class=",
        "<P id='&'CLASS\n=\t",
        "<p/class\x0b= ",
        '<p class="a" class=',
    ]
    class_names = ["exp", "&#101;xp", "e&#X78p", "ex&#0112", "e&#1;xp", "EXP"]
    affixes = ["", " a ", "\xa0", "\x1f", "&nbsp", "&Tab;", "a=", "> ", "-", "'"]
    quotes = [("", ""), ('"', '"'), ("'", "'"), ('"', "")]
    pages = [
        (f"{tag_prefix}{opening}{left}{class_name}{right}{closing}>",)
        for tag_prefix, class_name, left, right, (opening, closing) in product(
            tag_prefixes, class_names, affixes, affixes, quotes
        )
    ]
    html = F.col("html")
    parsed_df = spark.createDataFrame(pages, "html string").select(
        F.isnotnull(null_if_lacking_class(html, "exp")).alias("possible"),
        select_elements(html, notices=EXPIRY_NOTICE).alias("page"),
    )
    outcomes = (
        parsed_df.select("possible", F.size("page.notices") > 0).distinct().collect()
    )
    assert sorted(outcomes) == [(False, False), (True, False), (True, True)]


def test_prefilter_and_parser_share_one_arrow_eval_node(spark, capsys):
    html = null_if_lacking_class(F.col("id").cast("string"), "exp")
    spark.range(1).select(select_elements(html, notices=EXPIRY_NOTICE)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_listing_is_stored_immediately_and_enriched_by_late_details(
    folders, land_and_run
):
    def run(**rows_by_table) -> list:
        result_df = land_and_run(
            "listing_detail_join", folders["empty"], **rows_by_table
        )
        return sorted(
            result_df.select(
                "id", "line_no", "anio", "detail_line_no", "marca"
            ).collect()
        )

    assert run(
        listing_raw=[listing(5, 1)], detail_raw=[detail(5, 2), detail(6, 3)]
    ) == [(1, 5, "2018", None, None)]
    assert run(detail_raw=[detail(7, 1)]) == [(1, 5, "2018", 7, "kyvo")]
    rows_after_late_data = run(
        listing_raw=[listing(4, 1, anio="NA"), listing(9, 2)],
        detail_raw=[detail(1, 1, marca="")],
    )
    assert rows_after_late_data == [(1, 4, None, 1, None), (2, 9, "2018", 5, "kyvo")]


def test_upsert_keeps_latest_valid_record_regardless_of_arrival_order(
    tmp_path, land_and_run, reported
):
    data_dir = write_inputs(
        tmp_path / "data",
        crawl_regions=made_up.REGIONS,
        detail_raw=[
            detail(1, 1),
            detail(2, 1, marca="rara", descripcion=""),
            detail(3, 2),
            detail(4, 4),
        ],
        warehouse_ads=[stored_ad(ad_id, descripcion="Antes") for ad_id in (1, 2)],
    )
    first_batch = [
        listing(8, 1, precio_clp="$8.000.000"),
        listing(2, 2, kilometraje=None),
        listing(3, 3),
    ]
    second_batch = [listing(1, 1), listing(9, 1, precio_clp="Consultar"), listing(4, 4)]
    land_and_run("warehouse_upsert", data_dir, listing_raw=first_batch)
    result_df = land_and_run("warehouse_upsert", data_dir, listing_raw=second_batch)
    assert sorted(
        result_df.select("id", "precio_clp", "marca", "descripcion").collect()
    ) == [
        (1, 8_000_000, "Rara", None),
        (2, 9_000_000, "Kyvo", "Antes"),
        (4, 5_000_000, "Kyvo", None),
    ]
    assert [metrics["rows"] for metrics in reported("warehouse_loaded")] == [2, 3]


def test_large_batch_upsert_uses_latest_detail_with_brand(
    tmp_path, land_and_run, as_if_large
):
    details = [detail(line_no, 1, modelo=f"M{line_no}") for line_no in range(1, 40)]
    details += [
        detail(40, 1, marca="NA"),
        detail(41, 1, marca=None),
        detail(42, 2, marca=""),
    ]
    data_dir = write_inputs(
        tmp_path / "data", crawl_regions=made_up.REGIONS, detail_raw=details
    )
    result_df = land_and_run(
        "warehouse_upsert", data_dir, listing_raw=[listing(1, 1), listing(2, 2)]
    )
    assert result_df.select("id", "marca", "modelo").collect() == [(1, "Kyvo", "M39")]
