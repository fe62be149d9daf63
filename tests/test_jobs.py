"""Test batch job behavior: crash recovery, options, reported metrics and exit codes."""

from datetime import timedelta
from pathlib import Path

import pytest

from forecourt.cli import main
from forecourt.jobs.daily import StageFailed, daily_update
from forecourt.jobs.modelling import model_table_build, model_table_rescue
from forecourt.jobs.raw_zone import detail_pass_resume
from forecourt.jobs.refresh import (
    refresh_detail_history,
    refresh_histories,
    refresh_listing_history,
    refresh_replay_by_day,
)
from forecourt.jobs.warehouse import read_stored_ads
from forecourt.operators.checks import DataCheckError
from forecourt.plans import specifications
from forecourt.plans.model_table import summarize
from forecourt.plans.refresh import refresh_stop_pages
from forecourt.plans.tiles import extract_tiles, search_fetch_audit
from forecourt.sources.lake import Lake, read_table
from forecourt.sources.tables import Table
from tests import made_up
from tests.made_up import (
    make_ad_page,
    detail,
    listing,
    make_search_page,
    stored_ad,
    tile,
)
from tests.support import (
    SqlAnswers,
    assert_same_rows,
    collect_column_by_key,
    read_input,
    write_inputs,
    write_table,
)


class PowerCut(Exception):
    pass


@pytest.fixture
def cut_power(monkeypatch):
    """Inject one crash into a table's n-th upcoming write, after saving files but before commit."""
    original_save = Table._save

    def inject_crash(table_name: str, write_no: int = 1) -> None:
        countdown = iter(range(write_no - 1, -1, -1))

        def save_and_crash(table, df, path):
            original_save(table, df, path)
            if table.path.endswith(table_name) and next(countdown, None) == 0:
                raise PowerCut(table_name)

        monkeypatch.setattr(Table, "_save", save_and_crash)

    return inject_crash


def test_daily_update_recovers_from_crash_in_each_stage(
    spark, folders, crawler, tmp_path, cut_power, reported
):
    data_dir = folders["awkward"]
    lake_dir = str(tmp_path / "lake")
    reference = crawler(data_dir)
    refreshed_dir = write_inputs(
        tmp_path / "refreshed",
        listing_raw=[
            row | {"line_no": i}
            for i, row in enumerate(reference.refresh_listing_history())
        ],
        detail_raw=[
            row | {"line_no": i}
            for i, row in enumerate(reference.refresh_detail_history())
        ],
        crawl_regions=reference.regions,
        warehouse_ads=read_input(data_dir, "warehouse_ads"),
    )
    crash_table_by_stage = {
        "refresh": "raw/listings",
        "join": "listing_details",
        "clean": "clean_listings",
        "load": "ads",
    }
    for stage, table in crash_table_by_stage.items():
        cut_power(table)
        with pytest.raises(StageFailed, match=f"the {stage} stage"):
            daily_update(spark, data_dir, lake_dir)
        warehouse_df = read_stored_ads(Lake.open(spark, data_dir, lake_dir))
        assert_same_rows(warehouse_df, read_input(data_dir, "warehouse_ads"))

    expected = SqlAnswers(refreshed_dir).rows("warehouse_merge")
    for _ in range(2):
        assert_same_rows(daily_update(spark, data_dir, lake_dir), expected)
    first_metrics, *rerun_metrics = reported("listings_refreshed")
    assert first_metrics == {
        "new": len(reference.refresh_new_ads()),
        "total": len(reference.refresh_listing_history()),
    }
    assert all(metrics == first_metrics | {"new": 0} for metrics in rerun_metrics)
    clean_metrics = reported("cleaned")[-1]
    assert (
        clean_metrics["initial_rows"]
        == reported("joined")[-1]["rows"]
        == first_metrics["total"]
    )
    assert (
        clean_metrics["initial_rows"] - sum(clean_metrics["removed"].values())
        == clean_metrics["rows"]
    )
    assert reported("warehouse_loaded")[-1]["rows"] == len(expected)


def test_incremental_refresh_is_append_only(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        crawl_regions=made_up.REGIONS,
        listing_raw=[listing(1, 1), listing(2, 1, precio_clp="$2")],
        search_pages=[make_search_page(1, tile(2))],
        ad_pages=[make_ad_page(1, 2), make_ad_page(2, 3)],
    )
    lake = Lake.open(spark, data_dir, data_dir)
    refresh_histories(lake)
    write_table(
        tmp_path / "search_pages.parquet",
        "search_pages",
        [make_search_page(2, tile(3) + tile(2, "$9"))],
    )
    refresh_histories(lake)
    assert [(commit.snapshot, commit.rows) for commit in lake.listings.commits()] == [
        (True, 2),
        (False, 1),
    ]
    prices = collect_column_by_key(
        read_table(spark, data_dir, "listing_raw"), "id", "precio_clp"
    )
    assert prices == dict.fromkeys([1, 2, 3], "$5.000.000")
    assert collect_column_by_key(lake.read("detail_raw"), "id", "marca") == {
        2: "Kyvo",
        3: "Kyvo",
    }


def test_refresh_parses_only_new_or_changed_runs_regardless_of_age(spark, tmp_path):
    def ingest_pages(*pages: dict) -> set[int]:
        write_inputs(tmp_path, crawl_regions=made_up.REGIONS, search_pages=pages)
        refresh_histories(lake)
        return set(collect_column_by_key(lake.listings.read(), "id", "url"))

    lake = Lake.open(spark, str(tmp_path))
    assert ingest_pages(
        make_search_page(1, tile(1), run_id=1), make_search_page(2, tile(2), run_id=2)
    ) == {1, 2}
    # Change the ads on the already processed pages to detect whether they are reparsed.
    assert ingest_pages(
        make_search_page(1, tile(11), run_id=1),
        make_search_page(2, tile(12), run_id=2),
        make_search_page(
            3, tile(3), run_id=2, fetched_at=made_up.START_TIME + timedelta(days=1)
        ),
        make_search_page(
            4, tile(4), run_id=3, fetched_at=made_up.START_TIME - timedelta(days=9)
        ),
    ) == {1, 2, 3, 4, 12}


@pytest.mark.parametrize("order", [1, -1])
def test_listing_and_detail_refreshes_are_order_independent(
    spark, folders, crawler, tmp_path, order
):
    for job in (refresh_listing_history, refresh_detail_history)[::order]:
        expected = getattr(crawler(folders["awkward"]), job.__name__)()
        assert_same_rows(job(spark, folders["awkward"], str(tmp_path)), expected)


def test_parses_oversized_body_and_unpaired_surrogate(spark, tmp_path):
    unpaired_surrogate_page = make_search_page(2, tile(2, "$1 \ud83d"))
    pages = [make_search_page(1, " " * 20_100_000 + tile(1)), unpaired_surrogate_page]
    data_dir = write_inputs(tmp_path, search_pages=pages)
    prices = collect_column_by_key(extract_tiles(spark, data_dir), "id", "precio_clp")
    assert prices == {1: "$5.000.000", 2: "$1 \ufffd"}
    assert search_fetch_audit(spark, data_dir).select("n_bad_body", "n_ok").first() == (
        0,
        2,
    )


def test_early_stop_in_one_region_affects_later_regions(spark, tmp_path):
    """The first region stops before ad 7, so the next sees it as new and continues to ad 8."""
    known_tiles = tile(1) * 14
    pages_by_region = {
        "north": [known_tiles + tile(1), tile(7)],
        "centre": [known_tiles + tile(7), tile(8)],
        "south": [known_tiles + tile(8), tile(9)],
    }
    fetches = [
        (region, page_no, html)
        for region, pages in pages_by_region.items()
        for page_no, html in enumerate(pages, 1)
    ]
    data_dir = write_inputs(
        tmp_path,
        crawl_regions=made_up.REGIONS,
        listing_raw=[listing(1, 1)],
        search_pages=[
            make_search_page(i, html, region=r, page_no=page_no)
            for i, (r, page_no, html) in enumerate(fetches)
        ],
    )
    stop_pages_df = refresh_stop_pages(spark, data_dir).select(
        "region", "last_page", "n_new", "streak", "stopped"
    )
    assert sorted(stop_pages_df.collect()) == [
        ("centre", 2, 2, 0, False),
        ("north", 1, 0, 15, True),
        ("south", 1, 0, 15, True),
    ]


def test_replay_resumes_after_last_completed_day(
    spark, crawler, tmp_path, cut_power, reported
):
    days = [made_up.START_TIME + timedelta(days=n) for n in range(3)]
    pages = [
        make_search_page(n, tile(n) + tile(n + 1), run_id=n, fetched_at=day)
        for n, day in enumerate(days)
    ]
    data_dir = write_inputs(tmp_path, crawl_regions=made_up.REGIONS, search_pages=pages)
    cut_power("replayed_finds", write_no=2)
    with pytest.raises(PowerCut):
        refresh_replay_by_day(spark, data_dir, data_dir)
    for _ in range(2):
        assert_same_rows(
            refresh_replay_by_day(spark, data_dir, data_dir),
            crawler(data_dir).refresh_replay_by_day(),
        )
    assert [metrics["day"] for metrics in reported("day_replayed")] == [
        day.date() for day in days
    ]


def test_detail_pass_resumes_without_reprocessing_saved_ads(
    spark, folders, crawler, tmp_path, cut_power, reported
):
    def run_detail_pass():
        return detail_pass_resume(
            spark, folders["awkward"], str(tmp_path), ads_per_instalment=8
        )

    cut_power("raw/details", write_no=2)
    with pytest.raises(PowerCut):
        run_detail_pass()
    (saved,) = reported("detail_pass_saved")
    expected = crawler(folders["awkward"]).detail_pass_resume()
    assert_same_rows(run_detail_pass(), expected)
    assert_same_rows(run_detail_pass(), expected)
    first, second, third = reported("detail_pass_started")
    assert (
        saved["ads"] > 0
        and second["done"] == first["done"] + saved["ads"]
        and third["landed"] == 0
    )
    assert (
        sum(metrics["ads"] for metrics in reported("detail_pass_saved"))
        == first["landed"]
    )


def test_catalog_join_fan_out_raises_with_row_counts(spark, tmp_path, monkeypatch):
    catalog = [{"marca": "KYVO", "modelo": "RIMO", "anio": 2018}]
    data_dir = write_inputs(
        tmp_path, warehouse_ads=map(stored_ad, range(3)), spec_catalog=catalog
    )
    original_collapse = specifications.collapse_versions
    monkeypatch.setattr(
        specifications,
        "collapse_versions",
        lambda *args: original_collapse(*args).union(original_collapse(*args)),
    )
    with pytest.raises(DataCheckError, match="from 3 to 6"):
        model_table_rescue(spark, data_dir, data_dir)
    assert not Lake.open(spark, data_dir, data_dir).model_table.is_written()


def test_model_table_summary_reflects_stored_rows(
    spark, tmp_path, monkeypatch, reported
):
    catalog = [{"marca": "KYVO", "modelo": "RIMO", "anio": 2018}]
    data_dir = write_inputs(
        tmp_path, warehouse_ads=map(stored_ad, range(3)), spec_catalog=catalog
    )

    # Simulate data loss during the write.
    def save_with_missing_row(self, df, path, original_save=Table._save):
        original_save(self, df.filter("id != 0"), path)

    monkeypatch.setattr(Table, "_save", save_with_missing_row)
    stored_df = model_table_build(spark, data_dir, data_dir)
    (metrics,) = reported("model_table")
    assert metrics["n_rows"] == 2
    assert metrics == summarize(stored_df).first().asDict()


class TestCommandLine:
    @pytest.fixture
    def data_dir(self, tmp_path) -> str:
        return write_inputs(
            tmp_path,
            crawl_regions=made_up.REGIONS,
            listing_raw=[listing(1, 1, destacado=True), listing(2, 2)],
            detail_raw=[detail(1, 1), detail(2, 2)],
            warehouse_ads=[stored_ad(1), stored_ad(3)],
        )

    def test_upsert_and_full_reload_modes(self, spark, data_dir):
        def read_column(column: str) -> dict:
            return collect_column_by_key(
                read_table(spark, data_dir, "warehouse_ads"), "id", column
            )

        assert main(["daily", "--data", data_dir], spark) == 0
        assert read_column("titulo") == {1: "Guardado", 2: "Auto 2", 3: "Guardado"}
        assert read_column("precio_clp") == {1: 5_000_000, 2: 5_000_000, 3: 9_000_000}
        assert main(["load", "--data", data_dir, "--all-columns"], spark) == 0
        assert read_column("titulo") == {1: "Auto 1", 2: "Auto 2", 3: "Guardado"}
        for options in (["--full-reload"], []):
            assert main(["load", "--data", data_dir, *options], spark) == 0
            assert read_column("destacado") == {1: True, 2: None}
            assert ("destacado", "bigint") in read_stored_ads(
                Lake.open(spark, data_dir, data_dir)
            ).dtypes
        assert not list(Path(data_dir).rglob("_staged*"))

    def test_initial_load_creates_warehouse(self, spark, tmp_path, capsys):
        tables = {
            "crawl_regions": [],
            "listing_raw": [listing(1, 1)],
            "detail_raw": [detail(1, 1)],
        }
        for name, rows in tables.items():
            write_table(tmp_path / f"{name}.parquet", name, rows)
        path_args = [
            "--data",
            str(tmp_path),
            "--warehouse",
            str(tmp_path / "elsewhere"),
        ]
        assert main(["load", *path_args], spark) == 0
        assert main(["report", "ads_per_year", *path_args], spark) == 0
        assert "|2018|  1|" in capsys.readouterr().out

    def test_daily_run_is_incremental_after_initial_load(
        self, spark, tmp_path, reported
    ):
        def write_pages(ad_ids: range) -> None:
            pages = [
                make_search_page(ad_id, tile(ad_id), run_id=ad_id) for ad_id in ad_ids
            ]
            write_table(tmp_path / "search_pages.parquet", "search_pages", pages)
            write_table(
                tmp_path / "ad_pages.parquet",
                "ad_pages",
                [make_ad_page(ad_id, ad_id) for ad_id in ad_ids],
            )

        write_table(
            tmp_path / "crawl_regions.parquet", "crawl_regions", made_up.REGIONS
        )
        write_pages(range(3))
        assert main(["init", "--data", str(tmp_path), "--instalment", "2"], spark) == 0
        assert reported("detail_pass_saved") == [{"ads": 2}, {"ads": 1}]
        write_pages(range(4))
        assert main(["daily", "--data", str(tmp_path)], spark) == 0
        assert reported("runs_judged") == [{"day": 1, "new_fetches": 1, "new_ads": 1}]
        assert read_table(spark, str(tmp_path), "warehouse_ads").count() == 4

    def test_export_supersedes_previous_export(self, spark, data_dir, capsys):
        for _ in range(2):
            assert main(["export-csv", "warehouse_ads", "--data", data_dir], spark) == 0
        assert (
            main(["superseded", "raw/csv/warehouse_ads", "--data", data_dir], spark)
            == 0
        )
        assert (
            capsys.readouterr().out == f"{data_dir}/raw/csv/warehouse_ads/0000000001\n"
        )

    def test_failed_stage_returns_nonzero_exit_code(self, spark, tmp_path):
        assert main(["daily", "--data", str(tmp_path)], spark) == 1
        assert not list(tmp_path.iterdir())

    def test_report_sql_and_list_commands(self, spark, data_dir, capsys):
        assert main(["report", "ads_per_year", "--data", data_dir], spark) == 0
        assert (
            main(
                [
                    "sql",
                    "SELECT sum(id) * 111 AS s FROM {warehouse_ads}",
                    "--data",
                    data_dir,
                ],
                spark,
            )
            == 0
        )
        assert main(["list"]) == 0
        stdout = capsys.readouterr().out
        assert (
            "|2018|  2|" in stdout
            and "|444|" in stdout
            and "report undervalued_ads:" in stdout
        )
        assert list(Path(data_dir, "reports", "ads_per_year").glob("*/*.parquet"))
