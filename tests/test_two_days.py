"""Test the initial load and two consecutive daily runs against a reference implementation."""

from operator import itemgetter
from pathlib import Path

import pytest

from forecourt.jobs.daily import (
    daily_update_second_day,
    history_arrival_order,
    initial_load,
)
from forecourt.sources.lake import Lake
from tests.brute_force import BY_LINE, ReferenceCrawler, get_first_per_ad
from tests.support import (
    SqlAnswers,
    assert_same_rows,
    read_input,
    collect_rows,
    write_inputs,
)


def add_line_numbers(rows: list[dict]) -> list[dict]:
    return [row | {"line_no": line_no} for line_no, row in enumerate(rows, 1)]


def simulate_two_days(
    data_dir: str, tmp_dir: Path
) -> tuple[list[dict], dict[str, list[tuple]]]:
    """Return the final warehouse rows and each history's (id, day) pairs in arrival order.

    Each daily run evaluates all pages ingested so far.
    """
    table_names = ("listing_raw", "detail_raw", "warehouse_ads", "crawl_regions")
    tables = {name: read_input(data_dir, name) for name in table_names}
    tables |= {"search_pages": [], "ad_pages": []}
    arrivals = {
        history: {row["id"]: 0 for row in sorted(tables[f"{history}_raw"], key=BY_LINE)}
        for history in ("listing", "detail")
    }
    for day, suffix in ((1, ""), (2, "_next")):
        for name in ("search_pages", "ad_pages"):
            seen_fetch_ids = {row["fetch_id"] for row in tables[name]}
            rows = read_input(data_dir, name + suffix)
            tables[name] += [
                row for row in rows if row["fetch_id"] not in seen_fetch_ids
            ]
        reference = ReferenceCrawler(write_inputs(tmp_dir / f"before-{day}", **tables))
        run_results = (reference.walk(run, reference.listed) for run in reference.runs)
        discovered_ads = get_first_per_ad(
            [tile for _, tiles in run_results for tile in tiles]
        )
        discovered_ads = sorted(
            discovered_ads.values(), key=itemgetter("fetched_at", "fetch_id", "tile_no")
        )
        for history, day_by_id in arrivals.items():
            rows = getattr(reference, f"refresh_{history}_history")()
            tables[f"{history}_raw"] = add_line_numbers(rows)
            new_ids = {row["id"] for row in rows} - day_by_id.keys()
            day_by_id |= {ad["id"]: day for ad in discovered_ads if ad["id"] in new_ids}
        refreshed_dir = write_inputs(tmp_dir / f"after-{day}", **tables)
        tables["warehouse_ads"] = SqlAnswers(refreshed_dir).rows("warehouse_merge")
    return tables["warehouse_ads"], {
        name: list(days.items()) for name, days in arrivals.items()
    }


@pytest.mark.parametrize("tables", ["awkward", "small"])
def test_second_daily_update_matches_reference(
    spark, folders, tmp_path, reported, tables
):
    data_dir = folders[tables]
    lake_dir = str(tmp_path / "lake")
    expected_warehouse, expected_arrivals = simulate_two_days(data_dir, tmp_path)
    assert_same_rows(
        daily_update_second_day(spark, data_dir, lake_dir), expected_warehouse
    )

    # This reruns the refresh for both days' input on the same lake, which must be a no-op.
    audit_rows = collect_rows(
        history_arrival_order(spark, data_dir, lake_dir).orderBy("place")
    )
    assert [metrics["day"] for metrics in reported("runs_judged")] == [1, 2]
    for history, expected in expected_arrivals.items():
        records = [row for row in audit_rows if row["history"] == history]
        assert [(row["id"], row["day_no"]) for row in records] == expected and expected[
            -1
        ][1] == 2
        assert [row["place"] for row in records] == list(range(1, len(records) + 1))
        assert all(a["line_no"] < b["line_no"] for a, b in zip(records, records[1:]))
    lake = Lake.open(spark, data_dir, lake_dir)
    for zone in (lake.interim, lake.clean):
        keys = zone.read().select("line_no", "detail_line_no").collect()
        assert len(set(keys)) == len(keys)


@pytest.mark.parametrize("tables", ["small", "empty"])
def test_initial_load_uses_only_crawled_pages(
    spark, folders, crawler, tmp_path, tables
):
    reference = crawler(folders[tables])
    inputs = {
        "listing_raw": add_line_numbers(reference.listing_full_pass()),
        "crawl_regions": reference.regions,
    }
    detail_crawler = ReferenceCrawler(
        write_inputs(tmp_path / "listed", **inputs, ad_pages=reference.ad_pages)
    )
    details = add_line_numbers(detail_crawler.detail_pass_resume())
    merge_input_dir = write_inputs(tmp_path / "detailed", **inputs, detail_raw=details)
    expected = SqlAnswers(merge_input_dir).rows("warehouse_merge")
    assert_same_rows(initial_load(spark, folders[tables]), expected)
