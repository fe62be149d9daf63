"""Incrementally load newly posted ads into the raw history tables.

A refresh first persists the ads it discovers. Each history then merges the discoveries past its own
checkpoint, so the two can be refreshed in either order, separately or together, and rerun after an
interruption.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.raw_zone import DEDUPLICATED_MARKER, get_max_line_number
from forecourt.operators.columns import conform_to_schema
from forecourt.operators.keyed import deduplicate_table, anti_join_on_keys
from forecourt.operators.ordered import add_row_numbers
from forecourt.plans.details import parse_selected_fetches, get_earliest_fetches
from forecourt.plans.refresh import (
    NEW_AD_COLUMNS,
    Crawl,
    select_crawl_runs,
    filter_pages_by_runs,
)
from forecourt.plans.tiles import OBSERVATION_ORDER
from forecourt.reporting import log_metrics
from forecourt.scratch import checkpoint, materialize_parquet
from forecourt.session import run_concurrently
from forecourt.sources import schemas
from forecourt.sources.folders import Folder
from forecourt.sources.lake import Lake
from forecourt.sources.tables import Table

REPLAYED_DISCOVERIES_SCHEMA = schemas.schema(
    id=schemas.BIGINT,
    run_day=schemas.DATE,
    run_id=schemas.BIGINT,
    region=schemas.TEXT,
    page_no=schemas.INT,
    precio_clp=schemas.TEXT,
)


def refresh_histories(lake: Lake) -> None:
    """Add ads from newly landed pages to both history tables."""
    _refresh(lake, _refresh_details, _refresh_listings)


def mark_as_judged(lake: Lake, pages: DataFrame, day_no: int | None = None) -> int:
    """Mark the new fetches in ``pages`` as processed and return their count.

    Files that landed after ``pages`` was read are not included.
    """
    processed = lake.judged_fetches
    new_fetches = (
        pages.select(*processed.schema.names)
        .distinct()
        .join(processed.read(), "fetch_id", "anti")
    )
    label = str(day_no) if day_no else processed.last_label()
    return processed.append(new_fetches, label)["rows"]


def refresh_listing_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh only the listing history: add new ads and keep each existing ad's first record."""
    lake = Lake.open(spark, data_dir, lake_dir)
    _refresh(lake, _refresh_listings)
    return lake.listings.read().drop("line_no")


def refresh_detail_history(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh only the detail history: add the earliest fetch of each new ad."""
    lake = Lake.open(spark, data_dir, lake_dir)
    _refresh(lake, _refresh_details)
    return lake.details.read().drop("line_no")


def refresh_replay_by_day(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Backfill by replaying the refresh day by day, excluding ads discovered on earlier days.

    Pages are parsed once. Each day's discoveries are committed under its date before the next day
    starts, so a restarted replay resumes after the last committed day.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    discoveries = lake.table("raw/replayed_finds", REPLAYED_DISCOVERIES_SCHEMA)
    pages = lake.read_spread("search_pages")
    last_committed_day = discoveries.last_label()
    is_pending = (
        F.col("run_day") > date.fromisoformat(last_committed_day)
        if last_committed_day
        else F.lit(True)
    )
    runs = select_crawl_runs(lake.read("search_pages"), is_pending)
    crawl = Crawl.read(
        lake, filter_pages_by_runs(pages, runs) if last_committed_day else pages
    )
    fetches, candidates, days = run_concurrently(
        spark,
        lambda: materialize_parquet(runs.attach(crawl.fetches), "run_day"),
        lambda: materialize_parquet(runs.attach(crawl.candidates), "run_day"),
        runs.table.select("run_day").distinct().collect,
    )
    for (day,) in sorted(days):
        day_filter = F.col("run_day") == day
        unseen = candidates.filter(day_filter).join(
            discoveries.read().select("id"), "id", "left_anti"
        )
        new_ads = (
            Crawl(fetches.filter(day_filter), checkpoint(unseen))
            .walk()
            .new_ads(REPLAYED_DISCOVERIES_SCHEMA.names)
        )
        log_metrics(
            "day_replayed",
            day=day,
            new=discoveries.append(new_ads, day.isoformat())["rows"],
        )
    return discoveries.read()


def _refresh(lake: Lake, *refresh_fns: Callable[[Lake], None]) -> None:
    """Process pending crawl runs and call ``refresh_fns`` concurrently.

    The day number is incremented only when there are pending runs.
    """
    tasks = [partial(fn, lake) for fn in refresh_fns]
    pages = _read_pending_run_pages(lake)
    if pages is None:
        run_concurrently(lake.spark, *tasks)
        return
    day_no = int(lake.judged_fetches.last_label() or 0) + 1
    new_ad_count = _append_discoveries(lake, pages, day_no)
    new_fetch_count, *_ = run_concurrently(
        lake.spark, partial(mark_as_judged, lake, pages, day_no), *tasks
    )
    log_metrics(
        "runs_judged", day=day_no, new_fetches=new_fetch_count, new_ads=new_ad_count
    )


def _read_pending_run_pages(lake: Lake) -> DataFrame | None:
    """Return all pages of runs with unprocessed fetches, however old, or None if there are none.

    Other runs need no reparsing: with their discoveries already known, they could only stop earlier.
    """
    pages = lake.read_spread("search_pages")
    processed = lake.judged_fetches
    if not processed.is_written():
        return pages
    processed_flags = processed.read().select("fetch_id", F.lit(True).alias("judged"))
    fetches = lake.read("search_pages").join(processed_flags, "fetch_id", "left")
    runs = select_crawl_runs(
        fetches, F.col("is_open"), is_open=F.bool_or(F.isnull("judged"))
    )
    return filter_pages_by_runs(pages, runs) if runs.figures["runs"] else None


def _append_discoveries(lake: Lake, pages: DataFrame, day_no: int) -> int:
    """Append new ads to the discoveries table in observation order and return their count."""
    unmerged = lake.finds.read().filter(
        F.col("find_no") > _get_checkpoint_offset(lake.listings)
    )
    known_ids = lake.read("listing_raw").select("id").union(unmerged.select("id"))
    walk = Crawl.of(pages, known_ids, lake.read("crawl_regions")).walk()
    discoveries = add_row_numbers(
        walk.new_ads([*NEW_AD_COLUMNS, *OBSERVATION_ORDER]), OBSERVATION_ORDER
    )
    sequence_columns = {
        "find_no": F.col("place") + lake.finds.stored_rows(),
        "day_no": F.lit(day_no),
    }
    return lake.finds.append(discoveries.withColumns(sequence_columns))["rows"]


def _refresh_listings(lake: Lake) -> None:
    _merge_discoveries(lake, lake.listings, lambda ads: ads, "listings_refreshed")


def _refresh_details(lake: Lake) -> None:
    def build_detail_records(ads: DataFrame) -> DataFrame:
        fetches = get_earliest_fetches(lake.read("ad_pages")).join(
            ads.select("id", "line_no"), "id"
        )
        # Ignore expiry notices: an ad that just appeared on a search page is still active.
        return parse_selected_fetches(
            lake.read_spread("ad_pages"), fetches, honour_expiry=False
        )

    _merge_discoveries(lake, lake.details, build_detail_records, "details_refreshed")


def _merge_discoveries(
    lake: Lake,
    history: Table,
    build_records: Callable[[DataFrame], DataFrame],
    event: str,
) -> None:
    """Add records for discoveries not yet in the history, numbered in order after its last line.

    The result has one record per ad. The table is rewritten only if it may contain duplicates.
    """
    start_offset = _get_checkpoint_offset(history)
    end_offset = lake.finds.stored_rows()
    added_count = 0
    is_deduplicated = history.last_label() == DEDUPLICATED_MARKER
    if end_offset > start_offset or not is_deduplicated:
        existing = history.read()
        max_line_no = get_max_line_number(history)
        new_ads = anti_join_on_keys(
            lake.finds.read().filter(F.col("find_no") > start_offset), existing, ["id"]
        )
        records = build_records(
            new_ads.withColumn("line_no", F.col("find_no") - start_offset + max_line_no)
        )
        records = conform_to_schema(records, history.schema)
        if not is_deduplicated:
            records = deduplicate_table(existing, ["id"], ["line_no"]).union(records)
        write = history.append if is_deduplicated else history.replace
        added_count = write(
            records,
            DEDUPLICATED_MARKER,
            added=F.count_if(F.col("line_no") > max_line_no),
        )["added"]
    if end_offset > start_offset:
        _checkpoint_folder(history).publish_text(str(end_offset), "")
    log_metrics(event, new=added_count, total=history.stored_rows())


def _get_checkpoint_offset(history: Table) -> int:
    return max(
        (int(name) for name in _checkpoint_folder(history).names() if name.isdigit()),
        default=0,
    )


def _checkpoint_folder(history: Table) -> Folder:
    """Return the folder of empty marker files, each named after a committed discovery offset."""
    return Folder(history.spark, f"{history.path}/_finds_taken")
