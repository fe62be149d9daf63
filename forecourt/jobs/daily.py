"""Initial load and daily incremental pipelines, from landed pages to the warehouse.

Each stage reads the previous stage's committed output and logs its row counts. All stages are
idempotent, so a run that is interrupted at any point can simply be rerun from the start.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.jobs.cleaning import write_clean, write_interim
from forecourt.jobs.raw_zone import write_all_listings, write_pending_details
from forecourt.jobs.refresh import mark_as_judged, refresh_histories
from forecourt.jobs.warehouse import LoadMode, load_warehouse, read_stored_ads
from forecourt.operators.keyed import anti_join_on_keys
from forecourt.operators.ordered import add_row_numbers
from forecourt.reporting import log_metrics
from forecourt.session import map_concurrently
from forecourt.sources.lake import Lake


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""


def initial_load(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    ads_per_instalment: int | None = None,
) -> DataFrame:
    """Build both history tables and the warehouse from landed pages only; return the warehouse.

    All pages are processed, with no stop rule. Daily runs can continue from the resulting lake.
    """
    lake = replace(
        Lake.open(spark, data_dir, lake_dir, warehouse_dir), from_nothing=True
    )

    def load_listings(lake: Lake) -> None:
        landed_pages = lake.read("search_pages")
        write_all_listings(lake)
        mark_as_judged(lake, landed_pages)

    load_details = partial(write_pending_details, ads_per_instalment=ads_per_instalment)
    return _run_stages(lake, LoadMode.MERGE, listing=load_listings, detail=load_details)


def daily_update(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    warehouse_dir: str | None = None,
    load: LoadMode = LoadMode.MERGE,
    next_landing: bool = False,
) -> DataFrame:
    """Refresh, join and clean both history tables, then load and return the warehouse.

    Only crawl runs that are new or have new fetches are parsed. Pages may land directly in the page
    tables or, with ``next_landing``, in sibling ``<name>_next`` tables.
    """
    lake = replace(
        Lake.open(spark, data_dir, lake_dir, warehouse_dir), next_landing=next_landing
    )
    return _run_stages(lake, LoadMode(load), refresh=refresh_histories)


def daily_update_second_day(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process two landings with consecutive daily runs against the same lake."""
    lake_dir = Lake.open(spark, data_dir, lake_dir).root
    for day_no in (1, 2):
        log_metrics("day_started", day=day_no)
        warehouse = daily_update(spark, data_dir, lake_dir, next_landing=day_no == 2)
    return warehouse


def history_arrival_order(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh from both landings, then return each history record's arrival day and row number.

    Records that were not added by a refresh have day 0.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    for next_landing in (False, True):
        refresh_histories(replace(lake, next_landing=next_landing))
    discovery_days = (
        lake.finds.read().groupBy("id").agg(F.max("day_no").alias("day_no"))
    )
    histories = {"listing": lake.listings, "detail": lake.details}

    def audit_history(name: str) -> DataFrame:
        history = histories[name]
        # A discovered ad may already have a detail record in the initial data.
        added = anti_join_on_keys(discovery_days, history.read_origin(), ["id"])
        records = history.read().select("id", "line_no").join(added, "id", "left")
        numbered = add_row_numbers(records.fillna({"day_no": 0}), ["line_no"])
        return numbered.select(
            F.lit(name).alias("history"), "id", "day_no", "place", "line_no"
        )

    return DataFrame.union(*map_concurrently(spark, audit_history, histories))


def _run_stages(
    lake: Lake, load: LoadMode, **raw_stages: Callable[[Lake], object]
) -> DataFrame:
    load_stage = partial(load_warehouse, load=load)
    downstream_stages = {
        "join": write_interim,
        "clean": write_clean,
        "load": load_stage,
    }
    for name, stage in (raw_stages | downstream_stages).items():
        try:
            stage(lake)
        except Exception as error:
            raise StageFailed(f"the {name} stage failed: {error}") from error
    return read_stored_ads(lake)
