"""Determine which landed search pages a refresh reads and which new ads it discovers.

A refresh run crawls the regions in order, paging through each from the newest ad. It stops
crawling a region at the first page that ends in a streak of known ads. An ad is known if it is in
the history or was read earlier in the same run, so one region's stop position affects which ads
are new in the next.

Instead of replaying the crawl sequentially, tiles are numbered within each run and region. The
stop position is the first page boundary preceded by a full streak of known ads. It is computed for
all runs and regions at once: the first iteration assumes that earlier regions are read in full,
and later iterations use the previous stop positions until they converge. Each iteration finalizes
at least one more region.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.checks import DataCheckError
from forecourt.operators.keyed import keep_first
from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import running_total, slice_by_range
from forecourt.plans.tiles import (
    VEHICLE_ATTRIBUTES,
    FETCH_ORDER,
    parse_search_pages,
    explode_tiles,
)
from forecourt.scratch import checkpoint, materialize_parquet
from forecourt.session import run_concurrently
from forecourt.sources.lake import Lake

LAST_PAGE = 60
STOP_STREAK_LENGTH = 15

CRAWL_SEGMENT_KEYS = ["run_id", "crawl_order"]
PAGE_ORDER = ["page_no", *FETCH_ORDER]
NEW_AD_COLUMNS = [
    "id",
    "titulo",
    "precio_clp",
    *VEHICLE_ATTRIBUTES,
    "region",
    "url",
    "fecha_scraping",
]


def select_crawl_runs(
    fetches: DataFrame, condition: Column, **aggregates: Column
) -> LookupTable:
    """Select runs by a condition on their start date, ``run_day``, or on additional aggregates."""
    aggregates["run_day"] = F.min(F.col("fetched_at").cast("date"))
    runs = fetches.groupBy("run_id").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    selected_runs = runs.filter(condition).select("run_id", "run_day")
    return LookupTable(
        selected_runs, ["run_id"], start=F.min("run_day"), runs=F.count("*")
    )


def filter_pages_by_runs(pages: DataFrame, runs: LookupTable) -> DataFrame:
    """Filter pages to the runs from :func:`select_crawl_runs`, skipping files that predate them."""
    start = F.lit(runs.figures["start"]).cast("timestamp_ntz")
    return runs.attach(pages.filter(F.col("fetched_at") >= start), "left_semi")


@dataclass(frozen=True)
class Crawl:
    """The stop rule's inputs for the landed runs. A *segment* is one run in one region.

    ``fetches`` holds each segment's cumulative tile counts ``before`` and ``through`` each fetch.
    ``candidates`` holds the first observation per segment of each ad missing from the history,
    with its ``position`` in the segment and its observations in ``earlier`` segments of the run.
    """

    fetches: DataFrame
    candidates: DataFrame

    @classmethod
    def of(
        cls,
        pages: DataFrame,
        history: DataFrame,
        regions: DataFrame,
        last_page: int = LAST_PAGE,
    ) -> "Crawl":
        """Build a crawl from the pages that a refresh could reach, parsing them only once."""
        region_order = regions.select(F.col("slug").alias("region"), "crawl_order")
        reachable_pages = pages.filter(F.col("page_no") <= last_page).join(
            region_order, "region"
        )
        tiles, known_ids = run_concurrently(
            pages.sparkSession,
            lambda: materialize_parquet(_parse_tiles(reachable_pages)),
            lambda: LookupTable(history.select("id").distinct(), ["id"]),
        )
        fetches = checkpoint(_add_fetch_offsets(tiles))
        unknown_tiles = known_ids.attach(tiles.filter(F.isnotnull("id")), "left_anti")
        return cls(
            fetches,
            materialize_parquet(_find_new_ad_candidates(unknown_tiles, fetches)),
        )

    @classmethod
    def read(cls, lake: Lake, pages: DataFrame | None = None) -> "Crawl":
        """Build a crawl from the lake's listing history and ``pages`` (default: all landed pages)."""
        pages = lake.read_spread("search_pages") if pages is None else pages
        return cls.of(pages, lake.read("listing_raw"), lake.read("crawl_regions"))

    def walk(self, streak_length: int = STOP_STREAK_LENGTH) -> "Walk":
        """Apply the stop rule to each run independently."""
        is_read = _is_position_reached(F.col("crawl_order"), F.col("position"))
        is_unseen = ~F.exists(
            "earlier",
            lambda prior: _is_position_reached(prior.crawl_order, prior.position),
        )
        classified = self.candidates.withColumn("is_new", F.size("earlier") == 0)
        last_resolved = None
        while True:
            stops = LookupTable(
                self._stops(classified.filter("is_new"), streak_length), ["run_id"]
            )
            misclassified = stops.attach(classified).filter(
                is_read & (F.col("is_new") != is_unseen)
            )
            classified = stops.attach(self.candidates).withColumn("is_new", is_unseen)
            (first_unresolved,) = misclassified.agg(F.min("crawl_order")).first()
            if first_unresolved is None:
                break
            if last_resolved is not None and first_unresolved <= last_resolved:
                raise DataCheckError(
                    "the stops do not settle: rows of one fetch_id must be equal"
                )
            last_resolved = first_unresolved
            classified = classified.drop("stops")
        read_fetches = stops.attach(self.fetches).filter(
            _is_position_reached(F.col("crawl_order"), F.col("before") + 1)
        )
        new_observations = classified.filter(is_read & F.col("is_new"))
        return Walk(
            read_fetches.drop("stops"), new_observations.drop("stops"), streak_length
        )

    def _stops(self, new_observations: DataFrame, streak_length: int) -> DataFrame:
        """Return, per run, a map from each stopped segment to the last position it reads."""
        last_new = new_observations.groupBy(*CRAWL_SEGMENT_KEYS, "through").agg(
            F.max("position").alias("position")
        )
        # Exclude page boundaries that are less than a full streak after a fetch's last new ad.
        exclusion_end = F.col("position") + streak_length - 1
        excluded_positions = last_new.filter(exclusion_end >= F.col("through")).select(
            *CRAWL_SEGMENT_KEYS,
            F.explode(F.sequence("through", exclusion_end)).alias("through")
        )
        return (
            self.fetches.filter(
                (F.col("through") >= streak_length) & (F.col("n_ads") > 0)
            )
            .join(excluded_positions, [*CRAWL_SEGMENT_KEYS, "through"], "left_anti")
            .groupBy(*CRAWL_SEGMENT_KEYS)
            .agg(F.min("through").alias("stop"))
            .groupBy("run_id")
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("crawl_order", "stop"))
                ).alias("stops")
            )
        )


@dataclass(frozen=True)
class Walk:
    """The stop rule's result: the fetches read and the ad observations that were new to each run."""

    fetches: DataFrame
    new_sightings: DataFrame
    streak: int

    def new_ads(self, columns: list[str] = NEW_AD_COLUMNS) -> DataFrame:
        """Deduplicate new ads across runs, keeping the earliest observation of each."""
        observations = self.new_sightings.select(
            *dict.fromkeys([*columns, *FETCH_ORDER])
        )
        return keep_first(observations, ["id"], FETCH_ORDER).select(*columns)

    def legs(self) -> DataFrame:
        """Summarize the pages read, new ads and final streak of known ads per run and region."""
        fetch_stats = self.fetches.groupBy(*CRAWL_SEGMENT_KEYS, "region").agg(
            F.max("page_no").alias("last_page"),
            F.count("*").alias("n_fetches"),
            F.max("through").alias("through"),
        )
        new_ad_stats = self.new_sightings.groupBy(*CRAWL_SEGMENT_KEYS).agg(
            F.count("*").alias("n_new"), F.max("position").alias("last_new")
        )
        final_streak = F.col("through") - F.col("last_new")
        return (
            fetch_stats.join(new_ad_stats, CRAWL_SEGMENT_KEYS, "left")
            .fillna(0, ["n_new", "last_new"])
            .withColumns(
                {"streak": final_streak, "stopped": final_streak >= self.streak}
            )
            .select(
                "run_id",
                "region",
                "last_page",
                "n_fetches",
                "n_new",
                "streak",
                "stopped",
            )
        )


def refresh_stop_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each refresh run stops paging each region after a streak of known ads."""
    return Crawl.read(Lake.for_reports(spark, data_dir)).walk().legs()


def refresh_new_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ads newly discovered by a refresh. Titles come only from the photo's alt text."""
    return Crawl.read(Lake.for_reports(spark, data_dir)).walk().new_ads()


def _parse_tiles(pages: DataFrame) -> DataFrame:
    """Return one row per accepted tile, plus a placeholder row for each page that has none."""
    parsed = parse_search_pages(pages).withColumn("n_ads", F.size("accepted"))
    alt_title = F.when(F.col("title_source") == "alt", F.col("titulo"))
    tiles = explode_tiles(parsed, keep_empty_pages=True).withColumn("titulo", alt_title)
    return tiles.select(
        *CRAWL_SEGMENT_KEYS, *PAGE_ORDER, "tile_no", "n_ads", "slot", *NEW_AD_COLUMNS
    )


def _add_fetch_offsets(tiles: DataFrame) -> DataFrame:
    first_rows = tiles.filter(F.coalesce("slot", F.lit(0)) == 0)
    fetches = first_rows.select(
        *CRAWL_SEGMENT_KEYS, "region", *PAGE_ORDER, "n_ads"
    ).distinct()
    sliced = slice_by_range(fetches, CRAWL_SEGMENT_KEYS, PAGE_ORDER)
    with_offsets = running_total(
        sliced, CRAWL_SEGMENT_KEYS, PAGE_ORDER, F.col("n_ads")
    ).drop("total")
    return with_offsets.withColumn("through", F.col("before") + F.col("n_ads"))


def _find_new_ad_candidates(unknown_tiles: DataFrame, fetches: DataFrame) -> DataFrame:
    first_observations = keep_first(
        unknown_tiles.drop("n_ads"), [*CRAWL_SEGMENT_KEYS, "id"], [*PAGE_ORDER, "slot"]
    )
    # Each window partition holds at most one row per region.
    window = Window.partitionBy("run_id", "id").orderBy("crawl_order")
    observations = F.collect_list(F.struct("crawl_order", "position"))
    return (
        first_observations.join(
            fetches.select("fetch_id", "before", "through"), "fetch_id"
        )
        .withColumn("position", F.col("before") + F.col("slot") + 1)
        .withColumn(
            "earlier",
            observations.over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .drop("before", "slot")
    )


def _is_position_reached(crawl_order: Column, position: Column) -> Column:
    """Check whether a run reaches this position in a segment, given its ``stops``."""
    return F.coalesce(position <= F.try_element_at("stops", crawl_order), F.lit(True))
