"""Asking price history per ad. Refreshes never update existing ads, so price cuts appear only here."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.parsing import parse_iso_date, parse_price
from forecourt.operators.ordered import SLICE_COLUMN, running_total, slice_by_range
from forecourt.plans.cleaning import is_in_valid_range
from forecourt.plans.tiles import OBSERVATION_ORDER, extract_tiles
from forecourt.scratch import checkpoint
from forecourt.sources.lake import read_spread

# Within a day, listing history records sort first because only tiles have a timestamp.
PRICE_HISTORY_ORDER = ["day", *OBSERVATION_ORDER, "line_no"]


def ad_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each ad's price intervals from valid prices in the listing history and landed pages."""
    listing_prices = read_spread(spark, data_dir, "listing_raw").select(
        "id", "precio_clp", parse_iso_date("fecha_scraping").alias("day"), "line_no"
    )
    tile_prices = extract_tiles(spark, data_dir).select(
        "id",
        "precio_clp",
        F.col("fetched_at").cast("date").alias("day"),
        *OBSERVATION_ORDER
    )
    observations = (
        listing_prices.unionByName(tile_prices, allowMissingColumns=True)
        .withColumn("precio_clp", parse_price("precio_clp"))
        .filter(is_in_valid_range("precio_clp") & F.isnotnull("day"))
    )
    return build_price_intervals(
        observations.withColumn("precio_clp", F.col("precio_clp").cast("bigint"))
    )


def build_price_intervals(observations: DataFrame) -> DataFrame:
    """Collapse an ad's consecutive observations with the same price into one row per interval.

    To handle skew, ads with many observations are split into range slices; each slice needs only
    the last price of the previous slice.
    """
    sliced = slice_by_range(observations, ["id"], PRICE_HISTORY_ORDER)
    price = F.col("precio_clp")
    ad_window = Window.partitionBy("id").orderBy(SLICE_COLUMN)
    previous_slice_prices = (
        sliced.groupBy("id", SLICE_COLUMN)
        .agg(F.max_by(price, F.struct(*PRICE_HISTORY_ORDER)).alias("closing"))
        .select("id", SLICE_COLUMN, F.lag("closing").over(ad_window).alias("opening"))
        .dropna()
    )
    slice_window = Window.partitionBy("id", SLICE_COLUMN).orderBy(*PRICE_HISTORY_ORDER)
    change = price - F.coalesce(F.lag(price).over(slice_window), "opening")
    price_changes = checkpoint(
        sliced.join(previous_slice_prices, ["id", SLICE_COLUMN], "left").withColumn(
            "change", change
        )
    )
    is_interval_start = (~F.col("change").eqNullSafe(0)).cast("int")
    return (
        running_total(price_changes, ["id"], PRICE_HISTORY_ORDER, is_interval_start)
        .groupBy(
            "id", (F.col("before") + is_interval_start).alias("spell_no"), "precio_clp"
        )
        .agg(
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
            F.count("*").alias("n_sightings"),
            F.nullif(F.sum("change"), F.lit(0)).alias("change_clp"),
        )
    )
