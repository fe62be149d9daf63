"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources.lake import SMALL_INPUT_BYTES_PER_CORE


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs already have enough splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = (
        df._jdf.queryExecution().analyzed().collectLeaves().head().stats().sizeInBytes()
    )
    return (
        df.repartition(cores)
        if int(str(size_bytes)) < cores * SMALL_INPUT_BYTES_PER_CORE
        else df
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"))


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys into one of ``n_buckets`` buckets, deterministically across task retries."""
    return F.pmod(F.xxhash64(*keys), F.greatest(F.lit(n_buckets), F.lit(1)))


def explode_tile_pairs(df: DataFrame, key: str, is_settled: Column) -> DataFrame:
    """Split each group into tiles and replicate each row for every tile pair it belongs to.

    Rows must include their group's ``open_tiles`` and ``settled_tiles`` counts. Settled rows are
    already known to share a cluster, so their tiles are paired only with open tiles. Adds the row's
    own ``tile`` and the pair's ``low_tile`` and ``high_tile``.
    """
    open_tiles = F.col("open_tiles")
    settled_tiles = F.col("settled_tiles")
    in_settled_tile = is_settled & (settled_tiles > 0)
    settled_tile = open_tiles + hash_bucket(settled_tiles, key)
    tile = F.when(in_settled_tile, settled_tile).otherwise(hash_bucket(open_tiles, key))
    n_pairs = F.when(in_settled_tile, open_tiles).otherwise(open_tiles + settled_tiles)
    pair_cols = {
        "low_tile": F.least("tile", "partner"),
        "high_tile": F.greatest("tile", "partner"),
    }
    return (
        df.filter(open_tiles > 0)
        .withColumn("tile", tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_pairs - 1)))
        .withColumns(pair_cols)
        .drop("partner", "open_tiles", "settled_tiles")
    )


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per ``vec_id``, with a null ``vector`` unless all its elements are finite.

    Duplicate rows are removed. If an id has several different finite vectors, the maximum is kept.
    """
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    vectors = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_finite, F.col("embedding")).alias("vector"),
    )
    return vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
