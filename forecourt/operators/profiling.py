"""Column-level data profiling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
SKETCH_BITS = 14


def null_counts(df: DataFrame) -> dict[str, Column]:
    """Return a null-count aggregate expression for each column, keyed by column name."""
    return {name: F.count_if(F.isnull(name)) for name in df.columns}


def profile_nulls(df: DataFrame, **extra_aggs: Callable[[Column], Column]) -> DataFrame:
    """Profile each column's position, type, null count and any extra aggregates in one pass."""
    summaries = [
        F.struct(
            *metadata,
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_null"),
            *(
                agg_func(F.col(name)).alias(alias)
                for alias, agg_func in extra_aggs.items()
            ),
        )
        for name, metadata in _get_column_metadata(df).items()
    ]
    profile_df = df.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )
    return profile_df.select("*", _pct_null())


def profile_exact(df: DataFrame) -> DataFrame:
    """Return the :func:`profile_nulls` report plus the exact ``n_distinct`` of non-null values."""
    string_df = df.select([F.col(name).cast("string") for name in df.columns])
    counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("n_null"),
            F.count("value").alias("n_distinct"),
        )
    )
    metadata = F.array(
        *(F.struct(*fields) for fields in _get_column_metadata(df).values())
    )
    metadata_df = df.sparkSession.range(1).select(F.inline(metadata))
    profile_df = metadata_df.join(counts, "column_name", "left").fillna(0)
    return profile_df.select(
        *metadata_df.columns, "n_rows", "n_null", _pct_null(), "n_distinct"
    )


def profile_approx(df: DataFrame) -> DataFrame:
    """Run :func:`profile_nulls` with an approximate ``n_distinct``; only sketches are shuffled."""

    def estimate_distinct_count(column: Column) -> Column:
        hashed = F.when(column.isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS))

    return profile_nulls(df, n_distinct=estimate_distinct_count)


def profile_candidate_key(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of exact duplicates and whether ``key`` is unique and non-null."""
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_rows.groupBy(key).agg(
        F.sum("_copies").alias("rows"), F.count("*").alias("variants")
    )
    n_rows = F.col("rows")
    n_variants = F.col("variants")
    has_key = F.col(key).isNotNull()

    def sum_or_zero(column: Column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return key_counts.agg(
        sum_or_zero(n_rows).alias("n_rows"),
        sum_or_zero(n_rows - n_variants).alias("n_duplicate_rows"),
        sum_or_zero(F.when(~has_key, n_rows)).alias("n_null_codes"),
        F.count(key).alias("n_codes"),
        F.count_if(has_key & (n_rows > 1)).alias("n_repeated_codes"),
        F.count_if(has_key & (n_variants > 1)).alias("n_conflicting_codes"),
        (F.count_if(~has_key | (n_rows > 1)) == 0).alias("code_is_key"),
    )


def _get_column_metadata(df: DataFrame) -> dict[str, list[Column]]:
    aliases = ("column_name", "ordinal", "data_type")
    return {
        name: [
            F.lit(value).alias(alias)
            for alias, value in zip(aliases, (name, ordinal, dtype))
        ]
        for ordinal, (name, dtype) in enumerate(df.dtypes, 1)
    }


def _pct_null() -> Column:
    return F.try_divide(100.0 * F.col("n_null"), "n_rows").alias("pct_null")
