"""Key-based operators: deduplication, anti joins and upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import LookupTable


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``, with nulls sorted first.

    Uses an aggregation, so each task shuffles one row per key regardless of the duplicate count.
    """
    return _keep_one_per_key(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``; see :func:`keep_first`."""
    return _keep_one_per_key(df, keys, order, F.max_by)


def deduplicate_table(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate a stored table like :func:`keep_first`; most unique rows skip the shuffle."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    duplicate_keys = LookupTable(
        key_counts.filter(F.col("_rows") > 1).select(*keys), keys
    )
    if not duplicate_keys.is_small:
        candidate_df, unique_df = duplicate_keys.sift(df)
        return unique_df.union(keep_first(candidate_df, keys, order))
    deduplicated_df = keep_first(duplicate_keys.attach(df, "left_semi"), keys, order)
    return duplicate_keys.attach(df, "left_anti").union(deduplicated_df)


def anti_join_on_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``other``. Only ``other`` may have duplicate keys."""
    return df.join(other.select(*keys).distinct(), list(keys), "left_anti")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys from ``batch`` and update existing ones. Both inputs must have unique keys.

    Matched rows take the batch's values, including nulls, in ``update_cols`` (default: all).
    Only those columns are compared, so full rows are not shuffled when there are few changes.
    Even with many changes, unchanged rows skip the shuffle.
    """
    keys, batch = list(keys), batch.select(*target.columns)
    if update_cols is None:
        return (
            target.join(batch, keys, "left_anti").select(*target.columns).union(batch)
        )
    existing_df = target.select(*keys, F.struct(*update_cols).alias("_stored"))
    changes = LookupTable(
        batch.select(*keys, F.struct(*update_cols).alias("_arrived"))
        .join(existing_df, keys, "left")
        .filter(~F.col("_arrived").eqNullSafe(F.col("_stored")))
        .select(
            *keys, F.when(F.isnotnull("_stored"), F.col("_arrived")).alias("_update")
        ),
        keys,
    )
    is_new = F.isnull("_update")
    updates = changes
    inserts = changes
    if not changes.is_small:
        updates, inserts = (
            LookupTable(changes.table.filter(cond), keys) for cond in (~is_new, is_new)
        )
    merged = F.coalesce("_update", F.struct(*update_cols))
    updated_df = updates.attach_to_few(target).withColumns(
        {name: merged[name] for name in update_cols}
    )
    inserted_df = inserts.attach_to_few(batch, "inner").filter(is_new)
    return updated_df.union(inserted_df).drop("_update")


def _keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    non_key_values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(non_key_values, F.struct(*order)).alias("_kept")
    )
    return deduplicated_df.select(
        *(name if name in keys else f"_kept.{name}" for name in df.columns)
    )
