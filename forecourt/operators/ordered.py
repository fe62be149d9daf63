"""Running totals and ranks within groups that are too large for one task.

A window partitioned by group shuffles the whole group to one task. To avoid this, the sort order
is split into contiguous ranges (slices). A group-wide window over one row per slice computes each
slice's starting offset, and the rows are then accumulated within their own slice.

Sorting is ascending; negate a numeric column to sort descending. Group columns must not be null.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.scratch import checkpoint

SLICE_COLUMN = "_slice"
SLICES_PER_LOG_UNIT = 128

SortOrder = Sequence[Column | str]


def slice_by_magnitude(df: DataFrame, column: str) -> DataFrame:
    """Bucket distinct numbers into log-scale slices under 1% wide, without scanning the data."""
    bucket = F.floor(F.signum(column) * F.log1p(F.abs(column)) * SLICES_PER_LOG_UNIT)
    return df.withColumn(SLICE_COLUMN, F.coalesce(bucket, F.lit(0)))


def slice_by_range(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Range-partition rows into similarly sized slices, checkpointing to pin the sampled bounds."""
    return checkpoint(
        df.repartitionByRange(*group_cols, *order).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def running_total(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight: Column,
    only: Callable[[Column, Column, Column], Column] | None = None,
) -> DataFrame:
    """Add ``before`` (cumulative weight of preceding rows) and ``total`` (total weight) per group.

    The optional predicate ``only(start, end, total)`` filters slices by cumulative weight range.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced_df.groupBy(*group_cols, SLICE_COLUMN)
        .agg(F.sum(weight).alias("_size"))
        .withColumn("total", F.sum("_size").over(full_window))
        .withColumn("_end", F.sum("_size").over(group_window))
        .withColumn("_start", F.col("_end") - F.col("_size"))
    )
    if only:
        slice_offsets = slice_offsets.filter(
            only(F.col("_start"), F.col("_end"), F.col("total"))
        )
    slice_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(*order)
    running_sum = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sliced_df.join(slice_offsets.drop("_size", "_end"), [*group_cols, SLICE_COLUMN])
        .withColumn("before", F.col("_start") + running_sum - weight)
        .drop(SLICE_COLUMN, "_start")
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``."""
    totals_df = running_total(
        slice_by_range(df, group_cols, order), group_cols, order, F.lit(1)
    )
    row_number = (F.col("before") + 1).alias("place")
    group_size = F.col("total").alias("group_size")
    return totals_df.select(*df.columns, row_number, group_size)


def add_row_numbers(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``place``, a global 1-based row number. Only one count per partition is collected."""
    # The generated ID holds the partition ID in its upper bits and the row offset in the lower 33.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = checkpoint(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", 33).cast("int")
    row_offset = F.col("place") % (1 << 33)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=1
    )
    partition_starts = F.from_json(F.lit(str(list(starts))), "array<bigint>")
    return indexed_df.withColumn("place", partition_starts[partition_id] + row_offset)


def get_top_k_rows(
    df: DataFrame, k: int, order: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows, optionally per group, with a 1-based row number in ``place``.

    Each task selects its local top ``k`` before the shuffle.
    """
    if group_cols:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= k)
    entry = F.struct(
        F.struct(*order).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_k_df = (
        df.orderBy(*order)
        .limit(k)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    indexed_df = top_k_df.select(F.posexplode("entries").alias("index", "entry"))
    return indexed_df.select("entry.row.*", (F.col("index") + 1).alias("place"))
