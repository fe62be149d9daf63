"""Statistics for summary tables, box plots, histograms and density curves.

Each operator summarizes the non-null values of one column, grouped by the ``by`` columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frequencies import all_not_null, value_counts
from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import running_total, slice_by_range
from forecourt.operators.quantiles import QUARTILES, exact_quantiles
from forecourt.scratch import checkpoint

WHISKER_IQR_MULTIPLIER = 1.5


def describe(
    df: DataFrame, column: str, by: Sequence[str], *extra: Column
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, min, exact quartiles, max and extra aggregates."""
    summary_df = df.groupBy(*by).agg(
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("minimum"),
        F.max(column).alias("maximum"),
        *extra,
    )
    quartiles = exact_quantiles(value_counts(df, column, by), column, by, QUARTILES)
    leading_columns = [*by, "n", "mean", "std", "minimum", *QUARTILES]
    trailing_columns = [
        name for name in summary_df.columns if name not in leading_columns
    ]
    return summary_df.join(quartiles, list(by), "left").select(
        *leading_columns, *trailing_columns
    )


def box_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's quartiles, whiskers, outlier count and maximum.

    Whiskers extend to the most extreme values within 1.5 IQR of the box.
    """
    counts = checkpoint(value_counts(df, column, by))
    quartiles = LookupTable(exact_quantiles(counts, column, by, QUARTILES), by)
    value = F.col(column).cast("double")
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = value.between(q1 - fence_offset, q3 + fence_offset)
    box_stats = (
        quartiles.attach(counts)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.sum("n").alias("n"),
            F.least(F.min(F.when(is_inlier, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(is_inlier, value)), q3).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
            F.max(value).alias("maximum"),
        )
    )
    return box_stats.select(
        *by, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers", "maximum"
    )


def histogram(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    bins: int | Column,
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n`` and ``density`` for equal-width bins from each group's minimum to its maximum.

    Empty bins are included, and the last bin includes its upper edge. A constant group uses a range
    of width 1. ``bins`` may be a grouping column. ``weight`` names an optional row weight column.
    """
    non_null_df = df.filter(all_not_null([*by, column]))
    value = F.col(column)
    bins = F.lit(bins)
    row_weight = F.col(weight) if weight else F.lit(1)
    margin = F.when(F.min(value) == F.max(value), 0.5).otherwise(0.0)
    bounds = non_null_df.groupBy(*by).agg(
        (F.min(value) - margin).alias("_low"),
        (F.max(value) + margin).alias("_high"),
        F.sum(row_weight).alias("_size"),
    )
    bounds = LookupTable(bounds.filter(F.col("_size") > 0), by)
    low = F.col("_low")
    span = F.col("_high") - F.col("_low")

    bin_index = F.least(F.floor(bins * (value - low) / span), bins - 1).cast("int")
    binned_df = bounds.attach(non_null_df).withColumns(
        {"bin_no": bin_index, "n": row_weight}
    )
    all_bin_indices = F.explode(F.sequence(F.lit(0), bins - 1))
    empty_bins = bounds.table.withColumn("bin_no", all_bin_indices).withColumn(
        "n", F.lit(0)
    )
    grouped = empty_bins.union(binned_df.select(*empty_bins.columns)).groupBy(
        *bounds.table.columns, "bin_no"
    )
    return grouped.agg(F.sum("n").alias("n")).select(
        *by,
        "bin_no",
        (low + F.col("bin_no") * span / bins).alias("bin_low"),
        F.when(F.col("bin_no") == bins - 1, F.col("_high"))
        .otherwise(low + (F.col("bin_no") + 1) * span / bins)
        .alias("bin_high"),
        "n",
        (F.col("n") / F.col("_size") / (span / bins)).alias("density"),
    )


def density_curve(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    num_points: int,
    overhang: float = 3,
    midpoints: bool = False,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per group, using Scott's rule for the bandwidth.

    ``density`` is evaluated on an evenly spaced grid ``x`` that extends ``overhang`` bandwidths
    beyond the group's minimum and maximum. The grid includes both endpoints, or uses the midpoints
    of equal-width bins if ``midpoints`` is set. Constant groups produce no rows.
    """
    kde_params = (
        df.filter(all_not_null([*by, column]))
        .groupBy(*by)
        .agg(
            (F.stddev_samp(column) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min(column).alias("_low"),
            F.max(column).alias("_high"),
        )
    )
    kde_params = LookupTable(kde_params.filter(F.col("_low") < F.col("_high")), by)
    bandwidth = F.col("bandwidth")
    point_index = F.col("point_no")
    start = F.col("_low") - overhang * bandwidth
    end = F.col("_high") + overhang * bandwidth
    grid_fraction = (
        (point_index + 0.5) / num_points
        if midpoints
        else point_index / (num_points - 1)
    )
    distance = (F.col("x") - F.col(column)) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        kde_params.attach(value_counts(df, column, by))
        .filter(bandwidth.isNotNull())
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", start + grid_fraction * (end - start))
        .groupBy(*by, "point_no", "x", "bandwidth")
        .agg((F.sum(F.col("n") * kernel) / F.sum("n")).alias("density"))
    )


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group for 0/1 labels, counting tied pairs as half.

    Uses the cumulative count of negatives per distinct score to avoid materializing pairs.
    Returns ``n_positive``, ``n_negative`` and ``auc``, which is null if either count is 0.
    """
    positives = F.col("_positives")
    negatives = F.col("_negatives")
    score_counts = (
        df.filter(all_not_null([*by, score]))
        .groupBy(*by, score)
        .agg(
            F.count_if(F.col(label) == 1).alias("_positives"),
            F.count_if(F.col(label) == 0).alias("_negatives"),
        )
    )
    cumulative_df = running_total(
        slice_by_range(score_counts, by, [score]), by, [score], negatives
    )
    u_statistic = F.sum(positives * (F.col("before") + negatives / 2))
    return cumulative_df.groupBy(*by).agg(
        F.sum(positives).alias("n_positive"),
        F.sum(negatives).alias("n_negative"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
    )
