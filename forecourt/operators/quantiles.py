"""Grouped quantiles, medians and modes.

Functions with the signature ``(df, column, by, weight)`` are interchangeable statistics: each
returns one row per group with non-null values and names the result after the input column.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.columns import MEASURE, VALUE, stack_measures
from forecourt.operators.frequencies import all_not_null, value_counts
from forecourt.operators.ordered import running_total, slice_by_magnitude

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

Statistic = Callable[[DataFrame, str, Sequence[str], str | None], DataFrame]


def exact_quantiles(
    counts: DataFrame,
    column: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    size: str | None = None,
) -> DataFrame:
    """Compute named quantiles per group from value counts, interpolating at ``p * (n - 1)``.

    Only slices containing a quantile position are sorted, so no task has to hold a whole group.
    If ``size`` is set, the number of values per group is added under that column name.
    """

    def contains_quantile(start: Column, end: Column, total: Column) -> Column:
        positions = [p * (total - 1) for p in quantiles.values()]
        return reduce(
            or_, ((position > start - 1) & (position < end) for position in positions)
        )

    def get_value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("before") <= rank, F.col(column).cast("double")))

    def interpolate(p: float) -> Column:
        position = p * (F.col("total") - 1)
        low = get_value_at(F.floor(position))
        high = get_value_at(F.ceil(position))
        fraction = F.max(position - F.floor(position))
        return F.when(low == high, low).otherwise(
            low * (1 - fraction) + high * fraction
        )

    sliced_df = slice_by_magnitude(counts, column)
    ranked_df = running_total(
        sliced_df, by, [column], F.col("n"), only=contains_quantile
    )
    agg_exprs = [F.max("total").alias(size)] if size else []
    agg_exprs += [interpolate(p).alias(name) for name, p in quantiles.items()]
    return ranked_df.groupBy(*by).agg(*agg_exprs)


def approx_quantiles(column: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Return named approximate quantile aggregates that share one fixed-size sketch per group."""
    sketch = F.percentile_approx(column, list(quantiles.values()), SKETCH_ACCURACY)
    return [sketch[i].cast("double").alias(name) for i, name in enumerate(quantiles)]


def exact_median(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the exact median of a column of any cardinality."""
    stacked_df = stack_measures(df, [column], [*by, weight] if weight else by)
    group_cols = [MEASURE, *by]
    counts = value_counts(stacked_df, VALUE, group_cols, weight)
    return exact_quantiles(counts, VALUE, group_cols, {column: 0.5}).drop(MEASURE)


def few_values_median(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the exact median of a low-cardinality column in one shuffle.

    The aggregation buffer holds one counter per distinct value, regardless of group size.
    """
    median = F.percentile(column, 0.5, F.col(weight) if weight else 1)
    return df.filter(all_not_null([*by, column])).groupBy(*by).agg(median.alias(column))


def sketched_median(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the approximate median of a column of any cardinality in one shuffle."""
    if weight:
        raise ValueError("a quantile sketch cannot weigh rows")
    non_null_df = df.filter(all_not_null([*by, column]))
    return non_null_df.groupBy(*by).agg(*approx_quantiles(column, {column: 0.5}))


def mode(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the most frequent value, breaking ties by the smallest value."""
    most_frequent = F.min_by(column, F.struct(-F.col("n"), column))
    return (
        value_counts(df, column, by, weight)
        .groupBy(*by)
        .agg(most_frequent.alias(column))
    )
