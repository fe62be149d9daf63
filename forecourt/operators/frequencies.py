"""Value counts and frequency tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import rank_within_groups, get_top_k_rows
from forecourt.scratch import checkpoint


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count rows (or sum ``weight``) per group and value as ``n``, excluding nulls in either."""
    non_null_df = df.filter(all_not_null([*by, column]))
    return non_null_df.groupBy(*by, column).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when all of the columns are non-null."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition


def get_top_k_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values with their count ``n`` and rank ``place``.

    Ties go to the smaller value.
    """
    return get_top_k_rows(value_counts(df, column), k, [-F.col("n"), column])


def filter_top_k_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the rows whose value is among the ``k`` most frequent."""
    return LookupTable(get_top_k_values(df, column, k).select(column), [column]).attach(
        df, "left_semi"
    )


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the columns into ``column_name`` and a string ``category``, dropping null values."""
    string_df = df.select(*keep, *(F.col(name).cast("string") for name in columns))
    long_df = string_df.unpivot(list(keep), list(columns), "column_name", "category")
    return long_df.filter(F.col("category").isNotNull())


def build_frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each value's count ``n``, ``share`` of non-null rows and rank ``place``, per column."""
    counts = checkpoint(
        value_counts(unpivot_categories(df, columns), "category", ["column_name"])
    )
    totals = LookupTable(
        counts.groupBy("column_name").agg(F.sum("n").alias("cells")), ["column_name"]
    )
    ranked_df = rank_within_groups(counts, ["column_name"], [-F.col("n"), "category"])
    share = (F.col("n") / F.col("cells")).alias("share")
    return totals.attach(ranked_df).select(
        "column_name", "category", "n", share, "place"
    )


def add_value_counts(
    keys: DataFrame,
    df: DataFrame,
    column: str,
    output_col: str = "n",
    weight: str | None = None,
) -> DataFrame:
    """Add each value's count in ``df`` to ``keys``, using 0 for values that do not occur."""
    counts = value_counts(df, column, weight=weight).withColumnRenamed("n", output_col)
    return keys.join(counts, column, "left").fillna(0, [output_col])


def pivot_counts(
    df: DataFrame, group_col: str, pivot_col: str, aliases: Mapping[object, str]
) -> DataFrame:
    """Return one count column per pivot value in ``aliases``, plus ``n_total``, for each group."""
    counts = [
        F.count_if(F.col(pivot_col) == value).alias(name)
        for value, name in aliases.items()
    ]
    return df.groupBy(group_col).agg(
        *counts, F.count_if(F.col(pivot_col).isin(*aliases)).alias("n_total")
    )


def collapse_rare_categories(
    df: DataFrame,
    column: str,
    min_count: int,
    other_label: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Replace values that occur fewer than ``min_count`` times with ``other_label``.

    Pass the column's precomputed :func:`value_counts` as ``counts`` to avoid an extra scan.
    """
    counts = value_counts(df, column) if counts is None else counts
    frequent_df = counts.filter(F.col("n") >= min_count).select(
        column, F.lit(True).alias("_common")
    )
    collapsed = F.when(F.col("_common"), F.col(column)).otherwise(other_label)
    return (
        LookupTable(frequent_df, [column])
        .attach(df)
        .withColumn(column, collapsed)
        .drop("_common")
    )
